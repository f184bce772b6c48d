"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ["clientes", "vendas", "message_history", "message_changes", "account_message_changes", "tenant_settings", "campaign_targets"]
LIBRARY = Path(__file__).resolve().parent.parent / "clientela"


def sql_files() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(LIBRARY.rglob("*.sql"))}


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def rows_of_sql(con, sql: str) -> tuple[list[str], Counter]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Counter(tuple(_norm(x) for x in r) for r in cur.fetchall())


def compare(df, con, sql: str) -> str | None:
    """None when equal as multisets (and in column names), else a short difference."""
    cols, expected = rows_of_sql(con, sql)
    if list(df.columns) != cols:
        return f"columns differ: {df.columns} vs {cols}"
    got = rows_of_spark(df)
    if got == expected:
        return None
    extra = list((got - expected).elements())[:3]
    missing = list((expected - got).elements())[:3]
    return f"{sum(got.values())} vs {sum(expected.values())} rows; extra {extra}; missing {missing}"
