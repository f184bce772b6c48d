"""Customers, sales and messages, stored apart for each tenant.

    {root}/rows/load=<n>-<unique>/tenant=t<cnpj>/...   rows as they came, each in the column named like its table
    {root}/contents/load=<n>-<unique>/...              what the load holds of each tenant

A load replaces all that the store held of its tenants. It counts once its
``contents`` have Spark's ``_SUCCESS`` marker; until then readers see what each
tenant had before. Every tenant's rows lie in folders of their own, so reading
one tenant touches no file of another. With thousands of small tenants the files
themselves are the cost, so a tenant's three tables share them; a reader of one
table skips the columns of the others.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clientela import schemas
from clientela.operators.sizing import broadcast_if_small
from clientela.plans.audiences import AudienceInputs, Inputs
from clientela.sources import fs
from clientela.sources.tables import exact_in

# Each table with the column that dates its rows.
TABLES = {"clientes": "dataCadastro", "vendas": "data", "message_history": "sent_at"}
_SCHEMAS = {table: schemas.BY_TABLE[table] for table in TABLES}
CONTENTS = "cnpj string, table_name string, n_rows long, first_at timestamp_ntz, last_at timestamp_ntz"


def _folder(cnpj):
    """The name of a tenant's folder; the letter keeps empty names apart from missing ones."""
    return F.concat(F.lit("t"), cnpj)


class TenantStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _loads(self) -> list[str]:
        base = f"{self.root}/contents"
        return [name for name in fs.child_dirs(self.spark, base) if fs.is_committed(self.spark, f"{base}/{name}")]

    def _latest(self, loads: list[str]) -> DataFrame:
        """The contents of each tenant's latest load, with its name as ``load``."""
        if not loads:
            return self.spark.createDataFrame([], f"{CONTENTS}, load string")
        rows = self.spark.read.schema(f"{CONTENTS}, load string").option("basePath", f"{self.root}/contents").parquet(
            *(f"{self.root}/contents/{name}" for name in loads)
        )
        return rows.withColumn("latest", F.max("load").over(Window.partitionBy("cnpj"))).where("load = latest").drop("latest")

    def load(self, tables: AudienceInputs, cnpjs: Iterable[str] | None = None) -> None:
        """Store the rows of the tenants ``cnpjs`` (by default all) in place of those stored before.

        A tenant without rows ends up empty. Tenants are compared exactly, and
        every row is kept as it is.
        """
        before = self._loads()
        name = f"load={max((int(b[5:13]) for b in before), default=0) + 1:08d}-{uuid.uuid4().hex[:12]}"
        found = [] if cnpjs is None else [
            self.spark.createDataFrame([(c,) for c in set(cnpjs)], "cnpj string")
        ]
        if cnpjs is None:
            found.append(self._latest(before).select("cnpj"))
        cnpjs = None if cnpjs is None else list(cnpjs)
        wanted, parts, counts = exact_in(F.col("cnpj"), cnpjs), [], []
        for (table, dated), rows in zip(TABLES.items(), (tables.customers, tables.sales, tables.history)):
            rows = rows if wanted is None else rows.where(wanted)
            parts.append(rows.select(_folder(F.col("cnpj")).alias("tenant"), *(
                (F.struct(*schema.fieldNames()) if other == table else F.lit(None).cast(schema)).alias(other) for other, schema in _SCHEMAS.items()
            )))
            # Counted from the same rows that are stored: reading thousands of new folders back takes as long as writing them.
            counts.append(rows.groupBy("cnpj").agg(
                F.lit(table).alias("table_name"), F.count(F.lit(1)).alias("n_rows"), F.min(dated).alias("first_at"), F.max(dated).alias("last_at")
            ))
        # Rebalancing gathers small tenants and spreads large ones over several files.
        reduce(DataFrame.unionByName, parts).hint("rebalance", "tenant").write.partitionBy("tenant").parquet(f"{self.root}/rows/{name}")
        # Tenants are named even if they have no rows, so that older ones no longer count.
        none = [f.select("cnpj", *(F.lit(None).alias(c) for c in ("table_name", "n_rows", "first_at", "last_at"))).distinct() for f in found]
        reduce(DataFrame.unionByName, [*counts, *none]).write.parquet(f"{self.root}/contents/{name}")

    def read(self, table: str, cnpjs: Iterable[str] | None = None) -> DataFrame:
        """The stored rows of one table, of some tenants or all."""
        schema = _SCHEMAS[table]
        latest = self._latest(self._loads())
        if cnpjs is not None:
            cnpjs = list(cnpjs)
            latest = latest.where(exact_in(F.col("cnpj"), cnpjs))
        latest = latest.where(F.col("table_name") == table).select(_folder(F.col("cnpj")).alias("tenant"), "load")
        used = [r["load"] for r in latest.select("load").distinct().collect()]
        if not used:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(T.StructType([T.StructField(table, schema), *(T.StructField(c, T.StringType()) for c in ("load", "tenant"))]))
        rows = rows.option("basePath", f"{self.root}/rows").parquet(*(f"{self.root}/rows/load={name}" for name in used)).where(F.col(table).isNotNull())
        if cnpjs is not None:
            rows = rows.where(F.col("tenant").isin([f"t{c}" for c in cnpjs if c is not None]))
        return rows.join(broadcast_if_small(latest), ["tenant", "load"], "left_semi").select(f"{table}.*")

    def tables(self, cnpjs: Iterable[str] | None = None) -> Inputs:
        """The three tables, as audience selection takes them."""
        return Inputs(*(self.read(table, cnpjs) for table in TABLES))

    def contents(self) -> DataFrame:
        """``(cnpj, table_name, n_rows, first_at, last_at)`` of all that is stored."""
        return self._latest(self._loads()).where("n_rows > 0").drop("load")
