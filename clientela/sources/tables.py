"""Readers of the engine's input tables, always with explicit schemas.

Every table is a folder (or file) of Parquet. Readers return lazy DataFrames;
tenant and campaign filters are plain column predicates, so Catalyst pushes
them into the Parquet scan (and prunes partitions when the data is
partitioned by ``cnpj`` or ``campaign_type``).
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clientela import schemas
from clientela.functions.timecalc import instant_to_utc_ntz


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of ``{name}.parquet`` tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def utc_instants(df: DataFrame) -> DataFrame:
    """Convert every zoned ``timestamp`` column of ``df`` to a UTC ``timestamp_ntz``.

    For sources (JDBC, JSON, zoned Parquet) whose instants arrive as
    ``timestamp``: the rules need UTC wall-clock values that no session time
    zone can shift. Other columns are left as they are.
    """
    return df.select(*[
        instant_to_utc_ntz(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name)
        for f in df.schema.fields
    ])


def exact_in(column: Column, values: Iterable | None) -> Column | None:
    """``column`` is exactly one of ``values``; NULLs in the list match nothing."""
    if values is None:
        return None
    kept = [v for v in values if v is not None]
    if not kept:
        return F.lit(False)
    return column.isin(kept)


def _filtered(df: DataFrame, *conditions: Column | None) -> DataFrame:
    for cond in conditions:
        if cond is not None:
            df = df.where(cond)
    return df


@dataclass
class Tables:
    """The tables of one data set, read lazily from a folder.

    Each property builds a fresh scan with the table's declared schema, so
    plans that use a table twice still get independent column pruning and
    filter pushdown.
    """

    spark: SparkSession
    base_dir: str

    def read(self, name: str) -> DataFrame:
        return read_parquet(self.spark, table_path(self.base_dir, name), schemas.BY_TABLE[name])

    @property
    def customers(self) -> DataFrame:
        return self.read("clientes")

    @property
    def sales(self) -> DataFrame:
        return self.read("vendas")

    @property
    def history(self) -> DataFrame:
        return self.read("message_history")

    @property
    def changes(self) -> DataFrame:
        return self.read("message_changes")

    @property
    def account_changes(self) -> DataFrame:
        return self.read("account_message_changes")

    @property
    def settings(self) -> DataFrame:
        return self.read("tenant_settings")

    @property
    def targets(self) -> DataFrame:
        return self.read("campaign_targets")


def scan_customers(customers: DataFrame, cnpjs: Iterable[str] | None = None) -> DataFrame:
    """Customer register of the listed tenants (all tenants by default)."""
    return _filtered(customers, exact_in(F.col("cnpj"), cnpjs))


def scan_sales(sales: DataFrame, cnpjs: Iterable[str] | None = None) -> DataFrame:
    """Sales of the listed tenants, values uncleaned."""
    return _filtered(sales, exact_in(F.col("cnpj"), cnpjs))


def scan_message_history(
    history: DataFrame,
    cnpjs: Iterable[str] | None = None,
    campaign_types: Iterable[str] | None = None,
) -> DataFrame:
    """Message log of the listed tenants, optionally of some campaign types."""
    return _filtered(
        history,
        exact_in(F.col("cnpj"), cnpjs),
        exact_in(F.col("campaign_type"), campaign_types),
    )


def scan_targets(targets: DataFrame, account_id: str, campaign: str) -> DataFrame:
    """Stored targets of one account and campaign, whatever their status."""
    return targets.where((F.col("account_id") == F.lit(account_id)) & (F.col("campaignType") == F.lit(campaign)))
