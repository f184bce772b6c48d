"""A stored purchase profile of every buyer, kept up to date from new sales only.

Counts, sums, earliest and latest values of separate sets of sales combine to
those of all of them. So a run reads the sales that arrived since the last one,
reduces them per buyer and merges the result into the stored profile. It makes
no difference how the sales are split into runs or how late one arrives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clientela import schemas
from clientela.config import LOYALTY_SINCE
from clientela.functions.timecalc import date_literal, local_date, parse_date
from clientela.operators.sales import is_successful, is_voucher
from clientela.sources.merged_table import MergedTable

KEY = ["cnpj", "cpfCliente"]
_TIMES = {"first_purchase": F.min, "last_purchase": F.max, "last_voucher": F.max}
_COUNTS, _AMOUNTS = ["purchases", "loyalty_purchases"], ["total_spent", "loyalty_spent"]
PROFILE = T.StructType([
    T.StructField("cnpj", T.StringType()),
    T.StructField("cpfCliente", T.StringType()),
    T.StructField("purchases", T.LongType()),
    T.StructField("total_spent", T.DecimalType(28, 2)),
    T.StructField("first_purchase", T.TimestampNTZType()),
    T.StructField("last_purchase", T.TimestampNTZType()),
    T.StructField("last_voucher", T.TimestampNTZType()),
    T.StructField("loyalty_purchases", T.LongType()),
    T.StructField("loyalty_spent", T.DecimalType(28, 2)),
])


def _total(value: Column) -> Column:
    return F.sum(value).cast("decimal(28,2)")


def purchase_profile(sales: DataFrame, since=LOYALTY_SINCE) -> DataFrame:
    """Per buyer: successful sales, their total and first and last time, the last voucher, and count and total from ``since`` on."""
    loyal = local_date(F.col("data")) >= date_literal(parse_date(since))
    return sales.where(is_successful() & F.col("cpfCliente").isNotNull()).groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("purchases"), _total(F.col("valor")).alias("total_spent"),
        F.min("data").alias("first_purchase"), F.max("data").alias("last_purchase"),
        F.max(F.when(is_voucher(), F.col("data"))).alias("last_voucher"),
        F.count(F.when(loyal, 1)).alias("loyalty_purchases"), _total(F.when(loyal, F.col("valor"))).alias("loyalty_spent"),
    )


def _merge(profiles: DataFrame) -> DataFrame:
    return profiles.groupBy(*KEY).agg(
        *(F.sum(c).alias(c) for c in _COUNTS), *(_total(F.col(c)).alias(c) for c in _AMOUNTS), *(f(c).alias(c) for c, f in _TIMES.items())
    )


def profile_table(spark: SparkSession, root: str) -> MergedTable:
    return MergedTable(spark, f"{root.rstrip('/')}/profile", PROFILE, _merge)


def read_sales_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Sales as a stream of the Parquet files that arrive in ``source``, a folder or a pattern."""
    reader = spark.readStream.schema(schemas.SALES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def refresh_profile(sales: DataFrame, root: str, since=LOYALTY_SINCE, trigger: dict | None = None) -> StreamingQuery:
    """Take the new rows of the stream ``sales`` into the profile kept in ``root``.

    ``since`` must stay the same for all runs of a profile. Sales that are
    changed or deleted later are not seen; build a new profile then.
    """
    table = profile_table(sales.sparkSession, root)
    return (
        sales.writeStream.foreachBatch(lambda batch, number: table.add(purchase_profile(batch, since), number))
        .option("checkpointLocation", f"{root.rstrip('/')}/checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_profile(spark: SparkSession, root: str) -> DataFrame:
    return profile_table(spark, root).read()
