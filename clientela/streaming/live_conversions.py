"""Sales credited to the messages that brought the buyers back, while both still arrive.

Messages and sales are taken in by one stream and kept in merged tables. After
each micro-batch, the credits of the buyers that it concerns are worked out
anew from all that is known of them: those with new sales, those who got one of
its messages, and those credited to one of them before. So late rows correct
earlier credits, and neither order nor batches matter. All other buyers'
credits stay untouched.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clientela import schemas
from clientela.operators.sales import successful_sales
from clientela.plans.conversions import CREDIT_DAYS, credited_sales, recipients, sent_messages
from clientela.session import materialize
from clientela.sources import fs
from clientela.sources.merged_table import MergedTable

_MESSAGE, _SALE = ["cnpj", "messageId"], ["cnpj", "cpf", "data", "valor"]
_NAMES = {"string": T.StringType(), "long": T.LongType(), "time": T.TimestampNTZType(), "money": T.DecimalType(18, 2)}


def _schema(**fields: str) -> T.StructType:
    return T.StructType([T.StructField(name, _NAMES[kind]) for name, kind in fields.items()])


MESSAGES = _schema(cnpj="string", messageId="string", sent="time", campaign_type="string", user_id="string")
SALES = _schema(cnpj="string", cpf="string", data="time", valor="money", n="long")
# ``messageId`` is NULL for a sale that is credited to no message, or no longer.
CREDITS = _schema(
    cnpj="string", cpf="string", data="time", valor="money", n="long", messageId="string", campaign_type="string", sent="time", batch="long"
)


def _smallest(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_MESSAGE).agg(*(F.min(c).alias(c) for c in ("sent", "campaign_type", "user_id")))


def _counted(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_SALE).agg(F.sum("n").alias("n"))


def _latest(rows: DataFrame) -> DataFrame:
    rest = [c for c in CREDITS.fieldNames() if c not in _SALE]
    return rows.groupBy(*_SALE).agg(F.max_by(F.struct(*rest), "batch").alias("last")).select(*_SALE, "last.*")


def _tables(spark: SparkSession, root: str) -> tuple[MergedTable, MergedTable, MergedTable]:
    parts = (("messages", MESSAGES, _smallest), ("sales", SALES, _counted), ("credits", CREDITS, _latest))
    return tuple(MergedTable(spark, f"{root.rstrip('/')}/{name}", schema, merge) for name, schema, merge in parts)


def read_message_stream(spark: SparkSession, source: str) -> DataFrame:
    """The message log as a stream of the Parquet files that arrive in ``source``, a folder or a pattern."""
    return spark.readStream.schema(schemas.HISTORY).parquet(source)


def start_crediting(
    messages: DataFrame, sales: DataFrame, customers: DataFrame, root: str, days: int = CREDIT_DAYS, trigger: dict | None = None
) -> StreamingQuery:
    """Take the new rows of both streams into the tables kept in ``root`` and correct the credits.

    ``customers`` and ``days`` must stay the same for all runs of a folder.
    """
    spark = messages.sparkSession
    known_messages, known_sales, credits = _tables(spark, root)
    # Only what credits depend on: message texts are many times larger.
    messages = messages.select("cnpj", "user_id", "campaign_type", "sent_at", F.struct("metadata.messageId").alias("metadata"))
    sales = successful_sales(sales).where("cpfCliente IS NOT NULL AND data IS NOT NULL").select("cnpj", "cpfCliente", "data", "valor")
    whole = lambda df, other: df.select(F.struct(*df.columns).alias("row"), F.lit(None).cast(T.StructType(other.schema.fields)).alias("other"))
    both = whole(messages, sales).toDF("message", "sale").unionByName(whole(sales, messages).toDF("sale", "message"))

    def take(batch: DataFrame, number: int) -> None:
        # Kept as files, a batch is read in pieces of bounded size and by column; cached, a task would read all that came from its piece of the source.
        work = f"{root.rstrip('/')}/taken/{uuid.uuid4().hex}"
        batch = materialize(batch, f"{work}/rows")
        new_messages = sent_messages(batch.where("message IS NOT NULL").select("message.*"))
        sold = batch.where("sale IS NOT NULL").select("sale.*")
        new_sales = _counted(sold.select("cnpj", F.col("cpfCliente").alias("cpf"), "data", "valor", F.lit(1).cast("long").alias("n")))
        known_messages.add(new_messages, number)
        known_sales.add(new_sales, number)
        reached = recipients(known_messages.read(), customers)
        ids, buyer = batch.select("message.cnpj", "message.metadata.messageId").where("messageId IS NOT NULL"), ["cnpj", "cpf"]
        concerned = sold.select("cnpj", F.col("cpfCliente").alias("cpf"))
        for rows in (reached, credits.read()):
            concerned = concerned.unionByName(rows.join(ids, _MESSAGE, "left_semi").select(*buyer))
        concerned = materialize(concerned.distinct(), f"{work}/buyers")
        found = credited_sales(reached.join(concerned, buyer, "left_semi"), known_sales.read().join(concerned, buyer, "left_semi"), days)
        credits.add(found.select(*_SALE, "n", "credit.*", F.lit(number).cast("long").alias("batch")), number)
        fs.delete_tree(spark, work)

    return (
        both.writeStream.foreachBatch(take).option("checkpointLocation", f"{root.rstrip('/')}/checkpoint")
        .trigger(**(trigger or {"availableNow": True})).start()
    )


def read_credits(spark: SparkSession, root: str) -> DataFrame:
    """``(cnpj, messageId, campaign_type, sent_at, cpfCliente, data, valor)``, one row per credited sale."""
    credits = _tables(spark, root)[2].read().where("messageId IS NOT NULL")
    return credits.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "n"))).select(
        "cnpj", "messageId", "campaign_type", F.col("sent").alias("sent_at"), F.col("cpf").alias("cpfCliente"), "data", "valor"
    )
