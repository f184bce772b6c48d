"""Current state of every message, upserted from the change feed.

The state of a message is its event with the greatest ``event_time`` (ties:
delete over update over create, then the greatest ``event_id``); a message
whose winning event is a delete has no row. ``n_events`` counts distinct
event ids.

The stream itself keeps no state. Each micro-batch is reduced to one row per
message, with its greatest event and its event ids, and merged into a stored
table. Neither part depends on order or repetition, so late events never
overwrite newer state, and redelivered ones change and add nothing: what is
kept grows with the messages and their distinct events alone.
``compact_status_table`` writes the merged state as one snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clientela.functions.paths import is_message_path, path_campaign, path_cnpj, path_message_id
from clientela.schemas import MESSAGE_DOC
from clientela.sources.merged_table import MergedTable

KEY = ["cnpj", "campaignType", "messageId"]
OP_RANK = {"create": 0, "update": 1, "delete": 2}

_STATE = T.StructType([
    T.StructField("cnpj", T.StringType()),
    T.StructField("campaignType", T.StringType()),
    T.StructField("messageId", T.StringType()),
    T.StructField("op", T.StringType()),
    T.StructField("userId", T.StringType()),
    T.StructField("sentAt", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("last_event_time", T.TimestampNTZType()),
    T.StructField("last_event_id", T.StringType()),
    T.StructField("n_events", T.LongType()),
])
_EVENTS = T.StructType([
    *[T.StructField(c, T.StringType()) for c in KEY],
    T.StructField("latest", T.StructType([
        T.StructField("t", T.TimestampNTZType()), T.StructField("r", T.IntegerType()), T.StructField("e", T.StringType()),
        T.StructField("op", T.StringType()), T.StructField("after", MESSAGE_DOC),
    ])),
    T.StructField("event_ids", T.ArrayType(T.StringType())),
])
OUTPUT_COLUMNS = ["cnpj", "campaignType", "messageId", "userId", "sentAt", "status", "last_event_time", "n_events"]


def _op_rank() -> Column:
    """Rank of an event among events of equal time: delete over update over create."""
    op = F.col("op")
    return F.when(op == "create", OP_RANK["create"]).when(op == "update", OP_RANK["update"]).when(
        op == "delete", OP_RANK["delete"]
    )


def _events(changes: DataFrame) -> DataFrame:
    """Per message: its winning event and the ids of its events."""
    path = F.col("path")
    return changes.where(is_message_path(path)).groupBy(
        path_cnpj(path).alias("cnpj"), path_campaign(path).alias("campaignType"), path_message_id(path).alias("messageId")
    ).agg(
        F.max(F.struct(
            F.col("event_time").alias("t"), _op_rank().alias("r"), F.col("event_id").alias("e"), F.col("op").alias("op"), F.col("after").alias("after")
        )).alias("latest"),
        F.collect_set("event_id").alias("event_ids"),
    )


def _merge(events: DataFrame) -> DataFrame:
    ids = F.array_distinct(F.flatten(F.collect_list("event_ids")))
    return events.groupBy(*KEY).agg(F.max("latest").alias("latest"), ids.alias("event_ids"))


def _state(events: DataFrame) -> DataFrame:
    return events.select(
        *KEY,
        F.col("latest.op").alias("op"),
        F.col("latest.after.userId").alias("userId"),
        F.col("latest.after.sentAt").alias("sentAt"),
        F.col("latest.after.status").alias("status"),
        F.col("latest.t").alias("last_event_time"),
        F.col("latest.e").alias("last_event_id"),
        F.size("event_ids").cast("long").alias("n_events"),
    )


def message_state(changes: DataFrame) -> DataFrame:
    """Per message of a stored change log: its winning event and the number of distinct events.

    All change operations count, deletes included, and only message-document
    paths are used.
    """
    return _state(_events(changes))


def current_status(state: DataFrame) -> DataFrame:
    """Visible rows of a state table: messages whose last event is not a delete."""
    return state.where(F.col("op") != "delete").select(*OUTPUT_COLUMNS)


def _table(spark: SparkSession, table_path: str) -> MergedTable:
    return MergedTable(spark, table_path, _EVENTS, _merge)


def start_status_upsert(changes: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start the streaming upsert of message state into ``table_path``, which belongs to ``checkpoint``."""
    table = _table(changes.sparkSession, table_path)
    return (
        changes.writeStream.foreachBatch(lambda batch, number: table.add(_events(batch), number))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_state(spark: SparkSession, table_path: str) -> DataFrame:
    """One row per message, deleted ones included."""
    return _state(_table(spark, table_path).read())


def read_status_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Current message status rows (deleted messages removed)."""
    return current_status(read_state(spark, table_path))


def compact_status_table(spark: SparkSession, table_path: str, snapshot_path: str) -> DataFrame:
    """Write the merged state as one snapshot and return it."""
    read_state(spark, table_path).write.mode("errorifexists").parquet(snapshot_path)
    return spark.read.schema(_STATE).parquet(snapshot_path)
