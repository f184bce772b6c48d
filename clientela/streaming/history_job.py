"""The message-history job: change feed in, history and rejects out.

One streaming query reads the change feed with an explicit schema and writes
every event that leaves a trace, parted by its outcome, so the feed is read
once. Spark's file sink commits all outcomes of a micro-batch together, and a
restart resumes after the last committed one: no record is lost or written
twice, and the tables never disagree. Records are only ever appended.

``backfill_history`` runs the same transformation over a stored change log in
one batch and appends to plain Parquet tables (never into a streaming sink's
folder, whose readers trust only the sink's own log).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clientela import schemas
from clientela.streaming.changes import HISTORY, QUARANTINE, REJECTED, event_outcomes, history_records, message_change_feed, message_rejects


def read_change_stream(
    spark: SparkSession,
    source: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The change feed as a stream of the Parquet files that arrive in ``source``, a folder or a pattern."""
    reader = spark.readStream.schema(schemas.CHANGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


@dataclass
class HistoryJobPaths:
    """Where the job keeps its events and its checkpoint."""

    events: str
    checkpoint: str

    @classmethod
    def under(cls, root: str) -> "HistoryJobPaths":
        root = root.rstrip("/")
        return cls(f"{root}/message_events", f"{root}/_checkpoint")


def start_event_log(outcomes: DataFrame, paths: HistoryJobPaths, trigger: dict | None = None) -> StreamingQuery:
    """Start writing a stream of ``event_outcomes``."""
    return (
        outcomes.writeStream.format("parquet").outputMode("append").partitionBy("outcome")
        .option("path", paths.events).option("checkpointLocation", paths.checkpoint)
        .trigger(**(trigger or {"availableNow": True})).start()
    )


def start_history_job(changes: DataFrame, paths: HistoryJobPaths, trigger: dict | None = None) -> StreamingQuery:
    """Start logging a streaming change feed."""
    return start_event_log(event_outcomes(message_change_feed(changes)), paths, trigger)


def run_history_job(changes: DataFrame, paths: HistoryJobPaths) -> None:
    """Process everything available now, then stop."""
    start_history_job(changes, paths).awaitTermination()


def _read(spark: SparkSession, path: str, schema: T.StructType, outcome: str) -> DataFrame:
    """One outcome of a job's events, or a whole table that holds nothing else."""
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField("outcome", T.StringType())])).parquet(path)
    return rows.where(F.coalesce("outcome", F.lit(outcome)) == outcome).drop("outcome")


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """History records of a job's events or of a plain history table."""
    return _read(spark, path, schemas.HISTORY, HISTORY)


def read_rejects(spark: SparkSession, path: str) -> DataFrame:
    """Events that cannot be recorded, with the reason."""
    return _read(spark, path, schemas.REJECTS, REJECTED)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Valid events without a tenant to be logged under, with the reason."""
    return _read(spark, path, schemas.REJECTS, QUARANTINE)


def backfill_history(changes: DataFrame, history_path: str, rejects_path: str) -> None:
    """Rebuild history records from a stored change log and append them (batch)."""
    feed = message_change_feed(changes)
    history_records(feed).write.mode("append").parquet(history_path)
    message_rejects(feed).write.mode("append").parquet(rejects_path)
