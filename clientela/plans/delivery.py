"""What became of the stored targets: the messages that their sender wrote since."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientela.functions.paths import is_message_path, path_campaign, path_cnpj, path_message_id
from clientela.operators.targets import KEY
from clientela.streaming.changes import CREATE, DELETE, UPDATE


def account_messages(changes: DataFrame) -> DataFrame:
    """Existing messages kept under accounts, each in the state of its latest event.

    Of events at one instant, a delete counts over an update over a create,
    then the greatest event id.
    """
    path, ops = F.col("path"), [CREATE, UPDATE, DELETE]
    rank = F.array_position(F.array(*map(F.lit, ops)), F.col("op"))
    latest = F.max(F.struct("event_time", rank.alias("rank"), "event_id", "after"))
    return (
        changes.where(F.col("op").isin(ops) & is_message_path(path))
        .groupBy(path_cnpj(path).alias("account_id"), path_campaign(path).alias("campaignType"), path_message_id(path).alias("messageId"))
        .agg(latest.alias("e")).where(F.col("e.rank") < len(ops))
        .select("account_id", "campaignType", "messageId", "e.after.userId", "e.after.sentAt", "e.after.status")
    )


def targets_delivery_audit(targets: DataFrame, changes: DataFrame) -> DataFrame:
    """Per stored target, the messages sent to it since it was stored and how the last one ended."""
    messages = account_messages(changes).withColumnRenamed("userId", "customerId").withColumnRenamed("status", "m_status")
    sent = (
        targets.select(*KEY, "createdAt").join(messages, KEY).where(F.col("sentAt") >= F.col("createdAt"))
        .groupBy(*KEY).agg(F.count(F.lit(1)).alias("n"), F.max(F.struct("sentAt", "messageId", "m_status")).alias("last"))
    )
    return targets.select(*KEY, F.col("status").alias("target_status")).join(sent, KEY, "left").select(
        *KEY, "target_status", F.coalesce("n", F.lit(0)).cast("long").alias("n_messages"),
        F.col("last.sentAt").alias("last_sent_at"), F.col("last.m_status").alias("last_status"),
    )
