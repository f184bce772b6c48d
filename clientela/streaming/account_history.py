"""The message-history job for messages kept under accounts.

Their paths name the account instead of the tenant. Each record is logged under
the account's tenant, as audience selection looks for past messages there.
Records without a tenant are held in quarantine with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clientela.operators.sizing import broadcast_if_small
from clientela.streaming.changes import event_outcomes, message_change_feed
from clientela.streaming.history_job import HistoryJobPaths, start_event_log

NO_CNPJ = "no_cnpj"
NO_SETTINGS = "no_settings"


def with_tenant(feed: DataFrame, settings: DataFrame) -> DataFrame:
    """``feed`` with the tenant's ``cnpj`` for the path's owner, and the ``reason`` where there is none.

    An owner that is no known account but has 14 digits is a tenant itself.
    """
    known = settings.select(F.col("account_id").alias("owner"), F.col("cnpj").alias("of_owner"), F.lit(True).alias("known"))
    stored = F.when(F.col("of_owner") != "", F.col("of_owner"))
    itself = F.when(F.col("owner").rlike("^[0-9]{14}$"), F.col("owner"))
    cnpj = F.when(F.col("known"), stored).otherwise(itself)
    reason = F.when(cnpj.isNull(), F.when(F.col("known"), NO_CNPJ).otherwise(NO_SETTINGS))
    return (
        feed.withColumnRenamed("cnpj", "owner").join(broadcast_if_small(known), "owner", "left")
        .withColumns({"cnpj": cnpj, "reason": reason}).drop("of_owner", "known")
    )


def start_account_history_job(
    changes: DataFrame, settings: DataFrame, paths: HistoryJobPaths, trigger: dict | None = None
) -> StreamingQuery:
    """Start logging a streaming change feed of messages kept under accounts."""
    owned = with_tenant(message_change_feed(changes), settings)
    return start_event_log(event_outcomes(owned, F.col("reason")), paths, trigger)
