"""Message-log operators.

The log is append-only: one creation row per message and one row per status
change, with insert retries repeating rows. Suppression rules look at the log
per ``(cnpj, campaign_type, user_id)``; ``user_id`` holds the recipient's
customer id as decimal text and is compared exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientela.functions.timecalc import RunClock, local_date
from clientela.operators.sales import on_or_after_local_day
from clientela.operators.sizing import skew_safe_join


def campaign_history(history: DataFrame, campaign: str) -> DataFrame:
    """Log rows of one campaign type (exact match), in any delivery status."""
    return history.where(F.col("campaign_type") == F.lit(campaign))


def last_message_per_recipient(history: DataFrame) -> DataFrame:
    """Latest non-NULL ``sent_at`` and row count per tenant, campaign and recipient."""
    return history.groupBy("cnpj", "campaign_type", "user_id").agg(
        F.max("sent_at").alias("last_message_sent"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def last_message(history: DataFrame, campaign: str) -> DataFrame:
    """``(cnpj, customerId, last_message_sent)`` for one campaign."""
    return (
        campaign_history(history, campaign)
        .groupBy("cnpj", F.col("user_id").alias("customerId"))
        .agg(F.max("sent_at").alias("last_message_sent"))
    )


def messaged_since(history: DataFrame, campaign: str, clock: RunClock, day) -> DataFrame:
    """Distinct ``(cnpj, customerId)`` with a message of ``campaign`` on or after local ``day``.

    Future-dated messages count. The UTC bound on ``sent_at`` reaches the scan.
    """
    return (
        campaign_history(history, campaign)
        .where(on_or_after_local_day(clock, day, "sent_at"))
        .select("cnpj", F.col("user_id").alias("customerId"))
        .distinct()
    )


def ever_messaged(history: DataFrame, campaign: str) -> DataFrame:
    """Distinct ``(cnpj, customerId)`` with any row of ``campaign``, whatever its status."""
    return campaign_history(history, campaign).select("cnpj", F.col("user_id").alias("customerId")).distinct()


def with_customer_id(customers: DataFrame) -> DataFrame:
    return customers.withColumn("customerId", F.col("id").cast("string"))


def customers_with_last_message(customers: DataFrame, history: DataFrame, campaign: str) -> DataFrame:
    """Every customer row with its latest message time in ``campaign`` (NULL if never)."""
    return (
        with_customer_id(customers)
        .select("cnpj", "customerId")
        .join(last_message(history, campaign), ["cnpj", "customerId"], "left")
    )


def cooldown_eligible(
    customers: DataFrame, history: DataFrame, campaign: str, clock: RunClock, days: int
) -> DataFrame:
    """Customer rows never messaged in ``campaign`` or last messaged before local ``D - days``."""
    joined = customers_with_last_message(customers, history, campaign)
    last = F.col("last_message_sent")
    return joined.where(last.isNull() | (local_date(last) < F.date_sub(clock.today_column(), days)))


def never_messaged_customers(customers: DataFrame, history: DataFrame, campaign: str) -> DataFrame:
    """Customer rows with no log row at all in ``campaign``; the seven columns unchanged."""
    cols = customers.columns
    return (
        with_customer_id(customers)
        .join(ever_messaged(history, campaign), ["cnpj", "customerId"], "left_anti")
        .select(*cols)
    )


def message_history_dedupe(history: DataFrame) -> DataFrame:
    """Each distinct log row once (insert retries removed; NULLs compare equal)."""
    return history.distinct()


def campaign_message_funnel(history: DataFrame, zone: str | None = None) -> DataFrame:
    """Daily per-tenant, per-campaign counts of messages reaching delivered or failed.

    A message is a distinct ``(cnpj, metadata.messageId)``; its day is the local
    date of its earliest send time and its campaign the smallest
    ``campaign_type`` among its rows.
    """
    per_message = history.groupBy("cnpj", F.col("metadata.messageId").alias("messageId")).agg(
        F.min("sent_at").alias("first_sent"),
        F.min("campaign_type").alias("campaign_type"),
        F.max((F.col("status") == "delivered").cast("int")).alias("is_delivered"),
        F.max((F.col("status") == "failed").cast("int")).alias("is_failed"),
    )
    day = local_date(F.col("first_sent")) if zone is None else local_date(F.col("first_sent"), zone)
    return (
        per_message.where(F.col("first_sent").isNotNull())
        .groupBy("cnpj", "campaign_type", day.alias("day"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.sum(F.coalesce(F.col("is_delivered"), F.lit(0))).cast("long").alias("delivered"),
            F.sum(F.coalesce(F.col("is_failed"), F.lit(0))).cast("long").alias("failed"),
        )
    )


def orphan_history_rows(customers: DataFrame, history: DataFrame) -> DataFrame:
    """Per tenant and campaign, log rows whose recipient matches no customer of that tenant.

    The log is reduced per (recipient, message) before the anti-join, which
    folds insert retries and status rows of one message map-side.
    """
    known = with_customer_id(customers).select("cnpj", F.col("customerId").alias("user_id")).distinct()
    per_message = history.groupBy(
        "cnpj", "campaign_type", "user_id", F.col("metadata.messageId").alias("messageId")
    ).agg(F.count(F.lit(1)).alias("n"))
    return (
        skew_safe_join(per_message, known, ["cnpj", "user_id"], "left_anti")
        .groupBy("cnpj", "campaign_type")
        .agg(
            F.sum("n").cast("long").alias("orphan_rows"),
            F.countDistinct("messageId").alias("orphan_messages"),
        )
    )
