"""Message change events to history records, for batch and streaming inputs.

Every function here is a stateless transformation, so the same code runs on a
batch DataFrame (a stored change log) and on a streaming DataFrame (the live
feed). Only message documents count: the path must be exactly
``users/{cnpj}/campaigns/{campaignType}/messages/{messageId}`` and the
operation ``create`` or ``update``; deletes have no record.

* A create is recorded when ``userId`` and ``status`` are non-empty and
  ``sentAt`` is set; otherwise it is rejected with a reason.
* An update is recorded when its status changed (NULL-safe) and ``sentAt`` is
  set; a changed status without ``sentAt`` is rejected; an unchanged status
  gives nothing.

Redelivered events give their record again: the history is an append-only
log and the campaigns' suppression rules are insensitive to repeats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientela.config import SOURCE_CREATED, SOURCE_STATUS_UPDATE
from clientela.functions.paths import is_message_path, path_campaign, path_cnpj, path_message_id
from clientela.functions.timecalc import utc_now

CREATE = "create"
UPDATE = "update"
DELETE = "delete"

MISSING_USER = "missing_user"
MISSING_SENT_AT = "missing_sent_at"
MISSING_STATUS = "missing_status"

# What becomes of an event.
HISTORY, REJECTED, QUARANTINE = "history", "rejected", "quarantine"


def _blank(c: Column) -> Column:
    return c.isNull() | (c == "")


def message_change_feed(changes: DataFrame) -> DataFrame:
    """Creates and updates of message documents, with the keys taken from the path."""
    path = F.col("path")
    return changes.where(F.col("op").isin(CREATE, UPDATE) & is_message_path(path)).select(
        "event_id",
        "event_time",
        "op",
        path_cnpj(path).alias("cnpj"),
        path_campaign(path).alias("campaignType"),
        path_message_id(path).alias("messageId"),
        "before",
        "after",
        "path",
    )


def create_reject_reason() -> Column:
    after = F.col("after")
    return (
        F.when(_blank(after.getField("userId")), MISSING_USER)
        .when(after.getField("sentAt").isNull(), MISSING_SENT_AT)
        .when(_blank(after.getField("status")), MISSING_STATUS)
    )


def status_changed() -> Column:
    return ~F.col("before.status").eqNullSafe(F.col("after.status"))


def _record_columns(previous_status: Column, created_at: Column, updated_at: Column, source) -> dict[str, Column]:
    after = F.col("after")
    return {
        "cnpj": F.col("cnpj"),
        "user_id": after.getField("userId"),
        "campaign_type": F.col("campaignType"),
        "sent_at": after.getField("sentAt"),
        "status": after.getField("status"),
        "previous_status": previous_status.cast("string"),
        "message_content": F.coalesce(after.getField("content"), F.lit("")),
        "phone": F.coalesce(after.getField("phone"), F.lit("")),
        "created_at": created_at.cast("timestamp_ntz"),
        "updated_at": updated_at.cast("timestamp_ntz"),
        "metadata": F.struct(
            F.col("messageId").alias("messageId"),
            (source if isinstance(source, Column) else F.lit(source)).alias("source"),
        ),
    }


def _record(feed: DataFrame, *parts) -> DataFrame:
    return feed.select(*(c.alias(name) for name, c in _record_columns(*parts).items()))


def history_from_creates(feed: DataFrame, now: Column | None = None) -> DataFrame:
    """History records of valid creates (``feed`` from ``message_change_feed``)."""
    valid = feed.where((F.col("op") == CREATE) & create_reject_reason().isNull())
    return _record(valid, F.lit(None), now if now is not None else utc_now(), F.lit(None), SOURCE_CREATED)


def status_changes(feed: DataFrame) -> DataFrame:
    """Updates whose status changed, with old and new status."""
    return feed.where((F.col("op") == UPDATE) & status_changed()).select(
        "event_id",
        "cnpj",
        "campaignType",
        "messageId",
        F.col("before.status").alias("previous_status"),
        F.col("after.status").alias("status"),
        F.col("after.sentAt").alias("sent_at"),
    )


def history_from_status_changes(feed: DataFrame, now: Column | None = None) -> DataFrame:
    """History records of status changes that carry a send time."""
    changed = feed.where((F.col("op") == UPDATE) & status_changed() & F.col("after.sentAt").isNotNull())
    return _record(changed, F.col("before.status"), F.lit(None), now if now is not None else utc_now(), SOURCE_STATUS_UPDATE)


def is_recorded() -> Column:
    """The event gives a history record: a valid create, or a status change with a send time."""
    valid_create = (F.col("op") == CREATE) & create_reject_reason().isNull()
    return valid_create | ((F.col("op") == UPDATE) & status_changed() & F.col("after.sentAt").isNotNull())


def history_records(feed: DataFrame, now: Column | None = None) -> DataFrame:
    """All history records of a feed: valid creates and status changes with a send time.

    Every event gives at most one record, so this is one filtered projection
    (one pass over each micro-batch) rather than a union of the two kinds.
    """
    now = now if now is not None else utc_now()
    is_create = F.col("op") == CREATE
    return _record(
        feed.where(is_recorded()),
        F.when(~is_create, F.col("before.status")),
        F.when(is_create, now),
        F.when(~is_create, now),
        F.when(is_create, F.lit(SOURCE_CREATED)).otherwise(F.lit(SOURCE_STATUS_UPDATE)),
    )


def reject_reason() -> Column:
    """Why an event that should be recorded cannot be; NULL for all others."""
    return (
        F.when(F.col("op") == CREATE, create_reject_reason())
        .when(status_changed() & F.col("after.sentAt").isNull(), F.lit(MISSING_SENT_AT))
    )


def message_rejects(feed: DataFrame) -> DataFrame:
    """Events that would fail to record, each with its reason."""
    return (
        feed.select("event_id", "op", "path", reject_reason().alias("reason"), "before", "after")
        .where(F.col("reason").isNotNull())
    )


def event_outcomes(feed: DataFrame, no_tenant: Column | None = None) -> DataFrame:
    """Every event that leaves a trace, once, with its ``outcome``: a record of the history, a reject, or one held in quarantine.

    ``no_tenant`` tells why a record has no tenant to be logged under. Rows of
    the history have its columns, the others those of ``message_rejects``; the
    rest is NULL. One pass over the feed serves all three tables.
    """
    no_tenant = F.lit(None).cast("string") if no_tenant is None else no_tenant
    outcome = (
        F.when(is_recorded() & no_tenant.isNull(), HISTORY).when(is_recorded(), QUARANTINE).when(reject_reason().isNotNull(), REJECTED)
    )
    feed = feed.withColumns({"outcome": outcome, "no_tenant": no_tenant}).where(F.col("outcome").isNotNull())
    now, is_create, logged = utc_now(), F.col("op") == CREATE, F.col("outcome") == HISTORY
    record = _record_columns(
        F.when(~is_create, F.col("before.status")), F.when(is_create, now), F.when(~is_create, now),
        F.when(is_create, F.lit(SOURCE_CREATED)).otherwise(F.lit(SOURCE_STATUS_UPDATE)),
    )
    held = {c: F.col(c) for c in ("event_id", "op", "path", "before", "after")} | {"reason": F.coalesce("no_tenant", reject_reason())}
    return feed.select(
        "outcome", *(F.when(logged, c).alias(name) for name, c in record.items()), *(F.when(~logged, c).alias(name) for name, c in held.items())
    )
