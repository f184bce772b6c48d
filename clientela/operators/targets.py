"""Target-row operators: shaping, one row per key, stamping and scope replacement.

A target is keyed by ``(account_id, campaignType, customerId)``. Scope
replacement works on whole ``(account_id, campaignType)`` scopes with
``left_anti`` joins and a union, so the new rows are computed before any old
row is dropped and the result is written as a new snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientela import schemas
from clientela.config import PENDING
from clientela.functions.timecalc import RunClock

TARGET_COLUMNS = [f.name for f in schemas.TARGETS.fields]
SCOPE = ["account_id", "campaignType"]
KEY = SCOPE + ["customerId"]


def data_struct(df: DataFrame, payload: tuple[str, ...]) -> Column:
    """The ``data`` struct: listed payload columns, typed NULL for the rest."""
    fields = []
    for f in schemas.TARGET_DATA.fields:
        value = F.col(f.name) if f.name in payload and f.name in df.columns else F.lit(None)
        fields.append(value.cast(f.dataType).alias(f.name))
    return F.struct(*fields)


def build_targets(audience: DataFrame, campaign: str, payload: tuple[str, ...], extra: list[str] | None = None) -> DataFrame:
    """Audience rows as target rows of ``campaign`` (still keyed by ``cnpj``)."""
    keep = list(extra or [])
    return audience.select(
        *keep,
        "cnpj",
        F.lit(campaign).alias("campaignType"),
        "customerId",
        "name",
        "phone",
        data_struct(audience, payload).alias("data"),
    )


def one_per_key(rows: DataFrame, key: list[str], tie_break: tuple[str, ...], carry: list[str]) -> DataFrame:
    """Keep one row per ``key``: the smallest by ``tie_break`` (ascending, NULLs last).

    Written as ``min`` of a struct per key, which Spark aggregates partially
    before the shuffle, so a key repeated many times never gathers its rows in
    one task.
    """
    order = []
    for i, c in enumerate(tie_break):
        order.append(F.col(c).isNull().alias(f"_n{i}"))
        order.append(F.col(c).alias(f"_v{i}"))
    rest = [c for c in carry if c not in key]
    # The carried columns follow the tie-break fields, so equal tie-breaks
    # still resolve to one deterministic row.
    best = F.min(F.struct(*order, *[F.col(c).alias(c) for c in rest])).alias("_best")
    return rows.groupBy(*key).agg(best).select(*key, *[F.col(f"_best.{c}").alias(c) for c in rest])


def stamp_pending(targets: DataFrame, clock: RunClock) -> DataFrame:
    """Fresh targets: ``createdAt = as_of``, status ``pending``, no attempts."""
    return targets.select(
        *[c for c in targets.columns if c not in ("createdAt", "status", "attempts")],
        clock.as_of_column().alias("createdAt"),
        F.lit(PENDING).alias("status"),
        F.lit(0).cast("int").alias("attempts"),
    ).select(*TARGET_COLUMNS)


def clear_scopes(stored: DataFrame, scopes: DataFrame) -> DataFrame:
    """Stored targets minus every row of the given ``(account_id, campaignType)`` scopes."""
    return stored.join(scopes.select(*SCOPE).distinct(), SCOPE, "left_anti").select(*TARGET_COLUMNS)


def replace_scopes(stored: DataFrame, fresh: DataFrame, cleared: DataFrame | None = None) -> DataFrame:
    """Replace each scope that has fresh rows; scopes without fresh rows keep theirs.

    ``cleared`` names extra scopes to empty even without fresh rows (the
    ``on_empty='clear'`` policy).
    """
    scopes = fresh.select(*SCOPE)
    if cleared is not None:
        scopes = scopes.unionByName(cleared.select(*SCOPE))
    return clear_scopes(stored, scopes).unionByName(fresh.select(*TARGET_COLUMNS))


def change_summary(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per scope, keys kept, added and removed between two target tables.

    A union of the two key sets and one aggregation, instead of a full outer
    join.
    """
    keys = before.select(*KEY, F.lit(1).alias("b"), F.lit(0).alias("a")).unionByName(
        after.select(*KEY, F.lit(0).alias("b"), F.lit(1).alias("a"))
    )
    per_key = keys.groupBy(*KEY).agg(F.max("b").alias("b"), F.max("a").alias("a"))
    return per_key.groupBy(*SCOPE).agg(
        F.sum(F.col("b") * F.col("a")).cast("long").alias("kept"),
        F.sum((1 - F.col("b")) * F.col("a")).cast("long").alias("added"),
        F.sum(F.col("b") * (1 - F.col("a"))).cast("long").alias("removed"),
    )


def targets_status_summary(targets: DataFrame) -> DataFrame:
    """Per account, campaign and sender status: targets, attempts and age.

    Shows how far the sender got with each published audience (pending,
    sent, failed, skipped) and how many send attempts it spent.
    """
    return targets.groupBy("account_id", "campaignType", "status").agg(
        F.count(F.lit(1)).alias("n_targets"),
        F.sum("attempts").cast("long").alias("attempts"),
        F.min("createdAt").alias("oldest_created"),
        F.max("createdAt").alias("newest_created"),
    )
