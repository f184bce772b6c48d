"""Size-checked broadcasts and joins that survive hot keys.

``broadcast_if_small`` broadcasts a side only after counting it against a
bound; above the bound the join stays a shuffle join. ``skew_safe_join``
spreads the rows of hot keys, NULL keys and large groups of identical rows
over many reducers, so no single key or group of copies can hold up a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a few short strings: well under the executors' broadcast budget.
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


# A key is hot when the many-row side holds at least this many rows of it;
# at most MAX_HOT_KEYS such keys are salted, so their list is safe to broadcast.
HOT_ROWS = 200_000
MAX_HOT_KEYS = 1_000
# Hot and NULL-key rows are spread over this many salt values.
SALTS = 64
# Column that tells identical rows apart for salting (see with_row_seed).
ROW_SEED = "_row_seed"


def _any_null(keys: list[str]):
    cond = None
    for k in keys:
        c = F.col(k).isNull()
        cond = c if cond is None else (cond | c)
    return cond


def hot_keys(df: DataFrame, keys: list[str], hot_rows: int | None = None, max_hot: int | None = None) -> DataFrame:
    """The (at most ``max_hot``) most frequent non-NULL keys with ``hot_rows`` rows or more."""
    hot_rows = HOT_ROWS if hot_rows is None else hot_rows
    max_hot = MAX_HOT_KEYS if max_hot is None else max_hot
    return (
        df.where(~_any_null(keys))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .where(F.col("_rows") >= hot_rows)
        .orderBy(F.desc("_rows"))
        .limit(max_hot)
        .select(*keys, F.lit(True).alias("_hot"))
    )


def skew_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    how: str,
    hot: DataFrame | None = None,
    salts: int | None = None,
) -> DataFrame:
    """``left.join(right, keys, how)`` that no single key can pile onto one reducer.

    Left rows whose key is hot (found by a counting pass, at most
    ``MAX_HOT_KEYS`` keys, broadcast) or has a NULL are spread over ``salts``
    salt values; right rows of hot keys are repeated once per salt, so every
    spread row still meets its match. ``right`` is therefore meant to be small
    per key (an aggregate or a distinct key set, as every caller's is). NULL
    keys never match anything, so spreading them changes only their placement.

    The salt comes from the left's ``ROW_SEED`` column when present (see
    ``with_row_seed``), which tells identical copies apart; otherwise from a
    hash of the row. Works for ``inner``, ``left``, ``left_semi`` and
    ``left_anti`` joins. ``hot`` (from ``hot_keys``) lets several joins of
    one plan share a single counting pass; a superset of the hot keys is fine.
    """
    if how not in ("inner", "left", "left_outer", "leftouter", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    salts = SALTS if salts is None else salts
    hot = F.broadcast(hot if hot is not None else hot_keys(left, keys))
    basis = [F.col(ROW_SEED)] if ROW_SEED in left.columns else [F.col(c) for c in left.columns]
    spread = F.pmod(F.xxhash64(*basis), F.lit(salts)).cast("int")
    salted_left = left.join(hot, keys, "left").select(
        *left.columns,
        F.when(_any_null(keys) | F.col("_hot").isNotNull(), spread).otherwise(F.lit(0)).alias("_salt"),
    )
    every_salt = F.sequence(F.lit(0), F.lit(salts - 1))
    salted_right = right.join(hot, keys, "left").select(
        *right.columns,
        F.explode(F.when(F.col("_hot").isNotNull(), every_salt).otherwise(F.array(F.lit(0)))).alias("_salt"),
    )
    joined = salted_left.join(salted_right, keys + ["_salt"], how).drop("_salt")
    # Column order of a plain join(on=keys): keys, then the other columns.
    return joined.select(*keys, *[c for c in joined.columns if c not in keys])


def with_row_seed(df: DataFrame) -> DataFrame:
    """``df`` with a ``ROW_SEED`` column that differs between identical rows.

    Add it right after a scan: there each task reads a fixed file split in a
    fixed order, so the seed is the same when a task is retried.
    """
    return df.withColumn(ROW_SEED, F.monotonically_increasing_id())
