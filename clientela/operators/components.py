"""Connected components of an edge list, by alternating star contractions.

A round links every node's larger neighbours, and then its smaller ones, to
the smallest node it can see. The edge list shrinks towards one star per
component, in a number of rounds logarithmic in the longest chain. Each round
is written to the shared folder, which cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientela.operators.sizing import skew_safe_join
from clientela.session import materialize, new_work_dir
from clientela.sources import fs


def _towards_smallest(pairs: DataFrame, scope: list[str]) -> DataFrame:
    """``pairs`` (u, v) with ``low``, the smallest of ``u`` and its listed neighbours."""
    low = pairs.groupBy(*scope, "u").agg(F.least(F.col("u"), F.min("v")).alias("low"))
    return skew_safe_join(pairs, low, [*scope, "u"], "inner")


def _round(edges: DataFrame, scope: list[str]) -> DataFrame:
    """One contraction of ``edges`` (scope..., u, v) with ``u > v``."""
    both = edges.unionByName(edges.select(*scope, F.col("v").alias("u"), F.col("u").alias("v")))
    larger = (
        _towards_smallest(both, scope)
        .where(F.col("v") > F.col("u"))
        .select(*scope, F.col("v").alias("u"), F.col("low").alias("v"))
        .distinct()
    )
    seen = _towards_smallest(larger, scope)
    return (
        seen.select(*scope, F.explode(F.array("u", "v")).alias("u"), F.col("low").alias("v"))
        .where(F.col("u") > F.col("v"))
        .distinct()
    )


def connected_components(edges: DataFrame, a: str, b: str, scope: list[str] | None = None) -> DataFrame:
    """``(scope..., node, component)`` for every node of an edge between two different nodes.

    ``component`` is the smallest node of the component; nodes without such an
    edge do not appear. Edges with a NULL end are ignored, repeated edges and
    either direction count once. ``scope`` columns (a tenant, say) separate
    graphs whose node ids may clash.
    """
    scope = scope or []
    spark = edges.sparkSession
    work = new_work_dir(spark, "components")
    start = edges.where(F.col(a) != F.col(b)).select(
        *scope, F.greatest(a, b).alias("u"), F.least(a, b).alias("v")
    )
    current = materialize(start.distinct(), f"{work}/round-0")
    state = _fingerprint(current)
    n = 0
    while state[0]:
        n += 1
        current = materialize(_round(current, scope), f"{work}/round-{n}")
        fs.delete_tree(spark, f"{work}/round-{n - 1}")
        previous, state = state, _fingerprint(current)
        if state == previous:
            break
    leaves = current.select(*scope, F.col("u").alias("node"), F.col("v").alias("component"))
    roots = current.select(*scope, F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return leaves.unionByName(roots)


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and an order-free checksum: equal only when a round changed nothing."""
    mixed = F.xxhash64(*edges.columns).cast("decimal(20,0)")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(mixed)).first())
