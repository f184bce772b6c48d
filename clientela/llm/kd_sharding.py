"""Shards of near-equal bytes, by recursive splits of the documents' metadata space.

Each node of the tree is cut across its widest dimension, at the weighted
median: the point where the bytes on both sides are in proportion to the
shards to be made there. Medians come from histograms that Spark sums up and
that close in on the cut, so no task sorts a node's documents.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientela.session import materialize, new_work_dir

# A place along a dimension: its value in the upper half, a hash of the row in the lower.
VALUE_BITS, TIE_BITS = 30, 30
# A histogram resolves so many bits at a time.
BIN_BITS = 12
# Shards are numbered in so many blocks each, side by side.
BLOCKS = 64


@dataclass
class Node:
    """Documents still to be split into ``shards`` shards, from number ``first`` on."""

    first: int
    shards: int
    dimension: str = ""
    prefix: int = 0
    below: int = 0
    goal: float = 0.0


def _place(value: Column, low: float, high: float, tie: Column) -> Column:
    """``value`` within its range, NULL first, as an integer that orders the rows strictly."""
    top = 2**VALUE_BITS - 1
    scaled = F.coalesce(F.floor((value - low) / max(high - low, 1e-300) * (top - 1)) + 1, F.lit(0))
    return F.shiftleft(F.least(F.lit(top), scaled).cast("long"), TIE_BITS) + tie


def _find_cuts(rows: DataFrame, nodes: list[Node]) -> None:
    """Set ``prefix`` of each node to the place where its cut lies."""
    bits, open_ = VALUE_BITS + TIE_BITS, nodes
    while bits and open_:
        step = min(BIN_BITS, bits)
        at = F.lit(None).cast("long")
        for node in open_:
            place = F.col(node.dimension)
            inside = (F.col("shard") == node.first) & (F.shiftright(place, bits) == node.prefix)
            at = F.when(inside, F.shiftright(place, bits - step)).otherwise(at)
        # At most 2 ** BIN_BITS bins for each node.
        bins: dict[int, list] = {}
        for r in rows.select("shard", "size", at.alias("bin")).where("bin is not null").groupBy("shard", "bin").agg(F.sum("size").alias("size")).collect():
            bins.setdefault(r["shard"], []).append((r["bin"], r["size"]))
        bits -= step
        for node in open_:
            for place, size in sorted(bins.get(node.first, [])):
                node.prefix = place
                # A bin of one row goes to the side that brings the cut nearer to its goal.
                if node.below + (size if bits else size / 2) > node.goal:
                    break
                node.below += size
            else:
                node.prefix += 1
        open_ = [n for n in open_ if n.first in bins]
        for node in nodes:
            if node not in open_:
                node.prefix <<= step
    for node in nodes:
        node.prefix <<= bits


def kd_shards(documents: DataFrame, dimensions: dict[str, Column], size: Column, shards: int | None = None, target_bytes: int | None = None) -> DataFrame:
    """``documents`` with ``shard`` (from 0) and ``slot`` (from 0 within the shard, without gaps).

    ``dimensions`` are numeric columns, ``size`` the bytes of a row. Either the
    number of ``shards`` is given, or the ``target_bytes`` that each should
    reach. Sizes differ by about the size of a document. NULL dimensions come
    before all values; rows with equal metadata are told apart by a hash, so a
    large group of copies can be cut too. An empty table gives an empty result.
    Columns of the input named ``shard`` or ``slot`` are replaced.
    """
    work = new_work_dir(documents.sparkSession, "kd-shards")
    kept = [c for c in documents.columns if c.lower() not in ("shard", "slot")]
    names = [f"_dimension_{i}" for i in range(len(dimensions))]
    rows = materialize(
        documents.select(
            *kept, size.cast("long").alias("_size"), F.monotonically_increasing_id().alias("_row"),
            *(value.cast("double").alias(name) for name, value in zip(names, dimensions.values())),
        ),
        f"{work}/rows",
    )
    ranges = rows.agg(F.sum("_size"), *(f(n) for n in names for f in (F.min, F.max))).first()
    total = ranges[0] or 0
    shards = shards or max(1, round(total / target_bytes))
    tie = F.xxhash64("_row").bitwiseAND(2**TIE_BITS - 1)
    places = rows.select(
        "_row", F.col("_size").alias("size"), F.lit(0).alias("shard"),
        *(_place(F.col(n), ranges[2 * i + 1] or 0.0, ranges[2 * i + 2] or 0.0, tie).alias(n) for i, n in enumerate(names)),
    )
    value = lambda place: F.shiftright(place, TIE_BITS)
    nodes, level = [Node(0, shards)], 0
    while nodes := [n for n in nodes if n.shards > 1]:
        spreads = {
            r["shard"]: r
            for r in places.groupBy("shard").agg(F.sum("size").alias("size"), *((value(F.max(n)) - value(F.min(n))).alias(n) for n in names)).collect()
        }
        nodes = [n for n in nodes if n.first in spreads]
        for node in nodes:
            spread = spreads[node.first]
            node.dimension = max(names, key=lambda n: spread[n])
            node.goal = spread["size"] * (node.shards // 2) / node.shards
        _find_cuts(places, nodes)
        children = []
        cut = F.lit(0)
        for node in nodes:
            left = node.shards // 2
            cut = F.when((F.col("shard") == node.first) & (F.col(node.dimension) >= node.prefix), left).otherwise(cut)
            children += [Node(node.first, left), Node(node.first + left, node.shards - left)]
        # Written once a level, so the tree's conditions do not pile up.
        level += 1
        places = materialize(places.withColumn("shard", F.col("shard") + cut), f"{work}/level-{level}")
        nodes = children

    numbered = places.select("_row", F.col("shard").cast("int"), F.pmod(F.xxhash64("_row"), F.lit(BLOCKS)).alias("block"))
    # One row per shard and block.
    starts = numbered.groupBy("shard", "block").count().select(
        "shard", "block", (F.sum("count").over(Window.partitionBy("shard").orderBy("block")) - F.col("count")).alias("start")
    )
    within = F.row_number().over(Window.partitionBy("shard", "block").orderBy("_row")) - 1
    slots = numbered.withColumn("within", within).join(F.broadcast(starts), ["shard", "block"])
    return rows.join(slots.select("_row", "shard", (F.col("start") + F.col("within")).alias("slot")), "_row").select(
        *kept, "shard", "slot"
    )
