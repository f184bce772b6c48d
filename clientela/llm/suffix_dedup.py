"""Removal of long passages that occur more than once, byte for byte.

Every window of ``length`` bytes belongs to an anchor: the stretch of
``ANCHOR`` bytes within it that has the smallest hash. Equal windows have equal
anchors, so only places that share an anchor need to be compared. Neighbouring
windows of one anchor form a segment. Equal segments are counted, not compared;
the different segments of an anchor go to one shard, whose suffix array shows
which of their windows occur elsewhere. Where an anchor has too many of them for
one shard, they are divided, at last into single windows, which are counted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientela.llm.suffix_array import Fingerprints, common_prefixes, suffix_array
from clientela.llm.words import text_chunks
from clientela.operators.sizing import broadcast_if_small, skew_safe_join
from clientela.session import materialize, new_work_dir

LENGTH = 400
ANCHOR = 64
# Bytes that one suffix array holds, on average.
SHARD_BYTES = 1_000_000
# Texts are searched in slices of this size, at about a hundred bytes of memory per byte.
SLICE_BYTES = 1_000_000
# An anchor with more different segments than this is divided by what surrounds it,
# and a part that still has more pieces is divided into windows.
CROWDED = 1_000
# The parts of such an anchor's windows, by how far into a window it begins.
PARTS = 8
# The segments of each anchor are dealt over this many groups when those of single anchors are dropped.
DEALT = 8


def _smallest(hashes: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest of each ``width`` consecutive hashes, the first of equals."""
    keys = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    n = len(keys) - width + 1
    blocks = np.r_[keys, np.full(-len(keys) % width, 2**64 - 1, np.uint64)].reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return (np.minimum(behind[:n], ahead[width - 1 : width - 1 + n]) & np.uint64(0xFFFFFFFF)).astype(np.int64)


def _segments(length: int, anchor: int):
    """Rows ``(uid, start, windows, at, anchor, digest)``: the segments of each text."""

    def segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, size=SLICE_BYTES):
            sizes = pc.binary_length(chunk["text"]).to_numpy().astype(np.int64)
            bounds = np.r_[0, np.cumsum(sizes)]
            data = np.frombuffer(b"".join(chunk["text"].to_pylist()), np.uint8)
            if len(data) < length:
                continue
            prints = Fingerprints(data)
            grams = prints.of(np.arange(len(data) - anchor + 1), anchor)
            chosen = _smallest(grams, length - anchor + 1)
            # Windows that lie within one text.
            left = np.repeat(bounds[1:], sizes)[: len(chosen)] - np.arange(len(chosen))
            inside = np.flatnonzero(left >= length)
            if not len(inside):
                continue
            new = np.r_[True, (np.diff(inside) > 1) | (np.diff(chosen[inside]) != 0)]
            first = inside[new]
            windows = np.diff(np.r_[np.flatnonzero(new), len(inside)])
            at, row = chosen[first], np.searchsorted(bounds, first, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [
                    chunk["uid"].take(pa.array(row)), pa.array(first - bounds[row]), pa.array(windows), pa.array(at - first),
                    *(pa.array(x.view(np.int64)) for x in (grams[at], prints.of(first, windows + length - 1))),
                ],
                ["uid", "start", "windows", "at", "anchor", "digest"],
            )

    return segments


def _cut_segments(length: int, anchor: int):
    """Join texts with the segments wanted from them; crowded anchors give up to ``PARTS`` parts each."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = -(-(length - anchor + 1) // PARTS)
        for chunk in text_chunks(batches):
            rows = []
            for uid, text, wanted in zip(chunk["uid"].to_pylist(), chunk["text"].to_pylist(), chunk["wanted"].to_pylist()):
                for s in wanted:
                    a, at, last = s["start"], s["start"] + s["at"], s["start"] + s["windows"] - 1
                    if not s["crowded"]:
                        rows.append((s["anchor"], uid, a, text[a : last + length]))
                        continue
                    # A window that begins i bytes before the anchor holds all of its part's core.
                    for part in range(PARTS):
                        low, high = max(a, at - (part + 1) * step + 1), min(last, at - part * step)
                        if low <= high:
                            core = text[at - part * step : at - (part + 1) * step + 1 + length]
                            rows.append((hash_bytes(core, part), uid, low, text[low : high + length]))
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                ["anchor", "uid", "start", "bytes"],
            )

    return cut


def hash_bytes(data: bytes, seed: int) -> int:
    return int(pd.util.hash_array(np.array([data], object), hash_key=f"{seed:016d}", categorize=False).view(np.int64)[0])


def _windows(length: int):
    """Rows ``(anchor, uid, start, digest)``: every window of each piece."""

    def windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, "bytes", size=SLICE_BYTES):
            sizes = pc.binary_length(chunk["bytes"]).to_numpy().astype(np.int64)
            counts = sizes - length + 1
            piece = np.repeat(np.arange(len(sizes)), counts)
            own = np.arange(len(piece)) - (np.cumsum(counts) - counts)[piece]
            prints = Fingerprints(np.frombuffer(b"".join(chunk["bytes"].to_pylist()), np.uint8))
            digests = prints.of((np.cumsum(sizes) - sizes)[piece] + own, length)
            at = pa.array(piece)
            yield pa.RecordBatch.from_arrays(
                [chunk["anchor"].take(at), chunk["uid"].take(at), pa.array(chunk["start"].to_numpy()[piece] + own), pa.array(digests.view(np.int64))],
                ["anchor", "uid", "start", "digest"],
            )

    return windows


def _repeats(length: int):
    """Stretches ``(uid, start, end)`` whose windows occur elsewhere in the shard."""

    def repeats(shard: pa.Table) -> pa.Table:
        pieces = shard["bytes"].to_pylist()
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        starts = np.cumsum(sizes + 1) - sizes - 1
        # A 1 after each segment and a 0 at the end; no window that counts holds either.
        text = np.frombuffer(b"\x00".join(pieces) + b"\x00", np.uint8).astype(np.int64) + 2
        text[starts + sizes] = 1
        text = np.r_[text, 0]
        order = suffix_array(text)
        shared = common_prefixes(text, order, least=length)
        repeated = shared >= length
        repeated[order[:-1]] |= shared[order[1:]] >= length
        piece = np.repeat(np.arange(len(pieces)), sizes + 1)
        own = np.arange(len(piece)) - starts[piece]
        hits = np.flatnonzero(repeated[: len(piece)] & (own + length <= sizes[piece]))
        new = np.r_[True, (np.diff(hits) > 1) | (np.diff(piece[hits]) != 0)] if len(hits) else np.zeros(0, bool)
        first, last = hits[new], hits[np.r_[new[1:], True]] if len(hits) else hits
        base = shard["start"].to_numpy()[piece[first]]
        return pa.table({
            "uid": shard["uid"].to_numpy()[piece[first]], "start": base + own[first], "end": base + own[last] + length,
        })

    return repeats


def _remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        kept, spans = [], []
        for text, found in zip(chunk["text"].to_pylist(), chunk["found"].to_pylist()):
            merged: list[dict] = []
            for s in sorted(found, key=lambda s: s["start"]):
                if merged and s["start"] <= merged[-1]["end"]:
                    merged[-1]["end"] = max(merged[-1]["end"], s["end"])
                else:
                    merged.append(dict(s))
            edges = [0, *(e for s in merged for e in (s["start"], s["end"])), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            spans.append(merged)
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays([chunk["doc_id"], pa.array(kept, pa.binary()), pa.array(spans, span)], ["doc_id", "kept", "removed"])


def _flag(texts: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """``texts`` with a column ``name`` that tells whether ``ids`` has their ``uid``.

    The ids are broadcast as bitmaps, which take a bit for each text, so that
    no text has to move to learn it.
    """
    bucket, place = F.bitmap_bucket_number("uid"), F.bitmap_bit_position("uid")
    bits = (
        ids.select(bucket.alias("bucket"), place.alias("place")).repartition("bucket")
        .groupBy("bucket").agg(F.bitmap_construct_agg("place").alias("bits"))
    )
    byte = F.conv(F.hex(F.substring("bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = byte.bitwiseAND(F.element_at(F.array(*(F.lit(1 << k) for k in range(8))), (place % 8 + 1).cast("int"))) != 0
    return (
        texts.join(F.broadcast(bits), bucket == F.col("bucket"), "left")
        .select(*texts.columns, F.coalesce(is_set, F.lit(False)).alias(name))
    )


def without_repeats(documents: DataFrame, length: int = LENGTH, anchor: int = ANCHOR, id_column: str = "doc_id") -> DataFrame:
    """``(id, kept, removed)``, one row per row of ``documents``.

    ``removed`` lists the stretches ``(start, end)``, in bytes of the UTF-8
    text, that are covered by any ``length`` bytes that also start anywhere
    else, in the same text or another; ``kept`` is what is left. All is judged
    on the input, so every copy of a passage goes. NULL texts are empty. Ids
    may be NULL or repeated; equal rows are copies of each other.

    Lists of stretches and anchors are merged with what they belong to, never
    broadcast: they grow with the texts, and take far more memory than their
    files, by which Spark would choose.
    """
    spark = documents.sparkSession
    work = new_work_dir(spark, "repeats")
    id_type = documents.schema[id_column].dataType.simpleString()
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    texts = materialize(
        documents.select(F.monotonically_increasing_id().alias("uid"), F.col(id_column).alias("doc_id"), text.alias("text"))
        .withColumn("digest", F.when(F.octet_length("text") >= length, F.unhex(F.sha2("text", 256)))),
        f"{work}/texts", "zstd",
    )
    # Whole copies need no comparison: each is removed, and one of them stands for all.
    digests = texts.where("digest IS NOT NULL").select("uid", "digest")
    copied = digests.groupBy("digest").agg(F.min("uid").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    copies = materialize(digests.join(broadcast_if_small(copied), "digest").select("uid", "first"), f"{work}/copies")

    every = materialize(
        _flag(texts, copies.where("uid != first"), "again").where("NOT again").select("uid", "text")
        .mapInArrow(_segments(length, anchor), "uid long, start long, windows long, at long, anchor long, digest long"),
        f"{work}/every", "zstd",
    )
    # Most anchors occur once, and nothing repeats their windows.
    common = every.groupBy("anchor").count().where("count > 1").select(
        F.col("anchor").alias("found"), F.explode(F.sequence(F.lit(0), F.lit(DEALT - 1))).alias("group")
    )
    group = F.pmod(F.xxhash64("uid", "start"), F.lit(DEALT)).cast("int")
    segments = materialize(
        every.join(common.hint("merge"), (F.col("anchor") == F.col("found")) & (group == F.col("group")), "left_semi"),
        f"{work}/segments", "zstd",
    )
    same = ["anchor", "digest"]
    kinds = materialize(
        segments.groupBy(*same).agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("uid", "start", "windows", "at")).alias("one")),
        f"{work}/kinds", "zstd",
    )
    again = kinds.where("n > 1").select(*same)
    counted = segments.join(again, same, "left_semi").select("uid", "start", (F.col("start") + F.col("windows") + length - 1).alias("end"))
    shared = kinds.groupBy("anchor").count().where("count > 1").select("anchor", (F.col("count") > CROWDED).alias("crowded"))
    # Every window of a counted segment is known to be repeated, but others may still repeat it.
    wanted = materialize(
        kinds.join(shared, "anchor").select("one.uid", F.struct("anchor", "one.start", "one.windows", "one.at", "crowded").alias("segment"))
        .groupBy("uid").agg(F.collect_list("segment").alias("wanted")),
        f"{work}/wanted", "zstd",
    )
    pieces = materialize(
        _flag(texts, wanted, "cut").where("cut").select("uid", "text").join(wanted.hint("merge"), "uid")
        .mapInArrow(_cut_segments(length, anchor), "anchor long, uid long, start long, bytes binary"),
        f"{work}/pieces", "zstd",
    )
    crowds = materialize(pieces.groupBy("anchor").count().where(F.col("count") > CROWDED).select("anchor"), f"{work}/crowds")
    if not crowds.isEmpty():
        crowds = broadcast_if_small(crowds)
        windows = materialize(
            pieces.join(crowds, "anchor", "left_semi").select("anchor", "uid", "start", "bytes")
            .mapInArrow(_windows(length), "anchor long, uid long, start long, digest long"),
            f"{work}/windows",
        )
        repeated = windows.groupBy(*same).count().where("count > 1").select(*same)
        single = skew_safe_join(windows, repeated, same, "left_semi")
        counted = counted.unionByName(single.select("uid", "start", (F.col("start") + length).alias("end")))
        pieces = pieces.join(crowds, "anchor", "left_anti")
    shards = 1 + (pieces.agg(F.sum(F.octet_length("bytes"))).first()[0] or 0) // SHARD_BYTES
    compared = (
        pieces.withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(shards))).groupBy("shard")
        .applyInArrow(_repeats(length), "uid long, start long, end long")
    )
    found = materialize(
        counted.unionByName(compared).groupBy("uid").agg(F.collect_list(F.struct("start", "end")).alias("found")), f"{work}/found"
    )
    marked = _flag(_flag(texts, copies, "whole"), found, "partly")
    span = "array<struct<start: bigint, end: bigint>>"
    # Only texts that lose a part of themselves are brought together with their stretches.
    cut = (
        marked.where("partly AND NOT whole").select("uid", "doc_id", "text").join(found.hint("merge"), "uid").select("doc_id", "text", "found")
        .mapInArrow(_remove, f"doc_id {id_type}, kept binary, removed {span}")
    )
    all_of_it = F.array(F.struct(F.lit(0).alias("start"), F.octet_length("text").alias("end"))).cast(span)
    others = marked.where("whole OR NOT partly").select(
        "doc_id", F.when(F.col("whole"), F.lit(b"")).otherwise(F.col("text")).alias("kept"),
        F.when(F.col("whole"), all_of_it).otherwise(F.array().cast(span)).alias("removed"),
    )
    return others.unionByName(cut).withColumnRenamed("doc_id", id_column)
