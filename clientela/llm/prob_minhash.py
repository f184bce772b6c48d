"""Near-duplicate classes of documents, by ProbMinHash and exact verification.

A document is the weighted set of its five-word shingles. Each shingle sends
arrivals of a Poisson process, at a rate equal to its weight, to random
registers; a register keeps the shingle that arrives first. Two documents
agree in a register with a probability equal to their probability Jaccard
similarity. Shingles stop sending once they are later than all registers.

Groups of registers (bands) give bucket keys. Equal shingle sets are merged
first. In each bucket the documents are compared with a few of them, until
most share a class; the rest are joined by their rarest shingles. Links need an
exact Jaccard similarity of the distinct shingles at the threshold or above.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clientela.llm.words import hash_words, mix, shingles, split_words, text_chunks
from clientela.operators.components import connected_components
from clientela.operators.sizing import broadcast_if_small
from clientela.session import materialize, new_work_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Lines that one of two near copies repeats lower the weighted similarity, to about 0.6 where the
# distinct shingles have 0.8. At 0.6, all of 64 bands of 4 miss a pair once in 7,000 times.
BANDS, BAND_ROWS = 64, 4
# A shingle is known by this many bits of its hash; the others hold its text's place in a slice.
SHINGLE_BITS = 44


def shingle_counts(texts: pa.Array, n: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(row, shingle, count)`` of the distinct shingles of each text, by row and shingle."""
    row, code, distinct = split_words(texts, fold=True)
    row, hashes = shingles(row, hash_words(distinct)[code], n)
    keys = np.sort((row.astype(np.uint64) << np.uint64(SHINGLE_BITS)) | (hashes >> np.uint64(64 - SHINGLE_BITS)))
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    counts = np.diff(np.r_[first, len(keys)])
    keys = keys[first]
    return (keys >> np.uint64(SHINGLE_BITS)).astype(np.int64), keys & np.uint64(2**SHINGLE_BITS - 1), counts


def registers(row: np.ndarray, items: np.ndarray, weights: np.ndarray, rows: int, m: int) -> np.ndarray:
    """ProbMinHash signature of each weighted set: ``rows`` x ``m`` winning items."""
    times = np.full(rows * m, np.inf)
    winners = np.zeros(rows * m, np.uint64)
    latest = np.full(rows, np.inf)
    clock, step = np.zeros(len(items)), 0
    while len(items):
        draw = mix(items, step)
        clock = clock - np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / weights
        slot = row * m + ((draw & np.uint64(0x7FF)).astype(np.int64) * m >> 11)
        early = clock < latest[row]
        row, items, weights, clock, slot = (x[early] for x in (row, items, weights, clock, slot))
        np.minimum.at(times, slot, clock)
        won = times[slot] == clock
        winners[slot[won]] = items[won]
        if len(row):
            active = row[np.r_[True, row[1:] != row[:-1]]]
            latest[active] = times.reshape(rows, m)[active].max(axis=1)
        step += 1
    return winners.reshape(rows, m)


def _sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        n = chunk.num_rows
        row, items, counts = shingle_counts(chunk["text"])
        weights = 1 + np.log(counts)
        won = registers(row, items, weights, n, BANDS * BAND_ROWS).reshape(n, BANDS, BAND_ROWS)
        keys = np.tile(np.arange(BANDS, dtype=np.uint64), (n, 1))
        for i in range(BAND_ROWS):
            keys = mix(keys * np.uint64(0xD6E8FEB86659FD93) + won[:, :, i])
        digests = []
        for seed in (1, 2):
            sums = np.zeros(n, np.uint64)
            np.add.at(sums, row, mix(items + np.uint64(seed) * counts.astype(np.uint64), seed))
            digests.append(pa.array(sums.view(np.int64)))
        yield pa.RecordBatch.from_arrays(
            [
                chunk["doc_id"], pa.array(np.bincount(row, minlength=n)), *digests,
                pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * BANDS), pa.array(keys.view(np.int64).ravel())),
            ],
            ["doc_id", "n_shingles", "digest_a", "digest_b", "bands"],
        )


def _sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        row, items, _ = shingle_counts(chunk["text"])
        ends = np.r_[0, np.cumsum(np.bincount(row, minlength=chunk.num_rows))].astype(np.int32)
        sets = pa.ListArray.from_arrays(pa.array(ends), pa.array(items.astype(np.int64)))
        yield pa.RecordBatch.from_arrays([chunk["doc_id"], sets], ["doc_id", "shingles"])


def _verified(links: DataFrame, docs: DataFrame, similarity: float, path: str) -> DataFrame:
    """The ``links`` (a, b) between documents that are similar enough, from their whole texts."""
    links = materialize(links, f"{path}-links")
    ids = links.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = _shingle_sets(docs, ids, f"{path}-sets")
    both = links.join(sets.toDF("a", "of_a"), "a").join(sets.toDF("b", "of_b"), "b")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return materialize(
        both.where(shared >= similarity * (F.size("of_a") + F.size("of_b") - shared)).select("a", "b"), f"{path}-verified"
    )


def _shingle_sets(docs: DataFrame, ids: DataFrame, path: str) -> DataFrame:
    """``(doc_id, shingles)`` of the documents named by ``ids``."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.join(broadcast_if_small(ids), "doc_id", "left_semi")
    return materialize(texts.mapInArrow(_sets, f"doc_id {id_type}, shingles array<bigint>").dropDuplicates(["doc_id"]), path)


def _prefix_pairs(open_: DataFrame, docs: DataFrame, similarity: float, path: str) -> DataFrame:
    """All pairs (a, b) of ``open_`` (rep, class) in different classes that can be similar enough.

    Of two such documents, the rarest shingles share at least one, if as many
    are taken from each as may be missing in the other, and one more.
    """
    sets = _shingle_sets(docs, open_.select(F.col("rep").alias("doc_id")), path)
    items = sets.select("doc_id", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    common = items.groupBy("shingle").count().where("count > 1")
    rare_first = Window.partitionBy("doc_id").orderBy(F.coalesce("count", F.lit(1)), "shingle")
    prefix = (
        items.join(common, "shingle", "left").withColumn("rank", F.row_number().over(rare_first))
        .where((F.col("rank") <= F.col("n") - F.ceil(similarity * F.col("n") - 1e-9) + 1) & (F.col("count") > 1))
        .join(open_, F.col("doc_id") == F.col("rep")).select("shingle", "rep", "n", "class", "rank")
    )
    prefix = materialize(prefix, f"{path}-prefix")
    # The first shingle that both have leaves room for no more shared ones than follow it in either.
    room = 1 + F.least(F.col("na") - F.col("ra"), F.col("nb") - F.col("rb"))
    enough = room * (1 + similarity) >= similarity * (F.col("na") + F.col("nb")) - 1e-6
    return (
        prefix.toDF("shingle", "a", "na", "ca", "ra").join(prefix.toDF("shingle", "b", "nb", "cb", "rb"), "shingle")
        .where((F.col("a") < F.col("b")) & (F.col("ca") != F.col("cb")) & enough).select("a", "b").distinct()
    )


def _linked_classes(members: DataFrame, docs: DataFrame, similarity: float, work: str) -> DataFrame | None:
    """``(node, component)`` of the documents in ``members`` (key, rep, n) that have a link.

    In each round, every bucket compares a random document with those that are
    not yet in its class. This joins large groups without comparing all their
    pairs. When a round finds few links, the documents that still share a
    bucket with another class are joined by their rarest shingles, which loses
    no pair. None where no two documents share a bucket.
    """
    links, classes, finished = None, None, False
    for number in itertools.count():
        placed = members.withColumn("class", F.col("rep")) if classes is None else (
            members.join(classes, F.col("rep") == F.col("node"), "left").select("key", "rep", "n", F.coalesce("component", "rep").alias("class"))
        )
        mixed = placed.groupBy("key").agg(F.min("class").alias("x"), F.max("class").alias("y")).where("x < y").select("key")
        left = materialize(placed.join(mixed, "key", "left_semi"), f"{work}/open-{number}")
        rows = left.count()
        if not rows or finished:
            return classes
        finished = number > 0 and 100 * found <= rows
        if finished:
            tried = _prefix_pairs(left.select("rep", "class").distinct(), docs, similarity, f"{work}/rare")
        else:
            drawn = F.min(F.struct(F.xxhash64("rep", F.lit(number)).alias("draw"), "rep", "class", "n")).alias("p")
            one = left.groupBy("key").agg(drawn).select("key", F.col("p.rep").alias("a"), F.col("p.n").alias("na"), F.col("p.class").alias("ca"))
            close = F.least("na", "n") >= similarity * F.greatest("na", "n")
            tried = (
                one.join(left, "key").where((F.col("ca") != F.col("class")) & close)
                .select(F.least("a", "rep").alias("a"), F.greatest("a", "rep").alias("b")).distinct()
            )
        new = _verified(tried, docs, similarity, f"{work}/round-{number}")
        found = new.count()
        links = new if links is None else links.unionByName(new)
        if found or classes is None:
            classes = connected_components(links, "a", "b")


def near_duplicates(documents: DataFrame, similarity: float = SIMILARITY, id_column: str = "doc_id") -> DataFrame:
    """``(id, class_id, n_shingles)``, one row per row of ``documents``.

    Documents linked by a similarity of ``similarity`` or more, directly or
    through others, share a class, named for its smallest id. A-Z is
    lower-cased. A text of one to four words is one shingle. Texts without
    words (NULL, empty, blank) are a class each; rows with a NULL id get a
    NULL class and are compared with nothing; rows that share an id share a
    class.
    """
    spark = documents.sparkSession
    work = new_work_dir(spark, "near-duplicates")
    docs = documents.select(F.col(id_column).alias("doc_id"), "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    sketches = materialize(
        docs.mapInArrow(_sketch, f"doc_id {id_type}, n_shingles long, digest_a long, digest_b long, bands array<bigint>"),
        f"{work}/sketches",
    )
    same = ["n_shingles", "digest_a", "digest_b"]
    groups = materialize(
        sketches.where(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
        .groupBy(*same).agg(F.min("doc_id").alias("rep"), F.first("bands").alias("bands")),
        f"{work}/groups",
    )
    members = groups.select("rep", F.col("n_shingles").alias("n"), F.explode("bands").alias("key"))
    buckets = members.groupBy("key").agg(F.min("rep").alias("low"), F.max("rep").alias("high")).where("low < high")
    shared = materialize(members.join(buckets.select("key"), "key"), f"{work}/shared")
    classes = _linked_classes(shared, docs, similarity, work)

    named = groups.select(*same, F.col("rep").alias("class_id"))
    if classes is not None:
        named = groups.join(classes, F.col("rep") == F.col("node"), "left").select(*same, F.coalesce("component", "rep").alias("class_id"))
    return sketches.join(named, same, "left").select(
        F.col("doc_id").alias(id_column), F.coalesce("class_id", "doc_id").alias("class_id"), "n_shingles"
    )
