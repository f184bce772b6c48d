"""The best documents for each item of a list of queries, by their shared terms.

Only the terms of the items matter for a score, together with one number that
stands for the document's length. Documents are reduced to that: how often each
item term occurs, and the length norm. Those that agree in both form a class,
which is scored once. Of the best classes, the members with the smallest ids
are listed.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clientela.llm.words import split_words, text_chunks
from clientela.session import materialize, new_work_dir

BEST = 20
# Share of a document's length that counts against it, in hundredths, and how late further occurrences of a term stop to count.
LENGTH_SHARE = 25
SATURATION = 12
# Items are searched for in blocks of about this many characters, each in its own pass.
BLOCK_CHARS = 1_000_000
# Scores of so many pairs of class and item are held at a time.
PAIRS = 2_000_000

# Terms are made of ASCII letters and digits and of all characters beyond ASCII, whose UTF-8 holds no ASCII bytes.
PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
CLASS = ["norm", "terms", "counts"]


def split_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """``(row, code, distinct)`` of every term in ``texts``, in order, with A-Z in lower case; NULL texts have none."""
    texts = pa.concat_arrays([pc.fill_null(texts, "").cast(pa.large_string())])
    _, offsets, data = texts.buffers()
    plain = pa.py_buffer(data.to_pybytes().translate(PLAIN) if data else b"")
    return split_words(pa.Array.from_buffers(pa.large_string(), len(texts), [None, offsets, plain], offset=texts.offset))


def _reduce(vocabulary):
    """Each document's number of terms, and how often it holds each term of the items."""

    def reduce(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(vocabulary.value, pa.large_string())
        for chunk in text_chunks(batches):
            row, code, distinct = split_terms(chunk["text"])
            term = pc.fill_null(pc.index_in(distinct, known), -1).to_numpy(zero_copy_only=False).astype(np.int64)[code]
            pairs, counts = np.unique(row[term >= 0] * len(known) + term[term >= 0], return_counts=True)
            edges = pa.array(np.searchsorted(pairs, np.arange(chunk.num_rows + 1) * len(known)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    chunk["id"], pa.array(np.bincount(row, minlength=chunk.num_rows)),
                    pa.ListArray.from_arrays(edges, pa.array(pairs % max(1, len(known)), pa.int32())),
                    pa.ListArray.from_arrays(edges, pa.array(counts, pa.int64())),
                ],
                ["id", "n_terms", "terms", "counts"],
            )

    return reduce


class ItemTerms:
    """Which items hold each term, how often, and what the term weighs."""

    def __init__(self, terms_of_items: list[Counter], weights: list[int]):
        self.n_items = len(terms_of_items)
        self.weights = np.array(weights, np.int64)
        holders: list[list[tuple[int, int]]] = [[] for _ in weights]
        for item, terms in enumerate(terms_of_items):
            for term, times in terms.items():
                holders[term].append((item, times))
        self.holders = [np.array(h, np.int64).reshape(-1, 2).T for h in holders]

    def scores(self, classes: pa.RecordBatch) -> np.ndarray:
        """The score of each of ``classes`` for each item."""
        row = pc.list_parent_indices(classes["terms"]).to_numpy(zero_copy_only=False)
        term, count = (pc.list_flatten(classes[c]).to_numpy(zero_copy_only=False) for c in ("terms", "counts"))
        norm = classes["norm"].to_numpy(zero_copy_only=False)[row]
        value = self.weights[term] * (1_000_000_000 * count // (1000 * count + SATURATION * norm))
        order = np.argsort(term, kind="stable")
        edges = np.flatnonzero(np.r_[len(term) > 0, np.diff(term[order]) != 0, len(term) > 0])
        total = np.zeros((classes.num_rows, self.n_items), np.int64)
        for a, b in zip(edges, edges[1:]):
            items, times = self.holders[term[order[a]]]
            total[row[order[a:b], None], items] += value[order[a:b], None] * times
        return total


def _first_per_item(found: pa.Table) -> pa.Table:
    """The best rows of each item: by score, then by smallest id."""
    item, score, first = (found[c].to_numpy() for c in ("item", "score", "first_id"))
    order = np.lexsort((first, -score, item))
    starts = np.searchsorted(item[order], item[order])
    return found.take(pa.array(order[np.arange(len(order)) - starts < BEST]))


def _score(items):
    """The best classes of a task for every item."""

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = None
        step = max(1, PAIRS // items.value.n_items)
        for batch in batches:
            for a in range(0, batch.num_rows, step):
                part = batch.slice(a, step)
                total = items.value.scores(part)
                # Anything below an item's score at the last place cannot be listed.
                place = min(BEST, part.num_rows)
                least = np.partition(total, part.num_rows - place, axis=0)[part.num_rows - place]
                row, item = np.nonzero((total > 0) & (total >= least))
                columns = {"item": pa.array(item.astype(np.int32)), "score": pa.array(total[row, item])}
                found = pa.table(columns | {c: part[c].take(pa.array(row)) for c in ("first_id", *CLASS)})
                best = _first_per_item(found if best is None else pa.concat_tables([best, found]))
        if best is not None:
            yield from best.combine_chunks().to_batches()

    return score


def _block(documents: DataFrame, items: list, best: int) -> DataFrame:
    """``(item, id, score, rank)`` for the items of one block."""
    spark, work = documents.sparkSession, new_work_dir(documents.sparkSession, "ranked-search")
    row, code, distinct = split_terms(pa.array([i["text"] for i in items], pa.string()))
    terms_of_items = [Counter() for _ in items]
    for item, term in zip(row.tolist(), code.tolist()):
        terms_of_items[item][term] += 1
    bags = materialize(
        documents.mapInArrow(_reduce(spark.sparkContext.broadcast(distinct.to_pylist())), "id long, n_terms long, terms array<int>, counts array<long>"),
        f"{work}/bags",
    )
    all_docs, all_terms = bags.agg(F.expr("count_if(n_terms > 0)"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    held_by = dict(bags.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = [math.floor(1000 * math.log((2 * all_docs + 2) / (2 * held_by.get(t, 0) + 1))) for t in range(len(distinct))]
    norm = F.expr(f"{100 - LENGTH_SHARE} + ({LENGTH_SHARE} * n_terms * {all_docs}L) div {max(1, all_terms)}L")
    bags = bags.where(F.size("terms") > 0).select(F.coalesce("id", F.lit(2**63 - 1)).alias("sort_id"), "id", norm.alias("norm"), "terms", "counts")
    classes = bags.groupBy(*CLASS).agg(F.min("sort_id").alias("first_id"))
    found = classes.mapInArrow(
        _score(spark.sparkContext.broadcast(ItemTerms(terms_of_items, weights))),
        "item int, score long, first_id long, norm long, terms array<int>, counts array<long>",
    )
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "first_id"))
    found = materialize(found.withColumn("place", place).where(F.col("place") <= best), f"{work}/classes")
    # At most BEST classes per item of a bounded block.
    chosen = F.broadcast(found.select(*CLASS).distinct())
    place = F.row_number().over(Window.partitionBy(*CLASS).orderBy("sort_id"))
    members = bags.join(chosen, CLASS).withColumn("place", place).where(F.col("place") <= best).drop("place")
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "sort_id"))
    return found.drop("place").join(members, CLASS).withColumn("rank", place).where(F.col("rank") <= best).select("item", "id", "score", "rank")


def best_documents(documents: DataFrame, items: DataFrame, best: int = BEST, id_column: str = "doc_id") -> DataFrame:
    """``(item_id, rank, id, score)``: the ``best`` documents (at most 20) of each row of ``items``, by their shared terms.

    A term is a run of ASCII letters, digits and characters beyond ASCII. It
    weighs more the fewer documents hold it, counts less with every further
    occurrence, and less in longer documents. Equal scores are ordered by id,
    which must be an integer; NULL ids come last. Only scores above 0 are
    listed, so NULL, empty and termless texts never appear. Repeated items give
    repeated results, and each repeated document has a rank of its own.
    """
    spark = documents.sparkSession
    if not 0 < best <= BEST:
        raise ValueError(f"best must lie between 1 and {BEST}")
    docs = documents.select(F.col(id_column).cast("long").alias("id"), "text")
    items = items.select("item_id", "text").where(F.col("text").isNotNull())
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    kind = items.schema["item_id"].dataType.simpleString()
    results = spark.createDataFrame([], f"item_id {kind}, rank int, {id_column} long, score long")
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        if rows:
            names = F.broadcast(spark.createDataFrame([(n, r["item_id"]) for n, r in enumerate(rows)], f"item int, item_id {kind}"))
            ranked = _block(docs, rows, best).join(names, "item")
            results = results.unionByName(ranked.select("item_id", "rank", F.col("id").alias(id_column), "score"))
    return results
