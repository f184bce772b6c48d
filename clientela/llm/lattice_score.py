"""Document likelihood under a unigram model of subword pieces.

Every way to cut a word into pieces of a given vocabulary counts: the word's
probability is the sum over all cuts of the product of the pieces'
probabilities, found by a forward recursion in log space. Pieces never span
two words, so a text's log probability is the sum over its words plus that of
its end. The pieces come from a public vocabulary file; their probabilities
are their relative frequencies when the vocabulary's own tokenizer cuts the
training texts. A word of the training texts has one more cut, the uncut word,
weighted by its discounted count; the discounts weigh all other cuts.

Words repeat, so the recursion runs once for each distinct word. The most
frequent words are then looked up in memory while the texts are read; the
rest meet their scores in a join.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientela.llm.words import split_words, text_chunks
from clientela.session import materialize, new_work_dir

WORD_START = "▁"
END = "</s>"
# Added to each piece's count, so that every piece has a probability.
SMOOTHING = 0.1
# Taken off the count of each training word and given to the cuts into pieces.
DISCOUNT = 0.75
# Words that hold at least one in so many of all tokens are looked up in
# memory. By that rule there can be no more of them than this number.
FREQUENT_WORDS = 200_000


class PieceLattice:
    """Forward recursion over all cuts of many words at once.

    ``scores`` maps pieces to natural-log probabilities. A character that is
    no piece itself can be spelled in UTF-8 byte pieces.
    """

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        # Texts are folded before they get here, so pieces with A-Z cannot occur.
        usable = [p for p in scores if not any("A" <= c <= "Z" for c in p) and not p.startswith("<")]
        self.longest = max(map(len, usable), default=1)
        codes = np.zeros((len(usable), self.longest), np.uint64)
        for i, piece in enumerate(usable):
            codes[i, : len(piece)] = [ord(c) for c in piece]
        keys = np.zeros(len(usable), np.uint64)
        for i in range(self.longest):
            keys = np.where(codes[:, i] > 0, self._extend(keys, codes[:, i]), keys)
        order = np.argsort(keys)
        self.keys = np.r_[keys[order], np.uint64(2**64 - 1)]
        self.values = np.r_[np.array([scores[p] for p in usable])[order], -np.inf]

    @staticmethod
    def _extend(keys: np.ndarray, codes: np.ndarray) -> np.ndarray:
        return (keys ^ codes) * np.uint64(0x9E3779B97F4A7C15) ^ (keys >> np.uint64(29))

    def _found(self, keys: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.keys[:-1], keys)
        return np.where(self.keys[at] == keys, self.values[at], -np.inf)

    def _spelled(self, codes: np.ndarray) -> np.ndarray:
        distinct, at = np.unique(codes, return_inverse=True)
        bytes_of = [chr(c).encode("utf-8", "replace") for c in distinct.tolist()]
        return np.array([sum(self.scores[f"<0x{b:02X}>"] for b in x) for x in bytes_of])[at].reshape(codes.shape)

    def log_probs(self, words: list[str]) -> np.ndarray:
        """Natural log of each word's probability, summed over all its cuts into pieces."""
        out = np.zeros(len(words))
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        for n in np.unique(lengths).tolist():
            rows = np.flatnonzero(lengths == n)
            joined = "".join(WORD_START + words[i] for i in rows.tolist())
            text = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32).reshape(-1, n + 1).T.astype(np.uint64)
            out[rows] = self._forward(text)
        return out

    def _forward(self, text: np.ndarray) -> np.ndarray:
        """``text`` holds one word per column, one character per row."""
        n, longest = len(text), min(self.longest, len(text))
        # Row i of forward is the log weight of all cuts of the first i characters.
        forward = np.full((n + 1, text.shape[1]), -np.inf)
        forward[0] = 0.0
        for start in range(n):
            keys = np.zeros(text.shape[1], np.uint64)
            for end in range(start + 1, min(n, start + longest) + 1):
                keys = self._extend(keys, text[end - 1])
                score = self._found(keys)
                if end == start + 1 and np.isinf(score).any():
                    score = np.where(np.isinf(score), self._spelled(text[start]), score)
                hit = np.flatnonzero(score > -np.inf)
                forward[end, hit] = np.logaddexp(forward[end, hit], forward[start, hit] + score[hit])
        return forward[n]


def _distinct_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        row, code, distinct = split_words(chunk["text"], fold=True)
        learn = chunk["learn"].to_numpy(zero_copy_only=False)[row]
        yield pa.RecordBatch.from_arrays(
            [distinct.cast(pa.string()), pa.array(np.bincount(code[learn], minlength=len(distinct))), pa.array(np.bincount(code, minlength=len(distinct)))],
            ["word", "seen", "total"],
        )


def _piece_counter(model: bytes):
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
        counts = np.zeros(tokenizer.vocab_size())
        for batch in batches:
            seen = batch["seen"].to_numpy()
            cuts = tokenizer.encode(batch["word"].to_pylist(), num_threads=1)
            lengths = np.fromiter(map(len, cuts), np.int64, len(cuts))
            ids = np.fromiter((i for cut in cuts for i in cut), np.int64, lengths.sum())
            counts += np.bincount(ids, np.repeat(seen, lengths), len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["piece", "n"])

    return count


def piece_scores(words: DataFrame, model: bytes, texts: int) -> dict[str, float]:
    """Natural-log probability of each piece of the vocabulary, learned from ``words`` (word, seen).

    ``texts`` is the number of training texts, each of which ends once. The
    result has one entry per piece, however large the corpus.
    """
    tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
    counted = words.where("seen > 0").mapInArrow(_piece_counter(model), "piece long, n double")
    counts = Counter({r["piece"]: r["n"] for r in counted.groupBy("piece").agg(F.sum("n").alias("n")).collect()})
    counts[tokenizer.eos_id()] = texts
    total = sum(counts.values()) + SMOOTHING * tokenizer.vocab_size()
    return {tokenizer.id_to_piece(i): math.log((counts[i] + SMOOTHING) / total) for i in range(tokenizer.vocab_size())}


def _scorer(pieces: dict[str, float], train_tokens: int, train_words: int):
    lattice = PieceLattice(pieces)
    unseen = math.log(max(1, DISCOUNT * train_words) / max(1, train_tokens))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = np.maximum(batch["seen"].to_numpy() - DISCOUNT, 0) / max(1, train_tokens)
            with np.errstate(divide="ignore"):
                found = np.logaddexp(np.log(whole), unseen + lattice.log_probs(batch["word"].to_pylist()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found / math.log(10))], [*batch.schema.names, "score"])

    return score


def _document_parts(frequent, end: tuple[int, float], train_tokens: int, train_words: int):
    """For each text one row with the sums over its end and frequent words, and one per other word."""
    scale = train_tokens + train_words + 1

    def parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = frequent.value
        known_words = table["word"].combine_chunks()
        seen = np.r_[table["seen"].to_numpy(), 0]
        scores = np.r_[table["score"].to_numpy(), 0.0]
        base = np.log10((seen + 1) / scale)
        for chunk in text_chunks(batches):
            row, code, distinct = split_words(chunk["text"], fold=True)
            place = pc.fill_null(pc.index_in(distinct.cast(pa.string()), known_words), len(known_words)).to_numpy()
            at, n = place[code], chunk.num_rows
            hit = at < len(known_words)
            sums = [np.bincount(row[hit], x[at[hit]], n) for x in (base, scores)]
            rare, times = np.unique(row[~hit] * len(distinct) + code[~hit], return_counts=True)
            owner, word = np.divmod(rare, max(1, len(distinct)))
            uid, none = chunk["uid"], len(times)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.concat_arrays([uid, uid.take(pa.array(owner))]),
                    pa.concat_arrays([chunk["doc_id"], pa.nulls(none, chunk["doc_id"].type)]),
                    pa.concat_arrays([chunk["learn"], pa.nulls(none, pa.bool_())]),
                    # No word holds a space, so these keys match nothing and spread evenly.
                    pa.concat_arrays([pc.binary_join_element_wise(" ", uid.cast(pa.string()), ""), distinct.take(pa.array(word)).cast(pa.string())]),
                    pa.array(np.r_[np.zeros(n, np.int64), times]),
                    pa.array(np.r_[np.bincount(row, minlength=n) + 1, np.zeros(none, np.int64)]),
                    pa.array(np.r_[np.bincount(row[hit & (seen[at] > 0)], minlength=n) + (end[0] > 0), np.zeros(none, np.int64)]),
                    pa.array(np.r_[sums[0] + math.log10((end[0] + 1) / scale), np.zeros(none)]),
                    pa.array(np.r_[sums[1] + end[1], np.zeros(none)]),
                ],
                ["uid", "doc_id", "learn", "word", "times", "n_tokens", "n_known", "base_score", "score"],
            )

    return parts


def lattice_scores(documents: DataFrame, learn: Column, vocabulary: str, id_column: str = "doc_id") -> DataFrame:
    """Log10 probability of each whole text under the piece model and a word-count baseline.

    ``learn`` marks the texts to learn from (NULL: not); ``vocabulary`` is the
    path of a SentencePiece model with byte pieces, read once by the driver.
    A-Z is lower-cased; tokens are the words and one end per text.

    Returns one row per row of ``documents``, repeated ids and NULL ids too:
    ``(id, learned, n_tokens, n_known, train_tokens, base_score, score)``.
    ``base_score`` sums log10((c + 1) / (N + V + 1)), with c the token's count
    among the N training tokens of V kinds; ``n_known`` counts tokens with
    c > 0. A NULL or blank text is its end alone. With nothing to learn from,
    all pieces are equally likely.
    """
    spark = documents.sparkSession
    work = new_work_dir(spark, "lattice")
    with open(vocabulary, "rb") as f:
        model = f.read()
    # Numbered as scanned, so repeated ids stay apart.
    docs = documents.select(
        F.monotonically_increasing_id().alias("uid"), F.col(id_column).alias("doc_id"),
        F.coalesce(learn, F.lit(False)).alias("learn"), F.col("text"),
    )
    counted = docs.select("text", "learn").mapInArrow(_distinct_words, "word string, seen long, total long")
    words = materialize(
        counted.groupBy("word").agg(F.sum("seen").alias("seen"), F.sum("total").alias("total")), f"{work}/words"
    )
    texts = docs.where("learn").count()
    n, kinds, total = words.agg(F.sum("seen"), F.count(F.when(F.col("seen") > 0, 1)), F.sum("total")).first()
    train_tokens, train_words = (n or 0) + texts, kinds + (texts > 0)
    pieces = piece_scores(words, model, texts)
    scored = materialize(
        words.mapInArrow(_scorer(pieces, train_tokens, train_words), "word string, seen long, total long, score double"), f"{work}/scored"
    )
    often = F.col("total") * FREQUENT_WORDS >= F.lit(total or 0)
    frequent = spark.sparkContext.broadcast(scored.where(often).select("word", "seen", "score").toArrow())
    parts = docs.mapInArrow(
        _document_parts(frequent, (texts, pieces[END] / math.log(10)), train_tokens, train_words),
        f"uid long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, learn boolean, word string, times long, "
        "n_tokens long, n_known long, base_score double, score double",
    )
    rare = scored.where(~often).select("word", "seen", F.col("score").alias("word_score"))
    base = F.log10((F.col("seen") + 1) / F.lit(float(train_tokens + train_words + 1)))
    return (
        parts.join(rare, "word", "left")
        .groupBy("uid")
        .agg(
            F.max("doc_id").alias(id_column),
            F.max("learn").alias("learned"),
            F.sum("n_tokens").alias("n_tokens"),
            F.sum(F.col("n_known") + F.when(F.col("seen") > 0, F.col("times")).otherwise(0)).alias("n_known"),
            F.sum(F.col("base_score") + F.coalesce(base * F.col("times"), F.lit(0.0))).alias("base_score"),
            F.sum(F.col("score") + F.coalesce(F.col("word_score") * F.col("times"), F.lit(0.0))).alias("score"),
        )
        .select(
            id_column, "learned", "n_tokens", "n_known",
            F.lit(train_tokens).cast("long").alias("train_tokens"), "base_score", "score",
        )
    )
