"""Quality rules: repetition, and distance from the usual text of a language.

A document's histograms of character classes and of common words are compared
with the usual histograms of its language by the Jensen-Shannon distance. These
are medians over the sources of the documents that pass the repetition rules,
so that no single source, however large, sets the norm. Texts in other languages
are compared by the characters that all scripts have. Short texts have ragged
histograms, so each comparison has a minimum length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientela.session import materialize, new_work_dir

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"

# Common words of each language.
COMMON_WORDS = {
    "en": ("the", "of", "and", "to", "in", "is", "that", "for", "it", "as", "with", "on", "be", "by", "this", "are"),
    "fr": ("de", "la", "le", "et", "les", "des", "en", "un", "une", "du", "est", "que", "dans", "qui", "pour", "par"),
    "de": ("der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf", "ist", "im", "dem", "nicht"),
    "es": ("de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un", "por", "con", "no", "una"),
}

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
# Texts below these lengths are not compared with their language.
MIN_CHARS_COMPARED = 200
MIN_WORDS_COMPARED = 50
# Distances (0: equal, 1: nothing in common) above which a text is rejected.
MAX_CLASS_DISTANCE = 0.25
MAX_WORD_DISTANCE = 0.3


def _shares(counts: Column) -> Column:
    total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
    return F.when(total > 0, F.transform(counts, lambda x: x / total))


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance, with logarithms to base 2, of two arrays of shares."""
    def part(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)

    parts = F.zip_with(p, q, lambda x, y: part(x, y) + part(y, x))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(parts, F.lit(0.0), lambda a, x: a + x) / 2))


def text_measures(documents: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Counts and histograms of each whole text; everything else is left behind."""
    text = F.coalesce("text", F.lit(""))
    source = F.col("source") if "source" in documents.columns else F.lit(None).cast("string")
    docs = documents.select(F.col(id_column).alias("doc_id"), "lang", source.alias("source"), text.alias("text"))
    worded = docs.withColumn("words", F.array_remove(F.split("text", SPACES), ""))
    n = F.size("words")
    runs = F.transform(F.sequence(F.lit(1), n - REPEAT_WINDOW + 1), lambda i: F.xxhash64(F.slice("words", i, REPEAT_WINDOW)))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    spaced = F.concat(F.lit(" "), F.lower(F.array_join("words", "  ")), F.lit(" "))
    common = F.lit(None).cast("array<string>")
    for lang, words in COMMON_WORDS.items():
        common = F.when(F.col("lang") == lang, F.array(*map(F.lit, words))).otherwise(common)
    split = worded.select(
        "doc_id", "lang", "source", n.cast("long").alias("n_words"), F.length("text").alias("chars"), "text",
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.when(n >= REPEAT_WINDOW, runs).alias("runs"), lines.alias("lines"), spaced.alias("spaced"), common.alias("common"),
    )
    left = lambda pattern: F.length(F.regexp_replace("text", pattern, ""))
    counted = split.select(
        "doc_id", "lang", "source", "n_words", "chars", "word_chars",
        (F.col("chars") - left(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        # The runs in order, where one of them comes twice.
        F.when(
            F.size(F.array_distinct("runs")) < F.size("runs"),
            F.array_sort(F.transform("runs", lambda h, i: F.struct(h.alias("run"), i.alias("at")))),
        ).alias("sorted"),
        left(r"[^\p{Lu}]+").alias("upper"), left(r"[^\p{Nd}]+").alias("digits"), left(r"[\P{P}#*%&]+").alias("points"),
        F.transform(
            "common",
            lambda w: (F.octet_length("spaced") - F.octet_length(F.replace("spaced", F.concat(F.lit(" "), w, F.lit(" ")), F.lit(""))))
            / (F.octet_length(w) + 2),
        ).alias("common"),
    )
    same = lambda k, run: F.coalesce(F.get("sorted", k)["run"] == run, F.lit(False))
    twice = F.filter("sorted", lambda x, k: same(k - 1, x["run"]) | same(k + 1, x["run"]))
    covered = F.aggregate(
        F.array_sort(F.transform(twice, lambda x: x["at"])),
        F.struct(F.lit(0).alias("words"), F.lit(-REPEAT_WINDOW).alias("last")),
        lambda a, at: F.struct((a["words"] + F.least(F.lit(REPEAT_WINDOW), at - a["last"])).alias("words"), at.alias("last")),
        lambda a: a["words"],
    )
    spaces = F.col("chars") - F.col("word_chars")
    rest = F.col("word_chars") - F.col("n_symbols") - F.col("upper") - F.col("digits") - F.col("points")
    classes = F.array(*(c.cast("double") for c in (F.col("upper"), F.col("digits"), F.col("points"), F.col("n_symbols"), spaces, rest)))
    others = F.col("n_words") - F.aggregate("common", F.lit(0.0), lambda a, x: a + x)
    return counted.select(
        "doc_id", "lang", "source", "n_words", "chars", "word_chars", "n_symbols", "n_dup_lines",
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        _shares(classes).alias("classes"), _shares(F.concat("common", F.array(others))).alias("common"),
    )


def _usual(measures: DataFrame) -> DataFrame:
    """``(norm, usual_classes, usual_common)``: for each ``norm``, the median over its sources' means."""
    sizes = {"classes": 6, "common": 1 + max(map(len, COMMON_WORDS.values()))}
    bins = {f"{name}_{i}": F.get(name, F.lit(i)) for name, size in sizes.items() for i in range(size)}
    by_source = measures.groupBy("norm", "source").agg(*(F.avg(value).alias(name) for name, value in bins.items()))
    # The mean of the lower and the upper median, in bounded memory however many sources there are.
    middle = lambda name: (F.percentile_approx(name, 0.5) - F.percentile_approx(-F.col(name), 0.5)) / 2
    medians = by_source.groupBy("norm").agg(*(middle(name).alias(name) for name in bins))
    shares = lambda name: _shares(F.array_compact(F.array(*(F.col(f"{name}_{i}") for i in range(sizes[name])))))
    return medians.select("norm", *(shares(name).alias(f"usual_{name}") for name in sizes))


def quality_verdicts(documents: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """One row per row of ``documents`` with its measures and verdict.

    ``(id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, class_distance, word_distance, kept)``. A text fails at once
    with fewer than 20 words, or with over 30 % of its words in repeated
    windows of eight. Otherwise it is kept unless a distance from its language
    is too large. Where the language is NULL or not in ``COMMON_WORDS``, the
    classes are letters, digits, punctuation and symbols, compared with those
    of all languages, and there is no word distance. A distance is NULL, and
    rejects nothing, where the text is short. NULL texts count as empty, which
    fail.
    """
    work = new_work_dir(documents.sparkSession, "quality")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    measures = materialize(text_measures(documents, id_column).withColumn("base_failed", failed), f"{work}/measures")
    compared = ~F.col("base_failed") & (F.col("chars") >= MIN_CHARS_COMPARED) & (F.col("n_words") >= MIN_WORDS_COMPARED)
    # Not all scripts have capitals or put spaces between words.
    letters = _shares(F.array(F.get("classes", F.lit(0)) + F.get("classes", F.lit(5)), *(F.get("classes", F.lit(i)) for i in (1, 2, 3))))
    known = F.coalesce(F.col("lang").isin(*COMMON_WORDS), F.lit(False))
    normed = measures.withColumns({"norm": F.when(known, F.col("lang")).otherwise(""), "classes": F.when(known, F.col("classes")).otherwise(letters)})
    general = measures.withColumns({"norm": F.lit(""), "classes": letters, "common": F.lit(None).cast("array<double>")})
    # At most one row for each language of COMMON_WORDS, and one for the others.
    usual = _usual(normed.where(compared & known).unionByName(general.where(compared)))
    return (
        normed.join(F.broadcast(usual), "norm", "left")
        .withColumn("class_distance", F.when(F.col("chars") >= MIN_CHARS_COMPARED, js_distance(F.col("classes"), F.col("usual_classes"))))
        .withColumn("word_distance", F.when(F.col("n_words") >= MIN_WORDS_COMPARED, js_distance(F.col("common"), F.col("usual_common"))))
        .select(
            F.col("doc_id").alias(id_column), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "base_failed", "class_distance", "word_distance",
            (
                ~F.col("base_failed")
                & ~F.coalesce(F.col("class_distance") > MAX_CLASS_DISTANCE, F.lit(False))
                & ~F.coalesce(F.col("word_distance") > MAX_WORD_DISTANCE, F.lit(False))
            ).alias("kept"),
        )
    )
