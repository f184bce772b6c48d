"""Documents in, packed training sequences out.

Each stage takes ``(spark, docs, sf_dir)``, works on all that its predecessor
kept and returns a table. All stages but the last return the columns of the
documents. ``run`` writes each result as Parquet to the shared folder and reads
it back for the next stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientela.llm.divergence_rules import quality_verdicts
from clientela.llm.edit_matching import leaked_items
from clientela.llm.prob_minhash import near_duplicates
from clientela.llm.secret_tagging import find_secrets, masked
from clientela.llm.window_packing import pack_documents
from clientela.operators.sizing import broadcast_if_small, skew_safe_join
from clientela.session import materialize, new_work_dir


# Ids may be NULL or repeated, so rows are removed by a number of their own.
ROW = "_row"


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row, written once so that every reader sees the same.

    The copy stays on disk until the pipeline is done, hence the denser compression.
    """
    return materialize(docs.withColumn(ROW, F.monotonically_increasing_id()), f"{new_work_dir(spark, 'numbered')}/all", "zstd")


def _without(rows: DataFrame, gone: DataFrame) -> DataFrame:
    return rows.join(broadcast_if_small(gone.select(ROW).distinct()), ROW, "left_anti").drop(ROW)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    rows = _numbered(spark, docs)
    verdicts = materialize(quality_verdicts(rows, ROW).select(ROW, "kept"), f"{new_work_dir(spark, 'verdicts')}/all")
    return _without(rows, verdicts.where("not kept"))


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate class, with the smallest id."""
    rows = _numbered(spark, docs)
    classes = near_duplicates(rows, id_column=ROW).select(ROW, "class_id").join(rows.select(ROW, "doc_id"), ROW)
    classes = materialize(classes, f"{new_work_dir(spark, 'classes')}/all")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW))[ROW]
    kept = classes.groupBy("class_id").agg(first.alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    copies = skew_safe_join(classes, kept, ["class_id"], "inner").where(F.col(ROW) != F.col("kept"))
    return _without(rows, materialize(copies.select(ROW), f"{new_work_dir(spark, 'copies')}/all"))


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark, nearly or word for word."""
    rows = _numbered(spark, docs)
    leaks = leaked_items(rows, spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet"), id_column=ROW)
    return _without(rows, materialize(leaks.select(ROW), f"{new_work_dir(spark, 'leaks')}/all"))


def secret_masking(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by a mask; all documents stay."""
    # Other columns may have the name of one that the search adds.
    names = {c: f"column_{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")}
    found = find_secrets(docs.withColumnsRenamed(names), keep=("text", *names.values()))
    found = found.withColumn("text", masked(F.col("text"), F.col("spans")))
    if "n_chars" in names:
        found = found.withColumn(names["n_chars"], F.length("text").cast(docs.schema["n_chars"].dataType))
    return found.drop("spans").withColumnsRenamed({new: c for c, new in names.items()}).select(*docs.columns)


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of at most 4,096 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicate removal", near_duplicate_removal),
    ("benchmark decontamination", benchmark_decontamination),
    ("secret masking", secret_masking),
    ("sequence packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder and return the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    work = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = materialize(stage(spark, docs, sf_dir), f"{work}/stage-{number}")
    return docs
