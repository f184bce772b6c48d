"""Each operator of this package, applied to a whole table of a data folder.

Every function takes a session and a folder of ``{table}.parquet`` inputs and
returns one row per document, page or match. Tokenizer files are looked up in
the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientela.llm.divergence_rules import quality_verdicts
from clientela.llm.edit_matching import leaked_items
from clientela.llm.kd_sharding import kd_shards
from clientela.llm.lattice_score import lattice_scores
from clientela.llm.prob_minhash import near_duplicates
from clientela.llm.ranked_search import best_documents
from clientela.llm.secret_tagging import find_secrets, listed
from clientela.llm.suffix_dedup import without_repeats
from clientela.llm.url_rules import LANGUAGE_RULES, UNWANTED_PAGES, judge_urls
from clientela.llm.warc_bundles import read_archives, write_archives
from clientela.llm.window_packing import pack_documents
from clientela.session import new_work_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; one document in seven, by its id, is held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return lattice_scores(
        _table(spark, data_dir, "documents"), ~held_out, _tokenizer("piece_bpe_32k.model")
    ).withColumn("learned", ~F.col("learned")).withColumnRenamed("learned", "held_out")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every place where a document repeats a benchmark item, nearly or word for word."""
    return leaked_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document cut and packed into sequences of at most 4,096 tokens."""
    return pack_documents(_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the fixed patterns' spans, and all spans."""
    found = find_secrets(_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    fixed = F.filter("spans", lambda s: s["kind"] != "tagged")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and quality verdict of every document."""
    return quality_verdicts(_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to web archives in the shared folder, and list the records read back."""
    index = write_archives(_table(spark, data_dir, "pages"), new_work_dir(spark, "archives"))
    return read_archives(index).drop("url")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put every document into one of 40 shards of near-equal bytes, by its metadata."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), "lang", "source"
    )
    code = lambda name: F.xxhash64(name) / float(2**63)
    dimensions = {"id": F.col("doc_id"), "size": F.log2("size"), "lang": code("lang"), "source": code("source")}
    return kd_shards(docs, dimensions, F.col("size"), shards=40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of 400 bytes or more that occur twice."""
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda a, s: a + s["end"] - s["start"])
    return without_repeats(_table(spark, data_dir, "documents")).select(
        "doc_id", (F.octet_length("kept") + size).cast("long").alias("n_bytes"), size.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep each page, by its URL; ``rule`` names the language rule that decided, if one did."""
    judged = judge_urls(_table(spark, data_dir, "pages"), [LANGUAGE_RULES, UNWANTED_PAGES])
    return judged.select("page_id", "host", "path", F.when(F.col("rule_list") == 0, F.col("pattern")).alias("rule"), "verdict", "pattern")


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents closest in words to each benchmark item."""
    return best_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
