"""Stages of the corpus pipeline on rows whose ids are NULL or repeated."""

from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import corpus_pipeline


def kept(rows):
    return Counter((r.doc_id, r.text) for r in rows.collect())


def test_quality_rules_judge_each_row(spark, docs, prose):
    good = " ".join(prose(1, 40))
    table = docs([(1, good), (1, "too short"), (None, "too short"), (None, good)])
    assert kept(corpus_pipeline.quality_rules(spark, table, "")) == Counter([(1, good), (None, good)])


def test_copies_of_texts_are_dense(spark, docs, prose, scratch):
    table = docs([(i, " ".join(prose(i, 2000))) for i in range(20)])
    size = lambda rows: sum(Path(urlparse(f).path).stat().st_size for f in rows.inputFiles())
    table.coalesce(1).write.parquet(plain := f"{scratch}/plain", compression="snappy")
    numbered = corpus_pipeline._numbered(spark, spark.read.parquet(plain))
    assert numbered.drop("_row").exceptAll(table).count() == 0 and numbered.count() == 20
    assert size(numbered) < 0.8 * size(spark.read.parquet(plain))


def test_one_row_of_each_class_stays(spark, docs, prose):
    text, other = " ".join(prose(1, 100)), " ".join(prose(2, 100))
    table = docs([(None, text), (7, text), (7, text), (5, text + " end"), (7, other), (None, None), (None, None)])
    assert kept(corpus_pipeline.near_duplicate_removal(spark, table, "")) == Counter([(5, text + " end"), (7, other), (None, None), (None, None)])


def test_leaks_are_removed_row_by_row(spark, docs, prose, scratch):
    item, clean = " ".join(prose(1, 30)), " ".join(prose(2, 60))
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    table = docs([(3, clean), (3, f"{clean} {item}"), (None, item), (None, clean)])
    assert kept(corpus_pipeline.benchmark_decontamination(spark, table, scratch)) == Counter([(3, clean), (None, clean)])


def test_masking_keeps_rows_and_other_columns(spark, docs):
    # Made-up secret.
    table = docs([(1, "my password: hunter2hunter2 here"), (1, "plain words"), (None, None)])
    masked = corpus_pipeline.secret_masking(spark, table, "")
    assert masked.columns == table.columns
    rows = masked.collect()
    assert {r.text for r in rows} == {"my [secret] here", "plain words", None}
    assert {(r.spans, r.lang, r.n_chars) for r in rows} == {("x", "en", 16), ("x", "en", 11), ("x", "en", None)}
