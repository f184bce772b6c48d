"""The change-feed jobs read a table of several part files like a single file."""

import os

import pytest

from clientela import runner


@pytest.mark.parametrize("name", ["message_change_feed", "message_history_stream", "message_rejects", "message_status_current"])
def test_parts_give_the_same_rows_as_one_file(spark, data_root, scratch, name):
    source = f"{data_root}/sf0.001/message_changes.parquet"
    spark.read.parquet(source).repartition(3).write.parquet(f"{scratch}/message_changes.parquet")
    assert len([f for f in os.listdir(f"{scratch}/message_changes.parquet") if f.startswith("part-")]) == 3
    job = getattr(runner, name)
    rows = lambda folder: sorted(str(r) for r in job(spark, folder).drop("created_at", "updated_at").collect())
    one = rows(f"{data_root}/sf0.001")
    assert one and rows(scratch) == one
