"""Credits after messages and sales arrived in any order equal those of all rows at once."""

import datetime as dt
import os

import builders as B
import oracle
from clientela.sources.tables import Tables
from clientela.streaming import live_conversions as live
from clientela.streaming.buyer_profile import read_sales_stream


def test_a_batch_is_not_held_in_memory(spark, scratch, monkeypatch):
    B.customers(spark, [{"id": 1}]).write.parquet(f"{scratch}/customers")
    B.history(spark, [{"sent_at": dt.datetime(2025, 9, 1), "message_content": "made up for this test"}]).write.parquet(f"{scratch}/messages")
    B.sales(spark, [{"data": dt.datetime(2025, 9, 2)}, {"data": dt.datetime(2025, 9, 2), "status": "ERRO"}]).write.parquet(f"{scratch}/sales")
    cached, credited = lambda: len(spark.sparkContext._jsc.sc().getRDDStorageInfo()), live.credited_sales
    before, during = cached(), []
    monkeypatch.setattr(live, "credited_sales", lambda *rows: during.append(cached()) or credited(*rows))
    live.start_crediting(
        live.read_message_stream(spark, f"{scratch}/messages"), read_sales_stream(spark, f"{scratch}/sales"),
        spark.read.parquet(f"{scratch}/customers"), f"{scratch}/out",
    ).awaitTermination()
    assert during == [before]
    assert [r.messageId for r in live.read_credits(spark, f"{scratch}/out").collect()] == ["m1"]
    # The files of the batch are gone once its credits are stored.
    assert os.listdir(f"{scratch}/out/taken") == []
