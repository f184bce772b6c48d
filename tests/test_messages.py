"""Message change handling: validation, status changes, streaming restart, status upsert."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

import builders as B
from clientela import schemas
from clientela.streaming import changes as chg
from clientela.streaming import history_job, status_current

T = dt.datetime
PATH = "users/11111111000111/campaigns/welcome/messages/m{}"


def _events(spark):
    d = B.doc
    rows = [
        {"event_id": "c1", "op": "create", "path": PATH.format(1), "after": d()},
        {"event_id": "c2", "op": "create", "path": PATH.format(2), "after": d(user="")},
        {"event_id": "c3", "op": "create", "path": PATH.format(3), "after": d(sent=None)},
        {"event_id": "c4", "op": "create", "path": PATH.format(4), "after": d(status=None)},
        {"event_id": "u1", "op": "update", "path": PATH.format(1), "before": d(), "after": d(status="sent")},
        {"event_id": "u2", "op": "update", "path": PATH.format(1), "before": d(), "after": d(status="delivered")},
        {"event_id": "u3", "op": "update", "path": PATH.format(5), "before": d(status=None), "after": d(status="sent")},
        {"event_id": "u4", "op": "update", "path": PATH.format(6), "before": d(), "after": d(status="failed", sent=None)},
        {"event_id": "x1", "op": "create", "path": "/" + PATH.format(7), "after": d()},
        {"event_id": "x2", "op": "create", "path": "users/1/campaigns/welcome/targets/7", "after": d()},
        {"event_id": "x3", "op": "delete", "path": PATH.format(1), "before": d()},
    ]
    return B.changes(spark, rows)


def test_creates_are_validated_and_defaults_filled(spark):
    feed = chg.message_change_feed(_events(spark))
    created = chg.history_from_creates(feed).collect()
    assert [(r.metadata.messageId, r.message_content, r.phone, r.metadata.source) for r in created] == [
        ("m1", "", "", "cloud-function")
    ]
    assert created[0].created_at is not None and created[0].updated_at is None
    rejects = sorted((r.event_id, r.reason) for r in chg.message_rejects(feed).collect())
    assert rejects == [("c2", "missing_user"), ("c3", "missing_sent_at"), ("c4", "missing_status"), ("u4", "missing_sent_at")]


def test_status_changes_are_null_safe(spark):
    feed = chg.message_change_feed(_events(spark))
    changed = sorted((r.event_id, r.previous_status, r.status) for r in chg.status_changes(feed).collect())
    assert changed == [("u2", "sent", "delivered"), ("u3", None, "sent"), ("u4", "sent", "failed")]
    records = sorted((r.metadata.messageId, r.previous_status, r.status) for r in chg.history_from_status_changes(feed).collect())
    assert records == [("m1", "sent", "delivered"), ("m5", None, "sent")]


def _arrivals(spark, data_root, parts=4):
    """The change log split into ``parts`` deliveries of whole files."""
    changes = spark.read.schema(schemas.CHANGES).parquet(f"{data_root}/sf0.001/message_changes.parquet")
    return changes, [changes.where(F.abs(F.hash("event_id")) % parts == i) for i in range(parts)]


def _bag(df, cols):
    from collections import Counter

    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_stream_restart_equals_one_run_and_batch(spark, data_root, scratch):
    changes, parts = _arrivals(spark, data_root)
    source = f"{scratch}/source"
    cols = [c for c in schemas.HISTORY.fieldNames() if c not in ("created_at", "updated_at")]
    paths = history_job.HistoryJobPaths.under(f"{scratch}/job")
    stream = lambda: history_job.read_change_stream(spark, source, max_files_per_trigger=1)
    # First deliveries, a run, then the job stops; more files arrive and it restarts.
    for p in parts[:2]:
        p.write.mode("append").parquet(source)
    history_job.run_history_job(stream(), paths)
    partial = history_job.read_history(spark, paths.events).count()
    for p in parts[2:]:
        p.write.mode("append").parquet(source)
    history_job.run_history_job(stream(), paths)
    history_job.run_history_job(stream(), paths)  # nothing new: adds nothing
    restarted = history_job.read_history(spark, paths.events)
    # Batch rebuild of the same log.
    history_job.backfill_history(changes, f"{scratch}/batch/h", f"{scratch}/batch/r")
    batch = history_job.read_history(spark, f"{scratch}/batch/h")
    assert 0 < partial < restarted.count()
    assert _bag(restarted, cols) == _bag(batch, cols)
    assert restarted.where("(created_at IS NULL) = (updated_at IS NULL)").count() == 0
    rejects = history_job.read_rejects(spark, paths.events)
    expected = chg.message_rejects(chg.message_change_feed(changes))
    assert _bag(rejects, ["event_id", "reason"]) == _bag(expected, ["event_id", "reason"])


def test_status_upsert_survives_restart_and_late_events(spark, data_root, scratch):
    changes, parts = _arrivals(spark, data_root)
    source, table, ck = f"{scratch}/source", f"{scratch}/status", f"{scratch}/ck"
    stream = lambda: history_job.read_change_stream(spark, source, max_files_per_trigger=1)
    # Deliveries in reverse hash order, so later events often arrive first.
    for p in reversed(parts[2:]):
        p.write.mode("append").parquet(source)
    status_current.start_status_upsert(stream(), table, ck).awaitTermination()
    for p in reversed(parts[:2]):
        p.write.mode("append").parquet(source)
    status_current.start_status_upsert(stream(), table, ck).awaitTermination()
    status_current.start_status_upsert(stream(), table, ck).awaitTermination()
    streamed = status_current.read_status_table(spark, table)
    batch = status_current.current_status(status_current.message_state(changes))
    assert streamed.count() > 0
    assert _bag(streamed, streamed.columns) == _bag(batch, streamed.columns)


def test_status_state_ignores_arrival_order(spark):
    d = B.doc
    rows = [
        {"event_id": "e1", "event_time": T(2025, 9, 10, 10), "op": "create", "after": d(status="pending")},
        {"event_id": "e3", "event_time": T(2025, 9, 10, 12), "op": "update", "after": d(status="delivered")},
        {"event_id": "e2", "event_time": T(2025, 9, 10, 11), "op": "update", "after": d(status="sent")},
        {"event_id": "e2", "event_time": T(2025, 9, 10, 11), "op": "update", "after": d(status="sent")},
        {"event_id": "f1", "event_time": T(2025, 9, 10, 10), "op": "create", "path": PATH.format(9), "after": d()},
        {"event_id": "f2", "event_time": T(2025, 9, 10, 10), "op": "delete", "path": PATH.format(9), "before": d()},
    ]
    out = status_current.current_status(status_current.message_state(B.changes(spark, rows))).collect()
    assert [(r.messageId, r.status, r.n_events) for r in out] == [("m1", "delivered", 3)]


def test_compacted_status_table_equals_merged_batches(spark, data_root, scratch):
    changes, parts = _arrivals(spark, data_root, parts=2)
    source, table, ck = f"{scratch}/source", f"{scratch}/status", f"{scratch}/ck"
    for p in parts:
        p.write.mode("append").parquet(source)
        status_current.start_status_upsert(
            history_job.read_change_stream(spark, source), table, ck
        ).awaitTermination()
    merged = status_current.read_state(spark, table)
    snapshot = status_current.compact_status_table(spark, table, f"{scratch}/snapshot")
    assert _bag(snapshot, merged.columns) == _bag(merged, merged.columns)
    assert snapshot.count() == merged.select("cnpj", "campaignType", "messageId").distinct().count()


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
def test_one_pass_records_equal_both_kinds(spark, data_root, data_set):
    changes = spark.read.schema(schemas.CHANGES).parquet(f"{data_root}/{data_set}/message_changes.parquet")
    feed = chg.message_change_feed(changes)
    now = F.lit(T(2025, 9, 15, 12)).cast("timestamp_ntz")
    both = chg.history_from_creates(feed, now).unionByName(chg.history_from_status_changes(feed, now))
    assert _bag(chg.history_records(feed, now), both.columns) == _bag(both, both.columns)


def test_redelivered_events_add_nothing_to_the_stored_state(spark, data_root, scratch):
    changes, parts = _arrivals(spark, data_root, parts=2)
    source, table, ck = f"{scratch}/source", f"{scratch}/status", f"{scratch}/ck"
    kept = []
    for p in [*parts, *parts]:
        p.write.mode("append").parquet(source)
        status_current.start_status_upsert(history_job.read_change_stream(spark, source), table, ck).awaitTermination()
        stored = status_current._table(spark, table).read()
        kept.append(stored.select(F.count("*"), F.sum(F.size("event_ids"))).first())
    assert kept[1] == kept[2] == kept[3] and kept[1][1] == changes.where(status_current.is_message_path(F.col("path"))).select("event_id").distinct().count()
    streamed = status_current.read_status_table(spark, table)
    batch = status_current.current_status(status_current.message_state(changes))
    assert _bag(streamed, streamed.columns) == _bag(batch, streamed.columns)
