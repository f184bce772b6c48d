"""Messages kept under accounts count for the account's tenant, and the daily cycle sees them."""

import datetime as dt

import builders as b
from clientela.functions.timecalc import RunClock
from clientela.plans.daily_cycle import run_daily_cycle
from clientela.plans.jobs import JobInputs
from clientela.streaming.account_history import start_account_history_job
from clientela.streaming.history_job import HistoryJobPaths, read_change_stream, read_history, read_quarantine, read_rejects

TENANT = "11111111000111"
MORNING = dt.datetime(2025, 9, 15, 9)


def _path(owner, message, campaign="birthday"):
    return f"users/{owner}/campaigns/{campaign}/messages/{message}"


def _feed(spark, folder, rows):
    b.changes(spark, rows).write.mode("append").parquet(folder)
    return read_change_stream(spark, folder)


def test_records_carry_the_tenant_of_the_account(spark, scratch):
    settings = b.settings(spark, [("acct-1", TENANT), ("acct-2", ""), ("acct-3", None), ("99999999000199", "22222222000122")])
    owners = ["acct-1", TENANT, "99999999000199", "acct-2", "acct-3", "unknown", "Acct-1"]
    rows = [{"event_id": f"e{i}", "path": _path(owner, f"m{i}"), "after": b.doc()} for i, owner in enumerate(owners)]
    rows.append({"event_id": "invalid", "path": _path("unknown", "m9"), "after": b.doc(user="")})
    paths = HistoryJobPaths.under(f"{scratch}/out")

    def run(new):
        start_account_history_job(_feed(spark, f"{scratch}/in", new), settings, paths).awaitTermination()
        return sorted((r["metadata"]["messageId"], r["cnpj"]) for r in read_history(spark, paths.events).collect())

    expected = [("m0", TENANT), ("m1", TENANT), ("m2", "22222222000122")]
    assert run(rows) == expected
    held = {r["event_id"]: r["reason"] for r in read_quarantine(spark, paths.events).collect()}
    assert held == {"e3": "no_cnpj", "e4": "no_cnpj", "e5": "no_settings", "e6": "no_settings"}
    assert [r["event_id"] for r in read_rejects(spark, paths.events).collect()] == ["invalid"]
    # A restart goes on after the last event.
    assert run([{"event_id": "late", "path": _path("acct-1", "m7"), "after": b.doc()}]) == [*expected, ("m7", TENANT)]


def test_cycle_suppresses_customers_messaged_by_either_feed(spark, scratch):
    born = dt.datetime(1990, 9, 15)
    customers = b.customers(spark, [{"id": i, "dataNascimento": born} for i in (1, 2, 3)])
    inputs = JobInputs(customers, b.sales(spark, []), b.history(spark, []), b.settings(spark, [("acct-1", TENANT), ("acct-2", TENANT)]))
    by_tenant = _feed(spark, f"{scratch}/a", [{"path": _path(TENANT, "m1"), "after": b.doc("1", MORNING)}])
    by_account = _feed(spark, f"{scratch}/b", [{"path": _path("acct-2", "m2"), "after": b.doc("2", MORNING)}])
    for _ in range(2):
        result = run_daily_cycle(inputs, b.targets(spark, []), by_tenant, by_account, f"{scratch}/cycle", RunClock.at("2025-09-15 09:30:00"))
        assert not result.errors
        assert sorted((r["account_id"], r["customerId"]) for r in result.store.read().collect()) == [("acct-1", "3"), ("acct-2", "3")]
    assert read_history(spark, f"{scratch}/cycle/account-messages/message_events").count() == 1
