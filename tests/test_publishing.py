"""Publishing: scope replacement, empty audiences, reruns, stopped writes, run report."""

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import builders as B
import pytest
from clientela.functions.timecalc import RunClock
from clientela.operators.targets import clear_scopes, one_per_key, replace_scopes
from clientela.plans import jobs
from clientela.plans.tenants import requested_accounts, resolve_tenants
from clientela.sources.target_store import TargetStore

T = dt.datetime
CLOCK = RunClock.at("2025-09-15 09:30:00")


def _keys(df):
    return sorted((r.account_id, r.campaignType, r.customerId, r.status) for r in df.collect())


def _job_inputs(spark, customers, settings, sales=None, history=None):
    return jobs.JobInputs(B.customers(spark, customers), B.sales(spark, sales or []),
                          B.history(spark, history or []), B.settings(spark, settings))


def test_replace_only_scopes_with_fresh_rows(spark):
    stored = B.targets(spark, [
        {"customerId": "1", "status": "sent", "attempts": 2}, {"customerId": "2"},
        {"account_id": "acct-2", "customerId": "9"}, {"campaignType": "welcome", "customerId": "5"},
    ])
    fresh = B.targets(spark, [{"customerId": "2"}, {"customerId": "3"}])
    out = replace_scopes(stored, fresh)
    assert _keys(out) == [
        ("acct-1", "birthday", "2", "pending"), ("acct-1", "birthday", "3", "pending"),
        ("acct-1", "welcome", "5", "pending"), ("acct-2", "birthday", "9", "pending"),
    ]


def test_clear_scopes_is_idempotent(spark):
    stored = B.targets(spark, [{"customerId": "1"}, {"campaignType": "welcome", "customerId": "5"}])
    scopes = spark.createDataFrame([("acct-1", "birthday")], "account_id string, campaignType string")
    once = clear_scopes(stored, scopes)
    assert _keys(once) == _keys(clear_scopes(once, scopes)) == [("acct-1", "welcome", "5", "pending")]


def test_one_per_key_prefers_smallest_phone_then_name_nulls_last(spark):
    rows = spark.createDataFrame(
        [("k", None, "A"), ("k", "552", "Z"), ("k", "551", "B"), ("k", "551", "A"), ("j", None, None)],
        "key string, phone string, name string",
    )
    out = {r.key: (r.phone, r.name) for r in one_per_key(rows, ["key"], ("phone", "name"), ["key", "phone", "name"]).collect()}
    assert out == {"k": ("551", "A"), "j": (None, None)}


def test_store_keeps_targets_when_audience_is_empty(spark, scratch):
    stored = B.targets(spark, [{"customerId": "1"}, {"customerId": "2"}])
    store = TargetStore.create(spark, f"{scratch}/store", stored)
    inputs = _job_inputs(spark, [{"dataNascimento": T(1990, 1, 1)}], [("acct-1", "11111111000111")])
    result = jobs.campaign_job(inputs, store, "birthday", CLOCK)
    assert _keys(store.read()) == _keys(stored)
    report = {(r.account_id, r.campaignType): (r.outcome, r.n_targets, r.published) for r in result.report.collect()}
    assert report == {("acct-1", "birthday"): ("ok", 0, False)}


def test_store_replaces_and_rerun_is_idempotent(spark, scratch):
    stored = B.targets(spark, [{"customerId": "1", "status": "sent"}, {"customerId": "2", "attempts": 3},
                               {"account_id": "acct-2", "customerId": "7"}])
    store = TargetStore.create(spark, f"{scratch}/store", stored)
    customers = [{"id": 2, "dataNascimento": T(1990, 9, 15)}, {"id": 3, "dataNascimento": T(1991, 9, 15)}]
    inputs = _job_inputs(spark, customers, [("acct-1", "11111111000111"), ("acct-3", "11111111000111")])
    jobs.campaign_job(inputs, store, "birthday", CLOCK)
    first = sorted(map(tuple, store.read().collect()))
    jobs.campaign_job(inputs, store, "birthday", CLOCK)
    assert sorted(map(tuple, store.read().collect())) == first
    assert _keys(store.read()) == [
        ("acct-1", "birthday", "2", "pending"), ("acct-1", "birthday", "3", "pending"),
        ("acct-2", "birthday", "7", "pending"),
        ("acct-3", "birthday", "2", "pending"), ("acct-3", "birthday", "3", "pending"),
    ]
    row = store.read().where("customerId = '2' AND account_id = 'acct-1'").first()
    assert (row.attempts, row.createdAt, row.data.birthDate) == (0, T(2025, 9, 15, 9, 30), "1990-09-15T00:00:00.000Z")


def test_unfinished_commit_is_ignored(spark, scratch):
    store = TargetStore.create(spark, f"{scratch}/store", B.targets(spark, [{"customerId": "1"}]))
    # A write that stopped before its table of scopes.
    B.targets(spark, [{"customerId": "99"}]).write.parquet(f"{store.new_commit_path('birthday')}/targets")
    assert _keys(store.read()) == [("acct-1", "birthday", "1", "pending")]
    store.commit("birthday", B.targets(spark, [{"customerId": "5"}]))
    assert _keys(store.read()) == [("acct-1", "birthday", "5", "pending")]


def test_overlapping_publishers_keep_whole_audiences(spark, scratch):
    stored = B.targets(spark, [{"account_id": a, "customerId": "old"} for a in ("a", "b", "c")])
    store = TargetStore.create(spark, f"{scratch}/store", stored)

    def publish(job):
        account, run = job
        store.commit("birthday", B.targets(spark, [{"account_id": account, "customerId": f"{run}-{i}"} for i in range(3)]))

    for round_ in range(3):
        with ThreadPoolExecutor(4) as pool:
            list(pool.map(publish, [("a", f"{round_}x"), ("b", f"{round_}x"), ("a", f"{round_}y"), ("b", f"{round_}y")]))
        found = {}
        for account, _, customer, _ in _keys(store.read()):
            found.setdefault(account, []).append(customer)
        assert found.pop("c") == ["old"]
        assert set(found) == {"a", "b"}
        for customers in found.values():
            assert customers in ([f"{round_}x-{i}" for i in range(3)], [f"{round_}y-{i}" for i in range(3)])


def test_history_lists_every_version_of_a_scope(spark, scratch):
    store = TargetStore.create(spark, f"{scratch}/store", B.targets(spark, [{"customerId": "1"}, {"account_id": "b"}]))
    store.commit("birthday", B.targets(spark, [{"customerId": "2"}, {"customerId": "3"}]), committed_at=CLOCK.as_of_column())
    store.commit("birthday", B.targets(spark, []), B.targets(spark, [{}]), CLOCK.as_of_column())
    rows = {(r.account_id, r.version): (r.n_targets, r.is_current, r.committed_at is None) for r in store.history().collect()}
    assert rows == {
        ("acct-1", 1): (1, False, True), ("acct-1", 2): (2, False, False), ("acct-1", 3): (0, True, False), ("b", 1): (1, True, True),
    }


def test_failed_single_job_raises_while_the_daily_run_goes_on(spark, data_root, scratch):
    from clientela import runner

    for name in ("clientes", "message_history", "tenant_settings", "campaign_targets"):
        os.symlink(f"{data_root}/sf0.001/{name}.parquet", f"{scratch}/{name}.parquet")
    # Deliberately no Parquet file.
    Path(f"{scratch}/vendas.parquet").write_text("not a table")
    with pytest.raises(Exception):
        runner.loyalty_campaign_job(spark, scratch)
    report = {(r.campaignType, r.outcome) for r in runner.campaign_run_report(spark, scratch).collect()}
    assert ("loyalty", "error") in report and ("birthday", "ok") in report and ("birthday", "error") not in report


def test_failing_campaign_leaves_others_published(spark, scratch):
    from clientela.plans.campaigns import Campaign

    def broken(inputs, clock):
        raise RuntimeError("selection failed")

    store = TargetStore.create(spark, f"{scratch}/store", B.targets(spark, []))
    inputs = _job_inputs(spark, [{"dataNascimento": T(1990, 9, 15)}], [("acct-1", "11111111000111")])
    result = jobs.daily_run(inputs, store, CLOCK, campaigns=[Campaign("broken", broken, ()), "birthday"])
    assert "broken" in result.errors
    assert _keys(store.read()) == [("acct-1", "birthday", "1", "pending")]
    outcomes = {r.campaignType: r.outcome for r in result.report.collect()}
    assert outcomes == {"broken": "error", "birthday": "ok"}


def test_resolve_tenants_outcomes(spark):
    settings = B.settings(spark, [("a", "111"), ("b", None), ("c", ""), ("d", " 12.345 "), ("e", "111")])
    requested = requested_accounts(spark, settings, [None, "", "a", "a", "b", "c", "d", "x", "e"])
    out = {r.account_id: (r.cnpj, r.outcome) for r in resolve_tenants(settings, requested).collect()}
    assert out == {
        None: (None, "missing_account"), "": (None, "missing_account"), "a": ("111", "ok"),
        "b": (None, "no_cnpj"), "c": ("", "no_cnpj"), "d": (" 12.345 ", "ok"), "x": (None, "no_settings"),
        "e": ("111", "ok"),
    }


def test_on_empty_clear_empties_scopes_without_audience(spark, scratch):
    stored = B.targets(spark, [{"customerId": "1"}, {"account_id": "acct-9", "customerId": "4"}])
    store = TargetStore.create(spark, f"{scratch}/store", stored)
    inputs = _job_inputs(spark, [{"dataNascimento": T(1990, 1, 1)}], [("acct-1", "11111111000111")])
    jobs.campaign_job(inputs, store, "birthday", CLOCK, on_empty="clear")
    assert _keys(store.read()) == [("acct-9", "birthday", "4", "pending")]


def test_report_covers_every_requested_account(spark, scratch):
    store = TargetStore.create(spark, f"{scratch}/store", B.targets(spark, []))
    settings = [("acct-1", "11111111000111"), ("acct-2", None), ("acct-3", "99999999000199")]
    inputs = _job_inputs(spark, [{"dataNascimento": T(1990, 9, 15)}, {"id": 2, "dataNascimento": T(1990, 9, 15)}], settings)
    result = jobs.daily_run(inputs, store, CLOCK, accounts=["acct-1", "acct-1", None, "", "acct-2", "acct-3", "nope"],
                            campaigns=["birthday"])
    report = {r.account_id: (r.outcome, r.n_targets, r.published) for r in result.report.collect()}
    assert report == {
        "acct-1": ("ok", 2, True), None: ("missing_account", None, False), "": ("missing_account", None, False),
        "acct-2": ("no_cnpj", None, False), "acct-3": ("ok", 0, False), "nope": ("no_settings", None, False),
    }


def test_explicit_scopes_for_clear_and_read(spark, data_root):
    from clientela import runner

    data_dir = f"{data_root}/sf0.001"
    stored = runner.Tables(spark, data_dir).targets
    some = stored.select("account_id", "campaignType").distinct().orderBy("account_id", "campaignType").first()
    scope = runner.stored_targets_scope(spark, data_dir, some.account_id, some.campaignType)
    assert scope.count() == stored.where(
        (stored.account_id == some.account_id) & (stored.campaignType == some.campaignType)).count() > 0
    cleared = runner.clear_targets_scope(spark, data_dir, [(some.account_id, some.campaignType), ("nobody", "welcome")])
    assert cleared.count() == stored.count() - scope.count()
    assert runner.stored_targets_scope(spark, data_dir, "nobody", "birthday").count() == 0


def test_custom_campaign_publishes_through_the_shared_step(spark, scratch):
    from clientela.plans.examples import ANNIVERSARY_CAMPAIGN

    stored = B.targets(spark, [{"customerId": "8"}, {"campaignType": "anniversary", "customerId": "9"}])
    store = TargetStore.create(spark, f"{scratch}/store", stored)
    customers = [
        {"id": 1, "dataCadastro": T(2024, 9, 15, 12)},               # first anniversary today
        {"id": 2, "dataCadastro": T(2025, 9, 15, 4)},                # registered today: no anniversary yet
        {"id": 3, "dataCadastro": T(2023, 9, 16, 2, 30)},            # local date 2023-09-15
        {"id": 4, "dataCadastro": T(2022, 9, 15, 12)},               # greeted 100 days ago
        {"id": 5, "dataCadastro": T(2022, 9, 15, 12), "telefone": "1234"},
    ]
    history = [{"user_id": "4", "campaign_type": "anniversary", "sent_at": T(2025, 6, 7)}]
    inputs = _job_inputs(spark, customers, [("acct-1", "11111111000111")], history=history)
    jobs.daily_run(inputs, store, CLOCK, campaigns=[ANNIVERSARY_CAMPAIGN])
    assert _keys(store.read()) == [
        ("acct-1", "anniversary", "1", "pending"), ("acct-1", "anniversary", "3", "pending"),
        ("acct-1", "birthday", "8", "pending"),
    ]
    row = store.read().where("customerId = '3'").first()
    assert row.data.registrationDate == "2023-09-16T02:30:00.000Z" and row.data.birthDate is None


def test_run_leaves_no_staged_copies_and_writes_its_report(spark, scratch):
    from clientela.sources import fs

    store = TargetStore.create(spark, f"{scratch}/store", B.targets(spark, [{"customerId": "1"}]))
    customers = [{"dataNascimento": T(1990, 9, 15)}, {"id": 2, "cpf": "9", "dataNascimento": T(1990, 1, 1)}]
    sales = [{"cpfCliente": "9", "data": T(2025, 3, 1) + dt.timedelta(days=i)} for i in range(6)]
    inputs = _job_inputs(spark, customers, [("acct-1", "11111111000111")], sales=sales)
    result = jobs.daily_run(inputs, store, CLOCK)
    assert fs.child_dirs(spark, f"{scratch}/store/staging") == []
    saved = spark.read.parquet(f"{result.run_dir}/report")
    assert sorted(map(tuple, saved.collect())) == sorted(map(tuple, result.report.collect()))
    assert {r.campaignType: r.n_targets for r in saved.collect()} == {
        "birthday": 1, "welcome": 0, "reactivation": 1, "loyalty": 1}


def test_missing_dates_stay_missing_in_published_targets(spark, scratch):
    birth = dt.datetime(1990, CLOCK.today.month, CLOCK.today.day, 3)
    customers = B.customers(spark, [{"id": 1, "dataNascimento": birth}, {"id": 2, "dataNascimento": birth, "dataCadastro": birth}])
    inputs = jobs.JobInputs(customers, B.sales(spark, []), B.history(spark, []), B.settings(spark, [("acct-1", "11111111000111")]))
    store = TargetStore.create(spark, f"{scratch}/store")
    jobs.campaign_job(inputs, store, "birthday", CLOCK)
    dates = {r.customerId: (r.data.birthDate, r.data.registrationDate) for r in store.read().collect()}
    text = birth.strftime("%Y-%m-%dT03:00:00.000Z")
    assert dates == {"1": (text, None), "2": (text, text)}
