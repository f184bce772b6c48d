"""Clean-up of stored targets against a plain list of versions."""

import os
import random
from collections import Counter

import builders as B
import pytest
from clientela import runner
from clientela.functions.timecalc import RunClock
from clientela.sources.target_store import TargetStore
from pyspark.sql import functions as F

CLOCK = RunClock.at()


def current(store):
    return sorted((r.account_id, r.campaignType, r.customerId) for r in store.read().collect())


def folders(store):
    """Folders with data files below the store."""
    found = {os.path.relpath(d, store.root) for d, _, files in os.walk(store.root) if any(f.endswith(".parquet") for f in files)}
    return {f for f in found if not f.startswith(("cleanups", "runs"))}


def published(spark, scratch, rounds=2):
    """A store after some commits, and the expected versions: {scope: [customer ids of each version]}."""
    own, model = random.Random(4), {}
    rows = [{"account_id": a, "campaignType": c, "customerId": f"seed-{i}"} for a in "abc" for c in ("birthday", "loyalty") for i in range(2)]
    for r in rows:
        model.setdefault((r["account_id"], r["campaignType"]), [[]])[0].append(r["customerId"])
    store = TargetStore.create(spark, f"{scratch}/store", B.targets(spark, rows))
    for n in range(rounds):
        publish(spark, store, model, own, n)
    return store, model, own


def publish(spark, store, model, own, n):
    for campaign in ("birthday", "loyalty"):
        # Account c is never replaced, d starts without targets.
        sizes = {a: own.randint(1, 3) for a in own.sample("abd", 2)}
        rows = [{"account_id": a, "campaignType": campaign, "customerId": f"{n}-{i}"} for a, size in sizes.items() for i in range(size)]
        store.commit(campaign, B.targets(spark, rows), committed_at=CLOCK.as_of_column())
        for a, size in sizes.items():
            model.setdefault((a, campaign), []).append([f"{n}-{i}" for i in range(size)])


def expected_rows(model):
    return sorted((*scope, customer) for scope, versions in model.items() for customer in versions[-1])


def expected_history(model, first):
    return sorted((*scope, n, len(v), n == len(versions)) for scope, versions in model.items() for n, v in enumerate(versions, 1) if n >= first.get(scope, 1))


def history(store):
    return sorted((r.account_id, r.campaignType, r.version, r.n_targets, r.is_current) for r in store.history().collect())


@pytest.mark.parametrize("keep", [1, 2])
def test_clean_up_keeps_the_newest_versions(spark, scratch, keep):
    store, model, own = published(spark, scratch)
    first = {}
    for n in (10,) if keep == 2 else (10, 11):
        assert current(store) == expected_rows(model)
        report = {(r[0], r[1]): tuple(r)[2:] for r in store.clean_up(keep).collect()}
        for scope, versions in model.items():
            alive = versions[first.get(scope, 1) - 1:]
            gone, kept = alive[:-keep], alive[-keep:]
            assert report.pop(scope) == (len(gone), sum(map(len, gone)), len(kept), sum(map(len, kept)))
            first[scope] = max(1, len(versions) - keep + 1)
        assert not report
        assert current(store) == expected_rows(model)
        assert history(store) == expected_history(model, first)
        left = folders(store)
        assert {r[2] for r in store.clean_up(keep).collect()} == {0} and folders(store) == left
        # New commits come after the packed ones, though the folders that held those are gone.
        publish(spark, store, model, own, n)
    assert current(store) == expected_rows(model)
    assert not store.unused_folders() or keep == 1


def test_a_stop_at_any_point_leaves_the_current_targets(spark, scratch, monkeypatch):
    store, model, _ = published(spark, scratch, rounds=2)
    from clientela.sources import target_store

    class Stopped(Exception):
        pass

    def stop(*_):
        raise Stopped

    # Stopped before the first deletion: the pack already stands for the folders, which remain.
    with monkeypatch.context() as patched:
        patched.setattr(target_store.fs, "delete_tree", stop)
        with pytest.raises(Stopped):
            store.clean_up()
    assert store.unused_folders() and current(store) == expected_rows(model)
    store.clean_up()
    assert store.unused_folders() == [] and current(store) == expected_rows(model)

    # Stopped while writing a pack: it does not count, and the next clean-up removes it.
    store.commit("birthday", B.targets(spark, [{"account_id": "a", "customerId": "new"}]))
    model["a", "birthday"].append(["new"])
    with monkeypatch.context() as patched:
        patched.setattr(TargetStore, "_replaced", stop)
        with pytest.raises(Stopped):
            store._pack(store._versions().withColumn("removed", F.lit(False)), ["seed"])
    assert current(store) == expected_rows(model)


def test_failed_commits_and_old_runs_are_removed(spark, scratch):
    store = TargetStore.create(spark, f"{scratch}/store", B.targets(spark, [{}]))
    with pytest.raises(Exception):
        store.commit("birthday", B.targets(spark, [{"customerId": "2"}]), cleared=spark.range(1))
    runs = [store.new_run_dir() for _ in range(3)]
    for run in runs:
        spark.range(1).write.parquet(f"{run}/report")
        store.end_run(run)
    assert len(store.unused_folders()) == 1
    assert [tuple(r) for r in store.clean_up().collect()] == [("acct-1", "birthday", 0, 0, 1, 1)]
    assert store.unused_folders() == [] and [os.path.exists(r) for r in runs] == [False, False, True]


def test_folders_of_other_processes_are_listed_and_not_deleted(spark, scratch):
    store, model, _ = published(spark, scratch)
    before, later = folders(store), TargetStore(spark, store.root)
    later.clean_up()
    assert before <= folders(store) and later.unused_folders()
    assert current(later) == expected_rows(model)
    assert {r[2] for r in later.clean_up().collect()} == {0}


def test_clean_up_after_daily_runs(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    versions = runner.campaign_targets_history(spark, data_dir).collect()
    expected = Counter()
    for r in versions:
        scope = (r.account_id, r.campaignType)
        expected.update({(*scope, r.is_current, "versions"): 1, (*scope, r.is_current, "targets"): r.n_targets})
    report = runner.target_store_cleanup(spark, data_dir).collect()
    assert len(report) == len({(r[0], r[1]) for r in versions})
    for r in report:
        assert tuple(r)[2:] == tuple(expected[r[0], r[1], kept, what] for kept in (False, True) for what in ("versions", "targets"))
