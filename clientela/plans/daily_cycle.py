"""The whole daily cycle: log what both message feeds report, then select and publish.

Everything is kept in one folder. Feeds are logged through streaming
checkpoints and targets through the target store, so a rerun in the same folder
logs no event again and converges on the same targets, wherever the last run
stopped.
"""

from __future__ import annotations

import dataclasses
import uuid

from pyspark.sql import DataFrame

from clientela.functions.timecalc import RunClock
from clientela.plans.jobs import JobInputs, RunResult, daily_run
from clientela.sources import fs
from clientela.sources.target_store import TargetStore
from clientela.streaming.account_history import start_account_history_job
from clientela.streaming.history_job import HistoryJobPaths, read_history, start_history_job


def _store(targets: DataFrame, root: str) -> TargetStore:
    """The folder's target store; one whose creation was interrupted is passed over."""
    spark = targets.sparkSession
    for name in fs.child_dirs(spark, root):
        if fs.is_committed(spark, f"{root}/{name}/seed"):
            return TargetStore(spark, f"{root}/{name}")
    return TargetStore.create(spark, f"{root}/{uuid.uuid4().hex[:12]}", targets)


def run_daily_cycle(
    inputs: JobInputs, targets: DataFrame, changes: DataFrame, account_changes: DataFrame, root: str, clock: RunClock
) -> RunResult:
    """Bring the log of ``inputs`` up to date from both feeds (streams), then run all campaigns.

    ``targets`` are the stored targets that the first run in ``root`` starts from.
    """
    spark = targets.sparkSession
    logs = [HistoryJobPaths.under(f"{root}/{name}") for name in ("tenant-messages", "account-messages")]
    queries = [start_history_job(changes, logs[0]), start_account_history_job(account_changes, inputs.settings, logs[1])]
    # Selection needs the complete log.
    for query in queries:
        query.awaitTermination()
    history = inputs.history
    for log in logs:
        history = history.unionByName(read_history(spark, log.events))
    return daily_run(dataclasses.replace(inputs, history=history), _store(targets, f"{root}/targets"), clock)
