"""Whole-system properties: closed loop, tenant isolation, partitioning independence."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clientela import schemas
from clientela.functions.timecalc import RunClock
from clientela.plans import audiences, jobs
from clientela.plans.audiences import Inputs
from clientela.sources.tables import Tables
from clientela.sources.target_store import TargetStore
from clientela.streaming import history_job

AUDIENCES = [audiences.birthday_audience, audiences.welcome_audience,
             audiences.reactivation_audience, audiences.loyalty_audience]


def _bag(df):
    return Counter(map(tuple, df.collect()))


def test_sent_messages_suppress_the_next_selection(spark, data_root, scratch):
    tables = Tables(spark, f"{data_root}/sf0.01")
    clock = RunClock.at("2025-09-15 09:30:00")
    store = TargetStore.create(spark, f"{scratch}/store", tables.targets)
    result = jobs.daily_run(jobs.JobInputs.from_tables(tables), store, clock)
    published = result.report.where("published").select("account_id", "campaignType")
    fresh = store.read().join(published, ["account_id", "campaignType"]).where(F.col("createdAt") == clock.as_of_column())
    assert fresh.count() > 0
    # The sender creates one message per fresh target, an hour after the run (made-up events).
    cnpj = result.resolved.select("account_id", "cnpj")
    sent_at = F.lit(dt.datetime(2025, 9, 15, 10, 30)).cast("timestamp_ntz")
    events = fresh.join(cnpj, "account_id").select(
        F.concat(F.lit("ev-"), F.col("account_id"), F.lit("-"), F.col("campaignType"), F.lit("-"), F.col("customerId")).alias("event_id"),
        sent_at.alias("event_time"),
        F.concat_ws("/", F.lit("users"), F.col("cnpj"), F.lit("campaigns"), F.col("campaignType"), F.lit("messages"),
                    F.concat(F.col("account_id"), F.lit("-"), F.col("customerId"))).alias("path"),
        F.lit("create").alias("op"),
        F.lit(None).cast(schemas.MESSAGE_DOC).alias("before"),
        F.struct(F.col("customerId").alias("userId"), sent_at.alias("sentAt"), F.lit("sent").alias("status"),
                 F.lit("oi").alias("content"), F.col("phone").alias("phone")).alias("after"),
    )
    events.write.parquet(f"{scratch}/feed")
    paths = history_job.HistoryJobPaths.under(f"{scratch}/job")
    history_job.run_history_job(history_job.read_change_stream(spark, f"{scratch}/feed"), paths)
    history = tables.history.unionByName(history_job.read_history(spark, paths.events))
    again = Inputs(tables.customers, tables.sales, history)
    before = Inputs(tables.customers, tables.sales, tables.history)
    parts = F.split("path", "/")
    messaged = events.select(parts[1].alias("cnpj"), parts[3].alias("campaign"), F.col("after.userId").alias("customerId"))
    for select in AUDIENCES:
        campaign = select.__name__.split("_")[0]
        reached = messaged.where(F.col("campaign") == campaign).select("cnpj", "customerId")
        assert select(before, clock).join(reached, ["cnpj", "customerId"]).count() > 0 or reached.count() == 0
        assert select(again, clock).join(reached, ["cnpj", "customerId"]).count() == 0, campaign


def test_all_tenants_equal_union_of_single_tenants(spark, data_root):
    tables = Tables(spark, f"{data_root}/odd")
    clock = RunClock.at()
    tenants = [r.cnpj for r in tables.customers.select("cnpj").distinct().orderBy("cnpj").limit(3).collect()]
    for select in AUDIENCES:
        whole = select(tables, clock).where(F.col("cnpj").isin(tenants))
        parts = None
        for t in tenants:
            one = Inputs(tables.customers.where(F.col("cnpj") == t), tables.sales.where(F.col("cnpj") == t),
                         tables.history.where(F.col("cnpj") == t))
            part = select(one, clock)
            parts = part if parts is None else parts.unionByName(part)
        assert _bag(whole) == _bag(parts), select.__name__


@pytest.mark.parametrize("partitions", [1, 7])
def test_results_do_not_depend_on_partitioning(spark, data_root, partitions):
    tables = Tables(spark, f"{data_root}/odd")
    clock = RunClock.at()
    shuffled = Inputs(tables.customers.repartition(partitions), tables.sales.repartition(partitions, "data"),
                      tables.history.repartition(partitions))
    for select in AUDIENCES:
        assert _bag(select(tables, clock)) == _bag(select(shuffled, clock)), select.__name__
