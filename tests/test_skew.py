"""Hot and NULL keys: salted joins and aggressive adaptive settings give the plain results."""

import datetime as dt
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from clientela import schemas
from clientela.functions.timecalc import RunClock
from clientela.operators import customers as cust_ops
from clientela.operators import history as hist_ops
from clientela.operators import sizing
from clientela.plans import analytics, audiences
from clientela.plans.audiences import Inputs
from clientela.sources.tables import Tables

FORCED = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.shuffle.partitions": "13",
}


def _skewed_inputs(spark, data_root):
    """The odd tables plus made-up hot rows: a placeholder cpf and NULL cpfs in one tenant."""
    t = Tables(spark, f"{data_root}/odd")
    hot = t.customers.agg(F.max("cnpj")).first()[0]
    base = dt.datetime(2025, 1, 1)
    extra_customers = spark.createDataFrame(
        [(hot, 900000 + i, f"Cliente {i}", "00000000000" if i % 3 else None, f"(11) 9{i:08d}",
          dt.datetime(1980, 9, 15), base) for i in range(3000)],
        schemas.CUSTOMERS,
    )
    extra_sales = spark.createDataFrame(
        [(hot, "00000000000" if i % 5 else None, base + dt.timedelta(hours=i), Decimal("12.50"), "SUCESSO",
          "VOUCHER" if i % 97 == 0 else "CARTAO") for i in range(20000)],
        schemas.SALES,
    )
    return Inputs(t.customers.unionByName(extra_customers), t.sales.unionByName(extra_sales), t.history)


def _results(inputs, clock):
    return {
        "loyalty": Counter(map(tuple, audiences.loyalty_audience(inputs, clock).collect())),
        "reactivation": Counter(map(tuple, audiences.reactivation_audience(inputs, clock).collect())),
        "all": Counter(map(tuple, analytics.all_audiences(inputs, clock).collect())),
        "unmatched": Counter(map(tuple, cust_ops.unmatched_sales(inputs.customers, inputs.sales).collect())),
        "orphans": Counter(map(tuple, hist_ops.orphan_history_rows(inputs.customers, inputs.history).collect())),
        "vouchers": Counter(map(tuple, cust_ops.voucher_user_exclusion(inputs.customers, inputs.sales, clock).collect())),
    }


def test_sort_merge_plans_with_small_partitions_give_the_same_results(spark, data_root):
    inputs = _skewed_inputs(spark, data_root)
    clock = RunClock.at()
    expected = _results(inputs, clock)
    old = {k: spark.conf.get(k, None) for k in FORCED}
    try:
        for k, v in FORCED.items():
            spark.conf.set(k, v)
        got = _results(inputs, clock)
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert expected["loyalty"] and expected["all"]
    for name in expected:
        assert got[name] == expected[name], name


def test_salted_join_equals_plain_join(spark):
    # Made-up keys: "hot" has most rows, NULLs a good share, the rest are single.
    rows = [("t", "hot", i) for i in range(3000)] + [("t", None, i) for i in range(500)] + \
        [("t", f"k{i}", i) for i in range(200)] + [("u", "hot", 1)]
    left = spark.createDataFrame(rows, "cnpj string, cpf string, n int")
    right = spark.createDataFrame([("t", "hot", "H"), ("t", "k1", "A"), ("t", "k7", "B"), ("v", "hot", "X")],
                                  "cnpj string, cpf string, tag string")
    hot = sizing.hot_keys(left, ["cnpj", "cpf"], hot_rows=1000, max_hot=10)
    assert [tuple(r)[:2] for r in hot.collect()] == [("t", "hot")]
    for how in ("inner", "left", "left_semi", "left_anti"):
        plain = Counter(map(tuple, left.join(right, ["cnpj", "cpf"], how).collect()))
        salted = Counter(map(tuple, sizing.skew_safe_join(left, right, ["cnpj", "cpf"], how, hot, salts=16).collect()))
        assert salted == plain, how


def test_audiences_with_salting_active_equal_defaults(spark, data_root, monkeypatch):
    inputs = _skewed_inputs(spark, data_root)
    clock = RunClock.at()
    expected = _results(inputs, clock)
    monkeypatch.setattr(sizing, "HOT_ROWS", 500)
    monkeypatch.setattr(sizing, "SALTS", 8)
    assert sizing.hot_keys(inputs.customers, ["cnpj", "cpf"]).count() == 1
    got = _results(inputs, clock)
    for name in expected:
        assert got[name] == expected[name], name


def test_identical_copies_of_a_hot_key_are_told_apart(spark):
    # Made-up: 2000 identical rows of one key, as a re-sync storm might leave.
    left = sizing.with_row_seed(spark.createDataFrame([("t", "hot", 1)] * 2000 + [("t", "k", 2)], "cnpj string, cpf string, n int"))
    assert left.select(sizing.ROW_SEED).distinct().count() == 2001
    right = spark.createDataFrame([("t", "hot", "H")], "cnpj string, cpf string, tag string")
    hot = sizing.hot_keys(left, ["cnpj", "cpf"], hot_rows=100)
    for how in ("inner", "left", "left_anti"):
        plain = left.join(right, ["cnpj", "cpf"], how).drop(sizing.ROW_SEED)
        salted = sizing.skew_safe_join(left, right, ["cnpj", "cpf"], how, hot, salts=16).drop(sizing.ROW_SEED)
        assert Counter(map(tuple, salted.collect())) == Counter(map(tuple, plain.collect())), how
