"""The chance of a return against what happened afterwards."""

import datetime as dt
import math

import builders
from clientela import runner
from clientela.functions.timecalc import RunClock
from clientela.operators.returns import return_probability
from clientela.operators.sales import purchase_days
from clientela.sources.tables import Tables
from pyspark.sql import functions as F

AS_OF = "2025-08-15 09:30:00"


def test_estimates_beat_the_true_share_and_use_no_later_sale(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    sales = Tables(spark, data_dir).sales
    found = {(r.cnpj, r.cpfCliente): r.probability for r in runner.return_probability(spark, data_dir).collect()}
    later = purchase_days(sales, RunClock.at("2025-09-14 12:00:00")).where(F.col("day") > "2025-08-15")
    back = {(r.cnpj, r.cpfCliente) for r in later.collect()}
    assert set(found) == {(r.cnpj, r.cpfCliente) for r in purchase_days(sales, RunClock.at(AS_OF)).collect()}
    assert all(0 < p < 1 for p in found.values())
    share = sum(k in back for k in found) / len(found)
    loss = -sum(math.log(p if k in back else 1 - p) for k, p in found.items()) / len(found)
    even = -share * math.log(share) - (1 - share) * math.log(1 - share)
    assert loss <= 0.95 * even, (loss, even)

    known = sales.where(F.col("data") < F.lit("2025-08-16 03:00:00").cast("timestamp_ntz"))
    again = {(r.cnpj, r.cpfCliente): r.probability for r in return_probability(known, RunClock.at(AS_OF)).collect()}
    assert again.keys() == found.keys() and all(abs(again[k] - found[k]) < 1e-3 for k in found)


def test_little_to_learn_from(spark):
    clock = RunClock.at(AS_OF)
    assert return_probability(builders.sales(spark, []), clock).count() == 0
    once = builders.sales(spark, [{"data": dt.datetime(2025, 8, 10, 12)}, {"cpfCliente": None, "data": dt.datetime(2025, 8, 10)}])
    assert [r.probability for r in return_probability(once, clock).collect()] == [0.5]
