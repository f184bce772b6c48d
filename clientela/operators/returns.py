"""How likely each buyer is to purchase again soon, learned from earlier purchases."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientela.functions.timecalc import RunClock
from clientela.operators.sales import BUYER, purchase_days

# Learned from what happened after so many earlier days, one period apart.
PERIODS_LEARNED = 6
# Purchase days are counted over so many last days.
LOOKBACKS = (30, 90, 365)


def _measures(days: DataFrame, clock: RunClock, period: int) -> DataFrame:
    """One row per buyer and day of judgement (``back`` days before today) that a purchase precedes.

    ``returned`` tells whether a purchase followed within ``period`` days. One
    aggregation serves all days of judgement.
    """
    ago = F.datediff(clock.today_column(), "day")
    judged = [period * i for i in range(PERIODS_LEARNED + 1)]
    found = {}
    for back in judged:
        found[f"away_{back}"] = F.min(F.when(ago >= back, ago - back))
        found[f"first_{back}"] = F.max(F.when(ago >= back, ago - back))
        found[f"returned_{back}"] = F.max(F.when((ago < back) & (ago >= back - period), 1).otherwise(0))
        for n in LOOKBACKS:
            found[f"bought_{n}_{back}"] = F.count(F.when((ago >= back) & (ago < back + n), 1))
    names = ["away", "first", "returned", *(f"bought_{n}" for n in LOOKBACKS)]
    each = [F.struct(F.lit(back).alias("back"), *(F.col(f"{name}_{back}").alias(name) for name in names)) for back in judged]
    buyers = days.groupBy(*BUYER).agg(*(column.alias(name) for name, column in found.items()))
    return buyers.select(*BUYER, F.explode(F.array(*each)).alias("at")).select(*BUYER, "at.*").where(F.col("away").isNotNull())


def return_probability(sales: DataFrame, clock: RunClock, days: int = 30) -> DataFrame:
    """``(cnpj, cpfCliente, probability)`` of a purchase within ``days`` days after the run's, for every buyer until then.

    A logistic regression on how long buyers have been away, how long they have
    been known and how often they purchased lately. It learns from the same
    measures on earlier days, so no later sale is used. Where nobody or
    everybody returned so far, or nothing is known, all get an even estimate
    from the counts.
    """
    measures = _measures(purchase_days(sales, clock), clock, days)
    inputs = {
        "log_away": F.log1p("away"), "log_known": F.log1p("first"), "away_months": F.least(F.col("away") / 30, F.lit(24)),
        "once": (F.col("first") == F.col("away")).cast("double"),
        **{f"log_{n}": F.log1p(f"bought_{n}") for n in LOOKBACKS}, **{f"any_{n}": (F.col(f"bought_{n}") > 0).cast("double") for n in LOOKBACKS},
    }
    rows = VectorAssembler(inputCols=list(inputs), outputCol="features").transform(measures.withColumns(inputs))
    past, now = rows.where("back > 0").select("features", "returned"), rows.where("back = 0")
    seen, returned = past.agg(F.count(F.lit(1)), F.coalesce(F.sum("returned"), F.lit(0))).first()
    if returned in (0, seen):
        return now.select(*BUYER, F.lit((returned + 0.5) / (seen + 1)).alias("probability"))
    model = LogisticRegression(labelCol="returned", regParam=1e-4, maxIter=50).fit(past)
    likely = vector_to_array("probability")[1]
    return model.transform(now).select(*BUYER, F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), likely)).alias("probability"))
