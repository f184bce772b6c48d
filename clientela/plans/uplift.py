"""Do lapsed buyers return more often after a reactivation message than without one?

Each message to a lapsed buyer is compared with the buyers of its tenant who had
been away about as long on that day and got none. Those are never listed for
each message. How many buyers are away for how long changes only on certain
days, so the changes are summed up per tenant, and running totals tell the
number on any day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clientela.config import INACTIVE_DAYS, REACTIVATION
from clientela.functions.timecalc import RunClock, date_literal, local_date
from clientela.operators.history import campaign_history
from clientela.operators.sales import purchase_days
from clientela.plans.conversions import recipients

# Days within which a return counts, and for which a message rules a buyer out of comparison.
RETURN_DAYS = 30
# Buyers are alike if they have been away for the same number of so many days.
AWAY_STEP = 30

GROUP = ["cnpj", "span", "day"]


def _away_changes(days: DataFrame, last_day) -> DataFrame:
    """``(cnpj, span, day, buyers, returned)``: changes in the number of buyers away for ``span`` steps, and of those about to return."""
    following = F.lead("day").over(Window.partitionBy("cnpj", "cpf").orderBy("day"))
    absences = days.select("cnpj", "day", following.alias("back")).withColumn("until", F.least(F.coalesce("back", last_day), last_day))
    spans = F.sequence(F.lit(INACTIVE_DAYS // AWAY_STEP), F.floor(F.datediff("until", "day") / AWAY_STEP).cast("int"))
    stretches = (
        absences.where(F.datediff("until", "day") >= INACTIVE_DAYS).withColumn("span", F.explode(spans))
        .withColumn("first", F.date_add("day", F.col("span") * AWAY_STEP))
        .withColumn("end", F.date_add(F.least("until", F.date_add("first", AWAY_STEP - 1)), 1))
    )
    # Who comes back on day b has returned in time for all messages from b - RETURN_DAYS on.
    soon = F.greatest("first", F.date_sub("back", RETURN_DAYS))
    change = lambda day, buyers, returned: F.struct(day.alias("day"), F.lit(buyers).alias("buyers"), F.lit(returned).alias("returned"))
    returning = F.col("back").isNotNull() & (soon < F.col("end"))
    changes = F.array(
        change(F.col("first"), 1, 0), change(F.col("end"), -1, 0),
        F.when(returning, change(soon, 0, 1)), F.when(returning, change(F.col("end"), 0, -1)),
    )
    return (
        stretches.select("cnpj", "span", F.explode(changes).alias("change")).where(F.col("change").isNotNull())
        .select("cnpj", "span", "change.*").groupBy(*GROUP).agg(F.sum("buyers").alias("buyers"), F.sum("returned").alias("returned"))
    )


def _messaged_buyers(days: DataFrame, messaged: DataFrame, last_day) -> DataFrame:
    """``(cnpj, span, day, cases, cases_returned, ruled_out, ruled_out_returned)``: lapsed buyers with a message on the day, or up to it."""
    ahead = F.explode(F.sequence(F.lit(0), F.lit(RETURN_DAYS))).alias("after")
    asked = (
        messaged.select("cnpj", "cpf", "day", ahead).groupBy("cnpj", "cpf", F.date_add("day", F.col("after")).alias("day"))
        .agg((F.min("after") == 0).alias("case")).where(F.col("day") <= last_day)
    )
    # One row per buyer and day at most on both sides, so a hot buyer key stays small.
    rows = asked.withColumn("bought", F.lit(None).cast("date")).unionByName(
        days.select("cnpj", "cpf", "day", F.lit(None).cast("boolean").alias("case"), F.col("day").alias("bought"))
    )
    # A purchase on the day itself is a return, not the last one before.
    by_day = Window.partitionBy("cnpj", "cpf").orderBy("day", F.col("bought").isNotNull())
    before = F.last("bought", ignorenulls=True).over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    back = F.first("bought", ignorenulls=True).over(by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    returned = F.coalesce(F.datediff("back", "day") <= RETURN_DAYS, F.lit(False))
    count = lambda *which: F.count(F.when(F.expr(" and ".join(which)), 1))
    return (
        rows.withColumns({"before": before, "back": back}).where(F.col("case").isNotNull())
        .withColumns({"away": F.datediff("day", "before"), "returned": returned}).where(F.col("away") >= INACTIVE_DAYS)
        .groupBy("cnpj", F.floor(F.col("away") / AWAY_STEP).cast("int").alias("span"), "day")
        .agg(
            count("case").alias("cases"), count("case", "returned").alias("cases_returned"),
            F.count(F.lit(1)).alias("ruled_out"), count("returned").alias("ruled_out_returned"),
        )
    )


def reactivation_uplift(sales: DataFrame, history: DataFrame, customers: DataFrame, clock: RunClock) -> DataFrame:
    """Per tenant: messages to lapsed buyers, the share that returned, and the share expected without a message.

    A buyer is lapsed after ``INACTIVE_DAYS`` without a purchase, and returns
    with one on the day of the message or up to ``RETURN_DAYS`` later. Messages
    whose time to return is not over by the run's day are left out, as are
    those without anyone to compare with.
    """
    days = purchase_days(sales, clock).withColumnRenamed("cpfCliente", "cpf")
    last_day = date_literal(clock.day(-RETURN_DAYS))
    sent = campaign_history(history, REACTIVATION).where(F.col("sent_at").isNotNull())
    messaged = recipients(sent.select("cnpj", "user_id", local_date(F.col("sent_at")).alias("day")).distinct(), customers)
    known = _messaged_buyers(days, messaged, last_day)

    changes = _away_changes(days, last_day)
    rows = changes.unionByName(known.where("cases > 0"), allowMissingColumns=True)
    # Rows of the same day are peers, so a message sees all changes of its day.
    so_far = Window.partitionBy("cnpj", "span").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    compared = (
        rows.withColumns({c: F.sum(c).over(so_far) for c in ("buyers", "returned")}).where(F.col("cases").isNotNull())
        .withColumn("controls", F.col("buyers") - F.col("ruled_out")).where("controls > 0")
        .withColumn("share", (F.col("returned") - F.col("ruled_out_returned")) / F.col("controls"))
    )
    cases = F.sum("cases")
    return compared.groupBy("cnpj").agg(
        cases.alias("cases"), (F.sum("cases_returned") / cases).alias("return_share"),
        (F.sum(F.col("cases") * F.col("share")) / cases).alias("expected_share"),
    )
