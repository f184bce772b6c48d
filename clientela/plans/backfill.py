"""The four audiences for every day of a range: past days recomputed, or coming days forecast.

Running the four audiences once per day, or crossing every customer with every
day, would grow with customers times days. Instead, each customer row is joined
once to its messages and purchases, which gives the stretches of days on which
it belongs to an audience:

* birthday: the birthdays within the range, unless messaged since;
* welcome: the day after the fixed-offset registration day;
* reactivation and loyalty: every rule is monotone in the run day (days since
  the last purchase grow, the period count grows, a message or voucher falls
  out of its window), so each customer is eligible from one first day on.

The loyalty first day is the day the period count reaches the minimum: a
running sum over per-day counts, so a buyer's window holds at most one row per
day, never one per sale. Later rows are not hidden: a sale or message after a
run day counts, exactly as a single run at that day would see it.

``campaign_audience_backfill`` lists all those days. ``campaign_calendar_forecast``
assumes that everyone selected is messaged: a customer's next day is then the
first one after the cooldown, which follows from the previous day alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientela.config import (
    BIRTHDAY,
    COOLDOWN_DAYS,
    INACTIVE_DAYS,
    LOYALTY,
    LOYALTY_SINCE,
    MIN_PURCHASES,
    REACTIVATION,
    VOUCHER_DAYS,
    WELCOME,
    ZONE,
)
from clientela.functions.phones import is_contactable, normalize_phone
from clientela.functions.timecalc import RunClock, date_literal, fixed_offset_date, local_date, parse_date
from clientela.operators.customers import customer_id
from clientela.operators.sales import is_successful, is_voucher
from clientela.operators.sizing import ROW_SEED, hot_keys, skew_safe_join, with_row_seed
from clientela.plans.analytics import message_profile
from clientela.plans.audiences import AudienceInputs

RUN_TIME = dt.time(9, 30)
MAX_DAYS = 20000
DATE_STRETCH = "array<struct<campaignType: string, first: date, last: date>>"


def run_days(spark, start, end, run_time: dt.time = RUN_TIME, zone: str = ZONE) -> DataFrame:
    """One row per run date with its local ``D`` (the run instant is ``run_time`` UTC)."""
    start, end = parse_date(start), parse_date(end)
    n = (end - start).days + 1
    if n < 1:
        raise ValueError("end must not be before start")
    if n > MAX_DAYS:
        raise ValueError(f"at most {MAX_DAYS} days per backfill")
    instant = F.timestamp_add("SECOND", F.lit(run_time.hour * 3600 + run_time.minute * 60 + run_time.second),
                              F.col("run_date").cast("timestamp_ntz"))
    return (
        spark.range(n)
        .select(F.date_add(date_literal(start), F.col("id").cast("int")).alias("run_date"))
        .withColumn("D", local_date(instant, zone))
    )


def _after(ts: Column, days: int) -> Column:
    """First run day ``D`` on which ``local(ts) < D - days`` holds (NULL: always)."""
    return F.date_add(local_date(ts), days + 1)


def _greatest_date(*cols: Column) -> Column:
    floor = date_literal(dt.date(1, 1, 1))
    return F.greatest(*[F.coalesce(c, floor) for c in cols])


def _buyers(sales: DataFrame, since: dt.date) -> DataFrame:
    """Per buyer the last purchase, the last voucher, and the day on which the loyalty count is reached."""
    day = F.col("day")
    in_period = F.coalesce(day >= date_literal(since), F.lit(False))
    per_day = (
        sales.where(is_successful() & F.col("cpfCliente").isNotNull())
        .groupBy("cnpj", F.col("cpfCliente").alias("cpf"), local_date(F.col("data")).alias("day"))
        .agg(F.max("data").alias("last"), F.max(F.when(is_voucher(), F.col("data"))).alias("voucher"), F.count(F.lit(1)).alias("n"))
    )
    so_far = F.sum(F.when(in_period, F.col("n")).otherwise(0)).over(
        Window.partitionBy("cnpj", "cpf").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    )
    return per_day.withColumn("so_far", so_far).groupBy("cnpj", "cpf").agg(
        F.max("last").alias("last_purchase"), F.max("voucher").alias("last_voucher"),
        F.min(F.when(in_period & (F.col("so_far") >= MIN_PURCHASES), day)).alias("loyal_from"),
    )


def _birthdays(birth: Column, first: Column, last: Column) -> Column:
    """The days from ``first`` to ``last`` with the month and day of ``birth``."""
    born = F.to_date(birth)
    # A year without 29 February gives the 28th, which is then left out.
    yearly = F.transform(F.sequence(F.year(first), F.year(last)), lambda year: F.add_months(born, (year - F.year(born)) * 12))
    return F.filter(yearly, lambda d: (F.dayofmonth(d) == F.dayofmonth(born)) & d.between(first, last))


def eligible_stretches(inputs: AudienceInputs, d_first: Column, d_last: Column, since=LOYALTY_SINCE) -> DataFrame:
    """``(cnpj, customerId, phone, campaignType, first, last)``: local days on which a customer row belongs to an audience."""
    contact = with_row_seed(inputs.customers.where(is_contactable(F.col("telefone")))).select(
        "cnpj", customer_id(), "cpf", "dataNascimento", "dataCadastro", ROW_SEED,
        normalize_phone(F.col("telefone")).alias("phone"),
    )
    # Hot keys are counted on the register itself, not on the joined table.
    hot = hot_keys(contact, ["cnpj", "cpf"])
    known = skew_safe_join(
        contact.join(message_profile(inputs.history), ["cnpj", "customerId"], "left"),
        _buyers(inputs.sales, parse_date(since)), ["cnpj", "cpf"], "left", hot,
    )
    stretch = lambda campaign, first, last: F.struct(F.lit(campaign).alias("campaignType"), first.alias("first"), last.alias("last"))
    voucher_ok = _after(F.col("last_voucher"), VOUCHER_DAYS)
    birthdays = F.filter(
        _birthdays(F.col("dataNascimento"), d_first, d_last),
        lambda d: F.col("last_birthday_msg").isNull() | (local_date(F.col("last_birthday_msg")) < F.date_sub(d, COOLDOWN_DAYS[BIRTHDAY])),
    )
    welcome = F.when(F.col("welcomed").isNull(), F.date_add(fixed_offset_date(F.col("dataCadastro")), 1))
    # A buyer whose successful sales all lack a date has no last purchase.
    lapsed = F.when(F.col("last_purchase").isNotNull(), _greatest_date(
        F.date_add(local_date(F.col("last_purchase")), INACTIVE_DAYS), _after(F.col("last_reactivation_msg"), COOLDOWN_DAYS[REACTIVATION]),
        voucher_ok, d_first,
    ))
    loyal = F.when(F.col("loyal_from").isNotNull(), _greatest_date(
        F.col("loyal_from"), _after(F.col("last_loyalty_msg"), COOLDOWN_DAYS[LOYALTY]), voucher_ok, d_first,
    ))
    stretches = F.concat(
        F.coalesce(F.transform(birthdays, lambda d: stretch(BIRTHDAY, d, d)), F.array().cast(DATE_STRETCH)),
        F.array(stretch(WELCOME, welcome, welcome), stretch(REACTIVATION, lapsed, d_last), stretch(LOYALTY, loyal, d_last)),
    )
    found = known.select("cnpj", "customerId", "phone", F.explode(stretches).alias("s")).select("cnpj", "customerId", "phone", "s.*")
    return found.where(F.col("first").between(d_first, d_last))


def _local_range(start, end, run_time: dt.time) -> tuple[Column, Column]:
    """Local days of the first and the last run; those between follow, as the local day grows with the run date."""
    return tuple(date_literal(RunClock.at(dt.datetime.combine(parse_date(d), run_time)).today) for d in (start, end))


def campaign_audience_backfill(
    inputs: AudienceInputs,
    start,
    end,
    since=LOYALTY_SINCE,
    run_time: dt.time = RUN_TIME,
) -> DataFrame:
    """``(run_date, campaignType, cnpj, customerId, phone)`` for every day of the range."""
    # The range has at most MAX_DAYS rows, so it is safe to broadcast.
    days = F.broadcast(run_days(inputs.customers.sparkSession, start, end, run_time))
    return (
        eligible_stretches(inputs, *_local_range(start, end, run_time), since)
        .select("cnpj", "customerId", "phone", "campaignType", F.explode(F.sequence("first", "last")).alias("D"))
        .join(days, "D")
        .select("run_date", "campaignType", "cnpj", "customerId", "phone")
    )


def campaign_calendar_forecast(
    inputs: AudienceInputs, start, end, since=LOYALTY_SINCE, run_time: dt.time = RUN_TIME
) -> DataFrame:
    """``(run_date, cnpj, campaignType, n_messages)``: customers messaged on each day if every audience of the range is.

    A welcome message is sent once, a birthday message on every birthday, and
    reactivation and loyalty messages again as soon as their cooldown is over.
    A customer id that occurs in several rows is messaged when any of them is
    eligible, and once per day.
    """
    days = F.broadcast(run_days(inputs.customers.sparkSession, start, end, run_time))
    campaign = F.col("campaignType")
    customers = (
        eligible_stretches(inputs, *_local_range(start, end, run_time), since)
        .groupBy("cnpj", "customerId", "campaignType", F.when(campaign == BIRTHDAY, F.col("first")).alias("birthday"))
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )
    again = F.when(campaign == REACTIVATION, COOLDOWN_DAYS[REACTIVATION] + 1).when(campaign == LOYALTY, COOLDOWN_DAYS[LOYALTY] + 1)
    messaged = F.when(again.isNull(), F.array("first")).otherwise(
        F.sequence("first", "last", F.make_dt_interval(F.coalesce(again, F.lit(1))))
    )
    return (
        customers.select("cnpj", "campaignType", F.explode(messaged).alias("D"))
        .join(days, "D")
        .groupBy("run_date", "cnpj", "campaignType").agg(F.count(F.lit(1)).alias("n_messages"))
    )
