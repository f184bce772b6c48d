"""Sales filters and per-buyer aggregates.

Every aggregate groups by ``(cnpj, cpfCliente)``: ``cpf`` values repeat across
tenants, so the tenant is always part of the key. Aggregates are plain
``groupBy().agg()`` with count, sum and max, so Spark combines them map-side
before the shuffle; a hot buyer key (such as a placeholder ``cpf``) is reduced
to one row per input partition before it reaches a reducer.

Local-date bounds are applied twice: as a UTC range on the raw ``data`` column,
which Parquet can push down and use to skip row groups, and as the exact
local-date predicate, which keeps the rule exact whatever the bound.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clientela.config import (
    INACTIVE_DAYS,
    LOYALTY_SINCE,
    MIN_PURCHASES,
    SUCCESS_STATUS,
    VOUCHER_DAYS,
    VOUCHER_PAYMENT,
)
from clientela.functions.timecalc import (
    RunClock,
    date_literal,
    days_between,
    local_date,
    ntz_literal,
    parse_date,
)

BUYER = ["cnpj", "cpfCliente"]


def is_successful():
    return F.col("status") == F.lit(SUCCESS_STATUS)


def is_voucher():
    return F.col("tipoPagamento") == F.lit(VOUCHER_PAYMENT)


def successful_sales(sales: DataFrame) -> DataFrame:
    """Sales whose status is exactly ``SUCESSO`` (case and spaces count)."""
    return sales.where(is_successful())


def voucher_sales(sales: DataFrame) -> DataFrame:
    """Successful sales paid exactly with ``VOUCHER``."""
    return sales.where(is_successful() & is_voucher())


def on_or_after_local_day(clock: RunClock, day, column: str = "data"):
    """``local(column) >= day``, with a pushable UTC lower bound."""
    day = parse_date(day)
    ts = F.col(column)
    return (ts >= ntz_literal(clock.start_of_local_day(day))) & (local_date(ts) >= date_literal(day))


def within_local_days(clock: RunClock, first, last, column: str = "data"):
    """``first <= local(column) <= last``, with pushable UTC bounds."""
    first, last = parse_date(first), parse_date(last)
    ts = F.col(column)
    upper = clock.start_of_local_day(last.fromordinal(last.toordinal() + 1))
    return (
        (ts >= ntz_literal(clock.start_of_local_day(first)))
        & (ts < ntz_literal(upper))
        & local_date(ts).between(date_literal(first), date_literal(last))
    )


def sales_in_period(sales: DataFrame, clock: RunClock, since=LOYALTY_SINCE) -> DataFrame:
    """Successful sales with ``since <= local(data) <= D``, both ends inclusive."""
    return successful_sales(sales).where(within_local_days(clock, since, clock.today))


def recent_sales(sales: DataFrame, clock: RunClock, days: int = VOUCHER_DAYS) -> DataFrame:
    """Successful sales with ``local(data) >= D - days``; future-dated sales count."""
    return successful_sales(sales).where(on_or_after_local_day(clock, clock.day(-days)))


def purchase_recency(sales: DataFrame, clock: RunClock) -> DataFrame:
    """Latest successful sale per buyer over all time and the local days since it."""
    return (
        successful_sales(sales)
        .groupBy(*BUYER)
        .agg(F.max("data").alias("last_purchase"))
        .withColumn("days_since_last_purchase", days_between(clock.today_column(), local_date(F.col("last_purchase"))))
    )


def purchase_stats(sales: DataFrame, clock: RunClock, since=LOYALTY_SINCE) -> DataFrame:
    """Count, exact total and latest successful sale per buyer in the period."""
    return (
        sales_in_period(sales, clock, since)
        .groupBy(*BUYER)
        .agg(
            F.count(F.lit(1)).alias("purchase_count"),
            F.sum("valor").cast("decimal(28,2)").alias("total_spent"),
            F.max("data").alias("last_purchase"),
        )
    )


def recent_voucher_users(sales: DataFrame, clock: RunClock, days: int = VOUCHER_DAYS) -> DataFrame:
    """Distinct buyers with a successful voucher sale on or after ``D - days``."""
    return (
        voucher_sales(sales)
        .where(on_or_after_local_day(clock, clock.day(-days)))
        .select(*BUYER)
        .distinct()
    )


def inactive_buyers(sales: DataFrame, clock: RunClock, inactive_days: int = INACTIVE_DAYS) -> DataFrame:
    """Buyers whose last successful purchase is ``inactive_days`` or more local days old."""
    return purchase_recency(sales, clock).where(F.col("days_since_last_purchase") >= inactive_days)


def frequent_buyers(
    sales: DataFrame, clock: RunClock, since=LOYALTY_SINCE, min_purchases: int = MIN_PURCHASES
) -> DataFrame:
    """Buyers with at least ``min_purchases`` successful purchases in the period."""
    return purchase_stats(sales, clock, since).where(F.col("purchase_count") >= min_purchases)


def purchase_days(sales: DataFrame, clock: RunClock) -> DataFrame:
    """``(cnpj, cpfCliente, day)``: the distinct local days, up to ``D``, on which known buyers purchased."""
    ts = F.col("data")
    tomorrow = ntz_literal(clock.start_of_local_day(clock.day(1)))
    return (
        successful_sales(sales)
        .where(F.col("cpfCliente").isNotNull() & (ts < tomorrow) & (local_date(ts) <= clock.today_column()))
        .select(*BUYER, local_date(ts).alias("day")).distinct()
    )


def inactivity_return_curve(sales: DataFrame, clock: RunClock, thresholds: Iterable[int] = (30, 60, 90, 120, 180)) -> DataFrame:
    """Per tenant and number of days, how many absences lasted that long and how many of them ended.

    Each local day on which a buyer purchased starts an absence. It ends on the
    buyer's next purchase day, or is still open today. The window runs over
    distinct purchase days, so a hot buyer key has one row a day at most.
    """
    days = purchase_days(sales, clock)
    following = F.lead("day").over(Window.partitionBy(*BUYER).orderBy("day"))
    absences = days.select("cnpj", "day", following.alias("back")).select(
        "cnpj", F.datediff(F.coalesce("back", clock.today_column()), "day").alias("length"), F.col("back").isNotNull().cast("long").alias("returned")
    )
    # Counted by length first, so that only few rows are repeated for each threshold.
    by_length = absences.groupBy("cnpj", "length").agg(F.count(F.lit(1)).alias("absences"), F.sum("returned").alias("returned"))
    limits = F.array(*(F.lit(int(t)) for t in sorted(set(thresholds))))
    reached = by_length.select("cnpj", F.explode(F.filter(limits, lambda t: t <= F.col("length"))).alias("threshold_days"), "absences", "returned")
    return (
        reached.groupBy("cnpj", "threshold_days")
        .agg(F.sum("absences").alias("absences"), F.sum("returned").alias("returned"))
        .withColumn("return_share", F.col("returned") / F.col("absences"))
    )
