"""The four campaign audiences, for every tenant in one plan each.

Each audience narrows the customer register first, using the cheapest
predicates (day rules and phone checks), then applies suppression as
``left_anti`` joins keyed by ``(cnpj, customerId)`` or ``(cnpj, cpf)``. Sales
and the message log are reduced per key before any join, so a join never
multiplies customer rows, and the recency rules become UTC range filters that
reach the Parquet scan.

Rows of the register that repeat stay repeated here; publishing keeps one
target per customer id.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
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
)
from clientela.functions.phones import is_contactable, normalize_phone
from clientela.functions.timecalc import RunClock, date_literal, days_between, iso_utc_text, local_date
from clientela.operators.customers import birthday_today, customer_id, registered_on_fixed_day
from clientela.operators.history import ever_messaged, messaged_since
from clientela.operators.sizing import ROW_SEED, hot_keys, skew_safe_join, with_row_seed
from clientela.operators.sales import on_or_after_local_day, purchase_recency, purchase_stats, voucher_sales


# Customers meet buyer facts on the tenant and the personal tax id.
BUYER_KEY = ["cnpj", "cpf"]


class AudienceInputs(Protocol):
    customers: DataFrame
    sales: DataFrame
    history: DataFrame


@dataclass
class Inputs:
    """Input tables given as DataFrames (any source, batch)."""

    customers: DataFrame
    sales: DataFrame
    history: DataFrame


def _contact(customers: DataFrame) -> DataFrame:
    """Contactable rows with the columns every audience needs.

    Each row carries a seed that tells repeated copies apart, so a hot key
    made of identical rows still spreads in the salted joins.
    """
    return with_row_seed(customers.where(is_contactable(F.col("telefone")))).select(
        ROW_SEED,
        "cnpj",
        customer_id(),
        F.col("nome").alias("name"),
        "telefone",
        "cpf",
        "dataNascimento",
        "dataCadastro",
    )


def _phone() -> Column:
    return normalize_phone(F.col("telefone")).alias("phone")


def _recent_voucher_cpfs(sales: DataFrame, clock: RunClock, days: int) -> DataFrame:
    return (
        voucher_sales(sales)
        .where(F.col("cpfCliente").isNotNull() & on_or_after_local_day(clock, clock.day(-days)))
        .select("cnpj", F.col("cpfCliente").alias("cpf"))
        .distinct()
    )


def birthday_audience(inputs: AudienceInputs, clock: RunClock) -> DataFrame:
    """Birthday today (stored month and day), contactable, no birthday message on or after ``D``."""
    cooldown = COOLDOWN_DAYS[BIRTHDAY]
    return (
        _contact(inputs.customers.where(birthday_today(clock)))
        .join(messaged_since(inputs.history, BIRTHDAY, clock, clock.day(-cooldown)), ["cnpj", "customerId"], "left_anti")
        .select(
            "cnpj", "customerId", "name", _phone(),
            iso_utc_text(F.col("dataNascimento")).alias("birthDate"),
            iso_utc_text(F.col("dataCadastro")).alias("registrationDate"),
        )
    )


def welcome_audience(inputs: AudienceInputs, clock: RunClock) -> DataFrame:
    """Registered on ``D - 1`` (fixed UTC-3 day), contactable, never sent a welcome message."""
    return (
        _contact(inputs.customers.where(registered_on_fixed_day(clock, clock.day(-1))))
        .join(ever_messaged(inputs.history, WELCOME), ["cnpj", "customerId"], "left_anti")
        .select(
            "cnpj", "customerId", "name", _phone(),
            iso_utc_text(F.col("dataCadastro")).alias("registrationDate"),
        )
    )


def _not_recent(ts: Column, clock: RunClock, days: int) -> Column:
    return ts.isNull() | (local_date(ts) < date_literal(clock.day(-days)))


def reactivation_audience(
    inputs: AudienceInputs,
    clock: RunClock,
    inactive_days: int = INACTIVE_DAYS,
    cooldown_days: int = COOLDOWN_DAYS[REACTIVATION],
    voucher_days: int = VOUCHER_DAYS,
    profile: DataFrame | None = None,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Lapsed buyers: last successful sale ``inactive_days`` or more local days ago.

    Without a reactivation message on or after ``D - cooldown_days`` and
    without a successful voucher sale on or after ``D - voucher_days``.
    ``profile`` (from ``buyer_profile``) replaces the two scans of sales;
    ``hot`` (hot ``(cnpj, cpf)`` keys) replaces the counting pass.
    """
    if profile is not None:
        days = days_between(clock.today_column(), local_date(F.col("last_purchase")))
        lapsed = profile.where(
            F.col("last_purchase").isNotNull() & (days >= inactive_days)
            & _not_recent(F.col("last_voucher"), clock, voucher_days)
        ).select("cnpj", "cpf", "last_purchase", days.alias("days_since_last_purchase"))
        contact = _contact(inputs.customers.where(F.col("cpf").isNotNull()))
        return (
            skew_safe_join(contact, lapsed, BUYER_KEY, "inner", hot)
            .join(messaged_since(inputs.history, REACTIVATION, clock, clock.day(-cooldown_days)), ["cnpj", "customerId"], "left_anti")
            .select(
                "cnpj", "customerId", "name", _phone(),
                iso_utc_text(F.col("last_purchase")).alias("lastPurchaseDate"),
                F.col("days_since_last_purchase").alias("daysSinceLastPurchase"),
            )
        )
    lapsed = (
        purchase_recency(inputs.sales.where(F.col("cpfCliente").isNotNull()), clock)
        .where(F.col("days_since_last_purchase") >= inactive_days)
        .withColumnRenamed("cpfCliente", "cpf")
    )
    contact = _contact(inputs.customers.where(F.col("cpf").isNotNull()))
    hot = hot if hot is not None else hot_keys(contact, BUYER_KEY)
    joined = skew_safe_join(contact, lapsed, BUYER_KEY, "inner", hot).join(
        messaged_since(inputs.history, REACTIVATION, clock, clock.day(-cooldown_days)), ["cnpj", "customerId"], "left_anti"
    )
    return (
        skew_safe_join(joined, _recent_voucher_cpfs(inputs.sales, clock, voucher_days), BUYER_KEY, "left_anti", hot)
        .select(
            "cnpj", "customerId", "name", _phone(),
            iso_utc_text(F.col("last_purchase")).alias("lastPurchaseDate"),
            F.col("days_since_last_purchase").alias("daysSinceLastPurchase"),
        )
    )


def loyalty_audience(
    inputs: AudienceInputs,
    clock: RunClock,
    since=LOYALTY_SINCE,
    min_purchases: int = MIN_PURCHASES,
    cooldown_days: int = COOLDOWN_DAYS[LOYALTY],
    voucher_days: int = VOUCHER_DAYS,
    ordered: bool = True,
    profile: DataFrame | None = None,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Frequent buyers: ``min_purchases`` or more successful sales from ``since`` to ``D``.

    Without a loyalty message on or after ``D - cooldown_days`` and without a
    successful voucher sale on or after ``D - voucher_days``. Most purchases
    first when ``ordered``; publishing skips the sort. ``profile`` (from
    ``buyer_profile`` with the same ``since``) replaces the two scans of sales;
    ``hot`` (hot ``(cnpj, cpf)`` keys) replaces the counting pass.
    """
    if profile is not None:
        frequent = profile.where(
            (F.col("period_count") >= min_purchases) & _not_recent(F.col("last_voucher"), clock, voucher_days)
        ).select(
            "cnpj", "cpf",
            F.col("period_count").alias("purchase_count"),
            F.col("period_spent").alias("total_spent"),
            F.col("period_last").alias("last_purchase"),
        )
        joined = skew_safe_join(_contact(inputs.customers.where(F.col("cpf").isNotNull())), frequent, BUYER_KEY, "inner", hot)
    else:
        frequent = (
            purchase_stats(inputs.sales.where(F.col("cpfCliente").isNotNull()), clock, since)
            .where(F.col("purchase_count") >= min_purchases)
            .withColumnRenamed("cpfCliente", "cpf")
        )
        contact = _contact(inputs.customers.where(F.col("cpf").isNotNull()))
        hot = hot if hot is not None else hot_keys(contact, BUYER_KEY)
        joined = skew_safe_join(
            skew_safe_join(contact, frequent, BUYER_KEY, "inner", hot),
            _recent_voucher_cpfs(inputs.sales, clock, voucher_days), BUYER_KEY, "left_anti", hot,
        )
    out = (
        joined
        .join(messaged_since(inputs.history, LOYALTY, clock, clock.day(-cooldown_days)), ["cnpj", "customerId"], "left_anti")
        .select(
            "cnpj", "customerId", "name", _phone(),
            F.col("purchase_count").alias("purchaseCount"),
            F.col("total_spent").alias("totalSpent"),
            iso_utc_text(F.col("last_purchase")).alias("lastPurchaseDate"),
        )
    )
    return out.orderBy(F.desc("purchaseCount"), "cnpj", "customerId") if ordered else out


PAYLOAD_COLUMNS = (
    "birthDate",
    "registrationDate",
    "lastPurchaseDate",
    "daysSinceLastPurchase",
    "purchaseCount",
    "totalSpent",
)

PAYLOAD_TYPES = {
    "birthDate": "string",
    "registrationDate": "string",
    "lastPurchaseDate": "string",
    "daysSinceLastPurchase": "bigint",
    "purchaseCount": "bigint",
    "totalSpent": "decimal(28,2)",
}


def with_all_payload(audience: DataFrame) -> DataFrame:
    """Audience rows with every payload column, NULL where the campaign has none."""
    cols = [
        F.col(c).cast(PAYLOAD_TYPES[c]).alias(c) if c in audience.columns else F.lit(None).cast(PAYLOAD_TYPES[c]).alias(c)
        for c in PAYLOAD_COLUMNS
    ]
    return audience.select("cnpj", "customerId", "name", "phone", *cols)
