"""Customer-register operators: contact cleaning, day rules and register quality.

The register holds re-synced and repeated rows; unless an operator says it
merges them, every stored row is kept and repeated rows repeat in the output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientela.config import FIXED_OFFSET_HOURS, VOUCHER_DAYS
from clientela.functions.phones import digit_count, is_contactable, normalize_phone, phone_class, phone_digits
from clientela.functions.timecalc import RunClock, date_literal, fixed_offset_date, local_date, ntz_literal
from clientela.operators.sales import purchase_recency, recent_voucher_users, successful_sales
from clientela.operators.sizing import ROW_SEED, skew_safe_join, with_row_seed

CUSTOMER_COLUMNS = ["cnpj", "id", "nome", "cpf", "telefone", "dataNascimento", "dataCadastro"]


def customer_id():
    return F.col("id").cast("string").alias("customerId")


def contactable_customers(customers: DataFrame) -> DataFrame:
    """Rows whose phone has at least ten ASCII digits, with the digit string."""
    return customers.where(is_contactable(F.col("telefone"))).select(
        "cnpj",
        customer_id(),
        "telefone",
        phone_digits(F.col("telefone")).alias("digits"),
        digit_count(F.col("telefone")).alias("n_digits"),
    )


def normalize_phones(customers: DataFrame, ten_digit: str = "prefix") -> DataFrame:
    """Every row's phone as a country-coded digit string, NULL when unusable."""
    return customers.select(
        "cnpj", customer_id(), "telefone", normalize_phone(F.col("telefone"), ten_digit).alias("phone")
    )


def birthday_today(clock: RunClock):
    """Stored birth month and day equal ``D``'s, read without zone conversion."""
    born = F.col("dataNascimento")
    today = clock.today
    return born.isNotNull() & (F.month(born) == today.month) & (F.dayofmonth(born) == today.day)


def birthdays_today(customers: DataFrame, clock: RunClock) -> DataFrame:
    return customers.where(birthday_today(clock))


def registered_on_fixed_day(clock: RunClock, day: dt.date, hours: int = FIXED_OFFSET_HOURS):
    """Date of ``dataCadastro`` shifted by ``hours`` equals ``day``.

    Expressed as a half-open UTC range on the raw column so it reaches the
    scan, plus the exact expression.
    """
    start = dt.datetime.combine(day, dt.time()) - dt.timedelta(hours=hours)
    end = start + dt.timedelta(days=1)
    reg = F.col("dataCadastro")
    return (
        (reg >= ntz_literal(start))
        & (reg < ntz_literal(end))
        & (fixed_offset_date(reg, hours) == date_literal(day))
    )


def registered_yesterday(customers: DataFrame, clock: RunClock) -> DataFrame:
    """Rows registered on ``D - 1`` by the fixed-offset calendar."""
    return customers.where(registered_on_fixed_day(clock, clock.day(-1)))


def registration_date_mismatch(customers: DataFrame) -> DataFrame:
    """Rows whose fixed-offset registration date differs from the named-zone date."""
    reg = F.col("dataCadastro")
    return (
        customers.where(reg.isNotNull())
        .select("cnpj", customer_id(), "dataCadastro",
                fixed_offset_date(reg).alias("fixed_date"), local_date(reg).alias("zone_date"))
        .where(F.col("fixed_date") != F.col("zone_date"))
    )


def duplicate_customer_ids(customers: DataFrame) -> DataFrame:
    """Ids stored more than once per tenant, with how much the copies disagree.

    Distinct rows are formed first (a grouping on all seven columns, NULLs
    equal), so the per-id step sees each distinct row once.
    """
    distinct_rows = customers.groupBy(*CUSTOMER_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return (
        distinct_rows.groupBy("cnpj", "id")
        .agg(
            F.sum("copies").cast("long").alias("n_rows"),
            F.count(F.lit(1)).alias("n_distinct_rows"),
            F.countDistinct("telefone").alias("n_phones"),
            F.countDistinct("nome").alias("n_names"),
        )
        .where(F.col("n_rows") >= 2)
    )


def phone_quality_report(customers: DataFrame) -> DataFrame:
    """Rows per tenant and phone quality class."""
    return customers.groupBy("cnpj", phone_class(F.col("telefone")).alias("phone_class")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )


def customer_register_dedupe(customers: DataFrame) -> DataFrame:
    """One current row per ``(cnpj, id)`` out of re-synced copies.

    The register carries no sync time, so the kept copy is chosen by content:
    a contactable phone first, then the latest registration, then the row with
    the fewest NULLs, then the greatest values (a deterministic tie-break).
    Columns left NULL in the kept copy are filled from the other copies.
    ``n_copies`` counts the stored rows merged and ``n_phones`` their distinct
    phones, so a caller can see where copies disagreed. The choice is one
    ``max`` of a struct per key, which Spark combines map-side.
    """
    nulls = sum((F.col(c).isNull().cast("int") for c in CUSTOMER_COLUMNS[2:]), F.lit(0))
    rank = F.struct(
        is_contactable(F.col("telefone")).alias("contactable"),
        F.coalesce(F.col("dataCadastro"), ntz_literal(dt.datetime(1, 1, 1))).alias("registered"),
        (-nulls).alias("filled"),
        F.col("telefone").alias("t"),
        F.col("nome").alias("n"),
        F.col("cpf").alias("c"),
        F.col("dataNascimento").alias("b"),
        F.col("dataCadastro").alias("r"),
    )
    merged = customers.groupBy("cnpj", "id").agg(
        F.max(rank).alias("best"),
        F.max("nome").alias("any_nome"),
        F.max("cpf").alias("any_cpf"),
        F.max("telefone").alias("any_telefone"),
        F.max("dataNascimento").alias("any_nascimento"),
        F.max("dataCadastro").alias("any_cadastro"),
        F.count(F.lit(1)).alias("n_copies"),
        F.countDistinct("telefone").alias("n_phones"),
    )
    return merged.select(
        "cnpj",
        "id",
        F.coalesce("best.n", "any_nome").alias("nome"),
        F.coalesce("best.c", "any_cpf").alias("cpf"),
        F.coalesce("best.t", "any_telefone").alias("telefone"),
        F.coalesce("best.b", "any_nascimento").alias("dataNascimento"),
        F.coalesce("best.r", "any_cadastro").alias("dataCadastro"),
        "n_copies",
        "n_phones",
    )


def buyer_customer_join(customers: DataFrame, sales: DataFrame, clock: RunClock) -> DataFrame:
    """Customer rows matched to their own purchase recency through ``cpf`` within the tenant."""
    recency = purchase_recency(sales.where(F.col("cpfCliente").isNotNull()), clock).withColumnRenamed(
        "cpfCliente", "cpf"
    )
    return (
        skew_safe_join(
            with_row_seed(customers.where(F.col("cpf").isNotNull())).select("cnpj", customer_id(), "cpf", ROW_SEED),
            recency, ["cnpj", "cpf"], "inner",
        )
        .select("cnpj", "customerId", "cpf", "last_purchase", "days_since_last_purchase")
    )


def voucher_user_exclusion(customers: DataFrame, sales: DataFrame, clock: RunClock, days: int = VOUCHER_DAYS) -> DataFrame:
    """Customer rows left after removing the tenant's recent voucher users."""
    users = recent_voucher_users(sales.where(F.col("cpfCliente").isNotNull()), clock, days).withColumnRenamed(
        "cpfCliente", "cpf"
    )
    return skew_safe_join(with_row_seed(customers), users, ["cnpj", "cpf"], "left_anti").select(*CUSTOMER_COLUMNS)


def unmatched_sales(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Per tenant, successful sales whose buyer matches no customer ``cpf`` of that tenant.

    Sales are reduced to one row per buyer before the anti-join, so a hot
    buyer key (a placeholder ``cpf``) is combined map-side and the join sees
    it once.
    """
    known = customers.where(F.col("cpf").isNotNull()).select("cnpj", F.col("cpf").alias("cpfCliente")).distinct()
    per_buyer = successful_sales(sales).groupBy("cnpj", "cpfCliente").agg(
        F.count(F.lit(1)).alias("n"), F.sum("valor").alias("spent")
    )
    return (
        per_buyer.join(known, ["cnpj", "cpfCliente"], "left_anti")
        .groupBy("cnpj")
        .agg(
            F.sum("n").cast("long").alias("n_sales"),
            F.sum("spent").cast("decimal(28,2)").alias("total_valor"),
            F.count("cpfCliente").alias("n_buyers"),
        )
    )
