"""All four audiences in one pass: eligibility flags, overlaps and funnels.

``customer_features`` joins every customer row once to two per-key profiles:

* the message profile, one row per ``(cnpj, recipient)`` with the latest send
  time of each campaign and whether a welcome message ever exists;
* the buyer profile, one row per ``(cnpj, cpf)`` with the all-time last
  purchase, the loyalty-period count, total and last purchase, and the last
  voucher purchase.

Each profile is one conditional aggregation over its table (one scan and one
shuffle instead of one per campaign), combined map-side before the shuffle.
Both joins are left joins on unique keys, so customer rows are neither lost
nor multiplied. Every campaign stage is then a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientela.config import (
    BIRTHDAY,
    CAMPAIGNS,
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
from clientela.functions.timecalc import RunClock, date_literal, days_between, iso_utc_text, local_date, parse_date
from clientela.operators.customers import birthday_today, customer_id, registered_on_fixed_day
from clientela.operators.sales import is_successful, is_voucher
from clientela.operators.sizing import ROW_SEED, hot_keys, skew_safe_join, with_row_seed
from clientela.plans.audiences import PAYLOAD_COLUMNS, PAYLOAD_TYPES, AudienceInputs


def message_profile(history: DataFrame) -> DataFrame:
    ct, sent = F.col("campaign_type"), F.col("sent_at")
    return (
        history.where(ct.isin(*CAMPAIGNS))
        .groupBy("cnpj", F.col("user_id").alias("customerId"))
        .agg(
            F.max(F.when(ct == BIRTHDAY, sent)).alias("last_birthday_msg"),
            F.max(F.when(ct == WELCOME, F.lit(1))).alias("welcomed"),
            F.max(F.when(ct == REACTIVATION, sent)).alias("last_reactivation_msg"),
            F.max(F.when(ct == LOYALTY, sent)).alias("last_loyalty_msg"),
        )
    )


def buyer_profile(sales: DataFrame, clock: RunClock, since=LOYALTY_SINCE) -> DataFrame:
    since = parse_date(since)
    data = F.col("data")
    day = local_date(data)
    in_period = day.between(date_literal(since), clock.today_column())
    return (
        sales.where(is_successful() & F.col("cpfCliente").isNotNull())
        .groupBy("cnpj", F.col("cpfCliente").alias("cpf"))
        .agg(
            F.max(data).alias("last_purchase"),
            F.count(F.when(in_period, 1)).alias("period_count"),
            F.sum(F.when(in_period, F.col("valor"))).cast("decimal(28,2)").alias("period_spent"),
            F.max(F.when(in_period, data)).alias("period_last"),
            F.max(F.when(is_voucher(), data)).alias("last_voucher"),
        )
    )


def customer_features(inputs: AudienceInputs, clock: RunClock, since=LOYALTY_SINCE) -> DataFrame:
    """Every customer row with the facts each campaign rule needs."""
    customers = with_row_seed(inputs.customers).select(
        "cnpj", "id", customer_id(), "nome", "cpf", "telefone", "dataNascimento", "dataCadastro", ROW_SEED
    )
    # Hot cpf keys are counted on the register itself, not on the joined table.
    hot = hot_keys(customers, ["cnpj", "cpf"])
    with_messages = customers.join(message_profile(inputs.history), ["cnpj", "customerId"], "left")
    return skew_safe_join(with_messages, buyer_profile(inputs.sales, clock, since), ["cnpj", "cpf"], "left", hot)


def _before(ts: Column, clock: RunClock, days: int) -> Column:
    """Never, or local date before ``D - days``."""
    return ts.isNull() | (local_date(ts) < date_literal(clock.day(-days)))


def stage_flags(
    clock: RunClock,
    inactive_days: int = INACTIVE_DAYS,
    min_purchases: int = MIN_PURCHASES,
    voucher_days: int = VOUCHER_DAYS,
) -> dict[str, tuple[Column, Column, Column, Column]]:
    """Per campaign: (rule matched, contactable, not suppressed, no recent voucher)."""
    contact = is_contactable(F.col("telefone"))
    no_voucher = _before(F.col("last_voucher"), clock, voucher_days)
    days_since = days_between(clock.today_column(), local_date(F.col("last_purchase")))
    true = F.lit(True)
    return {
        BIRTHDAY: (
            birthday_today(clock),
            contact,
            _before(F.col("last_birthday_msg"), clock, COOLDOWN_DAYS[BIRTHDAY]),
            true,
        ),
        WELCOME: (
            F.coalesce(registered_on_fixed_day(clock, clock.day(-1)), F.lit(False)),
            contact,
            F.col("welcomed").isNull(),
            true,
        ),
        REACTIVATION: (
            F.coalesce(F.col("last_purchase").isNotNull() & (days_since >= inactive_days), F.lit(False)),
            contact,
            _before(F.col("last_reactivation_msg"), clock, COOLDOWN_DAYS[REACTIVATION]),
            no_voucher,
        ),
        LOYALTY: (
            F.coalesce(F.col("period_count") >= min_purchases, F.lit(False)),
            contact,
            _before(F.col("last_loyalty_msg"), clock, COOLDOWN_DAYS[LOYALTY]),
            no_voucher,
        ),
    }


def _all(*conds: Column) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return F.coalesce(out, F.lit(False))


def customer_campaign_eligibility(inputs: AudienceInputs, clock: RunClock) -> DataFrame:
    """Per customer row: membership in each of the four audiences."""
    flags = stage_flags(clock)
    return customer_features(inputs, clock).select(
        "cnpj", "customerId", *[_all(*flags[c]).alias(f"in_{c}") for c in CAMPAIGNS]
    )


def audience_funnel_counts(inputs: AudienceInputs, clock: RunClock) -> DataFrame:
    """Per tenant and campaign, customer rows surviving each selection stage."""
    flags = stage_flags(clock)
    aggs = []
    for c in CAMPAIGNS:
        stages = flags[c]
        for i, name in enumerate(("matched", "contactable", "unsuppressed", "final")):
            aggs.append(F.count(F.when(_all(*stages[: i + 1]), 1)).alias(f"{c}__{name}"))
    per_tenant = customer_features(inputs, clock).groupBy("cnpj").agg(*aggs)
    stack = ", ".join(
        f"'{c}', {c}__matched, {c}__contactable, {c}__unsuppressed, {c}__final" for c in CAMPAIGNS
    )
    return (
        per_tenant.selectExpr(
            "cnpj", f"stack({len(CAMPAIGNS)}, {stack}) AS (campaignType, matched, contactable, unsuppressed, final)"
        )
        .where(F.col("matched") > 0)
    )


def audience_overlap(inputs: AudienceInputs, clock: RunClock) -> DataFrame:
    """Per tenant and campaign pair, distinct customer ids in both audiences."""
    eligible = customer_campaign_eligibility(inputs, clock)
    per_id = eligible.groupBy("cnpj", "customerId").agg(
        *[F.max(F.col(f"in_{c}").cast("int")).alias(c) for c in CAMPAIGNS]
    )
    names = sorted(CAMPAIGNS)
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1:]]
    per_tenant = per_id.groupBy("cnpj").agg(
        *[F.sum(F.col(a) * F.col(b)).cast("long").alias(f"{a}__{b}") for a, b in pairs]
    )
    stack = ", ".join(f"'{a}', '{b}', {a}__{b}" for a, b in pairs)
    return per_tenant.selectExpr(
        "cnpj", f"stack({len(pairs)}, {stack}) AS (campaign_a, campaign_b, n_customers)"
    ).where(F.col("n_customers") > 0)


def all_audiences(inputs: AudienceInputs, clock: RunClock) -> DataFrame:
    """The four audiences of one ``as_of`` in one table, from a single pass.

    Each customer row is tested against the four rules at once and emits one
    tagged row per audience it belongs to (``explode`` of an array holding a
    struct per matching campaign), so every input table is scanned and
    shuffled once, whatever the number of campaigns.
    """
    flags = stage_flags(clock)
    payload = {
        BIRTHDAY: {"birthDate": iso_utc_text(F.col("dataNascimento")),
                   "registrationDate": iso_utc_text(F.col("dataCadastro"))},
        WELCOME: {"registrationDate": iso_utc_text(F.col("dataCadastro"))},
        REACTIVATION: {"lastPurchaseDate": iso_utc_text(F.col("last_purchase")),
                       "daysSinceLastPurchase": days_between(clock.today_column(), local_date(F.col("last_purchase")))},
        LOYALTY: {"purchaseCount": F.col("period_count"), "totalSpent": F.col("period_spent"),
                  "lastPurchaseDate": iso_utc_text(F.col("period_last"))},
    }
    entries = []
    for c in CAMPAIGNS:
        fields = [F.lit(c).alias("campaignType")] + [
            payload[c].get(p, F.lit(None)).cast(PAYLOAD_TYPES[p]).alias(p) for p in PAYLOAD_COLUMNS
        ]
        entries.append(F.when(_all(*flags[c]), F.struct(*fields)))
    member = F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("m")
    return (
        customer_features(inputs, clock)
        .select("cnpj", "customerId", F.col("nome").alias("name"), normalize_phone(F.col("telefone")).alias("phone"), member)
        .select("m.campaignType", "cnpj", "customerId", "name", "phone", *[f"m.{p}" for p in PAYLOAD_COLUMNS])
    )
