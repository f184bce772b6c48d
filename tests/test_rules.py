"""Boundary cases of the campaign rules, on small made-up tables."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import builders as B
from clientela.functions.phones import normalize_phone
from clientela.functions.timecalc import RunClock, iso_utc_text
from clientela.plans import audiences
from clientela.plans.audiences import Inputs

T = dt.datetime
CLOCK = RunClock.at("2025-09-15 09:30:00")


def _ids(df):
    return sorted(r["customerId"] for r in df.collect())


def _inputs(spark, customers, sales=None, history=None):
    return Inputs(
        B.customers(spark, customers),
        B.sales(spark, sales or []),
        B.history(spark, history or []),
    )


@pytest.mark.parametrize(
    "raw, prefix, after_area",
    [
        (None, None, None),
        ("", None, None),
        ("123456789", None, None),
        ("(11) 8765-4321", "5591187654321", "5511987654321"),
        ("(11) 98765-4321", "5511987654321", "5511987654321"),
        ("55 11 8765-4321", "551187654321", "551187654321"),
        ("011 98765-4321", "011987654321", "011987654321"),
        ("+55 11 98765-4321", "5511987654321", "5511987654321"),
        ("tel: (11) 9876-54321 ramal", "5511987654321", "5511987654321"),
    ],
)
def test_phone_normalization(spark, raw, prefix, after_area):
    df = spark.createDataFrame([(raw,)], "p string")
    row = df.select(normalize_phone(F.col("p")).alias("a"), normalize_phone(F.col("p"), "after_area_code").alias("b")).first()
    assert (row.a, row.b) == (prefix, after_area)


def test_non_ascii_digits_do_not_count(spark):
    # Arabic-Indic digits are digits to Unicode but not to the phone rule.
    df = spark.createDataFrame([("١١٩٨٧٦٥٤٣٢١",)], "p string")
    assert df.select(normalize_phone(F.col("p")).alias("a")).first().a is None


def test_iso_text_is_independent_of_session_zone(spark):
    df = spark.createDataFrame([(T(2024, 3, 10, 2, 30, 5, 123999),)], "t timestamp_ntz")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert df.select(iso_utc_text(F.col("t"))).first()[0] == "2024-03-10T02:30:05.123Z"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize(
    "born, today, selected",
    [
        (T(1990, 9, 15), "2025-09-15 09:30:00", True),
        (T(1990, 9, 16, 1), "2025-09-15 09:30:00", False),
        (T(2000, 2, 29), "2028-02-29 09:30:00", True),
        (T(2000, 2, 29), "2025-02-28 09:30:00", False),
        (T(2000, 2, 29), "2025-03-01 09:30:00", False),
    ],
)
def test_birthday_day(spark, born, today, selected):
    inputs = _inputs(spark, [{"dataNascimento": born}])
    assert _ids(audiences.birthday_audience(inputs, RunClock.at(today))) == (["1"] if selected else [])


@pytest.mark.parametrize("sent, selected", [(T(2025, 9, 15, 2, 59, 59), True), (T(2025, 9, 15, 3), False)])
def test_birthday_message_today_suppresses(spark, sent, selected):
    inputs = _inputs(spark, [{"dataNascimento": T(1990, 9, 15)}], history=[{"sent_at": sent}])
    assert _ids(audiences.birthday_audience(inputs, CLOCK)) == (["1"] if selected else [])


@pytest.mark.parametrize(
    "registered, today, selected",
    [
        (T(2025, 9, 14, 3), "2025-09-15 09:30:00", True),
        (T(2025, 9, 14, 2, 59, 59), "2025-09-15 09:30:00", False),
        (T(2025, 9, 15, 2, 59, 59), "2025-09-15 09:30:00", True),
        (T(2025, 9, 15, 3), "2025-09-15 09:30:00", False),
        (T(2018, 1, 15, 2, 30), "2018-01-15 09:30:00", True),
        (T(2018, 1, 15, 2, 30), "2018-01-16 09:30:00", False),
    ],
)
def test_welcome_fixed_offset_day(spark, registered, today, selected):
    inputs = _inputs(spark, [{"dataCadastro": registered}])
    assert _ids(audiences.welcome_audience(inputs, RunClock.at(today))) == (["1"] if selected else [])


@pytest.mark.parametrize("campaign, status, selected", [("birthday", "sent", True), ("welcome", "failed", False)])
def test_any_welcome_message_suppresses(spark, campaign, status, selected):
    inputs = _inputs(spark, [{"dataCadastro": T(2025, 9, 14, 12)}],
                     history=[{"campaign_type": campaign, "status": status, "sent_at": None}])
    assert _ids(audiences.welcome_audience(inputs, CLOCK)) == (["1"] if selected else [])


@pytest.mark.parametrize("last, selected", [(T(2025, 6, 18, 2, 59, 59), True), (T(2025, 6, 18, 3), False)])
def test_reactivation_ninety_local_days(spark, last, selected):
    inputs = _inputs(spark, [{}], sales=[{"data": T(2024, 1, 1)}, {"data": last}])
    assert _ids(audiences.reactivation_audience(inputs, CLOCK)) == (["1"] if selected else [])


@pytest.mark.parametrize("sent, selected", [(T(2025, 8, 16, 2, 59, 59), True), (T(2025, 8, 16, 3), False)])
def test_reactivation_cooldown(spark, sent, selected):
    inputs = _inputs(spark, [{}], sales=[{"data": T(2025, 1, 1)}],
                     history=[{"campaign_type": "reactivation", "sent_at": sent}])
    assert _ids(audiences.reactivation_audience(inputs, CLOCK)) == (["1"] if selected else [])


def _loyal_sales(extra=None, n=5, when=T(2025, 3, 1)):
    return [{"data": when + dt.timedelta(days=i)} for i in range(n)] + (extra or [])


@pytest.mark.parametrize(
    "first, selected",
    [(T(2024, 12, 1, 3), True), (T(2024, 12, 1, 2, 59, 59), False)],
)
def test_loyalty_period_lower_edge(spark, first, selected):
    sales = _loyal_sales(n=4) + [{"data": first}]
    inputs = _inputs(spark, [{}], sales=sales)
    assert _ids(audiences.loyalty_audience(inputs, CLOCK)) == (["1"] if selected else [])


@pytest.mark.parametrize("last, selected", [(T(2025, 9, 16, 2, 59, 59), True), (T(2025, 9, 16, 3), False)])
def test_loyalty_period_upper_edge(spark, last, selected):
    inputs = _inputs(spark, [{}], sales=_loyal_sales(n=4) + [{"data": last}])
    assert _ids(audiences.loyalty_audience(inputs, CLOCK)) == (["1"] if selected else [])


def test_loyalty_counts_null_amounts_but_not_failed_sales(spark):
    counted = _inputs(spark, [{}], sales=_loyal_sales(n=4) + [{"data": T(2025, 4, 1), "valor": None}])
    row = audiences.loyalty_audience(counted, CLOCK).first()
    assert row.purchaseCount == 5 and row.totalSpent == Decimal("40.00")
    failed = _inputs(spark, [{}], sales=_loyal_sales(n=4) + [{"data": T(2025, 4, 1), "status": "FALHA"}])
    assert audiences.loyalty_audience(failed, CLOCK).count() == 0


@pytest.mark.parametrize(
    "voucher, selected",
    [
        ({"data": T(2025, 8, 16, 2, 59, 59)}, True),
        ({"data": T(2025, 9, 1), "status": "FALHA"}, True),
        ({"data": T(2025, 9, 1), "tipoPagamento": "voucher"}, True),
        ({"data": T(2025, 8, 16, 3)}, False),
        ({"data": T(2025, 10, 1)}, False),
    ],
)
def test_voucher_exclusion(spark, voucher, selected):
    v = {"tipoPagamento": "VOUCHER", **voucher}
    inputs = _inputs(spark, [{}], sales=_loyal_sales() + [v])
    assert _ids(audiences.loyalty_audience(inputs, CLOCK)) == (["1"] if selected else [])


def test_null_cpf_only_in_birthday_and_welcome(spark):
    customer = {"cpf": None, "dataNascimento": T(1990, 9, 15), "dataCadastro": T(2025, 9, 14, 12)}
    inputs = _inputs(spark, [customer], sales=[{"cpfCliente": None, "data": T(2025, 1, 1)}] * 6)
    assert _ids(audiences.birthday_audience(inputs, CLOCK)) == ["1"]
    assert _ids(audiences.welcome_audience(inputs, CLOCK)) == ["1"]
    assert _ids(audiences.reactivation_audience(inputs, CLOCK)) == []
    assert _ids(audiences.loyalty_audience(inputs, CLOCK)) == []


def test_tenants_never_mix(spark):
    # Same id and cpf in two tenants; only one tenant has the sales and the message.
    customers = [{"cnpj": "A", "dataNascimento": T(1990, 9, 15)}, {"cnpj": "B", "dataNascimento": T(1990, 9, 15)}]
    inputs = _inputs(spark, customers, sales=[{"cnpj": "A", "data": T(2025, 1, 1)}],
                     history=[{"cnpj": "B", "campaign_type": "birthday", "sent_at": T(2025, 9, 15, 12)}])
    assert sorted(r.cnpj for r in audiences.birthday_audience(inputs, CLOCK).collect()) == ["A"]
    assert sorted(r.cnpj for r in audiences.reactivation_audience(inputs, CLOCK).collect()) == ["A"]


def test_user_id_with_leading_zero_does_not_suppress(spark):
    inputs = _inputs(spark, [{"id": 615, "dataNascimento": T(1990, 9, 15)}],
                     history=[{"user_id": "0615", "sent_at": T(2025, 9, 15, 12)}])
    assert _ids(audiences.birthday_audience(inputs, CLOCK)) == ["615"]


def test_loyalty_sorted_by_purchases_descending(spark):
    customers = [{"id": i, "cpf": f"c{i}"} for i in range(1, 4)]
    sales = [{"cpfCliente": f"c{i}", "data": T(2025, 3, 1) + dt.timedelta(days=d)} for i in range(1, 4) for d in range(4 + i)]
    counts = [r.purchaseCount for r in audiences.loyalty_audience(_inputs(spark, customers, sales), CLOCK).collect()]
    assert counts == [7, 6, 5]


def test_result_does_not_depend_on_session_zone(spark):
    customers = [{"dataNascimento": T(1990, 9, 15), "dataCadastro": T(2025, 9, 14, 3)}]
    inputs = _inputs(spark, customers, sales=_loyal_sales(), history=[{"sent_at": T(2025, 9, 15, 2, 59, 59)}])
    old = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ("UTC", "Asia/Tokyo", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append([sorted(map(tuple, f(inputs, CLOCK).collect())) for f in
                            (audiences.birthday_audience, audiences.welcome_audience, audiences.loyalty_audience)])
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert results[0] == results[1] == results[2]


def test_zoned_instants_become_utc_wall_clock(spark):
    from clientela.sources.tables import utc_instants

    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        df = spark.createDataFrame([("x",)], "k string").select(
            "k", F.to_timestamp(F.lit("2025-09-15 06:30:00")).alias("t"))
        out = utc_instants(df)
        assert dict(out.dtypes)["t"] == "timestamp_ntz"
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert out.first().t == T(2025, 9, 15, 9, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
