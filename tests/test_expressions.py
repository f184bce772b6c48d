"""Property tests of the column expressions against plain-Python versions."""

import datetime as dt
from zoneinfo import ZoneInfo

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clientela.functions.phones import is_contactable, normalize_phone, phone_class
from clientela.functions.timecalc import RunClock, iso_utc_text, local_date
from clientela.operators.sales import on_or_after_local_day, within_local_days

ZONE = ZoneInfo("America/Sao_Paulo")
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def py_phone(raw):
    if raw is None:
        return None
    digits = "".join(ch for ch in raw if "0" <= ch <= "9")
    if len(digits) < 10:
        return None
    if len(digits) == 11:
        return "55" + digits
    if len(digits) == 10:
        return "559" + digits
    return digits


phones = st.one_of(st.none(), st.text(alphabet="0123456789()-+ .tel:ramal/٣", max_size=24))


@SETTINGS
@given(st.lists(phones, min_size=1, max_size=40))
def test_phone_rules_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "p string")
    got = df.select(
        normalize_phone(F.col("p")).alias("n"), is_contactable(F.col("p")).alias("c"), phone_class(F.col("p")).alias("k")
    ).collect()
    for v, row in zip(values, got):
        assert row.n == py_phone(v)
        assert row.c == (py_phone(v) is not None)
        assert (row.k == "null") == (v is None)


def local(instant):
    return instant.replace(tzinfo=dt.timezone.utc).astimezone(ZONE).date()


instants = st.datetimes(min_value=dt.datetime(2015, 1, 1), max_value=dt.datetime(2026, 12, 31))


@SETTINGS
@given(st.lists(instants, min_size=1, max_size=40), instants, st.integers(min_value=0, max_value=400))
def test_pushed_down_bounds_equal_local_dates(spark, values, as_of, days):
    clock = RunClock.at(as_of)
    first = clock.day(-days)
    df = spark.createDataFrame([(v,) for v in values], "data timestamp_ntz")
    got = df.select(
        on_or_after_local_day(clock, first).alias("after"),
        within_local_days(clock, first, clock.today).alias("within"),
        local_date(F.col("data")).alias("day"),
        iso_utc_text(F.col("data")).alias("iso"),
    ).collect()
    assert clock.today == local(clock.as_of)
    for v, row in zip(values, got):
        assert row.day == local(v)
        assert row.after == (local(v) >= first)
        assert row.within == (first <= local(v) <= clock.today)
        assert row.iso == v.strftime("%Y-%m-%dT%H:%M:%S.") + f"{v.microsecond // 1000:03d}Z"


@given(st.dates(min_value=dt.date(2000, 1, 1), max_value=dt.date(2030, 12, 31)))
def test_start_of_local_day_is_the_first_instant_of_that_day(day):
    start = RunClock.at().start_of_local_day(day)
    assert local(start) == day
    assert local(start - dt.timedelta(microseconds=1)) < day
