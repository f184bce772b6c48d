"""Phone cleaning expressions.

A phone is usable when its ASCII digits, taken together, number at least ten.
Normalisation adds the Brazilian country code: eleven digits get ``55``; ten
digits get ``559`` in front (the historical rule, which puts the mobile ``9``
before the area code) or, with ``ten_digit='after_area_code'``, ``55`` plus
the area code, ``9`` and the rest; twelve or more digits are kept as they are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clientela.config import COUNTRY_CODE, MIN_PHONE_DIGITS

TEN_DIGIT_RULES = ("prefix", "after_area_code")


def phone_digits(phone: Column) -> Column:
    """Every character except ASCII 0-9 removed; NULL stays NULL."""
    return F.regexp_replace(phone, r"[^0-9]", "")


def digit_count(phone: Column) -> Column:
    return F.length(phone_digits(phone))


def is_contactable(phone: Column) -> Column:
    """True when the phone has at least ten ASCII digits (never NULL)."""
    return F.coalesce(digit_count(phone) >= MIN_PHONE_DIGITS, F.lit(False))


def normalize_phone(phone: Column, ten_digit: str = "prefix") -> Column:
    """Country-coded digit string, or NULL when fewer than ten digits."""
    if ten_digit not in TEN_DIGIT_RULES:
        raise ValueError(f"ten_digit must be one of {TEN_DIGIT_RULES}, got {ten_digit!r}")
    digits = phone_digits(phone)
    n = F.length(digits)
    if ten_digit == "prefix":
        ten = F.concat(F.lit(COUNTRY_CODE + "9"), digits)
    else:
        ten = F.concat(F.lit(COUNTRY_CODE), F.substring(digits, 1, 2), F.lit("9"), F.substring(digits, 3, 8))
    return (
        F.when(phone.isNull() | (n < MIN_PHONE_DIGITS), F.lit(None).cast("string"))
        .when(n == 11, F.concat(F.lit(COUNTRY_CODE), digits))
        .when(n == 10, ten)
        .otherwise(digits)
    )


def phone_class(phone: Column) -> Column:
    """Quality class of a phone by its digit count."""
    n = digit_count(phone)
    return (
        F.when(phone.isNull(), "null")
        .when(n < 10, "short")
        .when(n == 10, "ten")
        .when(n == 11, "eleven")
        .when(n == 12, "twelve")
        .when(n == 13, "thirteen")
        .otherwise("long")
    )
