"""Clock and calendar helpers.

Instants are ``timestamp_ntz`` values holding UTC. Three calendars meet in the
campaign rules and are kept apart on purpose:

* the tenant's named zone (``local_date``), which follows its historical
  daylight-saving rules and defines "today";
* a fixed UTC-3 offset (``fixed_offset_date``), used for registration days;
* the stored value read as is (birth month and day).

``RunClock`` fixes one ``as_of`` instant per run and turns local-date bounds
into UTC instants on the driver, so that filters on raw timestamp columns can
be pushed down to the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from clientela.config import DEFAULT_AS_OF, FIXED_OFFSET_HOURS, ZONE

_UTC = dt.timezone.utc
_MICRO = dt.timedelta(microseconds=1)


def _parse_instant(value) -> dt.datetime:
    if value is None:
        value = DEFAULT_AS_OF
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(_UTC).replace(tzinfo=None)
        return value
    if isinstance(value, dt.date):
        return dt.datetime.combine(value, dt.time())
    return dt.datetime.fromisoformat(str(value).strip().replace("T", " ").rstrip("Z"))


def _parse_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value).strip())


def ntz_literal(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal, independent of the session time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def date_literal(value: dt.date) -> Column:
    return F.expr(f"DATE '{value.isoformat()}'")


@dataclass(frozen=True)
class RunClock:
    """One run instant and the calendar derived from it.

    ``as_of`` is a naive UTC instant. ``today`` (``D``) is its date in
    ``zone``. ``as_of`` only sets ``D``: it does not hide rows stored after it.
    """

    as_of: dt.datetime
    zone: str = ZONE

    @classmethod
    def at(cls, as_of=None, zone: str = ZONE) -> "RunClock":
        return cls(_parse_instant(as_of), zone)

    def local_date_of(self, instant: dt.datetime) -> dt.date:
        return instant.replace(tzinfo=_UTC).astimezone(ZoneInfo(self.zone)).date()

    @property
    def today(self) -> dt.date:
        return self.local_date_of(self.as_of)

    def day(self, offset_days: int = 0) -> dt.date:
        return self.today + dt.timedelta(days=offset_days)

    def start_of_local_day(self, day) -> dt.datetime:
        """First UTC instant whose local date is ``day`` or later.

        Found by bisection on the zone rules, so days that start at 01:00
        because of a daylight-saving jump are handled too.
        """
        day = _parse_date(day)
        midnight = dt.datetime.combine(day, dt.time())
        lo = midnight - dt.timedelta(hours=40)
        hi = midnight + dt.timedelta(hours=40)
        lo_us, hi_us = 0, int((hi - lo) / _MICRO)
        while lo_us < hi_us:
            mid = (lo_us + hi_us) // 2
            if self.local_date_of(lo + mid * _MICRO) >= day:
                hi_us = mid
            else:
                lo_us = mid + 1
        return lo + lo_us * _MICRO

    def as_of_column(self) -> Column:
        return ntz_literal(self.as_of)

    def today_column(self) -> Column:
        return date_literal(self.today)


def parse_date(value) -> dt.date:
    return _parse_date(value)


def local_date(ts: Column, zone: str = ZONE) -> Column:
    """Calendar date in ``zone`` of a UTC instant held as ``timestamp_ntz``."""
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(zone), ts))


def fixed_offset_date(ts: Column, hours: int = FIXED_OFFSET_HOURS) -> Column:
    """Calendar date of ``ts`` shifted by a fixed number of hours."""
    return F.to_date(F.timestamp_add("HOUR", F.lit(hours), ts))


def days_between(later: Column, earlier: Column) -> Column:
    """Whole calendar days from ``earlier`` to ``later`` (negative if after)."""
    return F.datediff(later, earlier).cast("long")


def iso_utc_text(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSSZ`` text of a UTC ``timestamp_ntz``.

    Built from the value's fields so that no session time zone is involved;
    NULL stays NULL.
    """
    seconds = F.date_part(F.lit("SECOND"), ts)
    text = F.format_string(
        "%sT%02d:%02d:%02d.%03dZ",
        F.to_date(ts).cast("string"),
        F.hour(ts),
        F.minute(ts),
        F.floor(seconds).cast("int"),
        (F.floor(seconds * 1000) % 1000).cast("int"),
    )
    return F.when(ts.isNotNull(), text).alias("iso")


def utc_now() -> Column:
    """Processing time as a UTC ``timestamp_ntz``, whatever the session zone."""
    return F.expr(
        "timestampadd(MICROSECOND, unix_micros(current_timestamp()), "
        "TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    )


def instant_to_utc_ntz(ts: Column) -> Column:
    """Turn a zoned ``timestamp`` into the UTC ``timestamp_ntz`` the rules use."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), ntz_literal(dt.datetime(1970, 1, 1)))
