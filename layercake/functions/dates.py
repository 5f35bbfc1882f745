"""Long-form dates such as 'March 4, 2019'."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from layercake.functions.text import col_of

LONG_DATE_PATTERN = "MMMM d, yyyy"


def normalise_long_date(c: Column | str) -> Column:
    """Outer spaces dropped and runs of spaces collapsed to one."""
    return F.regexp_replace(F.trim(col_of(c)), " {2,}", " ")


def try_parse_long_date(c: Column | str) -> Column:
    """Month name in any case, day with an optional leading zero, comma, year; else NULL."""
    text = normalise_long_date(c)
    shaped = text.rlike("^[A-Za-z]+ [0-9]{1,2}, [0-9]{4}$")
    return F.when(shaped, F.try_to_date(text, LONG_DATE_PATTERN))


def parse_long_date(c: Column | str, what: str = "air_date") -> Column:
    """Strict form of ``try_parse_long_date``: NULL stays NULL, unreadable text fails the job."""
    c = col_of(c)
    parsed = try_parse_long_date(c)
    return F.when(c.isNotNull() & parsed.isNull(), F.raise_error(F.concat(
        F.lit(f"{what}: not a date like 'March 4, 2019': "), c))).otherwise(parsed)


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(ts)) / F.lit(micros_per_day)).cast("int"))


def utc_instant(t: dt.datetime) -> Column:
    """A time with a zone as a constant, which filters on ``fetched_at`` can push to the scan."""
    since = t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return F.timestamp_micros(F.lit(since // dt.timedelta(microseconds=1)))
