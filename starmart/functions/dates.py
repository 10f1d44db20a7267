"""Date parsing that never fails the job and never depends on row order.

Each value is parsed on its own. Text that is not an ISO date or date-time,
names an impossible date, or is junk becomes NULL instead of raising, even
with ANSI mode on.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import strip

# ISO calendar date, optionally followed by a space or 'T' and HH:MM or
# HH:MM:SS with an optional fraction. Spark's own timestamp cast is more
# lenient (one-digit months, zone offsets), so the layout is checked first.
ISO_DATE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date_lenient(c: Column | str) -> Column:
    """Parse ISO date text into ``timestamp_ntz``; anything else gives NULL.

    Surrounding white space is stripped. Midnight is used when no time is
    given; a calendar-impossible date or time gives NULL.
    """
    s = strip(c)
    return F.when(s.rlike(ISO_DATE_TIME), s.try_cast("timestamp_ntz"))


def null_future_dates(ts: Column | str, as_of: Column) -> Column:
    """Keep a timestamp when it is not later than ``as_of``; there is no lower bound."""
    ts = _col(ts)
    return F.when(ts <= as_of, ts)


def parse_yyyymmdd(c: Column | str) -> Column:
    """Turn a ``yyyyMMdd`` integer into a date.

    The value's decimal text, sign included, must have exactly eight
    characters and name a real calendar date; 0, NULL, other lengths and
    impossible dates such as February 30 give NULL. Eight characters with a
    sign leave seven digits, which never name a date, so only 10000000 to
    99999999 can; the parts are taken by integer arithmetic, several times
    cheaper than parsing text with a date pattern.
    """
    v = _col(c)
    year = ((v - v % 10000) / 10000).cast("int")
    month = ((v % 10000 - v % 100) / 100).cast("int")
    day = (v % 100).cast("int")
    zero = F.lit(0)
    as_date = F.try_make_timestamp_ntz(year, month, day, zero, zero, zero).cast("date")
    return F.when(v.between(10000000, 99999999), as_date)


# Session setting that repeats a past run: its start in the session's time zone, as ISO text.
AS_OF_SETTING = "spark.starmart.asOf"


def run_start(spark: SparkSession) -> dt.datetime:
    """When the run started, in the session's time zone, without zone: now, or what AS_OF_SETTING names.

    Jobs read the clock once and pass the value down, so every step of one
    run compares against the same instant.
    """
    past = spark.conf.get(AS_OF_SETTING, None)
    if past:
        return dt.datetime.fromisoformat(past)
    tz = spark.conf.get("spark.sql.session.timeZone") or "UTC"
    return dt.datetime.now(ZoneInfo(tz)).replace(tzinfo=None)


def timestamp_literal(value: dt.datetime | str) -> Column:
    """A ``timestamp_ntz`` literal for a naive datetime or ISO text."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp_ntz")
