"""Parsing the extracts' time text into TIMESTAMP_NTZ.

Two formats occur.  Order, line and review-creation times are ISO-like
``yyyy-MM-dd HH:mm:ss`` (some rows use a ``T`` separator); bad values there
become NULL so that a job can still run and report them.  Review answer
times are day first, ``d/M/yyyy H:mm`` with or without zero padding; they
are parsed strictly and the job fails on any text that does not parse.

Both parsers first match the text against an anchored pattern and only then
build the timestamp with ``try_make_timestamp_ntz``, so surrounding blanks,
other layouts and impossible dates (month 0, 31 February) never slip through
Spark's permissive string casts.  Everything stays a JVM expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd HH:mm:ss, with a blank or a T between date and time.
ISO_TIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):([0-5]\d):([0-5]\d)\z"

# d/M/yyyy H:mm, every field but the year with or without a leading zero.
DAY_FIRST_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _part(text: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(text, pattern, idx).cast("int")


def parse_iso_time(c: Column | str) -> Column:
    """Lenient parse: ISO text to TIMESTAMP_NTZ; anything else gives NULL."""
    text = _col(c)
    p = ISO_TIME_PATTERN
    built = F.try_make_timestamp_ntz(
        _part(text, p, 1),
        _part(text, p, 2),
        _part(text, p, 3),
        _part(text, p, 4),
        _part(text, p, 5),
        _part(text, p, 6).cast("decimal(8,6)"),
    )
    return F.when(text.rlike(p), built)


def parse_day_first(c: Column | str) -> Column:
    """Day-first text to TIMESTAMP_NTZ; text that does not parse gives NULL."""
    text = _col(c)
    p = DAY_FIRST_PATTERN
    built = F.try_make_timestamp_ntz(
        _part(text, p, 3),
        _part(text, p, 2),
        _part(text, p, 1),
        _part(text, p, 4),
        _part(text, p, 5),
        F.lit(0).cast("decimal(8,6)"),
    )
    return F.when(text.rlike(p), built)


def parse_day_first_strict(c: Column | str, what: str = "time") -> Column:
    """Day-first text to TIMESTAMP_NTZ; NULL stays NULL, other bad text fails the job."""
    text = _col(c)
    parsed = parse_day_first(text)
    return F.when(
        text.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"unparseable {what} text: '"), text, F.lit("'"))),
    ).otherwise(parsed)


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Fractional days from ``start`` to ``end``; negative kept, NULL if either is NULL."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(86_400_000_000.0)


def month_start(ts: Column | str) -> Column:
    """First day of the timestamp's month, as a DATE."""
    return F.trunc(F.to_date(_col(ts)), "month")
