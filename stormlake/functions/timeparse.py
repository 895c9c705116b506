"""Time expressions that never depend on the session time zone.

Event-time text is matched against the ISO grammar that Python's
``datetime.fromisoformat`` accepted before it was widened, plus a trailing
``Z``; the fields are then assembled into a UTC instant with an explicit zone,
so the result is the same whatever ``spark.sql.session.timeZone`` says.
Calendar fields of stored instants (UTC date and year) are derived from epoch
microseconds for the same reason.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# YYYY-MM-DD, then optionally any one character and HH[:MM[:SS[.fff[fff]]]],
# then optionally +HH:MM[:SS[.ffffff]], -HH:MM[:SS[.ffffff]] or Z.
ISO_EVENT_TIME = (
    "^(?s)([0-9]{4})-([0-9]{2})-([0-9]{2})"
    "(?:.([0-9]{2})(?::([0-9]{2})(?::([0-9]{2})(?:\\.([0-9]{3}|[0-9]{6}))?)?)?"
    "(?:([+-])([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\\.([0-9]{6}))?)?|(Z))?)?\\z"
)

# The usual part of that grammar, which Spark's own cast reads in the same way:
# a time to the minute or finer, in any year but 0000, with or without a zone.
USUAL_EVENT_TIME = (
    "^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\\.[0-9]{3}(?:[0-9]{3})?)?)?"
    "(?:Z|[+-][0-9]{2}:[0-9]{2})?\\z"
)

_MICROS_PER_DAY = 86_400_000_000


def _int_or_zero(g: Column) -> Column:
    return F.when(g == "", F.lit(0)).otherwise(g.try_cast("int"))


def event_time_parts(text: Column) -> Column:
    """The thirteen grammar groups of event-time text as an array, or null outside the grammar.

    One regular-expression pass rewrites the text into its groups joined by
    ``|`` (groups that did not take part are empty, as all are outside the grammar).
    """
    groups = F.regexp_replace(text, f"{ISO_EVENT_TIME}|^(?s).*\\z", "|".join(f"${i}" for i in range(1, 14)))
    return F.when(~groups.startswith("|"), F.split(groups, "\\|", -1))


def instant_from_parts(parts: Column) -> Column:
    """The UTC instant for grammar groups from ``event_time_parts``; null when not a real time.

    A missing offset means UTC. Fields must form a real date and time:
    no 30 February, hour below 24, minute and second below 60, and an offset
    of less than a day.
    """
    def g(i: int) -> Column:
        return parts[i - 1]

    hour, minute, second = (_int_or_zero(g(i)) for i in (4, 5, 6))
    frac = g(7)
    micros = F.when(frac == "", F.lit(0)).otherwise(F.rpad(frac, 6, "0").try_cast("int"))
    off_sign = F.when(g(8) == "-", F.lit(-1)).otherwise(F.lit(1))
    off_h, off_m, off_s = (_int_or_zero(g(i)) for i in (9, 10, 11))
    off_frac = g(12)
    off_us = F.when(off_frac == "", F.lit(0)).otherwise(off_frac.try_cast("bigint"))
    offset_us = off_sign * ((off_h.cast("bigint") * 3600 + off_m * 60 + off_s) * 1_000_000 + off_us)
    day = F.concat_ws("-", g(1), g(2), g(3)).try_cast("date")
    seconds = (F.unix_date(day).cast("bigint") * 24 + hour) * 3600 + minute * 60 + second
    valid = (g(1) != "0000") & (hour < 24) & (minute < 60) & (second < 60) & (F.abs(offset_us) < _MICROS_PER_DAY)
    return F.when(parts.isNotNull() & valid, F.timestamp_micros(seconds * 1_000_000 + micros - offset_us))


def usual_event_time(text: Column) -> Column:
    """The UTC instant of event-time text in its usual forms, several times faster than through its grammar groups.

    Null for other text, whether it is a time or not.
    """
    seconds = F.when(F.substring(text, 17, 1) == ":", text).otherwise(F.concat(F.substring(text, 1, 16), F.lit(":00"), F.substring(text, 17, 6)))
    zoned = text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")
    return F.when(text.rlike(USUAL_EVENT_TIME), F.concat(seconds, F.when(zoned, "").otherwise("Z")).try_cast("timestamp"))


def parse_event_time(text: Column) -> Column:
    """The UTC instant written by ISO event-time text, or null outside the grammar."""
    return instant_from_parts(event_time_parts(text))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / _MICROS_PER_DAY).cast("int"))


def zone_date(ts: Column, zone: str) -> Column:
    """Calendar date of an instant in the given time zone."""
    if zone.upper() in ("UTC", "Z", "+00:00", "GMT"):
        return utc_date(ts)
    return utc_date(F.from_utc_timestamp(ts, zone))


def utc_year(ts: Column) -> Column:
    """Calendar year of an instant in UTC."""
    return F.year(utc_date(ts))


def parse_bound(value) -> _dt.datetime:
    """A time-range bound as an aware UTC datetime.

    Accepts a datetime, a date, or ISO text. Text or datetimes without a
    zone are read as UTC, and a bare date means midnight.
    """
    if isinstance(value, _dt.datetime):
        out = value
    elif isinstance(value, _dt.date):
        out = _dt.datetime(value.year, value.month, value.day)
    else:
        text = str(value).strip()
        if text.endswith("Z"):
            text = text[:-1] + "+00:00"
        out = _dt.datetime.fromisoformat(text)
    if out.tzinfo is None:
        out = out.replace(tzinfo=_dt.timezone.utc)
    return out.astimezone(_dt.timezone.utc)


def bound_literal(value) -> Column:
    """A timestamp literal for a time-range bound, read in UTC."""
    b = parse_bound(value)
    epoch = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    micros = (b - epoch) // _dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def parse_day(value) -> _dt.date:
    """A calendar date bound from a date, datetime or ISO text; other text raises a ValueError."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value).strip())
