"""ISO-8601 text to UTC timestamps, UTC dates and week labels.

Accepted text: ``YYYY-MM-DDTHH:MM:SS`` with an optional fraction, followed by
``Z``, by an offset ``+hh:mm``/``-hh:mm`` or by nothing (taken as UTC), or a
bare ``YYYY-MM-DD`` (midnight UTC).  Anything else, impossible dates and
times included, parses to NULL.  Everything stays a JVM expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_SHAPE = r"^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?\z"
_BARE_DATE = r"^\d{4}-\d{2}-\d{2}\z"
_NO_ZONE = r"T[0-9:.]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc(text) -> Column:
    """Timestamp of ISO-like text; NULL for anything malformed."""
    c = _col(text)
    zoned = (
        F.when(c.rlike(_BARE_DATE), F.concat(c, F.lit("T00:00:00Z")))
        .when(c.rlike(_NO_ZONE), F.concat(c, F.lit("Z")))
        .otherwise(c)
    )
    return F.when(c.rlike(ISO_SHAPE) & ~c.startswith("0000-"), zoned.try_cast("timestamp"))


def first_parsed(*texts) -> Column:
    """The first of several time columns that parses, per row."""
    return F.coalesce(*[parse_utc(t) for t in texts])


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC (the session zone is pinned to UTC)."""
    return F.to_date(_col(ts))


def iso_text(ts) -> Column:
    """Timestamp back to ISO text with microseconds and a Z."""
    return F.date_format(_col(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def millis_between(start, end) -> Column:
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(1000.0)


def week_end(d, end_day: str = "Mon") -> Column:
    """Last day of the week holding ``d``; weeks end on ``end_day`` (Tuesday to Monday by default)."""
    return F.next_day(F.date_sub(_col(d), 1), end_day)


def week_start(d, end_day: str = "Mon") -> Column:
    return F.date_sub(week_end(d, end_day), 6)


def week_label(d, end_day: str = "Mon") -> Column:
    """``YYYY-MM-DD/YYYY-MM-DD`` of the week's first and last day."""
    return F.concat(
        F.date_format(week_start(d, end_day), "yyyy-MM-dd"),
        F.lit("/"),
        F.date_format(week_end(d, end_day), "yyyy-MM-dd"),
    )
