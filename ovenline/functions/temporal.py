"""Date and time expressions.

Order times are wall-clock ``TIMESTAMP_NTZ`` values, so hour, weekday and week
never shift with the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickup times as the courier app writes them: date, time and an optional fraction of 1-6 digits.
TIMESTAMP_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def timestamp_text(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` plus ``.fraction`` without trailing zeros when non-zero.

    The cast of a ``TIMESTAMP_NTZ`` to string has exactly this shape and does
    not depend on the session time zone.
    """
    return _col(c).cast("string")


def date_text(c: Column | str) -> Column:
    """``yyyy-MM-dd``."""
    return _col(c).cast("string")


def parse_timestamp_text(c: Column | str) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss[.f{1,6}]`` text to ``TIMESTAMP_NTZ``.

    Placeholders (``NULL``, empty text), zero dates, impossible dates and any
    other shape give null instead of failing the job.
    """
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_TEXT_PATTERN), c.try_cast("timestamp_ntz"))


def hour_of_day(c: Column | str) -> Column:
    """Hour 0-23 of the wall-clock time."""
    return F.hour(_col(c))


def day_of_week(c: Column | str) -> Column:
    """1 for Sunday up to 7 for Saturday."""
    return F.dayofweek(_col(c))


def week_of_year(c: Column | str) -> Column:
    """ISO-8601 week: weeks start on Monday; week 1 holds the first Thursday."""
    return F.weekofyear(_col(c))


def hour_window_start(c: Column | str) -> Column:
    """Start of the calendar hour holding the wall-clock time.

    Built from the value's own date and hour: ``date_trunc`` would pass through
    the session time zone and move times in a daylight-saving gap.
    """
    c = _col(c)
    return F.make_timestamp_ntz(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0)
    )


def week_start(c: Column | str) -> Column:
    """The Monday starting the week of a date (date arithmetic only, no time zone)."""
    c = _col(c)
    return F.date_add(c, -((F.dayofweek(c) + F.lit(5)) % F.lit(7)))
