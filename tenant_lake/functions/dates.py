"""UTC calendar helpers, and strict readers for the date formats found in the lake."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    floor,
    lit,
    regexp_replace,
    to_date,
    translate,
    trunc,
    unix_seconds,
    when,
)

# The audit service keeps today and the 28 days before it.
LOOKBACK_DAYS = 29

# Layouts of a date, as patterns with the groups d, m and y.
FILE_DATE_PATTERN = r"(?<d>[0-9]{2})(?<m>[0-9]{2})(?<y>(?!0000)[0-9]{4})"
LOG_DATE_PATTERN = r"(?<d>[0-9]{2})-(?<m>[0-9]{2})-(?<y>(?!0000)[0-9]{4})"
COST_DATE_PATTERN = r"(?<y>(?!0000)[0-9]{4})(?<m>[0-9]{2})(?<d>[0-9]{2})"

_TIME_OF_DAY_PATTERN = r"\A([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d([.,]\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?\z"
)


def today() -> date:
    return datetime.now(timezone.utc).date()


def first_day(last_day: date, days: int = LOOKBACK_DAYS) -> date:
    """The first of the ``days`` days that end with ``last_day``."""
    return last_day - timedelta(days=days - 1)


def midnight(day: date) -> Column:
    return lit(datetime.combine(day, time.min, timezone.utc))


def in_date_range(timestamp: str, first: date, last: date) -> Column:
    """Whether a time lies on the days ``first`` to ``last``, in a form that reaches the scan."""
    moment = col(timestamp)
    return (moment >= midnight(first)) & (moment < midnight(last + timedelta(days=1)))


def month_start(timestamp: Column | str) -> Column:
    return trunc(to_date(timestamp), "month")


def week_start(timestamp: Column | str) -> Column:
    """The Monday of a time's week."""
    return trunc(to_date(timestamp), "week")


def time_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """The number of the slot that a time falls in, when all time is cut into equal slots."""
    return floor(unix_seconds(timestamp) / width.total_seconds())


def parse_date(text: Column, layout: str) -> Column:
    """The date that the whole of ``text`` spells in ``layout``; null if it is no real date."""
    whole = rf"\A{layout}\z"
    iso = regexp_replace(text, whole, "${y}-${m}-${d}")
    return when(text.rlike(whole), iso.try_cast("date"))


def parse_log_timestamp(day: Column, time_of_day: Column) -> Column:
    """The time named by ``dd-MM-yyyy`` and ``HH:mm:ss``; null unless both are exact and real."""
    iso = concat(
        parse_date(day, LOG_DATE_PATTERN).cast("string"),
        lit("T"),
        time_of_day,
        lit("Z"),
    )
    return when(time_of_day.rlike(_TIME_OF_DAY_PATTERN), iso.try_cast("timestamp"))


def read_iso_time(text: Column) -> Column:
    """An ISO 8601 date and time, taken as UTC if it has no offset; null for other text."""
    with_seconds = regexp_replace(
        translate(text, ",", "."), r"(T\d\d:\d\d)(?!:)", "$1:00"
    )
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), with_seconds.try_cast("timestamp"))
