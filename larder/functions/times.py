"""Timestamp, date and week helpers. All use UTC, regardless of the session time zone."""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

# Spark timestamps are 64-bit microseconds; epoch seconds beyond this do not fit.
_MAX_EPOCH_SECONDS = 9_000_000_000_000

_DATE = r"^\d{4}-\d{2}-\d{2}"
_MINUTE = _DATE + r"[T ]\d{2}:\d{2}"
_SECOND = _MINUTE + r":\d{2}(?:\.\d+)?"
_OFFSET = r"(?:Z|[+-]\d{2}(?::?\d{2})?)"


def in_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be UTC already."""
    if moment.tzinfo is None:
        return moment.replace(tzinfo=timezone.utc)
    return moment.astimezone(timezone.utc)


def days_before(moment: datetime, days: int) -> datetime:
    """Return the UTC datetime ``days`` 24-hour periods before ``moment``."""
    return in_utc(moment) - timedelta(days=days)


def midnight_epoch(day: date) -> int:
    """Return the start of the day in epoch seconds."""
    return (day - date(1970, 1, 1)).days * SECONDS_PER_DAY


def is_representable(seconds: Column) -> Column:
    """Check whether the epoch seconds fit in a Spark timestamp."""
    return seconds.between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS)


def _null_if_out_of_range(seconds: Column) -> Column:
    return F.when(is_representable(seconds), seconds)


def from_epoch(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp."""
    return F.timestamp_seconds(_null_if_out_of_range(seconds))


def day_of(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(
        F.floor(_null_if_out_of_range(seconds) / SECONDS_PER_DAY).cast("int")
    )


def week_starting(day: Column) -> Column:
    """Truncate a date to the Monday of its week. The models use these Monday-to-Sunday weeks."""
    return F.trunc(day, "week")


def sunday_week(day: Column) -> Column:
    """Return the reporting week for current demand as the sortable key ``year * 100 + week``.

    Weeks start on Sunday and never span years; the days before a year's first Sunday are week 0.
    """
    return F.year(day) * 100 + ((F.dayofyear(day) + 7 - F.dayofweek(day)) / 7).cast(
        "int"
    )


def year_and_week(week_key: Column) -> tuple[Column, Column]:
    """Split a :func:`sunday_week` key into year and week number."""
    return (week_key / 100).cast("int"), week_key % 100


def week_label(week_key: Column) -> Column:
    """Format a :func:`sunday_week` key as a label such as ``2025-W01``."""
    return F.when(
        week_key.isNotNull(), F.format_string("%d-W%02d", *year_and_week(week_key))
    )


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 string to a timestamp, defaulting to UTC. Invalid input becomes null.

    The format is validated first because a plain cast also accepts fragments such as ``12:30``,
    and interprets strings without an offset in the session time zone.
    """
    minute_prefix = F.substring(text, 1, 16)
    normalized = (
        F.when(text.rlike(_SECOND + _OFFSET + r"\z"), text)
        .when(text.rlike(_SECOND + r"\z"), F.concat(text, F.lit("Z")))
        .when(text.rlike(_DATE + r"\z"), F.concat(text, F.lit("T00:00:00Z")))
        .when(text.rlike(_MINUTE + r"\z"), F.concat(text, F.lit(":00Z")))
        .when(
            text.rlike(_MINUTE + _OFFSET + r"\z"),
            F.concat(minute_prefix, F.lit(":00"), F.substring(text, 17, 6)),
        )
    )
    return normalized.try_cast("timestamp")


def may_be_since(text: Column, moment: datetime) -> Column:
    """Build a prefilter on timestamp strings that keeps every value at or after ``moment``.

    Valid strings start with their local date, and UTC offsets are always under 24 hours. Unlike a
    predicate on the parsed timestamp, this one is pushed down to the scan.
    """
    return text >= days_before(moment, 1).date().isoformat()


def is_since(text: Column, moment: datetime) -> Column:
    """Check whether a timestamp string is at or after ``moment``, prefiltering before parsing."""
    return may_be_since(text, moment) & (parse_instant(text) >= in_utc(moment))


def to_utc_wall_time(timestamp: Column) -> Column:
    """Convert a timestamp to its UTC wall-clock time as ``TIMESTAMP_NTZ``."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)


def time_of_day(timestamp: Column) -> Column:
    """Bucket a timestamp by time of day, returning ``Unknown`` for null."""
    hour = F.hour(to_utc_wall_time(timestamp))
    return (
        F.when(hour < 5, "Night")
        .when(hour < 12, "Morning")
        .when(hour < 18, "Afternoon")
        .when(hour < 24, "Evening")
        .otherwise("Unknown")
    )


def weeks_after(day: Column, n_weeks: Column) -> Column:
    """Return an array of the next ``n_weeks`` dates after ``day`` at weekly intervals."""
    return F.transform(
        F.sequence(F.lit(1), n_weeks), lambda week: F.date_add(day, week * 7)
    )
