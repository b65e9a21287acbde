"""Timestamp parsing, bucketing and formatting in UTC.

All functions use epoch arithmetic, so results do not depend on the session time zone.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotelake.functions.columns import ColumnOrName, as_column

SECOND = timedelta(seconds=1)
QUARTER_HOUR = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

# Components of an ISO-8601 timestamp in extended format.
_DATE = r"\d{4}-\d{2}-\d{2}"
_MINUTES = r"[T ]\d{2}:\d{2}"
_SECONDS = r":\d{2}(?:\.\d+)?"
_OFFSET = r"Z|[+-]\d{2}(?::?\d{2})?"
_STRICT_TIME_PATTERN = rf"^{_DATE}{_MINUTES}{_SECONDS}(?:{_OFFSET})\z"
_LENIENT_TIME_PATTERN = (
    rf"^[\s\h]*({_DATE})(?:({_MINUTES})({_SECONDS})?({_OFFSET})?)?[\s\h]*\z"
)
# Default for each capture group of `_LENIENT_TIME_PATTERN` when it is missing.
_PART_DEFAULTS = (None, "T00:00", ":00", "Z")

_EPOCH_TO_MONDAY = timedelta(days=4)


def parse_time(text: ColumnOrName) -> Column:
    """Parse an ISO-8601 string into a timestamp, returning null if it is invalid.

    The offset defaults to UTC and the time to midnight. The format is validated first because
    Spark's cast also accepts strings such as `2024` or `12:30`, using today's date for the latter.
    """
    text = as_column(text)
    parts = [
        F.coalesce(
            F.nullif(F.regexp_extract(text, _LENIENT_TIME_PATTERN, group), F.lit("")),
            F.lit(default),
        )
        for group, default in enumerate(_PART_DEFAULTS, start=1)
    ]
    normalized = F.when(text.rlike(_STRICT_TIME_PATTERN), text).otherwise(
        F.concat(*parts)
    )
    return normalized.try_cast("timestamp")


def micros(duration: timedelta) -> int:
    """Convert `duration` to microseconds."""
    return duration // timedelta(microseconds=1)


def shift(instant: ColumnOrName, duration: timedelta) -> Column:
    """Shift `instant` by a fixed duration. Unlike adding an interval, this is unaffected by DST."""
    return F.timestamp_micros(F.unix_micros(instant) + micros(duration))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds from `start` to `end`, negative if `end` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from `start` to `end`, including the fractional part."""
    return micros_between(start, end) / micros(SECOND)


def period_number(instant: ColumnOrName, interval: timedelta) -> Column:
    """Return the period index of `instant` since the epoch. `interval` must be whole seconds."""
    return F.floor(F.unix_seconds(instant) / (interval // SECOND))


def period_start(period_index: ColumnOrName, interval: timedelta) -> Column:
    """Return the start timestamp of the period with the given index."""
    return F.timestamp_seconds(
        as_column(period_index).cast("long") * (interval // SECOND)
    )


def floor_time(instant: ColumnOrName, interval: timedelta) -> Column:
    """Truncate `instant` to the start of its UTC period."""
    return period_start(period_number(instant, interval), interval)


def floor_week(instant: ColumnOrName) -> Column:
    """Truncate `instant` to the start of its week (Monday 00:00 UTC)."""
    return shift(floor_time(shift(instant, -_EPOCH_TO_MONDAY), WEEK), _EPOCH_TO_MONDAY)


def snapshot_date(instant: ColumnOrName) -> Column:
    """Return the UTC date of `instant`."""
    return F.date_from_unix_date(period_number(instant, DAY).cast("int"))


def format_utc(instant: ColumnOrName) -> Column:
    """Format `instant` in UTC, e.g. `2024-01-02 03:04:05`, truncating fractional seconds."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return (epoch + F.unix_seconds(instant) * F.lit(SECOND)).cast("string")


def iso_timestamp(instant: ColumnOrName) -> Column:
    """Format as ISO-8601, e.g. `2024-01-02T03:04:05.120000+00:00`, omitting a zero fraction."""
    fraction = F.pmod(F.unix_micros(instant), micros(SECOND))
    return F.concat(
        F.translate(format_utc(instant), " ", "T"),
        F.when(fraction == 0, "").otherwise(F.format_string(".%06d", fraction)),
        F.lit("+00:00"),
    )
