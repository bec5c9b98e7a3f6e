"""Date and time expressions. All use UTC, regardless of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# A full date and time with up to six fractional digits, and its optional zone offset.
_LOCAL_TIMESTAMP_PATTERN = (
    r"^(?!0000)\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?"
)
_ZONE_OFFSET_PATTERN = r"(?:Z|[+-]\d{2}:\d{2})"


def readable_time(text: Column) -> Column:
    """Parse a full ISO timestamp, assuming UTC if it has no offset; return null for other input.

    Spark's own cast also accepts bare years, dates and zone names, which would let a truncated
    value parse as a valid timestamp.
    """
    with_zone = F.when(
        text.rlike(rf"{_LOCAL_TIMESTAMP_PATTERN}\z"), F.concat(text, F.lit("Z"))
    ).when(text.rlike(rf"{_LOCAL_TIMESTAMP_PATTERN}{_ZONE_OFFSET_PATTERN}\z"), text)
    return with_zone.try_cast("timestamp")


def format_iso_timestamp(ts: Column | str) -> Column:
    """Format as an ISO string in UTC with no offset, adding six fractional digits if nonzero."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    base = F.timestamp_add("SECOND", time_bucket(ts, timedelta(seconds=1)), epoch).cast(
        "string"
    )
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    fraction = F.when(micros > 0, F.format_string(".%06d", micros)).otherwise("")
    return F.concat(F.translate(base, " ", "T"), fraction)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def time_bucket(ts: Column | str, width: timedelta) -> Column:
    """Return the bucket index of ``ts``, counting buckets of ``width`` from the epoch."""
    return floor_div(F.unix_micros(ts), to_micros(width))


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(ts, timedelta(days=1)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return _bucket_start(ts, timedelta(hours=1))


def utc_minute(ts: Column | str) -> Column:
    """Truncate a timestamp to the minute."""
    return _bucket_start(ts, timedelta(minutes=1))


def week_start(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(day, "week")


def _bucket_start(ts: Column | str, width: timedelta) -> Column:
    return F.timestamp_micros(time_bucket(ts, width) * to_micros(width))
