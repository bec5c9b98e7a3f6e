"""Event predicates and aggregates shared across jobs."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A date or its ISO string. Dates read from the data are passed as strings, because faulty clocks
# produce years that do not round-trip between the JVM and Python.
Day = date | str


def distinct_dates() -> Column:
    """Aggregate the distinct non-null event dates into an array of strings."""
    return F.collect_set("date").cast("array<string>")


def collect_dates(df: DataFrame) -> list[str | None]:
    """Collect the distinct dates to the driver as strings, with None for a null date."""
    return [
        day for (day,) in df.select(F.col("date").cast("string")).distinct().collect()
    ]


def is_on_dates(dates: Iterable[Day | None]) -> Column:
    """Return whether the event date is in ``dates``, where None matches a null date."""
    date_strings = {day and str(day) for day in dates}
    is_listed = F.col("date").isin(sorted(date_strings - {None}))
    return is_listed | F.isnull("date") if None in date_strings else is_listed


def is_event_type(event_type: str) -> Column:
    return F.col("event_type") == event_type


def timestamp_if_type(event_type: str) -> Column:
    """Return the event timestamp if the event has the given type, otherwise null."""
    return F.when(is_event_type(event_type), F.col("event_timestamp"))


def count_event_type(event_type: str) -> Column:
    """Count rows that exactly match the given event type."""
    return F.count_if(is_event_type(event_type))


def event_rows() -> Column:
    """Count all rows, including duplicates and rows with a null id."""
    return F.count("*").alias("event_rows")
