"""Version ordering and deduplication for user records."""

from pyspark.sql import Column, DataFrame

from millrace.functions.records import fill_null_country
from millrace.operators.latest import greatest_per_key

# A user's records are ordered by timestamp; the other fields are only tiebreakers.
VERSION_ORDER = ("created_at", "country_code", "device")


def is_newer(stored: Column, incoming: Column) -> Column:
    """Return the batch merge condition: a strictly later timestamp, with neither side null."""
    return incoming["created_at"] > stored["created_at"]


def one_row_per_user(users: DataFrame) -> DataFrame:
    """Return each user's latest row, dropping null IDs and filling null countries with UNKNOWN."""
    valid_df = fill_null_country(users.dropna(subset="user_id"))
    return greatest_per_key(valid_df, ["user_id"], VERSION_ORDER)
