"""Mapping of users to countries.

Dimension keys are not enforced as unique, so a user can match several country names. The activity
report keeps all matches; analyses that must count each event once use one name per user.

These joins use no hints: Spark broadcasts the countries table while it is small enough. Beyond
that, salting spreads the users of a large country across many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.records import coalesce_unknown
from millrace.operators.skew import salted_join


def join_user_countries(users: DataFrame, countries: DataFrame) -> DataFrame:
    """Left join each user row to every country name for its code, defaulting to UNKNOWN."""
    joined = _join_on_country_code(users, countries)
    return joined.select(
        "user_id", coalesce_unknown("country_name").alias("country_name")
    )


def count_user_country_pairs(users: DataFrame, countries: DataFrame) -> DataFrame:
    """Return the distinct rows of ``join_user_countries``, with their counts in ``pairings``."""
    name_counts = countries.groupBy("country_code", "country_name").count()
    return (
        _join_on_country_code(users.dropna(subset="user_id"), name_counts)
        .groupBy("user_id", coalesce_unknown("country_name").alias("country_name"))
        .agg(F.sum(F.coalesce("count", F.lit(1))).alias("pairings"))
    )


def resolve_home_countries(users: DataFrame, countries: DataFrame) -> DataFrame:
    """Return one row per user id with the matching country name that sorts first, or UNKNOWN."""
    country_lookup = countries.groupBy("country_code").agg(
        F.min("country_name").alias("country_name")
    )
    return (
        _join_on_country_code(users.dropna(subset="user_id"), country_lookup)
        .groupBy("user_id")
        .agg(coalesce_unknown(F.min("country_name")).alias("country_name"))
    )


def _join_on_country_code(users: DataFrame, country_lookup: DataFrame) -> DataFrame:
    return salted_join(
        users.select("user_id", "country_code"),
        country_lookup,
        ["country_code"],
        "left",
    )
