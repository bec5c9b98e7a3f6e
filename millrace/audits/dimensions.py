"""Audits of the user and countries tables: key violations, referential integrity and merge previews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.events import event_rows
from millrace.operators.merge import count_differing_values, summarize_incoming_values
from millrace.operators.skew import salted_join


def find_key_violations(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Find null and duplicate values of a table's key, which merges neither prevent nor repair."""
    is_null = F.isnull(key)
    return (
        df.groupBy(*df.columns)
        .count()
        .groupBy(key)
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("distinct_rows"))
        .filter(is_null | (F.col("row_count") > 1))
        .select(
            F.lit(table_name).alias("table_name"),
            F.col(key).alias("key_value"),
            F.when(is_null, "null_key").otherwise("repeated_key").alias("problem"),
            "row_count",
            "distinct_rows",
        )
    )


def find_country_conflicts(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Find duplicate codes per drop and predict the merge outcome: abort, duplicate insert or harmless."""
    duplicate_codes = summarize_incoming_values(
        incoming.dropna(subset="country_code"),
        ["drop_date", "country_code"],
        "country_name",
    ).filter(F.col("record_count") > 1)
    stored_countries = stored.distinct().withColumn("is_stored", F.lit(True))
    outcome = (
        F.when(F.count("is_stored") == 0, "duplicate_insert")
        .when(F.max(count_differing_values(F.col("country_name"))) > 1, "abort")
        .otherwise("harmless")
    )
    return (
        duplicate_codes.withColumnRenamed("distinct_values", "name_count")
        .join(stored_countries, "country_code", "left")
        .groupBy("drop_date", "country_code", "record_count", "name_count")
        .agg(outcome.alias("outcome"))
    )


def preview_user_merge(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Report whether a load would insert, update or skip each incoming user, with the skip reason."""
    incoming_by_user = incoming.groupBy("user_id").agg(
        F.max("created_at").alias("incoming_created_at")
    )
    stored_by_user = stored.groupBy("user_id").agg(
        F.min("created_at").alias("stored_created_at"),
        F.count("*").alias("stored_rows"),
    )
    incoming_ts = F.col("incoming_created_at")
    stored_ts = F.col("stored_created_at")
    action = (
        F.when(F.isnull("stored_rows"), "insert")
        .when(incoming_ts.isNull() | stored_ts.isNull(), "skip_undated")
        .when(incoming_ts > stored_ts, "update")
        .when(incoming_ts == stored_ts, "skip_same_time")
        .otherwise("skip_stale")
    )
    joined = incoming_by_user.join(stored_by_user, "user_id", "left")
    return joined.select("user_id", incoming_ts, stored_ts, action.alias("action"))


def find_unmapped_codes(
    users: DataFrame, countries: DataFrame, events: DataFrame
) -> DataFrame:
    """Find user country codes with no country name, and count the affected users and events."""
    name_counts = countries.groupBy("country_code").agg(
        F.count("country_name").alias("names")
    )
    reason = F.when(F.isnull("names"), "not_listed").when(
        F.col("names") == 0, "no_name"
    )
    affected_users = (
        salted_join(
            users.select("user_id", "country_code"),
            name_counts,
            ["country_code"],
            "left",
        )
        .select("country_code", reason.alias("reason"), "user_id")
        .dropna(subset="reason")
        .distinct()
    )
    return (
        affected_users.join(
            events.groupBy("user_id").agg(event_rows()), "user_id", "left"
        )
        .groupBy("country_code", "reason")
        .agg(
            F.count("user_id").alias("user_count"),
            F.sum(F.zeroifnull("event_rows")).alias("event_rows"),
        )
    )


def find_orphan_users(
    events: DataFrame, users: DataFrame, pending: DataFrame
) -> DataFrame:
    """Find users with events but no row in ``users``, flagging those present in ``pending``."""
    user_activity = (
        events.dropna(subset="user_id")
        .groupBy("user_id")
        .agg(
            event_rows(),
            F.min("event_timestamp").alias("first_seen"),
            F.max("event_timestamp").alias("last_seen"),
        )
    )
    pending_users = (
        pending.select("user_id").distinct().withColumn("is_pending", F.lit(True))
    )
    return (
        user_activity.join(users.select("user_id").distinct(), "user_id", "left_anti")
        .join(pending_users, "user_id", "left")
        .fillna({"is_pending": False})
    )
