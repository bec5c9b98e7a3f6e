"""Engagement metrics: active users, retention and device adoption.

Events are first reduced to one row per user and day or week. Per-user window partitions are
therefore bounded by the date range rather than by the user's event count.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.events import count_event_type, event_rows
from millrace.functions.records import flatten_device
from millrace.functions.times import week_start
from millrace.operators.latest import greatest_per_key

ROLLING_WINDOW_DAYS = (1, 7, 28)


def compute_rolling_active_users(events: DataFrame) -> DataFrame:
    """Compute exact trailing 1-, 7- and 28-day active users and stickiness for each date.

    To avoid double counting, only a user's most recent active day contributes to a date. Each
    active day therefore defines an interval that ends by the user's next one. Identical intervals
    are aggregated before being exploded into dates.
    """
    max_window_days = max(ROLLING_WINDOW_DAYS)
    next_active_date = F.lead("date").over(
        Window.partitionBy("user_id").orderBy("date")
    )
    interval_counts = (
        events.select("user_id", "date")
        .dropna()
        .distinct()
        .withColumn(
            "days",
            F.least(F.datediff(next_active_date, "date"), F.lit(max_window_days)),
        )
        .groupBy("date", "days")
        .count()
    )
    age = F.col("age")
    active_user_aggs = [
        F.sum(F.when(age < n, F.col("count"))).alias(f"users_{n}d")
        for n in ROLLING_WINDOW_DAYS
    ]
    return (
        interval_counts.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("days") - 1))
        )
        .groupBy(F.date_add("date", age).alias("date"))
        .agg(*active_user_aggs)
        .dropna(subset="users_1d")
        .withColumn("stickiness", F.col("users_1d") / F.col("users_28d"))
    )


def compute_weekly_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention rates for cohorts defined by each user's first active week."""
    user_weeks = (
        events.dropna(subset=["user_id", "date"])
        .select("user_id", week_start("date").alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    )
    week_no = (F.datediff("week", "cohort_week") / 7).cast("int")
    # Every user in a cohort is active in week 0, so the maximum weekly count is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return (
        user_weeks.groupBy("cohort_week", week_no.alias("week_no"))
        .agg(F.count("*").alias("active_users"))
        .select(
            "cohort_week", "week_no", cohort_size.alias("cohort_size"), "active_users"
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_size"))
    )


def build_user_profiles(
    users: DataFrame, events: DataFrame, report_date: date, dormant_after_days: int = 14
) -> DataFrame:
    """Summarize each stored user's activity and status (active/dormant/never) as of ``report_date``."""
    # Gaps and islands: date minus row number is constant within a run of consecutive days.
    user_window = Window.partitionBy("user_id").orderBy("date")
    streak_id = F.unix_date("date") - F.row_number().over(user_window)
    activity = (
        events.filter(F.isnotnull("user_id") & (F.col("date") <= report_date))
        .groupBy("user_id", "date")
        .agg(event_rows(), count_event_type("purchase").alias("purchases"))
        .withColumn("streak", streak_id)
        .withColumn(
            "streak_days", F.count("*").over(Window.partitionBy("user_id", "streak"))
        )
        .groupBy("user_id")
        .agg(
            F.sum("event_rows").alias("event_rows"),
            F.sum("purchases").alias("purchases"),
            F.count("*").alias("active_days"),
            F.max("streak_days").alias("longest_streak"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    status = (
        F.when(F.isnull("last_date"), "never")
        .when(
            F.datediff(F.lit(report_date), "last_date") < dormant_after_days, "active"
        )
        .otherwise("dormant")
    )
    return (
        users.select("user_id")
        .dropna()
        .distinct()
        .join(activity, "user_id", "left")
        .fillna(0)
        .withColumn("status", status)
    )


def compute_device_adoption(users: DataFrame, events: DataFrame) -> DataFrame:
    """Count users and events per device OS and version, using each user's latest stored row.

    ``share_up_to`` is the cumulative share of an OS's users on this version or older, i.e. those
    who would be locked out if support for this version were dropped.
    """
    device_cols = ["device_os", "device_version"]
    user_devices = flatten_device(users).dropna(subset="user_id").drop("country_code")
    latest_devices = greatest_per_key(
        user_devices, ["user_id"], ["created_at", *device_cols]
    )
    version_counts = (
        latest_devices.join(
            events.groupBy("user_id").agg(event_rows()), "user_id", "left"
        )
        .groupBy(*device_cols)
        .agg(
            F.count("*").alias("user_count"),
            F.sum(F.zeroifnull("event_rows")).alias("event_rows"),
        )
    )
    os_window = Window.partitionBy("device_os")
    versioned_users = F.sum(F.when(F.isnotnull("device_version"), F.col("user_count")))
    cumulative_users = versioned_users.over(os_window.orderBy("device_version"))
    return version_counts.withColumn(
        "share_up_to", cumulative_users / versioned_users.over(os_window)
    )
