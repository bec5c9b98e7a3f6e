"""Event volumes by user, country and day.

Events are always pre-aggregated per user before joining to a dimension, so the join shuffles one
row per user and day regardless of how many events a user generates.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace import schemas
from millrace.analytics.geography import count_user_country_pairs
from millrace.functions.events import count_event_type, event_rows
from millrace.functions.times import week_start
from millrace.operators.sizes import prefilter_by_keys


def count_daily_events(events: DataFrame) -> DataFrame:
    """Count all rows (``event_rows``) and non-null event ids (``event_count``) per user and date."""
    return events.groupBy("user_id", "date").agg(
        event_rows(), F.count("event_id").alias("event_count")
    )


def join_countries(
    daily_counts: DataFrame, users: DataFrame, countries: DataFrame
) -> DataFrame:
    """Join daily counts to country names. Users missing from ``users`` get a null country.

    Duplicate dimension keys multiply a user's counts, matching the fan-out of an event-level join.
    ``joined_rows`` is the number of rows that join would produce.
    """
    fanout = F.coalesce("pairings", F.lit(1))
    active_users = prefilter_by_keys(users, daily_counts, "user_id")
    return daily_counts.join(
        count_user_country_pairs(active_users, countries), "user_id", "left"
    ).select(
        "user_id",
        "country_name",
        "date",
        (F.col("event_count") * fanout).alias("event_count"),
        (F.col("event_rows") * fanout).alias("joined_rows"),
    )


def build_activity_report(
    events: DataFrame, users: DataFrame, countries: DataFrame, report_date: date
) -> DataFrame:
    """Build report rows for all dates. Country is joined for ``report_date`` and null otherwise."""
    is_report_date = F.col("date").eqNullSafe(report_date)
    report_counts = join_countries(
        count_daily_events(events.filter(is_report_date)), users, countries
    )
    other_counts = count_daily_events(events.filter(~is_report_date)).withColumnRenamed(
        "event_rows", "joined_rows"
    )
    return report_counts.unionByName(other_counts, allowMissingColumns=True)


def aggregate_daily_country_activity(
    events: DataFrame, home_countries: DataFrame
) -> DataFrame:
    """Count events (total and by type), active users and buyers per date and home country."""
    type_count_cols = [f"{event_type}_rows" for event_type in schemas.EVENT_TYPES]
    daily_counts = events.groupBy("user_id", "date").agg(
        event_rows(),
        *(
            count_event_type(t).alias(name)
            for t, name in zip(schemas.EVENT_TYPES, type_count_cols)
        ),
    )
    other_rows = F.col("event_rows") - sum(map(F.col, type_count_cols))
    return (
        daily_counts.join(home_countries, "user_id", "left")
        .groupBy("date", "country_name")
        .agg(
            *(F.sum(name).alias(name) for name in ("event_rows", *type_count_cols)),
            F.sum(other_rows).alias("other_rows"),
            F.count("user_id").alias("active_users"),
            F.count_if(F.isnotnull("user_id") & (F.col("purchase_rows") > 0)).alias(
                "buyers"
            ),
        )
    )


def count_events_by_country(events: DataFrame, home_countries: DataFrame) -> DataFrame:
    """Count events per home country and date, omitting dates on which the country has none."""
    daily_activity = aggregate_daily_country_activity(
        events.dropna(subset="date"), home_countries
    )
    return daily_activity.select("date", "country_name", "event_rows")


def rank_top_users(
    events: DataFrame, home_countries: DataFrame, places: int = 10
) -> DataFrame:
    """Return the top ``places`` users by event count per country and week, breaking ties by user id.

    Spark applies the limit in each task before the shuffle, so no single task receives all rows
    of a large country.
    """
    weekly_counts = (
        events.dropna(subset=["user_id", "date"])
        .groupBy("user_id", week_start("date").alias("week_start"))
        .agg(event_rows())
    )
    rank_window = Window.partitionBy("week_start", "country_name")
    return (
        weekly_counts.join(home_countries, "user_id", "left")
        .withColumn(
            "place",
            F.row_number().over(rank_window.orderBy(F.desc("event_rows"), "user_id")),
        )
        .filter(F.col("place") <= places)
        .select("week_start", "country_name", "place", "user_id", "event_rows")
    )


def detect_volume_anomalies(
    volumes: DataFrame,
    lookback_days: int = 7,
    factor: int = 3,
    min_previous_rows: int = 70,
) -> DataFrame:
    """Flag daily country volumes more than ``factor`` times above or below the trailing mean.

    The mean covers the preceding ``lookback_days``. Each volume is exploded to the dates whose
    lookback window includes it, so a country that stops sending events is still checked on every
    date on which any country has events.
    """
    days_later = F.col("days_later")
    row_count = F.col("event_rows")
    previous_rows = F.col("previous_rows")
    with_baseline = (
        volumes.withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.lit(lookback_days)))
        )
        .groupBy(F.date_add("date", days_later).alias("date"), "country_name")
        .agg(
            F.sum(F.when(days_later == 0, row_count).otherwise(0)).alias("event_rows"),
            F.sum(F.when(days_later > 0, row_count).otherwise(0)).alias(
                "previous_rows"
            ),
        )
    )
    anomaly_type = F.when(
        lookback_days * row_count > factor * previous_rows, "surge"
    ).when(lookback_days * factor * row_count < previous_rows, "drop")
    date_has_events = F.max(row_count).over(Window.partitionBy("date")) > 0
    return (
        with_baseline.withColumns(
            {"kind": anomaly_type, "date_occurs": date_has_events}
        )
        .filter(
            F.col("date_occurs")
            & (previous_rows >= min_previous_rows)
            & F.isnotnull("kind")
        )
        .drop("date_occurs")
    )
