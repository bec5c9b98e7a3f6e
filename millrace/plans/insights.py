"""Analytics and machine learning plans over the stored events."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from millrace.analytics import activity, adhoc, engagement, estimates, history, journeys
from millrace.analytics.geography import resolve_home_countries
from millrace.models.forecast import forecast_volumes
from millrace.models.next_week import predict_churn, predict_purchases
from millrace.models.segments import segment_users
from millrace.plans.defaults import DEFAULT_HISTORY_END, DEFAULT_REPORT_DATE
from millrace.sources.export import Export, create_empty_warehouse


def events_country_as_of(spark: SparkSession, export_dir: str) -> DataFrame:
    """Join each stored event to its user's country as of the event time."""
    export = Export(spark, export_dir)
    return history.join_countries_as_of(export.events(), _get_user_versions(export))


def user_country_moves(spark: SparkSession, export_dir: str) -> DataFrame:
    """Count user moves by origin and destination country."""
    return history.country_moves(_get_user_versions(Export(spark, export_dir)))


def country_daily_activity(spark: SparkSession, export_dir: str) -> DataFrame:
    """Count events by type, active users and buyers per country and day."""
    export = Export(spark, export_dir)
    return activity.aggregate_daily_country_activity(
        export.events(), _get_home_countries(export)
    )


def top_users_per_country(spark: SparkSession, export_dir: str) -> DataFrame:
    """Rank the ten most active users per country and week."""
    export = Export(spark, export_dir)
    return activity.rank_top_users(export.events(), _get_home_countries(export))


def daily_volume_anomalies(spark: SparkSession, export_dir: str) -> DataFrame:
    """Detect surges and drops in each country's daily volume relative to the prior seven days."""
    return activity.detect_volume_anomalies(
        _get_country_volumes(Export(spark, export_dir))
    )


def sql_activity_rollup(
    spark: SparkSession, export_dir: str, end_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Roll up activity by country and event type through ``end_date`` using Spark SQL."""
    warehouse = Export(spark, export_dir).restore_warehouse()
    return adhoc.run_sql(warehouse, adhoc.ACTIVITY_ROLLUP_SQL, end_date=end_date)


def rolling_active_users(spark: SparkSession, export_dir: str) -> DataFrame:
    """Count active users over the trailing 1, 7 and 28 days for each date."""
    return engagement.compute_rolling_active_users(Export(spark, export_dir).events())


def cohort_retention(spark: SparkSession, export_dir: str) -> DataFrame:
    """Compute weekly retention rates for each weekly cohort of new users."""
    return engagement.compute_weekly_retention(Export(spark, export_dir).events())


def user_activity_profile(
    spark: SparkSession, export_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return each stored user's activity totals, longest streak and status at ``report_date``."""
    export = Export(spark, export_dir)
    return engagement.build_user_profiles(export.users(), export.events(), report_date)


def device_version_adoption(spark: SparkSession, export_dir: str) -> DataFrame:
    """Compute the distribution of users and events by device OS and version."""
    export = Export(spark, export_dir)
    return engagement.compute_device_adoption(export.users(), export.events())


def user_sessions(spark: SparkSession, export_dir: str) -> DataFrame:
    """Sessionize the stored events, splitting on inactivity gaps of more than 30 minutes."""
    return journeys.sessions(Export(spark, export_dir).events())


def purchase_funnel(spark: SparkSession, export_dir: str) -> DataFrame:
    """Count daily users at each step of the ordered login, view, click, purchase funnel."""
    return journeys.daily_funnel(Export(spark, export_dir).events())


def purchase_reach_probability(spark: SparkSession, export_dir: str) -> DataFrame:
    """Compute the probability that a session reaches a purchase from each event type."""
    return journeys.compute_purchase_probabilities(Export(spark, export_dir).events())


def approx_active_users(spark: SparkSession, export_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active users per country from stored daily sketches."""
    export = Export(spark, export_dir)
    summaries = create_empty_warehouse(spark).table(
        "daily_summaries", estimates.DAILY_SUMMARY_SCHEMA
    )
    summaries.replace(
        estimates.daily_summaries(export.events(), _get_home_countries(export))
    )
    return estimates.estimate_active_users(summaries.read())


def approx_activity_quantiles(spark: SparkSession, export_dir: str) -> DataFrame:
    """Estimate the daily median and upper quantiles of events per active user."""
    return estimates.estimate_activity_quantiles(Export(spark, export_dir).events())


def approx_heavy_users(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the heavy-hitter users in the event store with their estimated row counts."""
    return estimates.find_heavy_hitters(Export(spark, export_dir).events())


def user_behaviour_segments(spark: SparkSession, export_dir: str) -> DataFrame:
    """Cluster users into four segments and return each user's event type shares and segment."""
    return segment_users(Export(spark, export_dir).events())


def purchase_propensity(
    spark: SparkSession, export_dir: str, history_end: date = DEFAULT_HISTORY_END
) -> DataFrame:
    """Return each user's predicted next-week purchase probability and the actual outcome."""
    return predict_purchases(Export(spark, export_dir).events(), history_end).rows


def user_churn_risk(
    spark: SparkSession, export_dir: str, history_end: date = DEFAULT_HISTORY_END
) -> DataFrame:
    """Return each recently active user's predicted next-week churn risk and the actual outcome."""
    return predict_churn(Export(spark, export_dir).events(), history_end).rows


def country_activity_forecast(
    spark: SparkSession, export_dir: str, history_end: date = DEFAULT_HISTORY_END
) -> DataFrame:
    """Return each country's forecast and actual event volume for the next seven days."""
    return forecast_volumes(
        _get_country_volumes(Export(spark, export_dir)), history_end
    ).rows


def _get_home_countries(export: Export) -> DataFrame:
    return resolve_home_countries(export.users(), export.countries())


def _get_country_volumes(export: Export) -> DataFrame:
    return activity.count_events_by_country(
        export.events(), _get_home_countries(export)
    )


def _get_user_versions(export: Export) -> DataFrame:
    return history.user_versions(export.users(), export.user_records())
