"""Tests for the physical plans Spark would generate for the jobs on large tables."""

import re

import pytest
from pyspark.sql import functions as F

from millrace.analytics.activity import (
    build_activity_report,
    join_countries,
    count_daily_events,
)
from millrace.audits.topic import count_late_events
from millrace.operators.merge import upsert
from millrace.operators.users import is_newer
from millrace.plans import audits, insights
from millrace.plans.audits_sql import WATERMARK_DELAY_SIZING
from millrace.plans.defaults import DEFAULT_REPORT_DATE
from millrace.session import session_settings
from millrace.sources.export import Export
from millrace.sources.scratch import materialize
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
    collect_rows,
)

# The columns of the event store that each plan needs.
EVENT_COLUMNS = {
    audits.orphan_event_users: {"user_id", "event_timestamp"},
    audits.topic_store_reconciliation: {"event_id"},
    audits.unmapped_country_codes: {"user_id"},
    insights.approx_activity_quantiles: {"user_id", "date"},
    insights.cohort_retention: {"user_id", "date"},
    insights.country_daily_activity: {"user_id", "event_type", "date"},
    insights.daily_volume_anomalies: {"user_id", "date"},
    insights.device_version_adoption: {"user_id"},
    insights.events_country_as_of: {"event_id", "user_id", "event_timestamp"},
    insights.rolling_active_users: {"user_id", "date"},
    insights.top_users_per_country: {"user_id", "date"},
    insights.user_activity_profile: {"user_id", "event_type", "date"},
    insights.user_sessions: {"user_id", "event_type", "event_timestamp"},
}


@pytest.mark.parametrize("plan", EVENT_COLUMNS, ids=lambda plan: plan.__name__)
def test_plan_scans_events_once_with_column_pruning_and_stays_distributed(
    spark, as_if_large, sample_export, plan
):
    physical_plan = get_physical_plan(plan(spark, sample_export))
    (read_schema,) = re.findall(
        r"events_data.parquet\]\n(?:Pushed.*\n)?ReadSchema: (.*)", physical_plan
    )
    assert set(re.findall(r"(\w+):", read_schema)) == EVENT_COLUMNS[plan]
    assert not re.search("Broadcast|Cartesian|SinglePartition|Python", physical_plan)


@pytest.mark.parametrize(
    "plan", [insights.top_users_per_country, audits.countries_csv_preview]
)
def test_top_n_limit_is_applied_before_shuffle(spark, as_if_large, sample_export, plan):
    assert re.search(
        r"row_number\(\), \d+, Partial", get_physical_plan(plan(spark, sample_export))
    )


def test_report_join_prunes_partitions_to_report_date(spark, awkward_export):
    warehouse = Export(spark, awkward_export).restore_warehouse(events_by_date=True)
    input_dfs = (
        table.read()
        for table in (warehouse.events, warehouse.users, warehouse.countries)
    )
    physical_plan = get_physical_plan(
        build_activity_report(*input_dfs, DEFAULT_REPORT_DATE)
    )
    assert re.search(
        rf"PartitionFilters: \[\(date#\d+ <=> {DEFAULT_REPORT_DATE}\)\]", physical_plan
    )


@pytest.mark.parametrize("job", ["merge", "report"])
def test_large_user_table_is_prefiltered_with_broadcast_semi_join(spark, data_dir, job):
    export = Export(spark, data_dir / "sf0.1")
    is_sampled = F.col("user_id").endswith("77")
    records_df = export.user_records().filter(is_sampled).dropDuplicates(["user_id"])
    counts_df = count_daily_events(
        export.events().filter(is_sampled | F.isnull("user_id"))
    )
    records_df, counts_df = materialize(records_df, "records"), materialize(
        counts_df, "counts"
    )

    def build_result():
        if job == "merge":
            return upsert(export.users(), records_df, "user_id", is_newer)
        return join_countries(counts_df, export.users(), export.countries())

    expected = collect_rows(build_result())
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        assert "BroadcastHashJoin LeftSemi" in get_physical_plan(build_result())
        assert_rows_equal(build_result(), expected)


def test_watermark_sizing_shuffles_skewed_messages_once_without_materializing(
    spark, as_if_large, awkward_export
):
    late_counts_df = count_late_events(
        Export(spark, awkward_export).messages(), rows_per_block=10
    )
    physical_plan = get_physical_plan(late_counts_df)
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", physical_plan)
    assert sum("event_timestamp" in columns for columns in shuffle_inputs) == 1
    assert all(
        "event_messages" in path or "hot-keys" in path
        for path in late_counts_df.inputFiles()
    )
    assert "InMemoryTableScan" not in physical_plan
    assert_matches_sql(late_counts_df, awkward_export, WATERMARK_DELAY_SIZING)
