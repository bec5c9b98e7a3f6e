"""Tests that approximate aggregates match exact results within their stated error bounds."""

import pytest
from pyspark.sql import functions as F

from millrace.analytics.estimates import (
    SKETCH_BITS,
    find_heavy_hitters,
    build_user_sketch,
)
from millrace.plans import insights, insights_sql, streams, streams_sql
from tests.support import collect_rows, query_rows


def assert_close_user_counts(estimated: list[tuple], exact: list[tuple]) -> None:
    """Assert that keys match and the counts (last column) are within 5% or two users."""
    exact_counts = {row[:-1]: row[-1] for row in exact}
    assert len(estimated) == len(exact_counts)
    assert {row[:-1]: row[-1] for row in estimated} == pytest.approx(
        exact_counts, rel=0.05, abs=2
    )


def test_active_user_estimates_from_stored_sketches_are_within_tolerance(
    spark, export_dir
):
    assert_close_user_counts(
        collect_rows(insights.approx_active_users(spark, export_dir)),
        query_rows(export_dir, insights_sql.EXACT_ACTIVE_USERS),
    )


def test_streaming_active_user_estimates_are_within_tolerance(spark, export_dir):
    assert_close_user_counts(
        collect_rows(streams.stream_approx_active_users(spark, export_dir)),
        query_rows(export_dir, streams_sql.EXACT_DAILY_ACTIVES),
    )


def test_million_user_sketch_has_bounded_size_and_error(spark):
    users_df = spark.range(1_000_000).select(
        F.col("id").cast("string").alias("user_id")
    )
    sketch = build_user_sketch()
    size_bytes, estimate = users_df.agg(
        F.length(sketch), F.hll_sketch_estimate(sketch)
    ).first()
    assert size_bytes < 2**SKETCH_BITS + 100
    assert estimate == pytest.approx(1_000_000, rel=0.03)


def test_quantiles_are_observed_values_within_rank_error(spark, export_dir):
    counts_by_date = dict(query_rows(export_dir, insights_sql.EVENTS_PER_USER_BY_DATE))
    result = collect_rows(insights.approx_activity_quantiles(spark, export_dir))
    assert sorted(row[0] for row in result) == sorted(counts_by_date)
    for day, num_users, *quantiles, max_count in result:
        counts = counts_by_date[day]
        assert (num_users, max_count) == (len(counts), max(counts))
        for rank, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert value in counts
            assert sum(count < value for count in counts) / num_users <= rank + 0.005
            assert sum(count <= value for count in counts) / num_users >= rank - 0.005


def test_heavy_hitters_include_frequent_and_exclude_infrequent_users(spark, export_dir):
    row_counts = dict(query_rows(export_dir, insights_sql.ROWS_PER_USER))
    total = sum(row_counts.values())
    heavy_hitters = collect_rows(insights.approx_heavy_users(spark, export_dir))
    assert {user for user in row_counts if row_counts[user] >= 0.002 * total} <= {
        row[0] for row in heavy_hitters
    }
    for user_id, estimated_rows, total_rows in heavy_hitters:
        assert total_rows == total
        assert row_counts[user_id] >= 0.001 * total
        assert abs(estimated_rows - row_counts[user_id]) <= 0.0005 * total


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    user_id = (
        F.when(row_id % 500 == 1, "just heavy")
        .when(row_id % 1_250 == 3, "light")
        .when(row_id % 2 == 0, "shared")
        .otherwise(row_id.cast("string"))
    )
    heavy_hitters_df = find_heavy_hitters(
        spark.range(1_000_000).select(user_id.alias("user_id"))
    )
    assert dict(collect_rows(heavy_hitters_df.drop("total_rows"))) == pytest.approx(
        {"shared": 500_000, "just heavy": 2_000}, abs=500
    )
