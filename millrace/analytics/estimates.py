"""Approximate aggregations using sketches, whose size does not grow with the number of users."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, LongType, StringType, StructType

from millrace.functions.events import event_rows
from millrace.functions.times import week_start

# 2^14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14

DAILY_SUMMARY_SCHEMA = (
    StructType()
    .add("date", DateType())
    .add("country_name", StringType())
    .add("event_rows", LongType())
    .add("users", BinaryType())
)

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Per-task sketches are first merged into this many groups, so no single task merges them all.
_MERGE_GROUPS = 256


def build_user_sketch() -> Column:
    """Build a HyperLogLog sketch of ``user_id``, hashed first because sketches skip empty strings."""
    return F.hll_sketch_agg(F.xxhash64("user_id"), SKETCH_BITS)


def daily_summaries(events: DataFrame, home_countries: DataFrame) -> DataFrame:
    """Return the event count and a sketch of active users per date and home country."""
    return (
        _count_events_by_user_date(events)
        .join(home_countries, "user_id", "left")
        .groupBy("date", "country_name")
        .agg(
            F.sum("event_rows").alias("event_rows"), build_user_sketch().alias("users")
        )
    )


def estimate_active_users(summaries: DataFrame) -> DataFrame:
    """Estimate daily, weekly and monthly active users per country using only the daily summaries."""
    period_starts = {
        "day": F.col("date"),
        "week": week_start("date"),
        "month": F.trunc("date", "month"),
    }
    period_map = F.map_from_arrays(
        F.lit(list(period_starts)), F.array(*period_starts.values())
    )
    return (
        summaries.select("*", F.explode(period_map).alias("period", "period_start"))
        .groupBy("period", "period_start", "country_name")
        .agg(
            F.sum("event_rows").alias("event_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("active_users"),
        )
    )


def estimate_activity_quantiles(
    events: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate daily quantiles of events per active user, with a rank error of at most ``rank_error``."""
    accuracy = math.ceil(1 / rank_error)
    quantiles = F.percentile_approx("event_rows", list(QUANTILES.values()), accuracy)
    return (
        _count_events_by_user_date(events)
        .groupBy("date")
        .agg(
            F.count("*").alias("active_users"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
            F.max("event_rows").alias("max_events"),
        )
    )


def find_heavy_hitters(
    events: DataFrame, min_share: float = 0.0015, max_error: float = 0.0002
) -> DataFrame:
    """Find users estimated to account for at least ``min_share`` of all rows, in one pass and without
    shuffling by user id. Estimates are off by at most ``max_error`` times the total row count.
    """
    # A frequent-items sketch that tracks m items has an error below 4/m of its input size.
    max_items_tracked = F.lit(math.ceil(4 / max_error))
    top_k = F.lit(math.ceil(1 / (min_share - max_error)))
    partial_sketches = (
        events.dropna(subset="user_id")
        .select("user_id", (F.spark_partition_id() % _MERGE_GROUPS).alias("group"))
        .groupBy("group")
        .agg(
            event_rows(),
            F.call_function(
                "approx_top_k_accumulate", F.col("user_id"), max_items_tracked
            ).alias("sketch"),
        )
    )
    combined_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_items_tracked
    )
    # Group by a constant so that empty input, which has no sketch to read, yields no rows.
    merged = partial_sketches.groupBy(F.lit(True)).agg(
        F.sum("event_rows").alias("total_rows"),
        F.call_function("approx_top_k_estimate", combined_sketch, top_k).alias("top"),
    )
    return merged.select(
        F.inline("top").alias("user_id", "estimated_rows"), "total_rows"
    ).filter(F.col("estimated_rows") >= min_share * F.col("total_rows"))


def _count_events_by_user_date(events: DataFrame) -> DataFrame:
    return (
        events.select("user_id", "date")
        .dropna()
        .groupBy("user_id", "date")
        .agg(event_rows())
    )
