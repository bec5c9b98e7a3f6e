"""As-of join: match each row to the version of its key that was effective at the row's timestamp.

A range join would compare each row with every version of its key. Instead, rows and versions are
unioned and sorted per key in one shuffle. Hot keys are first split into time buckets, each seeded
with the version effective at its start, and buckets that are still skewed are salted.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.times import floor_div, time_bucket
from millrace.operators.ordered import with_running_max
from millrace.operators.skew import LANE, LANES, hot_keys, add_salt
from millrace.sources.scratch import materialize

BUCKET_DURATION = timedelta(minutes=1)

# Keep this large, because a bucket's versions are replicated for every salt value.
ROWS_PER_SALT = 200_000

_BUCKETS_PER_BLOCK = 1_000
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)


def asof_join(
    df: DataFrame,
    versions_df: DataFrame,
    key: str,
    row_time: str,
    version_time: str,
    slot: timedelta = BUCKET_DURATION,
    rows_per_lane: int = ROWS_PER_SALT,
) -> DataFrame:
    """Join each row to its key's latest version at or before ``row_time``.

    Timestamp ties go to the greatest version by the remaining columns. The added columns are null
    if no version matches; rows are never dropped or duplicated. Both inputs are read more than
    once, so they should be materialized or cached.
    """
    value_cols = [
        name for name in versions_df.columns if name not in (key, version_time)
    ]
    changes_df = versions_df.dropna(subset=[key, version_time]).select(
        key,
        F.col(version_time).alias(row_time),
        F.struct(version_time, *value_cols).alias("_version"),
    )
    probe_df, partition_cols = df, [key]
    skewed_keys = hot_keys(
        df.select(key).union(changes_df.select(key)), [key], rows_per_lane
    )
    if skewed_keys is not None:
        is_hot = F.col(LANES) > 1
        join_sides = map(skewed_keys.with_lanes, (df, changes_df))
        probe_df, changes_df = _bucket_hot_keys(
            *join_sides, key, is_hot, time_bucket(row_time, slot)
        )
        hot_buckets = hot_keys(probe_df.filter(is_hot), [key, "_slot"], rows_per_lane)
        probe_df, changes_df = add_salt(
            probe_df.drop(LANES), changes_df.drop(LANES), hot_buckets
        )
        partition_cols = [key, "_slot", LANE]

    effective_version = F.max("_version").over(
        Window.partitionBy(*partition_cols)
        .orderBy(row_time, "_is_row")
        .rowsBetween(*_CUMULATIVE_FRAME)
    )
    return (
        probe_df.unionByName(changes_df, allowMissingColumns=True)
        .withColumn("_is_row", F.isnull("_version"))
        .withColumn("_found", effective_version)
        .filter("_is_row")
        .select(*df.columns, "_found.*")
    )


def _bucket_hot_keys(
    df: DataFrame, changes_df: DataFrame, key: str, is_hot: Column, bucket: Column
) -> tuple[DataFrame, DataFrame]:
    """Add the time bucket ``_slot`` to both sides for hot keys; other keys are not split."""
    df, changes_df = (
        side.withColumn("_slot", F.when(is_hot, bucket)) for side in (df, changes_df)
    )
    hot_changes_df = changes_df.filter(is_hot)
    initial_versions_df = _get_versions_at_bucket_start(
        df.filter(is_hot), hot_changes_df, key
    )
    combined_changes_df = changes_df.filter(~is_hot).union(hot_changes_df.distinct())
    return df, combined_changes_df.unionByName(
        initial_versions_df, allowMissingColumns=True
    )


def _get_versions_at_bucket_start(
    df: DataFrame, changes_df: DataFrame, key: str
) -> DataFrame:
    """Return the latest version before each bucket in ``df``, using a blockwise running max."""
    probe_buckets_df = df.select(key, "_slot").dropna()
    latest_version = F.max("_version")
    has_rows = F.bool_or(F.isnull("_version"))
    buckets_df = (
        probe_buckets_df.unionByName(
            changes_df.select(key, "_slot", "_version"), allowMissingColumns=True
        )
        .groupBy(key, "_slot")
        .agg(latest_version.alias("_closing"), has_rows.alias("_has_rows"))
    )
    block = floor_div(F.col("_slot"), _BUCKETS_PER_BLOCK)
    return (
        with_running_max(
            materialize(buckets_df, "time-slots"), [key], ["_slot"], block, "_closing"
        )
        .filter(F.col("_has_rows") & F.isnotnull("high_mark"))
        .select(key, "_slot", F.col("high_mark").alias("_version"))
    )
