"""Optimizations based on Spark's DataFrame size estimates."""

from pyspark.sql import DataFrame


def is_broadcastable(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(size_bytes) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def single_partition_if_small(df: DataFrame) -> DataFrame:
    """Coalesce a small DataFrame to one partition so grouping and sorting need no shuffle."""
    return df.coalesce(1) if is_broadcastable(df) else df


def prefilter_by_keys(table_df: DataFrame, probe_df: DataFrame, key: str) -> DataFrame:
    """Return a superset of the rows in ``table_df`` whose key occurs in ``probe_df``.

    If the table is large and the keys are broadcastable, a semi join drops unmatched rows during
    the scan. This avoids shuffling the whole table for a small batch or micro-batch.
    """
    keys_df = probe_df.select(key).distinct()
    if is_broadcastable(table_df) or not is_broadcastable(keys_df):
        return table_df
    return table_df.join(keys_df, key, "left_semi")
