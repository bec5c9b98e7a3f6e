"""Shared helpers for creating, partitioning and collecting metrics on DataFrames."""

from collections.abc import Callable, Iterable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Named aggregates computed during a write, without an extra pass over the data.
Metrics = Mapping[str, Column]


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that Catalyst knows is empty, so joins with it are optimized away."""
    null_cols = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*null_cols).limit(0)


def create_small_df(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from driver-side rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def partition_by_date(df: DataFrame) -> DataFrame:
    """Rebalance by date for writing, so small dates get few files and large ones use many tasks."""
    return df.hint("rebalance", "date")


def sum_counts(df: DataFrame, count_col: str) -> DataFrame:
    """Sum ``count_col``, grouping by all other columns."""
    keys = [name for name in df.columns if name != count_col]
    return df.groupBy(*keys).agg(F.sum(count_col).alias(count_col)).select(*df.columns)


def observe_metrics(
    df: DataFrame, metrics: Metrics | None
) -> tuple[DataFrame, Callable[[], Mapping[str, Any]]]:
    """Return ``df`` with metrics attached, and a callable that fetches them after the write.

    Metrics collected in a job's final stage stay exact when tasks are retried.
    """
    if not metrics:
        return df, dict
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return df.observe(observation, *metric_exprs), lambda: observation.get
