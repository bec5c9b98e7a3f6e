"""Skew-resistant lag, lead and running max that avoid sorting all of a key's rows in one task.

A window partitioned by key sends every row of that key to the same task. These operators split the
ordered rows into blocks, process the blocks in parallel, and exchange only one or two boundary rows
per block. ``block`` is any non-null expression that is non-decreasing in the sort order, such as a
time bucket. For keys with very many blocks, ``span`` groups blocks the way blocks group rows, so a
task processes one block, the block boundaries within one span, or the span boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    take: Sequence[str],
    span: Column | None = None,
) -> DataFrame:
    """Add ``previous``: the ``take`` columns of the preceding row, null for a key's first row."""
    return _with_neighbour(
        rows,
        keys,
        order,
        _build_partition_columns(block, span),
        F.struct(*take),
        "previous",
        -1,
    )


def with_next(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    take: Sequence[str],
    span: Column | None = None,
) -> DataFrame:
    """Add ``next``: the ``take`` columns of the following row, null for a key's last row."""
    return _with_neighbour(
        rows,
        keys,
        order,
        _build_partition_columns(block, span),
        F.struct(*take),
        "next",
        1,
    )


def with_running_max(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    value_col: str,
    span: Column | None = None,
) -> DataFrame:
    """Add ``high_mark``: the maximum ``value_col`` over preceding rows with the same non-null key.

    ``rows`` is read twice and shuffled once.
    """

    def max_over_preceding(
        col_name: str, partition_cols: Sequence[str], *order_cols: str
    ) -> Column:
        window = Window.partitionBy(*keys, *partition_cols).orderBy(*order_cols)
        return F.max(col_name).over(window.rowsBetween(Window.unboundedPreceding, -1))

    bucketed_df = rows.withColumns(
        {"_span": block if span is None else span, "_block": block}
    )
    block_max_df = bucketed_df.groupBy(*keys, "_span", "_block").agg(
        F.max(value_col).alias("_top")
    )
    span_max_df = block_max_df.groupBy(*keys, "_span").agg(F.max("_top").alias("_top"))
    span_max_df = span_max_df.select(
        *keys, "_span", max_over_preceding("_top", [], "_span").alias("_outer")
    )
    preceding_max_df = (
        block_max_df.withColumn(
            "_inner", max_over_preceding("_top", ["_span"], "_block")
        )
        .join(span_max_df, [*keys, "_span"], "left")
        .select(*keys, "_block", F.greatest("_inner", "_outer").alias("_carried"))
    )
    return (
        bucketed_df.withColumn(
            "_inside", max_over_preceding(value_col, ["_block"], *order)
        )
        .join(preceding_max_df, [*keys, "_block"], "left")
        .select(*rows.columns, F.greatest("_inside", "_carried").alias("high_mark"))
    )


def _build_partition_columns(block: Column, span: Column | None) -> dict[str, Column]:
    return {"_block": block} if span is None else {"_block": block, "_span": span}


def _with_neighbour(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    partition_cols: dict[str, Column],
    value: Column,
    output_col: str,
    offset: int,
) -> DataFrame:
    """Compute lag or lead within each block, then across boundary rows at each coarser level.

    The finest partition column is set to null on a partition's first and last rows, grouping them
    at the next level. Interior rows already have both neighbours and stay in their own partitions.
    """
    window = Window.partitionBy(*keys, *partition_cols).orderBy(*order)
    neighbour = F.coalesce(output_col, F.lead(value, offset).over(window))
    df = rows.withColumns({**partition_cols, output_col: F.lit(None)})
    is_resolved = F.lit(False)
    for name in partition_cols:
        is_interior = (
            F.lag(name).over(window).isNotNull() & F.lead(name).over(window).isNotNull()
        )
        partition_value = F.when(is_resolved | is_interior, F.col(name))
        df = df.withColumns({output_col: neighbour, name: partition_value})
        is_resolved = F.isnotnull(name)
    return df.withColumn(output_col, neighbour).drop(*partition_cols)
