"""Deduplicate to one complete row per key.

These operators use aggregations rather than ranking windows. Map-side partial aggregation leaves
one row per key in each task before the shuffle, so a hot key costs no more than any other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the greatest row per key by ``order_cols`` (nulls lowest), plus any ``aggregates``.

    Null keys form one group. The remaining columns break ties, so the result does not depend on
    the order of the input.
    """
    sort_cols = _get_sort_columns(df, keys, order_cols)
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    deduped_df = df.groupBy(*keys).agg(
        F.max(F.struct(*sort_cols)).alias("_row"), *agg_exprs
    )
    return deduped_df.select(*keys, "_row.*", *aggregates).select(
        *df.columns, *aggregates
    )


def least_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the least row per key by ``order_cols`` (nulls highest); other columns break ties."""
    sort_fields = []
    for name in _get_sort_columns(df, keys, order_cols):
        sort_fields += [F.isnull(name).alias(f"_no_{name}"), F.col(name)]
    deduped_df = df.groupBy(*keys).agg(F.min(F.struct(*sort_fields)).alias("_row"))
    return deduped_df.select(*keys, "_row.*").select(*df.columns)


def _get_sort_columns(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> list[str]:
    return [
        *order_cols,
        *(name for name in df.columns if name not in (*keys, *order_cols)),
    ]
