"""Mitigate data skew by distributing the rows of hot keys across tasks.

Most jobs aggregate before joining and do not need this. It is for joins that must keep every row
of the large side. Adaptive query execution is not enough there: it does not split a skewed join
whose other side comes directly from an aggregation, and it never splits a window partition.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.sizes import is_broadcastable
from millrace.sources.scratch import materialize_if_nonempty

LANE, LANES = "_lane", "_lanes"

# Keys with more rows than this are salted into groups of about this size.
ROWS_PER_SALT = 50_000

# Maximum number of hot keys (12 bytes each) to broadcast. Larger sets use a regular join.
MAX_BROADCAST_KEYS = 1_000_000


@dataclass(frozen=True)
class HotKeys:
    """The number of salt values each hot key needs, indexed by key hash."""

    keys: Sequence[str]
    lanes: DataFrame

    def with_lanes(self, df: DataFrame) -> DataFrame:
        """Add the salt count ``LANES`` (1 for non-hot keys) to a DataFrame with the key columns."""
        joined_df = df.join(
            self.lanes, F.xxhash64(*self.keys) == F.col("_hot_key"), "left"
        )
        return joined_df.drop("_hot_key").withColumn(LANES, F.coalesce(LANES, F.lit(1)))


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    rows_per_lane: int = ROWS_PER_SALT,
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` with few rows per key, salting hot keys.

    Salting is skipped if the lookup is small enough to broadcast, since ``df`` is not shuffled.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the lookup's copies")
    if is_broadcastable(lookup_df):
        return df.join(lookup_df, list(keys), how)
    salted_df, replicated_df = add_salt(
        df, lookup_df, hot_keys(df, keys, rows_per_lane)
    )
    return salted_df.join(replicated_df, [*keys, LANE], how).drop(LANE)


def aggregate_with_skew_handling(
    df: DataFrame,
    keys: Sequence[str],
    aggregate_fn: Callable[[DataFrame], DataFrame],
    rows_per_lane: int = ROWS_PER_SALT,
) -> DataFrame:
    """Apply ``aggregate_fn``, whose steps each group by ``keys`` plus columns that subdivide them.

    Only hot keys are split, costing one shuffle per step. All other rows are repartitioned by
    ``keys`` once for all steps. ``df`` is read up to three times, so it should be materialized.
    """
    skewed_keys = hot_keys(df, keys, rows_per_lane)
    if skewed_keys is None:
        return aggregate_fn(df.repartition(*keys))
    annotated_df = skewed_keys.with_lanes(df)
    is_hot = F.col(LANES) > 1
    regular_df, hot_df = (
        annotated_df.filter(condition).drop(LANES) for condition in (~is_hot, is_hot)
    )
    return aggregate_fn(regular_df.repartition(*keys)).unionByName(aggregate_fn(hot_df))


def hot_keys(
    df: DataFrame, keys: Sequence[str], rows_per_lane: int = ROWS_PER_SALT
) -> HotKeys | None:
    """Find keys with over ``rows_per_lane`` rows in one pass, or return None if there are none."""
    counts_df = df.groupBy(F.xxhash64(*keys).alias("_hot_key")).count()
    num_salts = F.ceil(F.col("count") / rows_per_lane).cast("int").alias(LANES)
    hot_keys_df = counts_df.filter(F.col("count") > rows_per_lane).select(
        "_hot_key", num_salts
    )
    salt_counts_df = materialize_if_nonempty(hot_keys_df, "hot-keys")
    if salt_counts_df is None:
        return None
    return HotKeys(
        keys,
        (
            F.broadcast(salt_counts_df)
            if salt_counts_df.count() <= MAX_BROADCAST_KEYS
            else salt_counts_df
        ),
    )


def add_salt(
    df: DataFrame, lookup_df: DataFrame, skewed_keys: HotKeys | None
) -> tuple[DataFrame, DataFrame]:
    """Add the salt column ``LANE`` to ``df`` and replicate lookup rows for each salt of their key.

    The salt is derived from a row's content and input partition ID, so identical rows read by
    different tasks stay distributed. Unlike a random or sequential number, both are stable across
    task retries.
    """
    if skewed_keys is None:
        return df.withColumn(LANE, F.lit(0)), lookup_df.withColumn(LANE, F.lit(0))
    hashed_df = df.withColumn(
        LANE, F.hash(*df.columns).cast("long") + F.spark_partition_id()
    )
    salted_df = skewed_keys.with_lanes(hashed_df).withColumn(
        LANE, F.pmod(LANE, LANES).cast("int")
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col(LANES) - 1))
    return salted_df.drop(LANES), skewed_keys.with_lanes(lookup_df).withColumn(
        LANE, all_salts
    ).drop(LANES)
