"""SQL MERGE and DELETE as DataFrame transformations, for tables stored as plain Parquet.

They follow SQL null semantics: a null key matches nothing, and a null condition neither updates
nor deletes. Each merged row includes its ``action``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.sizes import prefilter_by_keys
from millrace.operators.skew import salted_join

KEEP = "keep"
UPDATE = "update"
INSERT = "insert"
AMBIGUOUS = "ambiguous"

# Takes the stored and incoming values as structs and returns the update condition.
UpdateRule = Callable[[Column, Column], Column]


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Return the rows for which ``condition`` is false or null."""
    return df.filter(~condition.eqNullSafe(True))


def upsert(
    stored_df: DataFrame, incoming_df: DataFrame, key: str, update_when: UpdateRule
) -> DataFrame:
    """Merge ``incoming_df``, which must have at most one row per non-null key, into ``stored_df``.

    An incoming row fully replaces each matching stored row for which ``update_when`` is true, and
    is inserted if its key has no match. This uses a left join and an anti join, since a full
    outer join could neither broadcast a small batch nor salt a hot key.
    """
    value_cols = [name for name in stored_df.columns if name != key]
    joined_df = salted_join(
        stored_df.select(key, F.struct(*value_cols).alias("_stored")),
        incoming_df.select(key, F.struct(*value_cols).alias("_incoming")),
        [key],
        "left",
    )
    old_row = F.col("_stored")
    new_row = F.col("_incoming")
    should_update = new_row.isNotNull() & update_when(old_row, new_row)
    updated_df = joined_df.select(
        key,
        F.when(should_update, new_row).otherwise(old_row).alias("_row"),
        F.when(should_update, UPDATE).otherwise(KEEP).alias("action"),
    ).select(key, "_row.*", "action")
    return _with_inserts(updated_df, stored_df, incoming_df, key)


def upsert_changed(
    stored_df: DataFrame, incoming_df: DataFrame, key: str, value_col: str
) -> DataFrame:
    """Merge (key, value) rows, which may repeat a key, into ``stored_df`` where the value differs.

    A stored row that multiple incoming rows would update is left unchanged and marked
    'ambiguous'; SQL rejects such a merge. Every incoming row with a new key is inserted.
    """
    joined_df = stored_df.join(
        summarize_incoming_values(incoming_df, [key], value_col), key, "left"
    )
    old_value = F.col(value_col)
    num_changes = count_differing_values(old_value)
    new_value = F.when(
        F.col("least.value") != old_value, F.col("least.value")
    ).otherwise(F.col("most.value"))
    updated_df = joined_df.select(
        key,
        F.when(num_changes == 1, new_value).otherwise(old_value).alias(value_col),
        F.when(num_changes == 1, UPDATE)
        .when(num_changes > 1, AMBIGUOUS)
        .otherwise(KEEP)
        .alias("action"),
    )
    return _with_inserts(updated_df, stored_df, incoming_df, key)


def summarize_incoming_values(
    incoming_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Summarize the incoming values in one row per key, without collecting them into a list.

    Each row has three counts, plus the minimum (``least``) and maximum (``most``) values and their
    frequencies. This is enough to resolve a merge without a many-to-many join on duplicate keys.
    """
    value_counts_df = incoming_df.groupBy(*keys, F.col(value_col).alias("value")).agg(
        F.count("*").alias("times")
    )
    value_with_count = F.when(F.isnotnull("value"), F.struct("value", "times"))
    return value_counts_df.groupBy(*keys).agg(
        F.sum("times").alias("record_count"),
        F.count("value").alias("distinct_values"),
        F.sum(value_with_count["times"]).alias("offer_count"),
        F.min(value_with_count).alias("least"),
        F.max(value_with_count).alias("most"),
    )


def count_differing_values(stored_value: Column) -> Column:
    """Count the summarized incoming values that differ from a stored value; exact only for 0 or 1.

    Returns null if the stored value is null or there are no non-null incoming values. A value
    between the minimum and maximum already differs from both, so its matches are not subtracted.
    """
    equal_count = (
        F.when(stored_value == F.col("least.value"), F.col("least.times"))
        .when(stored_value == F.col("most.value"), F.col("most.times"))
        .when(stored_value.isNotNull(), 0)
    )
    return F.col("offer_count") - equal_count


def diff_rows(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the rows added or removed between two table versions, with counts in ``copies``."""
    signed_df = after_df.withColumn("_sign", F.lit(1)).unionByName(
        before_df.withColumn("_sign", F.lit(-1))
    )
    net_count = F.col("_balance")
    return (
        signed_df.groupBy(*after_df.columns)
        .agg(F.sum("_sign").alias("_balance"))
        .filter(net_count != 0)
        .select(
            F.when(net_count > 0, "added").otherwise("removed").alias("change"),
            *after_df.columns,
            F.abs(net_count).alias("copies"),
        )
    )


def count_action(action: str) -> Column:
    """Count the merged rows with the given action."""
    return F.count_if(F.col("action") == action)


def _with_inserts(
    updated_df: DataFrame, stored_df: DataFrame, incoming_df: DataFrame, key: str
) -> DataFrame:
    existing_keys_df = prefilter_by_keys(
        stored_df.select(key), incoming_df, key
    ).distinct()
    inserts_df = incoming_df.select(*stored_df.columns).join(
        existing_keys_df, key, "left_anti"
    )
    merged_df = updated_df.unionByName(inserts_df.withColumn("action", F.lit(INSERT)))
    return merged_df.select(*stored_df.columns, "action")
