"""Best-fit bin packing of pieces into sequences, in bulk-synchronous rounds over the whole corpus.

Each round matches pending pieces to the gaps (remaining capacity) of the open sequences:

1. Open as many new sequences as a lower bound requires for the pending pieces, and split each gap
   that could hold several of the longest pending piece into equal slots.
2. Range-partition and sort slots and pieces together by descending size. The *level* is a running
   sum over that order: +1 for each slot and -1 for each piece. Each range is scanned by one task,
   starting from the final level of the preceding range.
3. A piece's best fit, the smallest large-enough slot not taken by an earlier piece, is then the
   last preceding slot on the same level. No two pieces are therefore assigned the same slot.
4. Sum the unused capacity of each sequence's slots to get its new gap.

Only piece and gap counts by size are collected to the driver. The number of rounds, about ten,
depends on the length distribution and is nearly independent of the number of pieces.
"""

import math
from collections.abc import Callable
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.tasks import repartition_for_row_count
from millrace.operators.frames import create_small_df
from millrace.sources.scratch import materialize, staging

# A size is split into several ranges if its row count exceeds this or the average rows per task.
ROWS_PER_RANGE = 1_000_000
_MIN_RANGE_ROWS = 200

_RANGE_START_SCHEMA = "kind long, lane int, range int, before long, task int"


def pack_best_fit(
    pieces: DataFrame, capacity: int, rows_per_range: int = ROWS_PER_RANGE
) -> DataFrame:
    """Assign each row of ``pieces`` a ``sequence_id`` and an ``offset`` within that sequence.

    Sequences are numbered from 0, are contiguous and have a total ``length`` of at most
    ``capacity``. Duplicate rows are packed separately, and ties are broken by input order. Existing
    ``sequence_id`` and ``offset`` columns are overwritten. Raises ``ValueError`` if a length is
    null or outside 1 to ``capacity``.
    """
    indexed_df = pieces.drop("sequence_id", "offset").select(
        F.monotonically_increasing_id().alias("id"),
        F.col("length").cast("long").alias("size"),
        F.struct("*").alias("piece"),
    )
    indexed_df = materialize(indexed_df, "pieces")
    sequence_window = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "id")
    offset = (F.sum("size").over(sequence_window) - F.col("size")).alias("offset")
    with staging("packing") as stage:
        assigned_df = _place_all(
            indexed_df.select("id", "size"), capacity, rows_per_range, stage
        )
        offsets_df = repartition_for_row_count(
            assigned_df.select("id", "sequence_id", offset), indexed_df.count()
        )
        offsets_df = materialize(offsets_df, "places")
    return indexed_df.join(offsets_df, "id").select("piece.*", "sequence_id", "offset")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence: concatenated ``ids``, per-piece ``doc_ids`` and ``lengths``."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return packed_df.groupBy("sequence_id").agg(
        F.aggregate(
            sorted_pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["length"].alias("lengths"),
    )


def _place_all(
    pieces: DataFrame,
    capacity: int,
    rows_per_range: int,
    stage: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Run packing rounds until every piece has a ``sequence_id``.

    The state has one row per pending piece and one per gap. A gap's id is its sequence id.
    """
    state = pieces.withColumns(
        {"is_gap": F.lit(False), "sequence_id": F.lit(None).cast("long")}
    )
    assigned_dfs, num_sequences = [state.limit(0)], 0
    while True:
        piece_counts, gap_counts = _count_sizes(state, capacity)
        if not piece_counts.any():
            return reduce(DataFrame.unionByName, assigned_dfs)
        num_new = _min_sequences_needed(piece_counts, gap_counts)
        max_piece_size = int(np.flatnonzero(piece_counts)[-1])
        new_gaps = pieces.sparkSession.range(
            num_sequences, num_sequences + num_new, 1, num_new // rows_per_range + 1
        )
        new_gaps = new_gaps.withColumns(
            {"size": F.lit(capacity), "is_gap": F.lit(True)}
        )
        num_sequences, gap_counts[capacity] = (
            num_sequences + num_new,
            gap_counts[capacity] + num_new,
        )
        entries = _split_gaps(
            state.drop("sequence_id").unionByName(new_gaps), max_piece_size
        )
        slot_counts = _count_slots(gap_counts, max_piece_size)
        entries = _assign_starting_levels(
            entries, piece_counts, slot_counts, rows_per_range
        )
        for step in (_compute_levels, _match_pieces_to_slots, _update_gaps):
            entries = repartition_for_row_count(
                step(entries), piece_counts.sum() + slot_counts.sum()
            )
        round_df = stage(entries)
        assigned_dfs.append(round_df.filter(F.col("sequence_id").isNotNull()))
        state = round_df.filter(F.col("sequence_id").isNull())


def _count_sizes(state: DataFrame, capacity: int) -> np.ndarray:
    """Return histograms of pending pieces and of gaps, each indexed by size."""
    size = F.when(F.col("size").between(1, capacity), F.col("size")).otherwise(0)
    counts = np.zeros((2, capacity + 1), np.int64)
    counts_df = state.groupBy("is_gap", size).count()
    for is_gap, length, count in repartition_for_row_count(
        counts_df, counts.size
    ).collect():
        counts[int(is_gap), length] = count
    if counts[0, 0]:
        raise ValueError(
            f"{counts[0, 0]} pieces have no length between 1 and {capacity}"
        )
    return counts


def _min_sequences_needed(piece_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on new sequences, from the volume and count of pieces above each size.

    Pieces longer than half the capacity are assigned first, so shorter ones can fill their gaps.
    """
    capacity = len(piece_counts) - 1
    sizes = np.flatnonzero(piece_counts)
    if 2 * sizes[-1] > capacity:
        sizes = sizes[2 * sizes > capacity]
    excess_volume = np.cumsum(
        ((piece_counts - gap_counts) * np.arange(capacity + 1))[::-1]
    )[::-1]
    piece_suffix_sums, gap_suffix_sums = (
        np.cumsum(counts[::-1])[::-1] for counts in (piece_counts, gap_counts)
    )
    excess_pieces = np.array(
        [piece_suffix_sums[size] - gap_suffix_sums[size::size].sum() for size in sizes]
    )
    return math.ceil(
        max(
            0,
            excess_volume[sizes].max() / capacity,
            (excess_pieces / (capacity // sizes)).max(),
        )
    )


def _split_gaps(state: DataFrame, max_piece_size: int) -> DataFrame:
    """Split gaps into equal slots of at least ``max_piece_size``; slot 1's ``spare`` is the remainder."""
    size, slot = F.col("size"), F.col("slot")
    num_slots = F.greatest(F.floor(size / max_piece_size), F.lit(1))
    remainder = F.when(slot == 1, size % num_slots).otherwise(0)
    slots = state.withColumn("slot", F.explode(F.sequence(F.lit(1), num_slots)))
    return slots.withColumns({"size": F.floor(size / num_slots), "spare": remainder})


def _count_slots(gap_counts: np.ndarray, max_piece_size: int) -> np.ndarray:
    """Count the slots of each size that ``_split_gaps`` produces from these gaps."""
    sizes = np.arange(len(gap_counts))
    slot_counts = np.zeros_like(gap_counts)
    slots_per_gap = np.maximum(sizes // max_piece_size, 1)
    np.add.at(slot_counts, sizes // slots_per_gap, gap_counts * slots_per_gap)
    return slot_counts


def _assign_starting_levels(
    entries: DataFrame,
    piece_counts: np.ndarray,
    slot_counts: np.ndarray,
    rows_per_range: int,
) -> DataFrame:
    """Add each entry's sort ``range``, that range's starting level (``before``) and its ``task``.

    Slots sort before pieces of the same size. Each of the two groups forms one range or, if skewed,
    is salted across several buckets (``lane``). The range table therefore has at most two rows per
    size, one per task and one per ``rows_per_range`` entries. Because every range's row count is
    known, tasks are balanced without the sampling pass of Spark's range partitioner.
    """
    counts = np.stack([piece_counts, slot_counts], axis=1).ravel()
    num_tasks = _get_shuffle_partitions(entries)
    total_rows = int(counts.sum())
    max_rows = min(rows_per_range, max(total_rows / num_tasks, _MIN_RANGE_ROWS))
    buckets_by_kind = {
        int(kind): math.ceil(counts[kind] / max_rows) for kind in np.flatnonzero(counts)
    }
    skewed_kinds = {kind: count for kind, count in buckets_by_kind.items() if count > 1}
    entries = entries.withColumn(
        "kind", 2 * F.col("size") + F.col("is_gap").cast("int")
    )
    entries = entries.withColumn("lane", _lane(skewed_kinds))
    ranges = [
        (kind, 0, int(counts[kind]))
        for kind in buckets_by_kind.keys() - skewed_kinds.keys()
    ]
    if skewed_kinds:
        bucket_sizes = (
            entries.filter(F.col("kind").isin(*skewed_kinds))
            .groupBy("kind", "lane")
            .count()
        )
        ranges += map(
            tuple,
            repartition_for_row_count(
                bucket_sizes, sum(skewed_kinds.values())
            ).collect(),
        )
    range_starts, level, row_offset = [], 0, 0
    for range_id, (kind, bucket, count) in enumerate(sorted(ranges, reverse=True)):
        range_starts.append(
            (kind, bucket, range_id, level, row_offset * num_tasks // total_rows)
        )
        level += count if kind % 2 else -count
        row_offset += count
    range_starts = create_small_df(
        entries.sparkSession, range_starts, _RANGE_START_SCHEMA
    )
    return entries.join(F.broadcast(range_starts), ["kind", "lane"])


def _get_shuffle_partitions(entries: DataFrame) -> int:
    return int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _lane(buckets_by_kind: dict[int, int]) -> Column:
    if not buckets_by_kind:
        return F.lit(0)
    bucket_map = F.map_from_arrays(
        F.lit(list(buckets_by_kind)), F.lit(list(buckets_by_kind.values()))
    )
    return F.pmod(
        F.hash("id", "slot"),
        F.coalesce(bucket_map[F.col("kind").cast("int")], F.lit(1)),
    )


def _compute_levels(entries: DataFrame) -> DataFrame:
    """Add ``level``: the running sum after a slot's increment or before a piece's decrement."""
    rank = F.row_number().over(
        Window.partitionBy("task", "range").orderBy("id", "slot")
    )
    delta = F.when(F.col("is_gap"), rank).otherwise(1 - rank)
    partitioned_df = entries.repartitionById(_get_shuffle_partitions(entries), "task")
    return partitioned_df.withColumn("level", F.col("before") + delta)


def _match_pieces_to_slots(entries: DataFrame) -> DataFrame:
    """Match adjacent rows on each level, where slots and pieces alternate, at most one per range."""
    level_window = Window.partitionBy("level").orderBy("range")
    is_gap, size = F.col("is_gap"), F.col("size")
    remaining_capacity = (
        size + F.col("spare") - F.lead("size", default=0).over(level_window)
    )
    return entries.select(
        "is_gap",
        "id",
        F.when(is_gap, remaining_capacity).otherwise(size).alias("size"),
        F.when(~is_gap, F.lag("id").over(level_window)).alias("sequence_id"),
    )


def _update_gaps(matched: DataFrame) -> DataFrame:
    agg_exprs = F.sum("size").alias("size"), F.max("sequence_id").alias("sequence_id")
    return matched.groupBy("is_gap", "id").agg(*agg_exprs).filter(F.col("size") > 0)
