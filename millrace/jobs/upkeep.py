"""Table maintenance jobs: backfill, deduplication and compaction.

Jobs stage their output and publish it at the end, so an interrupted job loses no data and is safe
to rerun.
"""

import logging
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace import schemas
from millrace.functions.events import collect_dates
from millrace.operators.frames import partition_by_date, sum_counts
from millrace.operators.latest import least_per_key
from millrace.sources.growing import AppendTable
from millrace.sources.scratch import staged
from millrace.sources.tables import Table
from millrace.streaming.ingest import parse_with_schema

log = logging.getLogger(__name__)

ROWS_PER_FILE = 1_000_000

# Deduplication keeps the first row per event id in this sort order.
_DEDUP_SORT_COLUMNS = ("event_timestamp", "user_id", "event_type", "date")


def backfill_events(store: AppendTable, messages: DataFrame) -> int:
    """Append the first arrival of each event id missing from the store; return the number added."""
    events = parse_with_schema(messages, store.schema).dropna(subset="event_id")
    events = events.select(*schemas.ARRIVAL_ORDER, *store.schema.names)
    first_arrivals = least_per_key(events, ["event_id"], schemas.ARRIVAL_ORDER)
    missing = first_arrivals.join(
        store.read().select("event_id").distinct(), "event_id", "left_anti"
    )
    load_id = f"backfill-{uuid.uuid4().hex}"
    added_count = store.append(
        partition_by_date(missing), load_id, {"rows": F.count("*")}
    )["rows"]
    log.info("Added %d missing events to %s", added_count, store.path)
    return added_count


def deduplicate_stored_events(store: Table) -> None:
    """Deduplicate the store by event id across all dates, keeping every row with a null id."""

    def deduplicate(events: DataFrame) -> DataFrame:
        deduped = least_per_key(
            events.dropna(subset="event_id"), ["event_id"], _DEDUP_SORT_COLUMNS
        )
        return partition_by_date(
            deduped.unionByName(events.filter(F.isnull("event_id")))
        )

    store.rewrite(deduplicate)


def compact(table: Table, rows_per_file: int = ROWS_PER_FILE) -> list[str | None]:
    """Compact fragmented dates into files of at most ``rows_per_file`` rows; return those dates.

    A date partition is fragmented if it has an oversized file, or at least twice the files it needs.
    Its rows are hashed into one bucket per target file, and each task writes at most one undersized
    file, so a second run is a no-op. Row contents and other partitions' files are unchanged.
    """

    def repartition_for_compaction(df: DataFrame) -> DataFrame:
        row_hash = F.hash("_metadata.file_path", "_metadata.row_index").alias("place")
        joined = df.select("*", row_hash).join(
            target_file_counts, F.col("date").eqNullSafe(F.col("day"))
        )
        return joined.repartition("date", F.pmod("place", "needed"))

    table.lay_out()
    if table.read().isEmpty():
        return []
    with staged(
        _find_fragmented_dates(table.read(), rows_per_file), "fragmented"
    ) as fragmented:
        dates = collect_dates(fragmented)
        target_file_counts = fragmented.toDF("day", "needed")
        table.swap_dates(
            dates,
            repartition_for_compaction,
            "compaction",
            maxRecordsPerFile=rows_per_file,
        )
    return dates


def merge_partial_counts(table: Table, count_column: str) -> list[str | None]:
    """Sum the partial counts appended by a stream, rewriting only the affected date partitions."""
    keys = [name for name in table.schema.names if name != count_column]
    dates = collect_dates(
        table.read().groupBy(*keys).count().filter(F.col("count") > 1)
    )
    table.swap_dates(
        dates,
        lambda df: partition_by_date(sum_counts(df, count_column)),
        "consolidation",
    )
    return dates


def _find_fragmented_dates(df: DataFrame, rows_per_file: int) -> DataFrame:
    """Return each fragmented date with its target file count (``needed``)."""
    target_files = F.ceil(F.sum("count") / rows_per_file)
    is_fragmented = (F.count("*") >= 2 * target_files) | (
        F.max("count") > rows_per_file
    )
    file_stats = (
        df.select("date", "_metadata.file_path").groupBy("date", "file_path").count()
    )
    date_stats = file_stats.groupBy("date").agg(
        target_files.alias("needed"), is_fragmented.alias("is_fragmented")
    )
    return date_stats.filter("is_fragmented").select("date", "needed")
