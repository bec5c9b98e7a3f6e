"""Incremental tables whose write cost scales with the micro-batch rather than the table.

Both table types are idempotent when a restarted stream replays a batch.
"""

import uuid
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from millrace.functions.events import Day
from millrace.operators.frames import Metrics, observe_metrics
from millrace.operators.merge import delete_where
from millrace.sources.swaps import date_partition_name
from millrace.sources.tables import Transform, Table, Version

COMPACT_EVERY_REVISIONS = 50


class AppendTable(Table):
    """A table that appends named loads, each in its own ``load=`` folder within a partition.

    A load is invisible until committed, and is stored exactly once across retries, even if the
    table is rewritten in between. Unlike Spark's file sink, whose metadata log hides files from
    other writers, this lets streaming and batch jobs append to the same folder.
    """

    def append(
        self,
        df: DataFrame,
        load_id: str,
        metrics: Metrics | None = None,
        follows: str | None = None,
    ) -> Mapping[str, Any]:
        """Append ``df`` as ``load_id``, unless that load is already committed.

        ``follows`` names an earlier load that can no longer be replayed. Its commit marker is
        reused for this load, so a stream keeps a single marker however long it runs.
        """
        pending_marker = f"{self.path}/loads/begun/{load_id}"
        commit_marker = f"{self.path}/loads/done/{load_id}"
        df, get_metrics = observe_metrics(df, metrics)
        if self._files.exists(commit_marker):
            # Still evaluate the DataFrame, to collect metrics and update streaming state.
            df.write.format("noop").mode("append").save()
        else:
            if follows and self._files.exists(
                prev_marker := f"{self.path}/loads/done/{follows}"
            ):
                self._files.move(prev_marker, pending_marker)
            self._files.make_folder(pending_marker)
            self._write_in_place(self._writer(df, load_id))
            self._files.move(pending_marker, commit_marker)
        return get_metrics()

    def read_load(self, load_id: str, dates: Iterable[Day | None]) -> DataFrame:
        """Read one load's rows for the given dates, without listing other loads' files."""
        version = self.current()
        paths = (
            f"{version.folder}/{date_partition_name(day)}/load={load_id}"
            for day in dates
        )
        existing_paths = list(filter(self._files.exists, paths))
        return self._scan(existing_paths, self.schema, basePath=version.folder)

    def _writer(self, rows: DataFrame, load_id: str = "base") -> DataFrameWriter:
        load_df = rows.select(*self.schema.names, F.lit(load_id).alias("load"))
        return load_df.write.partitionBy(*self.partition_by, "load")

    def _scan(
        self, paths: Sequence[str], schema: StructType, **options: str
    ) -> DataFrame:
        uncommitted_loads = self._unfinished_loads()
        if not uncommitted_loads:
            return super()._scan(paths, schema, **options)
        df = super()._scan(
            paths, StructType([*schema]).add("load", StringType()), **options
        )
        return delete_where(df, F.col("load").isin(uncommitted_loads)).drop("load")

    def _state(self, version: Version) -> object:
        return super()._state(version), self._unfinished_loads()

    def _unfinished_loads(self) -> list[str]:
        return self._files.names(f"{self.path}/loads/begun")


class KeyedTable(Table):
    """A merge-on-read table that supports upserts without a full rewrite.

    Upserts are stored as revisions alongside the current version. While any exist, reads apply
    ``deduplicate`` to reduce base and revision rows to one per key. Its result must not depend on
    row order or duplicates. Any rewrite compacts the revisions into the new version.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, deduplicate: Transform
    ):
        super().__init__(spark, path, schema)
        self.settle = deduplicate

    def read(self, version: Version | None = None) -> DataFrame:
        version = version or self.current()
        base_df = super().read(version)
        revision_paths = version and self._revisions(version)
        if not revision_paths:
            return base_df
        return self.settle(base_df.union(self._scan(revision_paths, self.schema)))

    def revise(
        self, updates_df: DataFrame, fold_every: int = COMPACT_EVERY_REVISIONS
    ) -> None:
        """Upsert rows, compacting every ``fold_every`` revisions to keep reads cheap."""
        current_version = self.current()
        if current_version is None:
            self.replace(self.settle(updates_df))
            return
        revision_path = f"{self._revisions_folder(current_version)}/{uuid.uuid4().hex}"
        self._writer(updates_df).parquet(self._files.claim(revision_path))
        self._require_current(current_version)
        if len(self._revisions(current_version)) >= fold_every:
            self.rewrite(lambda df: df)
            self.trim()

    def retire(self, version: Version) -> bool:
        was_deleted = super().retire(version)
        for revision_path in filter(self._files.owns, self._revisions(version)):
            self._files.remove(revision_path)
        return was_deleted

    def _state(self, version: Version) -> object:
        return super()._state(version), self._revisions(version)

    def _revisions(self, version: Version) -> list[str]:
        folder = self._revisions_folder(version)
        return [f"{folder}/{name}" for name in self._files.names(folder)]

    def _revisions_folder(self, version: Version) -> str:
        return f"{self.path}/revisions/{version.number:08d}"
