"""Versioned Parquet tables with atomic rewrites.

Overwriting a Parquet folder that the same job reads destroys its data, and a failed job leaves a
partially written table. Each rewrite therefore goes to a new folder, and a numbered manifest file
then points the table at that folder::

    user_table/data/<id>/          plain Parquet, one folder per version
    user_table/versions/00000002   manifest pointing to the folder of version 2

A job that changes only some dates also stages its output, and then swaps those partitions.

A table supports one writer at a time. If two writes overlap, one of them is rejected.
"""

import json
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from millrace.functions.events import Day, is_on_dates
from millrace.operators.frames import Metrics, create_empty_df, observe_metrics
from millrace.operators.merge import delete_where
from millrace.sources.files import CreatedPathTracker
from millrace.sources.swaps import DatePartitionSwap, date_partition_name

# Maps a table's current rows to its new rows. Columns outside the table's schema are not stored.
Transform = Callable[[DataFrame], DataFrame]


class ConcurrentWriteError(RuntimeError):
    """Another writer modified the table during a write. The write must be retried."""


@dataclass(frozen=True)
class Version:
    """A committed version of a table."""

    number: int
    folder: str
    is_adopted: bool


@dataclass(frozen=True)
class StagedVersion:
    """A fully written version that is not yet visible to readers."""

    data_id: str
    base: Version | None
    base_state: object
    measured: Mapping[str, Any]


class Table:
    """A Parquet table with numbered versions. A table that does not exist reads as empty."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = tuple(partition_by)
        self._files = CreatedPathTracker(spark)

    def versions(self) -> list[Version]:
        """Return the versions that are still readable, oldest first."""
        return [self._version(number) for number in self._live_numbers()]

    def current(self) -> Version | None:
        version_numbers = self._live_numbers()
        return self._version(version_numbers[-1]) if version_numbers else None

    def read(self, version: Version | None = None) -> DataFrame:
        """Read ``version``, defaulting to the current version."""
        version = version or self.current()
        df = self._scan([version.folder] if version else [], self.schema)
        swap = DatePartitionSwap.pending(self._files, self.path)
        if swap is None or swap.target != version.folder:
            return df
        staged_df = self._scan([swap.new], self.schema)
        return delete_where(df, is_on_dates(swap.untouched_dates())).union(staged_df)

    def read_dates(self, dates: Iterable[Day | None]) -> DataFrame:
        """Read the given dates of a date-partitioned table, without listing other partitions."""
        version = self.current()
        if (
            version is None
            or version.is_adopted
            or DatePartitionSwap.pending(self._files, self.path)
        ):
            return self.read(version).filter(is_on_dates(dates))
        return self._scan(
            self._date_folders(version, dates), self.schema, basePath=version.folder
        )

    def adopt(self, parquet_path: str) -> None:
        """Register external Parquet data as the next version, never copying or modifying it."""
        if not self._files.exists(parquet_path):
            raise FileNotFoundError(parquet_path)
        self._record_after(
            self.current(), {"adopted": self._files.absolute(parquet_path)}
        )

    def lay_out(self) -> None:
        """Copy adopted external data into table-managed partitions that jobs can write to."""
        self._finish_swap()
        current_version = self.current()
        if current_version and current_version.is_adopted:
            self.rewrite(lambda rows: rows.hint("rebalance", *self.partition_by))

    def draft(
        self, transform: Transform, metrics: Metrics | None = None, **options: Any
    ) -> StagedVersion:
        """Stage the transformed rows without committing; ``options`` go to the Parquet writer."""
        self._finish_swap()
        base_version = self.current()
        data_id = uuid.uuid4().hex
        base_state = base_version and self._state(base_version)
        df, get_metrics = observe_metrics(transform(self.read(base_version)), metrics)
        self._writer(df).options(**options).parquet(
            self._files.claim(self._folder(data_id))
        )
        return StagedVersion(data_id, base_version, base_state, get_metrics())

    def publish(self, staged_version: StagedVersion) -> None:
        """Atomically commit a staged version, failing if the table changed since staging began."""
        self._require_current(staged_version.base)
        if (
            staged_version.base
            and self._state(staged_version.base) != staged_version.base_state
        ):
            raise ConcurrentWriteError(f"{self.path} was written to during its rewrite")
        self._record_after(staged_version.base, {"data_id": staged_version.data_id})

    def rewrite(
        self, transform: Transform, metrics: Metrics | None = None, **options: Any
    ) -> Mapping[str, Any]:
        """Stage and commit a new version, creating the table if needed; return the metrics."""
        staged_version = self.draft(transform, metrics, **options)
        self.publish(staged_version)
        return staged_version.measured

    def replace(
        self, rows: DataFrame, metrics: Metrics | None = None, **options: Any
    ) -> Mapping[str, Any]:
        """Replace the table's entire contents with ``rows``."""
        return self.rewrite(lambda _: rows, metrics, **options)

    def replace_partitions(
        self, rows: DataFrame, metrics: Metrics | None = None
    ) -> Mapping[str, Any]:
        """Overwrite only the current version's partitions that are present in ``rows``."""
        rows, get_metrics = observe_metrics(rows, metrics)
        self._write_in_place(self._writer(rows))
        return get_metrics()

    def swap_dates(
        self,
        dates: Collection[Day | None],
        transform: Transform,
        job_name: str,
        **options: Any,
    ) -> None:
        """Rewrite only the given date partitions, including any that become empty.

        Old files are moved under ``swaps/<job_name>``, and ``options`` go to the Parquet writer.
        """
        self.lay_out()
        version = self.current()
        if not dates or version is None:
            return

        def get_partition_sizes() -> list[int]:
            return list(map(self._files.size, self._date_folders(version, dates)))

        swap_path = f"{self.path}/swaps/{job_name}/{uuid.uuid4().hex}"
        sizes_before = get_partition_sizes()
        date_strings = [day and str(day) for day in dates]
        swap = DatePartitionSwap(
            self._files, self.path, swap_path, version.folder, date_strings
        )
        self._writer(transform(self.read_dates(dates))).options(**options).parquet(
            swap.new
        )
        self._require_current(version)
        if get_partition_sizes() != sizes_before:
            raise ConcurrentWriteError(f"{self.path} was written to during its rewrite")
        swap.commit()
        swap.finish()

    def retire(self, version: Version) -> bool:
        """Delete an old version if this instance wrote it; return whether it was deleted."""
        if version == self.current():
            raise ValueError("the current version cannot be retired")
        if not self._files.owns(version.folder):
            return False
        self._files.remove(self._entry(version.number))
        self._files.remove(version.folder)
        return True

    def trim(self, keep: int = 2) -> None:
        """Delete versions written by this instance, retaining the table's latest ``keep``."""
        owned_numbers = [
            n for n in self._live_numbers()[:-keep] if self._files.owns(self._entry(n))
        ]
        for version in map(self._version, owned_numbers):
            self.retire(version)

    def _finish_swap(self) -> None:
        if swap := DatePartitionSwap.pending(self._files, self.path):
            swap.finish()

    def _date_folders(self, version: Version, dates: Iterable[Day | None]) -> list[str]:
        partition_paths = {
            f"{version.folder}/{date_partition_name(day)}" for day in dates
        }
        return sorted(filter(self._files.exists, partition_paths))

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.select(*self.schema.names).write.partitionBy(*self.partition_by)

    def _write_in_place(self, writer: DataFrameWriter) -> None:
        self.lay_out()
        version = self.current()
        if version is None:
            data_id = uuid.uuid4().hex
            writer.parquet(self._files.claim(self._folder(data_id)))
            self._record_after(None, {"data_id": data_id})
            return
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            version.folder
        )
        self._require_current(version)

    def _scan(
        self, paths: Sequence[str], schema: StructType, **options: str
    ) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).options(**options)
        return reader.parquet(*paths).select(*schema.names)

    def _state(self, version: Version) -> object:
        """Return a fingerprint used to detect in-place writes to a version."""
        return self._files.size(version.folder)

    def _require_current(self, version: Version | None) -> None:
        if self.current() != version:
            raise ConcurrentWriteError(f"{self.path} got a new version during a write")

    def _live_numbers(self) -> list[int]:
        return sorted(map(int, self._files.names(f"{self.path}/versions")))

    def _version(self, number: int) -> Version:
        manifest = json.loads(self._files.read_text(self._entry(number)))
        is_adopted = "adopted" in manifest
        folder = (
            manifest["adopted"] if is_adopted else self._folder(manifest["data_id"])
        )
        return Version(number, folder, is_adopted)

    def _record_after(
        self, base_version: Version | None, manifest: Mapping[str, str]
    ) -> None:
        number = base_version.number + 1 if base_version else 1
        staging_path = self._files.claim(f"{self.path}/versions/_{uuid.uuid4().hex}")
        self._files.create_text(staging_path, json.dumps(manifest))
        try:
            self._files.move(staging_path, self._entry(number))
        except FileExistsError as exc:
            raise ConcurrentWriteError(
                f"{self.path} already has a version {number}"
            ) from exc

    def _folder(self, data_id: str) -> str:
        return f"{self.path}/data/{data_id}"

    def _entry(self, number: int) -> str:
        return f"{self.path}/versions/{number:08d}"
