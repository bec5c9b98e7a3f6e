"""Crash-safe replacement of selected date partitions in a table."""

import json
from dataclasses import dataclass
from typing import Self

from millrace.functions.events import Day
from millrace.sources.files import FileSystemClient


def date_partition_name(day: Day | None) -> str:
    """Return the partition folder name for a date."""
    return f"date={day or '__HIVE_DEFAULT_PARTITION__'}"


@dataclass(frozen=True)
class DatePartitionSwap:
    """Replaces the ``dates`` partitions of ``target`` with those staged in ``folder/new``.

    The old partitions are moved to ``folder/old``. Once staging is complete, a marker file in the
    table commits the swap. From then on readers see the new rows, and the next writer completes
    any remaining moves.
    """

    files: FileSystemClient
    table: str
    folder: str
    target: str
    dates: list[str | None]

    @classmethod
    def pending(cls, fs: FileSystemClient, table_path: str) -> Self | None:
        marker_path = f"{table_path}/pending_swap"
        if not fs.exists(marker_path):
            return None
        return cls(fs, table_path, *json.loads(fs.read_text(marker_path)))

    @property
    def new(self) -> str:
        return f"{self.folder}/new"

    def commit(self) -> None:
        plan_path = f"{self.folder}/plan"
        self.files.create_text(
            plan_path, json.dumps([self.folder, self.target, self.dates])
        )
        self.files.move(plan_path, f"{self.table}/pending_swap")

    def untouched_dates(self) -> list[str | None]:
        """Return the dates whose old partitions have not been moved yet."""
        return [day for day in self.dates if not self.files.exists(self._old(day))]

    def finish(self) -> None:
        fs = self.files
        for day in self.dates:
            live_path, staging_path = (
                f"{parent}/{date_partition_name(day)}"
                for parent in (self.target, self.new)
            )
            if not fs.exists(self._old(day)):
                fs.make_folder(live_path)
                fs.move(live_path, self._old(day))
            if fs.exists(staging_path):
                fs.move(staging_path, live_path)
        fs.move(f"{self.table}/pending_swap", f"{self.folder}/done")

    def _old(self, day: str | None) -> str:
        return f"{self.folder}/old/{date_partition_name(day)}"


def count_completed_swaps(fs: FileSystemClient, table_path: str, job_name: str) -> int:
    """Count the partition swaps that a job has completed on a table."""
    swaps_path = f"{table_path}/swaps/{job_name}"
    return sum(
        fs.exists(f"{swaps_path}/{swap_id}/done") for swap_id in fs.names(swaps_path)
    )
