"""Result types for dimension loads."""

from dataclasses import dataclass
from enum import StrEnum


class LoadStatus(StrEnum):
    LOADED = "loaded"
    SKIPPED = "skipped"
    REFUSED = "refused"


@dataclass(frozen=True)
class LoadOutcome:
    """The status of a load, with counts of the records read and the changes committed.

    ``hidden_files`` counts input files that were not read; they are left in place until renamed.
    """

    status: LoadStatus
    raw_records: int = 0
    good_records: int = 0
    rejected_records: int = 0
    inserted_rows: int = 0
    updated_rows: int = 0
    hidden_files: int = 0

    def __str__(self) -> str:
        hidden_note = (
            f"; {self.hidden_files} hidden files not read" if self.hidden_files else ""
        )
        return (
            f"{self.status}: {self.raw_records} records, {self.good_records} good, "
            f"{self.rejected_records} rejected for a null key; "
            f"{self.inserted_rows} rows inserted, {self.updated_rows} updated{hidden_note}"
        )
