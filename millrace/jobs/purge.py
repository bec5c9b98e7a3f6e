"""Delete a country's users and their events, and report folders that still contain copies."""

import logging
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.events import collect_dates
from millrace.jobs.users import in_country
from millrace.operators.frames import partition_by_date
from millrace.operators.merge import delete_where
from millrace.operators.skew import salted_join
from millrace.sources.files import FileSystemClient
from millrace.sources.scratch import staged
from millrace.sources.tables import Table
from millrace.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PurgeOutcome:
    """The event dates that were rewritten, and the folders that still contain purged rows.

    No table reads those folders any more. The purge is complete once their owner deletes them.
    """

    rewritten_dates: list[str | None]
    leftover_folders: list[str]

    def __str__(self) -> str:
        summary = (
            f"{len(self.rewritten_dates)} dates rewritten; purged rows still lie in:"
        )
        return "\n".join([summary, *(self.leftover_folders or ["no folder"])])


def purge_country(warehouse: Warehouse, country_code: str) -> PurgeOutcome:
    """Delete a country's users from the user table and all their events from the event store.

    Only the affected date partitions are rewritten. Events are deleted first so that, if the job
    fails between the two steps, a rerun can still identify the users to purge.
    """
    users = warehouse.users
    events = warehouse.events
    matches_country = in_country(country_code)
    user_ids = users.read().filter(matches_country).select("user_id").distinct()
    dates = []
    with staged(user_ids, "purged-users") as purge_ids:

        def exclude_purged(df: DataFrame) -> DataFrame:
            return salted_join(df, purge_ids, ["user_id"], "left_anti")

        if not purge_ids.isEmpty():
            user_dates = events.read().select("user_id", "date").distinct()
            dates = collect_dates(user_dates.join(purge_ids, "user_id", "left_semi"))
            events.swap_dates(
                dates, lambda df: partition_by_date(exclude_purged(df)), "purge"
            )
            users.rewrite(lambda df: exclude_purged(delete_where(df, matches_country)))
    outcome = PurgeOutcome(dates, _find_unpurged_folders(warehouse, country_code))
    log.info("Purged %s: %s", country_code, outcome)
    return outcome


def _find_unpurged_folders(warehouse: Warehouse, country_code: str) -> list[str]:
    """Scan all files of both tables, including superseded and adopted ones, for purged users."""
    users = _read_all_files(warehouse.users)
    events = _read_all_files(warehouse.events)
    current_ids = warehouse.users.read().select("user_id").distinct()
    purged_users = users.filter(in_country(country_code)).join(
        current_ids, "user_id", "left_anti"
    )
    locations = users.union(events).select("user_id", "folder").distinct()
    locations = locations.join(
        purged_users.select("user_id").distinct(), "user_id", "left_semi"
    )
    folders = locations.select("folder").union(purged_users.select("folder")).distinct()
    return sorted(unquote(folder) for (folder,) in folders.collect())


def _read_all_files(table: Table) -> DataFrame:
    roots = [
        table.path,
        *(version.folder for version in table.versions() if version.is_adopted),
    ]
    reader = table.spark.read.schema("user_id string, country_code string")
    reader = reader.options(recursiveFileLookup=True, pathGlobFilter="*.parquet")
    df = reader.parquet(*filter(FileSystemClient(table.spark).exists, roots))
    # Keep the full path of adopted files not written by Spark, as their folder may hold other data.
    return df.withColumn(
        "folder", F.regexp_replace("_metadata.file_path", "/part-[^/]*$", "")
    )
