"""Export a warehouse's stored tables and pending raw inputs as Parquet tables in one folder.

Audits and analyses read an export directly. Jobs that write first restore what they need from it
into a new scratch folder, so they can be tested on real data without modifying the export or a
live warehouse.
"""

import math
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace import schemas
from millrace.functions.records import good_records
from millrace.functions.times import floor_div
from millrace.sources.drops import (
    COUNTRY_FEED,
    USER_FEED,
    read_lines,
    read_user_files,
    stream_user_files,
)
from millrace.sources.files import FileSystemClient, CreatedPathTracker
from millrace.sources.growing import KeyedTable
from millrace.sources.scratch import new_scratch_path
from millrace.sources.topic import write_replay_files, stream_folder_messages
from millrace.warehouse import Warehouse

# Maps each exported warehouse table to its name in the export.
STORED_TABLES = {
    "user": "user_table",
    "countries": "countries_table",
    "events": "events_data",
}

# Longer input files are split on restore, so that no single task writes a huge file.
LINES_PER_FILE = 250_000

# Default number of replay micro-batches, so state carries across batches at any topic size.
REPLAY_BATCHES = 2

# Maximum amount of stored topic data per replay file and per state partition.
REPLAY_FILE_MB = 256
STATE_PARTITION_MB = 2_048


class Export:
    """Reads the six tables of an export and restores them as job inputs."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def users(self) -> DataFrame:
        return self._read("user_table", schemas.USER)

    def countries(self) -> DataFrame:
        return self._read("countries_table", schemas.COUNTRY)

    def events(self) -> DataFrame:
        return self._read("events_data", schemas.EVENT)

    def messages(self) -> DataFrame:
        return self._read("event_messages", schemas.MESSAGE)

    def user_lines(self) -> DataFrame:
        """Return all lines from the user drop folder, including those of non-input files."""
        return self._read("user_json_lines", schemas.DROPPED_LINE)

    def country_lines(self) -> DataFrame:
        """Return all lines from the countries drop folder, including those of non-input files."""
        return self._read("country_csv_lines", schemas.DROPPED_LINE)

    def user_records(self) -> DataFrame:
        """Return the valid records from the user input files."""
        return good_records(USER_FEED.records(self.user_lines())).select(
            *schemas.USER.names
        )

    def country_records(self) -> DataFrame:
        """Return the valid records from the country input files, with their ``drop_date``."""
        valid_df = good_records(COUNTRY_FEED.records(self.country_lines()))
        return valid_df.select("drop_date", *schemas.COUNTRY.names)

    def restore_warehouse(
        self, *table_names: str, events_by_date: bool = False
    ) -> Warehouse:
        """Create a warehouse with the named tables (default: all) initialized from the export.

        No data is copied unless ``events_by_date`` is set, which partitions the events by date.
        """
        warehouse = create_empty_warehouse(self.spark)
        for name in table_names or STORED_TABLES:
            warehouse.core[name].adopt(self.path(STORED_TABLES[name]))
        if events_by_date:
            warehouse.events.lay_out()
        return warehouse

    def restore_users(self) -> KeyedTable:
        """Create a user table initialized from the export, without copying data."""
        return self.restore_warehouse("user").users

    def restore_user_drops(self, folder: str | None = None) -> str:
        """Restore user files to a new folder, one subfolder per drop date; return its path."""
        folder = folder or new_scratch_path(self.spark, "user-drops")
        restore_files(self.user_lines(), folder)
        return folder

    def restore_country_drops(self, folder: str | None = None) -> str:
        """Restore country files to a new folder, one subfolder per drop date; return its path."""
        folder = folder or new_scratch_path(self.spark, "country-drops")
        restore_files(
            self.country_lines(), folder, header=",".join(schemas.COUNTRY.names)
        )
        return folder

    def message_stream(self, batches: int = 1) -> DataFrame:
        """Stream the messages in at least ``batches`` micro-batches, for order-independent jobs.

        The exported files are read in place, unless there are fewer files than ``batches``.
        """
        files_per_batch = len(self.messages().inputFiles()) // batches
        if not files_per_batch:
            return self.replay_topic(batches)
        # A glob pattern lets the path refer to either a single file or a folder.
        glob_pattern = self.path("{event_messages}")
        return stream_folder_messages(self.spark, glob_pattern, files_per_batch)

    def replay_topic(self, batches: int = REPLAY_BATCHES) -> DataFrame:
        """Stream the messages in arrival order, split into ``batches`` micro-batches."""
        folder = new_scratch_path(self.spark, "topic")
        files_per_batch = self._topic_parts(REPLAY_FILE_MB, share=1 / batches)
        write_replay_files(self.messages(), folder, batches * files_per_batch)
        return stream_folder_messages(self.spark, folder, files_per_batch)

    def replay_user_drops(self, batches: int = REPLAY_BATCHES) -> DataFrame:
        """Stream the parsed lines of the user input files in about ``batches`` micro-batches."""
        folder = self.restore_user_drops()
        files_per_batch = math.ceil(
            len(read_user_files(self.spark, folder).files) / batches
        )
        return stream_user_files(self.spark, folder, files_per_batch=files_per_batch)

    def state_partitions(self) -> int:
        """Return the number of state partitions to use when streaming the whole topic."""
        return self._topic_parts(STATE_PARTITION_MB)

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def _topic_parts(self, max_partition_mb: int, share: float = 1.0) -> int:
        """Return the partition count for the fraction ``share`` of the topic.

        Uses one per MB up to the default parallelism, or more to stay within ``max_partition_mb``.
        """
        size_mb = (
            share * FileSystemClient(self.spark).size(self.path("event_messages")) / 1e6
        )
        parallelism = min(
            math.ceil(size_mb), self.spark.sparkContext.defaultParallelism
        )
        return max(1, parallelism, math.ceil(size_mb / max_partition_mb))

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table_name))


def write_export(
    warehouse: Warehouse, input_folder: str, messages_df: DataFrame, folder: str
) -> Export:
    """Export a live warehouse, its ``user`` and ``countries`` drop folders and its topic."""
    spark = warehouse.spark
    export = Export(warehouse.spark, folder)
    tables = {
        **{
            export_name: warehouse.core[name].read()
            for name, export_name in STORED_TABLES.items()
        },
        "user_json_lines": read_lines(spark, f"{input_folder}/user"),
        "country_csv_lines": read_lines(spark, f"{input_folder}/countries"),
        "event_messages": messages_df,
    }
    for name, df in tables.items():
        df.write.parquet(export.path(name))
    return export


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in a new scratch folder."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def restore_files(
    lines_df: DataFrame,
    folder: str,
    header: str | None = None,
    lines_per_file: int | None = LINES_PER_FILE,
) -> None:
    """Write exported lines back as text files named ``<drop date>/<chunk>-<file name>``.

    If ``header`` is given, it replaces each file's first line and is repeated in every chunk.
    If ``lines_per_file`` is None, files are not split.
    """
    spark = lines_df.sparkSession
    chunk_index = (
        floor_div(F.col("line_no"), lines_per_file) if lines_per_file else F.lit(0)
    )
    chunk_name = F.concat_ws("-", chunk_index.cast("string"), F.url_encode("file_name"))
    chunks_df = lines_df.select(
        "drop_date", chunk_name.alias("file"), "line_no", "line"
    )
    if header is not None:
        header_df = (
            chunks_df.select("drop_date", "file")
            .distinct()
            .withColumn("line", F.lit(header))
        )
        body_df = chunks_df.filter(F.col("line_no") != 1)
        chunks_df = body_df.unionByName(header_df, allowMissingColumns=True)

    fs = CreatedPathTracker(spark)
    staging_path = fs.claim(new_scratch_path(spark, "lines"))
    (
        chunks_df.repartition("drop_date", "file")
        .sortWithinPartitions("drop_date", "file", "line_no")
        .drop("line_no")
        .write.partitionBy("drop_date", "file")
        .options(maxRecordsPerFile=0, compression="none")
        .text(staging_path)
    )
    part_paths = map(
        unquote, spark.read.text(staging_path, recursiveFileLookup=True).inputFiles()
    )
    fs.make_folder(folder)
    fs.move_all({path: f"{folder}/{_get_restored_name(path)}" for path in part_paths})
    fs.remove(staging_path)


def to_exported_name(restored_name: Column) -> Column:
    """Convert a restored file name back to its name in the export.

    The name is decoded twice because Spark escaped it again as a partition folder name.
    """
    encoded_name = F.url_decode(F.regexp_replace(restored_name, r"\+", "%2B"))
    return F.url_decode(F.regexp_replace(encoded_name, r"^\d+-", ""))


def _get_restored_name(part_path: str) -> str:
    """Build the restored file's relative path from a part file's partition values."""
    *_, date_partition, file_partition, _ = part_path.split("/")
    return f"{date_partition.removeprefix('drop_date=')}/{file_partition.removeprefix('file=')}"
