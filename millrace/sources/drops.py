"""Readers for the drop folders where producers deliver user JSON Lines and country CSV files."""

import logging
import re
from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace import schemas
from millrace.functions.records import parse_country_lines, parse_user_lines
from millrace.functions.times import utc_date
from millrace.operators.sizes import single_partition_if_small
from millrace.sources.files import FileSystemClient

log = logging.getLogger(__name__)

_FILE_SPLIT_COLUMNS = ["file_path", "file_block_start"]


@dataclass(frozen=True)
class Feed:
    """An input feed: its source name in audits, file suffix and parser."""

    source: str
    suffix: str
    parse: Callable[[DataFrame], DataFrame]

    def is_input(self) -> Column:
        return F.col("file_name").endswith(self.suffix)

    def records(self, lines: DataFrame) -> DataFrame:
        """Parse the ``lines`` from this feed's input files, keeping valid and corrupt records."""
        return self.parse(lines.filter(self.is_input()))


# Only files with these suffixes are input; the folders also hold in-progress uploads and notes.
USER_FEED = Feed("user", ".json", parse_user_lines)
COUNTRY_FEED = Feed("countries", ".csv", parse_country_lines)


@dataclass(frozen=True)
class FileBatch:
    """A snapshot of a folder's input files and their parsed records.

    Files that arrive later are excluded, so they are never archived unread. The same applies to
    ``hidden`` files, which match the suffix but have names that Spark skips.
    """

    folder: str
    files: list[str]
    records: DataFrame
    hidden: list[str]

    def archive(self, destination: str) -> None:
        """Move the files to ``destination``, preserving their paths relative to the drop folder."""
        fs = FileSystemClient(self.records.sparkSession)
        root = fs.absolute(self.folder)
        source_paths = map(fs.absolute, self.files)
        fs.move_all(
            {file: destination + file.removeprefix(root) for file in source_paths}
        )


def read_user_files(spark: SparkSession, folder: str) -> FileBatch:
    """Recursively parse a folder's ``.json`` files, treating a missing folder as empty."""
    files, lines = _scan(spark, folder, USER_FEED.suffix)
    hidden_files = _report_hidden_files(spark, folder, USER_FEED)
    return FileBatch(folder, files, parse_user_lines(lines), hidden_files)


def read_country_files(spark: SparkSession, folder: str) -> FileBatch:
    """Recursively parse a folder's ``.csv`` files, each with a header and CRLF or LF line endings.

    Spark's CSV reader also treats a lone carriage return as a line ending and has its own quoting
    rules. The files are read as text instead, so loads and audits split fields consistently.
    """
    files, lines = _scan(spark, folder, COUNTRY_FEED.suffix)
    # Header detection needs only the split offset and rank, not an exact line number.
    numbered_lines = _rank_lines_in_split(lines).withColumn(
        "line_no", F.col("file_block_start") + F.col("rank")
    )
    records = parse_country_lines(numbered_lines).select(
        "drop_date", *schemas.COUNTRY.names, "defect"
    )
    return FileBatch(
        folder, files, records, _report_hidden_files(spark, folder, COUNTRY_FEED)
    )


def stream_user_files(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream parsed records from a folder's ``.json`` files, picking up new files on arrival."""
    _report_hidden_files(spark, folder, USER_FEED)
    # By default, Spark skips new files last modified more than a week before the newest file.
    reader = spark.readStream.options(
        lineSep="\n", maxFileAge="36500d", **_file_filter_options(USER_FEED.suffix)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return parse_user_lines(reader.text(folder).toDF("line"))


def read_lines(spark: SparkSession, folder: str, suffix: str = "") -> DataFrame:
    """Recursively read all lines of files ending in ``suffix`` as ``schemas.DROPPED_LINE`` rows.

    Lines are numbered within each file split, then offset by the line count of preceding splits.
    """
    lines = _rank_lines_in_split(_scan(spark, folder, suffix)[1])
    cumulative_count = F.sum("count").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    split_offsets = (
        lines.groupBy(*_FILE_SPLIT_COLUMNS)
        .count()
        .withColumn("start", cumulative_count - F.col("count"))
    )
    numbered_lines = lines.join(split_offsets, _FILE_SPLIT_COLUMNS).withColumn(
        "line_no", F.col("start") + F.col("rank")
    )
    return numbered_lines.select(*schemas.DROPPED_LINE.names)


def _scan(spark: SparkSession, folder: str, suffix: str) -> tuple[list[str], DataFrame]:
    reader = spark.read.schema("line string").options(
        lineSep="\n", **_file_filter_options(suffix)
    )
    lines = reader.format("text").load(
        [folder] if FileSystemClient(spark).exists(folder) else []
    )
    files = sorted(
        unquote(file) for file in lines.inputFiles() if file.endswith(suffix)
    )
    return files, lines.withColumn("drop_date", _drop_date())


def _rank_lines_in_split(lines: DataFrame) -> DataFrame:
    """Add each line's ``file_name``, file split and 1-based ``rank`` within that split."""
    lines_with_metadata = lines.select(
        "*",
        *(f"_metadata.{name}" for name in _FILE_SPLIT_COLUMNS),
        F.url_decode(F.regexp_replace("_metadata.file_name", r"\+", "%2B")).alias(
            "file_name"
        ),
        F.monotonically_increasing_id().alias("read_order"),
    )
    split_window = Window.partitionBy(*_FILE_SPLIT_COLUMNS).orderBy("read_order")
    return single_partition_if_small(lines_with_metadata).withColumn(
        "rank", F.row_number().over(split_window)
    )


def _report_hidden_files(spark: SparkSession, folder: str, feed: Feed) -> list[str]:
    input_files = (
        file
        for file in FileSystemClient(spark).walk(folder)
        if file.endswith(feed.suffix)
    )
    hidden_files = [
        file for file in input_files if re.search("/[_.]", file.removeprefix(folder))
    ]
    for file in hidden_files:
        log.warning(
            "%s is not read, as Spark skips names that begin with _ or a dot", file
        )
    return hidden_files


def _file_filter_options(suffix: str) -> dict[str, str]:
    return {"pathGlobFilter": f"*{suffix}", "recursiveFileLookup": "true"}


def _drop_date() -> Column:
    """Parse the date from the parent folder name, falling back to the file's modification date."""
    folder_date = F.regexp_extract(
        "_metadata.file_path", r"/(\d{4}-\d{2}-\d{2})/[^/]*$", 1
    )
    return F.coalesce(
        folder_date.try_cast("date"), utc_date("_metadata.file_modification_time")
    )
