"""Audits of the drop folders: per-file record counts, corrupt lines and file previews.

These functions take one row per file line, with the columns of ``schemas.DROPPED_LINE``.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructType

from millrace.functions.text import (
    csv_fields,
    is_blank,
    json_kind,
    strip_carriage_return,
)
from millrace.sources.drops import Feed

QUARANTINE_SCHEMA = (
    StructType()
    .add("source", StringType())
    .add("drop_date", DateType())
    .add("file_name", StringType())
    .add("raw_line", StringType())
    .add("reason", StringType())
)

_FILE_KEY_COLUMNS = ("drop_date", "file_name")

# Preview column for lines that are not valid JSON objects.
CORRUPT_COLUMN = "_corrupt_record"


def count_records_by_file(feed: Feed, lines: DataFrame) -> DataFrame:
    """Report whether each file is a feed input and, if so, its raw, good and corrupt record counts."""
    count_aggs = {
        "raw_count": F.count("*"),
        "good_count": F.count_if(F.isnull("defect")),
        "corrupt_count": F.count("defect"),
    }
    record_counts = (
        feed.records(lines)
        .groupBy(*_FILE_KEY_COLUMNS)
        .agg(*(c.alias(n) for n, c in count_aggs.items()))
    )
    files = lines.select(*_FILE_KEY_COLUMNS).distinct()
    return files.join(record_counts, list(_FILE_KEY_COLUMNS), "left").select(
        F.lit(feed.source).alias("source"),
        *_FILE_KEY_COLUMNS,
        feed.is_input().alias("is_input"),
        *(
            F.when(feed.is_input(), F.zeroifnull(name)).alias(name)
            for name in count_aggs
        ),
    )


def find_corrupt_lines(feed: Feed, lines: DataFrame) -> DataFrame:
    """Return the lines that a load rejects, with their source file and rejection reason."""
    return (
        feed.records(lines)
        .dropna(subset="defect")
        .select(
            F.lit(feed.source).alias("source"),
            *_FILE_KEY_COLUMNS,
            strip_carriage_return(F.col("line")).alias("raw_line"),
            F.col("defect").alias("reason"),
        )
    )


def preview_csv(lines: DataFrame, rows: int = 5) -> DataFrame:
    """Return the cells of each file's first ``rows`` non-blank lines, parsed without header or schema.

    The number of fields in a file's first line determines its column count.
    """
    head = (
        _take_first_lines(lines, rows)
        .withColumn("fields", csv_fields(strip_carriage_return(F.col("line"))))
        .withColumn("width", F.first(F.size("fields")).over(_file_window()))
    )
    return head.withColumn(
        "index", F.explode(F.sequence(F.lit(0), F.col("width") - 1))
    ).select(
        *_FILE_KEY_COLUMNS,
        "row_no",
        F.concat(F.lit("_c"), F.col("index").cast("string")).alias("column_name"),
        F.get("fields", "index").alias("cell"),
    )


def preview_json(lines: DataFrame, rows: int = 5) -> DataFrame:
    """Preview each file's first ``rows`` non-blank lines, using the union of fields across all input.

    String values go in ``cell`` and other values in ``cell_json``. A line that is not a JSON
    object is returned in full under ``CORRUPT_COLUMN``.
    """
    line = F.col("line")
    column_name = F.col("column_name")
    parsed = F.try_variant_get(F.try_parse_json(line), "$", "map<string, variant>")
    corrupt_record = F.create_map(
        F.lit(CORRUPT_COLUMN), strip_carriage_return(line).cast("variant")
    )
    fields = F.coalesce(parsed, corrupt_record)
    columns = lines.select(F.explode(F.map_keys(fields)).alias("name")).agg(
        F.collect_set("name")
    )
    head = _take_first_lines(lines, rows).withColumns(
        {"fields": fields, "columns": columns.scalar()}
    )
    value = F.col("fields")[column_name]
    return head.withColumn("column_name", F.explode("columns")).select(
        *_FILE_KEY_COLUMNS,
        "row_no",
        column_name,
        F.when(json_kind(value) == "string", value.cast("string")).alias("cell"),
        F.when(~json_kind(value).isin("string", "null"), F.to_json(value)).alias(
            "cell_json"
        ),
    )


def _take_first_lines(lines: DataFrame, rows: int) -> DataFrame:
    non_blank = lines.filter(~is_blank(F.col("line")))
    numbered = non_blank.withColumn("row_no", F.row_number().over(_file_window()))
    return numbered.filter(F.col("row_no") <= rows)


def _file_window() -> WindowSpec:
    return Window.partitionBy(*_FILE_KEY_COLUMNS).orderBy("line_no")
