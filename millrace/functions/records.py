"""Parse raw user lines, country lines and topic messages into typed records.

Parsing never fails a job. A line that does not match its schema gets a ``defect`` with the reason.
Validation covers the whole line, regardless of which columns are selected downstream.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from millrace import schemas
from millrace.functions.text import csv_fields, is_blank, strip_carriage_return
from millrace.functions.times import readable_time, utc_date

_UNPARSED_COLUMN = "_unparsed_text"
_PARSED_TIME_COLUMN = "_parsed_time"
_FIELDS_COLUMN = "_fields"

# Passing options also stops Catalyst from pruning the parsed schema to the selected fields,
# which would hide a defect in any other field.
PERMISSIVE = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _UNPARSED_COLUMN}


def parse_user_lines(lines: DataFrame) -> DataFrame:
    """Add the user fields and ``defect`` ('syntax', 'type' or null) to each non-blank ``line``."""
    line = F.col("line")
    parsed = _with_struct_fields(
        lines.filter(~is_blank(line)), _from_json(line, schemas.USER)
    )
    corrupt = F.isnotnull(_UNPARSED_COLUMN)
    invalid_time = F.isnotnull("created_at") & F.isnull(_PARSED_TIME_COLUMN)
    defect = F.when(corrupt & ~_is_json_object(line), "syntax").when(
        corrupt | invalid_time, "type"
    )
    return (
        _with_parsed_time(parsed, F.col("created_at"))
        .withColumns({"created_at": F.col(_PARSED_TIME_COLUMN), "defect": defect})
        .drop(_UNPARSED_COLUMN, _PARSED_TIME_COLUMN)
    )


def parse_country_lines(lines: DataFrame) -> DataFrame:
    """Add the country fields and ``defect`` to each non-blank ``line`` after ``line_no`` 1.

    The defect is 'field_count' or null.
    """
    line = F.col("line")
    fields = F.col(_FIELDS_COLUMN)
    names = schemas.COUNTRY.names
    body = lines.filter((F.col("line_no") != 1) & ~is_blank(line))
    parsed = _with_struct_fields(
        body, F.struct(csv_fields(strip_carriage_return(line)).alias(_FIELDS_COLUMN))
    )
    columns = {name: F.get(fields, index) for index, name in enumerate(names)}
    defect = F.when(F.size(fields) != len(names), "field_count")
    return parsed.withColumns({**columns, "defect": defect}).drop(_FIELDS_COLUMN)


def good_records(parsed: DataFrame) -> DataFrame:
    """Return the parsed records that have no defect."""
    return parsed.filter(F.col("defect").isNull()).drop("defect")


def parse_messages(
    messages: DataFrame, schema: StructType = schemas.EVENT_PAYLOAD
) -> DataFrame:
    """Parse each message value, adding the event fields, ``date`` and an ``is_object`` flag.

    No rows are dropped: a value that is not a JSON object yields null event fields, and an
    unparseable timestamp nulls only ``event_timestamp`` and ``date``.
    """
    text = F.col("value").cast("string")
    parsed = _with_struct_fields(messages, _from_json(text, schema))
    matches_schema = F.isnull(_UNPARSED_COLUMN)
    fields = {name: F.when(matches_schema, F.col(name)) for name in schema.names}
    derived = {
        "event_timestamp": F.col(_PARSED_TIME_COLUMN),
        "date": utc_date(_PARSED_TIME_COLUMN),
        "is_object": matches_schema & text.contains("{").eqNullSafe(True),
    }
    with_timestamp = _with_parsed_time(parsed, fields["event_timestamp"])
    return with_timestamp.withColumns(fields | derived).drop(
        _UNPARSED_COLUMN, _PARSED_TIME_COLUMN
    )


def coalesce_unknown(country: Column | str) -> Column:
    """Replace a null country code or name with UNKNOWN, leaving empty strings unchanged."""
    return F.coalesce(country, F.lit(schemas.UNKNOWN))


def fill_null_country(users: DataFrame) -> DataFrame:
    """Fill null ``country_code`` values with UNKNOWN."""
    return users.withColumn("country_code", coalesce_unknown("country_code"))


def flatten_device(users: DataFrame) -> DataFrame:
    """Flatten the nested device struct into ``device_os`` and ``device_version``."""
    return users.select(
        "user_id",
        "created_at",
        "country_code",
        F.col("device.os").alias("device_os"),
        F.col("device.version").alias("device_version"),
    )


def _build_parse_schema(schema: StructType) -> StructType:
    """Return ``schema`` with timestamp fields as strings, plus a corrupt record column."""
    fields = [
        (
            StructField(field.name, StringType())
            if field.dataType == TimestampType()
            else field
        )
        for field in schema
    ]
    return StructType(fields).add(_UNPARSED_COLUMN, StringType())


def _from_json(text: Column, schema: StructType) -> Column:
    return F.from_json(text, _build_parse_schema(schema), PERMISSIVE)


def _is_json_object(text: Column) -> Column:
    return _from_json(text, StructType())[_UNPARSED_COLUMN].isNull()


def _with_parsed_time(df: DataFrame, text: Column) -> DataFrame:
    return _with_struct_fields(
        df, F.struct(readable_time(text).alias(_PARSED_TIME_COLUMN))
    )


def _with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns, evaluating the struct once per row.

    Predicate pushdown would inline a plain projection into every filter, parsing each line
    several times. Filters on a generator's output are not pushed down.
    """
    return df.select("*", F.inline(F.array(struct_col)))
