"""Column expressions for raw JSON and CSV lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a comma and the next field: quoted segments (the last may be unclosed) and unquoted text.
_CSV_FIELD_PATTERN = r',((?:"[^"]*+"?+|[^,"]++)*+)'

# Variant types of JSON integers; values that overflow 64 bits become high-precision decimals.
_INTEGER_TYPE_PATTERN = r"^(BIGINT|DECIMAL\((19|[23]\d),0\))$"


def is_blank(line: Column) -> Column:
    """Return whether a line contains only spaces, tabs and carriage returns."""
    return F.btrim(line, F.lit(" \t\r")) == ""


def strip_carriage_return(line: Column) -> Column:
    """Remove the trailing carriage return left by a CRLF line ending."""
    return F.regexp_replace(line, r"\r\z", "")


def csv_fields(line: Column) -> Column:
    """Split a CSV line into all its fields: unquoted, untrimmed and null where empty."""
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_CSV_FIELD_PATTERN), 1
    )
    return F.transform(
        fields, lambda field: _null_if_empty(F.translate(field, '"', ""))
    )


def json_kind(variant: Column) -> Column:
    """Return a variant's JSON type: object, array, string, boolean, null, integer or fraction."""
    variant_type = F.schema_of_variant(variant)
    return (
        F.when(variant_type == "STRING", "string")
        .when(variant_type.startswith("OBJECT"), "object")
        .when(variant_type.startswith("ARRAY"), "array")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type == "VOID", "null")
        .when(variant_type.rlike(_INTEGER_TYPE_PATTERN), "integer")
        .when(variant_type.isNotNull(), "fraction")
    )


def _null_if_empty(text: Column) -> Column:
    return F.when(text != "", text)
