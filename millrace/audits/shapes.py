"""The fields and types that producers really send, set against the declared schemas."""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace import schemas
from millrace.functions.text import json_kind
from millrace.functions.times import utc_day
from millrace.operators.frames import observed
from millrace.sources.scratch import materialize

# The type of a field whose non-null values are of exactly these kinds; any other mix is text.
_TYPE_OF_KINDS = {
    "integer": "bigint",
    "fraction": "double",
    "fraction,integer": "double",
    "boolean": "boolean",
    "object": "struct",
    "array": "array",
}


def infer_fields(lines: DataFrame, declared: StructType) -> DataFrame:
    """Every field of the JSON objects in ``line``, at any depth, with its type and value count.

    Works down one level of nesting at a time, entering only fields that hold nothing but objects.
    """
    values = lines.select(
        F.lit(None).cast("string").alias("field_path"),
        F.try_parse_json("line").alias("content"),
        F.lit(1).alias("copies"),
    )
    levels = []
    while values is not None:
        fields, measured = observed(
            _fields_by_shape(values), {"nested": F.count_if(_is("object"))}
        )
        fields = materialize(fields, "fields")
        levels.append(fields)
        structs = _typed(fields).filter(F.col("inferred_type") == "struct")
        values = (
            fields.join(structs, "field_path", "left_semi")
            if measured()["nested"]
            else None
        )
    is_declared = F.col("field_path").isin(list(_paths(declared)))
    return _typed(reduce(DataFrame.unionByName, levels)).withColumn(
        "is_declared", is_declared
    )


def schema_drift(messages: DataFrame) -> DataFrame:
    """Per arrival date, how many messages hold each top-level field with each JSON type."""
    values = messages.select(
        utc_day("broker_time").alias("arrival_date"),
        F.try_parse_json(F.try_validate_utf8(F.col("value").cast("string"))).alias(
            "content"
        ),
        F.lit(1).alias("copies"),
    )
    json_type = F.when(_is("integer", "fraction"), "number").otherwise(F.col("kind"))
    return (
        _members(_one_per_shape(values, "arrival_date"))
        .groupBy(
            "arrival_date",
            F.col("key").alias("field_name"),
            json_type.alias("json_type"),
        )
        .agg(F.sum("copies").alias("message_count"))
        .withColumn(
            "is_declared", F.col("field_name").isin(schemas.EVENT_PAYLOAD.names)
        )
    )


def _one_per_shape(values: DataFrame, group: str) -> DataFrame:
    """One specimen of each shape of object per group, with the number of ``copies`` it stands for.

    Objects of one shape have the same fields with the same types, and there are few shapes, so
    only the specimens have to be shuffled and taken apart.
    """
    return (
        values.groupBy(group, F.schema_of_variant("content").alias("shape"))
        .agg(F.first("content").alias("content"), F.sum("copies").alias("copies"))
        .filter(json_kind(F.col("content")) == "object")
    )


def _members(objects: DataFrame) -> DataFrame:
    """One row per field of each ``content``, with its ``key``, ``value`` and ``kind``."""
    members = objects.sparkSession.tvf.variant_explode(F.col("content").outer())
    return objects.lateralJoin(members).withColumn("kind", json_kind(F.col("value")))


def _fields_by_shape(values: DataFrame) -> DataFrame:
    return _members(_one_per_shape(values, "field_path")).select(
        F.concat_ws(".", "field_path", "key").alias("field_path"),
        "kind",
        F.when(_is("object"), F.col("value")).alias("content"),
        "copies",
    )


def _typed(fields: DataFrame) -> DataFrame:
    has_value = ~_is("null")
    kinds = F.array_join(
        F.sort_array(F.collect_set(F.when(has_value, F.col("kind")))), ","
    )
    types = F.map_from_arrays(
        F.lit(list(_TYPE_OF_KINDS)), F.lit(list(_TYPE_OF_KINDS.values()))
    )
    return fields.groupBy("field_path").agg(
        F.coalesce(F.try_element_at(types, kinds), F.lit("string")).alias(
            "inferred_type"
        ),
        F.sum(F.when(has_value, F.col("copies")).otherwise(0)).alias("value_count"),
    )


def _is(*kinds: str) -> Column:
    return F.col("kind").isin(*kinds)


def _paths(schema: StructType, prefix: str = "") -> Iterator[str]:
    for field in schema:
        yield prefix + field.name
        if isinstance(field.dataType, StructType):
            yield from _paths(field.dataType, f"{prefix}{field.name}.")
