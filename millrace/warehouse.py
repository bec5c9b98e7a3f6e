"""Warehouse layout: tables and streaming checkpoints under a single root path."""

import re
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from millrace import schemas
from millrace.operators.users import one_row_per_user
from millrace.sources.files import FileSystemClient
from millrace.sources.growing import AppendTable, KeyedTable
from millrace.sources.tables import Table

# Names used to select which core tables a job operates on.
CORE_TABLES = ("user", "countries", "events", "activity")

_RESERVED_COLUMNS = {*schemas.EVENT.names, *schemas.MESSAGE.names, "is_object", "load"}


class Warehouse:
    """The tables stored under ``root``. Each is created by the first job that writes to it.

    ``added_fields`` extends the event schema with string fields that producers have started sending.
    The event stream stores them from then on, and they read as null in older files.
    """

    def __init__(
        self, spark: SparkSession, root: str, added_fields: Sequence[str] = ()
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.users = KeyedTable(
            spark, self.path("user_table"), schemas.USER, one_row_per_user
        )
        self.countries = self.table("countries_table", schemas.COUNTRY)
        self.events = self.append_table(
            "events_data", self._event_schema(added_fields), "date"
        )
        self.activity = self.table("user_activity", schemas.ACTIVITY, "date")
        self.core = dict(
            zip(CORE_TABLES, (self.users, self.countries, self.events, self.activity))
        )

    def table(self, name: str, schema: StructType, *partition_by: str) -> Table:
        return Table(self.spark, self.path(name), schema, partition_by)

    def append_table(
        self, name: str, schema: StructType, *partition_by: str
    ) -> AppendTable:
        return AppendTable(self.spark, self.path(name), schema, partition_by)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for the named stream."""
        return self.path(f"checkpoints/{stream_name}")

    def _event_schema(self, added_fields: Sequence[str]) -> StructType:
        """Build the event schema, persisting added fields in the store so later rewrites keep them."""
        fs = FileSystemClient(self.spark)
        fields_path = self.path("events_data/added_fields")
        for name in added_fields:
            if (
                not re.fullmatch(r"[A-Za-z]\w*", name)
                or name.lower() in _RESERVED_COLUMNS
            ):
                raise ValueError(f"'{name}' cannot be added to the events")
            fs.make_folder(f"{fields_path}/{name}")
        extra_fields = (
            StructField(name, StringType()) for name in fs.names(fields_path)
        )
        return StructType([*schemas.EVENT, *extra_fields])
