"""Live metrics: streaming aggregations whose results are upserted into a table.

They run in update mode and accept arbitrarily late events. Each task does a partial aggregation
first, so a hot user or date does not overload a state partition.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace import schemas
from millrace.analytics.estimates import build_user_sketch
from millrace.functions.events import event_rows, timestamp_if_type
from millrace.functions.records import parse_messages
from millrace.operators.frames import create_empty_df
from millrace.operators.latest import greatest_per_key
from millrace.sources.growing import KeyedTable
from millrace.streaming.runtime import StreamRun


@dataclass(frozen=True)
class Monitor:
    """A streaming aggregation over messages, and the key columns of its result.

    Every result must include ``event_rows``, which increases with each update and so acts as the
    row version for a key.
    """

    aggregate: Callable[[DataFrame], DataFrame]
    keys: tuple[str, ...]

    def start(self, messages: DataFrame, path: str, run: StreamRun) -> StreamingQuery:
        """Start a query that upserts the aggregated messages into the table at ``path``."""
        table = self._table(messages.sparkSession, path)
        updates = self.aggregate(messages)
        return run.for_each_batch(
            updates, lambda batch: table.revise(batch.rows), mode="update"
        )

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Return the metrics as of the last committed batch."""
        return self._table(spark, path).read()

    def _table(self, spark: SparkSession, path: str) -> KeyedTable:
        schema = self.aggregate(create_empty_df(spark, schemas.MESSAGE)).schema
        return KeyedTable(spark, path, schema, self._latest)

    def _latest(self, df: DataFrame) -> DataFrame:
        return greatest_per_key(df, self.keys, ["event_rows"])


def last_seen(messages: DataFrame) -> DataFrame:
    """Return each user's latest event, latest login and event count, including late events."""
    latest_event = F.max(F.struct("event_timestamp", "event_type"))
    return (
        parse_messages(messages)
        .dropna(subset=["user_id", "event_timestamp"])
        .groupBy("user_id")
        .agg(
            latest_event["event_timestamp"].alias("last_seen"),
            latest_event["event_type"].alias("last_event_type"),
            F.max(timestamp_if_type("login")).alias("last_login"),
            event_rows(),
        )
    )


def daily_actives(messages: DataFrame) -> DataFrame:
    """Count daily events and estimate active users. The state is one small HLL sketch per date."""
    return (
        parse_messages(messages)
        .dropna(subset=["user_id", "date"])
        .groupBy("date")
        .agg(
            event_rows(),
            F.hll_sketch_estimate(build_user_sketch()).alias("active_users"),
        )
    )


LAST_SEEN = Monitor(last_seen, ("user_id",))
DAILY_ACTIVES = Monitor(daily_actives, ("date",))
