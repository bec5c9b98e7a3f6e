"""Streaming consumers of the events topic that can run on a live warehouse, and their sinks."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from millrace import schemas
from millrace.streaming import (
    clocks,
    days,
    dimensions,
    ingest,
    journeys,
    monitors,
    windows,
)
from millrace.streaming.runtime import StreamRun
from millrace.warehouse import Warehouse


@dataclass(frozen=True)
class Consumer:
    """A streaming job called as ``job(messages, *targets, run)``, with a factory for its targets.

    ``is_paced`` marks jobs that close windows and therefore need the topic's partition list.
    """

    purpose: str
    job: Callable[..., StreamingQuery]
    targets: Callable[[Warehouse], list[Any]]
    is_paced: bool = False

    def start(
        self, messages: DataFrame, warehouse: Warehouse, run: StreamRun
    ) -> StreamingQuery:
        return self.job(messages, *self.targets(warehouse), run)


CONSUMERS = {
    "events": Consumer(
        "Append every message's event to the event store.",
        ingest.ingest_events,
        lambda warehouse: [warehouse.events],
    ),
    "closed_days": Consumer(
        "Store every event, and close each day once all partitions have passed it.",
        days.close_days,
        lambda warehouse: [
            warehouse.append_table("daily_events", schemas.EVENT, "date")
        ],
        is_paced=True,
    ),
    "unique_events": Consumer(
        "Store the first arrival of each event id.",
        ingest.ingest_each_id_once,
        lambda warehouse: [
            warehouse.append_table("unique_events", schemas.EVENT, "date")
        ],
    ),
    "fresh_events": Consumer(
        "Store the events whose id was not seen in the last ten minutes.",
        ingest.ingest_without_recent_repeats,
        lambda warehouse: [
            warehouse.append_table("fresh_events", schemas.EVENT, "date")
        ],
        is_paced=True,
    ),
    "valid_events": Consumer(
        "Store the valid events, and the other messages as dead letters.",
        ingest.ingest_validated,
        lambda warehouse: [
            warehouse.append_table("valid_events", schemas.EVENT, "date"),
            warehouse.append_table("dead_letters", ingest.DEAD_LETTER_SCHEMA),
        ],
    ),
    "late_events": Consumer(
        "Store the events that lag over ten minutes behind their topic partition.",
        clocks.capture_late_events,
        lambda warehouse: [
            warehouse.append_table("late_events", clocks.LATE_EVENT_SCHEMA)
        ],
    ),
    "enriched_events": Consumer(
        "Store every event with its user's country.",
        dimensions.enrich_events,
        lambda warehouse: [
            warehouse,
            warehouse.append_table(
                "enriched_events", dimensions.ENRICHED_EVENT_SCHEMA, "date"
            ),
        ],
    ),
    "activity": Consumer(
        "Keep a live activity report, beside the one that the batch jobs write.",
        dimensions.maintain_report,
        lambda warehouse: [
            warehouse,
            warehouse.append_table(
                "live_activity", dimensions.LIVE_ACTIVITY_SCHEMA, "date"
            ),
        ],
    ),
    "sessions": Consumer(
        "Store each session once thirty minutes of silence have closed it.",
        journeys.build_sessions,
        lambda warehouse: [warehouse.append_table("sessions", journeys.SESSION_SCHEMA)],
        is_paced=True,
    ),
    "attributions": Consumer(
        "Store each purchase with the click that led to it.",
        journeys.attribute_purchases,
        lambda warehouse: [
            warehouse.append_table("attributions", journeys.ATTRIBUTION_SCHEMA)
        ],
        is_paced=True,
    ),
    "window_counts": Consumer(
        "Count events by type in ten-minute windows.",
        windows.count_windows,
        lambda warehouse: [
            warehouse.append_table("window_counts", windows.WINDOW_COUNT_SCHEMA, "date")
        ],
    ),
    "bursts": Consumer(
        "Flag the users who send bursts of events.",
        windows.flag_bursts,
        lambda warehouse: [
            warehouse.append_table("bursts", windows.BURST_SCHEMA, "date")
        ],
        is_paced=True,
    ),
    "last_seen": Consumer(
        "Keep each user's latest event and totals.",
        monitors.LAST_SEEN.start,
        lambda warehouse: [warehouse.path("last_seen")],
    ),
    "daily_actives": Consumer(
        "Estimate each day's active users.",
        monitors.DAILY_ACTIVES.start,
        lambda warehouse: [warehouse.path("daily_actives")],
    ),
}
