"""Tests that streaming results are consistent across batch sizes, restarts and replays."""

import os
import time
from collections import defaultdict
from dataclasses import replace
from datetime import timedelta
from itertools import pairwise
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from millrace import schemas
from millrace.functions.records import flatten_device
from millrace.jobs.upkeep import compact, merge_partial_counts
from millrace.plans import streams, streams_sql
from millrace.session import session_settings
from millrace.sources.drops import stream_user_files
from millrace.sources.export import Export
from millrace.sources.topic import (
    write_replay_files,
    stream_folder_messages,
    kafka_messages,
    retained_messages,
)
from millrace.streaming import (
    clocks,
    days,
    dimensions,
    ingest,
    journeys,
    monitors,
    windows,
)
from millrace.streaming.consumers import CONSUMERS
from millrace.streaming.pacing import get_rejected_events_table
from millrace.streaming.runtime import STATE_SETTINGS, StreamRun, await_all
from millrace.warehouse import Warehouse
from tests.support import (
    to_arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    at,
    list_data_files,
    write_input_file,
    event,
    create_df,
    payload,
    collect_rows,
    query_rows,
)


class FakeTopic:
    """A file-backed topic that tests populate one micro-batch at a time."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.folder = str(folder)
        self.sent = 0

    def send(self, *events: tuple) -> None:
        """Publish (id, user, type, minutes after noon) events, using event time as arrival time."""
        messages = []
        for *fields, minutes in events:
            messages.append((0, self.sent, at(minutes), payload(*fields, at(minutes))))
            self.sent += 1
        self.deliver(messages)

    def deliver(self, messages: list[tuple], batches: int = 1) -> None:
        write_replay_files(
            create_df(self.spark, messages, schemas.MESSAGE), self.folder, batches
        )

    def stream(self):
        return stream_folder_messages(self.spark, self.folder, files_per_batch=1)


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def topic(spark, tmp_path) -> FakeTopic:
    return FakeTopic(spark, tmp_path / "topic")


@pytest.fixture
def run(tmp_path) -> StreamRun:
    return StreamRun(str(tmp_path / "checkpoint"))


def delete_last_commit(run: StreamRun) -> None:
    """Delete the latest checkpoint commit to simulate a crash between write and commit."""
    last_commit = max(
        Path(run.checkpoint, "commits").glob("[0-9]*"), key=lambda file: int(file.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def get_consumer_output(name, warehouse):
    return CONSUMERS[name].targets(warehouse)[-1]


def make_table_reader(name, schema, *partition_by):
    return lambda warehouse, _: warehouse.append_table(
        name, schema, *partition_by
    ).read()


def make_monitor_reader(name, monitor):
    return lambda warehouse, _: monitor.read(warehouse.spark, warehouse.path(name))


def dead_letters(warehouse, _):
    dead_letters_df = warehouse.append_table(
        "dead_letters", ingest.DEAD_LETTER_SCHEMA
    ).read()
    return dead_letters_df.select(
        *schemas.POSITION, "reason", F.length("value").alias("value_bytes")
    )


def live_activity(warehouse, _):
    return dimensions.read_live_report(get_consumer_output("activity", warehouse))


def sessions(warehouse, run):
    return journeys.read_sessions(get_consumer_output("sessions", warehouse), run)


def window_counts(warehouse, _):
    return windows.read_window_counts(
        get_consumer_output("window_counts", warehouse)
    ).drop("date")


def bursts(warehouse, run):
    return windows.read_bursts(get_consumer_output("bursts", warehouse), run).drop(
        "date"
    )


def attributions(warehouse, run):
    attribution_table = warehouse.append_table(
        "attributions", journeys.ATTRIBUTION_SCHEMA
    )
    return journeys.read_attributions(attribution_table, run)


# Maps each consumer with an exact expected result to (output reader, reference SQL).
RESULTS = {
    "events": (
        make_table_reader("events_data", schemas.EVENT, "date"),
        streams_sql.EVENTS_STREAM_INGEST,
    ),
    "unique_events": (
        make_table_reader("unique_events", schemas.EVENT, "date"),
        streams_sql.EVENTS_STREAM_EXACT_DEDUP,
    ),
    "valid_events": (dead_letters, streams_sql.STREAM_DEAD_LETTERS),
    "late_events": (
        make_table_reader("late_events", clocks.LATE_EVENT_SCHEMA),
        streams_sql.STREAM_LATE_EVENTS,
    ),
    "enriched_events": (
        make_table_reader("enriched_events", dimensions.ENRICHED_EVENT_SCHEMA, "date"),
        streams_sql.STREAM_ENRICHED_EVENTS,
    ),
    "activity": (live_activity, streams_sql.STREAM_ACTIVITY_REPORT),
    "sessions": (sessions, streams_sql.STREAM_USER_SESSIONS),
    "attributions": (attributions, streams_sql.STREAM_PURCHASE_ATTRIBUTION),
    "window_counts": (window_counts, streams_sql.STREAM_WINDOW_COUNTS),
    "bursts": (bursts, streams_sql.STREAM_BURST_ALERTS),
    "last_seen": (
        make_monitor_reader("last_seen", monitors.LAST_SEEN),
        streams_sql.STREAM_USER_LAST_SEEN,
    ),
}


@pytest.mark.parametrize("name", RESULTS)
def test_consumer_recovers_from_crash_between_write_and_commit(
    spark, awkward_export, warehouse, topic, run, name
):
    export = Export(spark, awkward_export)
    warehouse.users.adopt(export.path("user_table"))
    warehouse.countries.adopt(export.path("countries_table"))
    messages = collect_rows(export.messages().orderBy(*schemas.ARRIVAL_ORDER))

    topic.deliver(messages[:400], batches=2)
    await_all(CONSUMERS[name].start(topic.stream(), warehouse, run))
    delete_last_commit(run)
    topic.deliver(messages[400:], batches=2)
    await_all(
        CONSUMERS[name].start(topic.stream(), Warehouse(spark, warehouse.root), run)
    )

    read_output, reference_sql = RESULTS[name]
    assert_matches_sql(read_output(warehouse, run), awkward_export, reference_sql)


@pytest.mark.parametrize("batches", [1, 3, 12])
def test_no_data_loss_when_partition_lags_by_one_hour(
    spark, awkward_export, warehouse, run, tmp_path, batches
):
    messages = collect_rows(Export(spark, awkward_export).messages())
    messages.sort(key=lambda row: (row[2] + timedelta(hours=row[0] == 101), *row[:2]))
    folder = tmp_path / "topic"
    batch_size = len(messages) // batches + 1
    folder.mkdir()
    for i in range(batches):
        file = folder / f"{i}.parquet"
        pq.write_table(
            to_arrow_table(messages[i * batch_size :][:batch_size], schemas.MESSAGE),
            file,
        )
        os.utime(file, (time.time() + i,) * 2)

    exact_consumers = ("window_counts", "bursts", "sessions", "attributions")
    runs = {
        n: replace(run.branch(n), partitions=[100, 101, 102])
        for n in (*exact_consumers, "fresh_events")
    }
    stream_df = stream_folder_messages(spark, str(folder), files_per_batch=1)
    await_all(
        *(CONSUMERS[name].start(stream_df, warehouse, runs[name]) for name in runs)
    )

    for name in exact_consumers:
        read_output, reference_sql = RESULTS[name]
        assert_matches_sql(
            read_output(warehouse, runs[name]), awkward_export, reference_sql
        )
    stored_ids = set(
        collect_rows(
            get_consumer_output("fresh_events", warehouse).read().select("event_id")
        )
    )
    assert stored_ids >= set(
        query_rows(awkward_export, streams_sql.IDS_WITH_A_TIMELY_COPY)
    )


def test_late_events_from_undeclared_partition_are_logged_and_quarantined(
    spark, warehouse, topic, run, caplog
):
    topic.send(("a", "ann", "view", 60))
    topic.deliver([(1, 0, at(0), payload("straggler", "ann", "view", at(0)))])
    await_all(CONSUMERS["sessions"].start(topic.stream(), warehouse, run))
    assert_rows_equal(
        get_rejected_events_table(spark, run).read().select("event_id"),
        [("straggler",)],
    )
    assert "1 events came too late" in caplog.text


def test_rows_written_per_batch_stay_constant(warehouse, topic, run):
    names = ("activity", "window_counts", "bursts")
    for hour in range(6):
        topic.send(*[("e", f"user{hour}", "view", 60 * hour)] * 15)
    await_all(
        *(CONSUMERS[n].start(topic.stream(), warehouse, run.branch(n)) for n in names)
    )
    for name, rows_per_batch in zip(names, ([1] * 6, [1] * 6, [5] * 5)):
        output = get_consumer_output(name, warehouse)
        output_files = Path(output.path).rglob("*.parquet")
        assert [
            pq.read_metadata(file).num_rows for file in output_files
        ] == rows_per_batch
        assert len(list(Path(output.path, "loads/done").iterdir())) == 1
    state_files = Path(run.checkpoint).rglob("carried/*/*.parquet")
    assert sum(pq.read_metadata(file).num_rows for file in state_files) == 2


def test_merge_partial_counts_sums_batches_per_date_idempotently(warehouse, topic, run):
    topic.send(("a", "ann", "view", 0), ("b", "ann", "view", 24 * 60))
    topic.send(("c", "ann", "view", 1))
    await_all(CONSUMERS["activity"].start(topic.stream(), warehouse, run))
    report = get_consumer_output("activity", warehouse)
    assert [merge_partial_counts(report, "event_count") for _ in range(2)] == [
        [str(at().date())],
        [],
    ]
    assert_rows_equal(
        report.read(),
        [("ann", None, at().date(), 2), ("ann", None, at(days=1).date(), 1)],
    )


def test_windows_are_start_inclusive_and_allow_ten_minute_clock_skew(
    warehouse, topic, run
):
    minute_pairs = [
        (0, -10),
        (0, -10.001),
        (0, 10),
        (0, 10.001),
        (0, 0),
        (0, 9.999),
        (0, None),
    ]
    timestamps = [
        (at(arrival), None if minutes is None else at(minutes))
        for arrival, minutes in minute_pairs
    ]
    topic.deliver(
        [(0, n, a, payload(None, None, None, t)) for n, (a, t) in enumerate(timestamps)]
    )
    await_all(CONSUMERS["window_counts"].start(topic.stream(), warehouse, run))
    expected = [(at(-10), None, 1), (at(0), None, 2), (at(10), None, 1)]
    assert_rows_equal(window_counts(warehouse, run), expected)


def test_burst_requires_fifteen_events_in_under_five_minutes(warehouse, topic, run):
    topic.send(*[("e", user, "view", 0) for user in ("ann", "bo", None)] * 14)
    topic.send(
        ("e", "ann", "view", 4.999), ("e", "bo", "view", 5), ("e", None, "view", 1)
    )
    await_all(CONSUMERS["bursts"].start(topic.stream(), warehouse, run))
    assert_rows_equal(bursts(warehouse, run), [("ann", at(0), 15)])


def test_event_is_late_only_when_over_ten_minutes_behind_its_partition(
    warehouse, topic, run
):
    partition_times = [(0, 20), (0, 10), (1, 0), (0, 9.999)]
    rows = [
        (p, n, at(n), payload(str(n), "ann", "view", at(t)))
        for n, (p, t) in enumerate(partition_times)
    ]
    topic.deliver(rows, batches=2)
    await_all(CONSUMERS["late_events"].start(topic.stream(), warehouse, run))
    assert_rows_equal(
        get_consumer_output("late_events", warehouse).read(),
        [(0, 3, "3", at(9.999), at(20))],
    )


def test_last_seen_orders_by_event_time_then_type_not_arrival(warehouse, topic, run):
    topic.send(("a", "ann", "click", 9), ("b", "ann", "view", 9), ("c", "bo", None, 1))
    topic.send(("d", "ann", "login", 2), ("e", "ann", None, 9), ("f", None, "view", 3))
    await_all(CONSUMERS["last_seen"].start(topic.stream(), warehouse, run))
    expected = [("ann", at(9), "view", at(2), 4), ("bo", at(1), None, None, 1)]
    assert_rows_equal(RESULTS["last_seen"][0](warehouse, run), expected)


def test_day_close_waits_for_slowest_partition_and_is_final(
    spark, warehouse, topic, run
):
    def process_batch(partition: int, *arrivals: tuple[int, float]):
        value = payload("e", "ann", "view", at())
        topic.deliver(
            [
                (partition, offset, at(12 * 60 + minutes), value)
                for offset, minutes in arrivals
            ]
        )
        await_all(days.close_days(topic.stream(), warehouse.events, partitioned_run))
        delete_last_commit(partitioned_run)
        return days.read_day_status(spark, partitioned_run)

    partitioned_run = replace(run, partitions=[0, 1])
    today = at().date()
    assert_rows_equal(
        process_batch(0, (0, 9.999), (1, 10), (2, 5)), [(today, 1, 2, None)]
    )
    assert_rows_equal(
        process_batch(1, (0, -60), (1, 30), (2, 20)), [(today, 2, 4, at(12 * 60 + 30))]
    )
    assert_rows_equal(
        process_batch(0, (3, -5), (4, 90)), [(today, 2, 6, at(12 * 60 + 30))]
    )
    assert warehouse.events.read().count() == 8


def test_enriches_events_when_user_table_is_too_large_to_broadcast(
    spark, as_if_large, awkward_export
):
    enriched_df = streams.stream_enriched_events(spark, awkward_export)
    assert_matches_sql(enriched_df, awkward_export, streams_sql.STREAM_ENRICHED_EVENTS)


def test_batch_replay_after_compaction_is_idempotent(warehouse, topic, run):
    topic.send(("a", "ann", "view", 0))
    await_all(ingest.ingest_events(topic.stream(), warehouse.events, run))
    delete_last_commit(run)
    compact(warehouse.events)
    topic.send(("b", "ann", "view", 1))
    await_all(ingest.ingest_events(topic.stream(), warehouse.events, run))
    assert_rows_equal(warehouse.events.read().select("event_id"), [("a",), ("b",)])


def test_single_writer_produces_one_file_per_batch_and_date(
    spark, warehouse, topic, run
):
    for i in range(3):
        topic.send((str(i), "ann", "view", 0))
    messages_df = stream_folder_messages(spark, topic.folder)
    await_all(ingest.ingest_events(messages_df, warehouse.events, run, writers=1))
    assert len(list_data_files(warehouse.events)) == 1


def test_running_stream_ingests_new_messages(warehouse, topic, tmp_path):
    topic.send(("a", "ann", "view", 0))
    run = StreamRun(str(tmp_path / "checkpoint"), every=timedelta(milliseconds=100))
    query = ingest.ingest_events(topic.stream(), warehouse.events, run)
    try:
        query.processAllAvailable()
        topic.send(("b", "ann", "view", 1))
        deadline = time.monotonic() + 60
        while warehouse.events.read().count() < 2 and time.monotonic() < deadline:
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(warehouse.events.read().select("event_id"), [("a",), ("b",)])


def test_every_message_is_stored_or_dead_lettered(spark, warehouse, topic, run):
    # The malformed payload is synthetic.
    values = [
        payload("a", "", "view", at()),
        payload("b", "ann", "View", at()),
        b"\xff{",
        None,
    ]
    topic.deliver([(0, offset, at(), value) for offset, value in enumerate(values)])
    dead_letter_table = warehouse.append_table(
        "dead_letters", ingest.DEAD_LETTER_SCHEMA
    )
    await_all(
        ingest.ingest_validated(
            topic.stream(), warehouse.events, dead_letter_table, run
        )
    )
    assert_rows_equal(warehouse.events.read(), [event("a", "", "view", at())])
    assert_rows_equal(
        dead_letter_table.read().select("value", "reason"),
        zip(values[1:], ["bad_type", "malformed", "empty"]),
    )


def test_sink_failure_stops_all_fan_out_queries(
    warehouse, topic, tmp_path, monkeypatch
):
    def raise_connection_error(*_, **__):
        raise ConnectionError("the store is gone")

    topic.send(("a", "ann", "view", 0))
    monkeypatch.setattr(warehouse.events, "append", raise_connection_error)
    run = StreamRun(str(tmp_path / "checkpoint"), every=timedelta(seconds=1))
    queries = ingest.fan_out(
        topic.stream(), warehouse.events, str(tmp_path / "monitor"), run
    )
    with pytest.raises(StreamingQueryException, match="the store is gone"):
        await_all(*reversed(queries))
    assert not any(query.isActive for query in queries)


def test_watermark_dedup_keeps_on_time_ids_and_drops_duplicates_within_window(
    spark, export_dir
):
    deduplicated_rows = collect_rows(
        streams.events_stream_watermark_dedup(spark, export_dir)
    )
    assert set(deduplicated_rows) <= set(
        query_rows(export_dir, streams_sql.EVENTS_STREAM_INGEST)
    )
    timestamps_by_id = defaultdict(list)
    for event_id, _, _, timestamp, _ in deduplicated_rows:
        timestamps_by_id[event_id].append(timestamp)
    assert None not in timestamps_by_id
    assert all(
        row[0] in timestamps_by_id
        for row in query_rows(export_dir, streams_sql.IDS_WITH_A_TIMELY_COPY)
    )
    for timestamps in timestamps_by_id.values():
        assert all(
            b - a >= ingest.DEDUP_WINDOW for a, b in pairwise(sorted(timestamps))
        )


def test_watermark_dedup_state_persists_across_restarts_then_expires(
    spark, warehouse, topic, run
):
    events_table = warehouse.events
    topic.send(("a", "ann", "view", 0), ("a", "ann", "view", 0))
    await_all(ingest.ingest_without_recent_repeats(topic.stream(), events_table, run))
    topic.send(("a", "ann", "view", 5), ("b", "ann", "view", 60))
    await_all(ingest.ingest_without_recent_repeats(topic.stream(), events_table, run))
    topic.send(
        ("a", "ann", "view", 0),
        ("a", "ann", "view", 70),
        ("too late", "ann", "view", 1),
    )
    await_all(ingest.ingest_without_recent_repeats(topic.stream(), events_table, run))
    assert_rows_equal(
        events_table.read().select("event_id", "event_timestamp"),
        [("a", at(0)), ("b", at(60)), ("a", at(70))],
    )
    assert_rows_equal(
        get_rejected_events_table(spark, run).read().select("event_id"),
        [("a",), ("too late",)],
    )


def test_gap_of_exactly_thirty_minutes_does_not_close_session(warehouse, topic, run):
    output = get_consumer_output("sessions", warehouse)
    assert_rows_equal(journeys.read_sessions(output, run), [])
    for minutes in (0, 30, 60.001, 200):
        topic.send(("e", "ann", "purchase", minutes))
    await_all(journeys.build_sessions(topic.stream(), output, run))
    closed_sessions = [
        ("ann", at(0), at(30), 2, 2),
        ("ann", at(60.001), at(60.001), 1, 1),
    ]
    assert_rows_equal(output.read(), closed_sessions)
    assert_rows_equal(
        journeys.read_sessions(output, run),
        [*closed_sessions, ("ann", at(200), at(200), 1, 1)],
    )


def test_attribution_waits_for_click_arriving_after_purchase(warehouse, topic, run):
    arrivals = [
        (-25, "click", -30),
        (0, "purchase", 0),
        (10, "click", 10),
        (10, "click", 0),
    ]
    arrivals += [(41, "purchase", 40), (42, "purchase", 41), (100, "click", 100)]
    for offset, (arrival_minute, event_type, event_minute) in enumerate(arrivals):
        topic.deliver(
            [
                (
                    0,
                    offset,
                    at(arrival_minute),
                    payload("e", "ann", event_type, at(event_minute)),
                )
            ]
        )
    attribution_table = warehouse.append_table(
        "attributions", journeys.ATTRIBUTION_SCHEMA
    )
    await_all(journeys.attribute_purchases(topic.stream(), attribution_table, run))
    assert_rows_equal(
        attribution_table.read().select("purchase_time", "click_time"),
        [(at(0), at(0)), (at(40), at(10)), (at(41), None)],
    )


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1)])
def test_user_merge_is_independent_of_file_arrival_order(
    spark, warehouse, run, tmp_path, order
):
    def merge_available_files():
        lines_df = stream_user_files(spark, str(tmp_path / "in"))
        await_all(dimensions.merge_user_stream(lines_df, warehouse.users, run))
        return flatten_device(warehouse.users.read()).drop(
            "device_os", "device_version"
        )

    users = [
        ("ann", None, "ZZ", None),
        ("bo", at(), None, None),
        (None, at(), "DE", None),
    ]
    warehouse.users.replace(create_df(spark, users * 2, schemas.USER))
    files_before = list_data_files(warehouse.users)
    write_input_file(tmp_path / "in/notes.txt", {"user_id": "no input"})
    assert_rows_equal(
        merge_available_files(), [("ann", None, "ZZ"), ("bo", at(), "UNKNOWN")]
    )

    for i in order:
        record = ("ann", *[(at(1), "AA"), (at(0), "CC"), (at(1), "BB")][i])
        write_input_file(
            tmp_path / f"in/{i}.json", dict(zip(schemas.USER.names, record))
        )
        merged_df = merge_available_files()
        delete_last_commit(run)
    assert_rows_equal(merged_df, [("ann", at(1), "BB"), ("bo", at(), "UNKNOWN")])
    assert list_data_files(warehouse.users) == files_before


def test_user_file_with_old_mtime_is_merged(spark, warehouse, run, tmp_path):
    for user_id, age_days in (("new", 0), ("old", 30)):
        file = tmp_path / f"in/{user_id}.json"
        mtime = time.time() - age_days * 86_400
        write_input_file(file, {"user_id": user_id})
        os.utime(file, (mtime, mtime))
        lines_df = stream_user_files(spark, str(file.parent))
        await_all(dimensions.merge_user_stream(lines_df, warehouse.users, run))
    assert_rows_equal(warehouse.users.read().select("user_id"), [("new",), ("old",)])


def test_multi_file_topic_export_is_streamed_in_place(
    spark, awkward_export, run, tmp_path
):
    export = Export(spark, tmp_path)
    messages_df = Export(spark, awkward_export).messages()
    messages_df.repartition(6).write.parquet(export.path("event_messages"))
    stream_df = export.message_stream(batches=3).select("_metadata.file_path")
    batches = []
    await_all(
        run.for_each_batch(
            stream_df, lambda batch: batches.append(collect_rows(batch.rows))
        )
    )
    assert (len(batches), sum(map(len, batches))) == (3, messages_df.count())
    assert all(
        export.path("event_messages") in file for batch in batches for (file,) in batch
    )


def test_starting_stream_preserves_session_config(spark, warehouse, topic, run):
    topic.send(("a", "ann", "view", 0))
    await_all(ingest.ingest_events(topic.stream(), warehouse.events, run))
    assert not any(spark.conf.get(name, None) for name in STATE_SETTINGS)


@pytest.mark.parametrize("source", [kafka_messages, retained_messages])
def test_kafka_source_reads_from_earliest_offset_and_returns_message_schema(
    spark, source
):
    kafka_schema = (
        "key binary, value binary, partition int, offset long, timestamp timestamp"
    )
    mock_spark = Mock()
    mock_load = mock_spark.read.load = mock_spark.readStream.option.return_value.load
    mock_load.return_value = create_df(
        spark, [(None, b"{}", 3, 2**40, at())], kafka_schema
    )

    messages_df = source(mock_spark, "one:9092,two:9092", "clicks")

    expected_options = {
        "format": "kafka",
        "subscribe": "clicks",
        "startingOffsets": "earliest",
    }
    expected_options["kafka.bootstrap.servers"] = "one:9092,two:9092"
    assert expected_options.items() <= mock_load.call_args.kwargs.items()
    assert messages_df.schema == schemas.MESSAGE
    assert_rows_equal(messages_df, [(3, 2**40, at(), b"{}")])
