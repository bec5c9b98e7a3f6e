"""Skew-aware operators match their unsalted equivalents and distribute hot keys across tasks."""

import random
import re
from datetime import timedelta
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from millrace.analytics.history import country_moves, user_versions, validity_periods
from millrace.analytics.journeys import daily_funnel, type_transitions
from millrace.functions.times import floor_div
from millrace.operators.arrivals import with_running_max_event_time
from millrace.operators.asof import asof_join
from millrace.operators.ordered import with_running_max, with_next, with_previous
from millrace.operators.sizes import is_broadcastable
from millrace.operators.skew import LANES, hot_keys, salted_join
from millrace.plans.insights_sql import (
    PURCHASE_FUNNEL,
    TYPE_SUCCESSORS,
    USER_COUNTRY_MOVES,
)
from millrace.plans.loads_sql import USER_VERSION_HISTORY
from millrace.sources.export import Export
from tests.support import (
    assert_rows_equal,
    at,
    create_df,
    get_largest_task_share,
    get_physical_plan,
    collect_rows,
    query_rows,
)

KEYS = ["hot"] * 6 + ["warm"] * 2 + ["a", "b", "", None, None]


@pytest.fixture
def draw() -> random.Random:
    return random.Random(0)


@pytest.fixture
def one_key(spark):
    """Return rows with a single key, one second apart, spread over many input partitions."""
    df = spark.range(0, 20_000, 1, 64)
    return df.select(
        F.lit("hot").alias("key"), "id", F.timestamp_seconds("id").alias("time")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("rows_per_lane", [40, 100])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how, rows_per_lane):
    df = create_df(
        spark, [(key, n % 3) for n in range(30) for key in KEYS], "key string, n int"
    )
    lookup_rows = [("hot", 1), ("hot", 2), ("a", 3), (None, 4), ("unused", 5)]
    lookup_df = create_df(spark, lookup_rows, "key string, found int")
    joined_df = salted_join(df, lookup_df, ["key"], how, rows_per_lane)
    assert_rows_equal(joined_df, collect_rows(df.join(lookup_df, "key", how)))


@pytest.mark.parametrize("layout", ["identical rows", "one input partition"])
def test_salted_join_distributes_hot_key(spark, as_if_large, one_key, layout):
    df = (
        one_key.select("key")
        if layout == "identical rows"
        else one_key.repartition(8, "key")
    )
    lookup_df = create_df(spark, [("hot", 1)], "key string, found int")
    assert (
        get_largest_task_share(salted_join(df, lookup_df, ["key"], "left", 100)) < 0.3
    )


def test_hot_key_is_detected_in_highly_compressed_input(spark, tmp_path):
    spark.range(2_000_000).select(F.lit("hot").alias("key")).write.parquet(
        str(tmp_path / "rows")
    )
    df = spark.read.parquet(str(tmp_path / "rows"))
    assert is_broadcastable(df)
    assert_rows_equal(hot_keys(df, ["key"]).lanes.select(LANES), [(40,)])


def test_every_hot_key_gets_enough_salt_buckets(spark):
    key = F.when(F.col("id") < 6_000, F.col("id") % 3_000).alias("key")
    bucket_counts_df = hot_keys(
        spark.range(36_000).select(key), ["key"], rows_per_lane=1
    ).lanes
    assert_rows_equal(
        bucket_counts_df.groupBy(LANES).count(), [(2, 3_000), (30_000, 1)]
    )


def test_salted_join_broadcasts_only_small_lookups(spark, request):
    df = spark.range(1_000)
    lookup_df = spark.range(10)
    assert "BroadcastHashJoin" in get_physical_plan(
        salted_join(df, lookup_df, ["id"], "left_semi")
    )
    request.getfixturevalue("as_if_large")
    assert "Broadcast" not in get_physical_plan(
        salted_join(df, lookup_df, ["id"], "left_semi")
    )


def test_salted_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        salted_join(spark.range(1), spark.range(1), ["id"], "full")


@pytest.mark.parametrize(
    "rows_per_lane", [10_000, 100, 3], ids=["whole", "slots", "lanes"]
)
def test_asof_join_returns_effective_version(spark, as_if_large, draw, rows_per_lane):
    timestamps = [None, *map(at, range(-60, 60, 3)), at(days=-30_000)]
    rows = [(draw.choice(KEYS), draw.choice(timestamps)) for _ in range(400)]
    versions = [
        (draw.choice(KEYS), draw.choice(timestamps), draw.choice("xyz"))
        for _ in range(50)
    ]

    def get_effective_version(key, timestamp):
        candidates = [
            v for v in versions if v[0] == key and None not in (key, timestamp, v[1])
        ]
        return max(
            (v[1:] for v in candidates if v[1] <= timestamp), default=(None, None)
        )

    joined_df = asof_join(
        create_df(spark, rows, "key string, time timestamp"),
        create_df(spark, versions * 2, "key string, since timestamp, value string"),
        "key",
        "time",
        "since",
        slot=timedelta(minutes=10),
        rows_per_lane=rows_per_lane,
    )
    assert_rows_equal(joined_df, [(*row, *get_effective_version(*row)) for row in rows])


@pytest.mark.parametrize("identical", [False, True])
def test_asof_join_distributes_hot_key(as_if_large, one_key, identical):
    versions_df = one_key.filter("id < 50").select("key", F.col("time").alias("since"))
    df = (
        one_key.withColumn("time", F.timestamp_seconds(F.lit(70)))
        if identical
        else one_key
    )
    joined_df = asof_join(df, versions_df, "key", "time", "since", rows_per_lane=100)
    assert get_largest_task_share(joined_df) < 0.3


@pytest.mark.parametrize("span_blocks", [None, 5])
@pytest.mark.parametrize("block_size", [1, 7, 1_000])
def test_lag_lead_and_running_max_cross_block_boundaries(
    spark, draw, block_size, span_blocks
):
    positions = sorted(draw.sample(range(-100, 100), 90))
    rows = [
        (draw.choice("hhhab"), pos, draw.choice([None, *range(50)]))
        for pos in positions
    ]
    expected = []
    for key, pos, value in rows:
        before = [v for k, p, v in rows if k == key and p < pos]
        after = [v for k, p, v in rows if k == key and p > pos]
        prior_max = max((v for v in before if v is not None), default=None)
        expected.append(
            (key, pos, value, (*before[-1:],) or None, (*after[:1],) or None, prior_max)
        )

    window_args = ["key"], ["place"], floor_div(F.col("place"), block_size)
    df = create_df(spark, rows, "key string, place long, value int")
    span = span_blocks and floor_div(F.col("place"), block_size * span_blocks)
    lag_lead_df = with_next(
        with_previous(df, *window_args, ["value"], span), *window_args, ["value"], span
    )
    assert_rows_equal(
        with_running_max(lag_lead_df, *window_args, "value", span), expected
    )


def test_ordered_operators_distribute_hot_key(as_if_large, one_key):
    window_args = ["key"], ["id"], floor_div(F.col("id"), 100)
    assert get_largest_task_share(with_previous(one_key, *window_args, ["id"])) < 0.3
    assert get_largest_task_share(with_running_max(one_key, *window_args, "time")) < 0.3


def test_spans_distribute_hot_key_when_all_rows_are_on_block_boundaries(
    as_if_large, one_key
):
    lag_args = ["key"], ["id"], floor_div(F.col("id"), 2), ["id"]
    assert get_largest_task_share(with_previous(one_key, *lag_args)) == 1
    assert (
        get_largest_task_share(
            with_previous(one_key, *lag_args, floor_div(F.col("id"), 100))
        )
        < 0.3
    )


def test_running_max_is_exact_and_distributed_with_skewed_broker_time(
    spark, as_if_large, draw
):
    arrivals = sorted(
        (at(draw.choice([0, 0, 0, 0.001, 90])), n % 3, n) for n in range(3_000)
    )
    rows = [
        (*arrival, at(draw.randrange(n + 50))) for n, arrival in enumerate(arrivals)
    ]
    max_times = [None, *accumulate((row[-1] for row in rows), max)]
    schema = "broker_time timestamp, partition_no long, offset_no long, event_timestamp timestamp"
    events_df = create_df(spark, rows, schema)
    result_df = with_running_max_event_time(
        events_df, events_df, [], rows_per_block=100
    )
    assert_rows_equal(
        result_df, [(*row, max_time) for row, max_time in zip(rows, max_times)]
    )
    assert get_largest_task_share(result_df) < 0.3


@pytest.mark.parametrize(
    ("analysis", "rows_per_lane", "statement"),
    [(type_transitions, 100, TYPE_SUCCESSORS), (daily_funnel, 10, PURCHASE_FUNNEL)],
    ids=["transitions", "funnel"],
)
def test_analysis_matches_sql_when_hot_keys_are_split(
    spark, as_if_large, awkward_export, analysis, rows_per_lane, statement
):
    result_df = analysis(
        Export(spark, awkward_export).events(), rows_per_lane=rows_per_lane
    )
    assert_rows_equal(result_df, query_rows(awkward_export, statement))


@pytest.fixture
def awkward_versions(spark, awkward_export):
    export = Export(spark, awkward_export)
    return user_versions(export.users(), export.user_records())


@pytest.mark.parametrize(
    ("history", "statement"),
    [(validity_periods, USER_VERSION_HISTORY), (country_moves, USER_COUNTRY_MOVES)],
    ids=["periods", "moves"],
)
def test_history_matches_sql_when_hot_keys_are_split(
    as_if_large, awkward_export, awkward_versions, history, statement
):
    version_counts = [
        count for _, count in collect_rows(awkward_versions.groupBy("user_id").count())
    ]
    rows_per_bucket = sum(version_counts) // len(version_counts)
    assert min(version_counts) <= rows_per_bucket < max(version_counts)
    assert_rows_equal(
        history(awkward_versions, rows_per_bucket),
        query_rows(awkward_export, statement),
    )


def test_history_without_hot_keys_uses_one_shuffle(as_if_large, awkward_versions):
    physical_plan = get_physical_plan(validity_periods(awkward_versions))
    assert len(re.findall(r"\) Exchange\n", physical_plan)) == 1
