"""User journey analysis: sessionization, the purchase funnel and purchase probabilities."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.events import (
    count_event_type,
    event_rows,
    is_event_type,
    timestamp_if_type,
)
from millrace.functions.times import (
    to_micros,
    micros_between,
    time_bucket,
    utc_date,
    utc_minute,
)
from millrace.operators.chains import compute_reach_probabilities
from millrace.operators.ordered import with_next
from millrace.operators.skew import LANES, ROWS_PER_SALT, hot_keys, salted_join

# Inactivity longer than this ends a session.
SESSION_GAP = timedelta(minutes=30)

_STEP_SORT_COLUMNS = ("event_timestamp", "event_type")


def sessions(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Sessionize each user's events, recording each session's entry and exit event.

    Events in the same time bucket of length ``gap`` always share a session, so they are aggregated
    per bucket. Only the buckets are sorted and merged: at most 48 rows per user per day by default.
    """
    event_struct = F.struct(*_STEP_SORT_COLUMNS)
    buckets = (
        events.dropna(subset=["user_id", "event_timestamp"])
        .groupBy("user_id", time_bucket("event_timestamp", gap).alias("slot"))
        .agg(
            F.min(event_struct).alias("entry"),
            F.max(event_struct).alias("exit"),
            event_rows(),
            count_event_type("purchase").alias("purchases"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("slot")
    idle_micros = micros_between(
        F.lag("exit.event_timestamp").over(user_window), "entry.event_timestamp"
    )
    return (
        buckets.withColumn(
            "opens", F.when(idle_micros <= to_micros(gap), 0).otherwise(1)
        )
        .withColumn("session_no", F.sum("opens").over(user_window))
        .groupBy("user_id", "session_no")
        .agg(
            F.min("entry")["event_timestamp"].alias("session_start"),
            F.max("exit")["event_timestamp"].alias("session_end"),
            F.min("entry")["event_type"].alias("entry_type"),
            F.max("exit")["event_type"].alias("exit_type"),
            F.sum("event_rows").alias("event_rows"),
            F.sum("purchases").alias("purchases"),
        )
    )


def daily_funnel(events: DataFrame, rows_per_lane: int = ROWS_PER_SALT) -> DataFrame:
    """Count users per date at each funnel step (login, view, click, purchase) in strict time order.

    Min/max aggregates avoid sorting each user's daily events: a user completes the funnel if the
    first view after the first login precedes the last click before the last purchase.
    """
    user_day_keys = ["user_id", "date"]
    event_time = F.col("event_timestamp")
    events = events.select(*user_day_keys, *_STEP_SORT_COLUMNS).dropna()
    funnel_bounds = (
        events.groupBy(*user_day_keys)
        .agg(
            F.min(timestamp_if_type("login")).alias("first_login"),
            F.max(timestamp_if_type("purchase")).alias("last_purchase"),
        )
        .dropna(subset="first_login")
    )
    funnel_events = events.filter(F.col("event_type").isin("login", "view", "click"))
    step_times = (
        salted_join(funnel_events, funnel_bounds, user_day_keys, "inner", rows_per_lane)
        .groupBy(*user_day_keys)
        .agg(
            F.min(
                F.when(
                    is_event_type("view") & (event_time > F.col("first_login")),
                    event_time,
                )
            ).alias("view"),
            F.max(timestamp_if_type("click")).alias("last_click"),
            F.max(
                F.when(
                    is_event_type("click") & (event_time < F.col("last_purchase")),
                    event_time,
                )
            ).alias("click"),
        )
    )
    return (
        step_times.groupBy("date")
        .agg(
            F.count("*").alias("login_users"),
            F.count("view").alias("view_users"),
            F.count_if(F.col("view") < F.col("last_click")).alias("click_users"),
            F.count_if(F.col("view") < F.col("click")).alias("purchase_users"),
        )
        .withColumn("conversion", F.col("purchase_users") / F.col("login_users"))
    )


def type_transitions(
    events: DataFrame, gap: timedelta = SESSION_GAP, rows_per_lane: int = ROWS_PER_SALT
) -> DataFrame:
    """Count transitions between event types (``state`` to ``next_state``) within sessions.

    ``next_state`` is null for the last event of a session. In a group of identical events, all
    but one count as self-transitions.
    """
    event_pairs = _with_next_step(
        events.select("user_id", *_STEP_SORT_COLUMNS).dropna(), rows_per_lane
    )
    is_same_session = micros_between(
        "event_timestamp", "next.event_timestamp"
    ) <= to_micros(gap)
    next_states = F.array(
        F.when(is_same_session, F.col("next.event_type")), "event_type"
    )
    weights = F.array(F.lit(1), F.col("count") - 1)
    transitions = F.arrays_zip(next_states.alias("next_state"), weights.alias("weight"))
    return (
        event_pairs.select(F.col("event_type").alias("state"), F.inline(transitions))
        .filter(F.col("weight") > 0)
        .groupBy("state", "next_state")
        .agg(F.sum("weight").alias("weight"))
    )


def compute_purchase_probabilities(events: DataFrame) -> DataFrame:
    """Compute the probability that a session reaches a purchase from each event type."""
    probabilities = compute_reach_probabilities(
        type_transitions(events), target="purchase"
    )
    return probabilities.withColumnsRenamed(
        {"state": "event_type", "weight": "event_rows"}
    )


def _with_next_step(steps: DataFrame, rows_per_lane: int) -> DataFrame:
    """Add the user's ``next`` step and the ``count`` of events that each row represents.

    Non-skewed users go through a plain window. For hot users, identical steps are aggregated
    first and then sorted within one-minute buckets.
    """
    user_window = Window.partitionBy("user_id").orderBy(*_STEP_SORT_COLUMNS)
    next_step_cols = {
        "count": F.lit(1),
        "next": F.lead(F.struct(*_STEP_SORT_COLUMNS)).over(user_window),
    }
    hot_users = hot_keys(steps, ["user_id"], rows_per_lane)
    if hot_users is None:
        return steps.withColumns(next_step_cols)
    with_salt_counts = hot_users.with_lanes(steps)
    is_hot = F.col(LANES) > 1
    hot_step_counts = with_salt_counts.filter(is_hot).groupBy(*steps.columns).count()
    minute = utc_minute("event_timestamp")
    day = utc_date("event_timestamp")
    hot_steps = with_next(
        hot_step_counts,
        ["user_id"],
        _STEP_SORT_COLUMNS,
        minute,
        _STEP_SORT_COLUMNS,
        day,
    )
    return (
        with_salt_counts.filter(~is_hot)
        .drop(LANES)
        .withColumns(next_step_cols)
        .unionByName(hot_steps)
    )
