"""Audits of the retained topic: offset gaps, events missing from the store, and late events."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace import schemas
from millrace.functions.records import parse_messages
from millrace.functions.times import floor_div, to_micros, micros_between, utc_hour
from millrace.operators.arrivals import ROWS_PER_BLOCK, with_running_max_event_time
from millrace.operators.ordered import with_previous

CANDIDATE_DELAY_MINUTES = (1, 10, 60, 360, 1440)

_OFFSETS_PER_WORD = 64
_WORDS_PER_BLOCK = 65_536


def reconcile_messages(messages: DataFrame, stored_events: DataFrame) -> DataFrame:
    """Count messages per arrival hour by whether their event is stored, missing or has no id."""
    arrivals = (
        parse_messages(messages)
        .groupBy("event_id", utc_hour("broker_time").alias("arrival_hour"))
        .count()
    )
    stored_ids = (
        stored_events.select("event_id").distinct().withColumn("is_stored", F.lit(True))
    )
    conditions = {
        "stored_count": F.isnotnull("is_stored"),
        "missing_count": F.isnull("is_stored") & F.isnotnull("event_id"),
        "no_id_count": F.isnull("event_id"),
    }
    return (
        arrivals.join(stored_ids, "event_id", "left")
        .groupBy("arrival_hour")
        .agg(
            F.sum("count").alias("message_count"),
            *(
                F.sum(F.col("count") * cond.cast("long")).alias(n)
                for n, cond in conditions.items()
            ),
        )
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the message count and offset gap statistics for each topic partition.

    Offsets are packed into 64-bit bitmap words before the shuffle. A gap is then either a run of
    zeros within a word or the range between a word and the previous one.
    """
    offset = F.col("offset_no")
    bit_index = F.pmod(offset, F.lit(_OFFSETS_PER_WORD)).cast("int")
    word_index = floor_div(offset, _OFFSETS_PER_WORD).alias("word")
    bitmaps = messages.groupBy("partition_no", word_index).agg(
        F.count("*").alias("messages"),
        F.min(offset).alias("first"),
        F.max(offset).alias("last"),
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)).alias(
            "bits"
        ),
    )
    block = floor_div(F.col("word"), _WORDS_PER_BLOCK)
    lagged = with_previous(bitmaps, ["partition_no"], ["word"], block, take=["last"])
    inner_gaps = F.transform(
        F.regexp_extract_all(F.bin("bits"), F.lit("(0+)1")), F.length
    )
    gap_before = F.col("first") - F.col("previous.last") - 1
    gaps = F.filter(
        F.array_append(inner_gaps.cast("array<long>"), gap_before), lambda gap: gap > 0
    )
    return (
        lagged.withColumn("gaps", gaps)
        .groupBy("partition_no")
        .agg(
            F.sum("messages").alias("message_count"),
            F.min("first").alias("first_offset"),
            F.max("last").alias("last_offset"),
            F.sum(F.size("gaps")).alias("gap_count"),
            (F.max("last") - F.min("first") + 1 - F.sum("messages")).alias(
                "missing_offsets"
            ),
            F.zeroifnull(F.max(F.array_max("gaps"))).alias("largest_gap"),
        )
    )


def count_late_events(
    messages: DataFrame,
    delay_minutes: Sequence[int] = CANDIDATE_DELAY_MINUTES,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """For each watermark delay, count events at least that far behind the running max event time."""
    events = parse_messages(messages).select(*schemas.ARRIVAL_ORDER, "event_timestamp")
    lag = micros_between("event_timestamp", "high_mark")
    late_aggs = [
        F.count_if(lag >= to_micros(timedelta(minutes=delay)))
        for delay in delay_minutes
    ]
    late_by_delay = F.map_from_arrays(
        F.lit(list(delay_minutes)), F.array(*late_aggs)
    ).alias("late")
    with_max_time = with_running_max_event_time(events, messages, [], rows_per_block)
    counts = with_max_time.agg(
        F.count("event_timestamp").alias("message_count"), late_by_delay
    )
    return (
        counts.select(
            "message_count", F.explode("late").alias("delay_minutes", "late_count")
        )
        .select("delay_minutes", "message_count", "late_count")
        .withColumn("late_share", F.try_divide("late_count", "message_count"))
    )
