"""Rows and counts stay exact when tasks fail after emitting their output and are retried."""

import json

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace import schemas
from millrace.functions.records import parse_user_lines
from millrace.jobs.outcome import LoadOutcome, LoadStatus
from millrace.jobs.users import prepare_user_load
from millrace.operators.skew import salted_join
from tests.support import assert_rows_equal, at, event, create_df


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it emits all its output."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    return df.mapInArrow(yield_then_fail_once, df.schema)


def test_append_writes_and_counts_each_row_once_on_retry(spark, warehouse):
    events = [event(str(i), "ann", "view", at(days=i % 3)) for i in range(60)]
    warehouse.events.replace(create_df(spark, events, schemas.EVENT))
    incoming_df = fail_first_task_attempt(create_df(spark, events, schemas.EVENT))
    assert warehouse.events.append(incoming_df, "more", {"rows": F.count("*")}) == {
        "rows": 60
    }
    assert_rows_equal(warehouse.events.read(), events * 2)


def test_user_load_counts_each_line_once_on_retry(spark, warehouse):
    lines = [(json.dumps({"user_id": i % 7}),) for i in range(60)]
    parsed_df = parse_user_lines(
        fail_first_task_attempt(create_df(spark, lines, "line string"))
    )
    outcome = prepare_user_load(warehouse.users, parsed_df).outcome
    assert outcome == LoadOutcome(LoadStatus.LOADED, 60, 60, inserted_rows=7)


def test_salted_join_does_not_drop_or_duplicate_rows_on_retry(spark, as_if_large):
    rows = [("hot", i % 5) for i in range(60)]
    df = fail_first_task_attempt(create_df(spark, rows, "key string, n int"))
    lookup_df = create_df(spark, [("hot", 1)], "key string, found int")
    assert_rows_equal(
        salted_join(df, lookup_df, ["key"], "inner", 10), [(*row, 1) for row in rows]
    )
