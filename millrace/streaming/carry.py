"""Streaming state stored as a table rather than as one value per key."""

import json
import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.operators.frames import create_empty_df
from millrace.sources.files import CreatedPathTracker
from millrace.streaming.runtime import Batch, StreamRun


class BatchStateStore:
    """Persists state rows between micro-batches, scoped to a single checkpoint.

    Spark's arbitrary stateful processing sends all rows for a key to one task. Storing state as
    plain Parquet instead lets a batch use any distributed operator. Committing state with
    ``hand_on`` must be a batch's last write.
    """

    def __init__(self, spark: SparkSession, run: StreamRun, schema: StructType):
        self._spark, self._schema = spark, schema
        self._folder = f"{run.checkpoint}/carried"
        self._files = CreatedPathTracker(spark)

    def is_done(self, batch: Batch) -> bool:
        """Return whether an earlier attempt committed this batch, so that it can be skipped."""
        return self._files.exists(self._left_by(batch.number))

    def read(self) -> DataFrame:
        if latest_path := self._latest():
            return self._spark.read.schema(self._schema).parquet(latest_path)
        return create_empty_df(self._spark, self._schema)

    def note(self) -> Any:
        """Return the small JSON metadata value saved with the latest state, or None."""
        latest_path = self._latest()
        return latest_path and json.loads(self._files.read_text(f"{latest_path}/_note"))

    def hand_on(self, batch: Batch, state_df: DataFrame, note: Any = None) -> None:
        staging_path = self._files.claim(f"{self._folder}/_{uuid.uuid4().hex}")
        state_df.select(*self._schema.names).hint("rebalance").write.parquet(
            staging_path
        )
        self._files.create_text(f"{staging_path}/_note", json.dumps(note))
        self._files.move(staging_path, self._left_by(batch.number))
        if self._files.owns(expired_path := self._left_by(batch.number - 2)):
            self._files.remove(expired_path)

    def _latest(self) -> str | None:
        batch_ids = list(map(int, self._files.names(self._folder)))
        return self._left_by(max(batch_ids)) if batch_ids else None

    def _left_by(self, batch_id: int) -> str:
        return f"{self._folder}/{batch_id:08d}"
