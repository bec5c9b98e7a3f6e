"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from millrace.sources.files import CreatedPathTracker


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused path inside the shared folder named by ``spark.checkpoint.dir``."""
    return f"{_get_shared_folder(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, truncating their lineage.

    The files are not deleted, since downstream DataFrames may be evaluated at any later time.
    """
    return _stored(rows, new_scratch_path(rows.sparkSession, purpose))


def materialize_if_nonempty(rows: DataFrame, purpose: str) -> DataFrame | None:
    """Like ``materialize``, but delete the files and return None if there are no rows."""
    fs = CreatedPathTracker(rows.sparkSession)
    scratch_path = fs.claim(new_scratch_path(rows.sparkSession, purpose))
    materialized_df = _stored(rows, scratch_path)
    if not materialized_df.isEmpty():
        return materialized_df
    fs.remove(scratch_path)
    return None


@contextmanager
def staged(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files when the context exits."""
    fs = CreatedPathTracker(rows.sparkSession)
    scratch_path = fs.claim(new_scratch_path(rows.sparkSession, purpose))
    try:
        yield _stored(rows, scratch_path)
    finally:
        fs.remove(scratch_path)


@contextmanager
def staging(purpose: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that stages a loop's intermediate results, and delete them all on exit."""
    with ExitStack() as stack:
        yield lambda rows: stack.enter_context(staged(rows, purpose))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the context, keeping lineage so lost partitions can be recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_folder()


@cache
def _get_local_folder() -> str:
    """Return the temporary folder used as fallback scratch storage in local mode."""
    return tempfile.mkdtemp(prefix="millrace-")
