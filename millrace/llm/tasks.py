"""Helpers for running this package's NumPy code in Spark tasks on size-bounded blocks of rows."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import millrace
from millrace.llm.arrays import bounded_slices, run_start_mask
from millrace.llm.texts import TextBatch
from millrace.sources.files import FileSystemClient
from millrace.sources.scratch import new_scratch_path

# Working memory is a small multiple of the block size. An oversized text gets its own block.
BLOCK_BYTES = 2 << 20

# Minimum size counted for each row, which also caps the number of rows per block.
_MIN_ROW_BYTES = 512

# Target row count per task for narrow rows (a few numeric columns).
_NARROW_ROWS_PER_TASK = 1_000_000

Batches = Iterable[pa.RecordBatch]

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def to_utf8_bytes(column: str) -> Column:
    """Convert a text column to valid UTF-8 bytes, treating null as empty."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit(""))).cast(
        "binary"
    )


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[slice, TextBatch]]:
    """Yield (row slice, block) pairs from ``to_utf8_bytes`` values, never splitting a text."""
    sizes = np.maximum(pc.binary_length(texts).to_numpy(), _MIN_ROW_BYTES)
    for row_slice in bounded_slices(sizes, block_bytes):
        yield row_slice, TextBatch.of(texts[row_slice].to_pylist())


def map_text_blocks(
    spark: SparkSession,
    func: Callable[[TextBatch], pa.Array | np.ndarray],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Return an expression that applies ``func`` to the ``text`` column one block at a time."""
    _ship_package(spark)

    @F.arrow_udf(return_type)
    def process_blocks(texts: pa.Array) -> pa.Array:
        results = [func(block) for _, block in iter_text_blocks(texts, block_bytes)]
        return pa.chunked_array(results).combine_chunks()

    return process_blocks(to_utf8_bytes("text"))


def repartition_for_row_count(df: DataFrame, row_count: int) -> DataFrame:
    """Coalesce about ``row_count`` narrow rows to one partition per core, or more if needed.

    The session's shuffle partition count is tuned for text data. Without adaptive coalescing, each
    iteration of a loop over IDs would launch that many tasks and write that many small files.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(max(cores, int(row_count) // _NARROW_ROWS_PER_TASK))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship this package to the executors and apply ``func`` with ``mapInArrow``."""
    _ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Batches],
    schema: str,
    row_count: int | None = None,
) -> DataFrame:
    """Apply ``func`` to tables that are sorted by ``keys`` and contain only complete groups.

    Unlike ``applyInArrow``, one call handles thousands of small groups. Keys must be numeric and
    non-null, and the caller must bound the group size. For narrow rows, an optional ``row_count``
    estimate determines the number of partitions.
    """

    def process_partition(batches: Batches) -> Batches:
        for table in _iter_complete_groups(batches, keys):
            yield from func(table)

    shuffled = df.repartition(*keys)
    shuffled = (
        shuffled
        if row_count is None
        else repartition_for_row_count(shuffled, row_count)
    )
    return map_batches(shuffled.sortWithinPartitions(*keys), process_partition, schema)


def _iter_complete_groups(batches: Batches, keys: Sequence[str]) -> Iterator[pa.Table]:
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        last_start = np.flatnonzero(
            run_start_mask(*(table[key].to_numpy() for key in keys))
        )[-1]
        if last_start:
            yield table.slice(0, last_start)
        pending = table.slice(last_start).to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def _ship_package(spark: SparkSession) -> None:
    """Ship the package to the executors once per context, so they do not need it installed."""
    sc = spark.sparkContext
    package_dir = Path(millrace.__file__).parent
    if sc in _shipped_contexts or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    fs = FileSystemClient(spark)
    path = fs.absolute(
        f"{new_scratch_path(spark, 'code')}/millrace-{uuid.uuid4().hex}.zip"
    )
    fs.create(path, zip_buffer.getvalue())
    sc.addPyFile(path)
    _shipped_contexts.add(sc)
