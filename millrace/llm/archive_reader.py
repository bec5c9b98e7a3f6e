"""Read records from ZIP-packaged web archives (WACZ) by byte range, without extracting them.

The first step reads each package's central directory and indexes, and returns one row per record
with its byte range. That index can be filtered like any DataFrame. The second step partitions the
ranges into splits, so many tasks can read one large package, and fetches only the selected records.
"""

import posixpath
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.llm.arrays import bounded_slices, run_start_mask
from millrace.llm.storage import open_random_access
from millrace.llm.tasks import Batches, map_batches
from millrace.llm.warc_records import RECORD_SCHEMA, parse_index_line, parse_record
from millrace.llm.zip_directory import (
    STORED,
    BadArchive,
    Member,
    inflate,
    read_directory,
)

# Size of the input split assigned to a task, and the size limit for one read request.
SPLIT_BYTES = 4 << 20

# Records separated by at most this gap are coalesced into one read request.
_MAX_COALESCE_GAP_BYTES = 64 << 10

_INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
_LINES_PER_BATCH = 10_000


def find_packages(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``path`` of every ``.wacz`` file under ``folder``, for archives with no manifest."""
    options = {"pathGlobFilter": "*.wacz", "recursiveFileLookup": True}
    return (
        spark.read.format("binaryFile").options(**options).load(folder).select("path")
    )


def read_index(packages: DataFrame) -> DataFrame:
    """Return the path, url, offset and length of every record in the packages' indexes.

    ``offset`` is relative to the start of the package. Duplicate paths are read once and null
    paths are skipped. Raises ``BadArchive`` with the path if a package is corrupt, has no index,
    or has WARC files that are not stored (uncompressed) ZIP members.
    """

    def list_records(batches: Batches) -> Batches:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with _open_archive(path) as file:
                entries = _iter_index_entries(file)
                while chunk := list(islice(entries, _LINES_PER_BATCH)):
                    columns = [[path] * len(chunk), *map(list, zip(*chunk))]
                    yield pa.record_batch(columns, ["path", "url", "offset", "length"])

    # Repartition explicitly: Spark would consider a list of paths too small to parallelize.
    num_partitions = packages.sparkSession.sparkContext.defaultParallelism
    paths = (
        packages.select("path").dropna().repartition(num_partitions, "path").distinct()
    )
    return map_batches(
        paths, list_records, "path string, url string, offset long, length long"
    )


def read_records(index: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read one ``RECORD_SCHEMA`` row for each row of ``index``. Revisit records have no payload."""
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def fetch_records(batches: Batches) -> Batches:
        for batch in batches:
            paths = batch["path"].dictionary_encode()
            offsets = batch["offset"].to_numpy()
            lengths = batch["length"].to_numpy()
            for path_id, path in enumerate(paths.dictionary.to_pylist()):
                mask = paths.indices.to_numpy() == path_id
                with _open_archive(path) as file:
                    for chunk in bounded_slices(lengths[mask], split_bytes):
                        raw_records = _read_ranges(
                            file, offsets[mask][chunk], lengths[mask][chunk]
                        )
                        yield pa.RecordBatch.from_pylist(
                            list(map(parse_record, raw_records)), schema
                        )

    num_partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = index.select("path", "offset", "length")
    splits = ranges.repartition(
        num_partitions, "path", F.floor(F.col("offset") / split_bytes)
    )
    return map_batches(
        splits.sortWithinPartitions("path", "offset"), fetch_records, RECORD_SCHEMA
    )


@contextmanager
def _open_archive(path: str) -> Iterator[pa.NativeFile]:
    with open_random_access(path) as file:
        try:
            yield file
        except (ValueError, KeyError, zlib.error) as error:
            raise BadArchive(f"{path}: {error}") from error


def _iter_index_entries(file: pa.NativeFile) -> Iterator[tuple[str | None, int, int]]:
    members = read_directory(file)
    warc_ranges = {
        posixpath.basename(member.name): (member.data_offset(file), member.packed_size)
        for member in members
        if member.name.startswith("archive/") and member.method == STORED
    }
    indexes = [member for member in members if member.name.endswith(_INDEX_SUFFIXES)]
    if not indexes:
        raise BadArchive("the package has no index")
    for member in indexes:
        for line in _iter_index_lines(file, member):
            url, filename, offset, length = parse_index_line(line)
            start, size = warc_ranges.get(posixpath.basename(filename), (0, -1))
            if not 0 <= offset <= offset + length <= size:
                raise BadArchive(
                    f"{filename} is no stored member, or ends before byte {offset}"
                )
            yield url, start + offset, length


def _iter_index_lines(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    chunks = member.chunks(file)
    if member.name.endswith(".gz"):
        chunks = inflate(chunks, zlib.MAX_WBITS | 16)
    return (
        line
        for line in _split_lines(chunks)
        if line.strip() and not line.startswith(b"!meta ")
    )


def _split_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _read_ranges(
    file: pa.NativeFile, offsets: np.ndarray, lengths: np.ndarray
) -> Iterator[bytes]:
    """Yield the bytes of each range, coalescing nearby reads. Ranges must be sorted by offset."""
    ends = offsets + lengths
    starts_request = run_start_mask(offsets // SPLIT_BYTES)
    starts_request[1:] |= offsets[1:] > ends[:-1] + _MAX_COALESCE_GAP_BYTES
    for ranges in np.split(
        np.stack([offsets, ends], axis=1), np.flatnonzero(starts_request)[1:]
    ):
        base_offset = int(ranges.min())
        buffer = file.read_at(int(ranges.max()) - base_offset, base_offset)
        yield from (
            buffer[start:stop] for start, stop in (ranges - base_offset).tolist()
        )
