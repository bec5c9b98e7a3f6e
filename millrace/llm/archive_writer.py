"""Write pages as ZIP-packaged web archives (WACZ), deduplicating identical payloads.

A package contains a WARC file as a *stored* (uncompressed) member to allow range reads, plus a CDXJ
index and a descriptor. Every task writes its own packages under unique names. The folder's
manifest is committed by Spark and lists only packages from successful attempts, so a lost executor
can leave an orphaned file but never a duplicate or missing record.
"""

import hashlib
import json
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.storage import create_file
from millrace.llm.tasks import Batches, map_batches, to_utf8_bytes
from millrace.llm.warc_records import format_index_line, format_record
from millrace.operators.skew import salted_join
from millrace.sources.files import FileSystemClient
from millrace.sources.scratch import staged

# Below this size, a payload takes less space than the revisit headers that would replace it.
MIN_REVISIT_BYTES = 1_000

# Roll over to a new package at this size or record count; its index is sorted in memory.
MAX_PACKAGE_BYTES = 1 << 30
MAX_PACKAGE_RECORDS = 200_000

_MANIFEST_SCHEMA = "path string, records long"
_ROWS_PER_BATCH = 256


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    package_bytes: int = MAX_PACKAGE_BYTES,
) -> DataFrame:
    """Write a record for each row of ``pages`` (page_id, url, html) and return the manifest.

    Among pages sharing a payload of at least ``min_revisit_bytes``, all rows with the largest
    page_id become response records and the rest become revisit records. Null html is written as an
    empty payload and a null URL as ``about:blank``; a page with a null id is always a response.
    Records are timestamped ``captured_at`` (default: now). ``folder`` must not have a manifest.
    """
    spark = pages.sparkSession
    folder = FileSystemClient(spark).absolute(folder)
    captured_at = (captured_at or datetime.now(UTC)).astimezone(UTC)

    def write_partition(batches: Batches) -> Batches:
        row_iter = _rows(batches)
        for first_row in row_iter:
            path = f"{folder}/pages-{uuid.uuid4().hex}.wacz"
            record_count = _write_package(
                path, chain([first_row], row_iter), captured_at, package_bytes
            )
            yield pa.record_batch({"path": [path], "records": [record_count]})

    page_id = F.col("page_id")
    payload = to_utf8_bytes("html")
    hashed_pages = pages.select(
        page_id.cast("long"),
        "url",
        payload.alias("payload"),
        F.sha2(payload, 256).alias("content"),
    )
    with staged(
        _find_duplicate_payloads(hashed_pages, min_revisit_bytes), "shared-payloads"
    ) as duplicates:
        refers_to = F.when(page_id < F.col("response"), F.col("response")).alias(
            "refers_to"
        )
        records = salted_join(hashed_pages, duplicates, ["content"], "left").select(
            page_id, "url", "payload", F.sha1("payload").alias("sha1"), refers_to
        )
        map_batches(records, write_partition, _MANIFEST_SCHEMA).write.parquet(
            f"{folder}/manifest"
        )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the path and record count of each package ``write_archives`` wrote to ``folder``."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def _find_duplicate_payloads(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return the canonical page id (``response``) for each payload shared by multiple pages."""
    return (
        pages.filter(F.octet_length("payload") >= min_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("response"), F.min("page_id").alias("first"))
        .filter(F.col("first") < F.col("response"))
        .drop("first")
    )


def _rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def _write_package(
    path: str, pages: Iterable[dict], captured_at: datetime, max_bytes: int
) -> int:
    """Write pages until the package reaches its size or record limit; return the number written."""
    index: list[str] = []

    def iter_records() -> Iterator[bytes]:
        offset = 0
        for page in pages:
            record = format_record(page, captured_at)
            index.append(
                format_index_line(
                    page, captured_at, "data.warc.gz", offset, len(record)
                )
            )
            offset += len(record)
            yield record
            if offset >= max_bytes or len(index) == MAX_PACKAGE_RECORDS:
                return

    with create_file(path) as sink, zipfile.ZipFile(sink, "w") as package:
        warc = _write_member(
            package, "archive/data.warc.gz", iter_records(), zipfile.ZIP_STORED
        )
        lines = (line.encode() for line in sorted(index))
        cdxj = _write_member(package, "indexes/index.cdxj", lines, zipfile.ZIP_DEFLATED)
        descriptor = {"profile": "data-package", "resources": [warc, cdxj]}
        package.writestr("datapackage.json", json.dumps(descriptor))
    return len(index)


def _write_member(
    package: zipfile.ZipFile, name: str, chunks: Iterable[bytes], compression: int
) -> dict:
    member = zipfile.ZipInfo(name)
    digest = hashlib.sha256()
    member.compress_type = compression
    with package.open(member, "w", force_zip64=True) as sink:
        for chunk in chunks:
            sink.write(chunk)
            digest.update(chunk)
    return {
        "path": name,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": member.file_size,
    }
