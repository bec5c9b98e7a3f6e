"""Stream messages of the events topic from Kafka or from a folder of captured messages.

Both sources produce the ``schemas.MESSAGE`` columns, so every streaming job runs on either.
"""

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import schemas
from millrace.sources.files import CreatedPathTracker

DEFAULT_TOPIC = "events_topic"

# Micro-batch size limits, so that a large backlog is processed in many normal-sized batches.
MESSAGES_PER_BATCH = 500_000_000
FILES_PER_BATCH = 1_000


def kafka_messages(
    spark: SparkSession,
    servers: str,
    topic: str = DEFAULT_TOPIC,
    messages_per_batch: int = MESSAGES_PER_BATCH,
) -> DataFrame:
    """Subscribe to a topic from its earliest offsets. Requires Spark's Kafka connector."""
    reader = spark.readStream.option("maxOffsetsPerTrigger", messages_per_batch)
    return kafka_records_to_messages(
        reader.load(format="kafka", **_kafka_options(spark, servers, topic))
    )


def retained_messages(
    spark: SparkSession, servers: str, topic: str = DEFAULT_TOPIC
) -> DataFrame:
    """Read all of a topic's retained messages as one batch. Requires Spark's Kafka connector."""
    return kafka_records_to_messages(
        spark.read.load(format="kafka", **_kafka_options(spark, servers, topic))
    )


def kafka_records_to_messages(kafka_df: DataFrame) -> DataFrame:
    """Convert streaming or batch Kafka records to the message schema."""
    return kafka_df.select(
        F.col("partition").cast("long").alias("partition_no"),
        F.col("offset").alias("offset_no"),
        F.col("timestamp").alias("broker_time"),
        "value",
    )


def stream_folder_messages(
    spark: SparkSession, folder: str, files_per_batch: int | None = FILES_PER_BATCH
) -> DataFrame:
    """Stream messages from a folder of Parquet files, oldest file first.

    Pass ``files_per_batch=None`` to disable the micro-batch size limit.
    """
    reader = spark.readStream.schema(schemas.MESSAGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def get_topic_partitions(messages_df: DataFrame) -> list[int]:
    """Return the sorted, distinct topic partition numbers of the messages."""
    return sorted(
        number for (number,) in messages_df.select("partition_no").distinct().collect()
    )


def write_replay_files(messages_df: DataFrame, folder: str, file_count: int) -> None:
    """Append messages to a folder so that streaming it replays them in arrival order.

    Files are range-partitioned by arrival order and given increasing modification times, so no
    micro-batch contains a message that arrived before one in an earlier batch.
    """
    fs = CreatedPathTracker(messages_df.sparkSession)
    staging_path = fs.claim(f"{folder}/_incoming-{uuid.uuid4().hex}")
    messages_df.repartitionByRange(file_count, *schemas.ARRIVAL_ORDER).write.parquet(
        staging_path
    )
    mtime_ms = 0
    for file_name in sorted(fs.names(staging_path), key=_parse_part_number):
        mtime_ms = max(mtime_ms + 1, time.time_ns() // 1_000_000)
        fs.set_modified(f"{staging_path}/{file_name}", mtime_ms)
        fs.move(f"{staging_path}/{file_name}", f"{folder}/{file_name}")
    fs.remove(staging_path)


def _kafka_options(
    spark: SparkSession, servers: str, topic: str
) -> dict[str, str | int]:
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        # Allow a skewed topic partition to be split across multiple tasks.
        "minPartitions": spark.sparkContext.defaultParallelism,
    }


def _parse_part_number(file_name: str) -> int:
    return int(file_name.split("-")[1])
