"""Broker message sources: stored tables, file streams and Kafka.

All three yield the same columns: topic, part_no, msg_offset, msg_key, msg_value and
broker_time, so decoders and sinks do not care where messages came from.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.sources.schemas import ACCOUNT_REQUESTS, BROKER_MESSAGES, CRASH_REPORTS


def parse_topics(topics: str | Iterable[str]) -> list[str]:
    """Topic names from a comma-separated list: trimmed, repeats counted once."""
    items = topics.split(",") if isinstance(topics, str) else list(topics)
    seen: list[str] = []
    for t in items:
        t = t.strip()
        if t and t not in seen:
            seen.append(t)
    return seen


def _only_topics(df: DataFrame, topics: str | Iterable[str] | None) -> DataFrame:
    if topics is None:
        return df
    return df.filter(F.col("topic").isin(parse_topics(topics)))


def read_messages(spark: SparkSession, path: str, topics: str | Iterable[str] | None = None) -> DataFrame:
    """Batch read of stored broker messages, optionally subscribed to some topics.

    The topic filter is pushed into the Parquet scan.
    """
    return _only_topics(spark.read.schema(BROKER_MESSAGES).parquet(path), topics)


def _file_stream(reader, path: str):
    """Stream Parquet files of a folder, or the single file `path` (other files ignored)."""
    import os

    if path.endswith(".parquet") and not path.endswith("/"):
        parent, name = os.path.split(path.rstrip("/"))
        local = parent[len("file:"):] if parent.startswith("file:") else parent
        if "://" not in parent and os.path.isfile(os.path.join(local, name)):
            return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def stream_messages(
    spark: SparkSession,
    path: str,
    topics: str | Iterable[str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Broker messages as a file stream with an explicit schema.

    Each new Parquet file in `path` (or the file `path` itself) is read once; the
    checkpoint of the consuming query records which files were processed.
    """
    reader = spark.readStream.schema(BROKER_MESSAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _only_topics(_file_stream(reader, path), topics)


def kafka_messages(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: str | Iterable[str],
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Broker messages from Kafka, renamed to the columns of the stored messages."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(parse_topics(topics)))
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(
        F.col("topic"),
        F.col("partition").alias("part_no"),
        F.col("offset").alias("msg_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        F.col("timestamp").alias("broker_time"),
    )


def reports_of(messages: DataFrame) -> DataFrame:
    """Broker messages that carry crash reports, in the columns of the stored reports.

    Reports are ordered by msg_offset alone, so they must come from a topic with one partition.
    """
    return messages.select("msg_offset", "part_no", "msg_key", F.col("msg_value").alias("report"), "broker_time")


def read_crash_reports(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of stored crash-report messages."""
    return spark.read.schema(CRASH_REPORTS).parquet(path)


def stream_crash_reports(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Crash-report messages as a file stream with an explicit schema."""
    reader = spark.readStream.schema(CRASH_REPORTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _file_stream(reader, path)


def stream_account_requests(spark: SparkSession, path: str) -> DataFrame:
    """Account requests as a file stream with an explicit schema."""
    return _file_stream(spark.readStream.schema(ACCOUNT_REQUESTS), path)
