"""Topic records: the landed copy, the live broker stream and start positions.

A record is named by (topic, partition, offset). The landed copy can hold a
record more than once as identical rows, so every job first keeps one row per
record. Projecting the needed columns before ``distinct`` keeps the shuffle to
those columns, and the aggregation stays a hash aggregation on a binary key.
"""

from __future__ import annotations

import json
import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import TOPIC_RECORD_SCHEMA, TOPIC_RECORDS, TOPICS, read_table, table_path

RECORD_ID = ["topic", "partition", "offset"]
PARTS_PER_SPLIT = 8


def topic_records(spark: SparkSession, root: str) -> DataFrame:
    """All landed rows, copies included."""
    return read_table(spark, root, TOPIC_RECORDS)


def distinct_records(records: DataFrame, *columns: str | Column) -> DataFrame:
    """One row per record id with the given extra columns.

    Copies of a record are identical rows, so a distinct over the id and any
    projection of the row keeps exactly one row per record.
    """
    return records.select(*RECORD_ID, *columns).distinct()


def records(spark: SparkSession, root: str, *columns: str | Column) -> DataFrame:
    """Distinct records of the landed table, with the given columns."""
    return distinct_records(topic_records(spark, root), *columns)


def word_parts(raw: DataFrame) -> int:
    """How many parts to count the words of landed rows in: their number grows with the files read.

    Text takes several times its stored size once it is cut into words, so each split of the
    files makes several parts, and the memory of a task doesn't grow with the topics.
    """
    return PARTS_PER_SPLIT * raw.rdd.getNumPartitions()


def subscribed_topics(spark: SparkSession, root: str) -> list[str]:
    """Names of the topics the word-count job reads.

    The topic list is a small configuration table (one row per topic), so its
    names are gathered to build the reader's ``subscribe`` option.
    """
    rows = (read_table(spark, root, TOPICS).where(F.col("subscribed"))
            .select("topic").orderBy("topic").collect())
    return [r.topic for r in rows]


def kafka_source_options(bootstrap_servers: str, topics: list[str],
                         starting_offsets: str | dict | None = None,
                         max_offsets_per_trigger: int | None = None,
                         min_partitions: int | None = None,
                         fail_on_data_loss: bool = True) -> dict[str, str]:
    """Options of Spark's Kafka source for the topic reader.

    Without saved positions the reader starts at the earliest offsets. The
    source never commits positions to the broker; the ledger keeps them. Records that the
    broker dropped before they were read fail the job unless ``fail_on_data_loss`` is off.
    """
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(topics),
        "startingOffsets": "earliest",
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    if starting_offsets is not None:
        opts["startingOffsets"] = (starting_offsets if isinstance(starting_offsets, str)
                                   else json.dumps(starting_offsets, separators=(",", ":")))
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    return opts


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topics: list[str],
                      starting_offsets: str | dict | None = None, **kwargs) -> DataFrame:
    """Streaming DataFrame of the broker topics under the record schema.

    Needs the Kafka connector on the classpath. The output has the columns of
    ``TOPIC_RECORD_SCHEMA``. ``log_append_time`` is the time the micro-batch
    reads the record, so a record belongs to the batch that consumes it.
    """
    raw = (spark.readStream.format("kafka")
           .options(**kafka_source_options(bootstrap_servers, topics, starting_offsets, **kwargs))
           .load())
    return raw.select(
        "topic", "partition", "offset", "key", "value", "timestamp",
        F.col("timestampType").alias("timestamp_type"),
        F.current_timestamp().alias("log_append_time"))


def read_landed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                       topics: list[str] | None = None) -> DataFrame:
    """Streaming DataFrame over landed Parquet record files, with the record schema.

    ``path`` may be a folder that receives new files or a single file. The schema
    is declared, never inferred.
    """
    reader = spark.readStream.schema(TOPIC_RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    parent, name = posixpath.split(path.rstrip("/"))
    # A glob that matches exactly ``name`` lets the file source take one file
    # as well as a folder; partition discovery starts at the parent folder.
    stream = reader.option("basePath", parent).parquet(f"{parent}/[{name[0]}]{name[1:]}")
    if topics is not None:
        stream = stream.where(F.col("topic").isin(topics))
    return stream


def landed_records_path(root: str) -> str:
    return table_path(root, TOPIC_RECORDS)


def from_positions(records_df: DataFrame, positions: DataFrame) -> DataFrame:
    """Records at or after their partition's start position.

    ``positions`` holds one row per (topic, partition, offset); partitions
    without a row are read from their first record. The positions table has one
    row per topic partition.
    """
    pos = positions.select("topic", "partition", F.col("offset").alias("_start"))
    joined = records_df.join(pos, ["topic", "partition"], "left")
    return (joined.where(F.col("_start").isNull() | (F.col("offset") >= F.col("_start")))
            .drop("_start"))
