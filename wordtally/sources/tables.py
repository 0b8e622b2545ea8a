"""Reading the stored tables of the word-count service.

Each table is a Parquet dataset ``<root>/<name>.parquet``. Readers declare the
columns they use, so the scan prunes the rest and pushes filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TOPIC_RECORDS = "topic_records"
FILE_LINES = "file_lines"
CHECKPOINTS = "checkpoints"
COMMIT_LOG = "commit_log"
OFFSET_LINES = "offset_lines"
STORED_WORDS = "stored_words"
TOPICS = "topics"

# Record schema of a topic message as landed from the broker.
TOPIC_RECORD_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
    T.StructField("log_append_time", T.TimestampType()),
])

FILE_LINE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("file_time", T.TimestampType()),
])

CHECKPOINT_SCHEMA = T.StructType([
    T.StructField("file_key", T.StringType()),
    T.StructField("batch_time", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("ranges", T.StringType()),
])

COMMIT_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("batch_time", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])

OFFSET_LINE_SCHEMA = T.StructType([T.StructField("line", T.StringType())])

STORED_WORD_SCHEMA = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("count", T.IntegerType()),
    T.StructField("batch_time", T.LongType()),
    T.StructField("record", T.BinaryType()),
    T.StructField("record_json", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
])

TOPIC_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("subscribed", T.BooleanType()),
    T.StructField("payload_format", T.StringType()),
    T.StructField("owner", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

SCHEMAS = {
    TOPIC_RECORDS: TOPIC_RECORD_SCHEMA,
    FILE_LINES: FILE_LINE_SCHEMA,
    CHECKPOINTS: CHECKPOINT_SCHEMA,
    COMMIT_LOG: COMMIT_SCHEMA,
    OFFSET_LINES: OFFSET_LINE_SCHEMA,
    STORED_WORDS: STORED_WORD_SCHEMA,
    TOPICS: TOPIC_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
