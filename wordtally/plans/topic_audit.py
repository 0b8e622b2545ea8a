"""Record-level jobs over the landed topics: payload views, health and skew audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.clock import MINUTE_US, hour_start, seconds_between
from ..functions.text import contains_keyword, decode_utf8, is_valid_utf8_bytes, word_occurrences
from ..operators.sequences import successive_pairs
from ..operators.sessions import sessions
from ..operators.watchlist import mentions
from ..session import new_run_dir
from ..sources.tables import STORED_WORDS, TOPIC_RECORD_SCHEMA, read_table
from ..sources.topics import RECORD_ID, records, topic_records
from ..streaming.archive import TopicArchive, manifest

# Offsets per bucket when looking for holes: a hot partition is cut into
# buckets of this many offsets, so no task holds a whole partition.
HOLE_BUCKET_OFFSETS = 1 << 16

MESSAGE_VALUES_SQL = """
SELECT DISTINCT topic, "partition", "offset", hex(value) AS value_hex FROM topic_records"""

MIRROR_DUPLICATES_SQL = """
SELECT topic, "partition", "offset", count(*)::BIGINT AS copies,
       count(DISTINCT (key, value, "timestamp", timestamp_type, log_append_time)) = 1 AS same
FROM topic_records GROUP BY ALL HAVING count(*) >= 2"""

OFFSET_HOLES_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_records),
n AS (SELECT *, lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt FROM o)
SELECT topic, "partition", "offset" AS after_offset, (nxt - "offset" - 1)::BIGINT AS missing
FROM n WHERE nxt - "offset" > 1"""

TOPIC_PARTITION_SKEW_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", key IS NOT NULL AS keyed FROM topic_records),
p AS (SELECT topic, "partition", count(*)::BIGINT AS records, count(*) FILTER (WHERE keyed)::BIGINT AS keyed_records
      FROM r GROUP BY ALL)
SELECT *, records / sum(records) OVER (PARTITION BY topic) AS share FROM p"""

PAYLOAD_STATS_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", value FROM topic_records)
SELECT topic, count(*)::BIGINT AS records,
       count(*) FILTER (WHERE value IS NULL)::BIGINT AS null_values,
       count(*) FILTER (WHERE octet_length(value) = 0)::BIGINT AS empty_values,
       count(*) FILTER (WHERE value IS NOT NULL AND try(decode(value)) IS NULL)::BIGINT AS invalid_utf8,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS bytes,
       max(octet_length(value))::BIGINT AS max_bytes
FROM r GROUP BY topic"""

LATE_RECORD_STATS_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", log_append_time FROM topic_records),
l AS (SELECT topic, to_timestamp((epoch_us(log_append_time) // 3600000000) * 3600) AS hour_start,
             (epoch_us(log_append_time) - epoch_us("timestamp")) AS lat_us FROM r)
SELECT topic, hour_start, count(*)::BIGINT AS records,
       count(*) FILTER (WHERE lat_us > 600000000)::BIGINT AS late,
       count(*) FILTER (WHERE lat_us < 0)::BIGINT AS ahead,
       max(lat_us) / 1e6 AS max_lateness_s
FROM l GROUP BY ALL"""


def message_values(spark: SparkSession, root: str) -> DataFrame:
    """Each record's payload bytes as upper-case hex; null stays null."""
    return records(spark, root, F.hex("value").alias("value_hex"))


def decode_payload(spark: SparkSession, root: str) -> DataFrame:
    """Each record's payload decoded as UTF-8, bad bytes replaced, nulls kept."""
    return records(spark, root, decode_utf8("value").alias("line"))


def keyword_filter(spark: SparkSession, root: str, keyword: str = "error") -> DataFrame:
    """Records whose decoded payload contains ``keyword``, ignoring case."""
    recs = records(spark, root, decode_utf8("value").alias("line"))
    return recs.where(contains_keyword("line", keyword))


def mirror_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Record ids held by two or more landed rows, and whether the rows agree.

    Rows are first grouped by their whole content (a hash aggregation that
    folds identical copies on each task before the shuffle), then by record id:
    the copies add up, and the rows agree when an id has one distinct content.
    """
    rows = topic_records(spark, root)
    variants = rows.groupBy(*TOPIC_RECORD_SCHEMA.fieldNames()).agg(F.count(F.lit(1)).alias("n"))
    return (variants.groupBy(*RECORD_ID)
            .agg(F.sum("n").alias("copies"), (F.count(F.lit(1)) == 1).alias("same"))
            .where(F.col("copies") >= 2))


def offset_holes(spark: SparkSession, root: str) -> DataFrame:
    """Gaps between successive retained offsets of each partition."""
    offsets = topic_records(spark, root).select(*RECORD_ID)
    pairs = successive_pairs(offsets, ["topic", "partition"], ["offset"],
                             F.floor(F.col("offset") / HOLE_BUCKET_OFFSETS), distinct_rows=True)
    return (pairs.select("topic", "partition", F.col("prev.offset").alias("after_offset"),
                         (F.col("cur.offset") - F.col("prev.offset") - 1).alias("missing"))
            .where(F.col("missing") > 0))


def topic_partition_skew(spark: SparkSession, root: str) -> DataFrame:
    """Records and keyed records per topic partition, and the partition's share of its topic."""
    recs = records(spark, root, F.col("key").isNotNull().alias("keyed"))
    per_partition = recs.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("keyed").alias("keyed_records"))
    # One row per topic partition: the window over a topic is small.
    topic_total = F.sum("records").over(Window.partitionBy("topic"))
    return per_partition.withColumn("share", F.col("records") / topic_total)


def key_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per message key: records, topics, word occurrences and active time range.

    Aggregated in two steps, first per key and topic, then per key, so the
    distinct topics are counted without expanding every row. Both steps
    aggregate partially per task before their shuffle, so a hot key costs a
    few rows per task.
    """
    per_record = records(spark, root, decode_utf8("key").alias("key"),
                         word_occurrences(decode_utf8("value")).alias("n_words"), "log_append_time")
    per_topic = per_record.groupBy("key", "topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("n_words").alias("words"),
        F.min("log_append_time").alias("first_append"),
        F.max("log_append_time").alias("last_append"))
    return per_topic.groupBy("key").agg(
        F.sum("records").alias("records"),
        F.count(F.lit(1)).alias("topics"),
        F.sum("words").cast("bigint").alias("words"),
        F.min("first_append").alias("first_append"),
        F.max("last_append").alias("last_append"))


def payload_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per topic payload health: nulls, empties, invalid UTF-8 and byte sizes."""
    # Copies are identical rows, so their sizes are too: the payloads stay where they are read.
    recs = records(spark, root, F.octet_length("value").alias("size"), is_valid_utf8_bytes("value").alias("valid"))
    size = F.col("size")
    return recs.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(size.isNull()).alias("null_values"),
        F.count_if(size == 0).alias("empty_values"),
        F.count_if(size.isNotNull() & ~F.col("valid")).alias("invalid_utf8"),
        F.coalesce(F.sum(size), F.lit(0)).cast("bigint").alias("bytes"),
        F.max(size).cast("bigint").alias("max_bytes"))


def duplicate_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Payload lines held by two or more distinct records of a topic."""
    lines = records(spark, root, decode_utf8("value").alias("line")).where(F.col("line").isNotNull())
    return (lines.groupBy("topic", "line").agg(F.count(F.lit(1)).alias("records"))
            .where(F.col("records") >= 2))


def late_record_stats(spark: SparkSession, root: str, late_after_s: float = 600.0) -> DataFrame:
    """Per topic and hour of arrival: late and early records by producer time."""
    recs = records(spark, root, "timestamp", "log_append_time")
    lateness = seconds_between("log_append_time", "timestamp")
    per_record = recs.select("topic", hour_start("log_append_time").alias("hour_start"),
                             lateness.alias("lateness_s"))
    return per_record.groupBy("topic", "hour_start").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("lateness_s") > late_after_s).alias("late"),
        F.count_if(F.col("lateness_s") < 0).alias("ahead"),
        F.max("lateness_s").alias("max_lateness_s"))


def topic_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive every record once by topic and day; return the manifest of what was written."""
    archive = TopicArchive(new_run_dir(spark, "topic_archive"))
    archive.add(topic_records(spark, root))
    return manifest(archive.read(spark))


def keyword_watchlist(spark: SparkSession, root: str, keywords: DataFrame | None = None) -> DataFrame:
    """Where and when each keyword of a long list turned up, inside longer words too, ignoring case.

    ``keywords`` has one column ``keyword``; by default all stored words of five characters or more are watched.
    One row per topic and keyword: the records that mention it and the first and last arrival.
    """
    if keywords is None:
        keywords = read_table(spark, root, STORED_WORDS).select(F.col("word").alias("keyword"))
    # Partitioned by record id, neither the copies nor the mentions of a record need another shuffle.
    recs = topic_records(spark, root).select(*RECORD_ID, "value", "log_append_time").repartition(*RECORD_ID).distinct()
    lines = recs.select(*RECORD_ID, "log_append_time", decode_utf8("value").alias("line"))
    return (mentions(lines, keywords, *RECORD_ID, "log_append_time").groupBy("topic", "keyword")
            .agg(F.count("*").alias("records"), F.min("log_append_time").alias("first_append"),
                 F.max("log_append_time").alias("last_append")))


def key_sessions(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """Each account's sessions over all topics: messages without a silence longer than the gap."""
    recs = records(spark, root, decode_utf8("key").alias("key"), "timestamp").where("key is not null")
    return sessions(recs, "key", "timestamp", gap_minutes * MINUTE_US)
