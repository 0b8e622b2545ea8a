"""Jobs over the offset ledger: what each batch read, what was committed, where to resume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.clock import batch_time_ms
from ..functions.offsets import EARLIEST, offset_line_fields, range_line
from ..functions.text import decode_utf8
from ..operators import ledger as L
from ..operators.sequences import bucketed_running_sum, successive_pairs
from ..sources.tables import CHECKPOINTS, COMMIT_LOG, OFFSET_LINES, TOPICS, read_table
from ..sources.topics import distinct_records, from_positions, records, topic_records

# Ledger rows per bucket when auditing gaps: one day of batches.
GAP_BUCKET_MS = 86_400_000
# Offsets per bucket when sweeping ranges over records.
COVERAGE_BUCKET_OFFSETS = 1 << 16

COMMIT_MARKERS_SQL = """
SELECT topic, max(batch_time) AS batch_time FROM commit_log GROUP BY topic"""

UNCOMMITTED_BATCHES_SQL = """
WITH m AS (SELECT topic, max(batch_time) AS marker FROM commit_log GROUP BY topic),
c AS (SELECT DISTINCT topic, batch_time FROM checkpoints
      WHERE (topic, batch_time) NOT IN (SELECT (topic, batch_time) FROM commit_log))
SELECT c.topic, c.batch_time, (m.marker IS NULL OR c.batch_time > m.marker) AS after_marker
FROM c LEFT JOIN m ON c.topic = m.topic"""

OFFSET_LEDGER_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", log_append_time FROM topic_records)
SELECT (epoch_us(log_append_time) // 60000000) * 60000 AS batch_time, topic, "partition",
       min("offset") AS from_offset, max("offset") + 1 AS until_offset
FROM r GROUP BY ALL"""



def _with_batch_time(recs: DataFrame) -> DataFrame:
    return recs.withColumn("batch_time", batch_time_ms("log_append_time")).drop("log_append_time")


def offset_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The offset range each minute batch read from each topic partition."""
    recs = _with_batch_time(records(spark, root, "log_append_time"))
    return L.ranges_of_records(recs)


def offset_ledger_json(spark: SparkSession, root: str) -> DataFrame:
    """The ledger as stored: one JSON array per batch and topic, idle partitions included."""
    recs = _with_batch_time(records(spark, root, "log_append_time"))
    return L.ledger_json(recs)


def _checkpoints(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CHECKPOINTS)


def _commit_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, COMMIT_LOG)


def ledger_ranges(spark: SparkSession, root: str) -> DataFrame:
    """The stored ranges flattened to one row per batch, topic and partition range."""
    return L.ledger_ranges(_checkpoints(spark, root))


def ledger_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Stored ledger rows that cannot be used, with the reason."""
    return L.quarantine_reasons(_checkpoints(spark, root))


def ledger_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Holes and overlaps between successive stored ranges of each partition."""
    elements = L.range_elements(_checkpoints(spark, root))
    pairs = successive_pairs(elements, ["topic", "partition"],
                             ["batch_time", "from_offset", "until_offset"],
                             F.floor(F.col("batch_time") / GAP_BUCKET_MS), distinct_rows=True)
    out = pairs.select("topic", "partition",
                       F.col("cur.batch_time").alias("batch_time"),
                       F.col("prev.until_offset").alias("prev_until"),
                       F.col("cur.from_offset").alias("from_offset"))
    return (out.where(F.col("from_offset") != F.col("prev_until"))
            .withColumn("kind", F.when(F.col("from_offset") > F.col("prev_until"), F.lit("gap"))
                        .otherwise(F.lit("overlap"))))


def commit_markers(spark: SparkSession, root: str) -> DataFrame:
    """The latest completed batch per topic."""
    return L.commit_markers(_commit_log(spark, root))


def committed_ranges(spark: SparkSession, root: str) -> DataFrame:
    """The stored ranges of each topic's marked batch."""
    return L.committed_ranges(_checkpoints(spark, root), _commit_log(spark, root))


def committed_range_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each committed range as the line ``topic:partition:from:until``."""
    ranges = L.committed_ranges(_checkpoints(spark, root), _commit_log(spark, root))
    return ranges.select(range_line("topic", "partition", "from_offset", "until_offset").alias("line"))


def resume_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Where each topic partition resumes after a restart."""
    return L.resume_positions(_checkpoints(spark, root), _commit_log(spark, root))


def uncommitted_batches(spark: SparkSession, root: str) -> DataFrame:
    """Ledger batches with no commit row, and whether they lie after the marker."""
    ck = _checkpoints(spark, root).select("topic", "batch_time").distinct()
    commits = _commit_log(spark, root).select("topic", "batch_time").distinct()
    markers = L.commit_markers(_commit_log(spark, root)).withColumnRenamed("batch_time", "marker")
    open_batches = ck.join(commits, ["topic", "batch_time"], "left_anti")
    return (open_batches.join(markers, "topic", "left")
            .select("topic", "batch_time",
                    (F.col("marker").isNull() | (F.col("batch_time") > F.col("marker"))).alias("after_marker")))


def starting_offsets_json(spark: SparkSession, root: str) -> DataFrame:
    """The topic reader's starting positions as one JSON object.

    Every partition seen for a subscribed topic is named; ``-2`` (earliest)
    stands where no position is saved. The object has one entry per topic
    partition, a size fixed by the topic configuration, so it is built in one row.
    """
    subscribed = read_table(spark, root, TOPICS).where(F.col("subscribed")).select("topic")
    parts = (topic_records(spark, root).select("topic", "partition").distinct()
             .join(subscribed, "topic", "left_semi"))
    positions = resume_offsets(spark, root)
    named = (parts.join(positions, ["topic", "partition"], "left")
             .select("topic", "partition", F.coalesce("offset", F.lit(EARLIEST)).alias("offset")))
    per_topic = named.groupBy("topic").agg(
        F.array_sort(F.collect_list(F.struct("partition", "offset"))).alias("ps"))
    inner = per_topic.select("topic", F.map_from_entries(F.transform(
        "ps", lambda p: F.struct(p["partition"].cast("string"), p["offset"]))).alias("m"))
    by_topic = F.array_sort(F.collect_list(F.struct("topic", "m")),
                            lambda a, b: F.when(a["topic"] < b["topic"], -1)
                            .when(a["topic"] > b["topic"], 1).otherwise(0))
    whole = inner.agg(F.map_from_entries(by_topic).alias("all"))
    return whole.select(F.to_json("all").alias("starting_offsets"))


def consumer_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition: log end, saved position and records still to read."""
    positions = resume_offsets(spark, root).withColumnRenamed("offset", "position")
    recs = records(spark, root)
    # One position per topic partition: broadcast to the records when small.
    joined = recs.join(positions, ["topic", "partition"], "left")
    unread = F.col("position").isNull() | (F.col("offset") >= F.col("position"))
    return joined.groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("log_end"),
        F.max("position").alias("position"),
        F.count_if(unread).alias("lag_records"))


def offset_lines_import(spark: SparkSession, root: str) -> DataFrame:
    """Exported ``topic:partition:<skipped>:offset`` lines parsed, malformed fields null."""
    lines = read_table(spark, root, OFFSET_LINES)
    topic, partition, offset = offset_line_fields("line")
    return lines.select("line", topic.alias("topic"), partition.alias("partition"), offset.alias("offset"))


def topic_source_resume(spark: SparkSession, root: str) -> DataFrame:
    """Records at or after their partition's saved position, payloads decoded.

    The positions are applied to the rows as they are read, before the
    de-duplicating shuffle.
    """
    positions = resume_offsets(spark, root)
    kept = from_positions(topic_records(spark, root), positions)
    return distinct_records(kept, decode_utf8("value").alias("line"))


def ledger_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Records below the resume position that no committed range covers.

    A restart resumes each partition at the greatest committed ``until``
    offset; a record below it that lies in no committed range was handed to no
    batch and is not read again, so its words are lost to the store. Per topic
    partition with a position: the position, the records below it, how many
    of them no committed range covers, and the least and greatest such offset.

    Coverage is a sweep, not a range join: each committed range adds +1 at its
    ``from`` offset and -1 at its ``until`` offset, and a record is covered when
    the running sum at its offset is positive. The running sum is computed per
    bucket of offsets with carried totals, so a hot partition is never one task.
    """
    checkpoints, commit_log = _checkpoints(spark, root), _commit_log(spark, root)
    positions = L.resume_positions(checkpoints, commit_log).withColumnRenamed("offset", "position")
    committed = (L.range_elements(checkpoints)
                 .join(L.commit_markers(commit_log)
                                          .select(F.col("topic").alias("row_topic"), F.col("batch_time").alias("marker")),
                       "row_topic")
                 .where(F.col("batch_time") <= F.col("marker"))
                 .where(F.col("from_offset") < F.col("until_offset"))
                 .select("topic", "partition", "from_offset", "until_offset").distinct())
    below = (records(spark, root).join(positions, ["topic", "partition"])
             .where(F.col("offset") < F.col("position")))
    events = (committed.select("topic", "partition", F.col("from_offset").alias("offset"),
                               F.lit(0).alias("kind"), F.lit(1).alias("delta"))
              .unionByName(committed.select("topic", "partition", F.col("until_offset").alias("offset"),
                                            F.lit(0).alias("kind"), F.lit(-1).alias("delta")))
              .unionByName(below.select("topic", "partition", "offset",
                                        F.lit(1).alias("kind"), F.lit(0).alias("delta"))))
    swept = bucketed_running_sum(events, ["topic", "partition"], ["offset", "kind"], "delta",
                                 F.floor(F.col("offset") / COVERAGE_BUCKET_OFFSETS), out="open_ranges")
    recs = swept.where(F.col("kind") == 1)
    lost = F.col("open_ranges") <= 0
    per_partition = recs.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records_below"),
        F.count_if(lost).alias("uncovered"),
        F.min(F.when(lost, F.col("offset"))).alias("first_uncovered"),
        F.max(F.when(lost, F.col("offset"))).alias("last_uncovered"))
    return (positions.join(per_partition, ["topic", "partition"], "left")
            .select("topic", "partition", "position",
                    F.coalesce("records_below", F.lit(0)).alias("records_below"),
                    F.coalesce("uncovered", F.lit(0)).alias("uncovered"),
                    "first_uncovered", "last_uncovered"))


def commit_latency(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Per topic: how long after its batch time each batch was marked complete.

    A batch's latency is its first commit's ``committed_at`` minus its batch
    time, in seconds; a batch committed again keeps its first commit. One row
    per topic: committed batches, batches committed more than once, the
    approximate median and 99th percentile latency (values that occur, rank
    error at most 1/accuracy) and the greatest latency.
    """
    commits = _commit_log(spark, root)
    first = commits.groupBy("topic", "batch_time").agg(
        F.min("committed_at").alias("committed_at"), F.count(F.lit(1)).alias("commits"))
    latency = (F.unix_micros("committed_at") - F.col("batch_time") * 1000) / 1e6
    per_batch = first.select("topic", "commits", latency.alias("latency_s"))
    q = F.percentile_approx("latency_s", [0.5, 0.99], accuracy)
    stats = per_batch.groupBy("topic").agg(
        F.count(F.lit(1)).alias("batches"),
        F.count_if(F.col("commits") > 1).alias("recommitted"),
        q.alias("q"),
        F.max("latency_s").alias("max_latency_s"))
    return stats.select("topic", "batches", "recommitted",
                        F.col("q")[0].alias("p50_latency_s"), F.col("q")[1].alias("p99_latency_s"),
                        "max_latency_s")
