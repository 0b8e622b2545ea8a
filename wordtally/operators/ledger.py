"""The offset ledger: ranges read per batch, commit markers and resume positions.

The ledger is what lets a restarted stream resume: before a batch runs, the
range it reads from each topic partition is saved; after its writes succeed, a
commit row marks it complete. A restart reads from the greatest ``until`` offset
of the committed ranges. All tables here have one row per batch and topic
partition at most, far smaller than the records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.offsets import is_json_array, parse_ranges, usable_ranges

RANGE_COLUMNS = ["batch_time", "topic", "partition", "from_offset", "until_offset"]

# Records and ranges meet by blocks of 2**12 offsets.
BLOCK_BITS = 12


def ranges_of_records(recs: DataFrame) -> DataFrame:
    """Per batch, topic and partition: least offset and greatest offset + 1.

    ``recs`` holds distinct records with a ``batch_time`` column.
    """
    return recs.groupBy("batch_time", "topic", "partition").agg(
        F.min("offset").alias("from_offset"),
        (F.max("offset") + 1).alias("until_offset"))


def ranges_json(ranges: DataFrame) -> DataFrame:
    """``RANGE_COLUMNS`` rows in stored form: one JSON array per batch and topic."""
    entry = F.struct("partition", F.struct("topic", "partition", F.col("from_offset").alias("fromOffset"),
                                           F.col("until_offset").alias("untilOffset")).alias("r"))
    per_topic = ranges.groupBy("batch_time", "topic").agg(F.array_sort(F.collect_list(entry)).alias("rs"))
    return per_topic.select("batch_time", "topic", F.to_json(F.transform("rs", lambda x: x["r"])).alias("ranges"))


def range_elements(checkpoints: DataFrame) -> DataFrame:
    """One row per usable element of the stored ranges arrays.

    Columns: ``row_topic`` (the checkpoints row's topic) and ``RANGE_COLUMNS``
    taken from the element. Null, invalid or non-array text gives nothing; an
    element lacking a field or holding a non-integer offset is skipped.
    """
    elements = checkpoints.select("batch_time", F.col("topic").alias("row_topic"),
                                  F.explode(usable_ranges("ranges")).alias("r"))
    return elements.select("batch_time", "row_topic",
                           F.col("r.topic").alias("topic"),
                           F.col("r.partition").alias("partition"),
                           F.col("r.fromOffset").alias("from_offset"),
                           F.col("r.untilOffset").alias("until_offset"))


def ledger_ranges(checkpoints: DataFrame) -> DataFrame:
    """Distinct stored ranges, one row per batch, topic and partition range."""
    return range_elements(checkpoints).select(*RANGE_COLUMNS).distinct()


def commit_markers(commit_log: DataFrame) -> DataFrame:
    """Per topic, the greatest committed batch_time, whatever the commit order."""
    return commit_log.groupBy("topic").agg(F.max("batch_time").alias("batch_time"))


def _elements_with_marker(checkpoints: DataFrame, commit_log: DataFrame) -> DataFrame:
    markers = commit_markers(commit_log).select(F.col("topic").alias("row_topic"),
                                                F.col("batch_time").alias("marker"))
    return range_elements(checkpoints).join(markers, "row_topic")


def committed_ranges(checkpoints: DataFrame, commit_log: DataFrame) -> DataFrame:
    """Distinct ranges of each topic's marked batch; none without marker or ranges."""
    marked = _elements_with_marker(checkpoints, commit_log)
    return marked.where(F.col("batch_time") == F.col("marker")).select(*RANGE_COLUMNS).distinct()


def resume_positions(checkpoints: DataFrame, commit_log: DataFrame) -> DataFrame:
    """Per topic partition, the greatest ``until`` offset of ranges up to the marker.

    Batches after the marker were never committed and are read again. Looking at
    every committed batch, not only the marked one, keeps the last position of a
    partition that was idle in the marked batch. A topic without a marker gives
    no rows: start from the earliest offset.
    """
    marked = _elements_with_marker(checkpoints, commit_log)
    return (marked.where(F.col("batch_time") <= F.col("marker"))
            .groupBy("topic", "partition").agg(F.max("until_offset").alias("offset")))


def committed_batch_ranges(checkpoints: DataFrame, commit_log: DataFrame) -> DataFrame:
    """Distinct ranges of every batch that was committed for the range's topic."""
    commits = commit_log.select("topic", "batch_time").distinct()
    return ledger_ranges(checkpoints).join(commits, ["topic", "batch_time"], "left_semi")


def records_in_ranges(recs: DataFrame, ranges: DataFrame) -> DataFrame:
    """Each record with the ``batch_time`` of each range that holds it.

    Records meet only the ranges that touch their block of offsets, so a busy partition is
    spread over many keys. Ranges are first cut to the offsets that the partition has.
    """
    block = F.shiftright("offset", BLOCK_BITS)
    ends = recs.groupBy("topic", "partition").agg(F.min("offset").alias("_first"), F.max("offset").alias("_last"))
    cut = (ranges.join(ends, ["topic", "partition"])
           .withColumn("from_offset", F.greatest("from_offset", "_first"))
           .withColumn("until_offset", F.least("until_offset", F.col("_last") + 1))
           .where("from_offset < until_offset"))
    placed = cut.select(*RANGE_COLUMNS, F.explode(F.sequence(
        F.shiftright("from_offset", BLOCK_BITS), F.shiftright(F.col("until_offset") - 1, BLOCK_BITS))).alias("_block"))
    return (recs.withColumn("_block", block).join(placed, ["topic", "partition", "_block"])
            .where("offset >= from_offset and offset < until_offset").drop("_block", "from_offset", "until_offset"))


def quarantine_reasons(checkpoints: DataFrame) -> DataFrame:
    """checkpoints rows whose ranges cannot be used, one row per reason."""
    parsed = parse_ranges("ranges")
    n_elements = F.when(is_json_array("ranges"), F.json_array_length("ranges"))
    partitions = F.filter(F.transform(parsed, lambda r: r["partition"]), lambda p: p.isNotNull())
    repeated = F.size(partitions) > F.size(F.array_distinct(partitions))
    reasons = F.array_compact(F.array(
        F.when(F.col("ranges").isNull(), F.lit("null")),
        F.when(F.col("ranges").isNotNull() & n_elements.isNull(), F.lit("invalid_json")),
        F.when(n_elements == 0, F.lit("empty")),
        F.when(F.coalesce(repeated, F.lit(False)), F.lit("repeated_partition"))))
    return (checkpoints.select("file_key", "batch_time", "topic", F.explode(reasons).alias("reason"))
            .distinct())


def ledger_json(recs: DataFrame) -> DataFrame:
    """The ledger in stored form: per batch and topic, a JSON array of ranges.

    ``recs`` holds distinct records with ``batch_time``. Every batch (a minute
    holding any record) lists every partition seen for the topic; a partition
    idle in the batch gets ``from = until`` = its previous non-idle ``until``,
    or its least offset before its first records.
    """
    active = ranges_of_records(recs)
    batches = recs.select("batch_time").distinct()
    partitions = recs.groupBy("topic", "partition").agg(F.min("offset").alias("least"))
    # The ledger names each topic partition in each batch, so its size is
    # batches x partitions by definition. The partition list has one row per
    # topic partition, bounded by what a broker cluster can hold (some
    # hundred thousand partitions), so it is broadcast.
    grid = batches.crossJoin(F.broadcast(partitions))
    filled = grid.join(active, ["batch_time", "topic", "partition"], "left")
    # One row per batch in each window partition: bounded by the batch count.
    before = (Window.partitionBy("topic", "partition").orderBy("batch_time")
              .rowsBetween(Window.unboundedPreceding, -1))
    position = F.coalesce(F.last("until_offset", ignorenulls=True).over(before), F.col("least"))
    filled = (filled.withColumn("_pos", position)
              .select("batch_time", "topic", "partition",
                      F.coalesce("from_offset", "_pos").alias("from_offset"),
                      F.coalesce("until_offset", "_pos").alias("until_offset")))
    return ranges_json(filled).select(
        F.concat(F.col("batch_time").cast("string"), F.lit("_"), F.col("topic")).alias("file_key"),
        "batch_time", "topic", "ranges")
