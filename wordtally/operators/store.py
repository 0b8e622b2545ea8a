"""The keyed word store: latest entry per word, merged batch by batch.

The store keeps, for each word, the count of the latest batch that held it,
not a running total: a later batch replaces a word's entry and words absent
from a batch keep theirs. Instead of overwriting one entry per word in place,
writes are appended as rows ``(word, count, batch_time, ...)`` and the current
state is the row with the greatest ``batch_time`` per word. Merging is then
idempotent (writing a batch twice changes nothing) and never removes a word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.records import protobuf_hex, record_json, record_key, to_int32

# Priority of an entry among equal batch times: a new entry beats a stored one.
STORED, NEW = 0, 1


def latest_stored_entries(stored: DataFrame) -> DataFrame:
    """Per word (empty word included), the stored row with the greatest batch_time,
    then written_at, then count, then record_json, then record."""
    order = F.struct("batch_time", "written_at", "count", "record_json", "record")
    cols = F.struct("count", "batch_time", "written_at", "record", "record_json")
    latest = stored.groupBy("word").agg(F.max_by(cols, order).alias("e"))
    return latest.select("word", "e.*")


def batch_word_counts(words: DataFrame) -> DataFrame:
    """Per batch_time and word, the word's occurrences in that batch."""
    return words.groupBy("batch_time", "word").agg(F.count(F.lit(1)).alias("count"))


def entry_order(batch_time: str = "batch_time", src: str = "src"):
    """One long that orders entries by batch time, then source (new after stored).

    Packing the pair keeps the aggregation buffers fixed-width, so the merge
    runs as a hash aggregation rather than a sort-based one.
    """
    return F.col(batch_time) * 2 + F.col(src)


def merge_entries(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Current entry per word from stored entries and new per-batch counts.

    ``stored`` and ``new`` have ``word, count, batch_time``. Per word the entry
    with the greatest batch_time wins; a new entry beats a stored one of equal
    batch_time. The count is the 32-bit record count; a larger count fails.
    """
    candidates = (stored.select("word", "count", "batch_time", F.lit(STORED).alias("src"))
                  .unionByName(new.select("word", "count", "batch_time", F.lit(NEW).alias("src"))))
    best = (candidates.withColumn("_order", entry_order())
            .groupBy("word").agg(F.max_by("count", "_order").alias("count"),
                                 F.max("_order").alias("_order")))
    return best.select("word", to_int32("count").alias("count"),
                       F.shiftright("_order", 1).alias("batch_time"))


def with_record_encodings(entries: DataFrame, key_root: str = "./output", name: str = "word") -> DataFrame:
    """Add the protobuf hex, the compact JSON and the store key of each entry."""
    return entries.select(
        "word", "count", "batch_time",
        protobuf_hex("word", "count").alias("record_hex"),
        record_json("word", "count").alias("record_json"),
        record_key("word", key_root, name).alias("record_key"))
