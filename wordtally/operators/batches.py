"""Per-batch statistics of topic records, shared by the stream and its batch twin.

Each function takes topic records (a micro-batch or the landed table), keeps
one row per record id and groups by ``batch_time``, the start of the record's
arrival minute in epoch milliseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.clock import batch_time_ms
from ..functions.text import contains_keyword, decode_utf8
from ..sources.topics import RECORD_ID, distinct_records
from .ranking import top_k_with_ties
from .store import batch_word_counts
from .words import count_words, payload_words

# Records of a batch meet by stretches of 2**10 offsets.
STRETCH_BITS = 10


def batch_records(raw: DataFrame, *columns) -> DataFrame:
    """Distinct records with ``batch_time`` and the given columns."""
    return distinct_records(raw, *columns, batch_time_ms("log_append_time").alias("batch_time"))


def batch_word_count(raw: DataFrame) -> DataFrame:
    """Per batch and word, the word's occurrences in the batch."""
    return batch_word_counts(payload_words(batch_records(raw, "value"), "batch_time"))


def partial_batch_counts(raw: DataFrame, parts: int, *keep: str) -> DataFrame:
    """Counts per ``batch_time``, stretch of offsets, ``keep`` columns and word, still to be added up.

    Records of a batch with neighbouring offsets are brought together, so their common words are
    added up before anything else is shuffled, and a busy batch is still spread over many tasks.
    """
    near = raw.select(*RECORD_ID, "value", "batch_time", *keep, F.shiftright("offset", STRETCH_BITS).alias("stretch"))
    recs = near.repartition(parts, "batch_time", "stretch").distinct()
    return count_words(payload_words(recs, "batch_time", "stretch", *keep), "batch_time", "stretch", *keep)


def batch_totals(raw: DataFrame) -> DataFrame:
    """Per batch: records, null payloads, word occurrences and distinct words."""
    recs = batch_records(raw, "value")
    per_batch = recs.groupBy("batch_time").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("value").isNull()).alias("null_values"))
    words = (batch_word_counts(payload_words(recs, "batch_time"))
             .groupBy("batch_time")
             .agg(F.sum("count").alias("words"), F.count(F.lit(1)).alias("distinct_words")))
    return (per_batch.join(words, "batch_time", "left")
            .select("batch_time", "records", "null_values",
                    F.coalesce("words", F.lit(0)).cast("bigint").alias("words"),
                    F.coalesce("distinct_words", F.lit(0)).cast("bigint").alias("distinct_words")))


def top_words_per_batch(raw: DataFrame, k: int = 5) -> DataFrame:
    """Per batch, the words whose count is at least the batch's k-th largest."""
    counts = batch_word_count(raw)
    return (top_k_with_ties(counts, "count", k, group=("batch_time",))
            .select("batch_time", "word", "count", "rank"))


def keyword_hits(raw: DataFrame, keyword: str = "error") -> DataFrame:
    """Per batch and topic, the records whose payload mentions ``keyword``."""
    recs = batch_records(raw, decode_utf8("value").alias("line"))
    return (recs.where(contains_keyword("line", keyword))
            .groupBy("batch_time", "topic").agg(F.count(F.lit(1)).alias("hits")))
