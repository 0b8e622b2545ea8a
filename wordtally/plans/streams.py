"""Streaming jobs over the topics, run over the landed records as a file stream.

Each function starts a Structured Streaming query on ``topic_records`` under
the declared record schema, lets it process what is available, and returns the
job's output table. The working folders (checkpoint, ledger, store) go under the
session's checkpoint folder, one new folder per run. Against a broker, the same
jobs take ``sources.topics.read_kafka_stream`` as their input and a 60-second
processing-time trigger.

A record's batch is the minute of its broker append time: for a consumer that
keeps up, the micro-batch that reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.clock import batch_time_ms, hour_start
from ..functions.text import decode_utf8
from ..operators import batches as B
from ..operators.event_time import watermarked_window_counts
from ..operators.ledger import ranges_of_records, resume_positions
from ..operators.ranking import top_k_with_ties
from ..operators.store import latest_stored_entries
from ..operators.words import count_words, payload_words
from ..session import new_run_dir
from ..sources.tables import CHECKPOINTS, COMMIT_LOG, STORED_WORDS, read_table
from ..sources.topics import (RECORD_ID, distinct_records, from_positions, landed_records_path,
                              read_landed_stream, records, subscribed_topics, topic_records)
from ..streaming.latest import LatestMessages
from ..streaming.per_batch import PerBatchJob
from ..streaming.word_store import WordStoreJob
from .payloads import WORDS_OF_VALUE_SQL

BATCH_WORD_COUNT_SQL = f"""
WITH r AS (SELECT DISTINCT topic, "partition", "offset", value, log_append_time FROM topic_records),
w AS (SELECT (epoch_us(log_append_time) // 60000000) * 60000 AS batch_time,
             unnest({WORDS_OF_VALUE_SQL}) AS word
      FROM r)
SELECT batch_time, word, count(*)::BIGINT AS "count" FROM w GROUP BY ALL"""


# Files of landed records that one micro-batch reads at most.
FILES_PER_BATCH = 200


def _landed_stream(spark: SparkSession, root: str, topics: list[str] | None = None) -> DataFrame:
    return read_landed_stream(spark, landed_records_path(root), FILES_PER_BATCH, topics)


def _per_batch(spark: SparkSession, root: str, name: str, compute) -> DataFrame:
    schema = compute(topic_records(spark, root)).schema
    job = PerBatchJob(new_run_dir(spark, name), compute, schema)
    job.run_available(_landed_stream(spark, root))
    return job.result(spark)


def batch_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Word counts of each minute batch on its own, written batch by batch."""
    return _per_batch(spark, root, "batch_word_count", B.batch_word_count)


def batch_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per batch: records, null payloads, word occurrences and distinct words."""
    return _per_batch(spark, root, "batch_totals", B.batch_totals)


def top_words_per_batch(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent words of each batch, ties kept."""
    return _per_batch(spark, root, "top_words_per_batch", lambda raw: B.top_words_per_batch(raw, k))


def keyword_hits_per_batch(spark: SparkSession, root: str, keyword: str = "error") -> DataFrame:
    """Per batch and topic, the records mentioning ``keyword``, ignoring case."""
    return _per_batch(spark, root, "keyword_hits_per_batch", lambda raw: B.keyword_hits(raw, keyword))


def word_first_last_seen(spark: SparkSession, root: str) -> DataFrame:
    """Per word: first and last batch holding it and the number of such batches."""
    counts = batch_word_count(spark, root)
    return counts.groupBy("word").agg(F.min("batch_time").alias("first_batch_time"),
                                      F.max("batch_time").alias("last_batch_time"),
                                      F.count(F.lit(1)).alias("batches"))


def running_word_totals(spark: SparkSession, root: str) -> DataFrame:
    """Each word's total over all batches and the last batch that holds it.

    Sums the per-minute counts that the stream keeps, so what is stored grows with words
    and minutes, not with records, and survives a restart.
    """
    counts = batch_word_count(spark, root)
    return counts.groupBy("word").agg(F.sum("count").alias("total"), F.max("batch_time").alias("last_batch_time"))


def topic_source(spark: SparkSession, root: str, topics: list[str] | None = None) -> DataFrame:
    """Records of the listed topics (default: the subscribed ones) as decoded payload lines.

    Read from the earliest offset as a stream under the record schema; copies of
    a record give one row.
    """
    topics = topics if topics is not None else subscribed_topics(spark, root)

    def lines(raw: DataFrame) -> DataFrame:
        return distinct_records(raw, decode_utf8("value").alias("line"))

    schema = lines(topic_records(spark, root)).schema
    job = PerBatchJob(new_run_dir(spark, "topic_source"), lines, schema, keys=tuple(RECORD_ID))
    job.run_available(_landed_stream(spark, root, topics))
    return job.result(spark)


def stream_word_store(spark: SparkSession, root: str, topics: list[str] | None = None,
                      key_root: str = "./output", name: str = "word") -> DataFrame:
    """The streaming word-count job from the earliest offsets into an empty store.

    Returns the store: per word the count of its latest batch, with its protobuf
    hex, JSON text and store key.
    """
    topics = topics if topics is not None else subscribed_topics(spark, root)
    job = WordStoreJob(new_run_dir(spark, "stream_word_store"))
    job.run_available(_landed_stream(spark, root, topics))
    return job.current_records(spark, key_root, name)


def stream_resume_word_store(spark: SparkSession, root: str) -> DataFrame:
    """Restart from the saved ledger into the existing store.

    Positions come from the stored ledger and commit log; each partition is read
    from its position (all of it when none is saved), and the batch counts of
    the remaining records are upserted into the store loaded from its history.
    The resumed batches get epochs above the loaded store, so they overwrite
    nothing written before.
    """
    positions = resume_positions(read_table(spark, root, CHECKPOINTS), read_table(spark, root, COMMIT_LOG))
    job = WordStoreJob(new_run_dir(spark, "stream_resume_word_store"), epoch_base=1)
    job.seed_store(latest_stored_entries(read_table(spark, root, STORED_WORDS)), epoch=0)
    job.run_available(from_positions(_landed_stream(spark, root), positions))
    return job.current_entries(spark)


def stream_restart_own_ledger(spark: SparkSession, root: str, stop_time: int = 1_772_668_800_000) -> DataFrame:
    """Stop the word-count stream, lose its checkpoint, and go on from the job's own ledger.

    The first run commits all batches before ``stop_time`` (epoch ms) and breaks off in the next one,
    after its ledger row and words are written and before it is committed. The second run has a
    checkpoint of its own. It starts each partition where the committed ranges end, so it does the
    broken batch again, in an epoch above all that the first run wrote. Returns what committed
    batches wrote, with the run that did.
    """
    folder = new_run_dir(spark, "stream_restart_own_ledger")
    topics = subscribed_topics(spark, root)
    minute = batch_time_ms("log_append_time")
    first = WordStoreJob(folder, run=1)
    first.run_available(_landed_stream(spark, root, topics).where(minute < stop_time))
    rest = topic_records(spark, root).where(F.col("topic").isin(topics) & (minute >= stop_time))
    next_batch = rest.agg(F.min(minute)).first()[0]
    if next_batch is not None:
        _, broken = first.resume_point(spark)
        first.handle(rest.where(minute == next_batch), broken, commit=False)

    starts, base = first.resume_point(spark)
    positions = spark.createDataFrame([(t, int(p), o) for t, ends in starts.items() for p, o in ends.items()],
                                      "topic string, partition int, offset long")
    second = WordStoreJob(folder, epoch_base=base, run=2)
    second.run_available(from_positions(_landed_stream(spark, root, topics), positions))
    return second.history(spark)


def ledger_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """The offset ranges that the streaming job's stored ledger texts name.

    Fails if they aren't the ranges of the records themselves.
    """
    topics = subscribed_topics(spark, root)
    job = WordStoreJob(new_run_dir(spark, "ledger_roundtrip"))
    job.run_available(_landed_stream(spark, root, topics))
    stored = job.ledger_rows(spark).where("from_offset < until_offset")
    recs = records(spark, root, batch_time_ms("log_append_time").alias("batch_time")).where(F.col("topic").isin(topics))
    direct = ranges_of_records(recs).select(*stored.columns)
    wrong = stored.exceptAll(direct).unionByName(direct.exceptAll(stored)).first()
    if wrong:
        raise ValueError(f"the stored ledger differs from the records at {wrong}")
    return stored


def hourly_top_words(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of every UTC hour of arrival, ties kept."""
    recs = records(spark, root, "value", hour_start("log_append_time").alias("hour_start"))
    counts = count_words(payload_words(recs, "hour_start"), "hour_start")
    return (top_k_with_ties(counts, "count", k, group=("hour_start",))
            .select("hour_start", "word", "count", "rank"))


def event_time_word_count(spark: SparkSession, root: str, delay_ms: int = 600_000) -> DataFrame:
    """Word counts per hour of producer time, behind a 10-minute watermark.

    The result the streaming job ``streaming.stateful.event_time_counts``
    reaches when each trigger reads one minute of arrivals, computed in one
    pass by ``operators.event_time.watermarked_window_counts``.
    """
    return watermarked_window_counts(topic_records(spark, root), delay_ms)


def latest_messages(spark: SparkSession, root: str) -> DataFrame:
    """The latest message per topic and key, kept from the stream; a message without value deletes its key."""
    job = LatestMessages(new_run_dir(spark, "latest_messages"))
    job.run_available(_landed_stream(spark, root))
    return job.current(spark).select("topic", F.hex("key").alias("key_hex"), F.hex("value").alias("value_hex"),
                                     "partition", "offset", "log_append_time")
