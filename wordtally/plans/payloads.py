"""Word statistics over topic payloads.

Every job reads the landed ``topic_records``, keeps one row per record id,
decodes the payload as UTF-8 and takes its words: maximal runs of ASCII letters
and digits, case kept. JSON payloads are tokenised as text.

Plan shape of the word count: Parquet scan of (topic, partition, offset, value)
-> hash distinct (one shuffle, which also spreads the single-file input over all
cores) -> decode, extract, explode -> partial count -> shuffle by word -> final
count. Hot words are absorbed by the partial count before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.clock import batch_time_ms, utc_date
from ..functions.records import (json_key, legacy_record_json, protobuf_bytes, record_json,
                                 record_key, to_int32)
from ..functions.text import ascii_words, decode_utf8
from ..operators.batches import partial_batch_counts
from ..operators.ranking import top_k_with_ties
from ..operators.summaries import frequency_summaries, frequent_words, vocabulary_summaries
from ..operators.summaries import vocabulary_overlap as overlap
from ..operators.time_blocks import block_counts, range_counts
from ..operators.words import count_words, initial_stats, payload_words
from ..session import new_run_dir
from ..sources.topics import records, topic_records, word_parts

# DuckDB fragments of the oracle queries. A blob cast to VARCHAR shows every
# non-ASCII or control byte, and quote and backslash, as \xHH; none of those is
# a word character, so blanking the escapes leaves exactly the words of the
# UTF-8 decoded payload.
DISTINCT_RECORDS_SQL = """
SELECT DISTINCT topic, "partition", "offset", key, value, "timestamp", timestamp_type, log_append_time
FROM topic_records"""
WORDS_OF_VALUE_SQL = r"""regexp_extract_all(regexp_replace(value::VARCHAR, '\\x[0-9A-F]{2}', ' ', 'g'), '[A-Za-z0-9]+')"""

WORD_COUNT_SQL = f"""
WITH recs AS ({DISTINCT_RECORDS_SQL}),
words AS (SELECT unnest({WORDS_OF_VALUE_SQL}) AS word FROM recs)
SELECT word, count(*)::BIGINT AS "count" FROM words GROUP BY word"""

WORD_COUNT_PER_TOPIC_SQL = f"""
WITH recs AS ({DISTINCT_RECORDS_SQL}),
words AS (SELECT topic, unnest({WORDS_OF_VALUE_SQL}) AS word FROM recs)
SELECT topic, word, count(*)::BIGINT AS "count" FROM words GROUP BY topic, word"""

DISTINCT_WORDS_PER_TOPIC_SQL = f"""
WITH recs AS ({DISTINCT_RECORDS_SQL}),
words AS (SELECT topic, unnest({WORDS_OF_VALUE_SQL}) AS word FROM recs),
per_topic AS (SELECT topic, count(*)::BIGINT AS words, count(DISTINCT word)::BIGINT AS distinct_words
              FROM words GROUP BY topic)
SELECT r.topic, count(*)::BIGINT AS records, coalesce(any_value(p.words), 0)::BIGINT AS words,
       coalesce(any_value(p.distinct_words), 0)::BIGINT AS distinct_words
FROM recs r LEFT JOIN per_topic p ON r.topic = p.topic GROUP BY r.topic"""

INITIAL_STATS_SQL = f"""
WITH wc AS ({WORD_COUNT_SQL})
SELECT substr(word, 1, 1) AS initial, count(*)::BIGINT AS n_words, sum("count")::DOUBLE AS total
FROM wc GROUP BY initial"""

INITIAL_STATS_PER_TOPIC_SQL = f"""
WITH wc AS ({WORD_COUNT_PER_TOPIC_SQL})
SELECT topic, substr(word, 1, 1) AS initial, count(*)::BIGINT AS n_words, sum("count")::DOUBLE AS total
FROM wc GROUP BY topic, initial"""

WORD_LENGTH_HISTOGRAM_SQL = f"""
WITH wc AS ({WORD_COUNT_SQL})
SELECT length(word)::INTEGER AS length, count(*)::BIGINT AS distinct_words, sum("count")::BIGINT AS occurrences
FROM wc GROUP BY 1"""

TOP_WORDS_SQL = f"""
WITH wc AS ({WORD_COUNT_SQL}),
ranked AS (SELECT word, "count", (rank() OVER (ORDER BY "count" DESC))::INTEGER AS rank FROM wc)
SELECT * FROM ranked WHERE rank <= 100"""

WORD_RECORDS_SQL = f"""
WITH wc AS ({WORD_COUNT_SQL})
SELECT word, "count"::INTEGER AS "count" FROM wc"""

JSON_EXPORT_SQL = f"""
WITH wc AS ({WORD_COUNT_SQL})
SELECT word, "count", '{{"word":"' || word || '","count":' || "count" || '}}' AS record_json FROM wc"""

RECORD_KEYS_SQL = f"""
WITH wc AS ({WORD_COUNT_SQL})
SELECT word, './output/word_' || word AS record_key, './output/word_' || word || '.txt' AS json_key FROM wc"""



def _payload_records(spark: SparkSession, root: str) -> DataFrame:
    return records(spark, root, "value")


def word_count(spark: SparkSession, root: str) -> DataFrame:
    """Case-sensitive counts of ASCII letter-digit words over all payloads."""
    return count_words(payload_words(_payload_records(spark, root)))


def word_count_per_topic(spark: SparkSession, root: str) -> DataFrame:
    """Word counts of the payloads of each topic."""
    return count_words(payload_words(_payload_records(spark, root), "topic"), "topic")


def distinct_words_per_topic(spark: SparkSession, root: str) -> DataFrame:
    """Per topic: records (null values included), word occurrences, distinct words."""
    recs = _payload_records(spark, root)
    per_topic_words = (count_words(payload_words(recs, "topic"), "topic")
                       .groupBy("topic")
                       .agg(F.sum("count").alias("words"), F.count(F.lit(1)).alias("distinct_words")))
    per_topic_records = recs.groupBy("topic").agg(F.count(F.lit(1)).alias("records"))
    return (per_topic_records.join(per_topic_words, "topic", "left")
            .select("topic", "records",
                    F.coalesce("words", F.lit(0)).cast("bigint").alias("words"),
                    F.coalesce("distinct_words", F.lit(0)).cast("bigint").alias("distinct_words")))


def initial_stats_of_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Per first code point: distinct words starting with it and their total count."""
    return initial_stats(word_count(spark, root))


def initial_stats_per_topic(spark: SparkSession, root: str) -> DataFrame:
    """Per topic and first code point: distinct words and their total count."""
    return initial_stats(word_count_per_topic(spark, root), "topic")


def console_lines(spark: SparkSession, root: str) -> DataFrame:
    """First-letter statistics printed as ``(initial,(n_words,total))``.

    The double prints in its shortest round-trip form, ``2.0`` below 10^7 and
    ``1.2345678E7`` from there on, which is Spark's double-to-string cast.
    """
    stats = initial_stats_of_payloads(spark, root)
    return stats.select(F.concat(F.lit("("), F.col("initial"), F.lit(",("),
                                 F.col("n_words").cast("string"), F.lit(","),
                                 F.col("total").cast("string"), F.lit("))")).alias("line"))


def top_words(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words, ties at the boundary all kept."""
    return top_k_with_ties(word_count(spark, root), "count", k).select("word", "count", "rank")


def word_length_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Per word length in characters: distinct words and their occurrences."""
    return (word_count(spark, root)
            .groupBy(F.length("word").cast("int").alias("length"))
            .agg(F.count(F.lit(1)).alias("distinct_words"), F.sum("count").alias("occurrences")))


def heavy_hitters(spark: SparkSession, root: str, share: float = 0.001) -> DataFrame:
    """Words making up at least ``share`` of all word occurrences, with estimated counts.

    Each topic's words go into a summary of fixed size, and the summaries are merged, so no word
    list is shuffled. An estimate is at most 0.02 % of all occurrences too high and never too low.
    """
    return frequent_words(frequency_summaries(payload_words(_payload_records(spark, root), "topic"), "topic"), share)


def vocabulary_overlap(spark: SparkSession, root: str, first_day: str = "2026-03-03", last_day: str = "2026-03-05") -> DataFrame:
    """How many words each two topics share over some days (UTC, both included).

    The summaries of all topics and days are stored once; the answer reads those of the days asked for.
    """
    path = new_run_dir(spark, "vocabulary_summaries")
    recs = records(spark, root, "value", utc_date("log_append_time").alias("day"))
    vocabulary_summaries(payload_words(recs, "topic", "day"), "topic", "day").write.parquet(path)
    return overlap(spark.read.parquet(path).where(F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))),
                   "topic")


def range_word_counts(spark: SparkSession, root: str, ranges: tuple[tuple[str, str], ...] = (
        ("2026-03-03 07:13", "2026-03-05 18:41"), ("2026-03-05 18:41", "2026-03-06 00:02"),
        ("2026-03-03 07:13", "2026-03-06 00:02"))) -> DataFrame:
    """Word counts of any ranges of time (UTC, end excluded), by time of arrival.

    Counts are stored once in time blocks; each range is added up from few of them.
    """
    path = new_run_dir(spark, "block_counts")
    raw = topic_records(spark, root).withColumn("batch_time", batch_time_ms("log_append_time"))
    parts = word_parts(raw)
    (block_counts(partial_batch_counts(raw, parts), parts).sortWithinPartitions("level", "block", "word")
     .write.partitionBy("level").parquet(path))
    spans = [tuple(int(dt.datetime.fromisoformat(t).replace(tzinfo=dt.timezone.utc).timestamp()) * 1000 for t in r) for r in ranges]
    return range_counts(spark.read.parquet(path), spans).select(
        F.timestamp_millis("range_start").alias("range_start"), F.timestamp_millis("range_end").alias("range_end"), "word", "count")


def approx_distinct_words(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct words of each topic.

    Sketches are built per task and merged, so no word list is shuffled; the
    estimate is deterministic for the same input.
    """
    words = payload_words(_payload_records(spark, root), "topic")
    return words.groupBy("topic").agg(
        F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words_est"))


def approx_distinct_keys(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct non-null message keys per topic and UTC day."""
    recs = records(spark, root, "key", "log_append_time")
    return (recs.where(F.col("key").isNotNull())
            .groupBy("topic", utc_date("log_append_time").alias("day"))
            .agg(F.approx_count_distinct("key", rsd).cast("double").alias("keys_est")))


def token_count_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of words per message, per topic.

    ``percentile_approx`` returns values that occur in the data, with a rank
    error of at most 1/accuracy, and merges per-task sketches.
    """
    sizes = records(spark, root, F.when(F.col("value").isNotNull(), F.size(ascii_words(decode_utf8("value")))).alias("n")) \
        .where(F.col("n").isNotNull())
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return (sizes.groupBy("topic").agg(q.alias("q"))
            .select("topic", *[F.col("q")[i].cast("double").alias(name)
                               for i, name in enumerate(["p50", "p90", "p99"])]))


def word_records(spark: SparkSession, root: str) -> DataFrame:
    """Word counts as typed store records; a count beyond 32 bits fails the job."""
    return word_count(spark, root).select("word", to_int32("count").alias("count"))


def protobuf_export(spark: SparkSession, root: str) -> DataFrame:
    """Store each word record as protobuf bytes in a binary column; return them as upper-case hex."""
    out_dir = new_run_dir(spark, "protobuf_export")
    word_records(spark, root).withColumn("record", protobuf_bytes("word", "count")).write.parquet(out_dir)
    return spark.read.parquet(out_dir).select("word", "count", F.hex("record").alias("record_hex"))


def json_export(spark: SparkSession, root: str) -> DataFrame:
    """Each word record as compact JSON ``{"word":...,"count":...}``."""
    counts = word_count(spark, root)
    return counts.select("word", "count", record_json("word", "count").alias("record_json"))


def json_export_legacy(spark: SparkSession, root: str) -> DataFrame:
    """Each word record in the legacy wide JSON layout."""
    recs = word_records(spark, root)
    return recs.select("word", "count", legacy_record_json("word", "count").alias("record_json"))


def record_keys(spark: SparkSession, root: str, key_root: str = "./output",
                name: str = "word") -> DataFrame:
    """The store keys of each word's protobuf and JSON entries."""
    counts = word_count(spark, root)
    return counts.select("word", record_key("word", key_root, name).alias("record_key"),
                         json_key("word", key_root, name).alias("json_key"))
