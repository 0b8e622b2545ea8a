"""Jobs over what the messages say: written text only, and words in sudden use."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.clock import HOUR_US, hour_start
from ..functions.messages import fields_of_messages, with_message_texts
from ..functions.text import decode_utf8
from ..operators import templates
from ..operators.words import count_words, explode_words, payload_words
from ..session import new_run_dir
from ..sources.tables import TOPICS, read_table
from ..sources.topics import records, topic_records
from .payloads import WORDS_OF_VALUE_SQL

TEXT_FIELDS = ("text", "title", "subject", "body")

WORD_BURSTS_SQL = f"""
WITH r AS (SELECT DISTINCT topic, "partition", "offset", value, log_append_time FROM topic_records),
w AS (SELECT epoch_us(log_append_time) // 3600000000 AS h,
             unnest({WORDS_OF_VALUE_SQL}) AS word
      FROM r),
c AS (SELECT h, word, count(*) AS "count" FROM w GROUP BY ALL),
p AS (SELECT *, coalesce(sum("count") OVER (PARTITION BY word ORDER BY h
                RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING), 0)::BIGINT AS previous FROM c)
SELECT make_timestamp(h * 3600000000) AS hour_start, word, "count", previous,
       CASE WHEN previous > 0 THEN "count" / (previous / 24) END AS ratio
FROM p
WHERE "count" >= 10 AND "count" * 24 >= 3 * previous
  AND h >= (SELECT min(epoch_us(log_append_time) // 3600000000) + 24 FROM topic_records)"""


def message_text_word_count(spark: SparkSession, root: str, fields: tuple[str, ...] = TEXT_FIELDS,
                            out_dir: str | None = None) -> DataFrame:
    """Words in the text fields of JSON messages, counted per topic.

    The messages are read once and stored under ``out_dir`` (a new run folder by default):
    texts under ``readable=true``, and messages that are no JSON object, with their bytes,
    under ``readable=false`` for whoever has to look into them.
    """
    out_dir = out_dir or new_run_dir(spark, "message_texts")
    json_topics = read_table(spark, root, TOPICS).where("payload_format = 'json'").select("topic")
    values = records(spark, root, "value").where("value is not null").join(json_topics, "topic", "left_semi")
    readable = F.col("texts").isNotNull()
    (with_message_texts(values, fields)
     .select("topic", "partition", "offset", F.when(~readable, F.col("value")).alias("value"), "texts",
             readable.alias("readable"))
     .write.partitionBy("readable").parquet(out_dir))
    texts = (spark.read.schema("topic string, texts array<string>, readable boolean").parquet(out_dir)
             .where("readable").select("topic", F.explode("texts").alias("text")))
    return count_words(explode_words(texts, "text", "topic"), "topic")


def word_bursts(spark: SparkSession, root: str, min_count: int = 10, factor: int = 3) -> DataFrame:
    """Words that occur far more often in an hour than during the 24 hours before it.

    A word bursts with at least ``min_count`` occurrences and ``factor`` times its hourly mean
    of the day before. The first 24 hours of the data have no full day before them and
    are left out. Words are counted per hour first, so a window holds one row per hour.
    """
    recs = records(spark, root, "value", hour_start("log_append_time").alias("hour_start"))
    counts = count_words(payload_words(recs, "hour_start"), "hour_start") \
        .withColumn("_hour", F.expr(f"unix_micros(hour_start) div {HOUR_US}"))
    day_before = Window.partitionBy("word").orderBy("_hour").rangeBetween(-24, -1)
    previous = F.coalesce(F.sum("count").over(day_before), F.lit(0)).alias("previous")
    first = topic_records(spark, root).agg(F.min(F.unix_micros(hour_start("log_append_time")))).scalar()
    return (counts.select("hour_start", "word", "count", previous)
            .where((F.col("count") >= min_count) & (F.col("count") * 24 >= F.col("previous") * factor)
                   & (F.unix_micros("hour_start") >= first + 24 * HOUR_US))
            .withColumn("ratio", F.when(F.col("previous") > 0, F.col("count") / (F.col("previous") / 24))))


def line_templates(spark: SparkSession, root: str, share: str = "0.1") -> DataFrame:
    """Recurring shapes of each topic's lines; a token is part of the shape if ``share`` of the lines have it there."""
    lines = records(spark, root, "value").where("value is not null").select("topic", decode_utf8("value").alias("line"))
    return templates.line_templates(lines, "topic", "line", Decimal(share))


def message_schema(spark: SparkSession, root: str) -> DataFrame:
    """Fields and types of the JSON messages of each topic: how many messages have them, first and last arrival."""
    json_topics = read_table(spark, root, TOPICS).where("payload_format = 'json'").select("topic")
    found = fields_of_messages(records(spark, root, "value", "log_append_time").join(json_topics, "topic", "left_semi"))
    return found.groupBy("topic", "field", "type").agg(
        F.count("*").alias("messages"), F.min("log_append_time").alias("first_append"), F.max("log_append_time").alias("last_append"))
