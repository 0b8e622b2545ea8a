"""Word extraction and counting over decoded payloads and text lines.

Counting is ``explode`` followed by ``groupBy().count()``: Spark aggregates each
partition's words before the shuffle (map-side combine), so a word that makes up
a large share of the text costs one row per task, not one per occurrence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import ascii_words, decode_utf8, first_code_point


def payload_lines(records: DataFrame, *keep: str | Column) -> DataFrame:
    """Records with ``line``, the payload decoded as UTF-8 (null for null)."""
    return records.select(*keep, decode_utf8("value").alias("line"))


def explode_words(df: DataFrame, text: str | Column, *keep: str | Column) -> DataFrame:
    """One row per word occurrence of ``text``, with the ``keep`` columns."""
    return df.select(*keep, F.explode(ascii_words(text)).alias("word"))


def payload_words(records: DataFrame, *keep: str | Column) -> DataFrame:
    """One row per word occurrence in the decoded payloads of ``records``."""
    return explode_words(records, decode_utf8("value"), *keep)


def count_words(words: DataFrame, *group: str) -> DataFrame:
    """``group`` columns, word and its number of occurrences (bigint)."""
    return words.groupBy(*group, "word").agg(F.count(F.lit(1)).alias("count"))


def initial_stats(word_counts: DataFrame, *group: str) -> DataFrame:
    """Per initial (first code point): distinct words and the sum of their counts.

    The sum is a double; no average is taken.
    """
    return (word_counts.groupBy(*group, first_code_point("word").alias("initial"))
            .agg(F.count(F.lit(1)).alias("n_words"),
                 F.sum("count").cast("double").alias("total")))
