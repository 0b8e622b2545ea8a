"""Small summaries of words that are kept, merged and asked instead of the words themselves.

Each is a Spark sketch of bounded size, built per task before any shuffle. Summaries of parts
(days, topics) merge into the summary of the whole, so a question about any combination of
parts reads a few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A frequency summary of so many words is off by at most 3.5 / 16384 of all occurrences, about 0.02 %.
TRACKED_WORDS = 10_000
# A vocabulary summary keeps 2 ** 14 hashes: a standard error below 1 %.
VOCABULARY_BITS = 14


def frequency_summaries(words: DataFrame, *group: str) -> DataFrame:
    """Per group: ``words``, the number of occurrences, and ``frequencies``, their summary."""
    return words.groupBy(*group).agg(
        F.count("word").alias("words"),
        F.expr(f"approx_top_k_accumulate(word, {TRACKED_WORDS})").alias("frequencies"))


def frequent_words(summaries: DataFrame, share: float) -> DataFrame:
    """Words that make up at least ``share`` of all occurrences in the summaries: word, est_count.

    Estimates are never too low. A word with less than half the share isn't returned if ``share`` is 0.1 % or more.
    """
    if share < 0.001:
        raise ValueError("summaries of this size tell shares of 0.1 % or more")
    # Grouped by a constant, because Spark can't merge the summaries of a partition without rows otherwise.
    whole = summaries.groupBy(F.lit(0).alias("all")).agg(F.expr(f"approx_top_k_combine(frequencies, {TRACKED_WORDS})").alias("frequencies"),
                          F.sum("words").alias("words"))
    found = whole.select("words", F.inline(F.expr(f"approx_top_k_estimate(frequencies, {TRACKED_WORDS})")))
    return (found.where(F.col("count") >= F.col("words") * (0.75 * share))
            .select(F.col("item").alias("word"), F.col("count").cast("double").alias("est_count")))


def vocabulary_summaries(words: DataFrame, *group: str) -> DataFrame:
    """Per group: ``vocabulary``, a summary of the distinct words."""
    return words.groupBy(*group).agg(F.expr(f"theta_sketch_agg(word, {VOCABULARY_BITS})").alias("vocabulary"))


def vocabulary_overlap(summaries: DataFrame, group: str) -> DataFrame:
    """For each two groups with words: estimated sizes of both vocabularies and of what they share.

    A group's summaries are merged first. The join is over one row per group.
    """
    merged = summaries.groupBy(group).agg(F.expr(f"theta_union_agg(vocabulary, {VOCABULARY_BITS})").alias("v"))
    size = merged.withColumn("est", F.expr("theta_sketch_estimate(v)").cast("double")).where("est > 0")
    a, b = (size.select(F.col(group).alias(f"{group}_{x}"), F.col("est").alias(f"est_{x}"), F.col("v").alias(f"v_{x}"))
            for x in "ab")
    return (a.join(b, F.col(f"{group}_a") < F.col(f"{group}_b"))
            .select(f"{group}_a", f"{group}_b", "est_a", "est_b",
                    F.expr("theta_sketch_estimate(theta_intersection(v_a, v_b))").cast("double").alias("est_common")))
