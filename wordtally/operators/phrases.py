"""Words that belong together: phrases of neighbours, and the terms that set a text apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import ascii_words


def neighbour_counts(lines: DataFrame, line: str) -> DataFrame:
    """How often each word is followed by each other word within a line."""
    words = lines.select(ascii_words(line).alias("words")).where(F.size("words") >= 2)
    follows = F.zip_with(F.slice("words", F.lit(1), F.size("words") - 1), F.slice("words", F.lit(2), F.size("words") - 1),
                         lambda a, b: F.struct(a.alias("first"), b.alias("second")))
    return words.select(F.inline(follows)).groupBy("first", "second").agg(F.count("*").alias("count"))


def phrases(pairs: DataFrame, min_count: int = 5, min_score: float = 10.83) -> DataFrame:
    """Pairs (first, second, count) that occur together more often than chance explains.

    The score is the log-likelihood ratio of the pair's two-by-two table; 10.83 is exceeded by
    chance once in a thousand. Only pairs of ``min_count`` and more meet the words' totals, so
    the many rare pairs take part in sums only.
    """
    firsts = pairs.groupBy("first").agg(F.sum("count").alias("a"))
    seconds = pairs.groupBy("second").agg(F.sum("count").alias("b"))
    total = pairs.agg(F.sum("count").alias("n")).scalar()
    k, a, b, n = (F.col(c).cast("double") for c in ("count", "a", "b", "n"))

    def part(observed: Column, expected: Column) -> Column:
        return F.when(observed > 0, observed * F.ln(observed / expected)).otherwise(0.0)

    score = 2 * (part(k, a * b / n) + part(a - k, a * (n - b) / n) + part(b - k, (n - a) * b / n)
                 + part(n - a - b + k, (n - a) * (n - b) / n))

    def exact(name: str) -> Column:
        return F.col(name).cast("decimal(19,0)")

    return (pairs.where(F.col("count") >= min_count).join(firsts, "first").join(seconds, "second")
            .withColumn("n", total).where(exact("count") * exact("n") > exact("a") * exact("b"))
            .select("first", "second", "count", score.alias("score")).where(F.col("score") >= min_score))


def key_terms(counts: DataFrame, groups: DataFrame, group: str, k: int = 10) -> DataFrame:
    """The ``k`` words of each group that set it apart, ranked by count times ln(groups / groups with the word).

    ``counts`` has one row per group and word, ``groups`` at least one per group. Spark cuts each task's
    rows to the first ``k`` of a group before they are shuffled.
    """
    holders = counts.groupBy("word").agg(F.count("*").alias("holders"))
    n_groups = groups.select(group).distinct().agg(F.count("*")).scalar()
    scored = (counts.join(holders, "word")
              .select(group, "word", "count", F.round(F.col("count") * F.ln(n_groups / F.col("holders")), 6).alias("score"))
              .where("score > 0"))
    best_first = Window.partitionBy(group).orderBy(F.desc("score"), "word")
    return (scored.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
            .select(group, "rank", "word", "count", "score"))
