"""Many keywords looked for in one pass over the lines.

Testing each keyword on each line costs lines times keywords. Here each keyword is filed
under one run of ``GRAM`` characters that it contains. A text can only hold keywords
that are filed under one of its own runs, so a hash join finds the few to test.

A keyword without white space lies within one piece of the line between white space. Such keywords are
tested on the line's distinct pieces, which are short, and only the others on whole lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM = 5
# Keywords that are sent to all tasks together (about 50 MB); a longer list takes several passes.
KEYWORDS_AT_ONCE = 500_000
SPACE = r"\s+"


def grams(text: Column) -> Column:
    """All distinct runs of ``GRAM`` characters, overlapping ones too."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(?=(.{%d}))" % GRAM), F.lit(1)))


def filed_keywords(keywords: DataFrame) -> DataFrame:
    """Distinct lower-cased keywords, each with the run that the fewest keywords share."""
    words = keywords.select(F.lower("keyword").alias("keyword")).where(F.length("keyword") >= GRAM).distinct()
    runs = words.select("keyword", F.explode(grams(F.col("keyword"))).alias("gram"))
    shared = runs.groupBy("gram").agg(F.count("*").alias("sharing"))
    return (runs.join(shared, "gram").groupBy("keyword")
            .agg(F.min(F.struct("sharing", "gram")).alias("rarest")).select("keyword", "rarest.gram"))


def pieces(lines: DataFrame, *keep: str) -> DataFrame:
    """The distinct pieces of each line between white space that are long enough to hold a keyword."""
    return (lines.select(*keep, F.explode(F.array_distinct(F.split("line", SPACE))).alias("text"))
            .where(F.length("text") >= GRAM))


def mentions(lines: DataFrame, keywords: DataFrame, *keep: str) -> DataFrame:
    """One row per line and keyword that it contains, ignoring case: the ``keep`` columns and keyword.

    ``lines`` has ``line``, ``keywords`` has ``keyword``; the ``keep`` columns tell lines apart. Lines that are
    already partitioned by some of them aren't shuffled. Keywords of fewer than ``GRAM`` characters aren't
    looked for. Both sides are lower-cased by Unicode's default rules.
    """
    filed = filed_keywords(keywords).withColumn("spaced", F.col("keyword").rlike(SPACE)).persist()
    lower = lines.select(*keep, F.lower("line").alias("line"))
    texts = {False: pieces(lower, *keep), True: lower.withColumnRenamed("line", "text")}
    found = lower.select(*keep, F.col("line").alias("keyword")).limit(0)
    for spaced, n in filed.groupBy("spaced").count().collect():
        runs = texts[spaced].select("*", F.explode(grams(F.col("text"))).alias("gram"))
        passes = -(-n // KEYWORDS_AT_ONCE)
        for i in range(passes):
            some = filed.where((F.col("spaced") == spaced) & (F.pmod(F.xxhash64("keyword"), F.lit(passes)) == i))
            here = runs.join(F.broadcast(some.drop("spaced")), "gram").where(F.col("text").contains(F.col("keyword")))
            found = found.unionByName(here.select(*keep, "keyword").distinct())
    return found
