"""The word store laid out for looking up single words.

Entries lie in folders by a hash of the word, sorted by word, and each file has a Bloom filter of
its words. A lookup opens only the folders that its words hash to, and in them only the row
groups that may hold one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FOLDERS = 64
# Up to so many words are also pushed down to the files as a list.
PUSHED_WORDS = 1000


def _folder(word: Column | str) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(FOLDERS)).cast("int")


class WordLookup:
    """Current store entries under ``path``, one row per word."""

    def __init__(self, path: str):
        self.path = path

    def write(self, entries: DataFrame) -> None:
        """Lay out ``entries``, which have ``word`` and any other columns, in a new folder."""
        (entries.withColumn("folder", _folder("word")).repartition(FOLDERS, "folder").sortWithinPartitions("folder", "word")
         .write.partitionBy("folder").option("parquet.bloom.filter.enabled#word", "true").parquet(self.path))

    def find(self, spark: SparkSession, words: list[str | None]) -> DataFrame:
        """One row per distinct word asked for: word, found, and its entry's columns or nulls."""
        wanted = sorted({w for w in words if w is not None})
        asked = spark.createDataFrame([(w,) for w in wanted], "word string")
        folders = [r.f for r in asked.select(_folder("word").alias("f")).distinct().collect()]
        entries = spark.read.parquet(self.path).where(F.col("folder").isin(folders))
        if len(wanted) <= PUSHED_WORDS:
            entries = entries.where(F.col("word").isin(wanted))
        entries = entries.drop("folder").withColumn("found", F.lit(True))
        return (asked.join(entries, "word", "left")
                .select("word", F.coalesce("found", F.lit(False)).alias("found"),
                        *[c for c in entries.columns if c not in ("word", "found")]))
