"""Groups of documents with the same text, and one document of each.

A text that a large part of the corpus repeats would send all its rows to one task. So the
work is split by how often a digest occurs:

1. Frequent digests are found with a Misra-Gries summary (Spark's frequent-item sketch):
   it merges over tasks, has a fixed size, and misses no digest with more than a small
   share of all rows.
2. Their rows are counted exactly, which gives each one's winner: the largest document id.
   These few winners are broadcast, and the losers are known where they are read.
3. All other digests are rare, so an ordinary shuffle deals them evenly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtally.llm.common import read_table, stored

# Digests that a summary holds. One outside it has fewer than about 4 / TRACKED of all rows.
TRACKED = 4096

EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def _digest(text: Column) -> Column:
    return F.sha2(F.coalesce(text.cast("string"), F.lit("")).cast("binary"), 256)


def frequent_winners(digests: DataFrame) -> DataFrame:
    """Exact size and largest id of each frequent digest: at most ``TRACKED`` rows.

    ``digests`` has doc_id and text_sha256.
    """
    summary = digests.agg(F.expr(f"approx_top_k(text_sha256, {TRACKED}, {TRACKED})").alias("top"))
    likely = stored(summary.select(F.inline("top")).where("count > 1").select(F.col("item").alias("text_sha256")),
                    "frequent-digests")
    exact = (digests.join(F.broadcast(likely), "text_sha256")
             .groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")))
    return stored(exact, "frequent-winners")


def _groups(digests: DataFrame, winners: DataFrame) -> DataFrame:
    known = digests.join(F.broadcast(winners), "text_sha256")
    same = Window.partitionBy("text_sha256")
    rare = (digests.join(F.broadcast(winners.select("text_sha256")), "text_sha256", "left_anti")
            .withColumns({"keep_id": F.max("doc_id").over(same), "group_size": F.count("*").over(same)}))
    return known.unionByName(rare).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def _digests(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    return stored(docs.select(F.col(doc_id).cast("long").alias("doc_id"), _digest(F.col(text)).alias("text_sha256")),
                  "digests")


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents with identical texts; null counts as the empty text.

    Returns one row per input row: doc_id, keep_id (largest id of the group), group_size
    (its rows), kept (whether the row has that id) and text_sha256. Rows that repeat an id
    and its text are all kept or all not. A row without an id is kept only if no row of its group
    has one. Only the named columns are read.
    """
    digests = _digests(docs, doc_id, text)
    return _groups(digests, frequent_winners(digests))


def without_exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each group of identical texts, the one with the largest id; columns unchanged.

    Copies of frequent texts are dropped where they are read, before any text is shuffled.
    """
    digests = _digests(docs, doc_id, text)
    winners = frequent_winners(digests)
    rows = (_groups(digests, winners).where("kept")
            .groupBy("text_sha256").agg(F.max("keep_id").alias("keep_id"), F.count("*").alias("rows")))
    named = docs.select(F.struct("*").alias("document"), F.col(doc_id).cast("long").alias("id"),
                        _digest(F.col(text)).alias("text_sha256"))
    left = (named.join(F.broadcast(winners.select("text_sha256", F.lit(True).alias("frequent"), F.col("keep_id").alias("best"))),
                       "text_sha256", "left")
            .where(F.col("frequent").isNull() | F.col("id").eqNullSafe(F.col("best")))
            .join(rows, "text_sha256").where(F.col("id").eqNullSafe(F.col("keep_id"))))
    # Only rows that repeat id and text still come more than once.
    return (left.where("rows = 1").unionByName(left.where("rows > 1").dropDuplicates(["text_sha256"]))
            .select("document.*"))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of identical texts among all documents."""
    return exact_duplicates(read_table(spark, root, "documents"))
