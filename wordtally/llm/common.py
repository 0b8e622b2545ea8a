"""What the training-data operators share: table readers, word counts, stored steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.session import new_run_dir

# A word is a maximal run of characters other than ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def n_words(text: Column) -> Column:
    """Number of words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a step to the shared folder and read it back.

    Later steps then read files that every executor can reach, so a lost
    executor costs its own tasks only and an iteration's plan stays short. The
    files stay until the folder named by ``spark.checkpoint.dir`` is cleaned,
    because the returned DataFrame reads them lazily.
    """
    path = new_run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """At most ``per_class`` labelled documents of each class 0 and 1, with the label.

    The sample depends on ids only, so reruns agree. Its ids are bounded and sent to
    where the documents are read.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()) \
        .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    order = F.xxhash64("doc_id", F.lit(label))
    some = known.where("label = 0").orderBy(order).limit(per_class) \
        .union(known.where("label = 1").orderBy(order).limit(per_class))
    return docs.join(F.broadcast(some), "doc_id").dropDuplicates(["doc_id"])
