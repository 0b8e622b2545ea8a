"""Epoch tables: idempotent sinks for ``foreachBatch``.

A micro-batch writes its rows to ``<path>/epoch=<n>`` in overwrite mode, so a
replayed batch replaces its own earlier attempt and never adds to it. Readers
see all epochs with an ``epoch`` column and decide per key which write wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


class EpochTable:
    """A Parquet table written one folder per micro-batch epoch."""

    def __init__(self, path: str, schema: T.StructType):
        self.path = path.rstrip("/")
        self.schema = schema

    def write(self, df: DataFrame, epoch: int) -> None:
        """Replace epoch ``epoch`` with ``df``; a failure fails the batch.

        Only the epoch's own folder, written by this table for the same batch,
        is replaced; nothing else under the table's path is touched.
        """
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(f"{self.path}/epoch={epoch}")

    def read(self, spark: SparkSession) -> DataFrame:
        """All epochs, with an ``epoch`` column; empty before the first write."""
        full = T.StructType(self.schema.fields + [T.StructField("epoch", T.LongType())])
        if not path_exists(spark, self.path):
            return spark.createDataFrame([], full)
        return spark.read.schema(full).parquet(self.path)

    def max_epoch(self, spark: SparkSession) -> int | None:
        """The greatest epoch written so far, or None."""
        row = self.read(spark).agg(F.max("epoch").alias("m")).first()
        return None if row is None else row.m

    def complete_epochs(self, spark: SparkSession) -> list[int]:
        """The epochs whose write was finished, in order.

        Spark marks a finished write with a ``_SUCCESS`` file, so a write that broke off is not seen.
        """
        jvm = spark.sparkContext._jvm
        pattern = jvm.org.apache.hadoop.fs.Path(f"{self.path}/epoch=*/_SUCCESS")
        fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return sorted(int(s.getPath().getParent().getName().split("=")[1]) for s in fs.globStatus(pattern) or [])

    def last_complete(self, spark: SparkSession, upto: int | None = None) -> int | None:
        """The greatest epoch (up to ``upto``) whose write was finished, or None."""
        return max((e for e in self.complete_epochs(spark) if upto is None or e <= upto), default=None)

    def latest_per(self, spark: SparkSession, *keys: str) -> DataFrame:
        """Rows of the latest epoch that wrote each key; earlier writes are replaced."""
        rows = self.read(spark)
        newest = rows.groupBy(*keys).agg(F.max("epoch").alias("epoch"))
        return rows.join(newest, [*keys, "epoch"], "left_semi")
