"""The latest message of each key, kept from a stream.

Each micro-batch writes its latest record per topic and key as an epoch of its own, deletions
(null values) included. Readers take the latest of all epochs, so neither the order in which rows
land nor a repeated batch changes the table, and an older record that lands after a
deletion doesn't bring its key back. Every ``compact_every`` epochs the table is folded into
a snapshot, which keeps the deletions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.tables import TOPIC_RECORD_SCHEMA
from .epochs import EpochTable
from .runner import run_to_end, start_stream

LATEST_SCHEMA = T.StructType([TOPIC_RECORD_SCHEMA[name] for name in
                              ("topic", "key", "value", "partition", "offset", "log_append_time")])


def latest_per_key(records: DataFrame) -> DataFrame:
    """Per topic and key, the record appended last, then of the greatest partition and offset; keyless ones are left out."""
    order = F.struct("log_append_time", "partition", "offset")
    found = (records.where("key is not null").groupBy("topic", "key")
             .agg(F.max_by(F.struct("value", "partition", "offset", "log_append_time"), order).alias("r")))
    return found.select("topic", "key", "r.*")


class LatestMessages:
    """The table and its stream's checkpoint under one folder."""

    def __init__(self, work_dir: str, compact_every: int = 100):
        self.work_dir = work_dir.rstrip("/")
        self.compact_every = compact_every
        self.updates = EpochTable(f"{self.work_dir}/updates", LATEST_SCHEMA)
        self.snapshots = EpochTable(f"{self.work_dir}/snapshots", LATEST_SCHEMA)

    def handle(self, batch: DataFrame, epoch: int) -> None:
        """Take in one micro-batch; repeating it changes nothing."""
        self.updates.write(latest_per_key(batch), epoch)
        if (epoch + 1) % self.compact_every == 0:
            self.snapshots.write(latest_per_key(self._rows(batch.sparkSession, epoch)), epoch)

    def run_available(self, stream: DataFrame) -> None:
        """Take in everything that is there, then stop."""
        run_to_end(start_stream(stream, self.handle, f"{self.work_dir}/checkpoint", available_now=True))

    def _rows(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The newest finished snapshot (older than epoch ``before``) and the updates after it."""
        taken = self.snapshots.last_complete(spark, None if before is None else before - 1)
        updates = self.updates.read(spark)
        if taken is None:
            return updates
        return updates.where(F.col("epoch") > taken).unionByName(self.snapshots.read(spark).where(F.col("epoch") == taken))

    def current(self, spark: SparkSession) -> DataFrame:
        """The latest message per topic and key, without deleted keys."""
        return latest_per_key(self._rows(spark)).where("value is not null")
