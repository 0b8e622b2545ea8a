"""Records kept by minute of arrival, so that a batch's results don't depend on micro-batches.

A minute's records can come in several micro-batches: after a restart, behind a rate
limit, or from late files. Each micro-batch therefore stores its records first and gets
back all records so far of the minutes it touches; what is computed from them replaces
the minute's earlier results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.clock import batch_time_ms
from ..sources.tables import TOPIC_RECORD_SCHEMA
from .epochs import EpochTable


class MinuteRecords:
    """The records that a job has read, one folder per micro-batch."""

    def __init__(self, path: str):
        self.table = EpochTable(path, TOPIC_RECORD_SCHEMA)

    def add(self, batch: DataFrame, epoch: int) -> DataFrame:
        """Store a micro-batch; return all records up to it of the minutes in it.

        The range of these minutes is pushed down to the stored files. Copies of a
        record share a minute, so they meet here whatever files they came in.
        """
        self.table.write(batch, epoch)
        stored = self.table.read(batch.sparkSession).where(F.col("epoch") <= epoch)
        new = stored.where(F.col("epoch") == epoch)
        minute = batch_time_ms("log_append_time")
        first, last = new.agg(F.min(minute), F.max(minute)).first()
        if first is None:
            return new.drop("epoch")
        touched = new.select(minute.alias("_minute")).distinct()
        near = stored.where((F.col("log_append_time") >= F.timestamp_millis(F.lit(first)))
                            & (F.col("log_append_time") < F.timestamp_millis(F.lit(last + 60_000))))
        return (near.withColumn("_minute", batch_time_ms("log_append_time"))
                .join(touched, "_minute", "left_semi").drop("_minute", "epoch"))
