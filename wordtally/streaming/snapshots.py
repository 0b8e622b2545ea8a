"""A write history with repairs and compacted snapshots.

Every write adds an epoch. A repair is an epoch that takes the place of all that was written
before for some batches. A snapshot holds the latest entry per word of all epochs up to
one of them, so readers scan the newest snapshot and the writes after it, not the older
history. A repair or snapshot that broke off lacks its completion mark and is never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.records import protobuf_bytes, record_json, to_int32
from ..operators.store import latest_stored_entries
from .epochs import EpochTable

HISTORY_SCHEMA = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("count", T.IntegerType()),
    T.StructField("batch_time", T.LongType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("record", T.BinaryType()),
    T.StructField("record_json", T.StringType()),
])

BATCH_SCHEMA = T.StructType([T.StructField("batch_time", T.LongType())])

# Epoch of the entries that were there before the history's folder.
EARLIER = -1


def history_entries(counts: DataFrame) -> DataFrame:
    """Entries to write for ``word, count, batch_time`` rows, with their protobuf and JSON records."""
    narrowed = counts.select("word", to_int32("count").alias("count"), "batch_time", F.current_timestamp().alias("written_at"))
    return narrowed.select("*", protobuf_bytes("word", "count").alias("record"), record_json("word", "count").alias("record_json"))


class StoreHistory:
    """Writes, repairs and snapshots of the keyed store under one folder.

    ``earlier`` holds entries of a store that is kept elsewhere; they count as written before
    all epochs and are read where they are. Writes and repairs share one numbering of epochs.
    """

    def __init__(self, path: str, earlier: DataFrame | None = None):
        path = path.rstrip("/")
        self.earlier = earlier
        self.writes = EpochTable(f"{path}/writes", HISTORY_SCHEMA)
        self.repairs = EpochTable(f"{path}/repairs", HISTORY_SCHEMA)
        self.repaired = EpochTable(f"{path}/repaired-batches", BATCH_SCHEMA)
        self.snapshots = EpochTable(f"{path}/snapshots", HISTORY_SCHEMA)

    def _refuse_old(self, spark: SparkSession, epoch: int) -> None:
        taken = self.snapshots.last_complete(spark)
        if taken is not None and epoch <= taken:
            raise ValueError(f"epoch {epoch} is already part of the snapshot of epoch {taken}")
        if epoch in self.repaired.complete_epochs(spark):
            raise ValueError(f"epoch {epoch} is a finished repair")

    def write(self, entries: DataFrame, epoch: int) -> None:
        """Add ``entries`` as epoch ``epoch``, which must lie above every snapshot."""
        self._refuse_old(entries.sparkSession, epoch)
        self.writes.write(entries, epoch)

    def replace(self, entries: DataFrame, batches: DataFrame, epoch: int) -> None:
        """Put ``entries`` in the place of all that earlier epochs wrote for ``batches`` (``batch_time``).

        Readers take the new entries and leave out the old ones from the moment the list of
        batches is finished, so they never see half a repair.
        """
        self._refuse_old(entries.sparkSession, epoch)
        self.repairs.write(entries, epoch)
        self.repaired.write(batches.select("batch_time").distinct(), epoch)

    def live_rows(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        """The entries that count, up to epoch ``upto``: the newest snapshot and the writes after it.

        A repair may bring back entries that an older snapshot no longer has, so until the next
        snapshot the whole history is read.
        """
        rows = self.writes.read(spark)
        if self.earlier is not None:
            rows = rows.unionByName(self.earlier.select(*HISTORY_SCHEMA.fieldNames(), F.lit(EARLIER).cast("long").alias("epoch")))
        if upto is not None:
            rows = rows.where(F.col("epoch") <= upto)
        repairs = [e for e in self.repaired.complete_epochs(spark) if upto is None or e <= upto]
        taken = self.snapshots.last_complete(spark, upto)
        if taken is not None and taken >= max(repairs, default=taken):
            snapshot = self.snapshots.read(spark).where(F.col("epoch") == taken)
            return rows.where(F.col("epoch") > taken).unionByName(snapshot)
        if not repairs:
            return rows
        newest = (self.repaired.read(spark).where(F.col("epoch").isin(repairs))
                  .groupBy("batch_time").agg(F.max("epoch").alias("_repaired")))
        rows = rows.unionByName(self.repairs.read(spark).where(F.col("epoch").isin(repairs)))
        return (rows.join(newest, "batch_time", "left")
                .where(F.col("_repaired").isNull() | (F.col("epoch") >= F.col("_repaired"))).drop("_repaired"))

    def snapshot(self, spark: SparkSession, upto: int) -> None:
        """Compact all epochs up to ``upto``; a snapshot that is there already stays as it is."""
        if self.snapshots.last_complete(spark, upto) != upto:
            self.snapshots.write(latest_stored_entries(self.live_rows(spark, upto)), upto)

    def current(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        """The latest entry of each word, as of epoch ``upto``."""
        return latest_stored_entries(self.live_rows(spark, upto))
