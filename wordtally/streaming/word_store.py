"""The streaming word-count job with its keyed store and offset ledger.

Each micro-batch, in this order:

1. assigns each record its batch time, the start of the minute in which the broker
   appended it (for a consumer that keeps up, the minute in which it is read), and
   takes all records so far of the minutes it touches, one row per record id;
2. saves the offset ranges it read, per batch and topic as one JSON array (the ledger);
3. counts the words of each batch and writes one store entry per word and
   batch, with the protobuf bytes and the JSON text of the record;
4. appends a commit row per topic and batch, only after the writes succeeded.

Every table is an ``EpochTable``: a replayed micro-batch overwrites its own
rows, and the latest write of a batch time counts, so neither a replay nor a minute
spread over micro-batches changes the result. The current store holds,
per word, the count of the latest batch that held it (not a running total).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.clock import batch_time_ms
from ..functions.records import protobuf_bytes, record_json, to_int32
from ..operators.ledger import ledger_ranges, ranges_json, ranges_of_records
from ..operators.store import NEW, STORED, batch_word_counts, entry_order, with_record_encodings
from ..operators.words import payload_words
from ..sources.topics import distinct_records
from .epochs import EpochTable
from .minutes import MinuteRecords
from .runner import DEFAULT_INTERVAL, run_to_end, start_stream

LEDGER_SCHEMA = T.StructType([
    T.StructField("batch_time", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("ranges", T.StringType()),
])

STORE_SCHEMA = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("count", T.IntegerType()),
    T.StructField("batch_time", T.LongType()),
    T.StructField("src", T.IntegerType()),
    T.StructField("record", T.BinaryType()),
    T.StructField("record_json", T.StringType()),
])

COMMIT_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("batch_time", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("run", T.IntegerType()),
])


def store_rows(entries: DataFrame, src: int | Column) -> DataFrame:
    """Store rows of ``word, count, batch_time`` entries, with both encodings.

    The count is narrowed to 32 bits in its own projection, so the encodings
    read it as a column.
    """
    source = F.lit(src) if isinstance(src, int) else src
    narrowed = entries.select("word", to_int32("count").alias("count"), "batch_time",
                              source.cast("int").alias("src"))
    return narrowed.select("word", "count", "batch_time", "src",
                           protobuf_bytes("word", "count").alias("record"),
                           record_json("word", "count").alias("record_json"))


class WordStoreJob:
    """Ledger, keyed word store and commit markers kept under one folder.

    ``epoch_base`` is added to Spark's batch id. A job resumed from the ledger
    with a fresh checkpoint starts a new base above every stored epoch, so its
    batches never overwrite earlier ones. ``run`` numbers the job's starts; commit rows name it.

    With ``compact_every``, every that many epochs the store's entries up to
    the epoch are folded into a snapshot holding each word's winning entry;
    reads then scan the newest snapshot and the epochs after it only, so the
    cost of a read follows the vocabulary, not the length of the history.
    """

    def __init__(self, work_dir: str, epoch_base: int = 0, compact_every: int | None = None, run: int = 1):
        self.work_dir = work_dir.rstrip("/")
        self.run = run
        self.epoch_base = epoch_base
        self.compact_every = compact_every
        self.records = MinuteRecords(f"{self.work_dir}/records")
        self.ledger = EpochTable(f"{self.work_dir}/ledger", LEDGER_SCHEMA)
        self.store = EpochTable(f"{self.work_dir}/store", STORE_SCHEMA)
        self.snapshots = EpochTable(f"{self.work_dir}/snapshots", STORE_SCHEMA)
        self.commits = EpochTable(f"{self.work_dir}/commits", COMMIT_SCHEMA)
        self.checkpoint = f"{self.work_dir}/checkpoint-{epoch_base}"

    def seed_store(self, entries: DataFrame, epoch: int = 0) -> None:
        """Load existing entries (``word, count, batch_time``) as epoch ``epoch``."""
        self.store.write(store_rows(entries, STORED), epoch)

    def handle(self, batch: DataFrame, batch_id: int, commit: bool = True) -> None:
        """Process one micro-batch: ledger, store entries, then commit rows.

        Without ``commit`` it ends before the last step, as a run does that breaks off there.
        """
        epoch = self.epoch_base + batch_id
        recs = distinct_records(self.records.add(batch, epoch), "value", batch_time_ms("log_append_time").alias("batch_time"))
        recs = recs.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self.ledger.write(ranges_json(ranges_of_records(recs)), epoch)
            counts = batch_word_counts(payload_words(recs, "batch_time"))
            self.store.write(store_rows(counts, NEW), epoch)
            if not commit:
                return
            commits = (recs.select("topic", "batch_time").distinct()
                       .withColumns({"committed_at": F.current_timestamp(), "run": F.lit(self.run)}))
            self.commits.write(commits, epoch)
        finally:
            recs.unpersist()
        if self.compact_every and (epoch + 1) % self.compact_every == 0:
            self.compact(batch.sparkSession, epoch)

    def start(self, stream: DataFrame, available_now: bool = False, interval: str = DEFAULT_INTERVAL):
        """Start the job on a stream of topic records."""
        return start_stream(stream, self.handle, self.checkpoint, interval=interval,
                            available_now=available_now, query_name=None)

    def run_available(self, stream: DataFrame) -> None:
        """Process everything available now, then stop."""
        run_to_end(self.start(stream, available_now=True))

    def _live_rows(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        """The newest snapshot and the store epochs after it (up to ``upto``)."""
        rows = self.store.read(spark)
        if upto is not None:
            rows = rows.where(F.col("epoch") <= upto)
        # Never the snapshot being written: a repeated compaction replaces it.
        snapshot_epoch = self.snapshots.last_complete(spark, None if upto is None else upto - 1)
        if snapshot_epoch is None:
            return rows
        snapshot = self.snapshots.read(spark).where(F.col("epoch") == snapshot_epoch)
        return rows.where(F.col("epoch") > snapshot_epoch).unionByName(snapshot)

    @staticmethod
    def _winning_entries(rows: DataFrame) -> DataFrame:
        """Per word, the entry of its latest batch: ``word, count, batch_time, src``.

        The latest write of a batch replaces its earlier ones; a new entry beats a
        loaded one of equal batch time.
        """
        newest = rows.groupBy("batch_time", "src").agg(F.max("epoch").alias("epoch"))
        per_batch = rows.join(newest, ["batch_time", "src", "epoch"], "left_semi")
        best = (per_batch.withColumn("_order", entry_order())
                .groupBy("word").agg(F.max_by("count", "_order").alias("count"),
                                     F.max("_order").alias("_order")))
        return best.select("word", "count",
                           F.shiftright("_order", 1).alias("batch_time"),
                           F.col("_order").bitwiseAND(1).cast("int").alias("src"))

    def current_entries(self, spark: SparkSession) -> DataFrame:
        """The store now: per word, the entry of its latest batch (``word, count, batch_time``)."""
        best = self._winning_entries(self._live_rows(spark))
        return best.select("word", to_int32("count").alias("count"), "batch_time")

    def compact(self, spark: SparkSession, upto: int) -> None:
        """Fold the store up to epoch ``upto`` into a snapshot written as epoch ``upto``.

        Rewriting the same snapshot gives the same rows, so a replayed batch
        that compacts again changes nothing.
        """
        best = self._winning_entries(self._live_rows(spark, upto))
        self.snapshots.write(store_rows(best, F.col("src")), upto)

    def current_records(self, spark: SparkSession, key_root: str = "./output",
                        name: str = "word") -> DataFrame:
        """The current store with protobuf hex, JSON text and store key per word."""
        return with_record_encodings(self.current_entries(spark), key_root, name)

    def ledger_rows(self, spark: SparkSession) -> DataFrame:
        """The offset ranges of each batch, read back from the text of its latest write."""
        return ledger_ranges(self.ledger.latest_per(spark, "batch_time"))

    def resume_point(self, spark: SparkSession) -> tuple[dict[str, dict[str, int]], int]:
        """Where a new job with a new checkpoint goes on: start offsets and ``epoch_base``.

        Per topic and partition, the end of the ranges up to the topic's latest committed
        batch (one entry per topic partition, in the form of the Kafka reader's
        ``startingOffsets``), and the first epoch above all that were written.
        """
        committed = self.markers(spark).withColumnRenamed("batch_time", "marker")
        ends = (self.ledger_rows(spark).join(committed, "topic").where("batch_time <= marker")
                .groupBy("topic", "partition").agg(F.max("until_offset").alias("offset")).collect())
        offsets: dict[str, dict[str, int]] = {}
        for row in ends:
            offsets.setdefault(row.topic, {})[str(row.partition)] = row.offset
        last = max((e for t in (self.ledger, self.store, self.records.table)
                    if (e := t.max_epoch(spark)) is not None), default=-1)
        return offsets, last + 1

    def history(self, spark: SparkSession) -> DataFrame:
        """What committed batches wrote: batch_time, word, count and the run that committed the batch.

        A batch's latest committed write counts; writes without a commit aren't seen.
        """
        committed = self.commits.latest_per(spark, "batch_time").select("batch_time", "epoch", "run").distinct()
        return (self.store.read(spark).where(F.col("src") == NEW).join(committed, ["batch_time", "epoch"])
                .select("batch_time", "word", F.col("count").cast("long").alias("count"), "run"))

    def markers(self, spark: SparkSession) -> DataFrame:
        """Per topic, the latest committed batch."""
        return self.commits.read(spark).groupBy("topic").agg(F.max("batch_time").alias("batch_time"))
