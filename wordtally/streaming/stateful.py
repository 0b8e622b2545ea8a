"""Stateful streams: running word totals and event-time windows.

Both keep their state in Spark's state store under the query checkpoint, so a
restart restores it. Copies of a landed record are dropped by a streaming
de-duplication on the record id; a broker source delivers each offset once and
can skip it (``dedupe=False``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.clock import batch_time_ms
from ..functions.text import ascii_words, decode_utf8
from ..sources.topics import RECORD_ID
from .epochs import EpochTable
from .runner import DEFAULT_INTERVAL, run_sink_stream

RUNNING_TOTALS_SCHEMA = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("total", T.LongType()),
    T.StructField("last_batch_time", T.LongType()),
])

WINDOW_COUNTS_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("word", T.StringType()),
    T.StructField("count", T.LongType()),
])


def running_totals(stream: DataFrame, dedupe: bool = True) -> DataFrame:
    """Streaming aggregation: per word, total occurrences and the latest batch holding it."""
    recs = stream.dropDuplicates(RECORD_ID) if dedupe else stream
    words = recs.select(batch_time_ms("log_append_time").alias("batch_time"),
                        F.explode(ascii_words(decode_utf8("value"))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("total"),
                                     F.max("batch_time").alias("last_batch_time"))


def event_time_counts(stream: DataFrame, delay: str = "10 minutes", window: str = "1 hour") -> DataFrame:
    """Streaming word counts per event-time window behind a watermark.

    Records at or before the watermark (the greatest producer time seen in
    earlier batches minus ``delay``) are late and dropped one by one: the
    de-duplication on record id and event time drops them, where the windowed
    aggregation alone would keep a late record whose window is still open. Its
    keys include the event time, so its state is evicted with the watermark. In
    append mode a window's row is emitted once, when the watermark passes its end.

    Spark filters late rows with the watermark of the previous micro-batch
    (the one stateful operators chained in one query agree on), so a row
    becomes late one batch after the batch that raised the watermark past it.
    ``operators.event_time.watermarked_window_counts`` is the one-pass result
    without that lag.
    """
    recs = stream.withWatermark("timestamp", delay).dropDuplicates([*RECORD_ID, "timestamp"])
    words = recs.select("timestamp", F.explode(ascii_words(decode_utf8("value"))).alias("word"))
    counts = words.groupBy(F.window("timestamp", window), "word").agg(F.count(F.lit(1)).alias("count"))
    return counts.select(F.col("window.start").alias("window_start"), "word", "count")


class UpdateTableJob:
    """Writes the updated rows of a stateful query, one epoch per micro-batch."""

    def __init__(self, work_dir: str, schema: T.StructType, keys: tuple[str, ...]):
        self.work_dir = work_dir.rstrip("/")
        self.keys = keys
        self.checkpoint = f"{self.work_dir}/checkpoint"
        self.out = EpochTable(f"{self.work_dir}/out", schema)

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        self.out.write(batch, batch_id)

    def writer(self, result: DataFrame, output_mode: str, available_now: bool = False,
               interval: str = DEFAULT_INTERVAL):
        w = (result.writeStream.outputMode(output_mode).foreachBatch(self._write)
             .option("checkpointLocation", self.checkpoint))
        return w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)

    def run_available(self, result: DataFrame, output_mode: str) -> None:
        run_sink_stream(self.writer(result, output_mode, available_now=True))

    def latest(self, spark: SparkSession) -> DataFrame:
        """The latest written row per key (the state after the last update)."""
        return self.out.latest_per(spark, *self.keys).drop("epoch")

    def all_rows(self, spark: SparkSession) -> DataFrame:
        return self.out.read(spark).drop("epoch")
