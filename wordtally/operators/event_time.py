"""Event-time word counts behind a watermark that advances batch by batch.

Batches are minutes of arrival processed in order. A batch's watermark is the
greatest producer time of all earlier batches minus the delay; a record at or
before it is late and not counted. Counted records are grouped by UTC hour of
producer time.

In one pass: the per-batch maximum is a table of one row per minute of
arrival, and its running maximum over earlier minutes is a window over that
table. Its size is the number of minutes in the data's time span (about half a
million a year), whatever the volume of records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.clock import HOUR_US, batch_time_ms
from ..sources.topics import distinct_records
from .words import count_words, payload_words


def watermarked_window_counts(raw: DataFrame, delay_ms: int = 600_000,
                              window_us: int = HOUR_US) -> DataFrame:
    """``window_start, word, count`` over the records that were on time."""
    recs = distinct_records(raw, "value", "timestamp",
                            batch_time_ms("log_append_time").alias("batch_time"))
    # Copies of a record carry the same producer time, so the per-batch
    # maximum is taken from the raw rows: a two-column scan, no de-duplication.
    per_batch = (raw.select(batch_time_ms("log_append_time").alias("batch_time"),
                            F.unix_micros("timestamp").alias("ts_us"))
                 .groupBy("batch_time").agg(F.max("ts_us").alias("max_us")))
    # The watermark of a batch: the greatest producer time of the batches
    # before it, minus the delay; the first batch has none.
    earlier = Window.orderBy("batch_time").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_batch.select("batch_time", (F.max("max_us").over(earlier) - delay_ms * 1000).alias("wm_us"))
    ts_us = F.unix_micros("timestamp")
    on_time = recs.join(marks, "batch_time").where(F.col("wm_us").isNull() | (ts_us > F.col("wm_us")))
    windows = on_time.select(F.timestamp_micros(ts_us - F.pmod(ts_us, F.lit(window_us))).alias("window_start"),
                             "value")
    return count_words(payload_words(windows, "window_start"), "window_start")
