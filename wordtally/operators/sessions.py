"""Sessions of activity: runs of records without a long silence between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessions(events: DataFrame, key: str, time: str, gap_us: int) -> DataFrame:
    """Per key and session: session_start, session_end and the number of records.

    A record more than ``gap_us`` microseconds after the one before it starts a new session.
    Records in the same slot of that length always share a session, so each task first folds
    them into one row. Only these rows are put in order per key, however many records it has.
    """
    at = F.unix_micros(time)
    slots = (events.groupBy(key, (at - F.pmod(at, F.lit(gap_us))).alias("slot"))
             .agg(F.min(time).alias("first"), F.max(time).alias("last"), F.count("*").alias("records")))
    in_order = Window.partitionBy(key).orderBy("slot")
    silence = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    starts = slots.withColumn("starts", F.coalesce((silence > gap_us).cast("int"), F.lit(1)))
    return (starts.withColumn("session", F.sum("starts").over(in_order))
            .groupBy(key, "session").agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"),
                                         F.sum("records").alias("records"))
            .drop("session"))
