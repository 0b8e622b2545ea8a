"""Stateless per-batch statistics written batch by batch.

Each micro-batch computes its statistics and writes them to its own epoch of an
``EpochTable``; the table's view keeps, for each batch time, the latest write,
so each batch's rows are written under its batch time and a rewrite of that
batch replaces the earlier one. A batch (a minute of arrivals) can be spread over
micro-batches; its rows are always computed from all of its records so far.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .epochs import EpochTable
from .minutes import MinuteRecords
from .runner import DEFAULT_INTERVAL, run_to_end, start_stream


class PerBatchJob:
    """Runs ``compute(micro_batch)`` on every micro-batch of a record stream.

    ``schema`` is the schema of ``compute``'s output; ``keys`` name what a later write
    replaces: by default a whole batch, which is then computed from ``MinuteRecords``.
    """

    def __init__(self, work_dir: str, compute: Callable[[DataFrame], DataFrame],
                 schema: T.StructType, keys: tuple[str, ...] = ("batch_time",)):
        self.work_dir = work_dir.rstrip("/")
        self.compute = compute
        self.keys = keys
        self.checkpoint = f"{self.work_dir}/checkpoint"
        self.out = EpochTable(f"{self.work_dir}/out", schema)
        self.minutes = MinuteRecords(f"{self.work_dir}/records") if keys == ("batch_time",) else None

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        if self.minutes:
            batch = self.minutes.add(batch, batch_id)
        self.out.write(self.compute(batch), batch_id)

    def start(self, stream: DataFrame, available_now: bool = False, interval: str = DEFAULT_INTERVAL):
        return start_stream(stream, self.handle, self.checkpoint, interval=interval,
                            available_now=available_now)

    def run_available(self, stream: DataFrame) -> None:
        run_to_end(self.start(stream, available_now=True))

    def result(self, spark: SparkSession) -> DataFrame:
        """Rows of the latest write of each batch."""
        return self.out.latest_per(spark, *self.keys).drop("epoch")
