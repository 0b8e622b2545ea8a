"""Word counts stored in time blocks of growing length, to add up any range of minutes quickly.

A block of level ``i`` spans ``BASE ** i`` minutes. A range is cut into the largest blocks
that fit, at most ``2 * (BASE - 1)`` of each level, so an answer reads a number of blocks that
grows with the logarithm of the range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE = 8
LEVELS = 6
MINUTE_MS = 60_000


def block_counts(minute_counts: DataFrame, parts: int = 8) -> DataFrame:
    """Counts per level, block and word from ``batch_time, word, count`` of minutes or parts of them.

    The counts are shuffled once, by word and largest block, which holds all smaller ones.
    """
    minute = F.floor(F.col("batch_time") / MINUTE_MS).cast("long")
    blocks = F.transform(F.sequence(F.lit(0), F.lit(LEVELS - 1)), lambda i: F.struct(
        i.alias("level"), F.floor(F.col("minute") / F.pow(F.lit(float(BASE)), i)).cast("long").alias("block")))
    together = (minute_counts.select("word", "count", minute.alias("minute"))
                .withColumn("largest", F.floor(F.col("minute") / BASE ** (LEVELS - 1))).repartition(parts, "largest", "word"))
    return (together.select("largest", "word", "count", F.inline(blocks))
            .groupBy("largest", "level", "block", "word").agg(F.sum("count").alias("count")).drop("largest"))


def blocks_of_range(start: int, end: int) -> list[tuple[int, int]]:
    """The blocks (level, number) that make up the minutes from ``start`` up to but not including ``end``."""
    found = []
    for level in range(LEVELS):
        last = level == LEVELS - 1
        while start < end and (last or start % BASE):
            found.append((level, start))
            start += 1
        while start < end and end % BASE and not last:
            end -= 1
            found.append((level, end))
        start, end = start // BASE, end // BASE
    return found


def range_counts(blocks: DataFrame, ranges: list[tuple[int, int]]) -> DataFrame:
    """Counts per range and word; ``ranges`` are pairs of epoch milliseconds on whole minutes."""
    if any(t % MINUTE_MS for r in ranges for t in r):
        raise ValueError("ranges start and end on whole minutes")
    rows = [(start, end, level, block) for start, end in sorted(set(ranges))
            for level, block in blocks_of_range(start // MINUTE_MS, end // MINUTE_MS)]
    wanted = blocks.sparkSession.createDataFrame(rows, "range_start long, range_end long, level int, block long")
    levels = sorted({r[2] for r in rows})
    # The list of blocks is short; it also names the folders and row groups that are read.
    read = blocks.where(F.col("level").isin(levels) & F.col("block").isin(sorted({r[3] for r in rows})))
    return (read.join(F.broadcast(wanted), ["level", "block"])
            .groupBy("range_start", "range_end", "word").agg(F.sum("count").alias("count")))
