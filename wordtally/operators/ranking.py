"""Top-k with ties kept.

Rows whose value is at least the k-th largest value are kept, and each gets
``rank`` = 1 + the number of rows (in its group) with a greater value, the
``rank()`` of SQL.

A window over all rows would move every row into one task. Ranks are instead
computed over the distinct values with their multiplicities: per group there are
at most sqrt(2 * total) distinct counts, because distinct counts c_1 < c_2 < ...
sum to at most the total. With groups, each group's kept values and their ranks
(at most k) form one row, so rows are joined by group alone: a value that very many rows
share, such as a count of 1, never becomes a join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(df: DataFrame, value: str, k: int, group: tuple[str, ...] = ()) -> DataFrame:
    """Rows of ``df`` whose ``value`` ranks within the top ``k`` of their group."""
    levels = df.where(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).alias("_n"))
    if not group:
        # No group: the k largest distinct values decide everything, and
        # TakeOrderedAndProject keeps at most k rows per task.
        levels = levels.orderBy(F.col(value).desc()).limit(k)
    above = (Window.partitionBy(*group).orderBy(F.col(value).desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    ranked = (levels.withColumn("rank", (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1).cast("int"))
              .where(F.col("rank") <= k)
              .select(*group, value, "rank"))
    if not group:
        # At most k rows: a proven bound, so the side is broadcast and the
        # ranked rows are matched where they are, without a shuffle.
        return df.join(F.broadcast(ranked), value)
    ranks = ranked.groupBy(*group).agg(F.map_from_entries(F.collect_list(F.struct(value, "rank"))).alias("_ranks"))
    return (df.join(ranks, [*group]).withColumn("rank", F.col("_ranks")[F.col(value)])
            .where(F.col("rank").isNotNull()).drop("_ranks"))
