"""Pairs of successive rows in an ordered group, safe for very large groups.

A plain ``lag`` over ``partitionBy(keys)`` puts a whole group into one task; a
hot topic partition can hold a third of all records. Here each group is cut
into buckets of its ordering column (``bucket`` must not decrease along the
order), ``lag`` runs within buckets, and the pairs that cross a bucket border
come from the first and last row of each bucket, two rows per bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def successive_pairs(df: DataFrame, keys: list[str], order: list[str], bucket: Column,
                     carry: list[str] = (), distinct_rows: bool = False) -> DataFrame:
    """One row per row after the first of its group, with its predecessor.

    Output columns: ``keys``, ``prev`` and ``cur``, structs of the ``order``
    columns followed by the ``carry`` columns. ``order`` must be unique within
    a group. With ``distinct_rows`` repeated input rows count once; the rows are
    then hash-partitioned by group and bucket before the distinct, so the
    distinct and the window share one shuffle.
    """
    fields = [*order, *carry]
    in_bucket = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    whole_bucket = in_bucket.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    placed = df.select(*keys, *fields).withColumn("_bucket", bucket)
    if distinct_rows:
        placed = placed.repartition(*keys, "_bucket").distinct()
    rows = (placed
            .withColumn("_row", F.struct(*[F.col(c) for c in fields]))
            .withColumn("_prev", F.lag("_row").over(in_bucket))
            .withColumn("_rn", F.row_number().over(in_bucket))
            .withColumn("_size", F.count(F.lit(1)).over(whole_bucket)))
    inner = (rows.where(F.col("_prev").isNotNull())
             .select(*keys, F.col("_prev").alias("prev"), F.col("_row").alias("cur")))
    edges = rows.where((F.col("_rn") == 1) | (F.col("_rn") == F.col("_size"))).select(*keys, "_row", "_rn")
    across = Window.partitionBy(*keys).orderBy("_row")
    border = (edges.withColumn("_prev", F.lag("_row").over(across))
              .where((F.col("_rn") == 1) & F.col("_prev").isNotNull())
              .select(*keys, F.col("_prev").alias("prev"), F.col("_row").alias("cur")))
    return inner.unionByName(border)


def bucketed_running_sum(df: DataFrame, keys: list[str], order: list[str], value: str,
                         bucket: Column, out: str = "running") -> DataFrame:
    """Add ``out``: the running sum of ``value`` in ``order`` within ``keys``.

    The sum runs within buckets of the ordering (``bucket`` must not decrease
    along the order), and each bucket starts from the total of the earlier
    buckets of its group, a table of one row per bucket.
    """
    return _bucketed_running(df, keys, order, value, bucket, out, F.sum, F.lit(0))


def _bucketed_running(df, keys, order, value, bucket, out, agg, empty, inclusive=True):
    """Running ``agg`` (sum or max) within buckets, combined with earlier buckets' totals."""
    placed = df.withColumn("_bucket", bucket)
    upper = Window.currentRow if inclusive else -1
    within = (Window.partitionBy(*keys, "_bucket").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, upper))
    local = placed.withColumn("_local", agg(value).over(within))
    totals = placed.groupBy(*keys, "_bucket").agg(agg(value).alias("_total"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = agg("_total").over(earlier)
    if empty is not None:
        carried = F.coalesce(carried, empty)
    carry = totals.select(*keys, "_bucket", carried.alias("_carry"))
    if agg is F.sum:
        combined = F.col("_carry") + F.coalesce(F.col("_local"), F.lit(0))
    else:
        combined = F.greatest(F.col("_carry"), F.col("_local"))
    return (local.join(carry, [*keys, "_bucket"])
            .withColumn(out, combined)
            .drop("_bucket", "_local", "_carry"))
