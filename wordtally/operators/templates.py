"""Templates of lines that differ only in some fields.

A token that a given share of a topic's lines have at the same position is constant. Per position
there are at most 1/share such tokens, and only positions that enough lines reach can hold
one, so a topic's constants are bounded by its mean line length over the share. They fit in
one small row per topic, which goes to where the lines are.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TOKEN_PATTERN = r"[^ \t\r\n]+"

# No token holds a line feed, so it can stand for a field until runs of fields are joined.
_FIELD = "\n"


def _at_least(count: str, share: Decimal, total: str) -> Column:
    """Whether ``count`` is at least ``share`` of ``total``, without rounding."""
    return F.col(count) >= F.lit(share) * F.col(total).cast("decimal(20,0)")


def constant_tokens(tokens: DataFrame, group: str, share: Decimal) -> DataFrame:
    """Per group, its constant tokens as an array over positions (from 0) of arrays of tokens."""
    # A position counts if the lines that reach it are at least the share of all. One row per distinct length
    # takes part in the window, not one per line.
    lengths = tokens.groupBy(group, F.size("tokens").alias("length")).agg(F.count("*").alias("n"))
    longest_first = Window.partitionBy(group).orderBy(F.desc("length"))
    reach = (lengths.select(group, "length", F.sum("n").over(longest_first).alias("as_long"),
                            F.sum("n").over(Window.partitionBy(group)).alias("total"))
             .where(_at_least("as_long", share, "total"))
             .groupBy(group).agg(F.max("length").alias("reach"), F.first("total").alias("total")))
    common = (tokens.join(F.broadcast(reach), group)
              .select(group, "total", F.posexplode(F.slice("tokens", F.lit(1), F.col("reach"))).alias("pos", "token"))
              .groupBy(group, "total", "pos", "token").agg(F.count("*").alias("n"))
              .where(_at_least("n", share, "total")))
    by_position = common.groupBy(group, "pos").agg(F.collect_list("token").alias("constant"))
    found = by_position.groupBy(group).agg(F.map_from_entries(F.collect_list(F.struct("pos", "constant"))).alias("at"),
                                           F.max("pos").alias("last"))
    return found.select(group, F.transform(F.sequence(F.lit(0), "last"), lambda p: F.col("at")[p]).alias("constants"))


def line_templates(lines: DataFrame, group: str, line: str, share: Decimal = Decimal("0.1")) -> DataFrame:
    """How many lines of each group have each template; ``line`` must not be null.

    A template is the line's tokens, joined by single spaces, with each run of tokens that
    aren't constant replaced by one ``*``.
    """
    tokens = lines.select(group, F.regexp_extract_all(line, F.lit(TOKEN_PATTERN), 0).alias("tokens"))
    known = tokens.join(F.broadcast(constant_tokens(tokens, group, share)), group, "left")

    def shown(token: Column, pos: Column) -> Column:
        return F.when(F.array_contains(F.get("constants", pos), token), token).otherwise(_FIELD)

    marked = F.array_join(F.transform("tokens", shown), " ")
    return (known.select(group, F.regexp_replace(marked, f"{_FIELD}(?: {_FIELD})*+", "*").alias("template"))
            .groupBy(group, "template").agg(F.count("*").alias("lines")))
