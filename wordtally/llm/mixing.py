"""Mix sources to target weights by entropy balancing.

Every document gets a rate, the number of times it should be taken, that stays
as close as possible to 1 (in relative entropy) while the words taken from each
source meet the source's target. The convex dual has one unknown per source,
its tilt; a document's rate is

    rate = cap / (1 + (cap - 1) * exp(-tilt * x)),   x = size / (size + mean size)

so its odds ``rate / (cap - rate)`` are tilted exponentially. ``x`` is the
document's part in the constraint per unit of its weight in the entropy (a
document weighs as much as its own words plus an average document): it stays
below 1, so a source that is cut down keeps its long documents at a low rate
instead of losing them all.

The tilts are found by Newton steps over counts of documents per source and
size, which hold the sums exactly however many documents share a size. Rates
are then rounded to whole copies along the documents of a source in order of
size, so that the rounding errors cancel, from the one of several starting points
whose sum comes closest to the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtally.llm.common import n_words, read_table, stored

# Rates are whole multiples of 1/UNIT, so sums over them are exact in any order.
UNIT = 1 << 20
MAX_STEPS = 80
# Starting points tried for the rounding of each source.
PHASES = 32
# Documents of one source and size are ranked in so many parts, as they may be a large share of all.
PARTS = 256


def share_targets(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2),
                  share: float = 1.5, cap: float = 2.0) -> DataFrame:
    """Give each source its target from repeating weights.

    ``sizes`` has one row per source: source, source_size. Sources in order of
    code points, null last, take the weights in turn and share ``share`` times
    the total size. No target exceeds ``cap`` times its source's size; what is
    above goes to the others by weight until none is above. Sources are ranked
    in one task, which holds one row per source.
    """
    everything = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.row_number().over(everything) - 1) % len(weights) + 1)
    ranked = sizes.withColumn("weight", weight).withColumn("most", cap * F.col("source_size"))
    # From the source that reaches its limit first to the one that does so last.
    by_limit = Window.orderBy(F.when(F.col("weight") > 0, F.col("most") / F.col("weight"))
                              .asc_nulls_last(), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = share * F.sum("source_size").over(whole) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    level = F.when(F.sum("weight").over(onward) > 0, left / F.sum("weight").over(onward))
    levels = ranked.withColumn("level", level)
    above = F.col("weight") * F.col("level") >= F.col("most")
    common = F.max(F.when(~above, F.col("level"))).over(whole)
    return (levels.withColumn("target", F.when(F.col("weight") == 0, 0.0).when(above, F.col("most"))
                              .otherwise(F.col("weight") * common))
            .select("source", "source_size", "target"))


def _rate(tilt: Column, size: Column, mean: Column, cap: float) -> Column:
    """The document rate in units of 1/UNIT."""
    tilted = cap / (1 + (cap - 1) * F.exp(-tilt * size / (size + mean)))
    return F.round(tilted * UNIT).cast("long")


def solve_tilts(cells: DataFrame, targets: DataFrame, cap: float = 2.0,
                tolerance: float = 1e-4) -> DataFrame:
    """Newton steps on the dual until every source meets its target.

    ``cells`` has n documents of each (source, size); ``targets`` has source,
    source_size and target. Returns the targets with ``mean`` (mean size of
    documents with words) and ``tilt``, which is null where the target is the
    cap itself or 0, since those are met only in the limit. A step that leaves
    the interval known to hold the solution is replaced by its midpoint.
    """
    means = cells.where("size > 0").groupBy("source").agg((F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("mean"))
    bound = (F.col("target") >= cap * F.col("source_size") * (1 - 1e-6)) | (F.col("target") <= 0)
    state = stored(
        targets.alias("t").join(means.alias("m"), F.col("t.source").eqNullSafe(F.col("m.source")), "left")
        .select("t.*", F.coalesce("mean", F.lit(1.0)).alias("mean"))
        .withColumns({"tilt": F.when(~bound, 0.0), "low": F.lit(None).cast("double"),
                      "high": F.lit(None).cast("double"), "open": ~bound}), "mix-tilts")
    keys = state.columns
    for _ in range(MAX_STEPS):
        if state.where("open").isEmpty():
            return state.drop("low", "high", "open")
        rate = _rate(F.col("tilt"), F.col("size"), F.col("mean"), cap)
        words = (F.col("n") * F.col("size")).cast("decimal(20,0)")
        slope = F.round(F.col("rate") * (1 - F.col("rate") / (UNIT * cap)) * F.col("size")
                        / (F.col("size") + F.col("mean"))).cast("long")
        sums = (cells.where("size > 0").withColumnRenamed("source", "cell_source")
                .join(state.where("open"), F.col("cell_source").eqNullSafe(F.col("source")))
                .withColumn("rate", rate)
                .groupBy(*keys)
                .agg(F.sum(words * F.col("rate").cast("decimal(12,0)")).cast("double").alias("taken"),
                     F.sum(words * slope.cast("decimal(12,0)")).cast("double").alias("slope")))
        gap = F.col("target") - F.col("taken") / UNIT
        low = F.when(gap > 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(gap < 0, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") + F.greatest(F.lit(-16.0), F.least(F.lit(16.0), gap * UNIT / F.greatest("slope", F.lit(1.0))))
        inside = (low.isNull() | (newton > low)) & (high.isNull() | (newton < high))
        close = F.abs(gap) <= tolerance * F.col("target") + 0.5
        moved = sums.select(
            "source", "source_size", "target", "mean",
            F.when(close, F.col("tilt")).when(inside, newton).otherwise((low + high) / 2).alias("tilt"),
            low.alias("low"), high.alias("high"), (~close).alias("open"))
        state = stored(state.where("not open").unionByName(moved), "mix-tilts")
    raise RuntimeError(f"source targets not met after {MAX_STEPS} Newton steps")


def _with_phase(rates: DataFrame) -> DataFrame:
    """Add each source's starting point of rounding, the one with the least error in words."""
    tried = rates.withColumn("phase", F.explode(F.sequence(F.lit(0), F.lit(UNIT - 1), F.lit(UNIT // PHASES))))
    start = F.col("before") + F.col("phase")
    copies = F.floor((start + F.col("n") * F.col("rate")) / UNIT) - F.floor(start / UNIT)
    best = (tried.groupBy("source", "target", "phase").agg(F.sum(copies * F.col("size")).alias("words"))
            .groupBy("source").agg(F.min(F.struct(F.abs(F.col("words") - F.col("target")), "phase"))["phase"].alias("phase")))
    return rates.alias("r").join(best.alias("b"), F.col("r.source").eqNullSafe(F.col("b.source"))) \
        .select("r.*", "phase")


def mix_documents(docs: DataFrame, size: Column, source: str = "source", doc_id: str = "doc_id",
                  weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                  cap: float = 2.0) -> DataFrame:
    """How often the mix takes each document.

    ``size`` is the document's number of words. Returns one row per input row:
    ``document`` (a struct of all its columns, so no name can clash), size,
    source, source_size, target, rate and copies. Each source's copies add up
    to its target in words, but for about one document.

    A null source is a source of its own. Documents without words are taken
    once, unless their source has a target of 0 and words. Repeated rows are documents
    like any other. An empty table gives an empty result.
    """
    rows = docs.select(F.struct("*").alias("document"), F.col(doc_id).alias("mix_id"),
                       F.col(source).alias("source"), size.cast("long").alias("size"),
                       F.pmod(F.xxhash64(doc_id), F.lit(PARTS)).cast("int").alias("part"))
    parts = stored(rows.groupBy("source", "size", "part").agg(F.count("*").alias("n")), "mix-parts")
    cells = stored(parts.groupBy("source", "size").agg(F.sum("n").alias("n")), "mix-cells")
    sizes = cells.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    tilts = solve_tilts(cells, share_targets(sizes, weights, share, cap), cap)

    # How many copies the smaller documents of the source take; the running sum
    # goes over distinct sizes, not documents.
    smaller = (Window.partitionBy("source").orderBy("size")
               .rowsBetween(Window.unboundedPreceding, -1))
    fixed = F.when((F.col("size") == 0) & ((F.col("target") > 0) | (F.col("source_size") == 0)), UNIT) \
        .when(F.col("tilt").isNotNull(), _rate(F.col("tilt"), F.col("size"), F.col("mean"), cap)) \
        .when(F.col("target") > 0, round(cap * UNIT)).otherwise(0)
    rates = _with_phase(stored(
        cells.alias("c").join(tilts.alias("t"), F.col("c.source").eqNullSafe(F.col("t.source")))
        .select("c.*", "source_size", "target", fixed.cast("long").alias("rate"))
        .withColumn("before", F.coalesce(F.sum(F.col("n") * F.col("rate")).over(smaller), F.lit(0))), "mix-rates"))

    # A document's place among those of its source and size: the parts before its own, then its rank in there.
    earlier = (Window.partitionBy("p.source", "p.size").orderBy("part")
               .rowsBetween(Window.unboundedPreceding, -1))
    placed = stored(
        parts.alias("p").join(rates.alias("r"), F.col("p.source").eqNullSafe(F.col("r.source")) & (F.col("p.size") == F.col("r.size")))
        .select("p.source", "p.size", "part", "source_size", "target", "rate", "phase",
                (F.col("before") + F.coalesce(F.sum("p.n").over(earlier), F.lit(0)) * F.col("rate")).alias("before")), "mix-places")
    joined = rows.alias("d").join(
        placed.alias("r"), F.col("d.source").eqNullSafe(F.col("r.source")) & (F.col("d.size") == F.col("r.size"))
        & (F.col("d.part") == F.col("r.part")))
    rank = F.row_number().over(Window.partitionBy("d.source", "d.size", "d.part").orderBy("mix_id")) - 1
    start = F.col("before") + rank * F.col("rate") + F.col("phase")
    copies = F.floor((start + F.col("rate")) / UNIT) - F.floor(start / UNIT)
    return joined.select("document", "d.size", "d.source", "source_size", "target",
                         (F.col("rate") / UNIT).alias("rate"), copies.cast("int").alias("copies"))


def mixed_corpus(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: each document as often as the mix takes it, columns unchanged."""
    mixed = mix_documents(docs, n_words(F.col("text")), **settings)
    return (mixed.where("copies > 0")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("document.*"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of 1.5 times the corpus takes from each document."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", n_words(F.col("text")).alias("words"))
    return mix_documents(docs, F.col("words")).select(
        F.col("document.doc_id").alias("doc_id"), "size", "source_size", "target",
        (F.col("copies") * F.col("size")).alias("taken"), "source", "rate", "copies")
