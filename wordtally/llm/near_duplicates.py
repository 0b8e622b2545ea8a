"""Groups of near-duplicate documents from an LSH forest over MinHash signatures.

Two documents are linked if their sets of word shingles overlap by a given share
of their union. The steps:

1. Each text becomes its set of distinct shingles, a digest of that set and a
   MinHash signature. Equal sets form one node, named by its smallest document id.
2. The forest: each tree sorts all signatures by its own order of their values.
   Documents that share many shingles share long prefixes in some of these orders,
   so each one's candidates are its neighbours, as far as the common prefix is long
   enough. Where many documents crowd together the neighbours share more values;
   the depth follows the region by itself.
3. Each node's most alike candidate is confirmed on the full sets, which finds most groups.
4. Neighbours are only a few of the rows that share a prefix. So wherever nodes of different
   groups share one, all their signatures are compared, too, however many there are: an original
   may have more copies than neighbours. Texts are read again only for those that may be alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.llm.bytewords import ASCII_LOWER, hash_spans, mix, powers, word_spans
from wordtally.llm.common import read_table, stored
from wordtally.llm.components import components

SHINGLE_WORDS = 5
MIN_PERCENT = 75
# Values of a signature, trees of the forest, trees in which neighbours are looked at, and how many on each side.
VALUES = 64
TREES = 32
NEIGHBOUR_TREES = 8
NEIGHBOURS = 4
# Shortest common prefix of neighbours, in values of 16 bits.
MIN_DEPTH = 2
# The first groups come from neighbours that agree in this share of values; all others are found later.
MIN_AGREEMENT = 0.75
# All rows that share so many values at the start of a tree's order are compared. At the threshold
# about 1 pair in 200,000 shares no such prefix, and 1 in 2 million agrees in fewer values than these.
DEPTH = 3
LEAST_AGREED = 30
# They meet in blocks of about so many signatures, and of so many shingles.
BLOCK_ROWS = 4096
BLOCK_SHINGLES = 250_000
# Bits of the sieve that spares a shuffle of all rows: 2 ** 19 rows of 64 bits at most, at any corpus size.
SIEVE_BITS = 1 << 25

_SEEDS = np.random.default_rng(7).integers(1, 2**63, (2, VALUES), dtype=np.uint64) | np.uint64(1)
_ORDERS = [np.random.default_rng(100 + t).permutation(VALUES) for t in range(TREES)]


def shingle_set(text: bytes, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of the text's word shingles; a shorter text is one shingle."""
    raw = np.frombuffer(text.translate(ASCII_LOWER), np.uint8)
    hashes = hash_spans(raw, *word_spans(raw))
    if not len(hashes):
        return hashes
    width = min(words, len(hashes))
    weights = powers(0xD6E8FEB86659FD93, width)
    total = np.zeros(len(hashes) - width + 1, np.uint64)
    for i in range(width):
        total += hashes[i: i + len(total)] * weights[i]
    return np.unique(mix(total + np.uint64(width)))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each of ``VALUES`` hash functions over the set, cut to 16 bits."""
    least = np.full(VALUES, 2**64 - 1, np.uint64)
    for at in range(0, len(shingles), 4096):
        part = shingles[at: at + 4096, None] * _SEEDS[0] + _SEEDS[1]
        least = np.minimum(least, (part ^ (part >> np.uint64(29))).min(axis=0))
    return (mix(least) >> np.uint64(48)).astype(">u2")


def _features(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1024):
            rows = batch.slice(at, 1024)
            sets = [shingle_set(x or b"", words) for x in rows.column(1).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([
                rows.column(0), pa.array([len(x) for x in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(x.tobytes()) for x in sets], pa.binary()),
                pa.array([signature(x).tobytes() if len(x) else None for x in sets], pa.binary())],
                ["doc_id", "n_shingles", "set_key", "signature"])


def _tree_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per node and tree: the signature in the tree's order."""
    for batch in batches:
        for at in range(0, batch.num_rows, 4096):
            rows = batch.slice(at, 4096)
            values = np.frombuffer(b"".join(rows.column(1).to_pylist()), ">u2").reshape(-1, VALUES)
            for tree, order in enumerate(_ORDERS[:NEIGHBOUR_TREES]):
                packed = np.ascontiguousarray(values[:, order])
                yield pa.RecordBatch.from_arrays([
                    rows.column(0), pa.array(np.full(len(values), tree, np.int8)),
                    pa.array([x.tobytes() for x in packed], pa.binary())], ["node", "tree", "ordered"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of rows up to ``NEIGHBOURS`` places apart that share a prefix and agree enough."""
    keep = pa.RecordBatch.from_pylist([], pa.schema(
        [("node", pa.int64()), ("tree", pa.int8()), ("ordered", pa.binary())]))
    for batch in batches:
        rows = pa.Table.from_batches([keep, batch.cast(keep.schema)]).combine_chunks()
        node, tree = rows["node"].to_numpy(), rows["tree"].to_numpy()
        values = np.frombuffer(b"".join(rows["ordered"].to_pylist()), ">u2").reshape(-1, VALUES)
        for step in range(1, NEIGHBOURS + 1):
            # Of the rows kept from the batch before, pairs among themselves are known.
            new = max(keep.num_rows - step, 0)
            a, b = slice(new, len(node) - step), slice(new + step, None)
            if len(node) - step <= new:
                continue
            near = (tree[a] == tree[b]) & (node[a] != node[b])
            near &= (values[a, :MIN_DEPTH] == values[b, :MIN_DEPTH]).all(axis=1)
            at = np.flatnonzero(near) + new
            agreed = (values[at] == values[at + step]).sum(axis=1)
            at, agreed = at[agreed >= MIN_AGREEMENT * VALUES], agreed[agreed >= MIN_AGREEMENT * VALUES]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.minimum(node[at], node[at + step])), pa.array(np.maximum(node[at], node[at + step])),
                pa.array(agreed.astype(np.int32))], ["a", "b", "agreed"])
        last = rows.slice(max(len(rows) - NEIGHBOURS, 0)).combine_chunks().to_batches()
        keep = last[0] if last else keep


def candidate_pairs(nodes: DataFrame) -> DataFrame:
    """Neighbours in the trees: (a, b, agreed) with a < b, each pair once.

    ``nodes`` has node and signature. Each tree's order is cut into ranges over the
    whole cluster, so a crowded region is spread over tasks like any other.
    """
    trees = nodes.select("node", "signature").mapInArrow(_tree_rows, "node long, tree byte, ordered binary")
    ordered = trees.repartitionByRange("tree", "ordered", "node").sortWithinPartitions("tree", "ordered", "node")
    return (ordered.mapInArrow(_neighbours, "a long, b long, agreed int")
            .groupBy("a", "b").agg(F.max("agreed").alias("agreed")))


def _confirmed(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = []
        last, own = None, None
        for a, b, text_a, text_b in zip(*(batch.column(i).to_pylist() for i in range(4))):
            if text_b != last:
                last, own = text_b, shingle_set((text_b or "").encode(), words)
            other = shingle_set((text_a or "").encode(), words)
            both = len(np.intersect1d(own, other, assume_unique=True))
            if 100 * both >= percent * (len(own) + len(other) - both) and both:
                pairs.append({"a": a, "b": b})
        yield pa.RecordBatch.from_pylist(pairs, pa.schema([("a", pa.int64()), ("b", pa.int64())]))


def _sifted(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is in ``wanted`` and a few others, picked where they are read.

    The sieve has one bit for each hash of a key. The more keys share it, the more other rows
    pass, so the caller still joins. An exact semi join here would be moved before the sieve
    and shuffle all rows.
    """
    bit = F.pmod(F.xxhash64(key), F.lit(SIEVE_BITS))
    sieve = (wanted.select(key, bit.alias("bit")).selectExpr("shiftright(bit, 6) word", "shiftleft(1L, int(bit % 64)) one")
             .groupBy("word").agg(F.bit_or("one").alias("bits")))
    return (rows.withColumn("bit", bit).withColumn("word", F.shiftright("bit", 6)).join(F.broadcast(sieve), "word")
            .where("shiftright(bits, int(bit % 64)) & 1 = 1").drop("bit", "word", "bits"))


def _confirm(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets overlap enough."""
    texts = _sifted(texts, pairs.select(F.col("a").alias("node")).union(pairs.select("b")), "node")
    both = (pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
            .select("a", "b", "text_a", "text_b"))
    return both.mapInArrow(lambda x: _confirmed(x, words, percent), "a long, b long")


def _by_likeness(values: np.ndarray) -> np.ndarray:
    """Order of signatures, those first that agree most with the most common values."""
    usual = np.zeros(VALUES, values.dtype)
    for i in range(VALUES):
        found, count = np.unique(values[:, i], return_counts=True)
        usual[i] = found[count.argmax()]
    return np.argsort(-(values == usual).sum(axis=1), kind="stable")


def linked_rows(sets: list[np.ndarray], values: np.ndarray, group: np.ndarray, side: np.ndarray,
                percent: int) -> list[tuple[int, int]]:
    """Links that join all groups with a pair of rows alike enough.

    ``side`` is the block of each row; if there are two, only pairs across them count.
    An original is more like its copies than they are like each other. It comes early,
    joins them, and leaves few pairs to compare.
    """
    sizes = np.array([len(x) for x in sets])
    ids = np.split(np.unique(np.concatenate(sets), return_inverse=True)[1], np.cumsum(sizes)[:-1])
    own = np.zeros(max(x.max() for x in ids) + 1, bool)
    group, links, two_sides = group.copy(), [], side.min() != side.max()
    open_rows = np.ones(len(sets), bool)
    for row in _by_likeness(values) if len(sets) > 8 else range(len(sets)):
        open_rows[row] = False
        near = open_rows & (group != group[row])
        near &= 100 * np.minimum(sizes, sizes[row]) >= percent * np.maximum(sizes, sizes[row])
        if two_sides:
            near &= side != side[row]
        at = np.flatnonzero(near)
        if not len(at):
            continue
        own[ids[row]] = True
        starts = np.cumsum(sizes[at]) - sizes[at]
        both = np.add.reduceat(own[np.concatenate([ids[i] for i in at])], starts, dtype=np.int64)
        own[ids[row]] = False
        at = at[100 * both >= percent * (sizes[at] + sizes[row] - both)]
        joined, first = np.unique(group[at], return_index=True)
        links += [(row, i) for i in at[first]]
        group[np.isin(group, joined)] = group[row]
    return links


def _block_links(rows: pa.Table, words: int, percent: int) -> pa.Table:
    node = rows["node"].to_numpy()
    sets = [shingle_set((x or "").encode(), words) for x in rows["text"].to_pylist()]
    values = np.frombuffer(b"".join(rows["signature"].to_pylist()), ">u2").reshape(-1, VALUES)
    links = linked_rows(sets, values, rows["component"].to_numpy(), rows["own"].to_numpy(), percent)
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"a": node[a], "b": node[b]})


def _prefix_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per node and tree: the tree and the first values in its order, as one number."""
    for batch in batches:
        for at in range(0, batch.num_rows, 4096):
            node, component, packed = batch.slice(at, 4096).columns
            values = np.frombuffer(b"".join(packed.to_pylist()), ">u2").reshape(-1, VALUES).astype(np.int64)
            for tree, order in enumerate(_ORDERS):
                first = values[:, order[:DEPTH]] @ (1 << 16 * np.arange(DEPTH, dtype=np.int64))
                yield pa.RecordBatch.from_arrays([node, component, pa.array(first + (tree << 16 * DEPTH))],
                                                 ["node", "component", "prefix"])


def _alike(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Rows that agree with a row of another group under the same prefix: (node, prefix).

    A block's rows stand together. Each pair of rows is taken up in the first tree that brings it together.
    """
    kept: pa.Table | None = None
    for batch in chain(batches, [None]):
        table = kept if batch is None else pa.Table.from_batches([batch]) if kept is None else \
            pa.concat_tables([kept, pa.Table.from_batches([batch])])
        if table is None or not table.num_rows:
            continue
        prefix, low, high, own, component, size = (table[c].to_numpy() for c in
                                                   ("prefix", "low", "high", "own", "component", "n_shingles"))
        block = np.cumsum(np.append(True, (np.diff(prefix) != 0) | (np.diff(low) != 0) | (np.diff(high) != 0)))
        # The last block may go on in the next batch.
        whole = table.num_rows if batch is None else int(np.searchsorted(block, block[-1]))
        kept = table.slice(whole)
        values = np.frombuffer(b"".join(table["signature"].slice(0, whole).to_pylist()), ">u2").reshape(-1, VALUES)
        found, rows, step = np.zeros(whole, bool), np.arange(whole), 0
        while len(rows):
            step += 1
            rows = rows[rows + step < whole]
            rows = rows[block[rows] == block[rows + step]]
            near = rows[(component[rows] != component[rows + step]) & ((low[rows] == high[rows]) | (own[rows] != own[rows + step]))]
            near = near[100 * np.minimum(size[near], size[near + step]) >= percent * np.maximum(size[near], size[near + step])]
            for at in range(0, len(near), 65536):
                a = near[at:at + 65536]
                same = values[a] == values[a + step]
                enough = same.sum(axis=1) >= LEAST_AGREED
                a, same = a[enough], same[enough]
                earlier = np.zeros(len(a), bool)
                for tree, order in enumerate(_ORDERS):
                    earlier |= same[:, order[:DEPTH]].all(axis=1) & (tree < prefix[a] >> 16 * DEPTH)
                found[a[~earlier]] = found[a[~earlier] + step] = True
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(table["node"].to_numpy()[at]), pa.array(prefix[at])], ["node", "prefix"])


def _in_blocks(places: DataFrame, size: str, most: int) -> DataFrame:
    """Deal the rows of each prefix into blocks of about ``most`` units, and let each two blocks meet.

    ``places`` has node, component and prefix. Prefixes that only one group holds are left out.
    """
    shared = stored(places.groupBy("prefix").agg(
        F.sum(size).alias("size"), F.min("component").alias("least"), F.max("component").alias("last"))
        .where("least <> last").select("prefix", F.ceil(F.col("size") / most).alias("blocks")), "shared-prefixes")
    return (_sifted(places, shared, "prefix").join(shared, "prefix")
            .withColumn("own", F.pmod(F.xxhash64("node"), "blocks"))
            .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
            .select("node", "prefix", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
            .distinct())


def links_between_groups(nodes: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) that join all groups with alike nodes that share a prefix in any tree.

    ``nodes`` has node, component, n_shingles and signature. First only signatures meet. Texts follow
    for the few rows whose signature agrees enough with one of another group.
    """
    places = nodes.select("node", "component", "signature").mapInArrow(_prefix_rows, "node long, component long, prefix long")
    met = _in_blocks(places.withColumn("one", F.lit(1)), "one", BLOCK_ROWS).join(nodes, "node")
    alike = stored(met.repartition("prefix", "low", "high").sortWithinPartitions("prefix", "low", "high")
                   .select("node", "prefix", "low", "high", "own", "component", "n_shingles", "signature")
                   .mapInArrow(lambda x: _alike(x, percent), "node long, prefix long").distinct(), "alike-rows")

    met = stored(_in_blocks(alike.join(nodes.select("node", "component", "n_shingles"), "node"), "n_shingles", BLOCK_SHINGLES),
                 "shared-prefixes")
    needed = _sifted(texts, met, "node").dropDuplicates(["node", "text"])
    full = needed.join(nodes.select("node", "component", "signature").dropDuplicates(["node"]), "node")
    return (met.join(full, "node").groupBy("prefix", "low", "high")
            .applyInArrow(lambda x: _block_links(x, words, percent), "a long, b long"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    words: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles overlap by ``percent`` or more.

    Returns one row per input row: doc_id, n_shingles, component_id (smallest id
    reachable over links) and kept (whether that is the row's own id). Words are
    runs of characters other than ASCII white space, A-Z lower-cased; a text with fewer words is one
    shingle; null and empty texts have none and stand alone. Rows that share an id
    count as one document with several texts. Rows without an id are linked with
    nothing, have a null component_id and are kept. Only the named columns are read.
    """
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    features = stored(source.mapInArrow(
        lambda x: _features(x, words), "doc_id long, n_shingles long, set_key binary, signature binary"), "shingles")

    named = features.where("doc_id is not null and n_shingles > 0")
    nodes = stored(named.groupBy("set_key").agg(F.min("doc_id").alias("node")), "shingle-nodes")
    signatures = named.join(nodes.withColumnRenamed("node", "doc_id"), ["set_key", "doc_id"], "left_semi") \
        .select(F.col("doc_id").alias("node"), "signature").distinct()
    pairs = stored(candidate_pairs(signatures), "candidate-pairs")

    # Each document's nearest candidate first: few texts meet, and most groups are found.
    ends = pairs.select(F.col("a").alias("node"), "agreed", "a", "b").union(pairs.select("b", "agreed", "a", "b"))
    nearest = stored(ends.groupBy("node").agg(F.max(F.struct("agreed", "a", "b")).alias("best"))
                     .select("best.a", "best.b").distinct(), "nearest-pairs")
    texts = source.withColumnRenamed("doc_id", "node")
    # An id with several texts links their nodes.
    of_id = named.join(nodes, "set_key").groupBy("doc_id", "node").agg(F.lit(1))
    several = of_id.groupBy("doc_id").agg(F.min("node").alias("a"), F.max("node").alias("last")).where("a <> last")
    same_id = of_id.join(several, "doc_id").select("a", F.col("node").alias("b"))
    links = stored(_confirm(nearest, texts, words, percent), "links")
    groups = components(links)
    grouped = named.join(nodes.withColumnRenamed("node", "doc_id"), ["set_key", "doc_id"], "left_semi") \
        .select(F.col("doc_id").alias("node"), "n_shingles", "signature").distinct() \
        .join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    more = stored(links_between_groups(grouped, texts, words, percent), "links")
    groups = components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more).union(same_id))

    return (features.withColumn("set_key", F.expr("if(doc_id is not null and n_shingles > 0, set_key, null)"))
            .join(nodes, "set_key", "left").join(groups, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "node", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def without_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """One document of each group of near duplicates, columns unchanged; repeated rows once."""
    keep = near_duplicates(docs, **settings).where("kept and doc_id is not null").select("doc_id").distinct()
    named = docs.join(keep, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.unionByName(docs.where("doc_id is null"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(read_table(spark, root, "documents"))
