"""The best documents for each of many queries, ranked by the words they share.

A document's score adds up, over the query's terms, the term's weight times an impact that
grows with the term's frequency in the document and falls with the document's length. All
of it is integer arithmetic, so results are exact and ties are real.

The index is built for a stated set of queries, in segments of alike documents:

1. Each document becomes a vector of its counts of the queries' terms. One pass over the
   vectors gives the corpus statistics.
2. Within a segment every term has its posting list, clustered into blocks by the
   similarity of the documents. A block stores the largest impact that any of its
   documents has, coordinate by coordinate, for all terms that share a query with its own.
3. A query's score in a block can't exceed the sum of its weights times those maxima. The
   search opens blocks from the highest bound down and skips only those whose bound is
   below the score that a document needs by then.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordtally.llm.common import read_table, stored

# A term is a run of ASCII letters and digits and of characters beyond ASCII.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BEST = 10
# Queries are searched together up to about so many terms; further ones take another pass.
QUERY_TERMS = 1 << 14
# Cells (documents times terms) of a segment, and postings of a block.
SEGMENT_CELLS = 1 << 24
BLOCK = 64
# Summaries are kept in steps of this size, rounded up: impacts stay below a million.
STEP = 4096
# Random directions that stand for a vector when documents are compared.
DIRECTIONS = 32
# Bytes of text that are split into terms at once.
PIECE = 4 << 20

_TERMS_ONLY = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def query_terms(queries: DataFrame, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """How often each item holds each term: (item_id, term, times)."""
    lower = F.translate(F.col(text).cast("string"), string.ascii_uppercase, string.ascii_lowercase)
    return (queries.select(F.col(item_id).cast("long").alias("item_id"), lower.alias("text")).distinct()
            .select("item_id", F.explode(F.regexp_extract_all("text", F.lit(TERM_PATTERN), F.lit(0))).alias("term"))
            .groupBy("item_id", "term").agg(F.count("*").alias("times")))


def count_terms(text: bytes) -> Counter:
    """Occurrences of each term of a text."""
    found: Counter = Counter()
    at = 0
    while at < len(text):
        end = at + PIECE
        while end < len(text) and _TERMS_ONLY[text[end]] != 32:
            end += 1
        found.update(text[at:end].translate(_TERMS_ONLY).split())
        at = end
    return found


def _vectors(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    vocabulary = shared.value
    for batch in batches:
        for at in range(0, batch.num_rows, 1024):
            rows, found = batch.slice(at, 1024), []
            for text in rows.column(1).cast(pa.binary()).to_pylist():
                counts = count_terms(text or b"")
                found.append((sum(counts.values()), sorted((vocabulary[t], n) for t, n in counts.items() if t in vocabulary)))
            # Alike documents tend to have the same smallest values of a hash over their terms.
            near = [min((t * 0x9E3779B1 % 2**32 for t, _ in v), default=0) for _, v in found]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array([n for n, _ in found], pa.int64()), pa.array(near, pa.int64()),
                 pa.array([[t for t, _ in v] for _, v in found], pa.list_(pa.int32())),
                 pa.array([[n for _, n in v] for _, v in found], pa.list_(pa.int64()))],
                ["doc_id", "n", "near", "terms", "times"])


@dataclass
class Queries:
    """Items with the ids and weights of their terms, and what impacts depend on."""

    items: list[tuple[int | None, np.ndarray, np.ndarray]]
    n_terms: int
    n_docs: int
    n_words: int

    def __post_init__(self):
        related: list[set[int]] = [set() for _ in range(self.n_terms)]
        for _, terms, _ in self.items:
            for t in terms.tolist():
                related[t].update(terms.tolist())
        #: For each term, all terms that share an item with it.
        self.related = [np.array(sorted(x), np.int32) for x in related]

    def impacts(self, n: int, times: np.ndarray) -> np.ndarray:
        """What occurrences in a document of ``n`` terms are worth."""
        return (1_000_000_000 * times) // (1000 * times + 8 * (25 + 75 * n * self.n_docs // self.n_words))

    @property
    def segment_docs(self) -> int:
        return max(SEGMENT_CELLS // max(self.n_terms, 1), 64)


SEGMENT = ("doc_ids array<long>, doc_terms array<array<int>>, impacts array<array<int>>, "
           "block_terms array<int>, block_docs array<array<int>>, summaries array<binary>")


def _table(rows: list, columns: list, n_terms: int) -> np.ndarray:
    cells = np.zeros((len(rows), n_terms), np.int32)
    for i, (terms, values) in enumerate(zip(rows, columns)):
        cells[i, terms] = values
    return cells


def posting_blocks(impacts: np.ndarray, related: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray, bytes]]:
    """Blocks of each term's posting list: the term, the documents, and the summary over its related terms."""
    steps = (-(-impacts // STEP)).astype(np.uint8)
    directions = np.random.default_rng(3).normal(size=(impacts.shape[1], DIRECTIONS)).astype(np.float32)
    place = impacts.astype(np.float32) @ directions
    place /= np.maximum(np.linalg.norm(place, axis=1, keepdims=True), 1)
    for term in np.flatnonzero(impacts.any(axis=0)):
        docs = np.flatnonzero(impacts[:, term])
        centres = place[docs[BLOCK // 2::BLOCK]] if len(docs) > BLOCK else place[docs[:1]]
        nearest = (place[docs] @ centres.T).argmax(axis=1)
        for cluster in np.unique(nearest):
            block = docs[nearest == cluster]
            yield int(term), block, steps[np.ix_(block, related[term])].max(axis=0).tobytes()


def _segments(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    queries: Queries = shared.value

    def close(rows: list[dict]) -> pa.RecordBatch:
        terms = [np.array(r["terms"]) for r in rows]
        impacts = [queries.impacts(r["n"], np.array(r["times"])) for r in rows]
        blocks = list(posting_blocks(_table(terms, impacts, queries.n_terms), queries.related))
        return pa.RecordBatch.from_pylist([{
            "doc_ids": [r["doc_id"] for r in rows], "doc_terms": terms, "impacts": impacts,
            "block_terms": [b[0] for b in blocks], "block_docs": [b[1] for b in blocks], "summaries": [b[2] for b in blocks]}],
            pa.schema([("doc_ids", pa.list_(pa.int64())), ("doc_terms", pa.list_(pa.list_(pa.int32()))),
                       ("impacts", pa.list_(pa.list_(pa.int32()))), ("block_terms", pa.list_(pa.int32())),
                       ("block_docs", pa.list_(pa.list_(pa.int32()))), ("summaries", pa.list_(pa.binary()))]))

    rows: list[dict] = []
    for batch in batches:
        for at in range(0, batch.num_rows, 512):
            rows += batch.slice(at, 512).to_pylist()
            while len(rows) >= queries.segment_docs:
                yield close(rows[:queries.segment_docs])
                rows = rows[queries.segment_docs:]
    if rows:
        yield close(rows)


class TopDocuments:
    """The best documents of each item so far."""

    def __init__(self, queries: Queries, best: int):
        self.queries, self.best = queries, best
        self.scores = [np.zeros(0, np.int64) for _ in queries.items]
        self.docs = [np.zeros(0, np.int64) for _ in queries.items]
        self.opened = self.skipped = 0

    def add(self, segment: dict) -> None:
        """Search a segment of the index for all items."""
        related = self.queries.related
        impacts = _table(segment["doc_terms"], segment["impacts"], self.queries.n_terms).astype(np.int64)
        doc_ids, block_docs = np.array(segment["doc_ids"], np.int64), segment["block_docs"]
        first: dict[int, int] = {}
        for i, term in enumerate(segment["block_terms"]):
            first.setdefault(term, i)
        ends = dict(zip(first, [*list(first.values())[1:], len(block_docs)]))
        summaries = {t: np.frombuffer(b"".join(segment["summaries"][i:ends[t]]), np.uint8).reshape(-1, len(related[t]))
                     for t, i in first.items()}
        for item, (_, terms, weights) in enumerate(self.queries.items):
            held = [t for t in terms.tolist() if t in first]
            if not held:
                continue
            blocks = np.concatenate([np.arange(first[t], ends[t]) for t in held])
            bounds = np.concatenate([summaries[t][:, np.searchsorted(related[t], terms)] @ weights for t in held]) * STEP
            order = np.argsort(-bounds, kind="stable")
            unseen, at, step = np.ones(len(doc_ids), bool), 0, 2
            while at < len(order) and bounds[order[at]] >= self._needed(item):
                some = order[at:at + step]
                some = some[bounds[some] >= self._needed(item)]
                docs = np.unique(np.concatenate([block_docs[i] for i in blocks[some]]))
                docs = docs[unseen[docs]]
                unseen[docs] = False
                self._keep(item, doc_ids[docs], impacts[np.ix_(docs, terms)] @ weights)
                self.opened, at, step = self.opened + len(some), at + len(some), 2 * step
            self.skipped += len(order) - at

    def _needed(self, item: int) -> int:
        return int(self.scores[item][-1]) if len(self.scores[item]) == self.best else 1

    def _keep(self, item: int, docs: np.ndarray, scores: np.ndarray) -> None:
        docs, scores = np.append(self.docs[item], docs[scores > 0]), np.append(self.scores[item], scores[scores > 0])
        order = np.lexsort((docs, -scores))[:self.best]
        self.docs[item], self.scores[item] = docs[order], scores[order]


def _search(batches: Iterator[pa.RecordBatch], shared, best: int) -> Iterator[pa.RecordBatch]:
    found = TopDocuments(shared.value, best)
    for batch in batches:
        for i in range(batch.num_rows):
            found.add(batch.slice(i, 1).to_pylist()[0])
    for (item_id, *_), docs, scores in zip(found.queries.items, found.docs, found.scores):
        yield pa.RecordBatch.from_arrays([pa.array([item_id] * len(docs), pa.int64()), pa.array(docs), pa.array(scores)],
                                         ["item_id", "doc_id", "score"])


def _search_together(source: DataFrame, terms: DataFrame, best: int) -> DataFrame:
    """Candidates for the items of one pass: each task's best documents."""
    context = source.sparkSession.sparkContext
    rows = terms.orderBy("item_id", "term").collect()
    vocabulary = {t.encode(): i for i, t in enumerate(sorted({r.term for r in rows}))}
    known = context.broadcast(vocabulary)
    vectors = stored(source.mapInArrow(lambda x: _vectors(x, known),
                                       "doc_id long, n long, near long, terms array<int>, times array<long>").where("n > 0"),
                     "term-vectors")
    n_docs, n_words = vectors.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = dict(vectors.select(F.explode("terms").alias("t")).groupBy("t").count().collect())
    weight = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held.get(i, 0) + 1))) for i in range(len(vocabulary))]
    items: dict[int | None, list[tuple[int, int]]] = {}
    for r in rows:
        term = vocabulary[r.term.encode()]
        items.setdefault(r.item_id, []).append((term, r.times * weight[term]))
    queries = context.broadcast(Queries(
        [(i, *np.array(sorted(x), np.int64).T) for i, x in items.items()], len(vocabulary), n_docs, n_words))
    index = (vectors.where("doc_id is not null and size(terms) > 0")
             .repartitionByRange("near", "doc_id").sortWithinPartitions("near", "doc_id")
             .mapInArrow(lambda x: _segments(x, queries), SEGMENT))
    return index.mapInArrow(lambda x: _search(x, queries, best), "item_id long, doc_id long, score long")


def best_documents(docs: DataFrame, queries: DataFrame, best: int = BEST, doc_id: str = "doc_id", text: str = "text",
                   item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Rank all documents for each item: (item_id, rank, doc_id, score), the ``best`` ones with a score above 0.

    Equal scores rank by ascending id. Null texts have no terms. Texts that share an item id are one
    query, repeated rows count once. Documents without an id count in the statistics but aren't
    returned; rows that repeat an id are ranked one by one. Only the named columns are read.
    """
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    terms = stored(query_terms(queries, item_id, item_text), "query-terms")
    passes = max(1, -(-terms.count() // QUERY_TERMS))
    found = None
    for i in range(passes):
        some = _search_together(source, terms.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i), best)
        found = some if found is None else found.unionByName(some)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best) \
        .select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that are most like each benchmark item."""
    return best_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
