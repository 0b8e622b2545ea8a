"""Which tokens of two tokenizers cover the same bytes of a text.

Both tokenizers cut a text into byte ranges. Where a token of each ends at the same
byte, the text falls into groups: the smallest runs of tokens that match as a whole. Two
tokens are linked if their ranges overlap.

A very long document is cut into ranges that different tasks work on. A range may begin or end in
the middle of a token or of a group, so its result is a fragment with three parts:

    head    tokens up to the first common end, whose group may have begun before
    groups  all groups that lie inside
    tail    tokens after the last common end, whose group goes on behind

Two neighbouring fragments make one fragment: the tail of the left one and the head of the
right one close a group. That operation is associative, so fragments are joined as a tree, a few at
a time in each task. Each range is encoded with a little text around it, from a place where both
tokenizers start afresh: a single space between two words. For the same reason the words of shorter
texts are aligned once each and then looked up.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field, fields, replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.llm.common import read_table, stored

# Longer texts are cut into ranges of so many characters.
RANGE_CHARS = 1 << 15
# A range begins only where both tokenizers start afresh at most so many characters before and after.
MARGIN = 1 << 10
# Neighbouring fragments that one task joins.
JOINED = 16
# Texts encoded at once hold about so many characters.
BATCH_CHARS = 1 << 20
# The counts of at most so many token pairs (about 100 MB) are sent to all tasks.
BROADCAST_PAIRS = 2_000_000

# Words that a task remembers, about 350 bytes each, and the longest of them.
KNOWN_WORDS = 300_000
KNOWN_CHARS = 100

_WORD_START = re.compile(r"(?<=\S) (?=\S)")
_LINKS = "links array<struct<pair: bigint, times: bigint>>"
RESULT = f"doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, {_LINKS}"


def _no_ids() -> np.ndarray:
    return np.zeros(0, np.int64)


def _byte_level_bytes(token: str, plain: dict[str, int]) -> bytes:
    return bytes(plain[c] for c in token) if all(c in plain for c in token) else token.encode()


def _piece_bytes(piece: str, is_byte: bool) -> bytes:
    return bytes([int(piece[3:-1], 16)]) if is_byte else piece.replace("▁", " ").encode()


class TokenizerPair:
    """A byte-level tokenizer A and a piece tokenizer B that puts a space before each text."""

    def __init__(self, byte_level: str, pieces: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer
        self.a, self.b = Tokenizer.from_str(byte_level), SentencePieceProcessor(model_proto=pieces)
        self.a.encode_special_tokens = True
        # Byte-level vocabularies write printable Latin-1 bytes as themselves, the others from U+0100 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        plain = {chr(b): b for b in shown}
        plain |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain.values())}
        vocabulary = self.a.get_vocab()
        self.bytes_a = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.bytes_a[i] = _byte_level_bytes(token, plain)
        self.bytes_b = [_piece_bytes(self.b.id_to_piece(i), self.b.is_byte(i)) for i in range(self.b.get_piece_size())]
        self.sizes_a, self.sizes_b = (np.array([len(x) for x in t]) for t in (self.bytes_a, self.bytes_b))
        # Each id as text with what may follow it: of A "," or "|", of B "," or ";".
        self.names = [b"%d%c" % (i, c) for table, ends in ((self.bytes_a, b",|"), (self.bytes_b, b",;"))
                      for c in ends for i in range(len(table))]
        #: The words met so far: their groups, links, and numbers of tokens of A and B.
        self.known: dict[str, tuple[bytes, bytes, int, int] | None] = {}

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray] | None]:
        """Ids of A and B for each text; None if it is empty or the tokens' bytes aren't those of the text."""
        spaced = [" " + x for x in texts]
        found_a = self.a.encode_batch_fast(spaced, add_special_tokens=False)
        for text, a, b in zip(spaced, found_a, self.b.encode(texts, num_threads=1)):
            raw, a = text.encode(), a.ids
            same = (len(text) > 1 and b"".join([self.bytes_a[i] for i in a]) == raw
                    and b"".join([self.bytes_b[i] for i in b]) == raw)
            yield (np.array(a, np.int64), np.array(b, np.int64)) if same else None


    def align(self, texts: list[str]) -> Iterator[Fragment | None]:
        """The groups and links of whole texts; None as in ``encode``."""
        split = [_WORD_START.split(x) for x in texts]
        words = {w for x in split for w in x}
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        new = words - self.known.keys()
        inner = [w for w in new if w and w == w.strip()]
        self._learn(inner)
        for word in new.difference(inner):
            self._learn([word])
        for parts in split:
            found = [self.known[w] for w in parts]
            if None in found:
                yield None
                continue
            groups, links, n_a, n_b = zip(*found)
            pairs, times = np.unique(np.frombuffer(b"".join(links), np.int64), return_counts=True)
            groups = b"".join(groups)
            yield Fragment(True, n_a=sum(n_a), n_b=sum(n_b), n_groups=groups.count(b";"), groups=groups, pairs=pairs, times=times)
        for word in words:
            if len(word) > KNOWN_CHARS:
                del self.known[word]

    def _learn(self, words: list[str]) -> None:
        """Align new words, all in a row; several may not begin or end with white space."""
        if not words:
            return
        ids, = self.encode([" ".join(words)])
        if ids is None:  # look for the words that can't be aligned
            half = len(words) // 2
            if half:
                self._learn(words[:half])
                self._learn(words[half:])
            else:
                self.known[words[0]] = None
            return
        names, links, cuts = _overlaps(self, *ids)
        ends = np.cumsum([len(w.encode()) + 1 for w in words])
        n_a, n_b = (np.diff(np.searchsorted(np.cumsum(sizes[x]), ends, "right"), prepend=0).tolist()
                    for sizes, x in ((self.sizes_a, ids[0]), (self.sizes_b, ids[1])))
        at = first = 0
        for word, a, b, end in zip(words, n_a, n_b, np.searchsorted(cuts, ends, "right").tolist()):
            self.known[word] = b"".join([self.names[i] for i in names[at:at + a + b]]), links[first:end].tobytes(), a, b
            at, first = at + a + b, end


@dataclass
class Fragment:
    """Aligned tokens of a byte range. ``closed`` tells whether it holds a common end."""

    closed: bool = False
    head_a: np.ndarray = field(default_factory=_no_ids)
    head_b: np.ndarray = field(default_factory=_no_ids)
    tail_a: np.ndarray = field(default_factory=_no_ids)
    tail_b: np.ndarray = field(default_factory=_no_ids)
    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    groups: bytes = b""
    pairs: np.ndarray = field(default_factory=_no_ids)
    times: np.ndarray = field(default_factory=_no_ids)


FRAGMENT = ("doc long, doc_id long, part int, valid boolean, closed boolean, head_a array<long>, head_b array<long>, "
            "tail_a array<long>, tail_b array<long>, n_a long, n_b long, n_groups long, groups binary, "
            "pairs array<long>, times array<long>")


def _overlaps(pair: TokenizerPair, a: np.ndarray, b: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """The tokens in the order of their groups, as places in ``names``; the linked pairs; and where each overlap ends."""
    ends_a, ends_b = np.cumsum(pair.sizes_a[a]), np.cumsum(pair.sizes_b[b])
    common = np.intersect1d(ends_a, ends_b, assume_unique=True)
    group_a, group_b = np.searchsorted(common, ends_a), np.searchsorted(common, ends_b)
    names = np.concatenate((a + len(pair.sizes_a) * (common[group_a] == ends_a),
                            b + len(pair.sizes_b) * (common[group_b] == ends_b) + 2 * len(pair.sizes_a)))
    order = np.argsort(np.concatenate((2 * group_a, 2 * group_b + 1)), kind="stable")
    # Between two neighbouring ends, of whichever tokenizer, lies the overlap of one pair of tokens.
    cuts = np.union1d(ends_a, ends_b)
    links = a[np.searchsorted(ends_a, cuts)] * len(pair.sizes_b) + b[np.searchsorted(ends_b, cuts)]
    return names[order].tolist(), links, cuts


def aligned(pair: TokenizerPair, a: np.ndarray, b: np.ndarray) -> Fragment:
    """The groups and links of tokens that begin and end at the same bytes."""
    if not len(a):
        return Fragment(closed=True)
    names, links, _ = _overlaps(pair, a, b)
    pairs, times = np.unique(links, return_counts=True)
    groups = b"".join([pair.names[i] for i in names])
    return Fragment(True, n_a=len(a), n_b=len(b), n_groups=groups.count(b";"), groups=groups, pairs=pairs, times=times)


def range_fragment(pair: TokenizerPair, a: np.ndarray, b: np.ndarray, start: int, stop: int) -> Fragment:
    """The fragment of the tokens that end after byte ``start`` and up to ``stop``."""
    ends_a, ends_b = np.cumsum(pair.sizes_a[a]), np.cumsum(pair.sizes_b[b])
    common = np.intersect1d(ends_a, ends_b, assume_unique=True)
    common = common[(common > start) & (common <= stop)]
    marks = [start, *common[[0, -1]], stop] if len(common) else [start, stop]
    (a0, a1, *more_a), (b0, b1, *more_b) = (np.searchsorted(e, marks, "right") for e in (ends_a, ends_b))
    head = Fragment(head_a=a[a0:a1], head_b=b[b0:b1], n_a=a1 - a0, n_b=b1 - b0)
    if not len(common):
        return head
    (a2, a3), (b2, b3) = more_a, more_b
    inner = aligned(pair, a[a1:a2], b[b1:b2])
    return replace(inner, head_a=head.head_a, head_b=head.head_b, tail_a=a[a2:a3], tail_b=b[b2:b3], n_a=a3 - a0, n_b=b3 - b0)


def _add_links(parts: list[Fragment]) -> tuple[np.ndarray, np.ndarray]:
    pairs, which = np.unique(np.concatenate([p.pairs for p in parts]), return_inverse=True)
    times = np.zeros(len(pairs), np.int64)
    np.add.at(times, which, np.concatenate([p.times for p in parts]))
    return pairs, times


def joined(pair: TokenizerPair, left: Fragment, right: Fragment) -> Fragment:
    """The fragment of two neighbouring ranges."""
    n = {"n_a": left.n_a + right.n_a, "n_b": left.n_b + right.n_b}
    if not left.closed:
        return replace(right, head_a=np.concatenate((left.head_a, right.head_a)),
                       head_b=np.concatenate((left.head_b, right.head_b)), **n)
    tail_a, tail_b = np.concatenate((left.tail_a, right.head_a)), np.concatenate((left.tail_b, right.head_b))
    if not right.closed:
        return replace(left, tail_a=tail_a, tail_b=tail_b, **n)
    middle = aligned(pair, tail_a, tail_b)
    pairs, times = _add_links([left, middle, right])
    return Fragment(True, left.head_a, left.head_b, right.tail_a, right.tail_b, **n,
                    n_groups=left.n_groups + middle.n_groups + right.n_groups,
                    groups=left.groups + middle.groups + right.groups, pairs=pairs, times=times)


# A worker's tokenizers are kept from task to task.
_tokenizers = lru_cache(maxsize=1)(TokenizerPair)


def _texts(column: pa.Array) -> list[str]:
    return [(x or b"").decode("utf-8", "replace") for x in column.cast(pa.binary()).to_pylist()]


def _results(doc_ids: list, found: list[Fragment | None]) -> pa.RecordBatch:
    """Rows of ``RESULT``; a document without tokens has zeros."""
    whole = [f or Fragment() for f in found]
    links = pa.StructArray.from_arrays([pa.array(np.concatenate([getattr(f, x) for f in whole]), pa.int64())
                                        for x in ("pairs", "times")], ["pair", "times"])
    offsets = np.cumsum([0, *(len(f.pairs) for f in whole)])
    return pa.RecordBatch.from_arrays(
        [pa.array(doc_ids, pa.int64()), *(pa.array([int(getattr(f, x)) for f in whole], pa.int64()) for x in ("n_a", "n_b", "n_groups")),
         pa.array([int(f.times.sum()) for f in whole], pa.int64()),
         pa.array([hashlib.sha256(f.groups[:-1]).hexdigest() if f.n_a else "" for f in whole], pa.string()),
         pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), links)],
        ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"])


def _whole_documents(batches: Iterator[pa.RecordBatch], shared: Broadcast) -> Iterator[pa.RecordBatch]:
    pair = _tokenizers(*shared.value)
    for batch in batches:
        step = max(1, batch.num_rows * BATCH_CHARS // max(batch.column(1).nbytes, 1))
        for at in range(0, batch.num_rows, step):
            rows = batch.slice(at, step)
            yield _results(rows.column(0).to_pylist(),
                           list(pair.align(_texts(rows.column(1)))))


def text_ranges(text: str) -> Iterator[dict]:
    """Cut a text, with a space before it, into ranges: each with the text around it and its place in that."""
    full = " " + text
    before, starts, after = [0], [0], []
    for at in range(RANGE_CHARS, len(full), RANGE_CHARS):
        first = _WORD_START.search(full, at - MARGIN, at + 1)
        last = _WORD_START.search(full, at, at + MARGIN)
        if first and last:
            before.append(first.start())
            starts.append(at)
            after.append(last.start())
    for part, (low, start, stop, high) in enumerate(zip(before, starts, [*starts[1:], len(full)], [*after, len(full)])):
        yield {"part": part, "text": full[low + 1:high], "start": start - low, "stop": stop - low}


def _range_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("doc", pa.int64()), ("doc_id", pa.int64()), ("part", pa.int32()), ("text", pa.string()),
                        ("start", pa.int32()), ("stop", pa.int32())])
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1)
            (doc,), (doc_id,), (text,) = row.column(0).to_pylist(), row.column(1).to_pylist(), _texts(row.column(2))
            yield pa.RecordBatch.from_pylist([{"doc": doc, "doc_id": doc_id} | x for x in text_ranges(text)], schema)


def _fragment_batch(rows: list[tuple[int, int | None, int, Fragment | None]]) -> pa.RecordBatch:
    types = {"closed": pa.bool_(), "groups": pa.binary()} | dict.fromkeys(("n_a", "n_b", "n_groups"), pa.int64())
    parts = [f or Fragment() for *_, f in rows]
    columns = {"doc": pa.array([r[0] for r in rows], pa.int64()), "doc_id": pa.array([r[1] for r in rows], pa.int64()),
               "part": pa.array([r[2] for r in rows], pa.int32()), "valid": pa.array([r[3] is not None for r in rows])}
    for field in fields(Fragment):
        columns[field.name] = pa.array([getattr(f, field.name) for f in parts], types.get(field.name, pa.list_(pa.int64())))
    return pa.RecordBatch.from_pydict(columns)


def _fragments(batches: Iterator[pa.RecordBatch], shared: Broadcast) -> Iterator[pa.RecordBatch]:
    pair = _tokenizers(*shared.value)
    for batch in batches:
        for i in range(batch.num_rows):
            row, = batch.slice(i, 1).to_pylist()
            ids, = pair.encode([row["text"]])
            start, stop = (len((" " + row["text"])[:row[x]].encode()) for x in ("start", "stop"))
            yield _fragment_batch([(row["doc"], row["doc_id"], row["part"], ids and range_fragment(pair, *ids, start, stop))])


def _fragment(row: dict) -> Fragment:
    return Fragment(**{x.name: np.array(row[x.name], np.int64) if isinstance(row[x.name], list) else row[x.name]
                       for x in fields(Fragment)})


def _join_neighbours(key: tuple, rows: pa.Table, shared: Broadcast) -> pa.Table:
    pair, whole, valid = _tokenizers(*shared.value), Fragment(), True
    for batch in rows.sort_by("part").to_batches(max_chunksize=1):
        row, = batch.to_pylist()
        valid &= row["valid"]
        whole = joined(pair, whole, _fragment(row))
    doc, part = (x.as_py() for x in key)
    return pa.Table.from_batches([_fragment_batch([(doc, row["doc_id"], part, whole if valid else None)])])


def _close(batches: Iterator[pa.RecordBatch], shared: Broadcast) -> Iterator[pa.RecordBatch]:
    """Results of whole documents: their start closes the first group, so their head is one."""
    for batch in batches:
        for i in range(batch.num_rows):
            row, = batch.slice(i, 1).to_pylist()
            whole = joined(_tokenizers(*shared.value), Fragment(True), _fragment(row)) if row["valid"] else None
            yield _results([row["doc_id"]], [whole])


def aligned_documents(docs: DataFrame, byte_level_file: str, piece_file: str, doc_id: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Align the tokens of each text: one row of ``RESULT`` per row.

    n_a and n_b count the tokens, n_groups the groups and n_links the overlapping pairs.
    groups_sha256 is the digest of the groups in the form ``a1,a2|b1;a3|b2,b3``. links lists
    the distinct pairs of ids, as id of A times the size of B's vocabulary plus id of B, with how often
    each occurs. A text that is null or empty, or that a tokenizer doesn't give back byte for byte, has zeros,
    no links and an empty digest. Rows that repeat an id are documents of their own. Only
    the named columns are read.
    """
    with open(byte_level_file, encoding="utf-8") as a, open(piece_file, "rb") as b:
        shared = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))
    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    is_long = F.coalesce(F.length("text") > RANGE_CHARS, F.lit(False))
    short = source.where(~is_long).mapInArrow(lambda x: _whole_documents(x, shared), RESULT)

    ranges = stored(source.where(is_long).select(F.monotonically_increasing_id().alias("doc"), "doc_id", "text")
                    .mapInArrow(_range_rows, "doc long, doc_id long, part int, text string, start int, stop int"), "text-ranges")
    last = ranges.agg(F.max("part")).first()[0] or 0
    fragments = ranges.repartition("doc", "part").mapInArrow(lambda x: _fragments(x, shared), FRAGMENT)
    while last:
        fragments = (fragments.groupBy("doc", F.expr(f"part div {JOINED}").alias("next"))
                     .applyInArrow(lambda key, x: _join_neighbours(key, x, shared), FRAGMENT))
        last //= JOINED
    return short.unionByName(fragments.mapInArrow(lambda x: _close(x, shared), RESULT))


def score_alignments(found: DataFrame, n_b_ids: int) -> DataFrame:
    """Weigh each document's links by how many documents hold the same pair of ids.

    ``found`` comes from ``aligned_documents``, ``n_b_ids`` is the size of B's vocabulary. Adds n_best, the links
    whose pair is the most common one of its id of A (ties included), and count_sum, the number of documents
    summed over all links; drops links.
    """
    found = stored(found.withColumn("row", F.monotonically_increasing_id()), "alignments")
    links = found.select("row", F.inline("links"))
    counts = links.groupBy("pair").agg(F.count("*").alias("docs"))
    highest = counts.groupBy(F.expr(f"pair div {n_b_ids}").alias("a")).agg(F.max("docs").alias("most"))
    rated = stored(counts.withColumn("a", F.expr(f"pair div {n_b_ids}")).join(highest, "a")
                   .select("pair", "docs", (F.col("docs") == F.col("most")).alias("best")), "pair-counts")
    if rated.count() <= BROADCAST_PAIRS:
        rated = F.broadcast(rated)
    sums = links.join(rated, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("docs")).alias("count_sum"))
    return (found.drop("links").join(sums, "row", "left")
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
                    F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256"))


def document_alignments(spark: SparkSession, root: str) -> DataFrame:
    """Alignment of a byte-level BPE with a piece BPE over all documents."""
    from sentencepiece import SentencePieceProcessor
    folder = os.environ["TOKENIZER_DIR"]
    pieces = os.path.join(folder, "piece_bpe_32k.model")
    found = aligned_documents(read_table(spark, root, "documents"), os.path.join(folder, "byte_bpe_50k.json"), pieces)
    return score_alignments(found, SentencePieceProcessor(model_file=pieces).get_piece_size())
