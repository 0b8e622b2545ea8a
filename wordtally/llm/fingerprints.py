"""Fingerprints of documents by their most improbable byte windows (similarity digests).

Every window of 64 bytes has an entropy; ordinary prose keeps close to a usual level, so a
window is the rarer the further its entropy lies below or above it. Where a window is the rarest of
those around it, it is selected: the choice depends on the surrounding bytes only,
so a text keeps most of its selected windows when other parts change. Their
hashes go into a chain of Bloom filters, a new one whenever the last is full. Two
fingerprints are compared by the bits that their filters share beyond chance.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.llm.bytewords import mix, powers
from wordtally.llm.common import read_table

WINDOW = 64
# A window is selected if no other within so many bytes on either side is rarer.
REACH = 24
USUAL_ENTROPY = 3.9
FILTER_BYTES = 256
FILTER_WINDOWS = 128
HASHES = 4
# Longer texts are worked on in pieces of so many bytes, with the windows across the edges.
PIECE = 1 << 20

# c * log2(c) in steps of 2 ** -20: sums are exact wherever a text's windows begin.
_C_LOG_C = np.round(np.arange(WINDOW + 2) * np.log2(np.maximum(np.arange(WINDOW + 2), 1)) * 2**20).astype(np.int64)
_BYTE_VALUES = np.random.default_rng(64).integers(1, 2**64, 256, dtype=np.uint64)
_STEP = 0x9E3779B97F4A7C15
_BITS = np.array([bin(i).count("1") for i in range(256)])


def window_entropies(raw: np.ndarray) -> np.ndarray:
    """Entropy in bits of each window of ``WINDOW`` bytes.

    From one window to the next, one byte leaves and one comes. How often each of them occurs
    in between follows from the places of equal bytes.
    """
    n = len(raw)
    order = np.argsort(raw, kind="stable")
    rank = np.empty(n, np.int64)
    rank[order] = np.arange(n)
    keys = raw[order].astype(np.int64) * (2 * n + WINDOW) + order
    # Equal bytes among the WINDOW - 1 before each byte, and after it.
    before = np.empty(n, np.int64)
    before[order] = np.arange(n) - np.searchsorted(keys, keys - (WINDOW - 1))
    same_before = np.maximum(before, 0)
    after = np.empty(n, np.int64)
    after[order] = np.searchsorted(keys, keys + WINDOW) - 1 - np.arange(n)
    counts = np.bincount(raw[:WINDOW], minlength=256)
    first = _C_LOG_C[counts].sum()
    # Byte i leaves with `after[i]` equals left behind; byte i + WINDOW meets `same_before` equals.
    left, met = after[: n - WINDOW], same_before[WINDOW:]
    change = _C_LOG_C[left] - _C_LOG_C[left + 1] + _C_LOG_C[met + 1] - _C_LOG_C[met]
    total = np.concatenate(([first], first + np.cumsum(change)))
    return np.log2(WINDOW) - total / (WINDOW * 2**20)


def _sliding_max(values: np.ndarray, reach: int) -> np.ndarray:
    """Largest value within ``reach`` places on either side."""
    best = np.pad(values, reach, constant_values=-1)
    size, width = 1, 2 * reach + 1
    while size < width:
        step = min(size, width - size)
        best = np.maximum(best[:-step], best[step:])
        size += step
    return best


def _select(text: bytes, start: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the selected windows from ``start`` on."""
    places, found = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for at in range(start, len(text) - WINDOW + 1, PIECE):
        low = max(at - REACH, 0)
        raw = np.frombuffer(text, np.uint8)[low: at + PIECE + WINDOW - 1 + REACH]
        entropy = window_entropies(raw)
        hashes = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[raw] * powers(_STEP, len(raw)))))
        hashes = mix((hashes[WINDOW:] - hashes[:-WINDOW]) * powers(pow(_STEP, -1, 2**64), len(raw) - WINDOW + 1))
        # Steps of 1/64 bit; equally rare windows are told apart by their hashes.
        rarity = np.round(np.abs(entropy - USUAL_ENTROPY) * 64).astype(np.int64) << 32 | (hashes >> np.uint64(32)).astype(np.int64)
        chosen = np.flatnonzero(rarity == _sliding_max(rarity, REACH)) + low
        chosen = chosen[(chosen >= at) & (chosen < at + PIECE)]
        places.append(chosen)
        found.append(hashes[chosen - low])
    return np.concatenate(places), np.concatenate(found)


def selected_windows(text: bytes, like: tuple[np.ndarray, np.ndarray] | None = None,
                     same: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the selected windows; a text shorter than a window counts as one.

    ``like`` gives those of a text that begins with the same ``same`` bytes; they are
    taken over as far as nothing after these bytes bears on the choice.
    """
    if 0 < len(text) < WINDOW:
        return _select(text.ljust(WINDOW, b"\0"), 0)
    start = same - WINDOW - REACH + 1
    if like is None or start <= 0:
        return _select(text, 0)
    places, hashes = _select(text, start)
    kept = like[0] < start
    return np.concatenate((like[0][kept], places)), np.concatenate((like[1][kept], hashes))


def fingerprint(windows: np.ndarray) -> np.ndarray:
    """The windows' hashes in a chain of Bloom filters, one per row; without windows, one without bits."""
    windows = windows[np.sort(np.unique(windows, return_index=True)[1])]
    chain = -(-len(windows) // FILTER_WINDOWS) or 1
    bits = np.zeros((chain, FILTER_BYTES * 8), np.uint8)
    # Windows spread evenly over the chain, in order.
    row = np.arange(len(windows)) * chain // max(len(windows), 1)
    for k in range(HASHES):
        bits[row, (windows >> np.uint64(11 * k)).astype(np.int64) % (FILTER_BYTES * 8)] = 1
    return np.packbits(bits, axis=1)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """How much two fingerprints share, from 0 to 1.

    Each filter of the shorter chain takes its best counterpart; the bits both set,
    less those expected by chance, count against the most that they could share.
    Both empty: 1; one empty: 0.
    """
    if len(a) > len(b) or len(a) == len(b) and a.tobytes() > b.tobytes():
        a, b = b, a
    ones_a, ones_b = _BITS[a].sum(axis=1), _BITS[b].sum(axis=1)
    if not ones_a.any() or not ones_b.any():
        return float(not ones_a.any() and not ones_b.any())
    total = 0.0
    for row, ones in zip(a, ones_a):
        common = _BITS[b & row].sum(axis=1)
        chance = ones * ones_b / (FILTER_BYTES * 8)
        most = np.minimum(ones, ones_b)
        total += float(np.clip((common - chance) / np.maximum(most - chance, 1), 0, 1).max())
    return total / len(a)


def edited_text(text: str, following: str) -> str:
    """The last quarter of the characters replaced by the first as many of another text."""
    k = len(text) // 4
    return text[: len(text) - k] + following[:k]


RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come in order of part, borrowed and document; each is compared with the next."""
    waiting = None  # part, id, text, windows, fingerprint
    out: list[tuple] = []

    def rows() -> pa.RecordBatch:
        columns = list(zip(*out))
        names = [f.split()[0] for f in RESULT.split(", ")]
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        out.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    for batch in batches:
        for part, borrowed, doc_id, text in zip(*(batch.column(i).to_pylist() for i in range(4))):
            text = text or ""
            windows = selected_windows(text.encode())
            own = fingerprint(windows[1])
            if waiting and waiting[0] == part:
                _, before_id, before, windows_before, print_before = waiting
                edited = edited_text(before, text)
                same = len(before[: len(before) - len(before) // 4].encode())
                print_edited = fingerprint(selected_windows(edited.encode(), windows_before, same)[1])
                out.append((before_id, len(before), hashlib.sha256(edited.encode()).hexdigest(),
                            print_before.tobytes().hex(), print_edited.tobytes().hex(),
                            likeness(print_before, print_edited), likeness(print_before, own)))
            # After the borrowed document its part is done.
            waiting = None if borrowed else (part, doc_id, text, windows, own)
            if len(out) >= 512:
                yield rows()
    if out:
        yield rows()


def compare_with_next(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", parts: int | None = None) -> DataFrame:
    """Fingerprint every text and compare it with an edited copy and with the next text.

    The next document is that of the next higher id; the last one's is the first. The
    edit replaces the last quarter of a text by the beginning of the next. Documents
    are cut into ``parts`` ranges of ids, and each range borrows the first document of the following
    one, so every text is moved once. A null text is empty; null ids come first;
    rows with one id are ordered by their texts. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    parts = parts or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    cuts = rows.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.2 / parts) if parts > 1 else []
    bounds = F.lit(np.array(sorted({int(c) for c in cuts}) or [0], np.int64))
    part = F.coalesce(F.size(F.filter(bounds, lambda b: b <= F.col("doc_id"))), F.lit(0))
    placed = rows.withColumn("part", F.when(F.col("doc_id").isNull(), 0).otherwise(part))
    # One row per range: its first id, and the range before, which borrows that document.
    heads = (placed.groupBy("part").agg(F.min("doc_id").alias("head"), F.max(F.col("doc_id").isNull()).alias("no_id"))
             .orderBy("part").collect())
    borrowers = spark.createDataFrame([(None if h["no_id"] else h["head"], heads[i - 1]["part"]) for i, h in enumerate(heads)],
                                      "head long, borrower int")
    lent = (placed.join(F.broadcast(borrowers), F.col("doc_id").eqNullSafe(F.col("head")))
            .select(F.col("borrower").alias("part"), F.lit(True).alias("borrowed"), "doc_id", "text"))
    return (placed.select("part", F.lit(False).alias("borrowed"), "doc_id", "text").unionByName(lent)
            .repartition("part").sortWithinPartitions("part", "borrowed", "doc_id", "text")
            .mapInArrow(_compared, RESULT))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return compare_with_next(read_table(spark, root, "documents"))
