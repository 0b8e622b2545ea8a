"""Quality of documents from two classifiers that teach each other (co-training).

One classifier sees the content: which letter sequences a text has and how much it repeats
itself. The other sees the page's metadata: source, declared language and length,
line layout, letter case and symbols. Each starts from labelled documents; in every
round it labels unlabelled documents of which it is sure, and the other learns from
these as well. Both are then calibrated on labelled documents that neither has seen,
and their log-odds are averaged.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.llm.bytewords import ASCII_LOWER, hash_spans, word_spans
from wordtally.llm.common import labelled_sample, read_table

# Labelled documents of each class and unlabelled documents that the classifiers learn from.
LABELLED = 2000
UNLABELLED = 3000
ROUNDS = 3
SURE = 0.98
# Documents below this probability of good quality are rejected.
MIN_QUALITY = 0.3

SEQUENCES = 1024
NAMES = 64
_LETTER = np.array([97 <= b <= 122 or b >= 128 for b in range(256)])
_CLASSES = np.array([0 if 97 <= b <= 122 or b >= 128 else 1 if 65 <= b <= 90 else 2 if 48 <= b <= 57 else
                     3 if b in b" \t\r\n\v\f" else 4 if b in b".,;:'-\"()?" else 5 for b in range(256)])


def content_features(text: bytes) -> np.ndarray:
    """Letter sequences within words, hashed, and how much the text repeats itself."""
    raw = np.frombuffer(text.translate(ASCII_LOWER), np.uint8)
    counts = np.zeros(SEQUENCES)
    if len(raw) > 2:
        inside = _LETTER[raw]
        code = raw[:-2] * np.uint32(0x9E3779B1) ^ raw[1:-1] * np.uint32(0x85EBCA77) ^ raw[2:] * np.uint32(0xC2B2AE3D)
        counts = np.bincount((code ^ (code >> 15))[inside[:-2] & inside[1:-1] & inside[2:]] % SEQUENCES, minlength=SEQUENCES)
    words = hash_spans(raw, *word_spans(raw))
    _, times = np.unique(words, return_counts=True)
    pairs = np.unique(words[:-1] * np.uint64(3) + words[1:])
    n = max(len(words), 1)
    repeats = [len(times) / n, times.max(initial=0) / n, len(pairs) / n, np.log1p(n) / 10,
               (words[1:] == words[:-1]).sum() / n]
    return np.concatenate((np.sqrt(counts / max(counts.sum(), 1)), repeats))


def metadata_features(text: bytes, source: str | None, lang: str | None, n_chars: int | None) -> np.ndarray:
    """Source and language, hashed, declared length, line layout, letter case and symbols."""
    names = np.zeros(NAMES)
    for kind, value in (("source", source), ("lang", lang)):
        names[zlib.crc32(f"{kind}={value}".encode()) % NAMES] = 1
    raw = np.frombuffer(text, np.uint8)
    kinds = np.bincount(_CLASSES[raw], minlength=6) / max(len(raw), 1)
    lines = np.diff(np.flatnonzero(np.concatenate(([True], raw == 10, [True]))))
    layout = [np.log1p(n_chars or 0) / 10, np.log1p(len(lines)) / 5, np.log1p(lines.mean()) / 10,
              np.log1p(lines.max()) / 10]
    return np.concatenate((names, kinds, kinds > 0.02, kinds > 0.1, kinds > 0.3, layout))


@dataclass
class View:
    """A logistic model of one view: weights on scaled features, then a calibration."""

    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        weights = self.weights[:-1] / self.scale
        odds = features @ weights.astype(features.dtype) + (self.weights[-1] - self.center @ weights)
        return np.clip(self.slope * odds + self.shift, -12, 12)


def _fit(x: np.ndarray, labels: np.ndarray, decay: float, steps: int = 300) -> np.ndarray:
    """Weights of a logistic regression in which both classes weigh the same.

    The last column of ``x`` holds ones and its weight is the bias.
    """
    share = np.where(labels == 1, 0.5 / max((labels == 1).sum(), 1), 0.5 / max((labels == 0).sum(), 1))
    w, m, v = np.zeros(x.shape[1]), np.zeros(x.shape[1]), np.zeros(x.shape[1])
    for step in range(1, steps + 1):
        p = 1 / (1 + np.exp(-np.clip(x @ w.astype(x.dtype), -30, 30)))
        g = x.T @ (share * (p - labels)).astype(x.dtype) + decay * w
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        w -= 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return w


def _learn(features: np.ndarray, labels: np.ndarray) -> View:
    center = features.mean(axis=0, dtype=float)
    # The one copy of the features: scaled in place, it serves for all steps.
    x = np.ones((len(features), features.shape[1] + 1), features.dtype)
    np.subtract(features, center, out=x[:, :-1], casting="same_kind")
    scale = np.sqrt(np.einsum("ij,ij->j", x[:, :-1], x[:, :-1]) / max(len(x), 1)).astype(float) + 0.01
    x[:, :-1] /= scale
    return View(center, scale, _fit(x, labels, decay=1e-3))


def co_train(views: list[np.ndarray], labels: np.ndarray, unlabelled: list[np.ndarray]) -> list[View]:
    """Train one model per view; ``views`` and ``unlabelled`` hold each view's features."""
    check = np.arange(len(labels)) % 4 == 3
    known = [(v[~check], labels[~check]) for v in views]
    models = [_learn(*k) for k in known]
    sure = np.log(SURE / (1 - SURE))
    for _ in range(ROUNDS if len(unlabelled[0]) else 0):
        taught = []
        for me, other in ((0, 1), (1, 0)):
            odds = models[other].log_odds(unlabelled[other])
            chosen = np.abs(odds) >= sure
            taught.append((np.concatenate((known[me][0], unlabelled[me][chosen])),
                           np.concatenate((known[me][1], (odds[chosen] > 0).astype(float)))))
        models = [_learn(*t) for t in taught]
    for model, view in zip(models, views):
        if len(set(labels[check])) == 2:
            slope, shift = _fit(np.column_stack((model.log_odds(view[check]) / 4, np.ones(check.sum()))),
                                labels[check], decay=1e-3)
            model.slope, model.shift = max(slope / 4, 0.05), shift
    return models


def _features(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    texts = [x or b"" for x in batch.column("text").cast(pa.binary()).to_pylist()]
    meta = zip(texts, *(batch.column(c).to_pylist() for c in ("source", "lang", "n_chars")))
    return np.array([content_features(x) for x in texts]), np.array([metadata_features(*x) for x in meta])


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            rows = batch.slice(at, 256)
            content, meta = _features(rows)
            yield pa.RecordBatch.from_arrays([
                rows.column("label"), pa.array([x.tobytes() for x in content.astype(np.float16)], pa.binary()),
                pa.array([x.tobytes() for x in meta.astype(np.float16)], pa.binary())], ["label", "content", "metadata"])


def train_quality(docs: DataFrame, labels: DataFrame) -> list[View]:
    """Co-train on a bounded sample; executors send its features, not its texts."""
    columns = ["doc_id", "text", "source", "lang", "n_chars"]
    docs = docs.select(*columns)
    labelled = labelled_sample(docs, labels, "quality", LABELLED)
    some = docs.select("doc_id").where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id")).limit(UNLABELLED)
    others = docs.join(F.broadcast(some), "doc_id").withColumn("label", F.lit(-1)).dropDuplicates(["doc_id"])
    rows = (labelled.unionByName(others).orderBy(F.xxhash64("doc_id"), "label")
            .mapInArrow(_feature_rows, "label int, content binary, metadata binary").collect())
    kinds = np.array([r["label"] for r in rows])
    if not {0, 1} <= set(kinds.tolist()):
        return []
    views = [np.frombuffer(b"".join(r[c] for r in rows), np.float16).reshape(len(rows), -1).astype(np.float32)
             for c in ("content", "metadata")]
    del rows
    return co_train([v[kinds >= 0] for v in views], kinds[kinds >= 0].astype(float), [v[kinds < 0] for v in views])


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Probability of good quality for every document.

    Returns one row per input row: ``document`` (a struct of all its columns, so no
    name can clash), quality (0 to 1), content_odds and metadata_odds (log-odds of each view) and
    kept (quality of at least ``MIN_QUALITY``). Null texts count as empty and null
    metadata as values of their own. Without labels of both classes every document
    is kept with a quality of 0.5.
    """
    models = train_quality(docs, labels)
    inner = docs.select(F.struct("*").alias("document"), F.col("text").cast("string").alias("text"),
                        F.col("source").cast("string").alias("source"), F.col("lang").cast("string").alias("lang"),
                        F.col("n_chars").cast("long").alias("n_chars"))

    @F.pandas_udf("struct<content_odds: double, metadata_odds: double>")
    def odds(text, source, lang, n_chars):
        import pandas as pd
        found = []
        for at in range(0, len(text), 256):
            part = slice(at, at + 256)
            texts = [(x or "").encode() for x in text[part]]
            lengths = [None if x is None or x != x else int(x) for x in n_chars[part]]
            views = (np.array([content_features(x) for x in texts]),
                     np.array([metadata_features(*x) for x in zip(texts, source[part], lang[part], lengths)]))
            found.append(np.column_stack([m.log_odds(v) for m, v in zip(models, views)])
                         if models else np.zeros((len(texts), 2)))
        return pd.DataFrame(np.concatenate(found) if found else np.zeros((0, 2)), columns=["content_odds", "metadata_odds"])

    scored = inner.withColumn("odds", odds("text", "source", "lang", "n_chars")).select("document", "odds.*")
    both = (F.col("content_odds") + F.col("metadata_odds")) / 2
    return scored.withColumn("quality", 1 / (1 + F.exp(-both))).withColumn("kept", F.col("quality") >= MIN_QUALITY)


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents of sufficient quality, columns unchanged."""
    return score_quality(docs, labels).where("kept").select("document.*")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of all documents, learned from the labels table."""
    scored = score_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
    return scored.select("document.doc_id", "quality", "content_odds", "metadata_odds", "kept")
