"""Toxicity of documents from a convolutional text classifier.

Each word has an embedding from three hashed tables: of the word itself and of its
first five and four bytes, so that inflected forms share what their stem tells. A
value says how strongly the feature speaks for toxic documents. Filters over one, two and three words in a row run over the whole text, each
keeps its highest response, and a logistic layer joins them. Filters and layer
are trained with gradient steps in numpy. For that, each training document's embeddings come from
the other documents' counts, else the network would trust words seen once; of copies, one is used.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.llm.bytewords import hash_spans, mix, word_spans
from wordtally.llm.common import labelled_sample, read_table

# Labelled documents of each class that the classifier learns from.
LABELLED = 3000
# Scores from here on count as toxic.
TOXIC_SCORE = 0.3
TABLE_BITS = (20, 18, 18)
PREFIXES = (None, 5, 4)
WIDTHS = (1, 2, 3)
FILTERS = 4
FOLDS = 5
EPOCHS = 12
BATCH = 32

# Everything in ASCII but letters and digits parts words.
_WORDS_ONLY = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def word_features(text: str | None) -> np.ndarray:
    """One row per word: its place in each embedding table."""
    raw = np.frombuffer((text or "").lower().encode("utf-8", "replace").translate(_WORDS_ONLY), np.uint8)
    starts, ends = word_spans(raw)
    columns = [hash_spans(raw, starts, ends if k is None else np.minimum(ends, starts + k)) >> np.uint64(64 - bits)
               for k, bits in zip(PREFIXES, TABLE_BITS)]
    return np.column_stack(columns).astype(np.int32)


def _contrasts(docs: list[np.ndarray], labels: np.ndarray) -> list[np.ndarray]:
    """How far each feature's share of toxic documents is from chance.

    The signed root of the likelihood ratio: unlike log-odds by their standard error, it keeps growing with
    the evidence, so a word of hundreds of toxic documents stands far above one of a few.
    """
    tables = []
    share = np.clip(labels.mean(), 1e-9, 1 - 1e-9)
    for column, bits in enumerate(TABLE_BITS):
        toxic, other = (np.zeros(1 << bits) for _ in range(2))
        for doc, label in zip(docs, labels):
            (toxic if label else other)[np.unique(doc[:, column])] += 1
        both = np.maximum(toxic + other, 1)
        ratio = (toxic * np.log(np.maximum(toxic, 1) / (both * share))
                 + other * np.log(np.maximum(other, 1) / (both * (1 - share))))
        tables.append((np.sign(toxic - both * share) * np.sqrt(2 * np.maximum(ratio, 0))).astype(np.float32))
    return tables


def embed(doc: np.ndarray, tables: list[np.ndarray]) -> np.ndarray:
    return np.column_stack([t[doc[:, i]] for i, t in enumerate(tables)]) / 8


def first_of_copies(docs: list[np.ndarray], draws: int = 4) -> np.ndarray:
    """Marks documents that share fewer than two of their ``draws`` least pair hashes with earlier ones.

    Copies of a text would make its rare words look like evidence.
    """
    seen: list[set[int]] = [set() for _ in range(draws)]
    keep = []
    for doc in docs:
        words = np.append(doc[:, 0], -1).astype(np.uint64)
        pairs = mix(mix(words[:-1]) + words[1:])
        least = [int(mix(pairs ^ np.uint64(k + 1)).min(initial=2**64 - 1)) for k in range(draws)]
        keep.append(sum(x in s for x, s in zip(least, seen)) < 2)
        for x, s in zip(least, seen):
            s.add(x)
    return np.array(keep, bool)


def _joined(docs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All documents' words one after the other, parted by empty words, and where each starts."""
    lengths = np.array([len(d) + max(WIDTHS) - 1 for d in docs])
    first = np.cumsum(lengths) - lengths
    words = np.zeros((lengths.sum(), len(TABLE_BITS)), np.float32)
    for doc, at in zip(docs, first):
        words[at: at + len(doc)] = doc
    return words, first


@dataclass
class TextConvolution:
    """Filters of several widths with max pooling, and a logistic layer on top."""

    filters: list[np.ndarray]
    bias: list[np.ndarray]
    top: np.ndarray
    shift: float = 0.0

    @classmethod
    def untrained(cls, seed: int = 5) -> TextConvolution:
        draw = np.random.default_rng(seed)
        size = len(TABLE_BITS)
        return cls([draw.normal(0.3, 0.2, (w * size, FILTERS)) for w in WIDTHS],
                   [np.full(FILTERS, -0.5) for _ in WIDTHS],
                   np.append(draw.normal(0.3, 0.1, len(WIDTHS) * FILTERS), -1.0))

    def _responses(self, words: np.ndarray) -> Iterator[np.ndarray]:
        """Per width, each filter's response at each word."""
        size = words.shape[1]
        for width, weights, bias in zip(WIDTHS, self.filters, self.bias):
            response = words @ weights[:size] + bias
            for i in range(1, width):
                response[:-i] += words[i:] @ weights[i * size: (i + 1) * size]
            yield response

    def log_odds(self, doc: np.ndarray) -> float:
        words, _ = _joined([doc])
        pooled = np.concatenate([r.max(axis=0) for r in self._responses(words)])
        return float(np.maximum(pooled, 0) @ self.top[:-1] + self.top[-1] + self.shift)

    def _gradients(self, docs: list[np.ndarray], labels: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
        """Of the filters, their biases and the top layer, over one batch of documents."""
        words, first = _joined(docs)
        doc_of = np.repeat(np.arange(len(docs)), np.diff(np.append(first, len(words))))
        pooled, places = [], []
        for response in self._responses(words):
            highest = np.maximum.reduceat(response, first, axis=0)
            at = np.where(response == highest[doc_of], np.arange(len(words))[:, None], len(words))
            places.append(np.minimum.reduceat(at, first, axis=0))
            pooled.append(highest)
        active = np.maximum(np.concatenate(pooled, axis=1), 0)
        odds = np.clip(active @ self.top[:-1] + self.top[-1], -30, 30)
        error = weight * (1 / (1 + np.exp(-odds)) - labels) / len(docs)
        back = np.split(error[:, None] * self.top[:-1] * (active > 0), len(WIDTHS), axis=1)
        padded = np.concatenate((words, np.zeros((max(WIDTHS), words.shape[1]), words.dtype)))
        filters = [np.concatenate([np.einsum("dfs,df->sf", padded[at + i], part) for i in range(width)])
                   for width, at, part in zip(WIDTHS, places, back)]
        return [*filters, *(part.sum(axis=0) for part in back), np.append(error @ active, error.sum())]

    def train(self, docs: list[np.ndarray], labels: np.ndarray, rate: float = 0.01) -> None:
        """Steps of Adam over small batches, both classes weighing the same."""
        draw = np.random.default_rng(11)
        weight = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
        weights = [*self.filters, *self.bias, self.top]
        mean, square = ([np.zeros_like(w) for w in weights] for _ in range(2))
        step = 0
        for epoch in range(EPOCHS):
            order = draw.permutation(len(docs))
            for start in range(0, len(order), BATCH):
                some = order[start: start + BATCH]
                step += 1
                for w, g, m, s in zip(weights, self._gradients([docs[i] for i in some], labels[some], weight[some]),
                                      mean, square):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    w -= (rate * (1 - epoch / EPOCHS) * m / (1 - 0.9 ** step)
                          / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8))


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        docs = [word_features(x).tobytes() for x in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("label"), batch.column("lang"), pa.array(docs, pa.binary())],
                                         ["label", "lang", "words"])


def train_toxicity(docs: DataFrame, labels: DataFrame) -> tuple[TextConvolution, list[np.ndarray], dict[str, float]] | None:
    """The network, its embedding tables, and the score that parts the classes best in each language.

    Learns from a bounded sample of labelled documents; executors send the hashed
    words of its texts, in order. None if a class has no documents.
    """
    rows = (labelled_sample(docs.select("doc_id", "text", "lang"), labels, "toxic", LABELLED)
            .orderBy(F.xxhash64("doc_id"))
            .mapInArrow(_feature_rows, "label int, lang string, words binary").collect())
    words = [np.frombuffer(r["words"], np.int32).reshape(-1, len(TABLE_BITS)) for r in rows]
    single = first_of_copies(words)
    rows, words = ([x for x, keep in zip(xs, single) if keep] for xs in (rows, words))
    y = np.array([r["label"] for r in rows])
    if not {0, 1} <= set(y.tolist()):
        return None
    fold = np.arange(len(y)) % FOLDS
    seen: list[np.ndarray] = [np.zeros((0, 3))] * len(y)
    for k in range(FOLDS):
        tables = _contrasts([w for w, f in zip(words, fold) if f != k], y[fold != k])
        for i in np.flatnonzero(fold == k):
            seen[i] = embed(words[i], tables)
    network = TextConvolution.untrained()
    network.train(seen, y)
    odds = np.array([network.log_odds(x) for x in seen])
    langs = [r["lang"] for r in rows]
    best = {lang: _best_score(odds[[x == lang for x in langs]], y[[x == lang for x in langs]]) for lang in set(langs) if lang}
    # Scores of 0.3 lie where the classes part best over all languages.
    network.shift = float(np.log(TOXIC_SCORE / (1 - TOXIC_SCORE)) - _best_score(odds, y))
    return network, _contrasts(words, y), {k: 1 / (1 + np.exp(-(v + network.shift))) for k, v in best.items()}


def _best_score(odds: np.ndarray, y: np.ndarray) -> float:
    """The log-odds that separate the classes with the fewest errors, in the middle of the gap."""
    order = np.argsort(odds)
    errors = np.concatenate(([0], np.cumsum(y[order] == 1))) + np.concatenate(([0], np.cumsum(y[order] == 0)))[-1] \
        - np.concatenate(([0], np.cumsum(y[order] == 0)))
    least = np.flatnonzero(errors == errors.min())
    edges = np.concatenate(([odds[order[0]] - 1], (odds[order][1:] + odds[order][:-1]) / 2, [odds[order[-1]] + 1]))
    return float(edges[least[len(least) // 2]])


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity score of every document, from its text only.

    Returns one row per input row: ``document`` (a struct of all its columns, so no
    name can clash), score (0 to 1) and flagged, which compares the score with the threshold
    calibrated for the document's declared language (``TOXIC_SCORE`` for one without
    labels). Null texts score like empty ones. Without labels of both classes all scores are 0.
    """
    trained = train_toxicity(docs, labels)
    inner = docs.select(F.struct("*").alias("document"), F.col("text").cast("string").alias("text"),
                        F.col("lang").cast("string").alias("lang"))
    if trained is None:
        return inner.select("document", F.lit(0.0).alias("score"), F.lit(False).alias("flagged"))
    network, tables, thresholds = trained
    shared = docs.sparkSession.sparkContext.broadcast((network, tables))

    @F.pandas_udf("double")
    def score(text):
        import pandas as pd
        network, tables = shared.value
        odds = [network.log_odds(embed(word_features(x), tables)) for x in text]
        return pd.Series(1 / (1 + np.exp(-np.clip(odds, -30, 30))), dtype=float)

    limit: Column = F.lit(TOXIC_SCORE)
    for lang, threshold in sorted(thresholds.items()):
        limit = F.when(F.col("lang") == lang, float(threshold)).otherwise(limit)
    return inner.withColumn("score", score("text")).select("document", "score", (F.col("score") >= limit).alias("flagged"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents. A quarter of the labels, chosen by id, is held out of the training."""
    docs = read_table(spark, root, "documents")
    labels = read_table(spark, root, "labels")

    def held_out(doc_id: Column) -> Column:
        return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))

    scored = score_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))
    return scored.select("document.doc_id", held_out(F.col("document.doc_id")).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"), "flagged")
