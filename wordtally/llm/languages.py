"""Language of web pages from text, declared language, address and host together.

Each source of evidence gives a probability per language, and Bayes' rule combines them:

* the text, by the letter sequences of documents of known language;
* the language that the page's markup declares, and the codes in its address
  (the host's last label and a two-letter first part of the path). How far to trust a declaration or code is
  counted over all pages: how often texts of each language come with it;
* the host: the share of each language among its other pages, smoothed towards that
  of its domain, which is smoothed towards that of all pages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.llm.common import read_table, stored
from wordtally.llm.url_rules import host_and_path

SEQUENCES = 1 << 14
# Neighbouring sequences overlap, so a text counts as so many independent ones at most.
MOST_EVIDENCE = 60
# Pages that the wider group counts for when it smooths a smaller one.
SMOOTHING = 5.0
_MARKUP = re.compile(r"<(script|style)\b.*?(?:</\1\s*>|\Z)|<!--.*?(?:-->|\Z)|<[^>]*(?:>|\Z)|&\w+;", re.S | re.I)
_LETTER = np.array([97 <= b <= 122 or b >= 128 for b in range(256)])


def sequence_counts(text: str) -> np.ndarray:
    """Hashed counts of three bytes in a row, word ends included."""
    raw = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8)
    raw = np.where(_LETTER[raw], raw, 32).astype(np.uint32)
    code = raw[:-2] * np.uint32(0x9E3779B1) ^ raw[1:-1] * np.uint32(0x85EBCA77) ^ raw[2:] * np.uint32(0xC2B2AE3D)
    return np.bincount(((code ^ (code >> 15)) % SEQUENCES)[raw[1:-1] != 32], minlength=SEQUENCES)


def _counts_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            total[lang] = total.get(lang, 0) + sequence_counts(text)
    for lang, counts in total.items():
        places = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(places), pa.string()), pa.array(places, pa.int32()),
                                          pa.array(counts[places], pa.int64())], ["lang", "place", "n"])


def language_profiles(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and the log-probability of each letter sequence in them, over all documents with a language."""
    rows = (docs.where("lang is not null and text is not null").select("lang", "text")
            .mapInArrow(_counts_by_language, "lang string, place int, n long")
            .groupBy("lang", "place").agg(F.sum("n").alias("n"))
            .groupBy("lang").agg(F.collect_list("place").alias("places"), F.collect_list("n").alias("counts")).collect())
    rows = sorted(rows, key=lambda r: r["lang"])
    counts = np.full((len(rows), SEQUENCES), 0.5)
    for k, row in enumerate(rows):
        counts[k, row["places"]] += row["counts"]
    return [r["lang"] for r in rows], np.log(counts / counts.sum(axis=1, keepdims=True))


def _log(values: Column) -> Column:
    return F.transform(values, lambda p: F.log(p))


def _add(*arrays: Column) -> Column:
    total = arrays[0]
    for other in arrays[1:]:
        total = F.zip_with(total, other, lambda a, b: a + b)
    return total


def page_languages(pages: DataFrame, docs: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """The most probable language of every page.

    ``docs`` has texts of known language (text, lang). Returns one row per input row:
    ``page`` (a struct of all its columns but the markup, so no name can clash), language,
    probability, text_language (what the text alone says) and declared. A page without text or markup
    is judged by its address and host; a null address belongs to the host "". Equally probable
    languages: the first in order. Without documents of known language all results are null.
    """
    languages, profiles = language_profiles(docs)
    rest = F.struct(*[F.col(f"`{c}`") for c in pages.columns if c != page]).alias("page")
    if not languages:
        return pages.select(rest, *[F.lit(None).cast(t).alias(c) for c, t in (
            ("language", "string"), ("probability", "double"), ("text_language", "string"), ("declared", "string"))])
    shared = docs.sparkSession.sparkContext.broadcast(profiles.astype(np.float32))

    @F.pandas_udf("array<double>")
    def text_evidence(markup):
        import pandas as pd
        found = []
        for value in markup:
            counts = sequence_counts(_MARKUP.sub(" ", value or ""))
            some = np.flatnonzero(counts)
            n = counts.sum()
            found.append(shared.value[:, some] @ counts[some] * (min(n, MOST_EVIDENCE) / max(n, 1)))
        return pd.Series([(x - x.max()).astype(float) for x in found], dtype=object)

    host, path = host_and_path(F.col(url).cast("string"))
    labels = F.split(host, r"\.")
    markup = F.col(page).cast("string")
    scored = stored(pages.select(
        rest, host.alias("host"), F.array_join(F.slice(labels, F.greatest(F.size(labels) - 1, F.lit(1)), 2), ".").alias("domain"),
        F.lower(F.regexp_extract(F.coalesce(markup, F.lit("")), r"(?i)<html[^>]*?\blang\s*=\s*[\"']?([a-z]{2,3})", 1)).alias("declared"),
        F.concat_ws("/", F.element_at(labels, -1), F.regexp_extract(path, r"^/([a-z]{2})(?:/|$)", 1)).alias("codes"),
        text_evidence(markup).alias("evidence")), "page-evidence")
    raised = F.transform("evidence", lambda x: F.exp(x))
    share = F.transform(raised, lambda x: x / F.aggregate(raised, F.lit(0.0), lambda a, b: a + b))
    scored = scored.withColumn("share", share)

    def summed(group: str) -> DataFrame:
        """Pages of each language, by the texts' probabilities, per value of a column."""
        return stored(scored.groupBy(group).agg(
            F.array(*[F.sum(F.element_at("share", i + 1)) for i in range(len(languages))]).alias("n")), "page-languages")

    total = scored.agg(*[F.sum(F.element_at("share", i + 1)) for i in range(len(languages))]).first()
    overall = F.array(*[F.lit(((x or 0.0) + 1) / (sum(v or 0.0 for v in total) + len(languages))) for x in total])
    of_language = F.array(*[F.lit((x or 0.0) + SMOOTHING) for x in total])

    def trust(group: str) -> DataFrame:
        """Log-probability of the value given each language."""
        likelihood = F.zip_with("n", of_language, lambda n, all_pages: (n + 0.05) / all_pages)
        return summed(group).select(F.col(group), _log(likelihood).alias(f"{group}_odds"))

    def smoothed(n: Column, wider: Column) -> Column:
        size = F.aggregate(n, F.lit(0.0), lambda a, b: a + b)
        return F.zip_with(n, wider, lambda own, prior: (F.greatest(own, F.lit(0.0)) + SMOOTHING * prior) / (size + SMOOTHING))

    domains = summed("domain").select("domain", F.col("n").alias("domain_n"))
    hosts = summed("host").select("host", F.col("n").alias("host_n"))
    joined = (scored.join(trust("declared"), "declared").join(trust("codes"), "codes")
              .join(domains, "domain").join(hosts, "host"))
    # A page's own text isn't evidence for its host.
    others = F.zip_with("host_n", "share", lambda n, own: F.greatest(n - own, F.lit(0.0)))
    beyond = F.zip_with("domain_n", "share", lambda n, own: F.greatest(n - own, F.lit(0.0)))
    result = joined.withColumn("prior", smoothed(beyond, overall)).withColumn("prior", smoothed(others, F.col("prior")))
    result = result.withColumn("odds", _add(F.col("evidence"), F.col("declared_odds"), F.col("codes_odds"), _log(F.col("prior"))))
    names = F.array(*[F.lit(x) for x in languages])

    def best(values: str) -> Column:
        return F.element_at(names, F.array_position(values, F.array_max(values)).cast("int"))

    sure = 1 / F.aggregate("odds", F.lit(0.0), lambda a, x: a + F.exp(x - F.array_max("odds")))
    return result.select("page", best("odds").alias("language"), sure.alias("probability"),
                         best("evidence").alias("text_language"), F.nullif("declared", F.lit("")).alias("declared"))


def page_language(spark: SparkSession, root: str) -> DataFrame:
    """Language of all pages, with the documents table as texts of known language."""
    found = page_languages(read_table(spark, root, "pages"), read_table(spark, root, "documents"))
    return found.select("page.page_id", "page.url", "language", "probability", "text_language", "declared")
