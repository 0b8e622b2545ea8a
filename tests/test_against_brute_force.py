"""Each job against a row-by-row Python version, on sf0.01 and on the odd tables.

The odd tables hold nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import json

import pandas as pd
import pytest

import brute
from wordtally.plans import ledger, payloads


@pytest.mark.parametrize("table_set", ["sf001", "odd"])
def test_starting_offsets_json(spark, request, table_set):
    root = request.getfixturevalue(table_set)
    got = ledger.starting_offsets_json(spark, root).collect()
    assert len(got) == 1
    assert got[0].starting_offsets == brute.starting_offsets_json(root)


@pytest.mark.parametrize("table_set", ["sf001", "odd"])
def test_console_lines(spark, request, table_set):
    root = request.getfixturevalue(table_set)
    counts = brute.word_count(root)
    stats = {}
    for w, n in counts.items():
        a, b = stats.get(w[0], (0, 0))
        stats[w[0]] = (a + 1, b + n)
    expected = sorted(f"({i},({a},{brute.java_double(float(b))}))" for i, (a, b) in stats.items())
    got = sorted(r.line for r in payloads.console_lines(spark, root).collect())
    assert got == expected


def test_protobuf_and_legacy_json(spark, sf001):
    counts = brute.word_count(sf001)
    pb = {r.word: r.record_hex for r in payloads.protobuf_export(spark, sf001).collect()}
    assert pb == {w: brute.protobuf_hex(w, n) for w, n in counts.items()}
    for r in payloads.json_export_legacy(spark, sf001).collect():
        doc = json.loads(r.record_json)
        assert doc["word_"] == r.word and doc["count_"] == counts[r.word]
        assert doc["memoizedSize"] == len(brute.protobuf_hex(r.word, r["count"])) // 2
        assert list(doc) == ["bitField0_", "word_", "count_", "memoizedIsInitialized",
                             "unknownFields", "memoizedSize", "memoizedHashCode"]


def test_heavy_hitters_bounds(spark, sf001):
    counts = brute.word_count(sf001)
    total = sum(counts.values())
    got = {r.word: r.est_count for r in payloads.heavy_hitters(spark, sf001).collect()}
    for w, n in counts.items():
        if n >= 0.001 * total:
            assert w in got
        if n < 0.0005 * total:
            assert w not in got
    for w, est in got.items():
        assert abs(est - counts[w]) <= 0.0005 * total


def test_vocabulary_overlap_within_five_percent(spark, sf001):
    r = brute.records(sf001)
    days = [pd.Timestamp(t).date().isoformat() for t in r.log_append_time]
    exact = {}
    for topic, value, day in zip(r.topic, r.value, days):
        if "2026-03-03" <= day <= "2026-03-05":
            exact.setdefault(topic, set()).update(brute.words_of(value))
    found = {(x.topic_a, x.topic_b): x for x in payloads.vocabulary_overlap(spark, sf001).collect()}
    assert set(found) == {(a, b) for a in exact for b in exact if a < b and exact[a] and exact[b]}
    for (a, b), x in found.items():
        assert abs(x.est_a - len(exact[a])) <= 0.05 * len(exact[a])
        assert abs(x.est_b - len(exact[b])) <= 0.05 * len(exact[b])
        assert abs(x.est_common - len(exact[a] & exact[b])) <= 0.05 * len(exact[a] | exact[b])


def test_approx_distinct_within_five_percent(spark, sf001):
    r = brute.records(sf001)
    exact = {}
    for topic, value in zip(r.topic, r.value):
        exact.setdefault(topic, set()).update(brute.words_of(value))
    got = {row.topic: row.distinct_words_est for row in payloads.approx_distinct_words(spark, sf001).collect()}
    assert set(got) == set(exact)
    for topic, words in exact.items():
        assert abs(got[topic] - len(words)) <= 0.05 * len(words)
    keys = {}
    for topic, key, t in zip(r.topic, r.key, r.log_append_time):
        if key is not None:
            keys.setdefault((topic, pd.Timestamp(t).date()), set()).add(bytes(key))
    est = {(row.topic, row.day): row.keys_est for row in payloads.approx_distinct_keys(spark, sf001).collect()}
    assert set(est) == set(keys)
    for k, v in keys.items():
        assert abs(est[k] - len(v)) <= 0.05 * len(v)


def test_token_count_quantiles_rank_bounds(spark, sf001):
    r = brute.records(sf001)
    per_topic = {}
    for topic, value in zip(r.topic, r.value):
        if value is not None:
            per_topic.setdefault(topic, []).append(len(brute.words_of(value)))
    for row in payloads.token_count_quantiles(spark, sf001).collect():
        sizes = per_topic[row.topic]
        n = len(sizes)
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert v in sizes
            assert sum(1 for s in sizes if s <= v) >= (q - 0.01) * n
            assert sum(1 for s in sizes if s >= v) >= (1 - q - 0.01) * n
