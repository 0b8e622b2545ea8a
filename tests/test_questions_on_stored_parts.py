"""Time blocks, summaries, sessions, watch list and lookups on small rows made up for these tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from wordtally.operators import summaries, time_blocks, watchlist
from wordtally.operators.sessions import sessions
from wordtally.streaming.lookup import WordLookup


def test_blocks_cover_a_range_once_and_are_few():
    draw = random.Random(1)
    for _ in range(200):
        start = draw.randrange(10**6)
        end = start + draw.randrange(10**draw.randint(0, 6))
        blocks = time_blocks.blocks_of_range(start, end)
        minutes = sorted(m for level, b in blocks for m in range(b * 8**level, (b + 1) * 8**level)) if end - start < 5000 else None
        assert minutes in (None, list(range(start, end)))
        assert sum(8**level for level, _ in blocks) == end - start
        assert len(blocks) <= 14 * time_blocks.LEVELS + (end - start) // 8**5


def test_adjoining_ranges_add_up(spark):
    counts = spark.createDataFrame([(60_000 * m, "ab"[m % 2], m % 7 + 1) for m in range(0, 3000, 3)], "batch_time long, word string, count long")
    blocks = time_blocks.block_counts(counts)
    a, b, c = 60_000 * 5, 60_000 * 1003, 60_000 * 2999
    found = {(r.range_start, r.range_end, r.word): r["count"] for r in time_blocks.range_counts(blocks, [(a, b), (b, c), (a, c), (a, a)]).collect()}
    assert len(found) == 6
    for word in "ab":
        assert found[a, c, word] == found[a, b, word] + found[b, c, word]
        assert found[a, c, word] == sum(m % 7 + 1 for m in range(0, 3000, 3) if "ab"[m % 2] == word and 5 <= m < 2999)
    with pytest.raises(ValueError):
        time_blocks.range_counts(blocks, [(1, 2)])


def test_merged_frequency_summaries_keep_their_bounds(spark):
    """A hundred thousand words, five of them frequent in some parts only."""
    words = spark.range(400_000).selectExpr("id % 8 part", "string(if(id % 100 < 5 and id % 8 < 4, id % 5, id % 100003 + 10)) word")
    stored = summaries.frequency_summaries(words, "part").persist()
    exact = {r.word: r["count"] for r in words.groupBy("word").count().where("count > 100").collect()}
    found = {r.word: r.est_count for r in summaries.frequent_words(stored, 0.001).collect()}
    assert {w for w, n in exact.items() if n >= 400} <= set(found) <= {w for w, n in exact.items() if n >= 200}
    assert all(0 <= found[w] - exact[w] <= 200 for w in found)
    with pytest.raises(ValueError):
        summaries.frequent_words(stored, 0.0001)


def test_sessions_end_after_more_than_the_gap(spark):
    start = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    seconds = {"a": [0, 60, 120, 181, 500], "b": [59, 59, 119, 60 * 60], "": [7]}
    rows = [(k, start + dt.timedelta(seconds=s)) for k, x in seconds.items() for s in x]
    found = sessions(spark.createDataFrame(rows, "key string, at timestamp"), "key", "at", 60_000_000).collect()
    got = sorted((r.key, r.records, (r.session_end - r.session_start).seconds) for r in found)
    assert got == [("", 1, 0), ("a", 1, 0), ("a", 1, 0), ("a", 3, 120), ("b", 1, 0), ("b", 3, 60)]


def test_watch_list_in_several_passes(spark, monkeypatch):
    monkeypatch.setattr(watchlist, "KEYWORDS_AT_ONCE", 2)
    lines = spark.createDataFrame([(1, "Ein STRASSENFEST im Fluss"), (2, "aaaaaaaa"), (3, None), (4, ""), (5, "\U0001f642\U0001f642\U0001f642\U0001f642\U0001f642 x\ny")],
                                  "id int, line string")
    words = ["strasse", "STRASSENFEST", "enfes", "aaaaa", "aaaaaa", "aaaaaaaaa", "four", None, "\U0001f642\U0001f642\U0001f642\U0001f642\U0001f642", "\U0001f642 x\ny", "enfest im"]
    found = watchlist.mentions(lines, spark.createDataFrame([(w,) for w in words * 2], "keyword string"), "id").collect()
    expected = [(i, w.lower()) for i, line in [(1, "ein strassenfest im fluss"), (2, "aaaaaaaa"), (5, "\U0001f642\U0001f642\U0001f642\U0001f642\U0001f642 x\ny")]
                for w in words if w and len(w) >= 5 and w.lower() in line]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_keywords_without_space_are_tested_on_distinct_pieces(spark):
    lines = spark.createDataFrame([(1, "errors, errors, my errors terrors a b")], "id int, line string")
    assert sorted(r.text for r in watchlist.pieces(lines, "id").collect()) == ["errors", "errors,", "terrors"]
    found = watchlist.mentions(lines, spark.createDataFrame([("error",), ("my errors",)], "keyword string"), "id")
    assert sorted(map(tuple, found.collect())) == [(1, "error"), (1, "my errors")]


def test_time_blocks_are_counted_with_one_shuffle(spark):
    counts = spark.createDataFrame([(60_000 * m, "a", 1) for m in range(70)] + [(0, "a", 4)], "batch_time long, word string, count long")
    blocks = time_blocks.block_counts(counts)
    assert {r.level: r["count"] for r in blocks.where("block = 0").collect()} == {0: 5, 1: 12, 2: 68, 3: 74, 4: 74, 5: 74}
    assert blocks._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_lookup_reads_only_the_folders_of_its_words(spark, scratch):
    lookup = WordLookup(f"{scratch}/lookup")
    lookup.write(spark.range(5000).selectExpr("string(id) word", "int(id) count"))
    found = lookup.find(spark, ["17", "", None, "17", "x", "4999"])
    assert sorted(map(tuple, found.collect())) == [("", False, None), ("17", True, 17), ("4999", True, 4999), ("x", False, None)]
    scan = lookup.find(spark, ["17"])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(folder" in scan and "PushedFilters: [" in scan
    assert lookup.find(spark, []).count() == 0
