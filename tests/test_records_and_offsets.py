"""Record encodings and ledger parsing on rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wordtally.functions.offsets import offset_line_fields, range_line
from wordtally.functions.records import (json_key, legacy_record_json, protobuf_bytes, protobuf_hex,
                                         record_json, record_key, to_int32)
from wordtally.operators.ledger import (commit_markers, committed_ranges, ledger_json, ledger_ranges,
                                        quarantine_reasons, resume_positions)

PROTOBUF_CASES = [
    ("afa", 2, "0A036166611002"), ("faf", 1, "0A036661661001"),
    ("a", 0, "0A01611000"), ("a", 127, "0A0161107F"), ("a", 128, "0A0161108001"),
    ("a", 16384, "0A016110808001"), ("a", 2147483647, "0A016110FFFFFFFF07"),
    ("a", -1, "0A016110FFFFFFFFFFFFFFFFFF01"), ("é", 1, "0A02C3A91001"), ("", 1, "0A001001"),
]


@pytest.mark.parametrize("word,count,hex_", PROTOBUF_CASES)
def test_protobuf_bytes(spark, word, count, hex_):
    df = spark.createDataFrame([(word, count)], "w string, c int")
    row = df.select(protobuf_hex("w", "c").alias("h"), protobuf_bytes("w", "c").alias("b")).first()
    assert row.h == hex_
    assert bytes(row.b).hex().upper() == hex_


def test_json_layouts_and_keys(spark):
    df = spark.createDataFrame([("afa", 2)], "w string, c int")
    row = df.select(record_json("w", "c").alias("j"), legacy_record_json("w", "c").alias("l"),
                    record_key("w").alias("k"), json_key("w").alias("jk"),
                    record_key("w", "", "word").alias("bare")).first()
    assert row.j == '{"word":"afa","count":2}'
    assert row.l == ('{"bitField0_":3,"word_":"afa","count_":2,"memoizedIsInitialized":1,'
                     '"unknownFields":{"fields":{},"fieldsDescending":{}},"memoizedSize":7,"memoizedHashCode":0}')
    assert (row.k, row.jk, row.bare) == ("./output/word_afa", "./output/word_afa.txt", "word_afa")


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_count_beyond_32_bits_fails_whatever_the_ansi_setting(spark, ansi):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([("a", 2_147_483_647), ("b", 3_000_000_000)], "w string, c bigint")
        assert df.where("c < 3000000000").select(to_int32("c").alias("c")).first().c == 2_147_483_647
        with pytest.raises(Exception, match="32 bits"):
            df.select(to_int32("c")).collect()
        with pytest.raises(Exception, match="32 bits"):
            df.select(protobuf_hex("w", "c")).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)


@pytest.mark.parametrize("line,topic,partition,offset", [
    ("t:1:0:3000000000", "t", 1, 3000000000), ("bad", "bad", None, None), ("", "", None, None),
    ("t: 1:0:77", "t", None, 77), ("t:1:x: 77", "t", 1, None), ("t:-3:0:-5", "t", -3, -5),
    ("t:4294967296:0:1", "t", None, 1), ("t:1:0:5:extra", "t", 1, 5), ("t:+2::9", "t", 2, 9),
])
def test_offset_line_fields(spark, line, topic, partition, offset):
    df = spark.createDataFrame([(line,)], "line string")
    t, p, o = offset_line_fields("line")
    row = df.select(t.alias("t"), p.alias("p"), o.alias("o")).first()
    assert (row.t, row.p, row.o) == (topic, partition, offset)


def _ranges(*elements) -> str:
    import json
    return json.dumps([{"topic": t, "partition": p, "fromOffset": f, "untilOffset": u}
                       for t, p, f, u in elements], separators=(",", ":"))


def _ledger(spark, rows):
    return spark.createDataFrame(rows, "file_key string, batch_time bigint, topic string, ranges string")


def _commits(spark, rows):
    return spark.createDataFrame(rows, "topic string, batch_time bigint, committed_at timestamp")


BASE = ("14141414_sample.topic.1", 14141414, "sample.topic.1",
        _ranges(("sample.topic.1", 0, 11, 22), ("sample.topic.1", 1, 12, 23), ("sample.topic.1", 2, 14, 24)))


def _positions(spark, ledger_rows, commit_rows):
    pos = resume_positions(_ledger(spark, ledger_rows), _commits(spark, commit_rows))
    return {(r.topic, r.partition): r.offset for r in pos.collect()}


def test_resume_after_commit(spark):
    got = _positions(spark, [BASE], [("sample.topic.1", 14141414, None)])
    assert got == {("sample.topic.1", 0): 22, ("sample.topic.1", 1): 23, ("sample.topic.1", 2): 24}


def test_nothing_committed_means_earliest(spark):
    assert _positions(spark, [BASE], []) == {}


def test_uncommitted_later_batch_is_ignored(spark):
    later = ("15_sample.topic.1", 15151515, "sample.topic.1", _ranges(("sample.topic.1", 0, 22, 40)))
    got = _positions(spark, [BASE, later], [("sample.topic.1", 14141414, None)])
    assert got[("sample.topic.1", 0)] == 22


def test_idle_partition_keeps_last_position(spark):
    later = ("15_sample.topic.1", 15151515, "sample.topic.1", _ranges(("sample.topic.1", 0, 22, 30)))
    got = _positions(spark, [BASE, later],
                     [("sample.topic.1", 14141414, None), ("sample.topic.1", 15151515, None)])
    assert got == {("sample.topic.1", 0): 30, ("sample.topic.1", 1): 23, ("sample.topic.1", 2): 24}


def test_dirty_ranges(spark):
    # Made-up damaged ledger rows: a lost write, an empty array, a cut-short text,
    # a bare object, a repeated partition and a fractional offset.
    rows = [
        ("k1", 1, "t", None), ("k2", 2, "t", "[]"), ("k3", 3, "t", '[{"topic":"t","partition":0,"from'),
        ("k4", 4, "t", '{"topic":"t","partition":0,"fromOffset":1,"untilOffset":2}'),
        ("k5", 5, "t", _ranges(("t", 0, 1, 2), ("t", 0, 1, 2)) + "\n"),
        ("k6", 6, "t", '[{"topic":"t","partition":0,"fromOffset":1.5,"untilOffset":2},'
                       '{"topic":"t","partition":1,"fromOffset":3,"untilOffset":4}]'),
    ]
    ck = _ledger(spark, rows)
    reasons = {(r.file_key, r.reason) for r in quarantine_reasons(ck).collect()}
    assert reasons == {("k1", "null"), ("k2", "empty"), ("k3", "invalid_json"), ("k4", "invalid_json"),
                       ("k5", "repeated_partition")}
    got = {tuple(r) for r in ledger_ranges(ck).collect()}
    assert got == {(5, "t", 0, 1, 2), (6, "t", 1, 3, 4)}


def test_committed_ranges_and_lines(spark):
    ck = _ledger(spark, [BASE])
    cl = _commits(spark, [("sample.topic.1", 14141414, None), ("sample.topic.1", 14141414, None)])
    assert {r.topic: r.batch_time for r in commit_markers(cl).collect()} == {"sample.topic.1": 14141414}
    ranges = committed_ranges(ck, cl)
    lines = sorted(r.l for r in ranges.select(range_line("topic", "partition", "from_offset", "until_offset").alias("l")).collect())
    assert lines == ["sample.topic.1:0:11:22", "sample.topic.1:1:12:23", "sample.topic.1:2:14:24"]


def test_ledger_json_lists_idle_partitions(spark):
    rows = [("t", 0, 10, 60_000), ("t", 0, 11, 60_000), ("t", 1, 5, 60_000), ("t", 0, 12, 120_000),
            ("u", 0, 7, 180_000)]
    recs = spark.createDataFrame(rows, "topic string, partition int, offset bigint, batch_time bigint")
    got = {r.file_key: r.ranges for r in ledger_json(recs).collect()}
    assert got["60000_t"] == ('[{"topic":"t","partition":0,"fromOffset":10,"untilOffset":12},'
                              '{"topic":"t","partition":1,"fromOffset":5,"untilOffset":6}]')
    assert got["120000_t"] == ('[{"topic":"t","partition":0,"fromOffset":12,"untilOffset":13},'
                               '{"topic":"t","partition":1,"fromOffset":6,"untilOffset":6}]')
    assert got["60000_u"] == '[{"topic":"u","partition":0,"fromOffset":7,"untilOffset":7}]'
    assert got["180000_u"] == '[{"topic":"u","partition":0,"fromOffset":7,"untilOffset":8}]'
    assert len(got) == 6


GOOD = '{"topic":"t","partition":0,"fromOffset":1,"untilOffset":5}'


@pytest.mark.parametrize("text, usable", [
    (f"[{GOOD}]", 1), (f" [{GOOD}]\n", 1), (f"[{GOOD},5]", 1), (f"[{GOOD},null,{{}}]", 1), ("[]", 0),
    ('[{"topic":"s",' + GOOD[1:] + "]", 1), (f"[{GOOD},NaN]", None),
    (f"[{GOOD}] xyz", None), (f"[{GOOD}],[1]", None), (f"[{GOOD}]".replace('"', "'"), None), (GOOD, None),
    (f"[{GOOD}", None), ("", None), (None, None)])
def test_ledger_text_is_used_only_if_it_is_valid(spark, text, usable):
    from wordtally.functions.offsets import is_json_array, usable_ranges
    row = spark.createDataFrame([(text,)], "ranges string").select(
        is_json_array("ranges").alias("ok"), F.size(usable_ranges("ranges")).alias("n")).first()
    assert (row.ok, row.n if row.ok else None) == (usable is not None, usable)


def test_numbers_and_blank_lines_end_where_the_text_ends(spark):
    from wordtally.functions.offsets import strict_int
    row = spark.createDataFrame([("77\r", "77\n", "77")], "a string, b string, c string").select(
        *[strict_int(c, "bigint") for c in "abc"]).first()
    assert tuple(row) == (None, None, 77)
