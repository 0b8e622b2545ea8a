"""Line templates, message fields and the latest-message table on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from wordtally.functions.messages import message_fields
from wordtally.operators.phrases import key_terms, neighbour_counts, phrases
from wordtally.operators.templates import line_templates
from wordtally.sources.tables import TOPIC_RECORD_SCHEMA
from wordtally.streaming.latest import LatestMessages


def test_fields_become_one_star_and_exactly_the_share_is_constant(spark):
    lines = [("t", f"user {i} {i} logged\tin") for i in range(8)] + [("t", "rare  * line"), ("t", " \r\n"), ("u", "")]
    found = line_templates(spark.createDataFrame(lines, "topic string, line string"), "topic", "line", Decimal("0.2"))
    assert sorted(tuple(r) for r in found.collect()) == [("t", "", 1), ("t", "*", 1), ("t", "user * logged in", 8), ("u", "", 1)]
    found = line_templates(spark.createDataFrame(lines, "topic string, line string"), "topic", "line", Decimal("0.1"))
    assert ("t", "rare * line", 1) in {tuple(r) for r in found.collect()}
    assert line_templates(spark.createDataFrame([], "topic string, line string"), "topic", "line").count() == 0


def test_types_of_message_fields():
    assert message_fields(b'\xef\xbb\xbf {"a": 1, "b": 1.0, "c": 1e2, "\\u0061": true, "d": null, "e": [], "f": {}, "g": "x"} ') == {
        ("a", "boolean"), ("b", "decimal"), ("c", "decimal"), ("d", "null"), ("e", "array"), ("f", "object"), ("g", "string")}
    for unreadable in (b"", b"[1]", b'{"a": NaN}', b'{"a": 1} x', b'{"a": "\xff"}', b"{'a': 1}"):
        assert message_fields(unreadable) == set()


def test_phrases_and_terms_of_tables_without_words(spark):
    lines = spark.createDataFrame([("p", "..."), ("q", "one")], "path string, line string")
    assert phrases(neighbour_counts(lines, "line")).count() == 0
    counts = spark.createDataFrame([("q", "one", 1)], "path string, word string, count long")
    assert [tuple(r) for r in key_terms(counts, lines, "path").collect()] == [("q", 1, "one", 1, 0.693147)]


def test_late_rows_and_repeated_batches_leave_deleted_keys_deleted(spark, scratch):
    def batch(*rows):
        return spark.createDataFrame([("t", 0, offset, key, value, at(offset), 0, at(offset)) for offset, key, value in rows],
                                     TOPIC_RECORD_SCHEMA)

    def at(minute):
        return dt.datetime(2026, 3, 1, 12, minute)

    table = LatestMessages(scratch, compact_every=2)
    batches = [batch((5, b"a", None), (4, b"b", b"4"), (1, None, b"x")), batch((3, b"a", b"3"), (6, b"c", b"")),
               batch((2, b"a", b"2"), (7, b"b", b"7"))]
    for epoch in (0, 1, 1, 2, 2):
        table.handle(batches[epoch], epoch)
    assert {(bytes(r.key), bytes(r.value)) for r in table.current(spark).collect()} == {(b"b", b"7"), (b"c", b"")}
    assert table.snapshots.last_complete(spark) == 1
