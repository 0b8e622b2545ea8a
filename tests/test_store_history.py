"""Snapshots, the archive and text messages on small rows made up for these tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from wordtally.functions.messages import message_texts
from wordtally.operators.batches import partial_batch_counts
from wordtally.plans.files import text_folder_word_count
from wordtally.sources.tables import TOPIC_RECORD_SCHEMA
from wordtally.sources.topics import topic_records, word_parts
from wordtally.streaming.archive import TopicArchive, manifest
from wordtally.streaming.snapshots import HISTORY_SCHEMA, StoreHistory

NOW = dt.datetime(2026, 3, 2, 12, 0, tzinfo=dt.timezone.utc)


def written(spark, *rows):
    return spark.createDataFrame([(w, n, t, NOW, None, None) for w, n, t in rows], HISTORY_SCHEMA)


def state(df):
    return {r.word: (r["count"], r.batch_time) for r in df.collect()}


def test_snapshot_and_later_writes_equal_the_whole_history(spark, scratch):
    history = StoreHistory(scratch)
    history.write(written(spark, ("a", 1, 1), ("b", 5, 1), ("", 2, 1)), 0)
    history.write(written(spark, ("a", 2, 2)), 1)
    before = state(history.current(spark))
    history.snapshot(spark, 1)
    history.snapshot(spark, 1)
    assert state(history.current(spark)) == before == {"a": (2, 2), "b": (5, 1), "": (2, 1)}
    assert history.live_rows(spark).count() == 3
    history.write(written(spark, ("b", 7, 3)), 2)
    assert state(history.current(spark)) == {"a": (2, 2), "b": (7, 3), "": (2, 1)}
    with pytest.raises(ValueError):
        history.write(written(spark, ("c", 1, 1)), 1)


def test_a_snapshot_that_broke_off_is_not_read(spark, scratch):
    history = StoreHistory(scratch)
    history.write(written(spark, ("a", 1, 1), ("b", 5, 1)), 0)
    history.snapshots.write(written(spark, ("a", 1, 1)), 0)
    os.remove(os.path.join(scratch, "snapshots", "epoch=0", "_SUCCESS"))
    assert state(history.current(spark)) == {"a": (1, 1), "b": (5, 1)}


def test_archiving_again_replaces_days(spark, scratch):
    rows = [("t:1/x", 0, o, None, v, NOW, 0, NOW + dt.timedelta(days=o // 2))
            for o, v in enumerate([bytearray(b"ab"), None, bytearray(b""), bytearray(b"c")])]
    raw = spark.createDataFrame(rows + rows[:1], TOPIC_RECORD_SCHEMA)
    archive = TopicArchive(scratch)
    archive.add(raw)
    first = sorted(manifest(archive.read(spark)).collect())
    assert [(r.records, r.first_offset, r.last_offset, r.value_bytes) for r in first] == [(2, 0, 1, 2), (2, 2, 3, 1)]
    archive.add(raw.where("offset < 2"))
    assert sorted(manifest(archive.read(spark)).collect()) == first
    assert archive.read(spark).drop("day").exceptAll(raw.distinct()).count() == 0


def test_message_texts():
    fields = ("text", "title")
    assert message_texts(b'\xef\xbb\xbf {"text":"caf\\u00e9","id":1e999,"title":"x","text":"last"} ', fields) == ["last", "x"]
    assert message_texts(b'{"text":5,"Title":"x"}', fields) == []
    for bad in (b"", b"[]", b"{'text':'x'}", b'{"text":"x"} y', b'{"text":NaN}', b'{"text":"\xff"}',
                b'{"text":"a\nb"}', b'{"text":"x",}', b'{"n":01}', b"\xef\xbb\xbf\xef\xbb\xbf{}"):
        assert message_texts(bad, fields) is None, bad


def test_words_of_a_text_folder(spark, scratch):
    os.makedirs(os.path.join(scratch, "below"))
    for name, text in (("a.txt", "one two\ntwo_three\n"), ("below/b.txt", "café one"), ("empty.txt", "")):
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as f:
            f.write(text)
    got = {(os.path.basename(r.path), r.word, r["count"]) for r in text_folder_word_count(spark, scratch).collect()}
    assert got == {("a.txt", "one", 1), ("a.txt", "two", 2), ("a.txt", "three", 1), ("b.txt", "caf", 1), ("b.txt", "one", 1)}
    assert text_folder_word_count(spark, os.path.join(scratch, "a.txt")).count() == 3


def test_a_repair_replaces_its_batches_as_a_whole(spark, scratch):
    history = StoreHistory(scratch, earlier=written(spark, ("a", 1, 1), ("b", 5, 1)))
    history.write(written(spark, ("a", 2, 2), ("c", 4, 2)), 0)
    history.snapshot(spark, 0)
    batches = spark.createDataFrame([(2,)], "batch_time long")
    history.repairs.write(written(spark, ("b", 9, 2)), 1)
    assert state(history.current(spark)) == {"a": (2, 2), "b": (5, 1), "c": (4, 2)}
    history.replace(written(spark, ("b", 9, 2)), batches, 1)
    repaired = {"a": (1, 1), "b": (9, 2)}
    assert state(history.current(spark)) == repaired
    with pytest.raises(ValueError):
        history.replace(written(spark, ("b", 8, 2)), batches, 1)
    history.replace(written(spark, ("b", 9, 2)), batches, 2)
    assert state(history.current(spark)) == repaired
    history.snapshot(spark, 2)
    history.write(written(spark, ("c", 1, 3)), 3)
    assert state(history.current(spark)) == repaired | {"c": (1, 3)}


def _landed(spark, folder, rows):
    """Made-up topic records: (offset, key, text, minute)."""
    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    data = [("t", 0, o, bytearray(k.encode()), bytearray(v.encode()), start, 0, start + dt.timedelta(minutes=m)) for o, k, v, m in rows]
    spark.createDataFrame(data, TOPIC_RECORD_SCHEMA).write.mode("append").parquet(f"{folder}/topic_records.parquet")


def test_parts_grow_with_the_files_of_the_topics(spark, scratch, request):
    request.addfinalizer(lambda: spark.conf.unset("spark.sql.files.maxPartitionBytes"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4m")
    _landed(spark, scratch, [(i, "k", "x y", i) for i in range(8)])
    few = word_parts(topic_records(spark, scratch))
    for n in range(4):
        _landed(spark, scratch, [(i, "k", "x y", i) for i in range(8)])
    raw = topic_records(spark, scratch).withColumn("batch_time", F.lit(0))
    assert word_parts(raw) > few
    assert partial_batch_counts(raw, word_parts(raw)).agg(F.sum("count")).first()[0] == 16
