"""Laws the jobs must keep: sums that add up, round trips, idempotence."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from wordtally.functions.offsets import offset_line_fields
from wordtally.functions.text import first_code_point
from wordtally.plans import files, ledger, payloads, streams, topic_audit
from wordtally.sources.topics import topic_records


def as_dict(df, key, value):
    return {tuple(r[k] for k in key) if isinstance(key, tuple) else r[key]: r[value] for r in df.collect()}


def test_word_counts_add_up_across_batches_topics_and_initials(spark, sf001):
    overall = as_dict(payloads.word_count(spark, sf001), "word", "count")
    assert "" not in overall
    per_batch = streams.batch_word_count(spark, sf001).groupBy("word").agg(F.sum("count").alias("n"))
    assert as_dict(per_batch, "word", "n") == overall
    per_topic = payloads.word_count_per_topic(spark, sf001).groupBy("word").agg(F.sum("count").alias("n"))
    assert as_dict(per_topic, "word", "n") == overall
    total = sum(overall.values())
    assert sum(r.total for r in payloads.initial_stats_of_payloads(spark, sf001).collect()) == total
    assert sum(r.occurrences for r in payloads.word_length_histogram(spark, sf001).collect()) == total
    running = streams.running_word_totals(spark, sf001)
    assert as_dict(running, "word", "total") == overall


def test_counts_do_not_depend_on_partitioning(spark, sf001):
    base = as_dict(payloads.word_count(spark, sf001), "word", "count")
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        again = as_dict(payloads.word_count(spark, sf001), "word", "count")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert again == base


def test_keep_empty_count_without_empty_token_equals_word_count(spark, sf001):
    keep = as_dict(files.word_count_keep_empty(spark, sf001), "word", "count")
    keep.pop("", None)
    words = as_dict(files.word_store_entries(spark.read.parquet(f"{sf001}/file_lines.parquet")), "word", "count")
    assert keep == words


def test_file_word_store_counts_add_up(spark, sf001):
    got = files.file_word_store(spark, sf001).collect()
    assert "" not in {r.word for r in got}
    lines = spark.read.parquet(f"{sf001}/file_lines.parquet")
    total = lines.select(F.sum(F.size(F.regexp_extract_all("line", F.lit("[A-Za-z0-9]+"), 0)))).first()[0]
    assert sum(r["count"] for r in got) == total


def test_line_frequency_adds_up_to_rows(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/file_lines.parquet").count()
    assert sum(r["count"] for r in files.line_frequency(spark, sf001).collect()) == rows


def test_json_export_round_trips(spark, sf001):
    for r in payloads.json_export(spark, sf001).collect():
        assert json.loads(r.record_json) == {"word": r.word, "count": r["count"]}


def test_protobuf_matches_the_protobuf_package(spark, sf001):
    protobuf = pytest.importorskip("google.protobuf")
    from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

    file_proto = descriptor_pb2.FileDescriptorProto(name="word_record_test.proto", package="wt",
                                                    syntax="proto2")
    msg = file_proto.message_type.add(name="WordRecord")
    msg.field.add(name="word", number=1, type=descriptor_pb2.FieldDescriptorProto.TYPE_STRING,
                  label=descriptor_pb2.FieldDescriptorProto.LABEL_OPTIONAL)
    msg.field.add(name="count", number=2, type=descriptor_pb2.FieldDescriptorProto.TYPE_INT32,
                  label=descriptor_pb2.FieldDescriptorProto.LABEL_OPTIONAL)
    pool = descriptor_pool.DescriptorPool()
    pool.Add(file_proto)
    cls = message_factory.GetMessageClass(pool.FindMessageTypeByName("wt.WordRecord"))
    assert protobuf.__version__
    for r in payloads.protobuf_export(spark, sf001).collect():
        assert r.record_hex == cls(word=r.word, count=r["count"]).SerializeToString().hex().upper()


def test_decode_round_trips_valid_payloads(spark, sf001):
    recs = topic_records(spark, sf001).select("topic", "partition", "offset", "value").distinct()
    lines = topic_audit.decode_payload(spark, sf001)
    joined = recs.join(lines, ["topic", "partition", "offset"])
    for r in joined.where(F.is_valid_utf8(F.col("value").cast("string"))).collect():
        assert r.line.encode("utf-8") == bytes(r.value)


def test_offset_ledger_ranges_cover_each_record_once(spark, sf001):
    ranges = ledger.offset_ledger(spark, sf001).collect()
    by_partition = {}
    for r in ranges:
        by_partition.setdefault((r.topic, r.partition), []).append((r.batch_time, r.from_offset, r.until_offset))
    for spans in by_partition.values():
        spans.sort()
        for (_, _, until), (_, start, _) in zip(spans, spans[1:]):
            assert start >= until
    recs = topic_records(spark, sf001).select("topic", "partition", "offset").distinct().collect()
    for rec in recs:
        hits = [s for s in by_partition[(rec.topic, rec.partition)] if s[1] <= rec.offset < s[2]]
        assert len(hits) == 1


def test_committed_range_lines_import_back(spark, sf001):
    lines = ledger.committed_range_lines(spark, sf001)
    topic, partition, offset = offset_line_fields("line")
    back = {(r.t, r.p, r.o) for r in lines.select(topic.alias("t"), partition.alias("p"), offset.alias("o")).collect()}
    ranges = {(r.topic, r.partition, r.until_offset) for r in ledger.committed_ranges(spark, sf001).collect()}
    assert back == ranges


def test_resumed_source_keeps_exactly_the_records_at_or_after_positions(spark, sf001):
    positions = as_dict(ledger.resume_offsets(spark, sf001), ("topic", "partition"), "offset")
    got = {(r.topic, r.partition, r.offset) for r in ledger.topic_source_resume(spark, sf001).collect()}
    every = topic_records(spark, sf001).select("topic", "partition", "offset").distinct().collect()
    for r in every:
        start = positions.get((r.topic, r.partition))
        assert ((r.topic, r.partition, r.offset) in got) == (start is None or r.offset >= start)


def test_first_code_point_keeps_surrogate_pairs(spark):
    df = spark.createDataFrame([("😼x",), ("a",), ("",)], "w string")
    assert [r.i for r in df.select(first_code_point("w").alias("i")).collect()] == ["😼", "a", ""]


def test_ledger_coverage_finds_records_no_committed_range_covers(spark, scratch):
    import datetime as dt

    from wordtally.sources.tables import CHECKPOINT_SCHEMA, COMMIT_SCHEMA, TOPIC_RECORD_SCHEMA

    # A made-up ledger for one partition: ranges [10, 20) and [15, 30) overlap,
    # [40, 50) follows a hole, [50, 70000) crosses an offset bucket, and an
    # uncommitted later batch lists [200000, 200010).
    def ranges(*spans):
        return json.dumps([{"topic": "t", "partition": 0, "fromOffset": f, "untilOffset": u} for f, u in spans])

    ck = [("1_t", 1, "t", ranges((10, 20))), ("2_t", 2, "t", ranges((15, 30), (40, 50))),
          ("3_t", 3, "t", ranges((50, 70000))), ("4_t", 4, "t", ranges((200000, 200010)))]
    commits = [("t", 3, dt.datetime(2026, 1, 1))]
    offsets = [10, 19, 20, 29, 30, 35, 39, 40, 49, 50, 65536, 69999, 70000, 200001]
    now = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    recs = [("t", 0, o, None, bytearray(b"x"), now, 0, now) for o in offsets]
    spark.createDataFrame(ck, CHECKPOINT_SCHEMA).write.parquet(f"{scratch}/checkpoints.parquet")
    spark.createDataFrame(commits, COMMIT_SCHEMA).write.parquet(f"{scratch}/commit_log.parquet")
    spark.createDataFrame(recs, TOPIC_RECORD_SCHEMA).write.parquet(f"{scratch}/topic_records.parquet")
    row = ledger.ledger_coverage(spark, scratch).first()
    assert row.position == 70000
    assert row.records_below == 12
    # 30, 35 and 39 lie in the hole between 30 and 40.
    assert (row.uncovered, row.first_uncovered, row.last_uncovered) == (3, 30, 39)


def test_commit_latency_against_the_commit_log(spark, sf001):
    import pandas as pd

    log = pd.read_parquet(f"{sf001}/commit_log.parquet")
    got = {r.topic: r for r in ledger.commit_latency(spark, sf001).collect()}
    assert set(got) == set(log.topic)
    for topic, g in log.groupby("topic"):
        per_batch = g.groupby("batch_time").agg(first=("committed_at", "min"), n=("committed_at", "size"))
        lat = sorted((per_batch["first"].map(lambda t: t.value // 1000) - per_batch.index * 1000) / 1e6)
        row = got[topic]
        assert (row.batches, row.recommitted) == (len(per_batch), int((per_batch.n > 1).sum()))
        assert row.max_latency_s == pytest.approx(max(lat))
        n = len(lat)
        for q, v in ((0.5, row.p50_latency_s), (0.99, row.p99_latency_s)):
            assert min(abs(v - x) for x in lat) < 1e-6
            assert sum(1 for x in lat if x <= v + 1e-9) >= (q - 0.01) * n
