"""Structured Streaming jobs on made-up records staged one file per micro-batch.

The records are invented for these tests. Each staged file is one micro-batch
(``maxFilesPerTrigger=1``), so restarts, replays and failures can be placed
between batches.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from wordtally.operators.event_time import watermarked_window_counts
from wordtally.operators.ledger import ranges_json, ranges_of_records
from wordtally.operators.store import batch_word_counts, merge_entries
from wordtally.operators.words import payload_words
from wordtally.sources.tables import TOPIC_RECORD_SCHEMA
from wordtally.sources.topics import from_positions, read_landed_stream
from wordtally.streaming.per_batch import PerBatchJob
from wordtally.streaming.stateful import (RUNNING_TOTALS_SCHEMA, WINDOW_COUNTS_SCHEMA, UpdateTableJob,
                                          event_time_counts, running_totals)
from wordtally.streaming.word_store import WordStoreJob
from wordtally.functions.clock import batch_time_ms
from wordtally.operators import batches as B

T0 = dt.datetime(2026, 3, 2, 0, 0, tzinfo=dt.timezone.utc)


def at(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def records(spark, rows):
    """rows: (topic, partition, offset, text or None, producer minute, append minute)."""
    data = [(t, p, o, None, None if v is None else bytearray(v.encode()), at(ts), 0, at(la))
            for t, p, o, v, ts, la in rows]
    return spark.createDataFrame(data, TOPIC_RECORD_SCHEMA)


def stage(spark, folder, rows):
    """Append one Parquet file holding ``rows`` to the landing folder.

    Files are read in modification order; each new file gets a modification
    time one second after the previous one, so the order does not depend on
    the file system's clock resolution.
    """
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    records(spark, rows).coalesce(1).write.mode("append").parquet(folder)
    staged = sorted(n for n in os.listdir(folder) if n.endswith(".parquet"))
    stamp = 1_700_000_000 + len(staged)
    for name in set(staged) - before:
        os.utime(os.path.join(folder, name), (stamp, stamp))


def landed(spark, folder):
    return read_landed_stream(spark, folder, max_files_per_trigger=1)


def entries(spark, job):
    return {r.word: (r["count"], r.batch_time) for r in job.current_entries(spark).collect()}


MIN1, MIN2, MIN3 = (int(at(m).timestamp() * 1000) for m in (1, 2, 3))


def test_store_keeps_latest_batch_count_and_replay_changes_nothing(spark, scratch):
    inbox = os.path.join(scratch, "inbox")
    stage(spark, inbox, [("t", 0, 10, "afa afa faf", 1, 1.2), ("t", 0, 10, "afa afa faf", 1, 1.2)])
    stage(spark, inbox, [("t", 0, 11, "afa", 2, 2.5)])
    job = WordStoreJob(os.path.join(scratch, "job"))
    job.run_available(landed(spark, inbox))
    assert entries(spark, job) == {"afa": (1, MIN2), "faf": (1, MIN1)}
    # Replaying the second batch under its own epoch overwrites it.
    job.handle(records(spark, [("t", 0, 11, "afa", 2, 2.5)]), 1)
    assert entries(spark, job) == {"afa": (1, MIN2), "faf": (1, MIN1)}
    recs = {r.word: (r.record_hex, r.record_json, r.record_key) for r in job.current_records(spark).collect()}
    assert recs["afa"] == ("0A036166611001", '{"word":"afa","count":1}', "./output/word_afa")
    assert {(r.topic, r.batch_time) for r in job.markers(spark).collect()} == {("t", MIN2)}


def test_restart_reads_only_new_files(spark, scratch):
    inbox = os.path.join(scratch, "inbox")
    stage(spark, inbox, [("t", 0, 1, "a b", 1, 1)])
    stage(spark, inbox, [("t", 0, 2, "b", 2, 2)])
    work = os.path.join(scratch, "job")
    WordStoreJob(work).run_available(landed(spark, inbox))
    stage(spark, inbox, [("t", 0, 3, "a a a", 3, 3)])
    job = WordStoreJob(work)
    job.run_available(landed(spark, inbox))
    epochs = sorted(r.epoch for r in job.store.read(spark).select("epoch").distinct().collect())
    assert epochs == [0, 1, 2]
    assert entries(spark, job) == {"a": (3, MIN3), "b": (1, MIN2)}
    ledger = {(r.batch_time, r.from_offset, r.until_offset) for r in job.ledger_rows(spark).collect()}
    assert ledger == {(MIN1, 1, 2), (MIN2, 2, 3), (MIN3, 3, 4)}


class FailingStoreJob(WordStoreJob):
    """Fails its store write on one batch, after the ledger row is saved."""

    def __init__(self, work_dir, fail_on):
        super().__init__(work_dir)
        self.fail_on = fail_on

    def handle(self, batch, batch_id):
        if batch_id == self.fail_on:
            self.ledger.write(ranges_json(ranges_of_records(
                batch.withColumn("batch_time", batch_time_ms("log_append_time")))), batch_id)
            raise OSError("store unavailable")
        super().handle(batch, batch_id)


def test_stream_equals_batch_twin(spark, scratch):
    inbox = os.path.join(scratch, "inbox")
    batches = [
        [("a", 0, 1, "the cat", 1, 1), ("a", 1, 7, None, 1, 1.5), ("b", 0, 3, "The cat_dog", 1, 1.9)],
        [("a", 0, 2, "café 3.14", 2, 2.1), ("a", 0, 2, "café 3.14", 2, 2.1)],
        [("b", 0, 4, "", 3, 3), ("a", 1, 8, "the the", 3, 3.4)],
    ]
    for rows in batches:
        stage(spark, inbox, rows)
    job = WordStoreJob(os.path.join(scratch, "job"))
    job.run_available(landed(spark, inbox))
    every = records(spark, [r for rows in batches for r in rows])
    recs = every.select("topic", "partition", "offset", "value",
                        batch_time_ms("log_append_time").alias("batch_time")).distinct()
    empty = spark.createDataFrame([], "word string, count int, batch_time bigint")
    twin = merge_entries(empty, batch_word_counts(payload_words(recs, "batch_time")))
    assert entries(spark, job) == {r.word: (r["count"], r.batch_time) for r in twin.collect()}


def test_source_positions_filter_the_stream(spark, scratch):
    inbox = os.path.join(scratch, "inbox")
    stage(spark, inbox, [("t", 0, o, "w", 1, 1) for o in range(5)] + [("t", 1, 3, "v", 1, 1)])
    positions = spark.createDataFrame([("t", 0, 3)], "topic string, partition int, offset bigint")
    job = PerBatchJob(os.path.join(scratch, "job"), lambda b: b.select("topic", "partition", "offset"),
                      records(spark, []).select("topic", "partition", "offset").schema,
                      keys=("topic", "partition", "offset"))
    job.run_available(from_positions(landed(spark, inbox), positions))
    got = sorted((r.partition, r.offset) for r in job.result(spark).collect())
    assert got == [(0, 3), (0, 4), (1, 3)]


def test_running_totals_survive_a_restart(spark, scratch):
    inbox = os.path.join(scratch, "inbox")
    stage(spark, inbox, [("t", 0, 1, "a b", 1, 1), ("t", 0, 1, "a b", 1, 1)])
    stage(spark, inbox, [("t", 0, 2, "a", 2, 2)])
    work = os.path.join(scratch, "job")
    UpdateTableJob(work, RUNNING_TOTALS_SCHEMA, ("word",)).run_available(
        running_totals(landed(spark, inbox)), "update")
    stage(spark, inbox, [("t", 0, 3, "a c", 3, 3)])
    job = UpdateTableJob(work, RUNNING_TOTALS_SCHEMA, ("word",))
    job.run_available(running_totals(landed(spark, inbox)), "update")
    got = {r.word: (r.total, r.last_batch_time) for r in job.latest(spark).collect()}
    assert got == {"a": (3, MIN3), "b": (1, MIN1), "c": (1, MIN3)}


def test_event_time_stream_matches_per_minute_watermarks(spark, scratch):
    # Spark filters late rows with the watermark of the batch before, so each
    # late row here arrives two batches after the maximum that makes it late.
    inbox = os.path.join(scratch, "inbox")
    minutes = [
        [("t", 0, 1, "early one", 5, 5), ("t", 0, 2, "way ahead", 70, 5.5)],
        [("t", 0, 3, "on time", 65, 6.2)],
        [("t", 0, 4, "late drop", 30, 7), ("t", 0, 5, "fresh", 61, 7.5), ("t", 0, 5, "fresh", 61, 7.5)],
        [("t", 0, 6, "boundary", 60, 8), ("t", 0, 7, "new hour", 125, 8.1)],
        [("t", 0, 8, "old", 10, 9)],
    ]
    for rows in minutes:
        stage(spark, inbox, rows)
    job = UpdateTableJob(os.path.join(scratch, "job"), WINDOW_COUNTS_SCHEMA, ("window_start", "word"))
    job.run_available(event_time_counts(landed(spark, inbox)), "update")
    got = {(r.window_start, r.word): r["count"] for r in job.latest(spark).collect()}
    twin = watermarked_window_counts(records(spark, [r for rows in minutes for r in rows]))
    expected = {(r.window_start, r.word): r["count"] for r in twin.collect()}
    assert got == expected
    assert not {"late", "drop", "boundary", "old"} & {w for _, w in got}


def test_results_do_not_depend_on_micro_batches(spark, scratch):
    """A minute over several files, copies in different files, and a restart in between."""
    rows = [("t", 0, 1, "a a", 1, 1), ("t", 0, 2, "b a", 1, 1.4), ("t", 0, 1, "a a", 1, 1), ("t", 0, 3, "b", 2, 2)]
    found = []
    for name, files in (("one", [rows]), ("many", [[r] for r in rows])):
        inbox, work = os.path.join(scratch, name), os.path.join(scratch, name + "-job")
        for k, some in enumerate(files):
            stage(spark, inbox, some)
            if k in (1, len(files) - 1):
                store = WordStoreJob(os.path.join(work, "store"))
                store.run_available(landed(spark, inbox))
                counts = PerBatchJob(os.path.join(work, "counts"), B.batch_word_count,
                                     B.batch_word_count(records(spark, rows)).schema)
                counts.run_available(landed(spark, inbox))
        found.append((entries(spark, store), {tuple(r) for r in counts.result(spark).select("batch_time", "word", "count").collect()},
                      {tuple(r) for r in store.ledger_rows(spark).drop("epoch").collect()}))
    assert found[0] == found[1]
    assert found[0][0] == {"a": (3, MIN1), "b": (1, MIN2)}
    assert found[0][1] == {(MIN1, "a", 3), (MIN1, "b", 1), (MIN2, "b", 1)}


def test_resume_from_the_jobs_own_ledger(spark, scratch):
    inbox, work = os.path.join(scratch, "inbox"), os.path.join(scratch, "job")
    stage(spark, inbox, [("t", 0, 5, "a b", 1, 1), ("t", 1, 9, "a", 1, 1)])
    WordStoreJob(work).run_available(landed(spark, inbox))
    stage(spark, inbox, [("t", 0, 6, "b b", 2, 2)])
    offsets, epoch_base = WordStoreJob(work).resume_point(spark)
    assert (offsets, epoch_base) == ({"t": {"0": 6, "1": 10}}, 1)
    positions = spark.createDataFrame([(t, int(p), o) for t, ps in offsets.items() for p, o in ps.items()],
                                      "topic string, partition int, offset long")
    job = WordStoreJob(work, epoch_base=epoch_base)  # has a checkpoint of its own
    job.run_available(from_positions(landed(spark, inbox), positions))
    assert entries(spark, job) == {"a": (2, MIN1), "b": (2, MIN2)}


def test_compaction_keeps_the_store_and_prunes_reads(spark, scratch):
    inbox = os.path.join(scratch, "inbox")
    stage(spark, inbox, [("t", 0, 1, "a b c", 1, 1)])
    stage(spark, inbox, [("t", 0, 2, "a a", 2, 2)])
    stage(spark, inbox, [("t", 0, 3, "b", 3, 3)])
    plain = WordStoreJob(os.path.join(scratch, "plain"))
    plain.run_available(landed(spark, inbox))
    compacted = WordStoreJob(os.path.join(scratch, "compacted"), compact_every=2)
    compacted.run_available(landed(spark, inbox))
    assert compacted.snapshots.max_epoch(spark) == 1
    assert entries(spark, compacted) == entries(spark, plain) == {
        "a": (2, MIN2), "b": (1, MIN3), "c": (1, MIN1)}
    # A replay of the compacting batch rewrites the same snapshot.
    compacted.compact(spark, 1)
    assert entries(spark, compacted) == entries(spark, plain)


def test_stream_ledger_equals_offset_ledger(spark, sf001, scratch):
    from wordtally.plans.ledger import offset_ledger
    from wordtally.sources.topics import landed_records_path

    job = WordStoreJob(os.path.join(scratch, "job"))
    job.run_available(read_landed_stream(spark, landed_records_path(sf001)))
    cols = ["batch_time", "topic", "partition", "from_offset", "until_offset"]
    written = {tuple(r) for r in job.ledger_rows(spark).select(*cols).collect()}
    expected = {tuple(r) for r in offset_ledger(spark, sf001).select(*cols).collect()}
    assert written == expected
    commits = {(r.topic, r.batch_time) for r in job.commits.read(spark).collect()}
    assert commits == {(t, b) for b, t, *_ in expected}
