"""Jobs against their DuckDB statements over the same tables."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from duck_views import duck
from wordtally.plans import files, ledger, messages, payloads, streams, topic_audit

ORACLES = {
    "word_count": (payloads.word_count, payloads.WORD_COUNT_SQL),
    "word_count_per_topic": (payloads.word_count_per_topic, payloads.WORD_COUNT_PER_TOPIC_SQL),
    "distinct_words_per_topic": (payloads.distinct_words_per_topic, payloads.DISTINCT_WORDS_PER_TOPIC_SQL),
    "initial_stats": (payloads.initial_stats_of_payloads, payloads.INITIAL_STATS_SQL),
    "initial_stats_per_topic": (payloads.initial_stats_per_topic, payloads.INITIAL_STATS_PER_TOPIC_SQL),
    "top_words": (payloads.top_words, payloads.TOP_WORDS_SQL),
    "word_length_histogram": (payloads.word_length_histogram, payloads.WORD_LENGTH_HISTOGRAM_SQL),
    "word_records": (payloads.word_records, payloads.WORD_RECORDS_SQL),
    "json_export": (payloads.json_export, payloads.JSON_EXPORT_SQL),
    "record_keys": (payloads.record_keys, payloads.RECORD_KEYS_SQL),
    "message_values": (topic_audit.message_values, topic_audit.MESSAGE_VALUES_SQL),
    "mirror_duplicates": (topic_audit.mirror_duplicates, topic_audit.MIRROR_DUPLICATES_SQL),
    "offset_holes": (topic_audit.offset_holes, topic_audit.OFFSET_HOLES_SQL),
    "topic_partition_skew": (topic_audit.topic_partition_skew, topic_audit.TOPIC_PARTITION_SKEW_SQL),
    "payload_stats": (topic_audit.payload_stats, topic_audit.PAYLOAD_STATS_SQL),
    "late_record_stats": (topic_audit.late_record_stats, topic_audit.LATE_RECORD_STATS_SQL),
    "word_bursts": (messages.word_bursts, messages.WORD_BURSTS_SQL),
    "text_lines": (files.text_lines_of_files, files.TEXT_LINES_SQL),
    "normalize_text": (files.normalize_text, files.NORMALIZE_TEXT_SQL),
    "split_tokens": (files.split_tokens, files.SPLIT_TOKENS_SQL),
    "unit_pairs": (files.unit_pairs, files.UNIT_PAIRS_SQL),
    "drop_empty_words": (files.drop_empty_words, files.DROP_EMPTY_WORDS_SQL),
    "word_count_keep_empty": (files.word_count_keep_empty, files.WORD_COUNT_KEEP_EMPTY_SQL),
    "word_count_raw": (files.word_count_raw, files.WORD_COUNT_RAW_SQL),
    "line_frequency": (files.line_frequency, files.LINE_FREQUENCY_SQL),
    "keyword_lines": (files.keyword_lines, files.KEYWORD_LINES_SQL),
    "file_line_stats": (files.file_line_stats, files.FILE_LINE_STATS_SQL),
    "word_phrases": (files.word_phrases, files.WORD_PHRASES_SQL),
    "file_key_terms": (files.file_key_terms, files.FILE_KEY_TERMS_SQL),
    "offset_ledger": (ledger.offset_ledger, ledger.OFFSET_LEDGER_SQL),
    "commit_markers": (ledger.commit_markers, ledger.COMMIT_MARKERS_SQL),
    "uncommitted_batches": (ledger.uncommitted_batches, ledger.UNCOMMITTED_BATCHES_SQL),
    "batch_word_count": (streams.batch_word_count, streams.BATCH_WORD_COUNT_SQL),
}


@pytest.mark.parametrize("table_set", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_sql(spark, request, table_set, name):
    root = request.getfixturevalue(table_set)
    job, sql = ORACLES[name]
    got = job(spark, root).toPandas()
    expected = duck(root).execute(sql).df()
    assert sorted(got.columns) == sorted(expected.columns)
    assert_same_rows(got, expected, list(got.columns))
