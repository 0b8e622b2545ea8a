"""Registry of the batch and streaming jobs by name, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from .plans import files, ledger, messages, payloads, store, streams, topic_audit

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "word_count": payloads.word_count,
    "word_count_per_topic": payloads.word_count_per_topic,
    "distinct_words_per_topic": payloads.distinct_words_per_topic,
    "initial_stats": payloads.initial_stats_of_payloads,
    "initial_stats_per_topic": payloads.initial_stats_per_topic,
    "console_lines": payloads.console_lines,
    "top_words": payloads.top_words,
    "word_length_histogram": payloads.word_length_histogram,
    "heavy_hitters": payloads.heavy_hitters,
    "vocabulary_overlap": payloads.vocabulary_overlap,
    "range_word_counts": payloads.range_word_counts,
    "approx_distinct_words": payloads.approx_distinct_words,
    "approx_distinct_keys": payloads.approx_distinct_keys,
    "token_count_quantiles": payloads.token_count_quantiles,
    "word_records": payloads.word_records,
    "protobuf_export": payloads.protobuf_export,
    "json_export": payloads.json_export,
    "json_export_legacy": payloads.json_export_legacy,
    "record_keys": payloads.record_keys,
    "message_values": topic_audit.message_values,
    "decode_payload": topic_audit.decode_payload,
    "keyword_filter": topic_audit.keyword_filter,
    "mirror_duplicates": topic_audit.mirror_duplicates,
    "offset_holes": topic_audit.offset_holes,
    "topic_partition_skew": topic_audit.topic_partition_skew,
    "key_activity": topic_audit.key_activity,
    "payload_stats": topic_audit.payload_stats,
    "duplicate_payloads": topic_audit.duplicate_payloads,
    "late_record_stats": topic_audit.late_record_stats,
    "topic_archive": topic_audit.topic_archive,
    "keyword_watchlist": topic_audit.keyword_watchlist,
    "key_sessions": topic_audit.key_sessions,
    "message_text_word_count": messages.message_text_word_count,
    "word_bursts": messages.word_bursts,
    "line_templates": messages.line_templates,
    "message_schema": messages.message_schema,
    "text_lines": files.text_lines_of_files,
    "normalize_text": files.normalize_text,
    "split_tokens": files.split_tokens,
    "unit_pairs": files.unit_pairs,
    "drop_empty_words": files.drop_empty_words,
    "word_count_keep_empty": files.word_count_keep_empty,
    "word_count_raw": files.word_count_raw,
    "line_frequency": files.line_frequency,
    "keyword_lines": files.keyword_lines,
    "file_line_stats": files.file_line_stats,
    "file_word_store": files.file_word_store,
    "word_phrases": files.word_phrases,
    "file_key_terms": files.file_key_terms,
    "offset_ledger": ledger.offset_ledger,
    "offset_ledger_json": ledger.offset_ledger_json,
    "ledger_ranges": ledger.ledger_ranges,
    "ledger_quarantine": ledger.ledger_quarantine,
    "ledger_gaps": ledger.ledger_gaps,
    "commit_markers": ledger.commit_markers,
    "committed_ranges": ledger.committed_ranges,
    "committed_range_lines": ledger.committed_range_lines,
    "resume_offsets": ledger.resume_offsets,
    "uncommitted_batches": ledger.uncommitted_batches,
    "starting_offsets_json": ledger.starting_offsets_json,
    "consumer_lag": ledger.consumer_lag,
    "offset_lines_import": ledger.offset_lines_import,
    "topic_source_resume": ledger.topic_source_resume,
    "ledger_coverage": ledger.ledger_coverage,
    "commit_latency": ledger.commit_latency,
    "store_current": store.store_current,
    "sum_by_key": store.sum_by_key,
    "store_record_check": store.store_record_check,
    "keyed_upsert": store.keyed_upsert,
    "store_snapshot": store.store_snapshot,
    "store_backfill": store.store_backfill,
    "store_write_repair": store.store_write_repair,
    "account_erasure": store.account_erasure,
    "store_lookup": store.store_lookup,
    "batch_word_count": streams.batch_word_count,
    "batch_totals": streams.batch_totals,
    "top_words_per_batch": streams.top_words_per_batch,
    "keyword_hits_per_batch": streams.keyword_hits_per_batch,
    "word_first_last_seen": streams.word_first_last_seen,
    "running_word_totals": streams.running_word_totals,
    "topic_source": streams.topic_source,
    "stream_word_store": streams.stream_word_store,
    "stream_resume_word_store": streams.stream_resume_word_store,
    "stream_restart_own_ledger": streams.stream_restart_own_ledger,
    "ledger_roundtrip": streams.ledger_roundtrip,
    "hourly_top_words": streams.hourly_top_words,
    "latest_messages": streams.latest_messages,
    "event_time_word_count": streams.event_time_word_count,
}
