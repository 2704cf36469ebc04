"""Every job with an exact answer equals its DuckDB reference SQL on the stored tables."""

from __future__ import annotations

import os

import pytest

from flumen.plans import audits, batches, cells, generate, live, profiles, records, streams, words
from tests.helpers import assert_same_as_sql

CASES = [
    (audits.archive_replay_check, audits.ARCHIVE_REPLAY_CHECK_SQL),
    (audits.commit_gaps, audits.COMMIT_GAPS_SQL),
    (audits.device_sessions, audits.DEVICE_SESSIONS_SQL),
    (audits.hour_completeness, audits.HOUR_COMPLETENESS_SQL),
    (audits.order_payment_waits, audits.ORDER_PAYMENT_WAITS_SQL),
    (audits.rising_words, audits.RISING_WORDS_SQL),
    (batches.backlog_drain_batches, batches.BACKLOG_DRAIN_BATCHES_SQL),
    (batches.count_by_key, batches.COUNT_BY_KEY_SQL),
    (batches.micro_batches, batches.MICRO_BATCHES_SQL),
    (batches.offset_ranges, batches.OFFSET_RANGES_SQL),
    (batches.rate_limited_batches, batches.RATE_LIMITED_BATCHES_SQL),
    (cells.cell_row_counts, cells.CELL_ROW_COUNTS_SQL),
    (cells.cell_upsert, cells.CELL_UPSERT_SQL),
    (cells.cell_versions, cells.CELL_VERSIONS_SQL),
    (cells.cells_as_of, cells.CELLS_AS_OF_SQL),
    (cells.keyed_pairs_to_cells, cells.KEYED_PAIRS_TO_CELLS_SQL),
    (cells.row_prefix_scan, cells.ROW_PREFIX_SCAN_SQL),
    (cells.second_cell_collisions, cells.SECOND_CELL_COLLISIONS_SQL),
    (cells.time_offset_collisions, cells.TIME_OFFSET_COLLISIONS_SQL),
    (cells.to_cells, cells.TO_CELLS_SQL),
    (cells.topic_to_cells, cells.TOPIC_TO_CELLS_SQL),
    (cells.topic_to_second_cells, cells.TOPIC_TO_SECOND_CELLS_SQL),
    (generate.fan_out, generate.FAN_OUT_SQL),
    (generate.fan_out_count, generate.FAN_OUT_COUNT_SQL),
    (generate.range_source, generate.RANGE_SOURCE_SQL),
    (live.live_topic_loads, live.LIVE_TOPIC_LOADS_SQL),
    (profiles.commit_regressions, profiles.COMMIT_REGRESSIONS_SQL),
    (profiles.consumer_lag, profiles.CONSUMER_LAG_SQL),
    (profiles.hot_keys, profiles.HOT_KEYS_SQL),
    (profiles.key_partition_spread, profiles.KEY_PARTITION_SPREAD_SQL),
    (profiles.lag_at_commit, profiles.LAG_AT_COMMIT_SQL),
    (profiles.idle_partitions, profiles.IDLE_PARTITIONS_SQL),
    (profiles.partition_skew, profiles.PARTITION_SKEW_SQL),
    (profiles.resume_from_commits, profiles.RESUME_FROM_COMMITS_SQL),
    (profiles.retention_loss, profiles.RETENTION_LOSS_SQL),
    (profiles.topic_hourly_volume, profiles.TOPIC_HOURLY_VOLUME_SQL),
    (records.compacted_topic_view, records.COMPACTED_TOPIC_VIEW_SQL),
    (records.count_rows, records.COUNT_ROWS_SQL),
    (records.day_hour_labels, records.DAY_HOUR_LABELS_SQL),
    (records.dedup_records, records.DEDUP_RECORDS_SQL),
    (records.first_rows, records.FIRST_ROWS_SQL),
    (records.invalid_utf8_quarantine, records.INVALID_UTF8_QUARANTINE_SQL),
    (records.late_records, records.LATE_RECORDS_SQL),
    (records.non_empty_filter, records.NON_EMPTY_FILTER_SQL),
    (records.offset_gaps, records.OFFSET_GAPS_SQL),
    (records.parse_topic_lists, records.PARSE_TOPIC_LISTS_SQL),
    (records.payload_field_extract, records.PAYLOAD_FIELD_EXTRACT_SQL),
    (records.producer_retry_copies, records.PRODUCER_RETRY_COPIES_SQL),
    (records.record_validation, records.RECORD_VALIDATION_SQL),
    (records.record_values, records.RECORD_VALUES_SQL),
    (records.redelivered_records, records.REDELIVERED_RECORDS_SQL),
    (records.render_record, records.RENDER_RECORD_SQL),
    (records.second_key, records.SECOND_KEY_SQL),
    (records.time_offset_key, records.TIME_OFFSET_KEY_SQL),
    (records.tokenize, records.TOKENIZE_SQL),
    (records.topic_source, records.TOPIC_SOURCE_SQL),
    (streams.archive_compaction, streams.ARCHIVE_COMPACTION_SQL),
    (streams.archive_day_read, streams.ARCHIVE_DAY_READ_SQL),
    (streams.checkpoint_resume, streams.CHECKPOINT_RESUME_SQL),
    (streams.drain_until_caught_up, streams.DRAIN_UNTIL_CAUGHT_UP_SQL),
    (streams.event_time_word_counts, streams.EVENT_TIME_WORD_COUNTS_SQL),
    (streams.directory_word_count, streams.DIRECTORY_WORD_COUNT_SQL),
    (streams.hourly_archive, streams.HOURLY_ARCHIVE_SQL),
    (streams.line_sink, streams.LINE_SINK_SQL),
    (streams.multi_output, streams.MULTI_OUTPUT_SQL),
    (streams.running_word_totals, streams.RUNNING_WORD_TOTALS_SQL),
    (streams.topic_to_archive, streams.TOPIC_TO_ARCHIVE_SQL),
    (streams.topic_word_count, streams.TOPIC_WORD_COUNT_SQL),
    (words.file_arrival_batches, words.FILE_ARRIVAL_BATCHES_SQL),
    (words.new_files_only, words.NEW_FILES_ONLY_SQL),
    (words.text_dir_source, words.TEXT_DIR_SOURCE_SQL),
    (words.top_words, words.TOP_WORDS_SQL),
    (words.word_counts_per_file, words.WORD_COUNTS_PER_FILE_SQL),
    (words.word_counts_per_topic, words.WORD_COUNTS_PER_TOPIC_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_equals_reference_sql(spark, sf001, job, sql):
    assert_same_as_sql(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize(
    "job,sql",
    [
        (audits.archive_replay_check, audits.ARCHIVE_REPLAY_CHECK_SQL),
        (audits.commit_gaps, audits.COMMIT_GAPS_SQL),
        (audits.hour_completeness, audits.HOUR_COMPLETENESS_SQL),
        (streams.topic_word_count, streams.TOPIC_WORD_COUNT_SQL),
        (records.producer_retry_copies, records.PRODUCER_RETRY_COPIES_SQL),
        (cells.cell_upsert, cells.CELL_UPSERT_SQL),
        (records.payload_field_extract, records.PAYLOAD_FIELD_EXTRACT_SQL),
    ],
    ids=["archive_replay_check", "commit_gaps", "hour_completeness", "topic_word_count", "producer_retry_copies", "cell_upsert", "payload_field_extract"],
)
def test_job_equals_reference_sql_on_odd_rows(spark, data_root, job, sql):
    odd = os.path.join(data_root, "odd")
    assert_same_as_sql(job(spark, odd), odd, sql)
