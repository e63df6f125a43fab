"""Jobs whose result plain SQL states exactly, checked against DuckDB on
the regular tables and on the small table set with nulls and repeats."""

import os

import pytest

from loglens.plans import analysis, histograms, logs, retention
from tests.conftest import same_rows

CASES = [
    (histograms.error_counts_by_service_hourly, histograms.ERROR_COUNTS_BY_SERVICE_HOURLY_SQL),
    (histograms.count_by_bucket, histograms.COUNT_BY_BUCKET_SQL),
    (histograms.count_by_bucket_service, histograms.COUNT_BY_BUCKET_SERVICE_SQL),
    (histograms.count_by_bucket_level, histograms.COUNT_BY_BUCKET_LEVEL_SQL),
    (histograms.count_by_bucket_filtered, histograms.COUNT_BY_BUCKET_FILTERED_SQL),
    (histograms.order_buckets, histograms.ORDER_BUCKETS_SQL),
    (histograms.build_minute_rollup, histograms.BUILD_MINUTE_ROLLUP_SQL),
    (histograms.merge_minute_rollup, histograms.MERGE_MINUTE_ROLLUP_SQL),
    (histograms.scan_minute_rollup, histograms.SCAN_MINUTE_ROLLUP_SQL),
    (histograms.rebucket_rollup, histograms.REBUCKET_ROLLUP_SQL),
    (histograms.count_exact_range, histograms.COUNT_EXACT_RANGE_SQL),
    (histograms.aggregate_logs, histograms.AGGREGATE_LOGS_SQL),
    (histograms.reconcile_rollup_with_raw, histograms.RECONCILE_ROLLUP_WITH_RAW_SQL),
    (logs.filter_service, logs.FILTER_SERVICE_SQL),
    (logs.filter_level, logs.FILTER_LEVEL_SQL),
    (logs.filter_time_range, logs.FILTER_TIME_RANGE_SQL),
    (logs.filter_attributes, logs.FILTER_ATTRIBUTES_SQL),
    (logs.search_message, logs.SEARCH_MESSAGE_SQL),
    (logs.filter_combined, logs.FILTER_COMBINED_SQL),
    (logs.latest_logs, logs.LATEST_LOGS_SQL),
    (logs.latest_logs_per_service, logs.LATEST_LOGS_PER_SERVICE_SQL),
    (retention.oldest_expired_logs, retention.OLDEST_EXPIRED_LOGS_SQL),
    (retention.expire_logs, retention.EXPIRE_LOGS_SQL),
    (retention.archive_expired_logs, retention.ARCHIVE_EXPIRED_LOGS_SQL),
    (retention.erase_user_logs, retention.ERASE_USER_LOGS_SQL),
    (retention.repair_minute_rollup, retention.REPAIR_MINUTE_ROLLUP_SQL),
    (retention.remove_expired_batch, retention.REMOVE_EXPIRED_BATCH_SQL),
    (retention.expire_in_batches, retention.EXPIRE_IN_BATCHES_SQL),
    (logs.scan_logs, logs.SCAN_LOGS_SQL),
    (logs.bucket_timestamps, logs.BUCKET_TIMESTAMPS_SQL),
    (logs.filter_after_key, logs.FILTER_AFTER_KEY_SQL),
    (logs.resume_from_cursor, logs.RESUME_FROM_CURSOR_SQL),
    (logs.paginate_logs, logs.PAGINATE_LOGS_SQL),
    (logs.walk_all_pages, logs.WALK_ALL_PAGES_SQL),
    (histograms.union_rollup_and_edges, histograms.UNION_ROLLUP_AND_EDGES_SQL),
    (histograms.error_rate_by_service_daily, histograms.ERROR_RATE_BY_SERVICE_DAILY_SQL),
    (analysis.duration_percentiles_daily, analysis.DURATION_PERCENTILES_DAILY_SQL),
    (analysis.error_bursts, analysis.ERROR_BURSTS_SQL),
    (analysis.find_resent_logs, analysis.FIND_RESENT_LOGS_SQL),
    (analysis.message_patterns, analysis.MESSAGE_PATTERNS_SQL),
    (analysis.services_failing_together, analysis.SERVICES_FAILING_TOGETHER_SQL),
    (analysis.message_templates, analysis.MESSAGE_TEMPLATES_SQL),
    (analysis.search_message_by_index, analysis.SEARCH_MESSAGE_BY_INDEX_SQL),
    (analysis.check_searched_texts, analysis.CHECK_SEARCHED_TEXTS_SQL),
    (analysis.logs_before_errors, analysis.LOGS_BEFORE_ERRORS_SQL),
    (analysis.error_incidents, analysis.ERROR_INCIDENTS_SQL),
    (analysis.silent_services, analysis.SILENT_SERVICES_SQL),
    (analysis.service_handoffs, analysis.SERVICE_HANDOFFS_SQL),
    (analysis.error_rate_shifts, analysis.ERROR_RATE_SHIFTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    tables = os.path.join(data_root, folder)
    ok, detail = same_rows(job(spark, tables), tables, sql)
    assert ok, detail
