"""Physical plans stay in the JVM and never pair rows without a key."""

import pytest

from loglens.operators import ingest
from loglens.plans import analysis, histograms, ingest_jobs, logs
from loglens.sources.tables import envelopes_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow",
                "FlatMapGroupsInPandas", "PythonUDF")
PAIRING_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")

JOBS = [
    logs.scan_logs, logs.filter_combined, logs.search_message, logs.latest_logs, logs.paginate_logs,
    logs.latest_logs_per_service, logs.filter_after_key, logs.resume_from_cursor,
    histograms.count_by_bucket, histograms.count_by_bucket_filtered, histograms.aggregate_logs,
    histograms.count_exact_range, histograms.reconcile_rollup_with_raw, histograms.rebucket_rollup,
    histograms.error_counts_by_service_hourly, ingest_jobs.split_valid_rejected,
    ingest_jobs.normalize_logs, ingest_jobs.stringify_attributes, ingest_jobs.read_log_batches,
    ingest_jobs.ingest_receipts, ingest_jobs.rejection_reason_summary,
    analysis.logs_before_errors, analysis.error_incidents, analysis.silent_services, analysis.service_handoffs,
    analysis.error_rate_shifts, analysis.message_templates,
]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_and_no_pairing(spark, sf, job):
    plan = plan_of(job(spark, sf))
    assert not any(n in plan for n in PYTHON_NODES), plan
    assert not any(n in plan for n in PAIRING_NODES), plan


def test_histogram_aggregates_before_the_shuffle(spark, sf):
    plan = plan_of(histograms.count_by_bucket_service(spark, sf))
    assert "partial_count" in plan and plan.index("Exchange") < plan.rindex("partial_count")


def test_validation_needs_no_shuffle(spark, sf):
    plan = plan_of(ingest.split_valid_rejected(envelopes_table(spark, sf)))
    assert "Exchange" not in plan
