"""Each job equals its reference SQL run by DuckDB over the same tables."""

import os

import pytest

from opsready.plans import history, metrics, quality, queues, readiness, selection, warehouse
from tests.conftest import duck, with_arrival_ties
from tests.helpers import assert_same, duck_rows, spark_rows

CASES = [
    (readiness.aging_bucket, readiness.AGING_BUCKET_SQL),
    (readiness.claim_issue_counts, readiness.CLAIM_ISSUE_COUNTS_SQL),
    (readiness.onboarding_score, readiness.ONBOARDING_SCORE_SQL),
    (readiness.evaluate_claims, readiness.EVALUATE_CLAIMS_SQL),
    (readiness.evaluate_authorization, readiness.EVALUATE_AUTHORIZATION_SQL),
    (readiness.claim_revenue_at_risk, readiness.CLAIM_REVENUE_AT_RISK_SQL),
    (readiness.explain_claims, readiness.EXPLAIN_CLAIMS_SQL),
    (readiness.evaluate_onboarding, readiness.EVALUATE_ONBOARDING_SQL),
    (readiness.readiness_status_only, readiness.READINESS_STATUS_ONLY_SQL),
    (readiness.coerce_fields, readiness.COERCE_FIELDS_SQL),
    (queues.queue_severity_counts, queues.QUEUE_SEVERITY_COUNTS_SQL),
    (queues.owner_team_backlog, queues.OWNER_TEAM_BACKLOG_SQL),
    (readiness.authorization_path_to_ready, readiness.AUTHORIZATION_PATH_TO_READY_SQL),
    (readiness.explain_authorization, readiness.EXPLAIN_AUTHORIZATION_SQL),
    (metrics.status_rates, metrics.STATUS_RATES_SQL),
    (metrics.status_distribution, metrics.STATUS_DISTRIBUTION_SQL),
    (metrics.status_by_workflow, metrics.STATUS_BY_WORKFLOW_SQL),
    (metrics.authorization_averages, metrics.AUTHORIZATION_AVERAGES_SQL),
    (metrics.onboarding_metrics, metrics.ONBOARDING_METRICS_SQL),
    (metrics.aging_task_rate, metrics.AGING_TASK_RATE_SQL),
    (metrics.payer_clinic_ready_matrix, metrics.PAYER_CLINIC_READY_MATRIX_SQL),
    (metrics.blocker_category_distribution, metrics.BLOCKER_CATEGORY_DISTRIBUTION_SQL),
    (metrics.claim_status_rates, metrics.CLAIM_STATUS_RATES_SQL),
    (metrics.denial_risk_distribution, metrics.DENIAL_RISK_DISTRIBUTION_SQL),
    (metrics.claim_averages, metrics.CLAIM_AVERAGES_SQL),
    (metrics.aging_bucket_distribution, metrics.AGING_BUCKET_DISTRIBUTION_SQL),
    (metrics.revenue_at_risk_total, metrics.REVENUE_AT_RISK_TOTAL_SQL),
    (metrics.revenue_at_risk_by_payer, metrics.REVENUE_AT_RISK_BY_PAYER_SQL),
    (metrics.catalog_only_rates, metrics.CATALOG_ONLY_RATES_SQL),
    (metrics.claim_workqueue_by_owner, metrics.CLAIM_WORKQUEUE_BY_OWNER_SQL),
    (metrics.owner_workload, metrics.OWNER_WORKLOAD_SQL),
    (metrics.clinic_readiness_scorecard, metrics.CLINIC_READINESS_SCORECARD_SQL),
    (metrics.payer_readiness_scorecard, metrics.PAYER_READINESS_SCORECARD_SQL),
    (metrics.command_center_kpis, metrics.COMMAND_CENTER_KPIS_SQL),
    (warehouse.authorization_readiness_fact, warehouse.AUTHORIZATION_READINESS_FACT_SQL),
    (warehouse.onboarding_readiness_fact, warehouse.ONBOARDING_READINESS_FACT_SQL),
    (warehouse.claim_readiness_fact, warehouse.CLAIM_READINESS_FACT_SQL),
    (warehouse.rcm_client_reporting_mart, warehouse.RCM_CLIENT_REPORTING_MART_SQL),
    (warehouse.healthops_client_reporting_mart, warehouse.HEALTHOPS_CLIENT_REPORTING_MART_SQL),
    (warehouse.status_drift_report, warehouse.STATUS_DRIFT_REPORT_SQL),
    (warehouse.onboarding_rule_divergence, warehouse.ONBOARDING_RULE_DIVERGENCE_SQL),
    (warehouse.claims_ingest, warehouse.CLAIMS_INGEST_SQL),
    (warehouse.authorization_ingest, warehouse.AUTHORIZATION_INGEST_SQL),
    (warehouse.onboarding_ingest, warehouse.ONBOARDING_INGEST_SQL),
    (warehouse.claims_current_merge, warehouse.CLAIMS_CURRENT_MERGE_SQL),
    (warehouse.authorization_current_merge, warehouse.AUTHORIZATION_CURRENT_MERGE_SQL),
    (warehouse.onboarding_current_merge, warehouse.ONBOARDING_CURRENT_MERGE_SQL),
    (queues.rcm_work_queue, queues.RCM_WORK_QUEUE_SQL),
    (queues.onboarding_work_queue, queues.ONBOARDING_WORK_QUEUE_SQL),
    (queues.top_claim_blockers, queues.TOP_CLAIM_BLOCKERS_SQL),
    (queues.work_items_union, queues.WORK_ITEMS_UNION_SQL),
    (queues.status_transitions, queues.STATUS_TRANSITIONS_SQL),
    (selection.dimension_values, selection.DIMENSION_VALUES_SQL),
    (selection.filter_workflows, selection.FILTER_WORKFLOWS_SQL),
    (selection.filter_claims_by_values, selection.FILTER_BY_VALUES_SQL),
    (readiness.record_drilldown, readiness.RECORD_DRILLDOWN_SQL),
    (quality.dq_duplicate_ids, quality.DQ_DUPLICATE_IDS_SQL),
    (quality.data_quality_exceptions, quality.DATA_QUALITY_EXCEPTIONS_SQL),
    (metrics.claim_blocker_impact, metrics.CLAIM_BLOCKER_IMPACT_SQL),
    (history.daily_readiness_trend, history.DAILY_READINESS_TREND_SQL),
]


@pytest.fixture(scope="module")
def sf_dir(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, sf_dir, job, sql):
    df = job(spark, sf_dir)
    assert_same(spark_rows(df), duck_rows(duck(sf_dir), sql, df.columns))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql_on_odd_rows(spark, data_dir, job, sql):
    """The same comparison over the small tables with NULLs, repeated rows,
    repeated keys and differing versions that share a timestamp."""
    if job is quality.dq_duplicate_ids:
        pytest.skip("views with row positions make every row distinct, so whole-row repeats cannot be compared")
    if job is history.daily_readiness_trend:
        pytest.skip("which of differing versions with one timestamp counts is open")
    odd = os.path.join(data_dir, "odd")
    df = job(spark, odd)
    assert_same(spark_rows(df), duck_rows(duck(odd, arrival=True), with_arrival_ties(sql), df.columns))
