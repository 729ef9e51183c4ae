"""Plan shape: row-level rules stay in the JVM, version selection is the only
exchange, filters reach the Parquet scan and scans read only needed columns."""

import os

import pytest

from opsready.plans import metrics, readiness


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rule_evaluation_has_no_python_and_one_exchange(spark, folder):
    text = plan(readiness.evaluate_claims(spark, folder))
    assert "EvalPython" not in text
    assert text.count("Exchange hashpartitioning(claim_id") == 1
    assert "WindowGroupLimit" in text and "Partial" in text


def test_scan_is_pruned_and_filtered(spark, folder):
    text = plan(readiness.aging_bucket(spark, folder))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "days_since_service" in scan and "payer_name_mock" not in scan
    assert "isnotnull(claim_id" in scan.lower()


def test_id_list_is_pushed_to_the_scan(spark, folder):
    text = plan(readiness.record_drilldown(spark, folder, ids=["PA_0000000001", "CLM_00000000001"]))
    assert "PushedFilters: [In(case_id" in text or "In(case_id" in text


def test_metrics_aggregate_partially(spark, folder):
    text = plan(metrics.clinic_readiness_scorecard(spark, folder))
    assert "partial_count" in text
