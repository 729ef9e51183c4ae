"""Jobs over small folders of made-up extracts with known results."""

import datetime
import json
import tempfile

import pytest

from opsready.plans import command_center, history, metrics, quality, queues, readiness, reports, selection
from opsready.sources.schemas import TABLES
from opsready.sources.storage import table_location

DAY = datetime.datetime(2026, 3, 1, tzinfo=datetime.timezone.utc)


def written(spark, **tables):
    """A folder with all extracts; rows name only the columns that matter, the others are NULL."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, (schema, key, ts) in TABLES.items():
        rows = [{key: f"{name}{i}", ts: DAY, **row} for i, row in enumerate(tables.get(name, ()))]
        spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def empty(spark):
    return written(spark)


@pytest.fixture(scope="module")
def small(spark):
    return written(
        spark,
        authorization_cases=[
            {"case_id": "A1", "clinic_id": "C1", "readiness_status": "READY", "days_to_ready": 0, "data_completeness_score": 0.9, "failed_blocker_count": 0},
            {"case_id": "A2", "clinic_id": "C2", "readiness_status": "BLOCKED", "days_to_ready": 40, "data_completeness_score": float("nan"), "failed_blocker_count": 2, "owner_team": "Intake"}],
        provider_onboarding=[
            {"provider_id": "P1", "clinic_id": "C1", "payer_name_mock": "Plan", "specialty": "derm", "readiness_status": "READY", "days_in_stage": 5, "owner_team": ""},
            {"provider_id": "P2", "clinic_id": "C1", "payer_name_mock": "Plan", "specialty": "gi", "readiness_status": "BLOCKED", "days_in_stage": 31, "credentialing_status": "missing"},
            {"provider_id": "P3", "clinic_id": "C3", "readiness_status": "on_hold"}],
        lab_claims=[
            {"claim_id": "L1", "clinic_id": "C1", "payer_name_mock": "Plan", "claim_readiness_status": "READY", "denial_risk_category": "low", "owner_team": "Billing", "estimated_revenue_at_risk_synthetic": 0.0, "days_since_service": 3},
            {"claim_id": "L2", "clinic_id": "C1", "claim_readiness_status": "NEEDS REVIEW", "denial_risk_category": "high", "owner_team": "Coding", "estimated_revenue_at_risk_synthetic": 10.1, "aging_bucket": "90+", "days_since_service": 99},
            {"claim_id": "L3", "clinic_id": "C2", "claim_readiness_status": "BLOCKED", "denial_risk_category": "high", "owner_team": "Coding", "estimated_revenue_at_risk_synthetic": 20.2, "aging_bucket": "61-90", "days_since_service": 70},
            {"claim_id": "L4", "clinic_id": "C2", "claim_readiness_status": None, "estimated_revenue_at_risk_synthetic": None}])


def catalog(df):
    return {(r.module, r.metric, r.dimension): r.value for r in df.collect()}


def test_metric_catalog(spark, small, empty):
    found = catalog(metrics.metric_catalog_values(spark, small))
    pa, ob, rc = "prior_authorization", "provider_onboarding", "revenue_cycle"
    expected = {
        (pa, "readiness_rate", None): 0.5, (pa, "review_workload_rate", None): 0.5, (pa, "average_days_to_ready", None): 20.0,
        (pa, "data_completeness_score", None): 0.9, (pa, "average_missing_fields", None): None,
        (ob, "provider_ready_rate", None): 1 / 3, (ob, "aging_task_rate", None): 1 / 3, (ob, "payer_clinic_ready_rate", "C1|Plan"): 0.5,
        (rc, "revenue_at_risk_synthetic", None): 30.3, (rc, "aging_claim_rate", None): 0.5, (rc, "denial_risk_rate", "high"): 2 / 3,
        (rc, "denial_risk_rate", "low"): 1 / 3, (rc, "owner_workqueue_volume", "Coding"): 2.0}
    assert {k: found[k] for k in expected} == pytest.approx(expected)
    assert len(found) == 7 + 4 + 1 + 8 + 2 + 1
    assert set(catalog(metrics.metric_catalog_values(spark, empty)).values()) == {0.0}


@pytest.mark.parametrize("job", [metrics.metric_catalog_values, selection.dimension_values, quality.dq_plausibility_profile])
def test_each_table_is_read_once(spark, small, job):
    assert job(spark, small)._jdf.queryExecution().executedPlan().toString().count("FileScan") == 3


def test_dimension_values(spark, small):
    found = {tuple(r) for r in selection.dimension_values(spark, small).collect()}
    assert found == {*(("clinic", c) for c in ("C1", "C2", "C3")), ("payer", "Plan"), ("specialty", "derm"), ("specialty", "gi"),
                     *(("owner_team", o) for o in ("", "Billing", "Coding"))}


def test_summaries_have_all_rows_without_records(spark, small, empty):
    rows = {r.workflow: r for r in metrics.executive_summary(spark, empty).collect()}
    assert set(rows) == {"prior_auth", "onboarding", "claims"}
    assert all((r.records, r.ready_rate, r.revenue_at_risk_synthetic, r.top_denial_risk_category) == (0, 0.0, 0, "n/a") for r in rows.values())
    claims = {r.workflow: r for r in metrics.executive_summary(spark, small).collect()}["claims"]
    assert (claims.records, claims.review_workload, float(claims.revenue_at_risk_synthetic), claims.top_denial_risk_category) == (4, 2, 30.3, "high")
    for folder in (empty, small):
        command_center.command_center_refresh(spark, folder)
        matrix = spark.read.parquet(table_location(spark, "command_center/status_matrix", folder))
        assert [tuple(r) for r in matrix.collect()] == [tuple(r) for r in metrics.status_by_workflow(spark, folder).collect()]
        assert matrix.count() == 3


def test_plausibility(spark, small, empty):
    found = {r.assertion: r.passed for r in quality.dq_plausibility_profile(spark, small).collect()}
    assert {k for k, passed in found.items() if not passed} == {
        "pa_blocked_not_more_complete", "all_states_prior_auth", "all_states_onboarding", "blocked_have_owner_onboarding"}
    nothing = {r.assertion for r in quality.dq_plausibility_profile(spark, empty).collect() if r.passed}
    assert nothing == {"pa_ready_no_failed", "revenue_non_negative", "revenue_ready_zero", *(f"blocked_have_owner_{w}" for w in ("prior_auth", "onboarding", "claims"))}


def test_selections(spark, small):
    def kept(**chosen):
        return {r.record_id for r in selection.filter_workflows(spark, small, **chosen).collect()}
    assert kept(clinics=["C1"]) == {"A1", "P1", "P2", "L1", "L2"}
    assert kept(payers=["Plan"], owners=["Billing", ""]) == {"A1", "A2", "P1", "L1"}
    assert kept(specialties=["gi"], clinics=["C1", "C2"]) == {"A1", "A2", "P2", "L1", "L2", "L3", "L4"}
    assert [r.claim_id for r in selection.filter_claims_by_values(spark, small, "owner_team", ["Billing", None]).collect()] == ["L1"]
    assert selection.filter_claims_by_values(spark, small, "owner_team", []).count() == 4


def test_queue_counts_with_selections(spark, small):
    queue = queues.queue_frame(spark, small)
    every = queues.q.queue_severity_counts(queue).first()
    coding = queues.q.queue_severity_counts(queue, owners=["Coding"]).first()
    high = queues.q.queue_severity_counts(queue, modules=["Revenue cycle"], severities=["High"]).first()
    assert (every.total, coding.total) == (6, 2)
    assert (high.high, high.medium, high.total) == (queue.where("module = 'Revenue cycle' and severity = 'High'").count(), 0, high.high)


def test_onboarding_explanations(spark, small):
    found = {r.provider_id: r.explanation for r in readiness.explain_onboarding(spark, small).collect()}
    assert len(found) == 3 and "credential" in found["P2"].lower()


def test_onboarding_quality_suite(spark, small):
    checks = {r["check"]: r for r in quality.onboarding_quality_suite(spark, small).collect()}
    assert not checks["valid_readiness_status"]["passed"] and checks["no_duplicate_provider_id"]["passed"]


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up documents: one that meets its ruleset, one that doesn't, and three that aren't evaluated."""
    ruleset = {"blockers": [{"id": "score", "logic": {"field": "clinical.disease_activity.score", "operator": "greater_than_or_equal", "value": 3}},
                            {"id": "code", "logic": {"field": "code", "operator": "exists", "value": True}}]}
    payloads = [("R", {"clinical": {"disease_activity": {"score": 4}}, "code": "x"}), ("R", {"code": None}), ("R", [1]), ("unknown", {}), (None, {})]
    bands = {"diagnosis.disease_activity.score": " Low ", "code": "high"}
    return written(spark, payer_rulesets=[{"ruleset_id": "R", "ruleset_json": json.dumps(ruleset)}], case_payloads=[
        {"doc_id": i, "case_id": f"A{i}", "ruleset_id": r, "payload": json.dumps(p), "field_confidence": bands} for i, (r, p) in enumerate(payloads)])


def test_ready_pivot(spark, small):
    assert [tuple(r) for r in metrics.payer_clinic_ready_pivot(spark, small).collect()] == [("C1", 0.5)]
    wide = metrics.payer_clinic_ready_pivot(spark, small, ["Other", "Plan"])
    assert wide.columns == ["clinic_id", "Other", "Plan"] and tuple(wide.first()) == ("C1", None, 0.5)


@pytest.fixture(scope="module")
def versions(spark):
    """Made-up versions of two cases and a claim, of which some arrive late or twice."""
    def case(name, day, status, failed, hour=0):
        return {"case_id": name, "extracted_at": DAY + datetime.timedelta(days=day, hours=hour), "readiness_status": status, "failed_blocker_count": failed,
                "data_completeness_score": 1.0, "confidence_band": "high"}
    cases = [case("A", 4, "READY", 0), case("A", 0, "BLOCKED", 2), case("A", 0, "BLOCKED", 3, hour=5), case("B", 2, "odd", 0), case("B", 2, "odd", 0)]
    claim = {"claim_id": "L", "readiness_status": None, "eligibility_status": "inactive", "coding_status": "missing"}
    later = {**claim, "extracted_at": DAY + datetime.timedelta(days=1), "coding_status": "valid", "payer_rule_status": "fail"}
    return written(spark, authorization_cases=cases, lab_claims=[later, claim])


def test_daily_trend(spark, versions, empty):
    rows = {(r.workflow, (r.day - DAY.date()).days): tuple(r)[2:] for r in history.daily_readiness_trend(spark, versions).collect()}
    assert rows == {("prior_auth", 0): (1, 0, 0, 1, 0), ("prior_auth", 2): (2, 0, 0, 1, 1), ("prior_auth", 4): (2, 1, 0, 0, 1),
                    ("claims", 0): (1, 0, 0, 0, 1), ("claims", 1): (1, 0, 0, 0, 1)}
    assert history.daily_readiness_trend(spark, empty).count() == 0


def test_audit_log(spark, versions):
    history.readiness_audit_log(spark, versions)
    rows = {(r.record_id, (r.changed_at.date() - DAY.date()).days): r for r in history.readiness_audit_log(spark, versions).collect()}
    assert set(rows) == {("A", 0), ("A", 4), ("L", 1)}
    assert (rows["A", 4].from_status, rows["A", 4].to_status, rows["A", 4].raised) == ("BLOCKED", "READY", [])
    assert (rows["L", 1].from_status, rows["L", 1].to_status) == ("BLOCKED", "BLOCKED")
    assert (rows["L", 1].resolved, rows["L", 1].raised) == (["procedure / diagnosis mismatch"], ["payer-specific rule failed"])
    assert rows["A", 0].resolved != rows["A", 0].raised and len(rows["A", 0].resolved) == 1


@pytest.fixture(scope="module")
def packets(spark):
    """Made-up cases, and documents of which the second of case A fills in what the first lacks."""
    def needs(*fields):
        return json.dumps({"blockers": [{"id": f, "logic": {"field": f, "operator": "greater_than_or_equal", "value": 1}} for f in fields]})
    payloads = [("A", {"x": 1}), ("A", {"y": 3}), ("B", {"x": 1, "y": 1, "z": 1}), ("unknown", {})]
    good = {"failed_blocker_count": 0, "missing_field_count": 0, "data_completeness_score": 1.0, "confidence_band": "high"}
    return written(
        spark, authorization_cases=[{"case_id": "A", "clinic_id": "C1", **good}, {"case_id": "B", "failed_blocker_count": 2}, {"case_id": "C", **good}],
        payer_rulesets=[{"ruleset_id": "R", "payer_name_mock": "Plan", "ruleset_json": needs("x", "y", "z")}],
        case_payloads=[{"doc_id": i, "case_id": c, "ruleset_id": "R", "payload": json.dumps(p)} for i, (c, p) in enumerate(payloads) for _ in range(2)])


def test_clinic_report(spark, empty):
    """Two clinics with made-up records; only one has documents, of which two lack the same field."""
    logic = {"field": "x", "operator": "greater_than_or_equal", "value": 1}
    other = {"field": "y", "operator": "greater_than_or_equal", "value": 1}
    rules = json.dumps({"blockers": [{"id": "first", "logic": logic}, {"id": "second", "logic": other}]})
    good = {"failed_blocker_count": 0, "missing_field_count": 0, "data_completeness_score": 1.0, "confidence_band": "high"}
    payloads = [("A", {"x": 1}), ("A", {"x": 2}), ("B", {"x": 1}), ("unknown", {"x": 1})]
    folder = written(
        spark, authorization_cases=[{"case_id": "A", "clinic_id": "C1", **good}, {"case_id": "B", "clinic_id": "C1", **good, "failed_blocker_count": 2}],
        lab_claims=[{"claim_id": c, "clinic_id": "C2", "payer_rule_status": "fail", "eligibility_status": "mismatch"} for c in "KL"],
        payer_rulesets=[{"ruleset_id": "R", "payer_name_mock": "Plan", "ruleset_json": rules}],
        case_payloads=[{"doc_id": i, "case_id": c, "ruleset_id": "R", "payload": json.dumps(p), "field_confidence": {"x": "low"}} for i, (c, p) in enumerate(payloads)])
    blockers = {r.claim_id: r.blockers for r in readiness.evaluate_claims(spark, folder).collect()}
    found = {r.clinic_id: r.asDict(recursive=True) for r in reports.clinic_readiness_report(spark, folder).collect()}
    assert set(found) == {"C1", "C2"}
    assert [found["C1"][c] for c in ("records", "ready", "needs_review", "blocked")] == [2, 1, 0, 1]
    assert [b["count"] for b in found["C1"]["blockers"]] == [1]
    assert found["C1"]["missing_fields"] == [{"name": "y", "count": 2}] and found["C1"]["review_fields"] == [{"name": "x", "count": 2}]
    assert found["C2"]["blocked"] == 2 and found["C2"]["missing_fields"] == found["C2"]["review_fields"] == []
    assert found["C2"]["blockers"] == [{"name": b, "count": 2} for b in sorted(blockers["K"])]
    assert reports.clinic_readiness_report(spark, empty).count() == 0
