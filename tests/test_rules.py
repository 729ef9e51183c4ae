"""Rule vectors for the three evaluators: change one field of a clean record
and check status, reasons and categories, including dirty text, NULL, NaN and
both sides of every threshold."""

import math

import pytest
from pyspark.sql import Row

from opsready.operators import authorization as pa
from opsready.operators import claims as cl
from opsready.operators import onboarding as ob
from opsready.sources.schemas import AUTHORIZATION_CASES, LAB_CLAIMS, PROVIDER_ONBOARDING

CLEAN_CLAIM = dict(
    claim_id="C1", eligibility_status="verified", prior_auth_status="obtained", documentation_status="complete",
    coding_status="valid", modifier_status="correct", payer_rule_status="pass", timely_filing_status="within_window",
    failed_rule_count=0, review_required_count=0, days_since_service=10, data_completeness_score=0.95,
    test_category="hematology", claim_readiness_status="READY",
)
CLEAN_CASE = dict(
    case_id="P1", failed_blocker_count=0, missing_field_count=0, review_required_count=0,
    data_completeness_score=0.95, confidence_band="high", top_missing_field="none", readiness_status="READY",
)
CLEAN_ONB = dict(
    provider_id="V1", credentialing_status="complete", contract_status="active", directory_status="updated",
    enrollment_status="enrolled", documentation_status="complete", caqh_status="current", npi_status="verified",
    license_status="verified", effective_date_status="set", owner_team="Credentialing", days_in_stage=10,
    readiness_score=0.95,
)


def frame(spark, schema, records):
    rows = [{f.name: r.get(f.name) for f in schema.fields} for r in records]
    return spark.createDataFrame([Row(**r) for r in rows], schema)


def claim(spark, **changes):
    return cl.evaluate_claims(frame(spark, LAB_CLAIMS, [{**CLEAN_CLAIM, **changes}])).first()


def case(spark, **changes):
    return pa.evaluate_authorization(frame(spark, AUTHORIZATION_CASES, [{**CLEAN_CASE, **changes}])).first()


def onb(spark, **changes):
    return ob.evaluate_onboarding(frame(spark, PROVIDER_ONBOARDING, [{**CLEAN_ONB, **changes}])).first()


def test_clean_claim_is_ready(spark):
    r = claim(spark)
    assert (r.status, r.blockers, r.review_reasons, r.primary_category, r.denial_risk) == ("READY", [], [], None, "low")


@pytest.mark.parametrize("changes,blocker", [
    (dict(eligibility_status=" Inactive\t"), "eligibility mismatch"),
    (dict(prior_auth_status="MISSING"), "missing prior authorization"),
    (dict(coding_status="mismatch"), "procedure / diagnosis mismatch"),
    (dict(payer_rule_status="fail"), "payer-specific rule failed"),
    (dict(timely_filing_status="expired"), "timely filing risk"),
])
def test_claim_blockers(spark, changes, blocker):
    r = claim(spark, **changes)
    assert (r.status, r.blockers, r.review_reasons, r.primary_category, r.denial_risk) == (
        "BLOCKED", [blocker], [], blocker, "high")


def test_failed_rule_count_blocks_only_without_other_blockers(spark):
    r = claim(spark, failed_rule_count=1)
    assert r.blockers == ["payer-style rule failed"] and r.primary_category == "payer-specific rule failed"
    r = claim(spark, failed_rule_count=1, prior_auth_status="missing")
    assert r.blockers == ["missing prior authorization"]


def test_blockers_win_and_clear_review_reasons(spark):
    r = claim(spark, prior_auth_status="missing", eligibility_status="unverified", days_since_service=100)
    assert r.status == "BLOCKED" and r.review_reasons == []


@pytest.mark.parametrize("changes,reason", [
    (dict(eligibility_status="unverified"), "eligibility unverified"),
    (dict(documentation_status="stale"), "payer documentation incomplete"),
    (dict(modifier_status="invalid"), "modifier required"),
    (dict(payer_rule_status="review"), "payer rule needs review"),
    (dict(timely_filing_status="at_risk"), "timely filing at risk"),
    (dict(review_required_count=2), "2 field(s) flagged for review"),
    (dict(data_completeness_score=0.845), "data completeness 84% below 85%"),
    (dict(data_completeness_score=0.825), "data completeness 82% below 85%"),
    (dict(days_since_service=46), "claim aging (46 days since service)"),
])
def test_claim_review_reasons(spark, changes, reason):
    r = claim(spark, **changes)
    assert (r.status, r.review_reasons, r.primary_category, r.denial_risk) == (
        "NEEDS REVIEW", [reason], reason, "medium")


@pytest.mark.parametrize("changes", [
    dict(days_since_service=45), dict(data_completeness_score=0.85), dict(data_completeness_score=None),
    dict(data_completeness_score=math.nan), dict(days_since_service=None), dict(review_required_count=None),
    dict(eligibility_status=None), dict(modifier_status="n/a"), dict(eligibility_status="pending_check"),
])
def test_claim_edges_that_stay_ready(spark, changes):
    assert claim(spark, **changes).status == "READY"


def test_claim_reasons_keep_rule_order(spark):
    r = claim(spark, days_since_service=50, eligibility_status="unverified", modifier_status="missing")
    assert r.review_reasons == ["eligibility unverified", "modifier required", "claim aging (50 days since service)"]


@pytest.mark.parametrize("days,bucket", [(None, "0-30"), (-3, "0-30"), (30, "0-30"), (31, "31-60"), (60, "31-60"),
                                         (61, "61-90"), (90, "61-90"), (91, "90+"), (740, "90+")])
def test_aging_bucket_edges(spark, days, bucket):
    df = frame(spark, LAB_CLAIMS, [{**CLEAN_CLAIM, "days_since_service": days}])
    assert cl.aging_bucket(df).first().bucket == bucket


@pytest.mark.parametrize("changes,expected", [
    (dict(prior_auth_status="missing", test_category="molecular_diagnostics", days_since_service=60), 1147.5),
    (dict(eligibility_status="unverified", test_category="genetic_testing", days_since_service=200), 960.0),
    (dict(test_category="hematology"), 0.0),
    (dict(prior_auth_status="missing", test_category="toxicology"), None),
    (dict(prior_auth_status="missing", test_category=None), None),
    (dict(prior_auth_status="missing", test_category=" Hematology ", days_since_service=None), 85.5),
])
def test_claim_revenue_at_risk(spark, changes, expected):
    df = frame(spark, LAB_CLAIMS, [{**CLEAN_CLAIM, **changes}])
    assert cl.claim_revenue_at_risk(df).first().revenue_at_risk == expected


def test_claim_issue_counts(spark):
    df = frame(spark, LAB_CLAIMS, [{**CLEAN_CLAIM, "coding_status": " missing", "prior_auth_status": "MISSING",
                                    "modifier_status": "missing", "documentation_status": "incomplete",
                                    "payer_rule_status": "fail"}])
    r = cl.claim_issue_counts(df).first()
    assert (r.missing_field_count, r.failed_rule_count) == (4, 1)


def test_coerce_fields_is_idempotent(spark):
    df = frame(spark, LAB_CLAIMS, [{**CLEAN_CLAIM, "eligibility_status": "\tVerified ", "days_since_service": None,
                                    "data_completeness_score": None, "failed_rule_count": -1}])
    once = cl.coerce_fields(df)
    twice = cl.coerce_fields(once)
    assert once.collect() == twice.collect()
    r = once.first()
    assert (r.eligibility_status, r.days_since_service, r.data_completeness_score, r.failed_rule_count) == (
        "verified", 0, 1.0, -1)


def test_clean_case_is_ready(spark):
    r = case(spark)
    assert (r.status, r.blockers, r.review_reasons, r.missing_fields) == ("READY", [], [], [])


def test_case_blockers_and_missing_fields(spark):
    r = case(spark, failed_blocker_count=2, missing_field_count=1, top_missing_field=" medication ")
    assert r.blockers == ["2 payer-style blocker(s) failed", "critical field missing: medication"]
    assert r.missing_fields == ["medication"] and r.review_reasons == []


def test_non_critical_missing_field_stays_ready(spark):
    r = case(spark, missing_field_count=1, top_missing_field="lab_date")
    assert r.status == "READY" and r.missing_fields == ["lab_date"]


def test_missing_field_text_none_is_listed(spark):
    assert case(spark, missing_field_count=1, top_missing_field="none").missing_fields == ["none"]


def test_critical_field_is_case_sensitive(spark):
    assert case(spark, missing_field_count=1, top_missing_field="Diagnosis").status == "READY"


def test_case_review_reasons(spark):
    r = case(spark, confidence_band=" Medium", review_required_count=1, data_completeness_score=0.7)
    assert r.status == "NEEDS REVIEW"
    assert r.review_reasons == ["medium extraction confidence", "1 field(s) flagged for review",
                                "data completeness 70% below 85%"]


def test_case_null_score_asks_for_review_and_nan_does_not(spark):
    assert case(spark, data_completeness_score=None).review_reasons == ["data completeness 0% below 85%"]
    assert case(spark, data_completeness_score=math.nan).status == "READY"


def test_clean_onboarding_is_ready(spark):
    r = onb(spark)
    assert (r.status, r.blockers, r.review_reasons, r.category) == ("READY", [], [], None)


def test_onboarding_blockers_in_order(spark):
    r = onb(spark, enrollment_status="not_enrolled", credentialing_status="Missing", npi_status="mismatch")
    assert r.blockers == ["missing credentialing packet", "NPI mismatch", "enrollment incomplete"]
    assert r.category == "missing credentialing packet" and r.review_reasons == []


@pytest.mark.parametrize("changes,reasons,category", [
    (dict(days_in_stage=31), ["aging onboarding task (31 days in stage)"], "aging onboarding task"),
    (dict(owner_team=" N/A "), ["owner/team not assigned"], "review required"),
    (dict(owner_team=None), ["owner/team not assigned"], "review required"),
    (dict(contract_status="in_progress", enrollment_status="pending"),
     ["contract status in progress", "enrollment status in progress"], "review required"),
    (dict(readiness_score=0.5), ["medium readiness score (0.50)"], "review required"),
    (dict(readiness_score=0.795), ["medium readiness score (0.80)"], "review required"),
    (dict(caqh_status="stale", documentation_status="incomplete"),
     ["CAQH attestation stale", "documentation incomplete"], "review required"),
])
def test_onboarding_review(spark, changes, reasons, category):
    r = onb(spark, **changes)
    assert (r.status, r.review_reasons, r.category) == ("NEEDS REVIEW", reasons, category)


@pytest.mark.parametrize("changes", [dict(days_in_stage=30), dict(readiness_score=0.49), dict(readiness_score=0.8),
                                     dict(readiness_score=None), dict(readiness_score=math.nan),
                                     dict(owner_team="nan"), dict(license_status="pending_state_board")])
def test_onboarding_edges_that_stay_ready(spark, changes):
    assert onb(spark, **changes).status == "READY"


def test_onboarding_score(spark):
    df = frame(spark, PROVIDER_ONBOARDING, [
        {**CLEAN_ONB, "provider_id": "A"},
        {**CLEAN_ONB, "provider_id": "B", "credentialing_status": "missing", "contract_status": None,
         "npi_status": " Verified"},
        {**{k: None for k in CLEAN_ONB}, "provider_id": "C"},
    ])
    got = {r.provider_id: (r.good_statuses, r.score) for r in ob.onboarding_score(df).collect()}
    assert got == {"A": (9, 1.0), "B": (7, 0.78), "C": (0, 0.2)}


def test_explanations_and_path_to_ready(spark):
    df = frame(spark, AUTHORIZATION_CASES, [
        {**CLEAN_CASE, "case_id": "R"},
        {**CLEAN_CASE, "case_id": "B", "failed_blocker_count": 1, "missing_field_count": 1,
         "top_missing_field": "diagnosis"},
        {**CLEAN_CASE, "case_id": "N", "confidence_band": "low"},
    ])
    text = {r.case_id: r.explanation for r in pa.explain_authorization(df).collect()}
    assert text == {"R": "READY — all readiness checks pass",
                    "B": "BLOCKED — 1 payer-style blocker(s) failed; critical field missing: diagnosis",
                    "N": "NEEDS REVIEW — low extraction confidence"}
    steps = sorted((r.case_id, r.step_no, r.step) for r in pa.authorization_path_to_ready(df).collect())
    assert steps == [("B", 1, "Resolve blocker: 1 payer-style blocker(s) failed"),
                     ("B", 2, "Resolve blocker: critical field missing: diagnosis"),
                     ("N", 1, "Clear review item: low extraction confidence"),
                     ("R", 1, "No action needed — case is READY")]
