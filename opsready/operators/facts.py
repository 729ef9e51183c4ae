"""Warehouse readiness facts.

The warehouse rules re-derive each record's status from staged (case-folded,
untrimmed) columns and flag agreement with the stored status.  They differ on
purpose from the application rules: text compares exactly, NULL and NaN make a
test false and there are no defaults, so a stray space or a NULL count is not
read the way the application reads it.  ``onboarding_rule_divergence`` lists
the records where the two disagree.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsready import BLOCKED, NEEDS_REVIEW, READY
from opsready.operators.authorization import CRITICAL_FIELDS


def _t(p: Column) -> Column:
    return F.coalesce(p, F.lit(False))


def _any(*preds) -> Column:
    out = F.lit(False)
    for p in preds:
        out = out | _t(p)
    return out


def _lt(c: str, x: float) -> Column:
    return ~F.isnan(F.col(c)) & (F.col(c) < x)


def _derive(blocked: Column, review: Column) -> Column:
    return F.when(blocked, F.lit(BLOCKED)).when(review, F.lit(NEEDS_REVIEW)).otherwise(F.lit(READY))


def _consistent(stored: str, derived: str) -> Column:
    return F.when(F.col(stored).isNull(), F.lit(None).cast("boolean")).otherwise(F.col(stored) == F.col(derived))


def authorization_derived_status() -> Column:
    c = F.col
    blocked = _any(c("failed_blocker_count") > 0,
                   (c("missing_field_count") > 0) & c("top_missing_field").isin(*CRITICAL_FIELDS))
    review = _any(c("confidence_band").isin("low", "medium"), c("review_required_count") > 0,
                  _lt("data_completeness_score", 0.85))
    return _derive(blocked, review)


def onboarding_derived_status() -> Column:
    c = F.col
    blocked = _any(c("credentialing_status") == "missing", c("contract_status") == "not_active",
                   c("license_status").isin("missing", "expired"), c("npi_status").isin("missing", "mismatch"),
                   c("effective_date_status") == "missing", c("directory_status") == "not_updated",
                   c("enrollment_status") == "not_enrolled")
    score = c("readiness_score")
    review = _any(c("caqh_status") == "stale", c("documentation_status") == "incomplete",
                  c("days_in_stage") > 30, c("owner_team").isin("", "unassigned", "none", "n/a"),
                  c("credentialing_status").isin("in_progress", "pending"), c("contract_status") == "pending",
                  c("enrollment_status") == "pending",
                  ~F.isnan(score) & (score >= 0.5) & (score < 0.8))
    return _derive(blocked, review)


def claim_derived_status() -> Column:
    c = F.col
    blocked = _any(c("eligibility_status").isin("inactive", "mismatch"), c("prior_auth_status") == "missing",
                   c("coding_status").isin("missing", "mismatch"), c("payer_rule_status") == "fail",
                   c("timely_filing_status") == "expired", c("failed_rule_count") > 0)
    review = _any(c("eligibility_status") == "unverified",
                  c("documentation_status").isin("incomplete", "stale"),
                  c("modifier_status").isin("missing", "invalid"), c("payer_rule_status") == "review",
                  c("timely_filing_status") == "at_risk", c("review_required_count") > 0,
                  _lt("data_completeness_score", 0.85), c("days_since_service") > 45)
    return _derive(blocked, review)


AUTHORIZATION_FACT_COLUMNS = (
    "case_id", "clinic_id", "payer_type", "diagnosis", "medication", "authorization_type", "owner_team",
    "missing_field_count", "failed_blocker_count", "review_required_count", "confidence_band",
    "data_completeness_score", "days_to_ready", "readiness_status",
)
ONBOARDING_FACT_COLUMNS = (
    "provider_id", "specialty", "clinic_id", "clinic_region", "payer_name_mock", "insurance_plan_type",
    "onboarding_stage", "blocker_category", "owner_team", "days_in_stage",
)
CLAIM_FACT_COLUMNS = (
    "claim_id", "accession_id_mock", "clinic_id", "clinic_region", "payer_name_mock", "plan_type",
    "test_category", "owner_team", "eligibility_status", "prior_auth_status", "documentation_status",
    "coding_status", "modifier_status", "payer_rule_status", "timely_filing_status",
    "denial_risk_category", "aging_bucket", "days_since_service", "data_completeness_score",
    "estimated_revenue_at_risk_synthetic", "claim_readiness_status",
)


def authorization_readiness_fact(staged_current: DataFrame) -> DataFrame:
    return (staged_current
            .withColumn("derived_readiness_status", authorization_derived_status())
            .select(*AUTHORIZATION_FACT_COLUMNS, "derived_readiness_status",
                    _consistent("readiness_status", "derived_readiness_status").alias("readiness_status_consistent"),
                    "synthetic_only_flag"))


def onboarding_readiness_fact(staged_current: DataFrame) -> DataFrame:
    return (staged_current
            .withColumn("derived_readiness_status", onboarding_derived_status())
            .select(*ONBOARDING_FACT_COLUMNS, (F.col("days_in_stage") > 30).alias("is_aging"),
                    "readiness_score", "readiness_status", "derived_readiness_status",
                    _consistent("readiness_status", "derived_readiness_status").alias("readiness_status_consistent"),
                    "synthetic_only_flag"))


def claim_readiness_fact(staged_current: DataFrame) -> DataFrame:
    return (staged_current
            .withColumn("derived_claim_readiness_status", claim_derived_status())
            .select(*CLAIM_FACT_COLUMNS, "derived_claim_readiness_status",
                    _consistent("claim_readiness_status", "derived_claim_readiness_status")
                    .alias("claim_status_consistent"),
                    "synthetic_only_flag"))
