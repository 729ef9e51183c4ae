"""Provider-onboarding readiness: evaluation, explanation and status score."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsready.functions import UNASSIGNED_RULE_VALUES, norm, not_nan, two_decimals_text, with_default
from opsready.operators.rules import classify, explanation, first_category, materialize, rule

ONBOARDING_STATUS_COLUMNS = (
    "credentialing_status", "contract_status", "directory_status", "enrollment_status",
    "documentation_status", "caqh_status", "npi_status", "license_status", "effective_date_status",
)
# Status values that count as a good state in the onboarding score.
GOOD_STATUS_VALUES = ("complete", "active", "updated", "enrolled", "current", "verified", "set")


def onboarding_evaluation(df: DataFrame):
    """(frame with hidden rule columns, named evaluation Columns)."""
    s = {k: norm(k) for k in ONBOARDING_STATUS_COLUMNS}
    owner = norm("owner_team")
    days = with_default("days_in_stage", 0)
    score = with_default("readiness_score", 1.0)
    blockers = [
        rule(s["credentialing_status"] == "missing", "missing credentialing packet"),
        rule(s["contract_status"] == "not_active", "payer contract not active"),
        rule(s["license_status"].isin("missing", "expired"), "missing state license verification"),
        rule(s["npi_status"].isin("missing", "mismatch"), "NPI mismatch"),
        rule(s["effective_date_status"] == "missing", "effective date missing"),
        rule(s["directory_status"] == "not_updated", "provider directory not updated"),
        rule(s["enrollment_status"] == "not_enrolled", "enrollment incomplete"),
    ]
    in_progress = ("in_progress", "pending")
    reviews = [
        rule(s["caqh_status"] == "stale", "CAQH attestation stale"),
        rule(s["documentation_status"] == "incomplete", "documentation incomplete"),
        rule(days > 30, F.concat(F.lit("aging onboarding task ("), days.cast("string"), F.lit(" days in stage)"))),
        rule(owner.isNull() | owner.isin(*UNASSIGNED_RULE_VALUES), "owner/team not assigned"),
        rule(s["credentialing_status"].isin(*in_progress), "credentialing status in progress"),
        rule(s["contract_status"].isin(*in_progress), "contract status in progress"),
        rule(s["enrollment_status"].isin(*in_progress), "enrollment status in progress"),
        rule(not_nan(score) & (score >= 0.5) & (score < 0.8),
             F.concat(F.lit("medium readiness score ("), two_decimals_text(score), F.lit(")"))),
    ]
    df, blockers, reviews = materialize(df, blockers, reviews, prefix="_onb")
    out = classify(blockers, reviews)
    aging = reviews[2].predicate
    out["category"] = (F.when(out["_blocked"], first_category(blockers))
                       .when(out["_review"], F.when(aging, F.lit("aging onboarding task"))
                             .otherwise(F.lit("review required")))
                       .otherwise(F.lit(None).cast("string")))
    return df, out


def evaluate_onboarding(df: DataFrame, keep=("provider_id",)) -> DataFrame:
    df, e = onboarding_evaluation(df)
    return df.select(*keep, e["status"].alias("status"), e["blockers"].alias("blockers"),
                     e["review_reasons"].alias("review_reasons"), e["category"].alias("category"))


def explain_onboarding(df: DataFrame) -> DataFrame:
    df, e = onboarding_evaluation(df)
    return df.select("provider_id", e["status"].alias("status"),
                     explanation(e["status"], e["blockers"], e["review_reasons"]).alias("explanation"))


def onboarding_score(df: DataFrame) -> DataFrame:
    """Share of the nine statuses in a good state, clamped to [0.2, 1.0] and
    rounded to two decimals."""
    good = sum(F.when(norm(c).isin(*GOOD_STATUS_VALUES), 1).otherwise(0) for c in ONBOARDING_STATUS_COLUMNS)
    share = F.greatest(F.lit(0.2), F.least(F.lit(1.0), good.cast("double") / F.lit(9.0)))
    return df.select("provider_id", good.cast("int").alias("good_statuses"),
                     two_decimals_text(share).cast("double").alias("score"))


__all__ = ["evaluate_onboarding", "explain_onboarding", "onboarding_score",
           "onboarding_evaluation", "ONBOARDING_STATUS_COLUMNS"]
