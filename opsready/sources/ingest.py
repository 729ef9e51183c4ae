"""Staging: quarantine rows without an id and fold label case.

Staging folds case but never trims, so a label with a stray space stays
visibly different downstream (the warehouse facts compare folded text exactly).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsready.sources.schemas import TABLES

# Columns lower-cased and upper-cased by staging, per table.
STAGING_CASE_FOLDING = {
    "authorization_cases": (
        ("payer_type", "diagnosis", "medication", "authorization_type", "confidence_band",
         "top_missing_field"),
        ("readiness_status",),
    ),
    "provider_onboarding": (
        ("credentialing_status", "contract_status", "directory_status", "enrollment_status",
         "documentation_status", "caqh_status", "npi_status", "license_status",
         "effective_date_status", "onboarding_stage", "blocker_category", "owner_team"),
        ("readiness_status",),
    ),
    "lab_claims": (
        ("test_category", "eligibility_status", "prior_auth_status", "documentation_status",
         "coding_status", "modifier_status", "payer_rule_status", "timely_filing_status",
         "denial_risk_category"),
        ("claim_readiness_status",),
    ),
}


def fold_case(df: DataFrame, name: str) -> DataFrame:
    lower, upper = STAGING_CASE_FOLDING[name]
    return df.withColumns({**{c: F.lower(c) for c in lower}, **{c: F.upper(c) for c in upper}})


def stage(df: DataFrame, name: str):
    """Split a raw extract into (staged rows, quarantined rows).

    Every input row lands in exactly one of the two: staged rows have an id
    and folded labels; quarantined rows keep their raw values plus a reason."""
    key = TABLES[name][1]
    staged = fold_case(df.where(F.col(key).isNotNull()), name)
    quarantine = df.where(F.col(key).isNull()).withColumn("quarantine_reason", F.lit("null id"))
    return staged, quarantine
