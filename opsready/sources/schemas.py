"""Declared schemas of the raw extracts.

Reading with a declared schema keeps types stable whatever the files hold and
lets a missing or renamed column fail at read time instead of deep inside a job.
"""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, D, B, T = StringType(), IntegerType(), DoubleType(), BooleanType(), TimestampType()

AUTHORIZATION_CASES = _struct([
    ("case_id", S), ("clinic_id", S), ("payer_type", S), ("diagnosis", S), ("medication", S),
    ("authorization_type", S), ("readiness_status", S), ("missing_field_count", I),
    ("failed_blocker_count", I), ("review_required_count", I), ("confidence_band", S),
    ("days_to_ready", I), ("data_completeness_score", D), ("top_missing_field", S),
    ("owner_team", S), ("synthetic_only_flag", B), ("extracted_at", T),
])

PROVIDER_ONBOARDING = _struct([
    ("provider_id", S), ("provider_name_mock", S), ("specialty", S), ("clinic_id", S),
    ("clinic_region", S), ("payer_name_mock", S), ("insurance_plan_type", S),
    ("credentialing_status", S), ("contract_status", S), ("directory_status", S),
    ("enrollment_status", S), ("documentation_status", S), ("caqh_status", S), ("npi_status", S),
    ("license_status", S), ("effective_date_status", S), ("onboarding_stage", S),
    ("blocker_category", S), ("days_in_stage", I), ("owner_team", S), ("readiness_status", S),
    ("readiness_score", D), ("synthetic_only_flag", B), ("extracted_at", T),
])

LAB_CLAIMS = _struct([
    ("claim_id", S), ("accession_id_mock", S), ("lab_order_id_mock", S), ("clinic_id", S),
    ("clinic_region", S), ("payer_name_mock", S), ("plan_type", S), ("test_category", S),
    ("procedure_code_mock", S), ("diagnosis_code_mock", S), ("ordering_provider_specialty", S),
    ("eligibility_status", S), ("prior_auth_status", S), ("documentation_status", S),
    ("coding_status", S), ("modifier_status", S), ("payer_rule_status", S),
    ("timely_filing_status", S), ("claim_readiness_status", S), ("denial_risk_category", S),
    ("missing_field_count", I), ("failed_rule_count", I), ("review_required_count", I),
    ("days_since_service", I), ("aging_bucket", S), ("owner_team", S),
    ("estimated_revenue_at_risk_synthetic", D), ("data_completeness_score", D),
    ("synthetic_only_flag", B), ("extracted_at", T),
])

CASE_PAYLOADS = _struct([
    ("doc_id", LongType()), ("case_id", S), ("ruleset_id", S), ("received_at", T),
    ("payload", S), ("field_confidence", MapType(S, S, True)),
])

PAYER_RULESETS = _struct([
    ("ruleset_id", S), ("payer_name_mock", S), ("ruleset_type", S), ("version", I),
    ("published_at", T), ("ruleset_json", S),
])

# Table name -> (schema, record id column, version timestamp column).
TABLES = {
    "authorization_cases": (AUTHORIZATION_CASES, "case_id", "extracted_at"),
    "provider_onboarding": (PROVIDER_ONBOARDING, "provider_id", "extracted_at"),
    "lab_claims": (LAB_CLAIMS, "claim_id", "extracted_at"),
    "case_payloads": (CASE_PAYLOADS, "doc_id", "received_at"),
    "payer_rulesets": (PAYER_RULESETS, "ruleset_id", "published_at"),
}

# Workflow label -> (table, id column, stored status column).
WORKFLOWS = {
    "prior_auth": ("authorization_cases", "case_id", "readiness_status"),
    "onboarding": ("provider_onboarding", "provider_id", "readiness_status"),
    "claims": ("lab_claims", "claim_id", "claim_readiness_status"),
}
