"""Dashboard selections: filter values and the filters themselves."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsready.plans.readiness import CURRENT_RECORDS_CTE, current_cases, current_claims, current_onboarding
from opsready.sources.schemas import LAB_CLAIMS


def filter_by_values(df: DataFrame, column: str, values) -> DataFrame:
    """Rows whose ``column`` equals one of ``values`` exactly; an empty list
    or a column the frame lacks keeps every row.  NULL matches nothing."""
    values = [v for v in (values or []) if v is not None]
    if not values or column not in df.columns:
        return df
    return df.where(F.col(column).isin(values))


def filter_claims_by_values(spark: SparkSession, base_dir: str, column: str = None, values=()) -> DataFrame:
    """Current claims filtered by one column's values (every claim by default)."""
    return filter_by_values(current_claims(spark, base_dir, LAB_CLAIMS.fieldNames()), column, values)


def filter_workflows(spark: SparkSession, base_dir: str, clinics=(), payers=(), specialties=(),
                     owners=()) -> DataFrame:
    """(workflow, record_id) of current records kept by one selection.

    Cases are filtered by clinic only; onboarding records by clinic, payer,
    specialty and owner; claims by clinic, payer and owner.  Filters apply to
    the current version, after version selection."""
    def apply(df, selections):
        for col, values in selections:
            df = filter_by_values(df, col, values)
        return df
    cases = apply(current_cases(spark, base_dir, ("clinic_id",)), [("clinic_id", clinics)])
    onb = apply(current_onboarding(spark, base_dir, ("clinic_id", "payer_name_mock", "specialty", "owner_team")),
                [("clinic_id", clinics), ("payer_name_mock", payers), ("specialty", specialties),
                 ("owner_team", owners)])
    claims = apply(current_claims(spark, base_dir, ("clinic_id", "payer_name_mock", "owner_team")),
                   [("clinic_id", clinics), ("payer_name_mock", payers), ("owner_team", owners)])
    return (cases.select(F.lit("prior_auth").alias("workflow"), F.col("case_id").alias("record_id"))
            .unionByName(onb.select(F.lit("onboarding").alias("workflow"), F.col("provider_id").alias("record_id")))
            .unionByName(claims.select(F.lit("claims").alias("workflow"), F.col("claim_id").alias("record_id"))))


# Dimension -> column that holds its values, for each workflow table that has any.
DIMENSIONS = (
    (current_cases, {"clinic": "clinic_id"}),
    (current_onboarding, {"clinic": "clinic_id", "payer": "payer_name_mock", "owner_team": "owner_team", "specialty": "specialty"}),
    (current_claims, {"clinic": "clinic_id", "payer": "payer_name_mock", "owner_team": "owner_team"}),
)


def dimension_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct exact filter values: clinics of all tables, payers and owner
    teams of onboarding and claims, specialties of onboarding.

    Each current row gives all its (dimension, value) pairs at once, so every table is read once."""
    parts = []
    for current, columns in DIMENSIONS:
        pairs = F.array(*(F.struct(F.lit(d).alias("dimension"), F.col(c).alias("value")) for d, c in columns.items()))
        parts.append(current(spark, base_dir, tuple(columns.values())).select(F.inline(pairs)))
    return reduce(DataFrame.unionByName, parts).where(F.col("value").isNotNull()).distinct()


# Reference SQL (DuckDB) for the selection jobs; tests compare with it.
DIMENSION_VALUES_SQL = CURRENT_RECORDS_CTE + r"""
SELECT DISTINCT dimension, value FROM (
  SELECT 'clinic' AS dimension, clinic_id AS value FROM current_cases
  UNION ALL SELECT 'clinic', clinic_id FROM current_onboarding
  UNION ALL SELECT 'clinic', clinic_id FROM current_claims
  UNION ALL SELECT 'payer', payer_name_mock FROM current_onboarding
  UNION ALL SELECT 'payer', payer_name_mock FROM current_claims
  UNION ALL SELECT 'owner_team', owner_team FROM current_onboarding
  UNION ALL SELECT 'owner_team', owner_team FROM current_claims
  UNION ALL SELECT 'specialty', specialty FROM current_onboarding
) WHERE value IS NOT NULL
"""

FILTER_WORKFLOWS_SQL = CURRENT_RECORDS_CTE + r"""
SELECT 'prior_auth' AS workflow, case_id AS record_id FROM current_cases
UNION ALL SELECT 'onboarding', provider_id FROM current_onboarding
UNION ALL SELECT 'claims', claim_id FROM current_claims
"""

FILTER_BY_VALUES_SQL = CURRENT_RECORDS_CTE + r"""
SELECT claim_id, accession_id_mock, lab_order_id_mock, clinic_id, clinic_region, payer_name_mock, plan_type,
  test_category, procedure_code_mock, diagnosis_code_mock, ordering_provider_specialty, eligibility_status,
  prior_auth_status, documentation_status, coding_status, modifier_status, payer_rule_status, timely_filing_status,
  claim_readiness_status, denial_risk_category, missing_field_count, failed_rule_count, review_required_count,
  days_since_service, aging_bucket, owner_team, estimated_revenue_at_risk_synthetic, data_completeness_score,
  synthetic_only_flag, extracted_at
FROM current_claims
"""
