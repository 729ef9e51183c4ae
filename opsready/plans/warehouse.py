"""Reporting warehouse jobs: staging, current merges, readiness facts and
client-reporting marts, each writing its table, plus the end-to-end refresh."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from opsready.operators import facts, marts
from opsready.plans.readiness import CURRENT_RECORDS_CTE, EVALUATE_ONBOARDING_SQL
from opsready.sources.current import latest_rows, latest_versions
from opsready.operators.onboarding import onboarding_evaluation
from opsready.sources.ingest import fold_case, stage
from opsready.sources.merge import current_rows, write_batch
from opsready.sources.schemas import TABLES
from opsready.sources.storage import table_location, write_table
from opsready.sources.tables import ARRIVAL_COLUMNS, read_table

STAGED_TABLES = {
    "authorization_cases": "staged_cases",
    "provider_onboarding": "staged_onboarding",
    "lab_claims": "staged_claims",
}
CURRENT_TABLES = {
    "authorization_cases": "current_cases",
    "provider_onboarding": "current_onboarding",
    "lab_claims": "current_claims",
}


def _without_arrival(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in ARRIVAL_COLUMNS if c in df.columns])


def _ingest(spark, base_dir, name) -> DataFrame:
    """Write the staged table (it also stores each row's arrival keys, which
    later merges use to break version ties) and the quarantine."""
    staged, quarantine = stage(read_table(spark, base_dir, name, arrival=True), name)
    write_table(_without_arrival(quarantine), spark, STAGED_TABLES[name] + "_quarantine", base_dir)
    return write_table(staged, spark, STAGED_TABLES[name], base_dir)


def ingest(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a raw extract under its declared schema, write the staged table and
    its quarantine (rows without an id), and return the staged table."""
    return _without_arrival(_ingest(spark, base_dir, name))


def claims_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest(spark, base_dir, "lab_claims")


def authorization_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest(spark, base_dir, "authorization_cases")


def onboarding_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest(spark, base_dir, "provider_onboarding")


def claims_current_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_merge(spark, base_dir, "lab_claims")


def authorization_current_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_merge(spark, base_dir, "authorization_cases")


def onboarding_current_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_merge(spark, base_dir, "provider_onboarding")


def _current_merge(spark, base_dir, name, staged=None, batch="extract") -> DataFrame:
    if staged is None:
        staged, _ = stage(read_table(spark, base_dir, name, arrival=True), name)
    _, key, ts = TABLES[name]
    path = table_location(spark, CURRENT_TABLES[name], base_dir)
    write_batch(staged, key, ts, path, batch)
    return current_rows(staged, key, ts, path)


def current_merge(spark: SparkSession, base_dir: str, name: str, staged: DataFrame = None, batch: str = "extract") -> DataFrame:
    """Upsert the staged versions of ``name`` into its current table.

    ``batch`` names them: the same name replaces what it stored before, a new one adds to the table."""
    return _without_arrival(_current_merge(spark, base_dir, name, staged, batch))


def staged_current(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Latest staged version per id, computed without writing intermediates."""
    staged, _ = stage(read_table(spark, base_dir, name, arrival=True), name)
    _, key, ts = TABLES[name]
    return latest_rows(staged, key, ts)


def _fact_inputs(spark, base_dir, name, columns):
    staged, _ = stage(read_table(spark, base_dir, name, arrival=True), name)
    _, key, ts = TABLES[name]
    return latest_versions(staged.select(key, *[c for c in columns if c != key], ts, *ARRIVAL_COLUMNS), key, ts)


_AUTH_INPUT = facts.AUTHORIZATION_FACT_COLUMNS + ("top_missing_field", "synthetic_only_flag")
_ONB_INPUT = facts.ONBOARDING_FACT_COLUMNS + (
    "credentialing_status", "contract_status", "directory_status", "enrollment_status", "documentation_status",
    "caqh_status", "npi_status", "license_status", "effective_date_status", "readiness_score",
    "readiness_status", "synthetic_only_flag")
_CLAIM_INPUT = facts.CLAIM_FACT_COLUMNS + ("failed_rule_count", "review_required_count", "synthetic_only_flag")


def authorization_fact_frame(spark, base_dir) -> DataFrame:
    return facts.authorization_readiness_fact(_fact_inputs(spark, base_dir, "authorization_cases", _AUTH_INPUT))


def onboarding_fact_frame(spark, base_dir) -> DataFrame:
    return facts.onboarding_readiness_fact(_fact_inputs(spark, base_dir, "provider_onboarding", _ONB_INPUT))


def claim_fact_frame(spark, base_dir) -> DataFrame:
    return facts.claim_readiness_fact(_fact_inputs(spark, base_dir, "lab_claims", _CLAIM_INPUT))


def authorization_readiness_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    return write_table(authorization_fact_frame(spark, base_dir), spark, "authorization_readiness_fact", base_dir)


def onboarding_readiness_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    return write_table(onboarding_fact_frame(spark, base_dir), spark, "onboarding_readiness_fact", base_dir)


def claim_readiness_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    return write_table(claim_fact_frame(spark, base_dir), spark, "claim_readiness_fact", base_dir)


def rcm_client_reporting_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    mart = marts.rcm_client_reporting_mart(claim_fact_frame(spark, base_dir))
    return write_table(mart, spark, "rcm_client_reporting_mart", base_dir).orderBy(
        F.col("revenue_at_risk_synthetic").desc_nulls_last(), F.col("payer_name_mock").asc_nulls_first(),
        F.col("clinic_id").asc_nulls_first())


def healthops_client_reporting_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    mart = marts.healthops_client_reporting_mart(onboarding_fact_frame(spark, base_dir),
                                                 authorization_fact_frame(spark, base_dir))
    return write_table(mart, spark, "healthops_client_reporting_mart", base_dir).orderBy(
        F.col("clinic_id").asc_nulls_first(), F.col("payer_name_mock").asc_nulls_first())


def status_drift_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per workflow and clinic, current records whose stored status disagrees
    with the warehouse-derived one."""
    parts = [
        authorization_fact_frame(spark, base_dir).where(~F.col("readiness_status_consistent"))
        .select(F.lit("prior_auth").alias("workflow"), "clinic_id",
                F.col("readiness_status").alias("stored_status"),
                F.col("derived_readiness_status").alias("derived_status")),
        onboarding_fact_frame(spark, base_dir).where(~F.col("readiness_status_consistent"))
        .select(F.lit("onboarding").alias("workflow"), "clinic_id",
                F.col("readiness_status").alias("stored_status"),
                F.col("derived_readiness_status").alias("derived_status")),
        claim_fact_frame(spark, base_dir).where(~F.col("claim_status_consistent"))
        .select(F.lit("claims").alias("workflow"), "clinic_id",
                F.col("claim_readiness_status").alias("stored_status"),
                F.col("derived_claim_readiness_status").alias("derived_status")),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.groupBy("workflow", "clinic_id", "stored_status", "derived_status").agg(
        F.count(F.lit(1)).alias("records"))


def warehouse_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage the three extracts, merge current records, build the three facts
    and both marts, writing every table; one row per table with its count.

    Current rows are counted while their fact is written: each read of a current table
    selects the newest versions anew."""
    counts = {}
    current = {}
    merged = {name: Observation() for name in CURRENT_TABLES}
    for name in ("authorization_cases", "provider_onboarding", "lab_claims"):
        staged = _ingest(spark, base_dir, name)
        counts[STAGED_TABLES[name]] = staged.count()
        current[name] = _current_merge(spark, base_dir, name, staged).observe(merged[name], F.count(F.lit(1)).alias("rows"))
    auth_fact = write_table(facts.authorization_readiness_fact(current["authorization_cases"]), spark,
                            "authorization_readiness_fact", base_dir)
    onb_fact = write_table(facts.onboarding_readiness_fact(current["provider_onboarding"]), spark,
                           "onboarding_readiness_fact", base_dir)
    claim_fact = write_table(facts.claim_readiness_fact(current["lab_claims"]), spark, "claim_readiness_fact", base_dir)
    rcm = write_table(marts.rcm_client_reporting_mart(claim_fact), spark, "rcm_client_reporting_mart", base_dir)
    ops = write_table(marts.healthops_client_reporting_mart(onb_fact, auth_fact), spark,
                      "healthops_client_reporting_mart", base_dir)
    for name, df in (("authorization_readiness_fact", auth_fact), ("onboarding_readiness_fact", onb_fact),
                     ("claim_readiness_fact", claim_fact), ("rcm_client_reporting_mart", rcm),
                     ("healthops_client_reporting_mart", ops)):
        counts[name] = df.count()
    for name, table in CURRENT_TABLES.items():
        counts[table] = merged[name].get["rows"]
    rows = [(k, int(v)) for k, v in counts.items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def onboarding_rule_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current onboarding records where the application rules and the
    warehouse rules disagree.  Both statuses come from the same current row in
    one projection (the warehouse side after case folding), so no join."""
    rows = _fact_inputs_raw(spark, base_dir, "provider_onboarding", _ONB_INPUT)
    rows, e = onboarding_evaluation(rows)
    app = rows.withColumn("app_status", e["status"])
    both = fold_case(app, "provider_onboarding").withColumn("warehouse_status", facts.onboarding_derived_status())
    return both.where(F.col("app_status") != F.col("warehouse_status")).select(
        "provider_id", "app_status", "warehouse_status")


def _fact_inputs_raw(spark, base_dir, name, columns):
    _, key, ts = TABLES[name]
    raw = read_table(spark, base_dir, name, arrival=True)
    return latest_versions(raw.select(key, *[c for c in columns if c != key], ts, *ARRIVAL_COLUMNS), key, ts)


# Reference SQL (DuckDB) for the warehouse jobs; tests compare with it.
STAGED_CURRENT_CTE = CURRENT_RECORDS_CTE + r"""
, fact_cases AS (
  SELECT case_id, clinic_id, lower(payer_type) AS payer_type, lower(diagnosis) AS diagnosis,
    lower(medication) AS medication, lower(authorization_type) AS authorization_type, owner_team,
    missing_field_count, failed_blocker_count, review_required_count, lower(confidence_band) AS confidence_band,
    data_completeness_score, days_to_ready, upper(readiness_status) AS readiness_status,
    lower(top_missing_field) AS top_missing_field, synthetic_only_flag
  FROM current_cases
), derived_cases AS (
  SELECT *, CASE
    WHEN coalesce(failed_blocker_count > 0, false) OR coalesce(missing_field_count > 0 AND top_missing_field IN
         ('diagnosis', 'medication', 'authorization_type', 'disease_activity_evidence', 'provider_specialty'), false)
      THEN 'BLOCKED'
    WHEN coalesce(confidence_band IN ('low', 'medium'), false) OR coalesce(review_required_count > 0, false)
         OR coalesce(NOT isnan(data_completeness_score) AND data_completeness_score < 0.85, false)
      THEN 'NEEDS REVIEW' ELSE 'READY' END AS derived_readiness_status
  FROM fact_cases
), fact_onboarding AS (
  SELECT provider_id, specialty, clinic_id, clinic_region, payer_name_mock, insurance_plan_type,
    lower(onboarding_stage) AS onboarding_stage, lower(blocker_category) AS blocker_category,
    lower(owner_team) AS owner_team, days_in_stage, readiness_score, upper(readiness_status) AS readiness_status,
    lower(credentialing_status) AS cred, lower(contract_status) AS con, lower(directory_status) AS dir,
    lower(enrollment_status) AS enr, lower(documentation_status) AS doc, lower(caqh_status) AS caqh,
    lower(npi_status) AS npi, lower(license_status) AS lic, lower(effective_date_status) AS eff, synthetic_only_flag
  FROM current_onboarding
), derived_onboarding AS (
  SELECT *, CASE
    WHEN coalesce(cred = 'missing', false) OR coalesce(con = 'not_active', false)
         OR coalesce(lic IN ('missing', 'expired'), false) OR coalesce(npi IN ('missing', 'mismatch'), false)
         OR coalesce(eff = 'missing', false) OR coalesce(dir = 'not_updated', false)
         OR coalesce(enr = 'not_enrolled', false) THEN 'BLOCKED'
    WHEN coalesce(caqh = 'stale', false) OR coalesce(doc = 'incomplete', false)
         OR coalesce(days_in_stage > 30, false) OR coalesce(owner_team IN ('', 'unassigned', 'none', 'n/a'), false)
         OR coalesce(cred IN ('in_progress', 'pending'), false) OR coalesce(con = 'pending', false)
         OR coalesce(enr = 'pending', false)
         OR coalesce(NOT isnan(readiness_score) AND readiness_score >= 0.5 AND readiness_score < 0.8, false)
      THEN 'NEEDS REVIEW' ELSE 'READY' END AS derived_readiness_status
  FROM fact_onboarding
), fact_claims AS (
  SELECT claim_id, accession_id_mock, clinic_id, clinic_region, payer_name_mock, plan_type,
    lower(test_category) AS test_category, owner_team, lower(eligibility_status) AS eligibility_status,
    lower(prior_auth_status) AS prior_auth_status, lower(documentation_status) AS documentation_status,
    lower(coding_status) AS coding_status, lower(modifier_status) AS modifier_status,
    lower(payer_rule_status) AS payer_rule_status, lower(timely_filing_status) AS timely_filing_status,
    lower(denial_risk_category) AS denial_risk_category, aging_bucket, days_since_service, data_completeness_score,
    estimated_revenue_at_risk_synthetic, upper(claim_readiness_status) AS claim_readiness_status,
    failed_rule_count, review_required_count, synthetic_only_flag
  FROM current_claims
), derived_claims AS (
  SELECT *, CASE
    WHEN coalesce(eligibility_status IN ('inactive', 'mismatch'), false) OR coalesce(prior_auth_status = 'missing', false)
         OR coalesce(coding_status IN ('missing', 'mismatch'), false) OR coalesce(payer_rule_status = 'fail', false)
         OR coalesce(timely_filing_status = 'expired', false) OR coalesce(failed_rule_count > 0, false) THEN 'BLOCKED'
    WHEN coalesce(eligibility_status = 'unverified', false)
         OR coalesce(documentation_status IN ('incomplete', 'stale'), false)
         OR coalesce(modifier_status IN ('missing', 'invalid'), false) OR coalesce(payer_rule_status = 'review', false)
         OR coalesce(timely_filing_status = 'at_risk', false) OR coalesce(review_required_count > 0, false)
         OR coalesce(NOT isnan(data_completeness_score) AND data_completeness_score < 0.85, false)
         OR coalesce(days_since_service > 45, false) THEN 'NEEDS REVIEW' ELSE 'READY' END
    AS derived_claim_readiness_status
  FROM fact_claims
)
"""

AUTHORIZATION_READINESS_FACT_SQL = STAGED_CURRENT_CTE + r"""
SELECT case_id, clinic_id, payer_type, diagnosis, medication, authorization_type, owner_team, missing_field_count,
  failed_blocker_count, review_required_count, confidence_band, data_completeness_score, days_to_ready,
  readiness_status, derived_readiness_status, readiness_status = derived_readiness_status AS readiness_status_consistent,
  synthetic_only_flag
FROM derived_cases
"""

ONBOARDING_READINESS_FACT_SQL = STAGED_CURRENT_CTE + r"""
SELECT provider_id, specialty, clinic_id, clinic_region, payer_name_mock, insurance_plan_type, onboarding_stage,
  blocker_category, owner_team, days_in_stage, days_in_stage > 30 AS is_aging, readiness_score, readiness_status,
  derived_readiness_status, readiness_status = derived_readiness_status AS readiness_status_consistent,
  synthetic_only_flag
FROM derived_onboarding
"""

CLAIM_READINESS_FACT_SQL = STAGED_CURRENT_CTE + r"""
SELECT claim_id, accession_id_mock, clinic_id, clinic_region, payer_name_mock, plan_type, test_category, owner_team,
  eligibility_status, prior_auth_status, documentation_status, coding_status, modifier_status, payer_rule_status,
  timely_filing_status, denial_risk_category, aging_bucket, days_since_service, data_completeness_score,
  estimated_revenue_at_risk_synthetic, claim_readiness_status, derived_claim_readiness_status,
  claim_readiness_status = derived_claim_readiness_status AS claim_status_consistent, synthetic_only_flag
FROM derived_claims
"""

RCM_CLIENT_REPORTING_MART_SQL = STAGED_CURRENT_CTE + r"""
SELECT payer_name_mock, clinic_id, count(*) AS claim_count,
  count(*) FILTER (WHERE claim_readiness_status = 'READY') / count(*) AS clean_claim_readiness_rate,
  count(*) FILTER (WHERE claim_readiness_status = 'BLOCKED') / count(*) AS blocked_claim_rate,
  count(*) FILTER (WHERE claim_readiness_status = 'NEEDS REVIEW') / count(*) AS needs_review_claim_rate,
  count(*) FILTER (WHERE denial_risk_category = 'high') / count(*) AS high_denial_risk_rate,
  count(*) FILTER (WHERE payer_rule_status = 'fail') / count(*) AS payer_rule_failure_rate,
  count(*) FILTER (WHERE prior_auth_status = 'missing') / count(*) AS authorization_missing_rate,
  count(*) FILTER (WHERE documentation_status IN ('incomplete', 'stale')) / count(*) AS documentation_missing_rate,
  count(*) FILTER (WHERE aging_bucket IN ('61-90', '90+')) AS aging_claims,
  CAST(sum(CAST(estimated_revenue_at_risk_synthetic AS DECIMAL(18, 2))) AS DOUBLE) AS revenue_at_risk_synthetic,
  avg(data_completeness_score) FILTER (WHERE NOT isnan(data_completeness_score)) AS avg_data_completeness,
  true AS synthetic_only_flag
FROM derived_claims GROUP BY ALL
"""

HEALTHOPS_CLIENT_REPORTING_MART_SQL = STAGED_CURRENT_CTE + r"""
, onb AS (
  SELECT clinic_id, payer_name_mock, count(*) AS provider_records,
    count(*) FILTER (WHERE readiness_status = 'READY') / count(*) AS onboarding_ready_rate,
    count(*) FILTER (WHERE readiness_status = 'BLOCKED') / count(*) AS onboarding_blocked_rate,
    avg(days_in_stage) AS avg_days_in_stage,
    count(*) FILTER (WHERE days_in_stage > 30) / count(*) AS aging_task_rate
  FROM derived_onboarding GROUP BY ALL
), pa AS (
  SELECT clinic_id, count(*) AS pa_cases,
    count(*) FILTER (WHERE readiness_status = 'READY') / count(*) AS pa_ready_rate,
    count(*) FILTER (WHERE readiness_status = 'BLOCKED') / count(*) AS pa_blocked_rate,
    count(*) FILTER (WHERE readiness_status = 'NEEDS REVIEW') / count(*) AS pa_needs_review_rate,
    avg(data_completeness_score) FILTER (WHERE NOT isnan(data_completeness_score)) AS pa_avg_completeness
  FROM derived_cases GROUP BY ALL
)
SELECT onb.*, pa.pa_cases, pa.pa_ready_rate, pa.pa_blocked_rate, pa.pa_needs_review_rate, pa.pa_avg_completeness,
  true AS synthetic_only_flag
FROM onb LEFT JOIN pa USING (clinic_id)
"""

STATUS_DRIFT_REPORT_SQL = STAGED_CURRENT_CTE + r"""
SELECT workflow, clinic_id, stored_status, derived_status, count(*) AS records FROM (
  SELECT 'prior_auth' AS workflow, clinic_id, readiness_status AS stored_status,
         derived_readiness_status AS derived_status FROM derived_cases WHERE readiness_status <> derived_readiness_status
  UNION ALL
  SELECT 'onboarding', clinic_id, readiness_status, derived_readiness_status FROM derived_onboarding
  WHERE readiness_status <> derived_readiness_status
  UNION ALL
  SELECT 'claims', clinic_id, claim_readiness_status, derived_claim_readiness_status FROM derived_claims
  WHERE claim_readiness_status <> derived_claim_readiness_status
) GROUP BY ALL
"""

ONBOARDING_RULE_DIVERGENCE_SQL = r"""
WITH app AS (""" + EVALUATE_ONBOARDING_SQL + r"""),
wh AS (""" + ONBOARDING_READINESS_FACT_SQL + r""")
SELECT app.provider_id, app.status AS app_status, wh.derived_readiness_status AS warehouse_status
FROM app JOIN wh USING (provider_id) WHERE app.status <> wh.derived_readiness_status
"""

CLAIMS_INGEST_SQL = r"""
SELECT claim_id, accession_id_mock, lab_order_id_mock, clinic_id, clinic_region, payer_name_mock, plan_type,
  lower(test_category) AS test_category, procedure_code_mock, diagnosis_code_mock, ordering_provider_specialty,
  lower(eligibility_status) AS eligibility_status, lower(prior_auth_status) AS prior_auth_status,
  lower(documentation_status) AS documentation_status, lower(coding_status) AS coding_status,
  lower(modifier_status) AS modifier_status, lower(payer_rule_status) AS payer_rule_status,
  lower(timely_filing_status) AS timely_filing_status, upper(claim_readiness_status) AS claim_readiness_status,
  lower(denial_risk_category) AS denial_risk_category, missing_field_count, failed_rule_count, review_required_count,
  days_since_service, aging_bucket, owner_team, estimated_revenue_at_risk_synthetic, data_completeness_score,
  synthetic_only_flag, extracted_at
FROM lab_claims WHERE claim_id IS NOT NULL
"""

AUTHORIZATION_INGEST_SQL = r"""
SELECT case_id, clinic_id, lower(payer_type) AS payer_type, lower(diagnosis) AS diagnosis,
  lower(medication) AS medication, lower(authorization_type) AS authorization_type,
  upper(readiness_status) AS readiness_status, missing_field_count, failed_blocker_count, review_required_count,
  lower(confidence_band) AS confidence_band, days_to_ready, data_completeness_score,
  lower(top_missing_field) AS top_missing_field, owner_team, synthetic_only_flag, extracted_at
FROM authorization_cases WHERE case_id IS NOT NULL
"""

ONBOARDING_INGEST_SQL = r"""
SELECT provider_id, provider_name_mock, specialty, clinic_id, clinic_region, payer_name_mock, insurance_plan_type,
  lower(credentialing_status) AS credentialing_status, lower(contract_status) AS contract_status,
  lower(directory_status) AS directory_status, lower(enrollment_status) AS enrollment_status,
  lower(documentation_status) AS documentation_status, lower(caqh_status) AS caqh_status,
  lower(npi_status) AS npi_status, lower(license_status) AS license_status,
  lower(effective_date_status) AS effective_date_status, lower(onboarding_stage) AS onboarding_stage,
  lower(blocker_category) AS blocker_category, days_in_stage, lower(owner_team) AS owner_team,
  upper(readiness_status) AS readiness_status, readiness_score, synthetic_only_flag, extracted_at
FROM provider_onboarding WHERE provider_id IS NOT NULL
"""

CLAIMS_CURRENT_MERGE_SQL = CLAIMS_INGEST_SQL + r"""
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY extracted_at DESC) = 1
"""

AUTHORIZATION_CURRENT_MERGE_SQL = AUTHORIZATION_INGEST_SQL + r"""
QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY extracted_at DESC) = 1
"""

ONBOARDING_CURRENT_MERGE_SQL = ONBOARDING_INGEST_SQL + r"""
QUALIFY row_number() OVER (PARTITION BY provider_id ORDER BY extracted_at DESC) = 1
"""
