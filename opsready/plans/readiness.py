"""Row-level readiness jobs over the current version of each record."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsready.operators import authorization as pa
from opsready.operators import claims as cl
from opsready.operators import onboarding as ob
from opsready.operators.rules import explanation
from opsready.sources.current import current_records, latest_versions
from opsready.sources.schemas import TABLES
from opsready.sources.tables import ARRIVAL_COLUMNS, read_table

PA_RULE_INPUTS = ("failed_blocker_count", "missing_field_count", "review_required_count",
                  "data_completeness_score", "confidence_band", "top_missing_field")
ONB_RULE_INPUTS = ob.ONBOARDING_STATUS_COLUMNS + ("owner_team", "days_in_stage", "readiness_score")
CLAIM_RULE_INPUTS = cl.CLAIM_STATUS_COLUMNS + ("failed_rule_count", "review_required_count",
                                               "data_completeness_score", "days_since_service")


def current_cases(spark, base_dir, columns=None) -> DataFrame:
    return current_records(spark, base_dir, "authorization_cases", columns)


def current_onboarding(spark, base_dir, columns=None) -> DataFrame:
    return current_records(spark, base_dir, "provider_onboarding", columns)


def current_claims(spark, base_dir, columns=None) -> DataFrame:
    return current_records(spark, base_dir, "lab_claims", columns)


def evaluate_authorization(spark: SparkSession, base_dir: str) -> DataFrame:
    return pa.evaluate_authorization(current_cases(spark, base_dir, PA_RULE_INPUTS))


def evaluate_onboarding(spark: SparkSession, base_dir: str) -> DataFrame:
    return ob.evaluate_onboarding(current_onboarding(spark, base_dir, ONB_RULE_INPUTS))


def evaluate_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    return cl.evaluate_claims(current_claims(spark, base_dir, CLAIM_RULE_INPUTS))


def explain_authorization(spark: SparkSession, base_dir: str) -> DataFrame:
    return pa.explain_authorization(current_cases(spark, base_dir, PA_RULE_INPUTS))


def explain_onboarding(spark: SparkSession, base_dir: str) -> DataFrame:
    return ob.explain_onboarding(current_onboarding(spark, base_dir, ONB_RULE_INPUTS))


def explain_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    return cl.explain_claims(current_claims(spark, base_dir, CLAIM_RULE_INPUTS))


def authorization_path_to_ready(spark: SparkSession, base_dir: str) -> DataFrame:
    return pa.authorization_path_to_ready(current_cases(spark, base_dir, PA_RULE_INPUTS))


def readiness_status_only(spark: SparkSession, base_dir: str) -> DataFrame:
    """The evaluated label of every current record in the three workflows."""
    a = evaluate_authorization(spark, base_dir).select(
        F.lit("prior_auth").alias("workflow"), F.col("case_id").alias("record_id"), "status")
    o = evaluate_onboarding(spark, base_dir).select(
        F.lit("onboarding").alias("workflow"), F.col("provider_id").alias("record_id"), "status")
    c = evaluate_claims(spark, base_dir).select(
        F.lit("claims").alias("workflow"), F.col("claim_id").alias("record_id"), "status")
    return a.unionByName(o).unionByName(c)


def aging_bucket(spark: SparkSession, base_dir: str) -> DataFrame:
    return cl.aging_bucket(current_claims(spark, base_dir, ("days_since_service",)))


def claim_revenue_at_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    return cl.claim_revenue_at_risk(current_claims(spark, base_dir, CLAIM_RULE_INPUTS + ("test_category",)))


def claim_issue_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return cl.claim_issue_counts(current_claims(
        spark, base_dir, ("coding_status", "prior_auth_status", "modifier_status", "documentation_status",
                          "payer_rule_status")))


def onboarding_score(spark: SparkSession, base_dir: str) -> DataFrame:
    return ob.onboarding_score(current_onboarding(spark, base_dir, ob.ONBOARDING_STATUS_COLUMNS))


def coerce_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    cols = cl.CLAIM_STATUS_COLUMNS + ("review_required_count", "failed_rule_count", "days_since_service",
                                      "data_completeness_score")
    return cl.coerce_fields(current_claims(spark, base_dir, cols)).select("claim_id", *cols)


def record_drilldown(spark: SparkSession, base_dir: str, ids=None) -> DataFrame:
    """Cases and claims whose id is in ``ids`` (every current record when
    ``ids`` is None), with stored status, evaluated status and explanation.

    The id filter is applied before the version selection, so it reaches the
    Parquet scan as a pushed ``In`` filter."""
    cases = _current_where(spark, base_dir, "authorization_cases", ids, PA_RULE_INPUTS + ("readiness_status",))
    claims = _current_where(spark, base_dir, "lab_claims", ids, CLAIM_RULE_INPUTS + ("claim_readiness_status",))
    cases, ea = pa.authorization_evaluation(cases)
    claims, ec = cl.claim_evaluation(claims)
    a = cases.select(F.lit("prior_auth").alias("workflow"), F.col("case_id").alias("record_id"),
                     F.col("readiness_status").alias("stored_status"), ea["status"].alias("evaluated_status"),
                     explanation(ea["status"], ea["blockers"], ea["review_reasons"]).alias("explanation"))
    c = claims.select(F.lit("claims").alias("workflow"), F.col("claim_id").alias("record_id"),
                      F.col("claim_readiness_status").alias("stored_status"),
                      ec["status"].alias("evaluated_status"),
                      explanation(ec["status"], ec["blockers"], ec["review_reasons"]).alias("explanation"))
    return a.unionByName(c)


def _current_where(spark, base_dir, name, ids, columns):
    _, key, ts = TABLES[name]
    df = read_table(spark, base_dir, name, arrival=True)
    if ids is not None:
        df = df.where(F.col(key).isin([i for i in ids if i is not None]))
    return latest_versions(df.select(key, *columns, ts, *ARRIVAL_COLUMNS), key, ts)


# Reference SQL (DuckDB) over the raw tables registered as views under their
# names; tests compare the jobs above with it.  Current records keep, per id,
# the row with the latest extracted_at.
CURRENT_RECORDS_CTE = r"""
WITH current_claims AS (
  SELECT * FROM lab_claims WHERE claim_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY extracted_at DESC) = 1
), current_cases AS (
  SELECT * FROM authorization_cases WHERE case_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY extracted_at DESC) = 1
), current_onboarding AS (
  SELECT * FROM provider_onboarding WHERE provider_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY provider_id ORDER BY extracted_at DESC) = 1
)
"""

AGING_BUCKET_SQL = CURRENT_RECORDS_CTE + r"""
SELECT claim_id, days_since_service,
  CASE WHEN days_since_service IS NULL OR days_since_service <= 30 THEN '0-30'
       WHEN days_since_service <= 60 THEN '31-60'
       WHEN days_since_service <= 90 THEN '61-90' ELSE '90+' END AS bucket
FROM current_claims
"""

CLAIM_ISSUE_COUNTS_SQL = CURRENT_RECORDS_CTE + r"""
SELECT claim_id,
  CAST((coalesce(lower(trim(coding_status, ' ' || chr(9))) = 'missing', false))::int
     + (coalesce(lower(trim(prior_auth_status, ' ' || chr(9))) = 'missing', false))::int
     + (coalesce(lower(trim(modifier_status, ' ' || chr(9))) = 'missing', false))::int
     + (coalesce(lower(trim(documentation_status, ' ' || chr(9))) = 'incomplete', false))::int AS INTEGER)
     AS missing_field_count,
  CAST(coalesce(lower(trim(payer_rule_status, ' ' || chr(9))) = 'fail', false) AS INTEGER) AS failed_rule_count
FROM current_claims
"""

ONBOARDING_SCORE_SQL = CURRENT_RECORDS_CTE + r"""
, good AS (
  SELECT provider_id, CAST(
      list_count(list_filter([credentialing_status, contract_status, directory_status, enrollment_status,
                              documentation_status, caqh_status, npi_status, license_status, effective_date_status],
        lambda x: lower(trim(x, ' ' || chr(9))) IN ('complete', 'active', 'updated', 'enrolled', 'current',
                                               'verified', 'set'))) AS INTEGER) AS good_statuses
  FROM current_onboarding)
SELECT provider_id, good_statuses, round(greatest(0.2, least(1.0, good_statuses / 9.0)), 2) AS score FROM good
"""

EVALUATE_CLAIMS_SQL = CURRENT_RECORDS_CTE + r"""
, c AS (
  SELECT claim_id,
    lower(trim(eligibility_status, ' ' || chr(9))) AS el, lower(trim(prior_auth_status, ' ' || chr(9))) AS pa,
    lower(trim(documentation_status, ' ' || chr(9))) AS doc, lower(trim(coding_status, ' ' || chr(9))) AS cod,
    lower(trim(modifier_status, ' ' || chr(9))) AS md, lower(trim(payer_rule_status, ' ' || chr(9))) AS pr,
    lower(trim(timely_filing_status, ' ' || chr(9))) AS tf,
    coalesce(failed_rule_count, 0) AS fr, coalesce(review_required_count, 0) AS rr,
    coalesce(data_completeness_score, 1.0) AS sc, coalesce(days_since_service, 0) AS dd
  FROM current_claims
), f AS (
  SELECT *,
    coalesce(el IN ('inactive', 'mismatch'), false) AS b1, coalesce(pa = 'missing', false) AS b2,
    coalesce(cod IN ('missing', 'mismatch'), false) AS b3, coalesce(pr = 'fail', false) AS b4,
    coalesce(tf = 'expired', false) AS b5,
    coalesce(el = 'unverified', false) AS r1, coalesce(doc IN ('incomplete', 'stale'), false) AS r2,
    coalesce(md IN ('missing', 'invalid'), false) AS r3, coalesce(pr = 'review', false) AS r4,
    coalesce(tf = 'at_risk', false) AS r5, rr > 0 AS r6, (NOT isnan(sc) AND sc < 0.85) AS r7, dd > 45 AS r8
  FROM c
), g AS (
  SELECT *, (fr > 0 AND NOT (b1 OR b2 OR b3 OR b4 OR b5)) AS b6 FROM f
), h AS (
  SELECT *,
    list_filter([CASE WHEN b1 THEN 'eligibility mismatch' END, CASE WHEN b2 THEN 'missing prior authorization' END,
                 CASE WHEN b3 THEN 'procedure / diagnosis mismatch' END,
                 CASE WHEN b4 THEN 'payer-specific rule failed' END, CASE WHEN b5 THEN 'timely filing risk' END,
                 CASE WHEN b6 THEN 'payer-style rule failed' END], lambda x: x IS NOT NULL) AS blockers,
    list_filter([CASE WHEN r1 THEN 'eligibility unverified' END, CASE WHEN r2 THEN 'payer documentation incomplete' END,
                 CASE WHEN r3 THEN 'modifier required' END, CASE WHEN r4 THEN 'payer rule needs review' END,
                 CASE WHEN r5 THEN 'timely filing at risk' END,
                 CASE WHEN r6 THEN CAST(rr AS VARCHAR) || ' field(s) flagged for review' END,
                 CASE WHEN r7 THEN 'data completeness ' || CAST(CAST(round_even(sc * 100, 0) AS BIGINT) AS VARCHAR)
                                   || '% below 85%' END,
                 CASE WHEN r8 THEN 'claim aging (' || CAST(dd AS VARCHAR) || ' days since service)' END],
                lambda x: x IS NOT NULL) AS reviews
  FROM g
)
SELECT claim_id,
  CASE WHEN len(blockers) > 0 THEN 'BLOCKED' WHEN len(reviews) > 0 THEN 'NEEDS REVIEW' ELSE 'READY' END AS status,
  blockers,
  CASE WHEN len(blockers) > 0 THEN []::VARCHAR[] ELSE reviews END AS review_reasons,
  CASE WHEN len(blockers) > 0 THEN replace(blockers[1], 'payer-style rule failed', 'payer-specific rule failed')
       WHEN len(reviews) > 0 THEN reviews[1] END AS primary_category,
  CASE WHEN len(blockers) > 0 THEN 'high' WHEN len(reviews) > 0 THEN 'medium' ELSE 'low' END AS denial_risk
FROM h
"""

EVALUATE_AUTHORIZATION_SQL = CURRENT_RECORDS_CTE + r"""
, c AS (
  SELECT case_id, coalesce(failed_blocker_count, 0) AS fb, coalesce(missing_field_count, 0) AS mf,
    coalesce(review_required_count, 0) AS rr, coalesce(data_completeness_score, 0.0) AS sc,
    lower(trim(confidence_band, ' ' || chr(9))) AS band, trim(top_missing_field, ' ' || chr(9)) AS tmf
  FROM current_cases
), h AS (
  SELECT *,
    list_filter([CASE WHEN fb > 0 THEN CAST(fb AS VARCHAR) || ' payer-style blocker(s) failed' END,
                 CASE WHEN mf > 0 AND tmf IN ('diagnosis', 'medication', 'authorization_type',
                                              'disease_activity_evidence', 'provider_specialty')
                      THEN 'critical field missing: ' || tmf END], lambda x: x IS NOT NULL) AS blockers,
    list_filter([CASE WHEN band IN ('low', 'medium') THEN band || ' extraction confidence' END,
                 CASE WHEN rr > 0 THEN CAST(rr AS VARCHAR) || ' field(s) flagged for review' END,
                 CASE WHEN NOT isnan(sc) AND sc < 0.85
                      THEN 'data completeness ' || CAST(CAST(round_even(sc * 100, 0) AS BIGINT) AS VARCHAR)
                           || '% below 85%' END], lambda x: x IS NOT NULL) AS reviews
  FROM c
)
SELECT case_id,
  CASE WHEN len(blockers) > 0 THEN 'BLOCKED' WHEN len(reviews) > 0 THEN 'NEEDS REVIEW' ELSE 'READY' END AS status,
  blockers,
  CASE WHEN len(blockers) > 0 THEN []::VARCHAR[] ELSE reviews END AS review_reasons,
  CASE WHEN mf > 0 AND tmf IS NOT NULL AND tmf <> '' THEN [tmf] ELSE []::VARCHAR[] END AS missing_fields
FROM h
"""

CLAIM_REVENUE_AT_RISK_SQL = CURRENT_RECORDS_CTE + r"""
, e AS (""" + EVALUATE_CLAIMS_SQL.replace(CURRENT_RECORDS_CTE, "").replace(", c AS (", "WITH c AS (", 1) + r""")
SELECT cc.claim_id,
  CAST(printf('%.2f',
    CASE lower(trim(cc.test_category, ' ' || chr(9)))
      WHEN 'molecular_diagnostics' THEN 850.0 WHEN 'clinical_chemistry' THEN 120.0 WHEN 'hematology' THEN 95.0
      WHEN 'anatomic_pathology' THEN 410.0 WHEN 'microbiology' THEN 180.0 WHEN 'genetic_testing' THEN 1200.0 END
    * CASE e.denial_risk WHEN 'high' THEN 0.9 WHEN 'medium' THEN 0.4 ELSE 0.0 END
    * (1.0 + least(CAST(coalesce(cc.days_since_service, 0) AS DOUBLE), 120.0) / 120.0)) AS DOUBLE) AS revenue_at_risk
FROM current_claims cc JOIN e USING (claim_id)
"""

EXPLAIN_CLAIMS_SQL = r"""
WITH evaluated AS (""" + EVALUATE_CLAIMS_SQL + r""")
SELECT claim_id, status,
  CASE status WHEN 'READY' THEN 'READY — all readiness checks pass'
              WHEN 'BLOCKED' THEN status || ' — ' || array_to_string(blockers, '; ')
              ELSE status || ' — ' || array_to_string(review_reasons, '; ') END AS explanation
FROM evaluated
"""

EXPLAIN_AUTHORIZATION_SQL = r"""
WITH evaluated AS (""" + EVALUATE_AUTHORIZATION_SQL + r""")
SELECT case_id, status,
  CASE status WHEN 'READY' THEN 'READY — all readiness checks pass'
              WHEN 'BLOCKED' THEN status || ' — ' || array_to_string(blockers, '; ')
              ELSE status || ' — ' || array_to_string(review_reasons, '; ') END AS explanation
FROM evaluated
"""

EVALUATE_ONBOARDING_SQL = CURRENT_RECORDS_CTE + r"""
, c AS (
  SELECT provider_id,
    lower(trim(credentialing_status, ' ' || chr(9))) AS cred, lower(trim(contract_status, ' ' || chr(9))) AS con,
    lower(trim(directory_status, ' ' || chr(9))) AS dir, lower(trim(enrollment_status, ' ' || chr(9))) AS enr,
    lower(trim(documentation_status, ' ' || chr(9))) AS doc, lower(trim(caqh_status, ' ' || chr(9))) AS caqh,
    lower(trim(npi_status, ' ' || chr(9))) AS npi, lower(trim(license_status, ' ' || chr(9))) AS lic,
    lower(trim(effective_date_status, ' ' || chr(9))) AS eff, lower(trim(owner_team, ' ' || chr(9))) AS owner,
    coalesce(days_in_stage, 0) AS dd, coalesce(readiness_score, 1.0) AS sc
  FROM current_onboarding
), h AS (
  SELECT *,
    list_filter([CASE WHEN cred = 'missing' THEN 'missing credentialing packet' END,
                 CASE WHEN con = 'not_active' THEN 'payer contract not active' END,
                 CASE WHEN lic IN ('missing', 'expired') THEN 'missing state license verification' END,
                 CASE WHEN npi IN ('missing', 'mismatch') THEN 'NPI mismatch' END,
                 CASE WHEN eff = 'missing' THEN 'effective date missing' END,
                 CASE WHEN dir = 'not_updated' THEN 'provider directory not updated' END,
                 CASE WHEN enr = 'not_enrolled' THEN 'enrollment incomplete' END], lambda x: x IS NOT NULL) AS blockers,
    list_filter([CASE WHEN caqh = 'stale' THEN 'CAQH attestation stale' END,
                 CASE WHEN doc = 'incomplete' THEN 'documentation incomplete' END,
                 CASE WHEN dd > 30 THEN 'aging onboarding task (' || CAST(dd AS VARCHAR) || ' days in stage)' END,
                 CASE WHEN owner IS NULL OR owner IN ('', 'unassigned', 'none', 'n/a')
                      THEN 'owner/team not assigned' END,
                 CASE WHEN cred IN ('in_progress', 'pending') THEN 'credentialing status in progress' END,
                 CASE WHEN con IN ('in_progress', 'pending') THEN 'contract status in progress' END,
                 CASE WHEN enr IN ('in_progress', 'pending') THEN 'enrollment status in progress' END,
                 CASE WHEN NOT isnan(sc) AND sc >= 0.5 AND sc < 0.8
                      THEN 'medium readiness score (' || printf('%.2f', sc) || ')' END],
                lambda x: x IS NOT NULL) AS reviews
  FROM c
)
SELECT provider_id,
  CASE WHEN len(blockers) > 0 THEN 'BLOCKED' WHEN len(reviews) > 0 THEN 'NEEDS REVIEW' ELSE 'READY' END AS status,
  blockers,
  CASE WHEN len(blockers) > 0 THEN []::VARCHAR[] ELSE reviews END AS review_reasons,
  CASE WHEN len(blockers) > 0 THEN blockers[1]
       WHEN len(reviews) > 0 THEN CASE WHEN dd > 30 THEN 'aging onboarding task' ELSE 'review required' END
  END AS category
FROM h
"""

READINESS_STATUS_ONLY_SQL = r"""
WITH ea AS (""" + EVALUATE_AUTHORIZATION_SQL + r"""),
eo AS (""" + EVALUATE_ONBOARDING_SQL + r"""),
ec AS (""" + EVALUATE_CLAIMS_SQL + r""")
SELECT 'prior_auth' AS workflow, case_id AS record_id, status FROM ea
UNION ALL SELECT 'onboarding', provider_id, status FROM eo
UNION ALL SELECT 'claims', claim_id, status FROM ec
"""

AUTHORIZATION_PATH_TO_READY_SQL = r"""
WITH evaluated AS (""" + EVALUATE_AUTHORIZATION_SQL + r"""),
steps AS (
  SELECT case_id,
    CASE status WHEN 'BLOCKED' THEN list_transform(blockers, lambda b: 'Resolve blocker: ' || b)
                WHEN 'NEEDS REVIEW' THEN list_transform(review_reasons, lambda r: 'Clear review item: ' || r)
                ELSE ['No action needed — case is READY'] END AS s
  FROM evaluated
)
SELECT case_id, CAST(generate_subscripts(s, 1) AS INTEGER) AS step_no, unnest(s) AS step FROM steps
"""

COERCE_FIELDS_SQL = CURRENT_RECORDS_CTE + r"""
SELECT claim_id,
  lower(trim(eligibility_status, ' ' || chr(9))) AS eligibility_status,
  lower(trim(prior_auth_status, ' ' || chr(9))) AS prior_auth_status,
  lower(trim(documentation_status, ' ' || chr(9))) AS documentation_status,
  lower(trim(coding_status, ' ' || chr(9))) AS coding_status,
  lower(trim(modifier_status, ' ' || chr(9))) AS modifier_status,
  lower(trim(payer_rule_status, ' ' || chr(9))) AS payer_rule_status,
  lower(trim(timely_filing_status, ' ' || chr(9))) AS timely_filing_status,
  coalesce(review_required_count, 0) AS review_required_count, coalesce(failed_rule_count, 0) AS failed_rule_count,
  coalesce(days_since_service, 0) AS days_since_service, coalesce(data_completeness_score, 1.0) AS data_completeness_score
FROM current_claims
"""

RECORD_DRILLDOWN_SQL = r"""
WITH ea AS (""" + EXPLAIN_AUTHORIZATION_SQL + r"""),
ec AS (""" + EXPLAIN_CLAIMS_SQL + r"""),
""" + CURRENT_RECORDS_CTE.replace("WITH current_claims", "current_claims", 1) + r"""
SELECT 'prior_auth' AS workflow, c.case_id AS record_id, c.readiness_status AS stored_status,
  ea.status AS evaluated_status, ea.explanation FROM current_cases c JOIN ea USING (case_id)
UNION ALL
SELECT 'claims', c.claim_id, c.claim_readiness_status, ec.status, ec.explanation
FROM current_claims c JOIN ec USING (claim_id)
"""
