"""Data-quality jobs: check suites on the raw extracts, duplicate profiles,
plausibility of stored labels and status-mix bands."""

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsready import BLOCKED, NEEDS_REVIEW, READY, STATES
from opsready.functions import is_unassigned
from opsready.operators import quality as dq
from opsready.plans.metrics import status_rates
from opsready.plans.readiness import CURRENT_RECORDS_CTE, current_cases, current_claims, current_onboarding
from opsready.sources.storage import write_table
from opsready.sources.tables import read_table, table_path


def quality_suite(spark: SparkSession, base_dir: str, table: str, name: str) -> DataFrame:
    """Run a table's checks on the raw extract, write them, then append the
    verdict from the written rows (so the checks run once).  The extract is read
    with the columns it has, so that absent and undeclared ones are noticed."""
    extract = spark.read.parquet(table_path(base_dir, table))
    checks = write_table(dq.run_suite(extract, table), spark,
                         os.path.join("quality_checks_detail", name), base_dir)
    return write_table(dq.with_verdict(checks), spark, name, base_dir).orderBy("position")


def claims_quality_suite(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality_suite(spark, base_dir, "lab_claims", "claims_quality_suite")


def authorization_quality_suite(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality_suite(spark, base_dir, "authorization_cases", "authorization_quality_suite")


def onboarding_quality_suite(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality_suite(spark, base_dir, "provider_onboarding", "onboarding_quality_suite")


def dq_duplicate_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    profiled = [("authorization_cases", ("case_id",)), ("provider_onboarding", ("provider_id",)),
                ("lab_claims", ("claim_id", "accession_id_mock")), ("case_payloads", ("doc_id",))]
    out = None
    for table, columns in profiled:
        part = dq.duplicate_profile(read_table(spark, base_dir, table), table, columns)
        out = part if out is None else out.unionByName(part)
    return out


def _gt(a: Column, b: Column) -> Column:
    return F.coalesce(a > b, F.lit(False))


def _state_mean(col: str, state: str, status: str) -> Column:
    """Mean over the rows in ``state``, skipping NaN; NULL when there is no value."""
    value = F.col(col).cast("double")
    return F.avg(F.when((F.col(status) == state) & ~F.isnan(value), value))


def _assertions(df: DataFrame, pairs) -> DataFrame:
    return df.agg(F.array(*[F.struct(F.lit(n).alias("assertion"), p.alias("passed")) for n, p in pairs])
                  .alias("_a")).select(F.inline("_a"))


def _claim_assertions(claims: DataFrame) -> DataFrame:
    """Assertions on claims (status, clinic_id ...), from sums per clinic that are added up, so that claims are read once."""
    status, revenue = F.col("status"), F.col("estimated_revenue_at_risk_synthetic")
    sums = []
    for state in STATES:
        sums.append(F.count_if(status == state).alias(f"{state} records"))
        for name in ("days_since_service", "estimated_revenue_at_risk_synthetic"):
            value = F.when((status == state) & ~F.isnan(F.col(name).cast("double")), F.col(name).cast("double"))
            sums += [F.sum(value).alias(f"{state} {name}"), F.count(value).alias(f"{state} {name} values")]
    clinics = claims.groupBy("clinic_id").agg(
        (F.count_if(status == BLOCKED) / F.count(F.lit(1))).alias("blocked_share"), F.count_if(revenue < 0).alias("negative"),
        F.count_if((status == BLOCKED) & is_unassigned("owner_team")).alias("without_owner"), *sums)

    def total(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0))

    def mean(name: str, state: str) -> Column:
        return F.try_divide(F.sum(f"{state} {name}"), F.sum(f"{state} {name} values"))
    days, money = "days_since_service", "estimated_revenue_at_risk_synthetic"
    return _assertions(clinics, [
        ("claims_blocked_older", _gt(mean(days, BLOCKED), mean(days, READY))),
        ("claims_review_older", _gt(mean(days, NEEDS_REVIEW), mean(days, READY))),
        ("revenue_non_negative", total("negative") == 0),
        ("revenue_ready_zero", total(f"{READY} {money}") == 0),
        ("revenue_open_positive", (total(f"{BLOCKED} {money}") > 0) & (total(f"{NEEDS_REVIEW} {money}") > 0)),
        ("revenue_blocked_above_review", _gt(mean(money, BLOCKED), mean(money, NEEDS_REVIEW))),
        ("all_states_claims", (total(f"{READY} records") > 0) & (total(f"{NEEDS_REVIEW} records") > 0) & (total(f"{BLOCKED} records") > 0)),
        ("blocked_have_owner_claims", total("without_owner") == 0),
        ("claim_blocked_rate_spread", _gt(F.max("blocked_share") - F.min("blocked_share"), F.lit(0.05))),
    ])


def dq_plausibility_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per plausibility assertion on current stored labels."""
    s = "status"
    cases = current_cases(spark, base_dir, ("readiness_status", "failed_blocker_count", "data_completeness_score",
                                            "owner_team")).withColumnRenamed("readiness_status", s)
    onb = current_onboarding(spark, base_dir, ("readiness_status", "days_in_stage", "owner_team")) \
        .withColumnRenamed("readiness_status", s)
    claims = current_claims(spark, base_dir, ("claim_readiness_status", "days_since_service", "owner_team",
                                              "clinic_id", "estimated_revenue_at_risk_synthetic")) \
        .withColumnRenamed("claim_readiness_status", s)
    def states_present():
        return ((F.count_if(F.col(s) == "READY") > 0) & (F.count_if(F.col(s) == "NEEDS REVIEW") > 0)
                & (F.count_if(F.col(s) == "BLOCKED") > 0))

    def owners_present():
        return F.count_if(F.coalesce(F.col(s) == "BLOCKED", F.lit(False)) & is_unassigned("owner_team")) == 0

    parts = [
        _assertions(cases, [
            ("pa_blocked_more_failed", _gt(_state_mean("failed_blocker_count", "BLOCKED", s),
                                           _state_mean("failed_blocker_count", "READY", s))),
            ("pa_blocked_not_more_complete", F.coalesce(
                _state_mean("data_completeness_score", "BLOCKED", s)
                <= _state_mean("data_completeness_score", "READY", s), F.lit(False))),
            ("pa_ready_no_failed", F.count_if(F.coalesce((F.col(s) == "READY") & (F.col("failed_blocker_count") > 0),
                                                         F.lit(False))) == 0),
            ("all_states_prior_auth", states_present()),
            ("blocked_have_owner_prior_auth", owners_present()),
        ]),
        _assertions(onb, [
            ("onboarding_blocked_older", _gt(_state_mean("days_in_stage", "BLOCKED", s),
                                             _state_mean("days_in_stage", "READY", s))),
            ("all_states_onboarding", states_present()),
            ("blocked_have_owner_onboarding", owners_present()),
        ]),
        _claim_assertions(claims),
    ]
    return reduce(DataFrame.unionByName, parts)


def dq_status_mix_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    return dq.status_mix_bands(status_rates(spark, base_dir))


# Workflow -> current records, id and status columns, score column, and columns that may not be negative.
EXCEPTION_INPUTS = {
    "prior_auth": (current_cases, "case_id", "readiness_status", "data_completeness_score",
                   ("days_to_ready", "missing_field_count", "failed_blocker_count", "review_required_count")),
    "onboarding": (current_onboarding, "provider_id", "readiness_status", "readiness_score", ("days_in_stage",)),
    "claims": (current_claims, "claim_id", "claim_readiness_status", "data_completeness_score",
               ("days_since_service", "missing_field_count", "failed_rule_count", "review_required_count",
                "estimated_revenue_at_risk_synthetic")),
}


def data_quality_exceptions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current records behind failed quality checks: one row per record and check it breaks, for teams to correct."""
    parts = []
    for workflow, (current, key, status, score, amounts) in EXCEPTION_INPUTS.items():
        columns = ("clinic_id", status, score, *amounts, "owner_team", "synthetic_only_flag")
        rows = current(spark, base_dir, columns + (("accession_id_mock",) if workflow == "claims" else ()))
        broken = {
            "valid_readiness_status": ~F.coalesce(F.col(status).isin(*STATES), F.lit(False)),
            "non_negative_numeric_fields": F.greatest(*((F.coalesce(F.col(c), F.lit(0)) < 0) for c in amounts), F.lit(False)),
            "score_between_0_and_1": ~F.isnan(score) & ~F.col(score).between(0, 1),
            "synthetic_only_flag_true": ~F.coalesce("synthetic_only_flag", F.lit(False)),
        }
        if workflow != "onboarding":
            broken["owner_present_for_blocked"] = (F.col(status) == BLOCKED) & is_unassigned("owner_team")
        if workflow == "claims":
            shared = rows.groupBy("accession_id_mock").agg(F.count(F.lit(1)).alias("claims")).where("claims > 1")
            rows = rows.join(shared, "accession_id_mock", "left")
            broken["no_duplicate_accession_id_mock"] = F.col("claims").isNotNull()
        checks = F.array(*(F.when(is_broken, check) for check, is_broken in broken.items()))
        parts.append(rows.select(F.lit(workflow).alias("workflow"), F.col(key).alias("record_id"), F.explode(checks).alias("check"), "clinic_id"))
    return reduce(DataFrame.unionAll, parts).where(F.col("check").isNotNull())


# Reference SQL (DuckDB) for the duplicate profile; tests compare with it.
DQ_DUPLICATE_IDS_SQL = r"""
WITH ids AS (
  SELECT 'authorization_cases' AS table_name, 'case_id' AS id_column, case_id AS id,
         md5(CAST(t AS VARCHAR)) AS row_hash FROM authorization_cases t
  UNION ALL SELECT 'provider_onboarding', 'provider_id', provider_id, md5(CAST(t AS VARCHAR)) FROM provider_onboarding t
  UNION ALL SELECT 'lab_claims', 'claim_id', claim_id, md5(CAST(t AS VARCHAR)) FROM lab_claims t
  UNION ALL SELECT 'lab_claims', 'accession_id_mock', accession_id_mock, md5(CAST(t AS VARCHAR)) FROM lab_claims t
  UNION ALL SELECT 'case_payloads', 'doc_id', CAST(doc_id AS VARCHAR), md5(CAST(t AS VARCHAR)) FROM case_payloads t
), per_id AS (
  SELECT table_name, id_column, id, count(*) AS n FROM ids GROUP BY ALL
), rows AS (
  SELECT table_name, id_column, count(*) AS copies FROM ids GROUP BY table_name, id_column, row_hash
)
SELECT p.table_name, p.id_column, CAST(sum(n) AS BIGINT) AS rows, CAST(sum(n - 1) AS BIGINT) AS extra_rows,
  CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicated_ids,
  CAST(any_value(r.repeats) AS BIGINT) AS exact_repeat_rows
FROM per_id p JOIN (SELECT table_name, id_column, sum(copies - 1) AS repeats FROM rows GROUP BY ALL) r
  USING (table_name, id_column)
GROUP BY ALL
"""

DATA_QUALITY_EXCEPTIONS_SQL = CURRENT_RECORDS_CTE + r"""
, faults AS (
  SELECT 'prior_auth' AS workflow, case_id AS record_id, clinic_id, readiness_status AS status, owner_team, synthetic_only_flag AS flag,
    data_completeness_score AS score, least(days_to_ready, missing_field_count, failed_blocker_count, review_required_count) AS lowest, 1 AS sharing
  FROM current_cases
  UNION ALL SELECT 'onboarding', provider_id, clinic_id, readiness_status, 'not checked', synthetic_only_flag, readiness_score, days_in_stage, 1
  FROM current_onboarding
  UNION ALL SELECT 'claims', claim_id, clinic_id, claim_readiness_status, owner_team, synthetic_only_flag, data_completeness_score,
    least(days_since_service, missing_field_count, failed_rule_count, review_required_count, estimated_revenue_at_risk_synthetic),
    count(*) OVER (PARTITION BY accession_id_mock)
  FROM current_claims
)
SELECT workflow, record_id, 'valid_readiness_status' AS "check", clinic_id FROM faults
WHERE coalesce(status NOT IN ('READY', 'NEEDS REVIEW', 'BLOCKED'), true)
UNION ALL SELECT workflow, record_id, 'owner_present_for_blocked', clinic_id FROM faults
WHERE status = 'BLOCKED' AND (owner_team IS NULL OR lower(trim(owner_team, ' ' || chr(9))) IN ('', 'unassigned', 'none', 'n/a', 'nan'))
UNION ALL SELECT workflow, record_id, 'non_negative_numeric_fields', clinic_id FROM faults WHERE lowest < 0
UNION ALL SELECT workflow, record_id, 'score_between_0_and_1', clinic_id FROM faults WHERE NOT isnan(score) AND (score < 0 OR score > 1)
UNION ALL SELECT workflow, record_id, 'synthetic_only_flag_true', clinic_id FROM faults WHERE flag IS DISTINCT FROM true
UNION ALL SELECT workflow, record_id, 'no_duplicate_accession_id_mock', clinic_id FROM faults WHERE sharing > 1
"""
