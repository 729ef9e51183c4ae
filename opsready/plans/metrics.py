"""Metric jobs over the current version of each record's stored labels."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsready.functions import rate
from opsready.operators import metrics as m
from opsready.operators.claims import evaluate_claims
from opsready.plans.readiness import CLAIM_RULE_INPUTS, CURRENT_RECORDS_CTE, EVALUATE_CLAIMS_SQL, current_cases, current_claims, current_onboarding
from opsready.sources.schemas import WORKFLOWS

_CURRENT = {"prior_auth": current_cases, "onboarding": current_onboarding, "claims": current_claims}
_AGE = {"prior_auth": "days_to_ready", "onboarding": "days_in_stage", "claims": "days_since_service"}


def _status_frame(spark, base_dir, workflow, extra=()):
    _, key, status = WORKFLOWS[workflow]
    df = _CURRENT[workflow](spark, base_dir, (status,) + tuple(extra))
    return df.withColumnRenamed(status, "status")


def _per_workflow(spark, base_dir, build, workflows=("prior_auth", "onboarding", "claims"), extra=None):
    out = None
    for w in workflows:
        cols = extra(w) if extra else ()
        part = build(_status_frame(spark, base_dir, w, cols), w).select(F.lit(w).alias("workflow"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def status_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return _per_workflow(spark, base_dir, lambda df, w: m.status_rates(df, "status"))


def status_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return _per_workflow(spark, base_dir, lambda df, w: m.status_distribution(df, "status"))


def status_by_workflow(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three rows (one per state) with a count column per workflow."""
    dist = status_distribution(spark, base_dir)
    return (dist.groupBy("status", "rank").pivot("workflow", ["prior_auth", "onboarding", "claims"])
            .agg(F.sum("records")).orderBy("rank").drop("rank"))


def authorization_averages(spark: SparkSession, base_dir: str) -> DataFrame:
    cols = {"average_missing_fields": "missing_field_count", "average_failed_blockers": "failed_blocker_count",
            "average_review_required_fields": "review_required_count", "average_days_to_ready": "days_to_ready",
            "data_completeness_score": "data_completeness_score"}
    return m.averages(current_cases(spark, base_dir, tuple(cols.values())), cols)


def onboarding_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    df = current_onboarding(spark, base_dir, ("readiness_status", "days_in_stage"))
    return df.agg(rate(F.col("readiness_status") == "READY").alias("onboarding_ready_rate"),
                  m.mean("days_in_stage").alias("average_days_in_stage"))


def aging_task_rate(spark: SparkSession, base_dir: str, threshold: int = 30) -> DataFrame:
    return _per_workflow(spark, base_dir, lambda df, w: m.aging_rate(df, _AGE[w], threshold),
                         extra=lambda w: (_AGE[w],))


def payer_clinic_ready_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    df = current_onboarding(spark, base_dir, ("clinic_id", "payer_name_mock", "readiness_status"))
    return m.payer_clinic_ready_matrix(df)


def blocker_category_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return m.category_distribution(current_onboarding(spark, base_dir, ("blocker_category",)), "blocker_category")


def claim_status_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return m.claim_status_rates(current_claims(spark, base_dir, ("claim_readiness_status",)))


def denial_risk_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return m.denial_risk_distribution(current_claims(spark, base_dir, ("denial_risk_category",)))


def claim_averages(spark: SparkSession, base_dir: str) -> DataFrame:
    cols = {"average_claim_data_completeness": "data_completeness_score",
            "average_days_since_service": "days_since_service"}
    return m.averages(current_claims(spark, base_dir, tuple(cols.values())), cols)


def aging_bucket_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return m.aging_bucket_distribution(current_claims(spark, base_dir, ("aging_bucket",)))


def revenue_at_risk_total(spark: SparkSession, base_dir: str) -> DataFrame:
    return m.revenue_at_risk_total(current_claims(spark, base_dir, ("estimated_revenue_at_risk_synthetic",)))


def revenue_at_risk_by_payer(spark: SparkSession, base_dir: str) -> DataFrame:
    return m.revenue_at_risk_by_payer(
        current_claims(spark, base_dir, ("payer_name_mock", "estimated_revenue_at_risk_synthetic")))


_CLAIM_CATALOG_COLUMNS = ("aging_bucket", "payer_rule_status", "prior_auth_status", "documentation_status")


def catalog_only_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five catalog rates in one aggregation over a narrow union of the two
    tables (no join): each rate counts its own table's rows."""
    cases = current_cases(spark, base_dir, ("readiness_status",)).select(
        F.lit(True).alias("_case"), F.col("readiness_status"),
        *[F.lit(None).cast("string").alias(c) for c in _CLAIM_CATALOG_COLUMNS])
    claims = current_claims(spark, base_dir, _CLAIM_CATALOG_COLUMNS).select(
        F.lit(False).alias("_case"), F.lit(None).cast("string").alias("readiness_status"),
        *_CLAIM_CATALOG_COLUMNS)
    both = cases.unionByName(claims)
    c = F.col
    is_case, is_claim = c("_case"), ~c("_case")

    def share(flag, pred):
        return F.coalesce(F.try_divide(F.count_if(flag & F.coalesce(pred, F.lit(False))), F.count_if(flag)),
                          F.lit(0.0)).cast("double")
    return both.agg(
        share(is_case, ~c("readiness_status").eqNullSafe("READY")).alias("review_workload_rate"),
        share(is_claim, c("aging_bucket").isin(*m.AGED_BUCKETS)).alias("aging_claim_rate"),
        share(is_claim, c("payer_rule_status") == "fail").alias("payer_rule_failure_rate"),
        share(is_claim, c("prior_auth_status") == "missing").alias("authorization_missing_rate"),
        share(is_claim, c("documentation_status").isin("incomplete", "stale")).alias("documentation_missing_rate"),
    )


def claim_workqueue_by_owner(spark: SparkSession, base_dir: str) -> DataFrame:
    df = current_claims(spark, base_dir, ("claim_readiness_status", "owner_team"))
    return m.open_count_by_owner(df, "claim_readiness_status", "open_claims")


def owner_workload(spark: SparkSession, base_dir: str) -> DataFrame:
    return _per_workflow(spark, base_dir, lambda df, w: m.owner_workload(df, "status"),
                         extra=lambda w: ("owner_team",))


def clinic_readiness_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per clinic and workflow: stored-state counts and READY share.  The
    three tables are stacked narrowly and aggregated once; partial
    aggregation keeps a hot clinic from reaching one task as raw rows."""
    stacked = None
    for w in ("prior_auth", "onboarding", "claims"):
        part = _status_frame(spark, base_dir, w, ("clinic_id",)).select(
            "clinic_id", F.lit(w).alias("workflow"), "status")
        stacked = part if stacked is None else stacked.unionByName(part)
    return m.readiness_scorecard(stacked, ("clinic_id", "workflow"))


def payer_readiness_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    stacked = None
    for w in ("onboarding", "claims"):
        part = _status_frame(spark, base_dir, w, ("payer_name_mock",)).select(
            "payer_name_mock", F.lit(w).alias("workflow"), "status")
        stacked = part if stacked is None else stacked.unionByName(part)
    return m.readiness_scorecard(stacked, ("payer_name_mock", "workflow"))


SAFETY_NOTICE = ("Synthetic, mock data for operations readiness only; labels support human review and are not "
                 "clinical decisions or payer determinations.")


def command_center_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five headline KPIs pooled over the three workflows in one aggregation."""
    stacked = None
    for w in ("prior_auth", "onboarding", "claims"):
        extra = ("owner_team", "aging_bucket", "estimated_revenue_at_risk_synthetic") if w == "claims" else ("owner_team",)
        df = _status_frame(spark, base_dir, w, extra)
        if w != "claims":
            df = df.withColumns({"aging_bucket": F.lit(None).cast("string"),
                                 "estimated_revenue_at_risk_synthetic": F.lit(None).cast("double")})
        part = df.select(F.lit(w).alias("workflow"), "status", "owner_team", "aging_bucket",
                         "estimated_revenue_at_risk_synthetic")
        stacked = part if stacked is None else stacked.unionByName(part)
    return kpis_from_stack(stacked)


def kpis_from_stack(stacked: DataFrame) -> DataFrame:
    c = F.col
    return stacked.agg(
        F.count_if(c("status").eqNullSafe("BLOCKED")).alias("critical_blockers"),
        F.count_if((c("workflow") == "claims") & F.coalesce(c("aging_bucket").isin(*m.AGED_BUCKETS), F.lit(False)))
        .alias("aging_claims_60_plus"),
        F.count_if(m.unassigned_open("status", "owner_team")).alias("unassigned_work_items"),
        m.revenue_sum().alias("revenue_at_risk_synthetic"),
        rate(c("status") == "READY").alias("overall_readiness_rate"),
    ).withColumn("safety_notice", F.lit(SAFETY_NOTICE))


CATALOG_CASE_COLUMNS = ("readiness_status", "missing_field_count", "days_to_ready", "data_completeness_score")
CATALOG_ONB_COLUMNS = ("readiness_status", "days_in_stage", "clinic_id", "payer_name_mock")
CATALOG_CLAIM_COLUMNS = ("claim_readiness_status", "denial_risk_category", "estimated_revenue_at_risk_synthetic",
                         "aging_bucket", "payer_rule_status", "prior_auth_status", "documentation_status",
                         "owner_team")


def _catalog_rows(df: DataFrame, module: str, scalars: dict, by_dimension: dict) -> DataFrame:
    """(module, metric, dimension, value) of one table in one aggregation.

    ``scalars`` maps metrics to aggregates over all rows; ``by_dimension`` maps others to the columns they
    are grouped by, their aggregate, and the dimension's text.  A grouping set for each goes through the data together;
    a metric without a row, as over an empty table, is 0."""
    keys = sorted({k for columns, _, _ in by_dimension.values() for k in columns})
    sets = [[], *(list(columns) for columns, _, _ in by_dimension.values())]
    named = {**scalars, **{metric: value for metric, (_, value, _) in by_dimension.items()}}
    grouped = df.groupingSets(sets, *keys).agg(F.grouping_id().alias("_set"), *(v.cast("double").alias(k) for k, v in named.items()))

    def entries(metrics, dimension):
        return F.array(*(F.struct(F.lit(k).alias("metric"), dimension.cast("string").alias("dimension"), F.col(k).alias("value")) for k in metrics))
    rows = F.when(F.col("_set") == 2 ** len(keys) - 1, entries(scalars, F.lit(None)))
    for metric, (columns, _, dimension) in by_dimension.items():
        known = reduce(lambda a, b: a & b, (F.col(c).isNotNull() for c in columns))
        number = sum(2 ** (len(keys) - 1 - i) for i, k in enumerate(keys) if k not in columns)
        rows = rows.when((F.col("_set") == number) & known, entries([metric], dimension))
    found = grouped.select(F.inline(rows)).withColumn("found", F.lit(True))
    absent = df.sparkSession.createDataFrame([(k, None, 0.0, False) for k in scalars], found.schema)
    return (found.unionAll(absent).groupBy("metric", "dimension").agg(F.max_by("value", "found").alias("value"))
            .select(F.lit(module).alias("module"), "metric", "dimension", "value"))


def metric_catalog_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every catalog metric as long-form (module, metric, dimension, value), from one pass over each table."""
    c = F.col
    cases = _catalog_rows(current_cases(spark, base_dir, CATALOG_CASE_COLUMNS), "prior_authorization", {
        "readiness_rate": rate(c("readiness_status") == "READY"), "blocked_rate": rate(c("readiness_status") == "BLOCKED"),
        "needs_review_rate": rate(c("readiness_status") == "NEEDS REVIEW"), "average_missing_fields": m.mean("missing_field_count"),
        "average_days_to_ready": m.mean("days_to_ready"), "data_completeness_score": m.mean("data_completeness_score"),
        "review_workload_rate": rate(~c("readiness_status").eqNullSafe("READY"))}, {})
    ready = rate(c("readiness_status") == "READY")
    onboarding = _catalog_rows(current_onboarding(spark, base_dir, CATALOG_ONB_COLUMNS), "provider_onboarding", {
        "onboarding_ready_rate": ready, "provider_ready_rate": ready, "average_days_in_stage": m.mean("days_in_stage"),
        "aging_task_rate": rate(c("days_in_stage") > 30)}, {
        "payer_clinic_ready_rate": (("clinic_id", "payer_name_mock"), ready, F.concat_ws("|", "clinic_id", "payer_name_mock"))})
    claims = _catalog_rows(current_claims(spark, base_dir, CATALOG_CLAIM_COLUMNS), "revenue_cycle", {
        "clean_claim_readiness_rate": rate(c("claim_readiness_status") == "READY"),
        "blocked_claim_rate": rate(c("claim_readiness_status") == "BLOCKED"),
        "needs_review_claim_rate": rate(c("claim_readiness_status") == "NEEDS REVIEW"),
        "revenue_at_risk_synthetic": m.revenue_sum(), "aging_claim_rate": rate(c("aging_bucket").isin(*m.AGED_BUCKETS)),
        "payer_rule_failure_rate": rate(c("payer_rule_status") == "fail"), "authorization_missing_rate": rate(c("prior_auth_status") == "missing"),
        "documentation_missing_rate": rate(c("documentation_status").isin("incomplete", "stale"))}, {
        "denial_risk_rate": (("denial_risk_category",), F.count(F.lit(1)), c("denial_risk_category")),
        "owner_workqueue_volume": (("owner_team",), F.count_if(~c("claim_readiness_status").eqNullSafe("READY")), c("owner_team"))})
    # Shares of risk categories are taken of the counts, one row for each category; owners without open claims have no row.
    is_risk = c("metric") == "denial_risk_rate"
    total = F.sum(F.when(is_risk, c("value"))).over(Window.partitionBy("metric"))
    claims = claims.withColumn("value", F.when(is_risk, c("value") / total).otherwise(c("value")))
    return cases.unionAll(onboarding).unionAll(claims.where("metric != 'owner_workqueue_volume' or value > 0"))


def executive_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One KPI row per workflow, also for one without records: state shares, mean completeness and age,
    review workload, aging share (age > 30 days), and for claims the revenue
    at risk, aged-claim count and commonest stored denial-risk category
    ('n/a' when there is none; ties go to the smallest label).  The three
    tables are stacked narrowly and aggregated once per workflow."""
    c = F.col
    parts = []
    for w in WORKFLOWS:
        extra = {"prior_auth": ("data_completeness_score",), "onboarding": (),
                 "claims": ("data_completeness_score", "aging_bucket", "estimated_revenue_at_risk_synthetic",
                            "denial_risk_category")}[w]
        df = _status_frame(spark, base_dir, w, (_AGE[w],) + extra).withColumnRenamed(_AGE[w], "age")
        parts.append(df.select(F.lit(w).alias("workflow"), "status", "age", *extra))
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    found = stacked.groupBy("workflow").agg(
        F.count(F.lit(1)).alias("records"),
        rate(c("status") == "READY").alias("ready_rate"),
        rate(c("status") == "NEEDS REVIEW").alias("needs_review_rate"),
        rate(c("status") == "BLOCKED").alias("blocked_rate"),
        m.mean("data_completeness_score").alias("avg_data_completeness"),
        m.mean("age").alias("avg_age_days"),
        F.count_if(c("status").isin("NEEDS REVIEW", "BLOCKED")).alias("review_workload"),
        rate(c("age") > 30).alias("aging_task_rate"),
        m.revenue_sum().alias("revenue_at_risk_synthetic"),
        F.count_if(F.coalesce(c("aging_bucket").isin(*m.AGED_BUCKETS), F.lit(False))).alias("aging_claims_count"),
        F.coalesce(F.mode("denial_risk_category", True), F.lit("n/a")).alias("top_denial_risk_category"),
    )
    # A workflow without records has no group: its counts and rates are 0.
    rows = spark.createDataFrame([(w,) for w in WORKFLOWS], "workflow string").join(found, "workflow", "left")
    absent = c("records").isNull()
    filled = {f.name: F.when(absent, F.lit("n/a" if f.name == "top_denial_risk_category" else 0).cast(f.dataType)).otherwise(c(f.name))
              for f in found.schema if f.name not in ("workflow", "records")}
    return rows.select("workflow", F.coalesce("records", F.lit(0)).alias("records"), *(v.alias(k) for k, v in filled.items()),
                       F.lit(SAFETY_NOTICE).alias("safety_notice"))


def claim_blocker_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per payer and claim blocker, the claims and revenue that it holds up, and those that fixing it alone would free."""
    columns = ("payer_name_mock", "estimated_revenue_at_risk_synthetic")
    claims = evaluate_claims(current_claims(spark, base_dir, CLAIM_RULE_INPUTS + columns), columns + ("claim_id",)).where(F.col("status") == "BLOCKED")
    sole = F.col("sole")
    return (claims.select(*columns, (F.size("blockers") == 1).alias("sole"), F.explode("blockers").alias("blocker"))
            .groupBy("payer_name_mock", "blocker")
            .agg(F.count(F.lit(1)).alias("claims"), m.revenue_sum().alias("revenue_at_risk"), F.count_if(sole).alias("sole_claims"),
                 m.revenue_sum(F.when(sole, F.col("estimated_revenue_at_risk_synthetic"))).alias("sole_revenue")))


def payer_clinic_ready_pivot(spark: SparkSession, base_dir: str, payers=None) -> DataFrame:
    """The READY rate of onboarding records with clinics as rows and payers as columns, for dashboards."""
    return m.payer_clinic_ready_pivot(current_onboarding(spark, base_dir, ("clinic_id", "payer_name_mock", "readiness_status")), payers)


# Reference SQL (DuckDB) for the metric jobs above; tests compare with it.

STATUS_BY_WORKFLOW_CTE = r"""
, stacked AS (
  SELECT 'prior_auth' AS workflow, readiness_status AS status, clinic_id, owner_team, days_to_ready AS age,
         NULL::VARCHAR AS payer, NULL::VARCHAR AS aging_bucket, NULL::DOUBLE AS revenue FROM current_cases
  UNION ALL
  SELECT 'onboarding', readiness_status, clinic_id, owner_team, days_in_stage, payer_name_mock, NULL, NULL
  FROM current_onboarding
  UNION ALL
  SELECT 'claims', claim_readiness_status, clinic_id, owner_team, days_since_service, payer_name_mock, aging_bucket,
         estimated_revenue_at_risk_synthetic FROM current_claims
)
"""

STATUS_RATES_SQL = CURRENT_RECORDS_CTE + STATUS_BY_WORKFLOW_CTE + r"""
SELECT workflow,
  coalesce(count(*) FILTER (WHERE status = 'READY') / nullif(count(*), 0), 0.0) AS ready_rate,
  coalesce(count(*) FILTER (WHERE status = 'NEEDS REVIEW') / nullif(count(*), 0), 0.0) AS needs_review_rate,
  coalesce(count(*) FILTER (WHERE status = 'BLOCKED') / nullif(count(*), 0), 0.0) AS blocked_rate
FROM stacked GROUP BY workflow
"""

STATUS_DISTRIBUTION_SQL = CURRENT_RECORDS_CTE + STATUS_BY_WORKFLOW_CTE + r"""
, w AS (SELECT * FROM (VALUES ('prior_auth'), ('onboarding'), ('claims')) t(workflow)),
s AS (SELECT * FROM (VALUES ('READY', 1), ('NEEDS REVIEW', 2), ('BLOCKED', 3)) t(status, rank))
SELECT w.workflow, s.status, CAST(s.rank AS INTEGER) AS rank,
  CAST((SELECT count(*) FROM stacked x WHERE x.workflow = w.workflow AND x.status = s.status) AS BIGINT) AS records
FROM w, s
"""

STATUS_BY_WORKFLOW_SQL = CURRENT_RECORDS_CTE + STATUS_BY_WORKFLOW_CTE + r"""
, s AS (SELECT * FROM (VALUES ('READY'), ('NEEDS REVIEW'), ('BLOCKED')) t(status))
SELECT s.status,
  CAST((SELECT count(*) FROM stacked x WHERE x.workflow = 'prior_auth' AND x.status = s.status) AS BIGINT) AS prior_auth,
  CAST((SELECT count(*) FROM stacked x WHERE x.workflow = 'onboarding' AND x.status = s.status) AS BIGINT) AS onboarding,
  CAST((SELECT count(*) FROM stacked x WHERE x.workflow = 'claims' AND x.status = s.status) AS BIGINT) AS claims
FROM s
"""

AUTHORIZATION_AVERAGES_SQL = CURRENT_RECORDS_CTE + r"""
SELECT
  CASE WHEN count(*) = 0 THEN 0.0 ELSE avg(missing_field_count) END AS average_missing_fields,
  CASE WHEN count(*) = 0 THEN 0.0 ELSE avg(failed_blocker_count) END AS average_failed_blockers,
  CASE WHEN count(*) = 0 THEN 0.0 ELSE avg(review_required_count) END AS average_review_required_fields,
  CASE WHEN count(*) = 0 THEN 0.0 ELSE avg(days_to_ready) END AS average_days_to_ready,
  CASE WHEN count(*) = 0 THEN 0.0
       ELSE avg(data_completeness_score) FILTER (WHERE NOT isnan(data_completeness_score)) END
    AS data_completeness_score
FROM current_cases
"""

ONBOARDING_METRICS_SQL = CURRENT_RECORDS_CTE + r"""
SELECT coalesce(count(*) FILTER (WHERE readiness_status = 'READY') / nullif(count(*), 0), 0.0) AS onboarding_ready_rate,
  CASE WHEN count(*) = 0 THEN 0.0 ELSE avg(days_in_stage) END AS average_days_in_stage
FROM current_onboarding
"""

AGING_TASK_RATE_SQL = CURRENT_RECORDS_CTE + STATUS_BY_WORKFLOW_CTE + r"""
SELECT workflow, 30 AS threshold,
  coalesce(count(*) FILTER (WHERE age > 30) / nullif(count(*), 0), 0.0) AS aging_rate
FROM stacked GROUP BY workflow
"""

PAYER_CLINIC_READY_MATRIX_SQL = CURRENT_RECORDS_CTE + r"""
SELECT clinic_id, payer_name_mock, count(*) AS records,
  count(*) FILTER (WHERE readiness_status = 'READY') / count(*) AS ready_rate
FROM current_onboarding WHERE clinic_id IS NOT NULL AND payer_name_mock IS NOT NULL GROUP BY ALL
"""

BLOCKER_CATEGORY_DISTRIBUTION_SQL = CURRENT_RECORDS_CTE + r"""
SELECT blocker_category, count(*) AS records FROM current_onboarding
WHERE blocker_category IS NOT NULL AND blocker_category <> 'none' GROUP BY ALL
"""

CLAIM_STATUS_RATES_SQL = CURRENT_RECORDS_CTE + r"""
SELECT
  coalesce(count(*) FILTER (WHERE claim_readiness_status = 'READY') / nullif(count(*), 0), 0.0)
    AS clean_claim_readiness_rate,
  coalesce(count(*) FILTER (WHERE claim_readiness_status = 'BLOCKED') / nullif(count(*), 0), 0.0)
    AS blocked_claim_rate,
  coalesce(count(*) FILTER (WHERE claim_readiness_status = 'NEEDS REVIEW') / nullif(count(*), 0), 0.0)
    AS needs_review_claim_rate
FROM current_claims
"""

DENIAL_RISK_DISTRIBUTION_SQL = CURRENT_RECORDS_CTE + r"""
SELECT denial_risk_category, count(*) AS claims, count(*) / sum(count(*)) OVER () AS share
FROM current_claims WHERE denial_risk_category IS NOT NULL GROUP BY ALL
"""

CLAIM_AVERAGES_SQL = CURRENT_RECORDS_CTE + r"""
SELECT CASE WHEN count(*) = 0 THEN 0.0
            ELSE avg(data_completeness_score) FILTER (WHERE NOT isnan(data_completeness_score)) END
         AS average_claim_data_completeness,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE avg(days_since_service) END AS average_days_since_service
FROM current_claims
"""

AGING_BUCKET_DISTRIBUTION_SQL = CURRENT_RECORDS_CTE + r"""
, b AS (SELECT * FROM (VALUES ('0-30', 1), ('31-60', 2), ('61-90', 3), ('90+', 4)) t(bucket, position))
SELECT b.bucket, CAST(b.position AS INTEGER) AS position,
  CAST((SELECT count(*) FROM current_claims c WHERE c.aging_bucket = b.bucket) AS BIGINT) AS claims
FROM b WHERE (SELECT count(*) FROM current_claims) > 0
"""

REVENUE_AT_RISK_TOTAL_SQL = CURRENT_RECORDS_CTE + r"""
SELECT CAST(coalesce(sum(CAST(estimated_revenue_at_risk_synthetic AS DECIMAL(18, 2))), 0) AS DECIMAL(18, 2))
  AS revenue_at_risk_synthetic FROM current_claims
"""

REVENUE_AT_RISK_BY_PAYER_SQL = CURRENT_RECORDS_CTE + r"""
SELECT payer_name_mock,
  CAST(coalesce(sum(CAST(estimated_revenue_at_risk_synthetic AS DECIMAL(18, 2))), 0) AS DECIMAL(18, 2))
    AS revenue_at_risk_synthetic
FROM current_claims WHERE payer_name_mock IS NOT NULL GROUP BY ALL
"""

CATALOG_ONLY_RATES_SQL = CURRENT_RECORDS_CTE + r"""
SELECT
  (SELECT coalesce(count(*) FILTER (WHERE readiness_status IS DISTINCT FROM 'READY') / nullif(count(*), 0), 0.0)
   FROM current_cases) AS review_workload_rate,
  coalesce(count(*) FILTER (WHERE aging_bucket IN ('61-90', '90+')) / nullif(count(*), 0), 0.0) AS aging_claim_rate,
  coalesce(count(*) FILTER (WHERE payer_rule_status = 'fail') / nullif(count(*), 0), 0.0) AS payer_rule_failure_rate,
  coalesce(count(*) FILTER (WHERE prior_auth_status = 'missing') / nullif(count(*), 0), 0.0)
    AS authorization_missing_rate,
  coalesce(count(*) FILTER (WHERE documentation_status IN ('incomplete', 'stale')) / nullif(count(*), 0), 0.0)
    AS documentation_missing_rate
FROM current_claims
"""

CLAIM_WORKQUEUE_BY_OWNER_SQL = CURRENT_RECORDS_CTE + r"""
SELECT owner_team, count(*) AS open_claims FROM current_claims
WHERE claim_readiness_status IS DISTINCT FROM 'READY' AND owner_team IS NOT NULL GROUP BY ALL
"""

OWNER_WORKLOAD_SQL = CURRENT_RECORDS_CTE + STATUS_BY_WORKFLOW_CTE + r"""
SELECT workflow, owner_team, count(*) FILTER (WHERE status = 'BLOCKED') AS blocked,
  count(*) FILTER (WHERE status = 'NEEDS REVIEW') AS needs_review
FROM stacked WHERE status IS DISTINCT FROM 'READY' AND owner_team IS NOT NULL GROUP BY ALL
"""

CLINIC_READINESS_SCORECARD_SQL = CURRENT_RECORDS_CTE + STATUS_BY_WORKFLOW_CTE + r"""
SELECT clinic_id, workflow, count(*) AS records,
  count(*) FILTER (WHERE status = 'READY') AS ready, count(*) FILTER (WHERE status = 'NEEDS REVIEW') AS needs_review,
  count(*) FILTER (WHERE status = 'BLOCKED') AS blocked,
  count(*) FILTER (WHERE status IS NULL OR status NOT IN ('READY', 'NEEDS REVIEW', 'BLOCKED')) AS other,
  count(*) FILTER (WHERE status = 'READY') / count(*) AS ready_rate
FROM stacked GROUP BY ALL
"""

PAYER_READINESS_SCORECARD_SQL = CURRENT_RECORDS_CTE + STATUS_BY_WORKFLOW_CTE + r"""
SELECT payer AS payer_name_mock, workflow, count(*) AS records,
  count(*) FILTER (WHERE status = 'READY') AS ready, count(*) FILTER (WHERE status = 'NEEDS REVIEW') AS needs_review,
  count(*) FILTER (WHERE status = 'BLOCKED') AS blocked,
  count(*) FILTER (WHERE status IS NULL OR status NOT IN ('READY', 'NEEDS REVIEW', 'BLOCKED')) AS other,
  count(*) FILTER (WHERE status = 'READY') / count(*) AS ready_rate
FROM stacked WHERE workflow IN ('onboarding', 'claims') GROUP BY ALL
"""

COMMAND_CENTER_KPIS_SQL = CURRENT_RECORDS_CTE + STATUS_BY_WORKFLOW_CTE + r"""
SELECT count(*) FILTER (WHERE status = 'BLOCKED') AS critical_blockers,
  count(*) FILTER (WHERE workflow = 'claims' AND aging_bucket IN ('61-90', '90+')) AS aging_claims_60_plus,
  count(*) FILTER (WHERE status IS DISTINCT FROM 'READY' AND (owner_team IS NULL OR
      lower(trim(owner_team, ' ' || chr(9))) IN ('', 'unassigned', 'none', 'n/a', 'nan'))) AS unassigned_work_items,
  CAST(coalesce(sum(CAST(revenue AS DECIMAL(18, 2))), 0) AS DECIMAL(18, 2)) AS revenue_at_risk_synthetic,
  coalesce(count(*) FILTER (WHERE status = 'READY') / nullif(count(*), 0), 0.0) AS overall_readiness_rate,
  '""" + SAFETY_NOTICE.replace("'", "''") + r"""' AS safety_notice
FROM stacked
"""

CLAIM_BLOCKER_IMPACT_SQL = r"""
WITH evaluated AS (""" + EVALUATE_CLAIMS_SQL + r"""),
""" + CURRENT_RECORDS_CTE.replace("WITH current_claims", "current_claims", 1) + r"""
SELECT payer_name_mock, blocker, count(*) AS claims, coalesce(sum(cents), 0) AS revenue_at_risk,
  count(*) FILTER (WHERE sole) AS sole_claims, coalesce(sum(cents) FILTER (WHERE sole), 0) AS sole_revenue
FROM (SELECT payer_name_mock, unnest(blockers) AS blocker, len(blockers) = 1 AS sole,
        CAST(estimated_revenue_at_risk_synthetic AS DECIMAL(18, 2)) AS cents
      FROM evaluated JOIN current_claims USING (claim_id) WHERE status = 'BLOCKED')
GROUP BY ALL
"""
