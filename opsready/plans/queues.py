"""Work-queue jobs over the current version of each record."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsready.operators import claims as cl
from opsready.operators import queues as q
from opsready.plans.readiness import (CLAIM_RULE_INPUTS, CURRENT_RECORDS_CTE, EVALUATE_CLAIMS_SQL, current_cases,
                                      current_claims, current_onboarding)
from opsready.sources.schemas import WORKFLOWS
from opsready.sources.storage import checkpointed, write_table
from opsready.sources.tables import read_table

CASE_ITEM_INPUTS = ("clinic_id", "payer_type", "readiness_status", "missing_field_count", "top_missing_field",
                    "owner_team", "days_to_ready")
ONB_ITEM_INPUTS = ("clinic_id", "payer_name_mock", "readiness_status", "blocker_category", "owner_team",
                   "days_in_stage")
CLAIM_ITEM_INPUTS = CLAIM_RULE_INPUTS + ("clinic_id", "payer_name_mock", "claim_readiness_status", "owner_team",
                                         "estimated_revenue_at_risk_synthetic")


def items_from_current(cases: DataFrame, onboarding: DataFrame, claims: DataFrame) -> DataFrame:
    claims, e = cl.claim_evaluation(claims)
    return (q.authorization_items(cases)
            .unionByName(q.onboarding_items(onboarding))
            .unionByName(q.claim_items(claims, e["primary_category"])))


def work_items_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current cases, onboarding records and claims in one work-item shape,
    READY included."""
    return items_from_current(current_cases(spark, base_dir, CASE_ITEM_INPUTS),
                              current_onboarding(spark, base_dir, ONB_ITEM_INPUTS),
                              current_claims(spark, base_dir, CLAIM_ITEM_INPUTS))


def queue_frame(spark: SparkSession, base_dir: str, ordered: bool = False) -> DataFrame:
    return q.unified_work_queue(work_items_union(spark, base_dir), ordered=ordered)


def unified_work_queue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-READY items with severity and action, written in priority order.

    The global sort samples its input to pick range boundaries; the unsorted
    queue is checkpointed first so that sampling reads the materialised queue
    instead of re-running version selection and rule evaluation.  Files are not read
    back in written order, so the returned rows are sorted too."""
    unsorted = checkpointed(queue_frame(spark, base_dir, ordered=False))
    return q.priority_order(write_table(q.priority_order(unsorted), spark, "unified_work_queue", base_dir))


def top_actions(spark: SparkSession, base_dir: str, limit: int = 6) -> DataFrame:
    return q.top_actions(queue_frame(spark, base_dir), limit)


def queue_severity_counts(spark: SparkSession, base_dir: str, modules=(), severities=(), owners=()) -> DataFrame:
    return q.queue_severity_counts(queue_frame(spark, base_dir), modules, severities, owners)


def owner_team_backlog(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.owner_team_backlog(queue_frame(spark, base_dir))


def queue_age_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return q.queue_age_quantiles(queue_frame(spark, base_dir))


RCM_QUEUE_COLUMNS = ("claim_id", "payer_name_mock", "clinic_id", "test_category", "claim_readiness_status",
                     "denial_risk_category", "aging_bucket", "owner_team", "estimated_revenue_at_risk_synthetic")
ONB_QUEUE_COLUMNS = ("provider_id", "provider_name_mock", "specialty", "clinic_id", "payer_name_mock",
                     "readiness_status", "blocker_category", "days_in_stage", "owner_team")


def rcm_work_queue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-READY current claims, highest stored revenue at risk first."""
    df = current_claims(spark, base_dir, RCM_QUEUE_COLUMNS[1:])
    return (df.where(~F.col("claim_readiness_status").eqNullSafe("READY")).select(*RCM_QUEUE_COLUMNS)
            .orderBy(F.col("estimated_revenue_at_risk_synthetic").desc_nulls_last(), F.col("claim_id").asc()))


def onboarding_work_queue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-READY current onboarding records, longest in stage first."""
    df = current_onboarding(spark, base_dir, ONB_QUEUE_COLUMNS[1:])
    return (df.where(~F.col("readiness_status").eqNullSafe("READY")).select(*ONB_QUEUE_COLUMNS)
            .orderBy(F.col("days_in_stage").desc_nulls_last(), F.col("provider_id").asc()))


def top_claim_blockers(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    claims = current_claims(spark, base_dir, CLAIM_RULE_INPUTS)
    claims, e = cl.claim_evaluation(claims)
    return q.top_categories(claims.select(e["primary_category"].alias("primary_category")),
                            "primary_category", n, "claims")


def status_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored-status changes between consecutive versions of each record.

    Versions are collapsed per (id, extracted_at) with partial aggregation,
    then range-partitioned on (id, extracted_at), so even a record holding a
    large share of all rows is split across tasks.  Consecutive pairs are
    taken inside each (partition, id) run; the pair that crosses a partition
    boundary comes from one summary row per (id, partition), which is bounded
    by the number of partitions."""
    out = None
    for workflow, (table, key, status) in WORKFLOWS.items():
        raw = read_table(spark, base_dir, table).select(key, "extracted_at", status).where(F.col(key).isNotNull())
        part = consecutive_pairs(raw, key, "extracted_at", status).groupBy("from_status", "to_status") \
            .agg(F.count(F.lit(1)).alias("transitions")) \
            .select(F.lit(workflow).alias("workflow"), "from_status", "to_status", "transitions")
        out = part if out is None else out.unionByName(part)
    return out


def consecutive_pairs(rows: DataFrame, key: str, ts: str, value: str) -> DataFrame:
    """Key, timestamp, from_status and to_status for each version that follows another of its key.

    Rows sharing a key and timestamp count as one version (the smallest
    value stands for it)."""
    versions = rows.groupBy(key, ts).agg(F.min(value).alias("_value"))
    ranged = versions.repartitionByRange(key, ts).withColumn("_part", F.spark_partition_id())
    run = Window.partitionBy("_part", key).orderBy(ts)
    inside = (ranged.select(key, ts, F.lag("_value").over(run).alias("from_status"), F.col("_value").alias("to_status"),
                            F.row_number().over(run).alias("_n"))
              .where(F.col("_n") > 1).drop("_n"))
    runs = ranged.groupBy(key, "_part").agg(F.min(ts).alias(ts), F.min_by("_value", ts).alias("_first"),
                                            F.max_by("_value", ts).alias("_last"))
    order = Window.partitionBy(key).orderBy("_part")
    across = (runs.select(key, ts, F.lag("_last").over(order).alias("from_status"), F.col("_first").alias("to_status"),
                          F.row_number().over(order).alias("_n"))
              .where(F.col("_n") > 1).drop("_n"))
    return inside.unionByName(across)


# Reference SQL (DuckDB) for the queue jobs; tests compare with it.
RCM_WORK_QUEUE_SQL = CURRENT_RECORDS_CTE + r"""
SELECT claim_id, payer_name_mock, clinic_id, test_category, claim_readiness_status, denial_risk_category,
  aging_bucket, owner_team, estimated_revenue_at_risk_synthetic
FROM current_claims WHERE claim_readiness_status IS DISTINCT FROM 'READY'
ORDER BY estimated_revenue_at_risk_synthetic DESC NULLS LAST, claim_id
"""

ONBOARDING_WORK_QUEUE_SQL = CURRENT_RECORDS_CTE + r"""
SELECT provider_id, provider_name_mock, specialty, clinic_id, payer_name_mock, readiness_status, blocker_category,
  days_in_stage, owner_team
FROM current_onboarding WHERE readiness_status IS DISTINCT FROM 'READY'
ORDER BY days_in_stage DESC NULLS LAST, provider_id
"""

TOP_CLAIM_BLOCKERS_SQL = r"""
WITH evaluated AS (""" + EVALUATE_CLAIMS_SQL + r""")
SELECT primary_category AS category, count(*) AS claims FROM evaluated WHERE primary_category IS NOT NULL
GROUP BY ALL ORDER BY claims DESC, category LIMIT 5
"""

WORK_ITEMS_UNION_SQL = r"""
WITH evaluated AS (""" + EVALUATE_CLAIMS_SQL + r"""),
""" + CURRENT_RECORDS_CTE.replace("WITH current_claims", "current_claims", 1) + r"""
SELECT 'Prior auth' AS module, case_id AS record_id, clinic_id, payer_type AS payer, readiness_status,
  CASE WHEN readiness_status = 'READY' THEN 'none'
       WHEN readiness_status = 'BLOCKED' THEN
         CASE WHEN coalesce(missing_field_count > 0 AND top_missing_field IN ('diagnosis', 'medication',
              'authorization_type', 'disease_activity_evidence', 'provider_specialty'), false)
              THEN 'missing clinical documentation' ELSE 'payer criteria not met' END
       ELSE 'documentation / confidence review' END AS blocker_category,
  owner_team, coalesce(CAST(days_to_ready AS DOUBLE), 0.0) AS age_days, 0.0 AS synthetic_impact
FROM current_cases
UNION ALL
SELECT 'Provider onboarding', provider_id, clinic_id, payer_name_mock, readiness_status,
  CASE WHEN readiness_status = 'READY' THEN 'none' ELSE blocker_category END, owner_team,
  coalesce(CAST(days_in_stage AS DOUBLE), 0.0), 0.0
FROM current_onboarding
UNION ALL
SELECT 'Revenue cycle', c.claim_id, clinic_id, payer_name_mock, claim_readiness_status,
  coalesce(e.primary_category, 'none'), owner_team, coalesce(CAST(days_since_service AS DOUBLE), 0.0),
  coalesce(estimated_revenue_at_risk_synthetic, 0.0)
FROM current_claims c JOIN evaluated e USING (claim_id)
"""

STATUS_TRANSITIONS_SQL = r"""
WITH versions AS (
  SELECT 'prior_auth' AS workflow, case_id AS id, extracted_at, min(readiness_status) AS status
  FROM authorization_cases WHERE case_id IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'onboarding', provider_id, extracted_at, min(readiness_status)
  FROM provider_onboarding WHERE provider_id IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'claims', claim_id, extracted_at, min(claim_readiness_status)
  FROM lab_claims WHERE claim_id IS NOT NULL GROUP BY ALL
), pairs AS (
  SELECT workflow, lag(status) OVER (PARTITION BY workflow, id ORDER BY extracted_at) AS from_status,
    status AS to_status, row_number() OVER (PARTITION BY workflow, id ORDER BY extracted_at) AS n
  FROM versions
)
SELECT workflow, from_status, to_status, count(*) AS transitions FROM pairs WHERE n > 1 GROUP BY ALL
"""

QUEUE_WITH_SEVERITY_CTE = r"""
WITH items AS (""" + WORK_ITEMS_UNION_SQL + r"""),
queue AS (
  SELECT *, CASE
    WHEN owner_team IS NULL OR lower(trim(owner_team, ' ' || chr(9))) IN ('', 'unassigned', 'none', 'n/a', 'nan')
      THEN 'High'
    WHEN readiness_status = 'BLOCKED' AND (age_days >= CASE module WHEN 'Prior auth' THEN 14
         WHEN 'Provider onboarding' THEN 30 WHEN 'Revenue cycle' THEN 60 ELSE 30 END OR synthetic_impact >= 600)
      THEN 'High'
    WHEN readiness_status IN ('BLOCKED', 'NEEDS REVIEW') THEN 'Medium' ELSE 'Low' END AS severity
  FROM items WHERE readiness_status IS DISTINCT FROM 'READY'
)
"""

QUEUE_SEVERITY_COUNTS_SQL = QUEUE_WITH_SEVERITY_CTE + r"""
SELECT count(*) FILTER (WHERE severity = 'High') AS high, count(*) FILTER (WHERE severity = 'Medium') AS medium,
  count(*) AS total FROM queue
"""

OWNER_TEAM_BACKLOG_SQL = QUEUE_WITH_SEVERITY_CTE + r"""
SELECT CASE WHEN owner_team IS NULL OR lower(trim(owner_team, ' ' || chr(9))) IN ('', 'unassigned', 'none', 'n/a', 'nan')
            THEN 'unassigned' ELSE owner_team END AS owner_team, module,
  count(*) AS items, count(*) FILTER (WHERE severity = 'High') AS high,
  count(*) FILTER (WHERE severity = 'Medium') AS medium, count(*) FILTER (WHERE severity = 'Low') AS low,
  CAST(sum(CAST(synthetic_impact AS DECIMAL(18, 2))) AS DOUBLE) AS impact
FROM queue GROUP BY ALL
"""
