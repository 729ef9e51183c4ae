"""How readiness developed: daily backlogs and an audit log, from all versions of each record."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsready import STATES
from opsready.operators import authorization, claims, onboarding
from opsready.plans.queues import consecutive_pairs
from opsready.plans.readiness import CLAIM_RULE_INPUTS, ONB_RULE_INPUTS, PA_RULE_INPUTS
from opsready.sources.schemas import WORKFLOWS
from opsready.sources.storage import write_table
from opsready.sources.tables import read_table


def daily_states(versions: DataFrame) -> DataFrame:
    """Records per state at the end of each day, from ``versions`` (id, at, status) in any order.

    A record counts for its newest version of the day, and from then on until another day
    brings a newer one.  So each day adds records to states and takes them from others, and a running
    total over the days gives the state of all records without looking at them again."""
    day = F.to_date(F.to_utc_timestamp("at", F.current_timezone())).alias("day")
    state = F.when(F.col("status").isin(*STATES), F.col("status")).otherwise("other")
    # At most one row per record and day remains, so a record's own history is short.
    last = versions.groupBy("id", day).agg(F.max(F.struct("at", state.alias("state")))["state"].alias("state"))
    earlier = F.lag("state").over(Window.partitionBy("id").orderBy("day"))
    moves = last.select("day", "state", earlier.alias("earlier"))

    def change(name: str) -> Column:
        return F.count_if(F.col("state") == name) - F.count_if(F.col("earlier") == name)
    changes = moves.groupBy("day").agg(*(change(s).alias(s) for s in (*STATES, "other")))
    so_far = Window.partitionBy().orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return changes.select("day", *(F.sum(s).over(so_far).alias(s) for s in (*STATES, "other")))


def daily_readiness_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per workflow and day, how many records had arrived and which stored state they were in at its end."""
    parts = []
    for workflow, (table, key, status) in WORKFLOWS.items():
        versions = read_table(spark, base_dir, table).where(F.col(key).isNotNull()).select(
            F.col(key).alias("id"), F.col("extracted_at").alias("at"), F.col(status).alias("status"))
        ready, review, blocked, other = (F.col(s) for s in (*STATES, "other"))
        parts.append(daily_states(versions).select(
            F.lit(workflow).alias("workflow"), "day", (ready + review + blocked + other).alias("records"),
            ready.alias("ready"), review.alias("needs_review"), blocked.alias("blocked"), other.alias("other")))
    return reduce(DataFrame.unionAll, parts)


EVALUATORS = {
    "prior_auth": (authorization.evaluate_authorization, PA_RULE_INPUTS),
    "onboarding": (onboarding.evaluate_onboarding, ONB_RULE_INPUTS),
    "claims": (claims.evaluate_claims, CLAIM_RULE_INPUTS),
}


def readiness_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each change of a record's evaluated status or blockers from one version to the next."""
    parts = []
    for workflow, (table, key, _) in WORKFLOWS.items():
        evaluate, inputs = EVALUATORS[workflow]
        rows = read_table(spark, base_dir, table).where(F.col(key).isNotNull()).select(key, "extracted_at", *(c for c in inputs if c != key))
        found = evaluate(rows, (key, "extracted_at")).select(key, "extracted_at", F.struct("status", "blockers").alias("verdict"))
        parts.append(consecutive_pairs(found, key, "extracted_at", "verdict").select(
            F.lit(workflow).alias("workflow"), F.col(key).alias("record_id"), F.col("extracted_at").alias("changed_at"), "from_status", "to_status"))
    pairs = reduce(DataFrame.unionAll, parts).where("from_status != to_status")
    before, after = F.col("from_status.blockers"), F.col("to_status.blockers")
    return pairs.select("workflow", "record_id", "changed_at", F.col("from_status.status").alias("from_status"), F.col("to_status.status").alias("to_status"),
                        F.array_except(before, after).alias("resolved"), F.array_except(after, before).alias("raised"))


def readiness_audit_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the audit log of the extracts; it is written as a whole, so a rerun enters no change twice."""
    return write_table(readiness_changes(spark, base_dir), spark, "readiness_audit_log", base_dir)


# Reference SQL (DuckDB); tests compare with it.
DAILY_READINESS_TREND_SQL = r"""
WITH versions AS (
  SELECT 'prior_auth' AS workflow, case_id AS id, extracted_at, readiness_status AS status FROM authorization_cases
  UNION ALL SELECT 'onboarding', provider_id, extracted_at, readiness_status FROM provider_onboarding
  UNION ALL SELECT 'claims', claim_id, extracted_at, claim_readiness_status FROM lab_claims
), days AS (
  SELECT DISTINCT workflow, CAST(extracted_at AS DATE) AS day FROM versions WHERE id IS NOT NULL
), lasting AS (
  SELECT workflow, id, status, CAST(extracted_at AS DATE) AS first_day,
    lead(CAST(extracted_at AS DATE)) OVER (PARTITION BY workflow, id ORDER BY extracted_at) AS next_day
  FROM (SELECT DISTINCT * FROM versions WHERE id IS NOT NULL)
)
SELECT d.workflow, d.day, count(*) AS records, count(*) FILTER (WHERE status = 'READY') AS ready,
  count(*) FILTER (WHERE status = 'NEEDS REVIEW') AS needs_review, count(*) FILTER (WHERE status = 'BLOCKED') AS blocked,
  count(*) FILTER (WHERE coalesce(status NOT IN ('READY', 'NEEDS REVIEW', 'BLOCKED'), true)) AS other
FROM days d JOIN lasting v ON v.workflow = d.workflow AND first_day <= d.day AND (next_day > d.day OR next_day IS NULL)
GROUP BY ALL
"""
