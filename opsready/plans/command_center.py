"""End-to-end refresh of the operations command center."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsready.operators import metrics as m
from opsready.operators import queues as q
from opsready.plans.metrics import kpis_from_stack
from opsready.plans.queues import CASE_ITEM_INPUTS, CLAIM_ITEM_INPUTS, ONB_ITEM_INPUTS, items_from_current
from opsready.plans.readiness import current_cases, current_claims, current_onboarding
from opsready.sources.schemas import WORKFLOWS
from opsready.sources.storage import checkpointed, write_table


def command_center_refresh(spark: SparkSession, base_dir: str, top_limit: int = 6) -> DataFrame:
    """Load the extracts, keep current records, write the priority-ordered
    work queue, the top actions, the status matrix and the KPIs; return the
    KPIs.

    Each table's current versions are selected once (one shuffle per table)
    and checkpointed to the cluster's checkpoint folder; every output derives
    from those frames, and top actions read the written queue.  Every output
    is overwritten, so a rerun after a stop replaces it."""
    cases = checkpointed(current_cases(spark, base_dir, CASE_ITEM_INPUTS))
    onb = checkpointed(current_onboarding(spark, base_dir, ONB_ITEM_INPUTS))
    claims = checkpointed(current_claims(spark, base_dir, CLAIM_ITEM_INPUTS + ("aging_bucket",)))

    queue = q.unified_work_queue(items_from_current(cases, onb, claims), ordered=True)
    queue = write_table(queue, spark, "command_center/work_queue", base_dir)
    write_table(q.top_actions(queue, top_limit), spark, "command_center/top_actions", base_dir)

    stacked = (cases.select(F.lit("prior_auth").alias("workflow"), F.col("readiness_status").alias("status"),
                            "owner_team", F.lit(None).cast("string").alias("aging_bucket"),
                            F.lit(None).cast("double").alias("estimated_revenue_at_risk_synthetic"))
               .unionByName(onb.select(F.lit("onboarding").alias("workflow"),
                                       F.col("readiness_status").alias("status"), "owner_team",
                                       F.lit(None).cast("string").alias("aging_bucket"),
                                       F.lit(None).cast("double").alias("estimated_revenue_at_risk_synthetic")))
               .unionByName(claims.select(F.lit("claims").alias("workflow"),
                                          F.col("claim_readiness_status").alias("status"), "owner_team",
                                          "aging_bucket", "estimated_revenue_at_risk_synthetic")))
    counts = {(w, s): F.count_if((F.col("workflow") == w) & (F.col("status") == s)) for w in WORKFLOWS for s in m.STATE_RANK}
    rows = F.array(*(F.struct(F.lit(s).alias("status"), *(counts[w, s].alias(w) for w in WORKFLOWS)) for s in m.STATE_RANK))
    matrix = stacked.agg(rows.alias("rows")).select(F.inline("rows"))
    write_table(matrix, spark, "command_center/status_matrix", base_dir)
    return write_table(kpis_from_stack(stacked), spark, "command_center/kpis", base_dir)
