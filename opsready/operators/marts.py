"""Client-reporting marts built from the warehouse facts.

Both aggregate the stored status (not the derived one).  The operations mart
joins onboarding measures per clinic and payer to prior-authorization measures
per clinic; the per-clinic side is small, and adaptive execution picks a
broadcast join at run time only when its measured size allows it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsready.functions import mean, rate


def rcm_client_reporting_mart(claim_fact: DataFrame) -> DataFrame:
    """Payer x clinic revenue-cycle mart, highest revenue at risk first."""
    c = F.col
    rev = c("estimated_revenue_at_risk_synthetic").cast("decimal(18,2)")
    return (claim_fact.groupBy("payer_name_mock", "clinic_id").agg(
        F.count(F.lit(1)).alias("claim_count"),
        rate(c("claim_readiness_status") == "READY").alias("clean_claim_readiness_rate"),
        rate(c("claim_readiness_status") == "BLOCKED").alias("blocked_claim_rate"),
        rate(c("claim_readiness_status") == "NEEDS REVIEW").alias("needs_review_claim_rate"),
        rate(c("denial_risk_category") == "high").alias("high_denial_risk_rate"),
        rate(c("payer_rule_status") == "fail").alias("payer_rule_failure_rate"),
        rate(c("prior_auth_status") == "missing").alias("authorization_missing_rate"),
        rate(c("documentation_status").isin("incomplete", "stale")).alias("documentation_missing_rate"),
        F.count_if(F.coalesce(c("aging_bucket").isin("61-90", "90+"), F.lit(False))).alias("aging_claims"),
        F.sum(rev).cast("double").alias("revenue_at_risk_synthetic"),
        mean("data_completeness_score").alias("avg_data_completeness"),
    ).withColumn("synthetic_only_flag", F.lit(True))
     .orderBy(c("revenue_at_risk_synthetic").desc_nulls_last(), c("payer_name_mock").asc_nulls_first(),
              c("clinic_id").asc_nulls_first()))


def healthops_client_reporting_mart(onboarding_fact: DataFrame, authorization_fact: DataFrame) -> DataFrame:
    """Clinic x payer operations mart.

    Prior-authorization measures are per clinic and repeat on each payer row
    of the clinic, so ``pa_cases`` must not be summed over mart rows.  Clinics
    with cases but no onboarding records are absent."""
    c = F.col
    onb = onboarding_fact.groupBy("clinic_id", "payer_name_mock").agg(
        F.count(F.lit(1)).alias("provider_records"),
        rate(c("readiness_status") == "READY").alias("onboarding_ready_rate"),
        rate(c("readiness_status") == "BLOCKED").alias("onboarding_blocked_rate"),
        mean("days_in_stage").alias("avg_days_in_stage"),
        rate(c("is_aging")).alias("aging_task_rate"),
    )
    pa = authorization_fact.groupBy("clinic_id").agg(
        F.count(F.lit(1)).alias("pa_cases"),
        rate(c("readiness_status") == "READY").alias("pa_ready_rate"),
        rate(c("readiness_status") == "BLOCKED").alias("pa_blocked_rate"),
        rate(c("readiness_status") == "NEEDS REVIEW").alias("pa_needs_review_rate"),
        mean("data_completeness_score").alias("pa_avg_completeness"),
    )
    return (onb.join(pa, "clinic_id", "left")
            .withColumn("synthetic_only_flag", F.lit(True))
            .select("clinic_id", "payer_name_mock", "provider_records", "onboarding_ready_rate",
                    "onboarding_blocked_rate", "avg_days_in_stage", "aging_task_rate", "pa_cases",
                    "pa_ready_rate", "pa_blocked_rate", "pa_needs_review_rate", "pa_avg_completeness",
                    "synthetic_only_flag")
            .orderBy(c("clinic_id").asc_nulls_first(), c("payer_name_mock").asc_nulls_first()))
