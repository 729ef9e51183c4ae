"""Reports that leave the operations team: one document per recipient."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsready import BLOCKED, NEEDS_REVIEW, READY
from opsready.operators import authorization as pa
from opsready.operators import claims as cl
from opsready.operators import onboarding as ob
from opsready.plans.documents import missing_documentation_requests
from opsready.plans.readiness import CLAIM_RULE_INPUTS, ONB_RULE_INPUTS, PA_RULE_INPUTS, current_cases, current_claims, current_onboarding
from opsready.plans.rulesets import readiness_responses_frame
from opsready.sources.storage import table_location


def _record_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many current records of a clinic have each status and each blocker: clinic_id, kind, name, n."""
    keep = ("clinic_id",)
    evaluated = (pa.evaluate_authorization(current_cases(spark, base_dir, (*PA_RULE_INPUTS, *keep)), keep),
                 ob.evaluate_onboarding(current_onboarding(spark, base_dir, (*ONB_RULE_INPUTS, *keep)), keep),
                 cl.evaluate_claims(current_claims(spark, base_dir, (*CLAIM_RULE_INPUTS, *keep)), keep))

    def entry(kind: str, name: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), name.alias("name"))
    entries = F.concat(F.array(entry("status", F.col("status"))), F.transform(F.array_distinct("blockers"), lambda b: entry("blocker", b)))
    first, *others = (rows.select("clinic_id", F.inline(entries)) for rows in evaluated)
    for rows in others:
        first = first.unionByName(rows)
    return first.groupBy("clinic_id", "kind", "name").agg(F.count("*").alias("n"))


def _field_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many cases of a clinic lack a field, or need a review of it: clinic_id, kind, name, n."""
    missing = missing_documentation_requests(spark, base_dir).where("clinic_id is not null").select("clinic_id", "case_id", F.lit("missing").alias("kind"), F.col("field").alias("name"))
    review = readiness_responses_frame(spark, base_dir).select("case_id", F.lit("review").alias("kind"), F.explode("review_required_fields").alias("name"))
    review = review.join(current_cases(spark, base_dir, ("clinic_id",)).select("case_id", "clinic_id"), "case_id")
    return missing.unionByName(review).distinct().groupBy("clinic_id", "kind", "name").agg(F.count("*").alias("n"))


def clinic_readiness_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per clinic: its current records by evaluated status, and what holds them up, most frequent first."""
    counts = _record_counts(spark, base_dir).unionByName(_field_counts(spark, base_dir))

    def total(*statuses: str) -> Column:
        return F.coalesce(F.sum(F.when((F.col("kind") == "status") & F.col("name").isin(*statuses), F.col("n"))), F.lit(0))

    def ranked(kind: str) -> Column:
        # Only blocker texts and ruleset fields are listed, so a list stays short however many records there are.
        listed = F.array_sort(F.collect_list(F.when(F.col("kind") == kind, F.struct((-F.col("n")).alias("least"), "name"))))
        return F.transform(listed, lambda e: F.struct(e["name"].alias("name"), (-e["least"]).alias("count")))
    return counts.groupBy("clinic_id").agg(
        total(READY, NEEDS_REVIEW, BLOCKED).alias("records"), total(READY).alias("ready"), total(NEEDS_REVIEW).alias("needs_review"), total(BLOCKED).alias("blocked"),
        ranked("blocker").alias("blockers"), ranked("missing").alias("missing_fields"), ranked("review").alias("review_fields"))


def clinic_readiness_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the readiness report of every clinic as a JSON document on a line of its own, and return them all."""
    reports, path = clinic_readiness_frame(spark, base_dir), table_location(spark, "clinic_readiness_report", base_dir)
    reports.write.mode("overwrite").json(path)
    return spark.read.schema(reports.schema).json(path)
