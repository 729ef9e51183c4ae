"""Prior-authorization readiness: evaluation, explanation and path to READY."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsready import BLOCKED, NEEDS_REVIEW, READY
from opsready.functions import empty_string_array, norm, not_nan, strip, whole_percent_text, with_default
from opsready.operators.rules import classify, explanation, materialize, rule

# Missing fields that block a case outright.
CRITICAL_FIELDS = ("diagnosis", "medication", "authorization_type", "disease_activity_evidence",
                   "provider_specialty")


def authorization_evaluation(df: DataFrame):
    """(frame with hidden rule columns, named evaluation Columns)."""
    failed = with_default("failed_blocker_count", 0)
    missing_n = with_default("missing_field_count", 0)
    review_n = with_default("review_required_count", 0)
    score = with_default("data_completeness_score", 0.0)
    band = norm("confidence_band")
    field = strip("top_missing_field")
    blockers = [
        rule(failed > 0, F.concat(failed.cast("string"), F.lit(" payer-style blocker(s) failed"))),
        rule((missing_n > 0) & field.isin(*CRITICAL_FIELDS),
             F.concat(F.lit("critical field missing: "), field)),
    ]
    reviews = [
        rule(band.isin("low", "medium"), F.concat(band, F.lit(" extraction confidence"))),
        rule(review_n > 0, F.concat(review_n.cast("string"), F.lit(" field(s) flagged for review"))),
        rule(not_nan(score) & (score < 0.85),
             F.concat(F.lit("data completeness "), whole_percent_text(score), F.lit("% below 85%"))),
    ]
    df, blockers, reviews = materialize(df, blockers, reviews, prefix="_case")
    out = classify(blockers, reviews)
    out["missing_fields"] = F.when((missing_n > 0) & field.isNotNull() & (field != ""),
                                   F.array(field)).otherwise(empty_string_array())
    return df, out


def evaluate_authorization(df: DataFrame, keep=("case_id",)) -> DataFrame:
    """Status, ordered blockers and review reasons, and missing fields per case.

    A NULL completeness score counts as 0.0 and so asks for review; NaN fires
    nothing.  ``missing_fields`` lists the stripped top missing field whenever
    the count is positive, whatever the status."""
    df, e = authorization_evaluation(df)
    return df.select(*keep, e["status"].alias("status"), e["blockers"].alias("blockers"),
                     e["review_reasons"].alias("review_reasons"),
                     e["missing_fields"].alias("missing_fields"))


def explain_authorization(df: DataFrame) -> DataFrame:
    df, e = authorization_evaluation(df)
    return df.select("case_id", e["status"].alias("status"),
                     explanation(e["status"], e["blockers"], e["review_reasons"]).alias("explanation"))


def authorization_path_to_ready(df: DataFrame,
                                ready_step: str = "No action needed — case is READY") -> DataFrame:
    """One row per ordered step that would make a case READY."""
    df, e = authorization_evaluation(df)
    steps = (F.when(e["status"] == BLOCKED,
                    F.transform(e["blockers"], lambda b: F.concat(F.lit("Resolve blocker: "), b)))
             .when(e["status"] == NEEDS_REVIEW,
                   F.transform(e["review_reasons"], lambda r: F.concat(F.lit("Clear review item: "), r)))
             .otherwise(F.array(F.lit(ready_step))))
    # The outer generator keeps Spark from inferring a size filter that would
    # evaluate the rules twice; every case has at least one step.
    return (df.select("case_id", F.posexplode_outer(steps).alias("pos", "step"))
            .where(F.col("pos").isNotNull())
            .select("case_id", (F.col("pos") + 1).cast("int").alias("step_no"), "step"))


__all__ = ["evaluate_authorization", "explain_authorization", "authorization_path_to_ready",
           "authorization_evaluation", "CRITICAL_FIELDS", "READY"]
