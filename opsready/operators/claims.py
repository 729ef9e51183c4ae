"""Lab-claim readiness: rule inputs, evaluation, age bucket, revenue at risk
and issue counts.  All are row-level projections with no shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsready import BLOCKED, NEEDS_REVIEW
from opsready.functions import cents, norm, not_nan, whole_percent_text, with_default
from opsready.operators.rules import classify, explanation, first_category, materialize, rule

CLAIM_STATUS_COLUMNS = (
    "eligibility_status", "prior_auth_status", "documentation_status", "coding_status",
    "modifier_status", "payer_rule_status", "timely_filing_status",
)

# Default list price per test category used for synthetic revenue at risk.
DEFAULT_BASE_PRICES = {
    "molecular_diagnostics": 850.0,
    "clinical_chemistry": 120.0,
    "hematology": 95.0,
    "anatomic_pathology": 410.0,
    "microbiology": 180.0,
    "genetic_testing": 1200.0,
}
# Weight of the base price at risk per denial-risk label.
DEFAULT_RISK_WEIGHTS = {"high": 0.9, "medium": 0.4, "low": 0.0}

AGING_BUCKETS = ("0-30", "31-60", "61-90", "90+")


def coerce_fields(df: DataFrame) -> DataFrame:
    """Clean rule inputs: statuses stripped and lower-cased (NULL kept), counts
    and days default to 0, completeness to 1.0; NaN and negatives are kept."""
    return df.withColumns({
        **{c: norm(c) for c in CLAIM_STATUS_COLUMNS},
        "review_required_count": with_default("review_required_count", 0),
        "failed_rule_count": with_default("failed_rule_count", 0),
        "days_since_service": with_default("days_since_service", 0),
        "data_completeness_score": with_default("data_completeness_score", 1.0),
    })


def _rules(c: dict):
    elig, prior, doc, coding, modifier, payer, timely = (c[k] for k in CLAIM_STATUS_COLUMNS)
    failed, review_n, score, days = (c["failed_rule_count"], c["review_required_count"],
                                     c["data_completeness_score"], c["days_since_service"])
    b = [
        rule(elig.isin("inactive", "mismatch"), "eligibility mismatch"),
        rule(prior == "missing", "missing prior authorization"),
        rule(coding.isin("missing", "mismatch"), "procedure / diagnosis mismatch"),
        rule(payer == "fail", "payer-specific rule failed"),
        rule(timely == "expired", "timely filing risk"),
    ]
    earlier = F.lit(False)
    for r in b:
        earlier = earlier | r.predicate
    b.append(rule((failed > 0) & ~earlier, "payer-style rule failed", "payer-specific rule failed"))
    r = [
        rule(elig == "unverified", "eligibility unverified"),
        rule(doc.isin("incomplete", "stale"), "payer documentation incomplete"),
        rule(modifier.isin("missing", "invalid"), "modifier required"),
        rule(payer == "review", "payer rule needs review"),
        rule(timely == "at_risk", "timely filing at risk"),
        rule(review_n > 0, F.concat(review_n.cast("string"), F.lit(" field(s) flagged for review"))),
        rule(not_nan(score) & (score < 0.85),
             F.concat(F.lit("data completeness "), whole_percent_text(score), F.lit("% below 85%"))),
        rule(days > 45, F.concat(F.lit("claim aging ("), days.cast("string"), F.lit(" days since service)"))),
    ]
    return b, r


def claim_evaluation(df: DataFrame):
    """(frame with hidden rule columns, named evaluation Columns) for raw
    claim columns of ``df``."""
    c = {k: norm(k) for k in CLAIM_STATUS_COLUMNS}
    c["failed_rule_count"] = with_default("failed_rule_count", 0)
    c["review_required_count"] = with_default("review_required_count", 0)
    c["data_completeness_score"] = with_default("data_completeness_score", 1.0)
    c["days_since_service"] = with_default("days_since_service", 0)
    df, blockers, reviews = materialize(df, *_rules(c), prefix="_claim")
    out = classify(blockers, reviews)
    out["primary_category"] = F.coalesce(first_category(blockers), first_category(reviews))
    out["denial_risk"] = (F.when(out["_blocked"], F.lit("high"))
                          .when(out["_review"], F.lit("medium")).otherwise(F.lit("low")))
    return df, out


def evaluate_claims(df: DataFrame, keep=("claim_id",)) -> DataFrame:
    """Status, ordered blockers and review reasons, primary category and
    denial-risk label per claim.  Denial risk relabels the status; it is not a
    prediction."""
    df, e = claim_evaluation(df)
    return df.select(*keep, e["status"].alias("status"), e["blockers"].alias("blockers"),
                     e["review_reasons"].alias("review_reasons"),
                     e["primary_category"].alias("primary_category"),
                     e["denial_risk"].alias("denial_risk"))


def explain_claims(df: DataFrame) -> DataFrame:
    ev = evaluate_claims(df)
    return ev.select("claim_id", "status",
                     explanation(F.col("status"), F.col("blockers"), F.col("review_reasons")).alias("explanation"))


def aging_bucket_column(days: Column) -> Column:
    """'0-30' for <= 30 (also NULL or negative), '31-60', '61-90', else '90+'."""
    return (F.when(days.isNull() | (days <= 30), F.lit("0-30"))
            .when(days <= 60, F.lit("31-60"))
            .when(days <= 90, F.lit("61-90"))
            .otherwise(F.lit("90+")))


def aging_bucket(df: DataFrame) -> DataFrame:
    return df.select("claim_id", "days_since_service",
                     aging_bucket_column(F.col("days_since_service")).alias("bucket"))


def revenue_at_risk_column(test_category: Column, denial_risk: Column, days: Column,
                           base_prices=None, risk_weights=None) -> Column:
    """base x weight x (1 + min(days, 120) / 120), in that order, to cents.

    An unpriced or NULL category gives NULL."""
    prices = base_prices or DEFAULT_BASE_PRICES
    weights = risk_weights or DEFAULT_RISK_WEIGHTS
    cat = norm(test_category)
    base = F.coalesce(*[F.when(cat == k, F.lit(float(v))) for k, v in prices.items()],
                      F.lit(None).cast("double"))
    weight = F.coalesce(*[F.when(denial_risk == k, F.lit(float(v))) for k, v in weights.items()],
                        F.lit(None).cast("double"))
    d = with_default(days, 0).cast("double")
    factor = F.lit(1.0) + F.least(d, F.lit(120.0)) / F.lit(120.0)
    return cents(base * weight * factor)


def claim_revenue_at_risk(df: DataFrame) -> DataFrame:
    df, e = claim_evaluation(df)
    return df.select("claim_id", revenue_at_risk_column(
        F.col("test_category"), e["denial_risk"], F.col("days_since_service")).alias("revenue_at_risk"))


def claim_issue_counts(df: DataFrame) -> DataFrame:
    """Missing-field count (0-4) and failed-rule count (0-1) from the statuses."""
    def hit(c, v):
        return F.when(norm(c) == v, 1).otherwise(0)
    missing = (hit("coding_status", "missing") + hit("prior_auth_status", "missing")
               + hit("modifier_status", "missing") + hit("documentation_status", "incomplete"))
    return df.select("claim_id", missing.cast("int").alias("missing_field_count"),
                     hit("payer_rule_status", "fail").cast("int").alias("failed_rule_count"))


def claim_readiness_snapshot(df: DataFrame, extra=()) -> DataFrame:
    """Evaluation, bucket and revenue at risk of each claim version."""
    df, e = claim_evaluation(df)
    return df.select(
        "claim_id", "extracted_at", *extra,
        e["status"].alias("status"), e["primary_category"].alias("primary_category"),
        e["denial_risk"].alias("denial_risk"),
        aging_bucket_column(F.col("days_since_service")).alias("bucket"),
        revenue_at_risk_column(F.col("test_category"), e["denial_risk"],
                               F.col("days_since_service")).alias("revenue_at_risk"),
    )


__all__ = [
    "coerce_fields", "evaluate_claims", "explain_claims", "aging_bucket", "claim_revenue_at_risk",
    "claim_issue_counts", "claim_readiness_snapshot", "claim_evaluation",
    "aging_bucket_column", "revenue_at_risk_column", "BLOCKED", "NEEDS_REVIEW",
]
