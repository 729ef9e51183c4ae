"""Readiness metrics over stored labels.

Every metric is one aggregate Column, so a table's metrics cost one scan and
one aggregation with partial (map-side) aggregation before the shuffle; a hot
clinic or payer therefore never lands as raw rows on one task.  Stored
statuses count only when exactly READY, NEEDS REVIEW or BLOCKED; rates divide
by all rows (other labels and NULL included) and are 0.0 on empty input.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsready import BLOCKED, NEEDS_REVIEW, READY, STATES
from opsready.functions import is_unassigned, mean, rate

STATE_RANK = {READY: 1, NEEDS_REVIEW: 2, BLOCKED: 3}
AGED_BUCKETS = ("61-90", "90+")
BUCKET_ORDER = ("0-30", "31-60", "61-90", "90+")


def _is(c, value) -> Column:
    return F.coalesce(F.col(c) == value, F.lit(False))


def status_rates(df: DataFrame, status_col: str) -> DataFrame:
    """One row: ready, needs-review and blocked shares."""
    return df.agg(rate(_is(status_col, READY)).alias("ready_rate"),
                  rate(_is(status_col, NEEDS_REVIEW)).alias("needs_review_rate"),
                  rate(_is(status_col, BLOCKED)).alias("blocked_rate"))


def status_counts(df: DataFrame, status_col: str) -> DataFrame:
    """One row: counts of each state (0 when absent, also on empty input)."""
    return df.agg(*[F.count_if(_is(status_col, s)).alias(s) for s in STATES])


def status_distribution(df: DataFrame, status_col: str) -> DataFrame:
    """Three rows (status, rank, records), zero-filled, in state order."""
    counts = status_counts(df, status_col)
    stack = ", ".join(f"'{s}', {STATE_RANK[s]}, `{s}`" for s in STATES)
    return counts.selectExpr(f"stack(3, {stack}) as (status, rank, records)")


def averages(df: DataFrame, columns: dict) -> DataFrame:
    """One row of means (NULL and NaN skipped, 0.0 over no rows)."""
    return df.agg(*[mean(src).alias(name) for name, src in columns.items()])


def aging_rate(df: DataFrame, age_col: str, threshold: int = 30) -> DataFrame:
    return df.agg(F.lit(int(threshold)).alias("threshold"),
                  rate(F.col(age_col) > F.lit(int(threshold))).alias("aging_rate"))


def payer_clinic_ready_matrix(df: DataFrame) -> DataFrame:
    """READY share per (clinic, payer) pair that occurs, long form."""
    return (df.where(F.col("clinic_id").isNotNull() & F.col("payer_name_mock").isNotNull())
            .groupBy("clinic_id", "payer_name_mock")
            .agg(F.count(F.lit(1)).alias("records"), rate(_is("readiness_status", READY)).alias("ready_rate")))


def payer_clinic_ready_pivot(df: DataFrame, payers=None) -> DataFrame:
    """The same matrix pivoted: clinics as rows, payers as columns; unseen
    pairs are NULL.  Pass ``payers`` to avoid the extra job that discovers them."""
    flagged = df.where(F.col("clinic_id").isNotNull() & F.col("payer_name_mock").isNotNull()) \
        .withColumn("_ready", F.when(_is("readiness_status", READY), 1.0).otherwise(0.0))
    grouped = flagged.groupBy("clinic_id")
    pivoted = grouped.pivot("payer_name_mock", list(payers)) if payers is not None else grouped.pivot("payer_name_mock")
    return pivoted.agg(F.avg("_ready"))


def category_distribution(df: DataFrame, col: str, out: str = "records") -> DataFrame:
    """Count per distinct category, excluding NULL and the text 'none'."""
    return (df.where(F.col(col).isNotNull() & (F.col(col) != "none"))
            .groupBy(col).agg(F.count(F.lit(1)).alias(out)))


def denial_risk_distribution(df: DataFrame) -> DataFrame:
    """Count and share per non-NULL stored denial-risk category.

    The share's denominator is summed over the grouped rows (one per
    category), never over detail rows."""
    grouped = (df.where(F.col("denial_risk_category").isNotNull())
               .groupBy("denial_risk_category").agg(F.count(F.lit(1)).alias("claims")))
    return grouped.withColumn("share", F.col("claims") / F.sum("claims").over(Window.partitionBy()))


def claim_status_rates(df: DataFrame) -> DataFrame:
    s = "claim_readiness_status"
    return df.agg(rate(_is(s, READY)).alias("clean_claim_readiness_rate"),
                  rate(_is(s, BLOCKED)).alias("blocked_claim_rate"),
                  rate(_is(s, NEEDS_REVIEW)).alias("needs_review_claim_rate"))


def aging_bucket_distribution(df: DataFrame) -> DataFrame:
    """Four rows in bucket order when there is any claim, else none."""
    counts = df.agg(F.count(F.lit(1)).alias("_n"),
                    *[F.count_if(_is("aging_bucket", b)).alias(f"b{i}") for i, b in enumerate(BUCKET_ORDER)])
    stack = ", ".join(f"'{b}', {i + 1}, b{i}" for i, b in enumerate(BUCKET_ORDER))
    return (counts.where(F.col("_n") > 0)
            .selectExpr(f"stack(4, {stack}) as (bucket, position, claims)"))


def revenue_sum(col="estimated_revenue_at_risk_synthetic") -> Column:
    """Exact sum of a column in cents; 0.00 when there are no values."""
    value = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(value.cast("decimal(18,2)")), F.lit(0).cast("decimal(18,2)")) \
        .cast("decimal(18,2)")


def revenue_at_risk_total(df: DataFrame) -> DataFrame:
    return df.agg(revenue_sum().alias("revenue_at_risk_synthetic"))


def revenue_at_risk_by_payer(df: DataFrame) -> DataFrame:
    return (df.where(F.col("payer_name_mock").isNotNull())
            .groupBy("payer_name_mock").agg(revenue_sum().alias("revenue_at_risk_synthetic")))


def open_count_by_owner(df: DataFrame, status_col: str, out: str = "open_claims") -> DataFrame:
    """Non-READY rows (NULL status kept) per stored owner; NULL owner dropped."""
    return (df.where(~F.col(status_col).eqNullSafe(READY) & F.col("owner_team").isNotNull())
            .groupBy("owner_team").agg(F.count(F.lit(1)).alias(out)))


def owner_workload(df: DataFrame, status_col: str) -> DataFrame:
    return (df.where(~F.col(status_col).eqNullSafe(READY) & F.col("owner_team").isNotNull())
            .groupBy("owner_team")
            .agg(F.count_if(_is(status_col, BLOCKED)).alias("blocked"),
                 F.count_if(_is(status_col, NEEDS_REVIEW)).alias("needs_review")))


def readiness_scorecard(df: DataFrame, keys) -> DataFrame:
    """Per group: records, the three state counts, other, and READY share.

    ``df`` holds a ``status`` column; ``keys`` are the grouping columns."""
    return (df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(_is("status", READY)).alias("ready"),
        F.count_if(_is("status", NEEDS_REVIEW)).alias("needs_review"),
        F.count_if(_is("status", BLOCKED)).alias("blocked"))
        .withColumn("other", F.col("records") - F.col("ready") - F.col("needs_review") - F.col("blocked"))
        .withColumn("ready_rate", (F.col("ready") / F.col("records")).cast("double")))


def unassigned_open(status_col: str = "status", owner_col: str = "owner_team") -> Column:
    return ~F.col(status_col).eqNullSafe(READY) & is_unassigned(owner_col)
