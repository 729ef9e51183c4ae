"""Aggregate building blocks.

Every metric is an aggregate Column, so any set of metrics over a table costs
one scan and one (partial plus final) aggregation, and can take grouping keys.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rate(predicate: Column) -> Column:
    """Share of rows where ``predicate`` is true; NULL counts as false and the
    rate of no rows is 0.0."""
    return F.coalesce(
        F.try_divide(F.count_if(F.coalesce(predicate, F.lit(False))), F.count(F.lit(1))),
        F.lit(0.0),
    ).cast("double")


def mean(c) -> Column:
    """Mean skipping NULL and NaN; 0.0 over no rows, NULL when every value is
    NULL or NaN."""
    v = _col(c).cast("double")
    return F.when(F.count(F.lit(1)) == 0, F.lit(0.0)).otherwise(
        F.avg(F.when(~F.isnan(v), v))
    )


def empty_string_array() -> Column:
    return F.array().cast("array<string>")
