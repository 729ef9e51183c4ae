"""Room for an operator's own columns beside those of its input, whatever they are called."""

from __future__ import annotations

from pyspark.sql import DataFrame


def neutral(rows: DataFrame, *used: str) -> DataFrame:
    """``rows`` with all columns but ``used`` renamed, so that no column an operator adds can clash.

    Positions stay, so that ``toDF`` gives the old names back."""
    return rows.toDF(*(c if c in used else f"column {i}" for i, c in enumerate(rows.columns)))
