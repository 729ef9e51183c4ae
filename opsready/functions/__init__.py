"""Column-level helpers shared by the operators: text cleaning, numeric
defaults and rounding, and aggregate building blocks for rates and means."""

from opsready.functions.text import norm, strip, is_unassigned, UNASSIGNED_RULE_VALUES, UNASSIGNED_QUEUE_VALUES
from opsready.functions.numeric import with_default, cents, two_decimals_text, whole_percent_text, not_nan
from opsready.functions.aggregates import rate, mean, empty_string_array

__all__ = [
    "norm", "strip", "is_unassigned", "UNASSIGNED_RULE_VALUES", "UNASSIGNED_QUEUE_VALUES",
    "with_default", "cents", "two_decimals_text", "whole_percent_text", "not_nan",
    "rate", "mean", "empty_string_array",
]
