"""Text cleaning for labels that arrive as source systems send them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Owner-team texts that mean "nobody owns this record" in the application rules.
UNASSIGNED_RULE_VALUES = ("", "unassigned", "none", "n/a")
# The work queue, KPIs and checks also treat a literal "nan" as unassigned.
UNASSIGNED_QUEUE_VALUES = ("", "unassigned", "none", "n/a", "nan")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Whitespace removed around labels: space, tab, line feed, carriage return,
# vertical tab and form feed.
WHITESPACE = " \t\n\r\u000b\u000c"


def strip(c) -> Column:
    """Remove surrounding whitespace (spaces, tabs, line breaks); NULL stays NULL.

    Plain ``trim`` only removes spaces, so the whitespace set is passed
    explicitly (a character trim is about three times cheaper than a regex)."""
    return F.trim(_col(c), F.lit(WHITESPACE))


def norm(c) -> Column:
    """Stripped and lower-cased text, the form every rule compares against."""
    return F.lower(strip(c))


def is_unassigned(owner, values=UNASSIGNED_QUEUE_VALUES) -> Column:
    """True when an owner team is NULL or one of the unassigned spellings."""
    o = _col(owner)
    return o.isNull() | norm(o).isin(list(values))
