"""opsready: operations-readiness analytics on Spark.

Labels prior-authorization cases, provider-onboarding records and lab claims as
READY, NEEDS REVIEW or BLOCKED with deterministic, explainable rules, applies
payer rulesets to JSON case documents, and turns the results into work queues,
metrics, reporting marts and data-quality reports.  Every operator takes and
returns DataFrames and is expressed with built-in Spark SQL functions, so the
optimizer can push filters to the scans, prune columns and keep row-level work
inside whole-stage code generation.
"""

READY = "READY"
NEEDS_REVIEW = "NEEDS REVIEW"
BLOCKED = "BLOCKED"
STATES = (READY, NEEDS_REVIEW, BLOCKED)
