"""Data-quality checks on the raw extracts.

Each check yields (position, check, passed, detail).  The row-level checks of a
suite fold into one aggregation; the duplicate checks aggregate per id with
partial aggregation before the shuffle; schema checks read only the schema.
"""


from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from opsready import BLOCKED, STATES
from opsready.functions import is_unassigned

# Words of column names that point at one person: how to reach them, when they
# were born, numbers issued to them; and words that do so only next to each other.
PERSONAL_WORDS = {"address", "birth", "birthday", "birthdate", "dob", "email", "fax", "mobile", "mrn", "passport", "phone",
                  "postcode", "ssn", "street", "telephone", "zip"}
PERSONAL_PAIRS = {(who, "name") for who in ("patient", "first", "last", "middle", "full")} | {
    (who, "id") for who in ("member", "subscriber", "patient")} | {("social", "security"), ("medical", "record")}
PHI_EXEMPT_SUFFIX = "_mock"

SUITES = {
    "authorization_cases": {
        "id": "case_id", "status": "readiness_status",
        "required": ("case_id", "clinic_id", "readiness_status", "owner_team", "synthetic_only_flag", "payer_type",
                     "missing_field_count", "failed_blocker_count", "review_required_count",
                     "data_completeness_score"),
        "unique": ("case_id",), "owner_check": True,
        "non_negative": ("missing_field_count", "failed_blocker_count", "review_required_count", "days_to_ready"),
        "score": "data_completeness_score",
    },
    "provider_onboarding": {
        "id": "provider_id", "status": "readiness_status",
        "required": ("provider_id", "clinic_id", "readiness_status", "owner_team", "synthetic_only_flag",
                     "payer_name_mock", "readiness_score", "days_in_stage"),
        "unique": ("provider_id",), "owner_check": False,
        "non_negative": ("days_in_stage",), "score": "readiness_score",
    },
    "lab_claims": {
        "id": "claim_id", "status": "claim_readiness_status",
        "required": ("claim_id", "clinic_id", "claim_readiness_status", "owner_team", "synthetic_only_flag",
                     "accession_id_mock", "payer_name_mock", "denial_risk_category", "days_since_service",
                     "estimated_revenue_at_risk_synthetic", "data_completeness_score"),
        "unique": ("claim_id", "accession_id_mock"), "owner_check": True,
        "non_negative": ("days_since_service", "missing_field_count", "failed_rule_count", "review_required_count",
                         "estimated_revenue_at_risk_synthetic"),
        "score": "data_completeness_score",
    },
}


def phi_like_columns(columns, exempt=PHI_EXEMPT_SUFFIX):
    """Column names that look like personal identifiers (schema only)."""
    out = []
    for name in columns:
        words = name.lower().split("_")
        if not name.lower().endswith(exempt) and (PERSONAL_WORDS.intersection(words)
                                                  or PERSONAL_PAIRS.intersection(zip(words, words[1:]))):
            out.append(name)
    return out


def _check(position: int, name: str, passed: Column, detail: Column) -> Column:
    return F.struct(F.lit(position).alias("position"), F.lit(name).alias("check"),
                    passed.alias("passed"), detail.alias("detail"))


def duplicate_check(df: DataFrame, column: str, position: int) -> DataFrame:
    """No value of ``column`` on more than one row; NULLs equal each other."""
    if column not in df.columns:
        return df.sparkSession.createDataFrame(
            [(position, f"no_duplicate_{column}", False, f"column {column} is absent")],
            "position int, check string, passed boolean, detail string")
    per_id = df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    return per_id.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("extra")).select(
        F.lit(position).alias("position"), F.lit(f"no_duplicate_{column}").alias("check"),
        (F.col("extra") == 0).alias("passed"),
        F.concat(F.col("extra").cast("string"), F.lit(" rows repeat an existing value")).alias("detail"))


def run_suite(df: DataFrame, table: str) -> DataFrame:
    """The table's checks in order, without the final verdict row."""
    cfg = SUITES[table]
    cols = set(df.columns)
    checks = []
    pos = 1
    missing = [c for c in cfg["required"] if c not in cols]
    checks.append(_check(pos, "required_fields_present", F.lit(not missing),
                         F.lit("missing: " + ", ".join(missing) if missing else "all required columns present")))
    pos += 1
    dup_positions = {}
    for col in cfg["unique"]:
        dup_positions[col] = pos
        pos += 1
    status = cfg["status"]
    if status in cols:
        invalid = F.count_if(~F.coalesce(F.col(status).isin(*STATES), F.lit(False)))
        checks.append(_check(pos, "valid_readiness_status", invalid == 0,
                             F.concat(invalid.cast("string"), F.lit(" rows with a status outside the allowed set"))))
    else:
        checks.append(_check(pos, "valid_readiness_status", F.lit(False), F.lit(f"column {status} is absent")))
    pos += 1
    if cfg["owner_check"]:
        if status in cols and "owner_team" in cols:
            orphan = F.count_if(F.coalesce(F.col(status) == BLOCKED, F.lit(False)) & is_unassigned("owner_team"))
            checks.append(_check(pos, "owner_present_for_blocked", orphan == 0,
                                 F.concat(orphan.cast("string"), F.lit(" blocked rows without an owner"))))
        else:
            checks.append(_check(pos, "owner_present_for_blocked", F.lit(False), F.lit("status or owner absent")))
        pos += 1
    present = [c for c in cfg["non_negative"] if c in cols]
    negative = [F.when(F.coalesce(F.max(F.col(c) < 0), F.lit(False)), F.lit(c)) for c in present]
    neg_list = F.concat_ws(", ", *negative) if negative else F.lit("")
    checks.append(_check(pos, "non_negative_numeric_fields", neg_list == "",
                         F.when(neg_list == "", F.lit("no negative values"))
                         .otherwise(F.concat(F.lit("negative values in: "), neg_list))))
    pos += 1
    score = cfg["score"]
    if score in cols:
        s = F.col(score)
        outside = F.count_if(~F.isnan(s) & ((s < 0) | (s > 1)))
        checks.append(_check(pos, "score_between_0_and_1", outside == 0,
                             F.concat(outside.cast("string"), F.lit(f" values of {score} outside [0, 1]"))))
    else:
        checks.append(_check(pos, "score_between_0_and_1", F.lit(True), F.lit(f"column {score} is absent")))
    pos += 1
    if "synthetic_only_flag" in cols:
        n = F.count(F.lit(1))
        not_true = F.count_if(~F.coalesce(F.col("synthetic_only_flag"), F.lit(False)))
        checks.append(_check(pos, "synthetic_only_flag_true", (n > 0) & (not_true == 0),
                             F.concat(not_true.cast("string"), F.lit(" of "), n.cast("string"),
                                      F.lit(" rows not flagged synthetic"))))
    else:
        checks.append(_check(pos, "synthetic_only_flag_present", F.lit(False), F.lit("flag column absent")))
    pos += 1
    phi = phi_like_columns(df.columns)
    checks.append(_check(pos, "no_phi_like_columns", F.lit(not phi),
                         F.lit("identifier-like columns: " + ", ".join(phi) if phi else "no identifier-like columns")))
    row_checks = df.agg(F.array(*checks).alias("_c")).select(F.inline("_c"))
    out = row_checks
    for col, p in dup_positions.items():
        out = out.unionByName(duplicate_check(df, col, p))
    return out


def with_verdict(checks: DataFrame) -> DataFrame:
    """Append ``all_checks_passed`` (true for no checks) after the checks."""
    verdict = checks.agg(
        (F.coalesce(F.max("position"), F.lit(0)) + 1).cast("int").alias("position"),
        F.lit("all_checks_passed").alias("check"),
        F.coalesce(F.bool_and("passed"), F.lit(True)).alias("passed"),
        F.concat(F.count_if(~F.col("passed")).cast("string"), F.lit(" checks failed")).alias("detail"))
    return checks.unionByName(verdict)


def row_digest(df: DataFrame) -> Column:
    """A 128-bit digest of the whole row: two xxhash64 chains over every
    column and its NULL flag (Spark's hashes skip NULLs, so the flags keep
    (NULL, x) apart from (x, NULL)), seeded apart by a leading constant.  Maps
    are hashed through their JSON text.  For 10^12 distinct rows the chance of
    any collision is about 1e-15; computing it costs a fraction of a
    cryptographic digest of the row's text."""
    parts = []
    for f in df.schema.fields:
        value = F.to_json(F.col(f.name)) if isinstance(f.dataType, MapType) else F.col(f.name)
        parts += [value, F.col(f.name).isNull()]
    return F.struct(F.xxhash64(F.lit(1), *parts).alias("a"), F.xxhash64(F.lit(2), *reversed(parts)).alias("b"))


def duplicate_profile(df: DataFrame, table: str, id_columns) -> DataFrame:
    """Per id column: rows, extra rows per id (NULL is one value), repeated
    ids and exact repeat rows.

    Whole rows are compared by a 128-bit digest (:func:`row_digest`),
    computed once per table however many id columns are profiled: one
    aggregation by (ids, digest) feeds every id column, so it shuffles digests
    instead of whole rows.  Every aggregation combines partially on each task
    first, so an id held by a large share of the rows never reaches one task
    as raw rows."""
    id_columns = [id_columns] if isinstance(id_columns, str) else list(id_columns)
    names = [f"_id{i}" for i in range(len(id_columns))]
    digest = row_digest(df)
    rows = (df.select(*[F.col(c).alias(n) for c, n in zip(id_columns, names)], digest.alias("_row"))
            .groupBy(*names, "_row").agg(F.count(F.lit(1)).alias("_copies")))
    out = None
    for column, name in zip(id_columns, names):
        per_id = rows.groupBy(name).agg(F.sum("_copies").alias("_n"), F.sum(F.col("_copies") - 1).alias("_rep"))
        part = per_id.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
            F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("extra_rows"),
            F.count_if(F.col("_n") > 1).cast("long").alias("duplicated_ids"),
            F.coalesce(F.sum("_rep"), F.lit(0)).cast("long").alias("exact_repeat_rows"),
        ).select(F.lit(table).alias("table_name"), F.lit(column).alias("id_column"), "*")
        out = part if out is None else out.unionByName(part)
    return out


# Expected status mix per operating scenario, in percent, inclusive:
# (READY low, high), (NEEDS REVIEW low, high), (BLOCKED low, high).
SCENARIO_BANDS = {
    "stable_operations": ((60, 80), (10, 25), (5, 18)),
    "moderate_backlog": ((40, 58), (25, 40), (15, 32)),
    "high_friction_payer_environment": ((22, 42), (22, 40), (30, 50)),
    "onboarding_surge": ((30, 52), (28, 45), (15, 34)),
    "rcm_cleanup_queue": ((25, 45), (18, 35), (30, 52)),
}


def status_mix_bands(rates: DataFrame, bands=None) -> DataFrame:
    """Each workflow's stored rates against every scenario's band.  Bands are
    literal expressions expanded per rates row, so no join is needed."""
    table = bands or SCENARIO_BANDS
    rate_cols = {"READY": "ready_rate", "NEEDS REVIEW": "needs_review_rate", "BLOCKED": "blocked_rate"}
    entries = []
    for scenario, triple in table.items():
        for status, (lo, hi) in zip(("READY", "NEEDS REVIEW", "BLOCKED"), triple):
            r = F.col(rate_cols[status])
            entries.append(F.struct(F.lit(scenario).alias("scenario"), F.lit(status).alias("status"),
                                    r.alias("rate"), F.lit(lo / 100.0).alias("low"), F.lit(hi / 100.0).alias("high"),
                                    ((r >= lo / 100.0) & (r <= hi / 100.0)).alias("within")))
    return rates.select("workflow", F.inline(F.array(*entries)))
