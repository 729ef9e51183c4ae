"""Data-quality checks: passing and failing inputs for each check."""

import math
import os

from pyspark.sql import Row

from opsready.operators import quality as dq
from opsready.plans import quality
from opsready.sources.schemas import AUTHORIZATION_CASES


def cases(spark, records):
    base = {f.name: None for f in AUTHORIZATION_CASES.fields}
    rows = [Row(**{**base, **r}) for r in records]
    return spark.createDataFrame(rows, AUTHORIZATION_CASES)


GOOD = dict(case_id="A", clinic_id="C", payer_type="x", readiness_status="READY", missing_field_count=0,
            failed_blocker_count=0, review_required_count=0, days_to_ready=0, data_completeness_score=0.9,
            owner_team="Intake", synthetic_only_flag=True)


def results(spark, records):
    df = dq.with_verdict(dq.run_suite(cases(spark, records), "authorization_cases"))
    return {r.check: r.passed for r in df.collect()}


def test_clean_table_passes(spark):
    got = results(spark, [GOOD, {**GOOD, "case_id": "B"}])
    assert all(got.values()) and len(got) == 9


def test_each_check_fails(spark):
    bad = [
        {**GOOD, "case_id": "A"}, {**GOOD, "case_id": "A"},
        {**GOOD, "case_id": "B", "readiness_status": None},
        {**GOOD, "case_id": "C", "readiness_status": "BLOCKED", "owner_team": " N/A"},
        {**GOOD, "case_id": "D", "days_to_ready": -1},
        {**GOOD, "case_id": "E", "data_completeness_score": 1.2},
        {**GOOD, "case_id": "F", "synthetic_only_flag": None},
    ]
    got = results(spark, bad)
    assert not any(v for k, v in got.items() if k not in ("required_fields_present", "no_phi_like_columns"))


def test_nan_score_and_empty_table(spark):
    got = results(spark, [{**GOOD, "data_completeness_score": math.nan}])
    assert got["score_between_0_and_1"]
    empty = results(spark, [])
    assert not empty["synthetic_only_flag_true"] and not empty["all_checks_passed"]


def test_identifier_like_columns():
    assert dq.phi_like_columns(["patient_dob", "dob", "MRN", "member_id_mock", "home_address", "zip_code"]) == [
        "patient_dob", "dob", "MRN", "home_address", "zip_code"]


def test_duplicate_profile(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), (None, 3), (None, 3)], "id string, v int")
    r = dq.duplicate_profile(df, "t", "id").first()
    assert (r.rows, r.extra_rows, r.duplicated_ids, r.exact_repeat_rows) == (5, 3, 2, 2)


def test_suites_on_extracts(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    df = quality.claims_quality_suite(spark, folder)
    rows = df.collect()
    assert [r.position for r in rows] == list(range(1, 11))
    assert rows[-1].check == "all_checks_passed"
    assert rows[-1].passed == all(r.passed for r in rows[:-1])


def test_status_mix_bands_shape(spark, data_dir):
    df = quality.dq_status_mix_bands(spark, os.path.join(data_dir, "sf0.01"))
    assert df.count() == 45
    assert all(r.within == (r.low <= r.rate <= r.high) for r in df.collect())


def test_suite_notices_absent_and_personal_columns(spark, tmp_path):
    extract = cases(spark, [GOOD]).drop("payer_type").withColumnRenamed("medication", "patient_name")
    extract.write.parquet(str(tmp_path / "authorization_cases.parquet"))
    got = {r.check: r.passed for r in quality.authorization_quality_suite(spark, str(tmp_path)).collect()}
    assert not got["required_fields_present"] and not got["no_phi_like_columns"] and got["valid_readiness_status"]
