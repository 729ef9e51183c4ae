"""Staging, current-version merges and CSV export over the odd rows."""

import datetime
import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from opsready.plans import readiness, warehouse
from opsready.sources.current import latest_versions
from opsready.sources.ingest import stage
from opsready.sources.schemas import TABLES
from opsready.sources.tables import read_table
from tests.helpers import assert_same, spark_rows


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.mark.parametrize("name,key", [("lab_claims", "claim_id"), ("authorization_cases", "case_id"),
                                      ("provider_onboarding", "provider_id")])
def test_staging_law(spark, odd, name, key):
    raw = read_table(spark, odd, name)
    staged, quarantine = stage(raw, name)
    assert staged.count() + quarantine.count() == raw.count()
    assert staged.where(F.col(key).isNull()).count() == 0


def test_staging_folds_case_without_trimming(spark, odd):
    staged, _ = stage(read_table(spark, odd, "lab_claims"), "lab_claims")
    statuses = {r.claim_readiness_status for r in staged.select("claim_readiness_status").distinct().collect()}
    assert all(s is None or s == s.upper() for s in statuses)
    assert any(s is not None and s != s.strip() for s in statuses)


def test_current_keeps_latest_version(spark):
    df = spark.createDataFrame(
        [("A", 1, "old"), ("A", 3, "new"), ("A", 2, "late"), ("B", 1, "x"), ("B", 1, "x"), (None, 9, "n")],
        "claim_id string, extracted_at long, v string")
    got = {r.claim_id: r.v for r in latest_versions(df, "claim_id").collect()}
    assert got == {"A": "new", "B": "x"}


CLAIM_VERSIONS = "claim_id string, extracted_at timestamp, v string"


def _versions(spark, *rows):
    return spark.createDataFrame([(i, datetime.datetime(2026, 1, day), v) for i, day, v in rows], CLAIM_VERSIONS)


def shuffled_columns(df) -> str:
    """What the exchanges of the plan take in, as text."""
    plan = df._jdf.queryExecution().explainString(df._sc._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    return "\n".join(re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan))


def test_merge_shuffles_no_wide_rows(spark, odd):
    columns = shuffled_columns(warehouse.claims_current_merge(spark, odd))
    assert "claim_id" in columns
    assert "payer_name_mock" not in columns


def test_refresh_merges_staged_tables_without_shuffling_whole_rows(spark, odd):
    staged = warehouse._ingest(spark, odd, "authorization_cases")
    columns = shuffled_columns(warehouse._current_merge(spark, odd, "authorization_cases", staged))
    assert "case_id" in columns
    assert "medication" not in columns


def test_export_shuffles_no_wide_rows(spark, odd):
    columns = shuffled_columns(readiness.current_records(spark, odd, "lab_claims"))
    assert "claim_id" in columns
    assert "payer_name_mock" not in columns


def test_warehouse_refresh_counts(spark, odd):
    counts = {r.table_name: r.row_count for r in warehouse.warehouse_refresh(spark, odd).collect()}
    assert counts["current_claims"] == readiness.current_claims(spark, odd, ("claim_id",)).count()
    assert counts["claim_readiness_fact"] == counts["current_claims"]
    rerun = {r.table_name: r.row_count for r in warehouse.warehouse_refresh(spark, odd).collect()}
    assert rerun == counts


def _extracts(spark, versions):
    """A folder whose extracts hold ``versions``, made up for the test: ids and days; all else is NULL."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in warehouse.CURRENT_TABLES:
        schema, key, ts = TABLES[name]
        rows = [tuple({key: i, ts: datetime.datetime(2026, 1, day)}.get(c) for c in schema.names) for i, day in versions]
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_refresh_selects_no_versions_only_to_count_them(spark, monkeypatch):
    frame, counted = type(spark.range(0)), []

    def count(df, plain=frame.count):
        counted.append(shuffled_columns(df))
        return plain(df)

    monkeypatch.setattr(frame, "count", count)
    folder = _extracts(spark, [("A", 1), ("A", 2), ("B", 1), (None, 1)])
    counts = {r.table_name: r.row_count for r in warehouse.warehouse_refresh(spark, folder).collect()}
    assert {counts[t] for t in warehouse.STAGED_TABLES.values()} == {3}
    assert {counts[t] for t in warehouse.CURRENT_TABLES.values()} == {2}
    assert counted
    assert not any("extracted_at" in columns for columns in counted)


def test_refresh_counts_empty_extracts(spark):
    counts = {r.table_name: r.row_count for r in warehouse.warehouse_refresh(spark, _extracts(spark, [])).collect()}
    assert len(counts) == 11
    assert not any(counts.values())


def test_warehouse_facts_equal_standalone_facts(spark, odd):
    warehouse.warehouse_refresh(spark, odd)
    from opsready.sources.storage import table_location
    stored = spark.read.parquet(table_location(spark, "claim_readiness_fact", odd))
    assert_same(spark_rows(stored), spark_rows(warehouse.claim_fact_frame(spark, odd)))
