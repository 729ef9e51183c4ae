"""Shared fixtures: one local SparkSession per test run, the test-data folder
from TEST_DATA_DIR, and DuckDB connections over the same tables."""

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

WORKFLOW_TABLES = ("authorization_cases", "provider_onboarding", "lab_claims", "case_payloads", "payer_rulesets")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    builder = (SparkSession.builder.master("local[*]").appName("opsready-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.conf.set("opsready.warehouse.dir", os.path.join(scratch, "warehouse"))
    yield session
    session.stop()


def duck(folder: str, arrival: bool = False):
    """DuckDB over the folder's tables.  With ``arrival`` the views also carry
    each row's position in its file, used to break version ties the way the
    jobs do (the last row to arrive wins)."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in WORKFLOW_TABLES:
        extra = ", file_row_number = true" if arrival else ""
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet'{extra})")
    return con


def with_arrival_ties(sql: str) -> str:
    """Reference SQL whose version choice breaks ties by arrival order."""
    return sql.replace("ORDER BY extracted_at DESC)", "ORDER BY extracted_at DESC, file_row_number DESC)")
