"""CSV extracts are matched to their schema by the names in each file's header."""

import os
import tempfile

import pytest
from opsready.sources.csv_extracts import read_csv_extract
from opsready.sources.schemas import AUTHORIZATION_CASES
from opsready.sources.tables import read_table


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def written(name, header, *rows):
    with open(name, "w", encoding="utf-8", newline="") as file:
        file.write("\n".join([",".join(header), *rows]) + "\n")


def test_each_file_has_its_own_column_order(spark, folder):
    names = AUTHORIZATION_CASES.names
    os.mkdir(f"{folder}/authorization_cases.csv")
    first = {"case_id": "A", "clinic_id": "C1", "owner_team": '" tab\there, ""quoted""\nline "', "days_to_ready": "-3", "diagnosis": '""', "medication": "n/a",
             "data_completeness_score": "NaN", "extracted_at": "2026-01-02T03:04:05.000006+00:00"}
    second = {"clinic_id": "C2", "case_id": "nan", "synthetic_only_flag": "true", "more": "1", "again, more": "x"}
    written(f"{folder}/authorization_cases.csv/a.csv", names, ",".join(first.get(c, "") for c in names))
    turned = ['"again, more"', *reversed(names), "more"]
    written(f"{folder}/authorization_cases.csv/b.csv", turned, ",".join(second.get(c.strip('"'), "") for c in turned))
    rows = {r.case_id: r for r in read_csv_extract(spark, folder, "authorization_cases").collect()}
    a, b = rows["A"], rows["nan"]
    assert (a.clinic_id, a.owner_team, a.days_to_ready, a.diagnosis, a.medication, a.payer_type) == ("C1", ' tab\there, "quoted"\nline ', -3, "", "n/a", None)
    assert a.data_completeness_score != a.data_completeness_score and a.extracted_at.microsecond == 6
    assert (b.clinic_id, b.synthetic_only_flag, b.diagnosis) == ("C2", True, None)


def test_missing_files_and_columns_are_errors(spark, folder):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_csv_extract(spark, folder, "lab_claims")
    names = [c for c in AUTHORIZATION_CASES.names if c != "clinic_id"]
    written(f"{folder}/authorization_cases.csv", names, ",".join("" for _ in names))
    with pytest.raises(ValueError, match="authorization_cases.csv has no header with the declared columns .*clinic_id"):
        read_csv_extract(spark, folder, "authorization_cases")


def test_large_files_are_read_by_several_tasks(spark, folder):
    names = AUTHORIZATION_CASES.names
    cells = {"clinic_id": '" a ""b"", c "', "diagnosis": '""', "owner_team": " x\t"}
    written(f"{folder}/authorization_cases.csv", names, *(",".join({**cells, "case_id": f"PA_{i}"}.get(c, "") for c in names) for i in range(2000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        rows = read_csv_extract(spark, folder, "authorization_cases")
        assert rows.rdd.getNumPartitions() > 3
        assert {r.case_id for r in rows.collect()} == {f"PA_{i}" for i in range(2000)}
        assert {tuple(r) for r in rows.select("clinic_id", "diagnosis", "owner_team", "payer_type").collect()} == {(' a "b", c ', "", " x\t", None)}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
