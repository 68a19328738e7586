"""Copies under pseudonyms. The secret and all personal details are made up for the tests."""

import hashlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.cases import SITE_TABLES
from tests.support import NOW, assert_rows_equal, collect_rows, table, write_tables
from wardbook.jobs.pseudonyms import (
    PATIENT_TABLES,
    PseudonymPolicy,
    copy_pseudonymised,
    pseudonymised,
)
from wardbook.plans import inpatient
from wardbook.queries.inpatient import inpatient_monthly_report
from wardbook.sources.source import ParquetSource
from wardbook.sources.targets import FolderTarget

SECRET = "made-up sécret"
PATIENT = {
    "patient_id": -987654321,
    "full_name": "Vela Ostrander",
    "address": "Quay Lane",
    "birth_date": "1980-03-12",
}


def key(value: object) -> str:
    return hashlib.sha256(f"{SECRET}:{value}".encode()).hexdigest()


def dump_stored_contents(root_dir: str) -> str:
    files = [file for file in Path(root_dir).rglob("*") if file.is_file()]
    rows = [
        pq.ParquetFile(file).read().to_pylist()
        for file in files
        if file.suffix == ".parquet"
    ]
    return " ".join(
        map(str, [*files, *rows, *(file.read_text(errors="replace") for file in files)])
    )


def test_ids_are_hashed_deterministically_without_exposing_secret_in_plan(spark):
    patients_df = table(spark, "patients", [PATIENT, {}]).withColumnRenamed(
        "address", "ADDRESS"
    )
    pseudonymised_df = pseudonymised(patients_df, SECRET)
    assert (
        pseudonymised_df.columns
        == "patient_key facility_id birth_year deposit is_insured is_valid entered_at".split()
    )
    assert [(row[0], row[2]) for row in pseudonymised_df.collect()] == [
        (key(-987654321), 1980),
        (None, None),
    ]
    assert SECRET not in pseudonymised_df._jdf.queryExecution().toString()
    policy = PseudonymPolicy(replaced={"full_name": "name_key"}, dropped=["patient_id"])
    custom_policy_df = pseudonymised(
        patients_df.select("patient_id", "full_name"), SECRET, policy
    )
    assert_rows_equal(custom_policy_df, [(key("Vela Ostrander"),), (None,)])
    with pytest.raises(ValueError, match="secret"):
        pseudonymised(patients_df, "")


def test_pseudonymised_copy_preserves_reports_and_stores_no_pii(
    spark, warehouse, tmp_path
):
    source = ParquetSource(
        spark, write_tables(tmp_path / "site", **SITE_TABLES, patients=[PATIENT])
    )
    target = warehouse.targets()[0]
    for status in ("succeeded", "skipped"):
        assert {
            load.status
            for load in copy_pseudonymised(source, warehouse, target, SECRET)
        } == {status}
    copied_dfs = (
        target.stored_table(name).read() for name in ("admissions", "patient_profiles")
    )
    copied_dfs = (
        df.withColumnRenamed("patient_key", "patient_id") for df in copied_dfs
    )
    expected = collect_rows(inpatient_monthly_report(spark, source.folder))
    assert (
        collect_rows(
            inpatient.monthly_report(*copied_dfs, source.table("facilities"), NOW)
        )
        == expected
    )
    assert warehouse.audit.successes.read().count() == len(PATIENT_TABLES)
    stored_contents = dump_stored_contents(warehouse.folder.path)
    assert key(-987654321) in stored_contents and not [
        value for value in (SECRET, *PATIENT.values()) if str(value) in stored_contents
    ]


def test_error_messages_and_renamed_columns_do_not_leak_pii(spark, warehouse, tmp_path):
    class PiiLeakingTarget(FolderTarget):
        def load(self, table, batch, df):
            if table == "visits":
                raise ValueError(f"cannot store {PATIENT}")
            super().load(table, batch, df)

    source_dir = write_tables(tmp_path / "site", patients=[PATIENT])
    renamed_table = pq.read_table(f"{source_dir}/patients.parquet").rename_columns(
        {"full_name": "name"}
    )
    pq.write_table(renamed_table, f"{source_dir}/patients.parquet")
    target = PiiLeakingTarget("dev", warehouse.folder / "dev")
    loads = copy_pseudonymised(
        ParquetSource(spark, source_dir), warehouse, target, SECRET
    )
    assert [load.error for load in loads[:3]] == [
        "the policy expects the columns ['full_name']",
        "ValueError",
        None,
    ]
    assert "Ostrander" not in dump_stored_contents(warehouse.folder.path)
