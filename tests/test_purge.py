"""Removing purged patients from a destination. The patients are made up for the test."""

import pytest

from tests.support import NOW, assert_rows_equal, records, table
from wardbook.jobs.purge import PatientPurge


def test_purge_interrupted_between_tables_resumes_on_next_run(
    spark, warehouse, monkeypatch
):
    rows = records(
        "patient_id entered_at",
        (1, "2023-11-01"),
        (2, "2023-12-01"),
        (2, None),
        (9, None),
        (None, None),
    )
    purge = PatientPurge(warehouse)
    for name, stored_table in purge.tables.items():
        stored_table.replace(
            table(spark, name, rows[:3] if name == "patients_replica" else rows)
        )
    unaffected_partition = purge.tables["admissions"].current().folders["2023-11-01"]
    master_df = table(spark, "patients", rows[:1])

    def raise_disk_full(*_):
        raise OSError("the disk is full")

    monkeypatch.setattr(purge.tables["requisitions"], "rewrite", raise_disk_full)
    with pytest.raises(OSError):
        purge.run(master_df, NOW)

    purge = PatientPurge(warehouse)
    purge.run(table(spark, "patients"))
    remaining_counts = {
        name: 1 if name == "patients_replica" else 3 for name in purge.tables
    }
    assert_rows_equal(
        purge.report(),
        [(name, 1, 2, 1, count) for name, count in remaining_counts.items()],
    )
    assert (
        purge.tables["admissions"].current().folders["2023-11-01"]
        == unaffected_partition
    )
    for stored_table in purge.tables.values():
        assert (
            spark.read.parquet(stored_table.folder.path)
            .filter("patient_id = 2")
            .isEmpty()
        )
    assert_rows_equal(
        warehouse.audit.successes.read().select("run_at", "facility_id"),
        [(NOW, None)] * 6,
    )

    purge.run(master_df)
    assert_rows_equal(
        purge.report(),
        [(name, 1, 0, 0, count) for name, count in remaining_counts.items()],
    )
