"""Tests for the CLI, using the sample site with hand-computed expected results."""

import json
import shutil
from pathlib import Path

import pytest

from tests.cases import SITE_TABLES
from tests.support import assert_rows_equal, records, write_tables
from wardbook import cli
from wardbook.queries import get_named_queries


@pytest.fixture
def command(spark, warehouse, tmp_path):
    def run_command(line, **table_overrides):
        source = write_tables(tmp_path / "site", **SITE_TABLES | table_overrides)
        placeholders = {
            "site": f"--source {source} --warehouse {warehouse.folder.path}",
            "source": source,
            "tmp": tmp_path,
        }
        return cli.run(
            spark, cli.build_parser().parse_args(line.format(**placeholders).split())
        )

    return run_command


def test_list_prints_every_query_with_description(capsys):
    assert cli.main(["list"]) == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == get_named_queries().keys()


def test_query_uses_as_of_time(spark, command, tmp_path):
    assert (
        command(
            "query outpatient_monthly --source {source} --as-of 2024-01-31 --output {tmp}/report"
        )
        == 0
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "report")),
        [(1, "North", 2, 2, 4, 3, 12, 2023)],
    )


def test_nightly_run_uses_paths_from_options(spark, command, warehouse, tmp_path):
    options = "--as-of 2024-01-15 --facility 1 --include-last-day --lookback 4.5"
    assert (
        command("nightly {site} --target far={tmp}/far --audit {tmp}/log " + options)
        == 0
    )
    assert_rows_equal(
        warehouse.statistics.read().select(
            "total_visits", "admissions", "lab_requests"
        ),
        [(5, 5, 3)],
    )
    assert spark.read.parquet(str(tmp_path / "far" / "requisitions")).count() == 1
    assert spark.read.parquet(str(tmp_path / "log" / "audit_success")).count() == 4


def test_failed_load_returns_nonzero_exit_code(command, capsys):
    catalog = records(
        "table_name column_names scope_id", ("visits", ["too_short"], 100)
    )
    assert command("replicate {site}", sync_catalog=catalog) == 1
    assert "wrong_length" in capsys.readouterr().out


def test_deleting_superseded_paths_leaves_tables_intact(command, warehouse, capsys):
    for line in [
        "load outpatient {site} --as-of 2024-01-14",
        *["load outpatient {site} --as-of 2024-01-15"] * 2,
    ]:
        command(line)
    command("merge-replica {site}")

    def list_superseded_paths():
        command("superseded --warehouse {tmp}/store")
        return [Path(path) for path in capsys.readouterr().out.splitlines()]

    superseded_paths = list_superseded_paths()
    assert [path.name for path in superseded_paths] == [
        "snapshot_date=2024-01-15",
        "version=1",
    ]
    for path in superseded_paths:
        shutil.rmtree(path)
    assert list_superseded_paths() == []
    assert (
        warehouse.statistics.read().count() == 2
        and command("merge-replica {site}") == 0
    )


def test_compact_uses_existing_target_schema(spark, command, tmp_path):
    assert command("initial-load {site} --target far={tmp}/far") == 0
    assert (
        command("compact requisitions --warehouse {tmp}/store --target far={tmp}/far")
        == 0
    )
    compacted_df = spark.read.parquet(str(tmp_path / "far" / "requisitions"))
    assert (
        compacted_df.filter("startswith(wardbook_batch, 'month')").count()
        == compacted_df.count()
        == len(SITE_TABLES["requisitions"])
    )


def test_catch_up_rejects_table_missing_from_catalog(command):
    with pytest.raises(SystemExit, match="patients: the catalog does not list it"):
        command("catch-up patients {site}")


@pytest.mark.parametrize(
    ("line", "written"),
    [
        ("load outpatient {site} --as-of 2024-01-15", "facility_stats"),
        ("snapshot {site} --as-of 2024-01-15", "facility_stats"),
        ("backfill {site} --first-month 2023-11-01", "facility_stats"),
        ("close-months --warehouse {tmp}/store", "facility_months"),
        ("initial-load {site}", "targets/secondary/visits"),
        ("catch-up requisitions {site}", "targets/secondary/requisitions"),
        ("follow-catalog {site} --catalog {source}", "targets/secondary/requisitions"),
        ("purge-patients {site}", "purge_removals"),
        ("log-outcomes {site}", "audit_failure"),
        ("load-documents {site}", "documents"),
        ("validate-admissions {site}", "admissions_quarantine"),
        ("merge-admissions {site}", "current_admissions"),
        ("merge-replica {site}", "patients_replica"),
        ("patient-history {site}", "patient_history"),
        ("archive-visits {site}", "visits_archive/version=2"),
        ("stream lab {site}", "lab_indicators"),
        ("stream-copy visits {site}", "targets/primary/visits"),
    ],
)
def test_each_job_writes_its_table(command, warehouse, line, written):
    assert command(line) == 0
    assert any(Path(warehouse.folder.path, written).rglob("*.parquet"))


def test_reads_sites_and_schemas_from_config_files(spark, command, tmp_path):
    assert command("land reports --source {source} --into {tmp}/landed") == 0
    (tmp_path / "sites.json").write_text(
        json.dumps({"north": {"place": f"{tmp_path}/landed"}})
    )
    assert command("load-sites {site} --sites {tmp}/sites.json --as-of 2024-01-15") == 0
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/store/site_stats").select(
            "site", "total_visits"
        ),
        [("north", 4)],
    )

    schema_config = {
        "schemas": {
            "north": {"place": f"{tmp_path}/landed", "tables": {"lab": "requisitions"}}
        }
    }
    (tmp_path / "schemas.json").write_text(json.dumps(schema_config))
    catalog = [SITE_TABLES["sync_catalog"][0] | {"table_name": "north.lab"}]
    options = "--source {tmp}/schemas.json --catalog {source} --warehouse {tmp}/store --as-of 2024-01-15 --staging csv"
    assert command(f"replicate {options}", sync_catalog=catalog) == 0
    assert (
        spark.read.parquet(f"{tmp_path}/store/targets/secondary/north.lab").count() == 2
    )


def test_loads_and_queries_stores(spark, command, warehouse, tmp_path):
    command("load-store first {site} --buckets 2")
    assert command("compact-store --warehouse {tmp}/store") == 0
    command("store-report {site} --as-of 2024-01-15 --facility 1 --output {tmp}/report")
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/report"), [(12, 2023, 1, "North", 4, 4, 2, 50)]
    )
    command("summarise-contacts {site} --days 2023-12-02..2023-12-07")
    command(
        "patients-served --warehouse {tmp}/store --days 2023-12-07 --output {tmp}/served"
    )
    assert (
        spark.read.parquet(f"{tmp_path}/served")
        .filter("level = 'network'")
        .first()
        .inpatients
        == 2
    )
    command(
        "patient-turnover --warehouse {tmp}/store --as-of 2024-01-15 --output {tmp}/turnover"
    )
    assert (
        spark.read.parquet(f"{tmp_path}/turnover")
        .selectExpr("every(new_patients = patients)")
        .first()[0]
    )
    command("start-upkeep {site} --as-of 2024-01-15")
    write_tables(tmp_path / "gone", visits=SITE_TABLES["visits"][:1])
    command("apply-changes monday {site} --removed {tmp}/gone --as-of 2024-01-15")
    assert warehouse.statistics.read().first().total_visits == 3


def test_targets_are_polled_repaired_and_pseudonymised(
    spark, command, tmp_path, capsys
):
    options = "{site} --target far={tmp}/far"
    assert (
        command(
            f"poll {options} --as-of 2024-01-15 --delay 4.5",
            sync_catalog=SITE_TABLES["sync_catalog"][:1],
        )
        == 0
    )
    assert (
        command(
            f"repair requisitions {options}",
            requisitions=SITE_TABLES["requisitions"][2:],
        )
        == 0
    )
    assert "far: 1 rows added, 2 removed" in capsys.readouterr().out
    assert command(f"replicate-evolving visits {options}") == 0
    assert spark.read.parquet(f"{tmp_path}/far/visits").count() == len(
        SITE_TABLES["visits"]
    )
    (tmp_path / "secret").write_text("made up for the test\n")
    assert (
        command("pseudonymise {site} --target dev={tmp}/dev --secret-file {tmp}/secret")
        == 0
    )
    assert "patient_key" in spark.read.parquet(f"{tmp_path}/dev/admissions").columns
