"""Tests that sites with custom table names, column names and schemas produce the same reports and extracts."""

import uuid
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.awkward import EDGE_CASE_STRINGS
from tests.cases import SITE_TABLES
from tests.support import (
    NOW,
    UnreliableTarget,
    arrow_table,
    assert_rows_equal,
    records,
    collect_rows,
    table,
    write_tables,
)
from wardbook.functions.periods import previous_month
from wardbook.jobs import replication
from wardbook.jobs.sites import load_sites, get_site_statistics_table
from wardbook.operators.columns import empty_to_null
from wardbook.queries.statistics import facility_snapshot
from wardbook.schemas import (
    ACTIVITY_TABLES,
    PATIENTS,
    REPORT_TIME_COLUMNS,
    REQUISITIONS,
    SchemaMismatch,
)
from wardbook.sources.configured import build_source_from_config
from wardbook.sources.database import Database, DatabaseSource, DatabaseTable
from wardbook.sources.layouts import TimePartitionLayout
from wardbook.sources.naming import RenamedSource, MultiSchemaSource
from wardbook.sources.source import ParquetSource
from wardbook.sources.staging import stage_as_csv
from wardbook.sources.targets import DatabaseTarget

TABLE_MAPPING = {"admissions": "stays", "requisitions": "lab"}
COLUMN_MAPPING = {
    "facility_id": "HOSPITAL",
    "entered_at": "keyed_at",
    "requisitions.required_at": "entered_at",
}


def make_renamed_source(spark, folder: Path, facility_id: int = 1) -> ParquetSource:
    """Copy facility 1 from SITE_TABLES to a source with the given ID, mapped names and reversed column order."""
    folder.mkdir()
    site_columns = {
        canonical.rpartition(".")[2]: name for canonical, name in COLUMN_MAPPING.items()
    }
    for name in ACTIVITY_TABLES:
        rows = arrow_table(
            name,
            [
                row | {"facility_id": facility_id}
                for row in SITE_TABLES[name]
                if row["facility_id"] == 1
            ],
        )
        rows = rows.rename_columns(
            [site_columns.get(column, column) for column in rows.column_names]
        )
        pq.write_table(
            rows.select(rows.column_names[::-1]),
            folder / f"{TABLE_MAPPING.get(name, name)}.parquet",
        )
    return ParquetSource(spark, folder)


def test_sites_load_independently_and_rerun_loads_only_failed_site(
    spark, warehouse, tmp_path
):
    central = ParquetSource(spark, write_tables(tmp_path / "central", **SITE_TABLES))
    south = make_renamed_source(spark, tmp_path / "south", facility_id=3)

    def run_load(column_mapping: dict) -> list[tuple]:
        sites = {
            "north": central,
            "south": RenamedSource(south, TABLE_MAPPING, column_mapping),
        }
        return [
            (load.status, load.facilities)
            for load in load_sites(sites, central, warehouse, NOW)
        ]

    assert run_load(COLUMN_MAPPING | {"patient_id": "patient_no"}) == [
        ("succeeded", 1),
        ("failed", 0),
    ]
    north_files = set(get_site_statistics_table(warehouse).read().inputFiles())
    assert (
        run_load(COLUMN_MAPPING) == [("skipped", 1), ("succeeded", 1)]
        and run_load(COLUMN_MAPPING) == [("skipped", 1)] * 2
    )

    (row,) = collect_rows(facility_snapshot(spark, central.folder))
    assert_rows_equal(
        get_site_statistics_table(warehouse).read(),
        [("north", 1, *row), ("south", 2, 3, "South", *row[2:])],
    )
    assert north_files < set(get_site_statistics_table(warehouse).read().inputFiles())
    assert_rows_equal(
        warehouse.audit.successes.read().select("facility_name"),
        [("North",), ("South",)],
    )
    failure = ("load:south", "SchemaMismatch: visits: there is no column patient_no")
    assert_rows_equal(
        warehouse.audit.failures.read().select("task_id", "error_message"), [failure]
    )


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        ({"entered_at": "keyed_at"}, "no column is named for facility_id, required_at"),
        (
            COLUMN_MAPPING | {"requisitions.collected_at": "keyed_at"},
            "one column is given for several",
        ),
        (
            COLUMN_MAPPING | {"requisitions.ward": "ward_no"},
            "there is no column ward_no",
        ),
    ],
)
def test_invalid_column_mapping_fails_fast(spark, tmp_path, columns, complaint):
    with pytest.raises(SchemaMismatch, match=complaint):
        RenamedSource(
            make_renamed_source(spark, tmp_path / "site"), TABLE_MAPPING, columns
        ).checked("requisitions")


def test_partition_pruning_uses_mapped_time_column(spark, folder, tmp_path):
    layout = {"column": "entered_at", "keys": ["year", "month"]}
    TimePartitionLayout(**layout).write(
        make_renamed_source(spark, tmp_path / "site").stored("lab"),
        folder / "lab.parquet",
    )
    config = {
        "place": folder.path,
        "layouts": {"lab": layout},
        "tables": TABLE_MAPPING,
        "columns": COLUMN_MAPPING,
    }
    site = build_source_from_config(spark, config)
    assert (
        site.focused_on(previous_month(NOW), REPORT_TIME_COLUMNS)
        .checked("requisitions")
        .count()
        == 4
    )
    assert site.focused_on(previous_month(NOW)).checked("requisitions").count() == 5
    with pytest.raises(ValueError, match="colums"):
        build_source_from_config(
            spark, {"place": folder.path, "colums": COLUMN_MAPPING}
        )


def test_same_named_tables_in_two_schemas_replicate_separately_and_losslessly_via_csv(
    spark, warehouse, tmp_path
):
    # The patient data is synthetic.
    details = {
        "health_card": Decimal(10**20 - 1),
        "deposit": "-0.10",
        "entered_at": "2024-01-14 23:59:59.000001",
    }
    patients = [
        details | {"patient_id": number, "full_name": text}
        for number, text in enumerate(EDGE_CASE_STRINGS)
    ]
    east = write_tables(tmp_path / "east", patients=patients)
    west = write_tables(tmp_path / "west")
    renamed = arrow_table(
        "patients", patients[:2] + [{"patient_id": 7}]
    ).rename_columns({"entered_at": "keyed_at"})
    pq.write_table(renamed, f"{west}/patients.parquet")
    schema_configs = {
        "east": {"place": east},
        "west": {"place": west, "columns": {"entered_at": "keyed_at"}},
    }
    names = [
        "east.patients",
        "west.patients",
        "patients",
        "north.patients",
        "east.../west",
        "east.west.patients",
    ]
    catalog_rows = records(
        "table_name column_names scope_id",
        *((name, PATIENTS.names, 100) for name in names),
    )
    catalog = ParquetSource(
        spark, write_tables(tmp_path / "catalog", sync_catalog=catalog_rows)
    )
    targets = [
        warehouse.targets()[0],
        UnreliableTarget("far", warehouse.folder / "far"),
    ]

    def run_replication() -> dict[tuple, int]:
        source = build_source_from_config(spark, {"schemas": schema_configs})
        loads = replication.replicate(
            source,
            warehouse,
            targets,
            NOW,
            catalog_source=catalog,
            staging=stage_as_csv,
        )
        return {
            (load.table_name, load.target): load.rows_written
            for load in loads
            if not load.error
        }

    assert run_replication() == {
        ("east.patients", "primary"): len(EDGE_CASE_STRINGS),
        ("west.patients", "primary"): 2,
    }
    write_tables(tmp_path / "east")
    targets[1].is_down = False
    assert list(run_replication().values()) == [0, len(EDGE_CASE_STRINGS), 0, 2]
    for target in targets:
        assert_rows_equal(
            target.read("east.patients", PATIENTS),
            collect_rows(empty_to_null(table(spark, "patients", patients))),
        )
    (staged_file,) = Path(warehouse.folder.path).glob("staging/**/east.patients/*.csv")
    assert staged_file.read_text().startswith(",".join(PATIENTS.names) + "\n")


def test_replicates_schema_qualified_database_tables(spark, warehouse, tmp_path):
    def create_database(*schemas: str) -> Database:
        database = Database(
            spark,
            f"jdbc:derby:memory:test{uuid.uuid4().hex};create=true",
            connections=2,
        )
        database.execute(
            [
                f"CREATE TABLE {schema}.lab (request_no BIGINT, entered_at TIMESTAMP)"
                for schema in schemas
            ]
        )
        return database

    source_db = create_database("east", '"West"')
    target = DatabaseTarget("central", create_database("east", "west"))
    df = table(spark, "requisitions", SITE_TABLES["requisitions"]).select(
        "request_no", "entered_at"
    )
    DatabaseTable(source_db, "east.lab").insert(df.filter("request_no = 3"))
    DatabaseTable(source_db, "west.lab").insert(df.filter("request_no <> 3"))
    catalog_rows = [
        {"table_name": name, "column_names": df.columns, "scope_id": 100}
        for name in ("east.lab", "west.lab")
    ]
    source = MultiSchemaSource(
        {
            schema: DatabaseSource(source_db, schema=schema)
            for schema in ("east", "west")
        }
    )
    catalog = ParquetSource(spark, write_tables(tmp_path, sync_catalog=catalog_rows))
    replication.replicate(source, warehouse, [target], NOW, catalog_source=catalog)
    assert [
        collect_rows(target.read(name, REQUISITIONS[:1]))
        for name in ("east.lab", "west.lab")
    ] == [[(3,)], [(4,)]]
