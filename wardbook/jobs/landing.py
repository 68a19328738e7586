"""Landing of source tables as time-partitioned Parquet, so nightly jobs scan a month or a day instead of all history."""

import uuid
from collections.abc import Collection, Mapping
from dataclasses import asdict

from pyspark.sql import functions as F

from wardbook.functions.periods import Period
from wardbook.schemas import ENTRY_TIME_COLUMN, REPLICATED_TABLES, REPORT_TIME_COLUMNS
from wardbook.session import parallel_map
from wardbook.sources.folders import Folder
from wardbook.sources.layouts import TimePartitionLayout
from wardbook.sources.source import LAYOUTS_DIR, ParquetSource, Source

LANDED_TABLES = (*REPLICATED_TABLES, "sync_catalog")

# A table can have only one partition layout, but requisitions use different time columns for reports and replication.
REPORT_LAYOUTS = {
    name: TimePartitionLayout(column) for name, column in REPORT_TIME_COLUMNS.items()
}
REPLICATION_LAYOUTS = {
    name: TimePartitionLayout(ENTRY_TIME_COLUMN)
    for name in REPLICATED_TABLES
    if name != "facilities"
}


def land(
    source: Source,
    folder: Folder,
    layouts: Mapping[str, TimePartitionLayout],
    tables: Collection[str] = LANDED_TABLES,
) -> ParquetSource:
    """Copy ``tables`` in full to Parquet, partitioning those that have a layout, and return the new source.

    Layouts are saved as metadata in the folder, so readers need no configuration. Each table is published
    atomically, and existing tables are skipped.
    """

    def land_table(name: str) -> None:
        table_dir = folder / f"{name}.parquet"
        layout = layouts.get(name)
        if table_dir.exists():
            return
        saved_layout = ParquetSource(folder.spark, folder.path).layout_of(name)
        if saved_layout not in (None, layout):
            raise ValueError(
                f"an earlier attempt has noted another layout for {name}: {saved_layout}"
            )
        if layout and not saved_layout:
            (folder / LAYOUTS_DIR).write_note(f"{name}.json", asdict(layout))
        with table_dir.draft() as staging_dir:
            if layout:
                layout.write(source.stored(name), staging_dir)
            else:
                source.stored(name).write.parquet(staging_dir.path)
            staging_dir.publish()

    parallel_map(folder.spark, land_table, tables)
    return ParquetSource(folder.spark, folder.path)


def refresh_partitions(
    source: Source,
    folder: Folder,
    period: Period,
    tables: Collection[str] = LANDED_TABLES,
) -> None:
    """Reload the landed partitions that overlap ``period``, plus null-timestamp rows and unpartitioned tables.

    Other partitions are left untouched. Each new partition is fully written before it replaces the old one,
    which moves to the table's history. The swap takes two renames and is not atomic, so rerun the refresh if it
    is interrupted, and do not run it while another job is reading the table.
    """
    landed_source = ParquetSource(folder.spark, folder.path)
    run_id = f"refresh-{uuid.uuid4().hex}"

    def refresh_table(name: str) -> None:
        table_dir = folder / f"{name}.parquet"
        layout = landed_source.layout_of(name)
        with table_dir.draft() as staging_dir:
            if layout is None:
                source.stored(name).write.parquet(staging_dir.path)
                _replace_folder(table_dir, staging_dir, table_dir.history() / run_id)
                return
            partitions, covered_period = layout.folders_of(period)
            layout.write(
                source.stored(name).filter(
                    covered_period.holds(layout.column) | F.isnull(layout.column)
                ),
                staging_dir,
            )
            for partition in partitions:
                _replace_folder(
                    table_dir / partition,
                    staging_dir / partition,
                    table_dir.history() / run_id / partition,
                )

    parallel_map(folder.spark, refresh_table, tables)


def _replace_folder(
    target_dir: Folder, staging_dir: Folder, backup_dir: Folder
) -> None:
    if target_dir.exists():
        target_dir.move_to(backup_dir)
    if staging_dir.exists():
        staging_dir.move_to(target_dir)
