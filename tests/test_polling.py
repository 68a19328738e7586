"""Test that polling from stored offsets delivers each row exactly once, despite failures or changes between polls."""

import time
import uuid
from datetime import timedelta
from unittest.mock import patch

from pyspark.sql.streaming import DataStreamReader

from tests.cases import SITE_TABLES
from tests.support import (
    NOW,
    UnreliableTarget,
    assert_rows_equal,
    at,
    records,
    table,
    write_tables,
)
from wardbook.functions.periods import HOUR, MICROSECOND, run_clock
from wardbook.jobs.replication import Entry
from wardbook.schemas import REQUISITIONS, SOURCE_TABLES
from wardbook.sources.database import Database, DatabaseSource
from wardbook.sources.source import ParquetSource
from wardbook.streaming.polling import CatalogPollingJob, TablePoller

FIRST_ENTERED_AT = at("2024-01-01")
ROWS = records(
    "request_no entered_at",
    *[
        (1, None),
        (2, FIRST_ENTERED_AT),
        (3, FIRST_ENTERED_AT + MICROSECOND),
        (4, NOW),
        (4, NOW),
        (5, NOW + MICROSECOND),
    ],
)
CATALOG_ENTRY = Entry("requisitions", column_names=REQUISITIONS.names)


def read_request_numbers(target) -> list[int]:
    return sorted(
        row.request_no for row in target.read("requisitions", REQUISITIONS).collect()
    )


def test_failed_poll_is_replayed_from_staging_after_source_rewrite(
    spark, warehouse, tmp_path
):
    catalog = [
        SITE_TABLES["sync_catalog"][0],
        {"table_name": "visits", "column_names": ["too_short"], "scope_id": 100},
    ]
    primary_target = warehouse.targets()[0]
    flaky_target = UnreliableTarget("far", warehouse.folder / "far")

    def poll(until, rows) -> list[tuple]:
        source_dir = write_tables(
            tmp_path / uuid.uuid4().hex, requisitions=rows, sync_catalog=catalog
        )
        source = ParquetSource(spark, source_dir)
        return [
            (load.table_name, load.status)
            for load in CatalogPollingJob(
                source, warehouse, [primary_target, flaky_target]
            ).poll(until)
        ]

    rejected_loads = [("visits", "failed")] * 2
    assert poll(FIRST_ENTERED_AT, ROWS) == [
        ("requisitions", "succeeded"),
        ("requisitions", "failed"),
        *rejected_loads,
    ]
    assert (
        read_request_numbers(primary_target),
        read_request_numbers(flaky_target),
    ) == ([1, 2], [])
    flaky_target.is_down = False
    assert (
        poll(NOW, ROWS[:0:-1]) == [("requisitions", "succeeded")] * 2 + rejected_loads
    )
    assert (
        read_request_numbers(primary_target)
        == read_request_numbers(flaky_target)
        == [1, 2, 3, 4, 4]
    )

    # Polling up to an earlier timestamp must not rewind the offset.
    assert (
        poll(FIRST_ENTERED_AT, ROWS)
        == [("requisitions", "skipped")] * 2 + rejected_loads
    )
    assert TablePoller(
        None, warehouse, [], CATALOG_ENTRY
    ).position() == NOW and read_request_numbers(primary_target) == [1, 2, 3, 4, 4]
    assert_rows_equal(
        warehouse.audit.successes.read().groupBy("run_at").count(),
        [(FIRST_ENTERED_AT, 2), (NOW, 2)],
    )
    assert (
        warehouse.audit.failures.read()
        .filter("task_id = 'load_far:requisitions'")
        .count()
        == 1
    )


def test_concurrently_polled_tables_use_separate_data_sources(
    spark, warehouse, tmp_path
):
    table_names = ["requisitions", "visits", "visits_archive"]
    catalog = [
        {"table_name": name, "column_names": SOURCE_TABLES[name].names, "scope_id": 100}
        for name in table_names
    ]
    source_dir = write_tables(
        tmp_path / "source",
        sync_catalog=catalog,
        **dict.fromkeys(table_names, [{"entered_at": FIRST_ENTERED_AT}]),
    )
    job = CatalogPollingJob(
        ParquetSource(spark, source_dir), warehouse, warehouse.targets()[:1]
    )
    with patch.object(
        DataStreamReader, "format", autospec=True, side_effect=DataStreamReader.format
    ) as format_spy:
        loads = job.poll(NOW, at_once=len(table_names))
    assert [(load.table_name, load.rows_written, load.error) for load in loads] == [
        (name, 1, None) for name in table_names
    ]
    assert len({call.args[1] for call in format_spy.call_args_list}) == len(table_names)


def test_continuous_polling_reads_jdbc_table_in_parallel_partitions(spark, warehouse):
    database = Database(
        spark, f"jdbc:derby:memory:test{uuid.uuid4().hex};create=true", connections=3
    )
    old_rows = [{"request_no": i, "entered_at": NOW - i * HOUR} for i in range(30)]
    too_recent_row = {"request_no": 99, "entered_at": run_clock()}
    database.append(
        table(spark, "requisitions", [*old_rows, too_recent_row]), "requisitions"
    )
    target = warehouse.targets()[0]
    poller = TablePoller(DatabaseSource(database), warehouse, [target], CATALOG_ENTRY)
    query = poller.follow(every=timedelta(seconds=1), delay=HOUR)
    deadline = time.monotonic() + 180
    try:
        while len(query.recentProgress) < 2 and time.monotonic() < deadline:
            query.awaitTermination(0.2)
    finally:
        query.stop()
    assert (
        read_request_numbers(target) == list(range(30))
        and len(target.read("requisitions", REQUISITIONS).inputFiles()) == 3
    )
    assert (
        too_recent_row["entered_at"] - HOUR
        < poller.position()
        < too_recent_row["entered_at"]
    )
