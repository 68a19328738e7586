"""Tests for compacting a target table that continues to receive batches."""

from pathlib import Path

import pytest

from tests.support import assert_rows_equal, at
from wardbook.jobs.compaction import compact
from wardbook.schemas import BIGINT, TIME, columns
from wardbook.sources.folders import Folder
from wardbook.sources.local import from_rows
from wardbook.sources.targets import FolderTarget

SCHEMA = columns(x=BIGINT, entered_at=TIME)
BATCHES = {
    "a": [
        (1, at("2023-11-30 23:59:59.999999")),
        (2, at("2023-12-01")),
        (2, at("2023-12-01")),
    ],
    "b": [(2, at("2023-12-01")), (3, None)],
    "c": [],
}
ALL_ROWS = [row for rows in BATCHES.values() for row in rows]


@pytest.fixture
def target(spark, folder):
    target = FolderTarget("far", folder)
    for batch, rows in BATCHES.items():
        target.load("orders", batch, from_rows(spark, rows, SCHEMA))
    return target


def files(target) -> set[Path]:
    return set(Path(target.folder.path, "orders").rglob("*.parquet"))


def test_rewrites_only_months_with_new_rows_and_preserves_batch_history(spark, target):
    table = target.table("orders", SCHEMA)
    late_row = (4, at("2023-11-02"))
    assert compact(table) == ["2023-11-01", "2023-12-01", "undated"]
    files_before = files(target)
    assert len(files_before) == 3 and compact(table) == []

    for batch in ("d", "a"):
        target.load("orders", batch, from_rows(spark, [late_row], SCHEMA))
    assert compact(table) == ["2023-11-01"]
    assert len(files(target)) == 3 and len(files_before & files(target)) == 2
    assert [target.held("orders", batch) for batch in "abcde"] == [3, 2, 0, 1, None]
    assert_rows_equal(
        spark.read.parquet(table.folder.path).select(SCHEMA.names),
        [*ALL_ROWS, late_row],
    )


@pytest.mark.parametrize("moves", [0, 2, 4, 6])
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    target, monkeypatch, moves
):
    allowed_moves = iter(range(moves))
    original_move_to = Folder.move_to

    def move_or_interrupt(folder, destination):
        if next(allowed_moves, None) is None:
            raise KeyboardInterrupt
        original_move_to(folder, destination)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Folder, "move_to", move_or_interrupt)
        compact(target.table("orders", SCHEMA))
    assert target.held("orders", "a") == 3
    assert_rows_equal(target.read("orders", SCHEMA), ALL_ROWS)


def test_splits_large_month_by_target_file_size(spark, folder):
    target = FolderTarget("far", folder)
    df = spark.range(200_000).selectExpr(
        "xxhash64(id) AS x", "TIMESTAMP_NTZ '2023-12-01' AS entered_at"
    )
    target.load("orders", "a", df)
    compact(target.table("orders", SCHEMA), file_bytes=400_000)
    file_sizes = [path.stat().st_size for path in files(target)]
    assert 3 <= len(file_sizes) <= 6 and max(file_sizes) < 850_000
    assert target.read("orders", SCHEMA).count() == 200_000
