"""Tests for selecting folders to compact and detecting conflicts between concurrent compactions."""

import math

import pytest

from wardbook.sources.merges import MergeSnapshot, select_folders_to_compact


def test_nightly_compaction_skips_history_and_bounds_write_amplification():
    assert (
        select_folders_to_compact({})
        == select_folders_to_compact({"only": 0})
        == select_folders_to_compact({"large": 9, "small": 1})
        == []
    )
    sizes = {"history": 10**6}
    rewritten_size = 0
    num_nights = 1000
    for night in range(num_nights):
        sizes[f"load {night}"] = 1
        if merged_size := sum(
            sizes.pop(name) for name in select_folders_to_compact(sizes)
        ):
            sizes[f"merge {night}"], rewritten_size = (
                merged_size,
                rewritten_size + merged_size,
            )
        assert "history" in sizes and len(sizes) <= 2 + math.log2(num_nights)
    assert rewritten_size <= num_nights * math.log2(num_nights)


def test_only_first_of_two_concurrent_compactions_commits(folder):
    stale_snapshot = MergeSnapshot(folder)
    with MergeSnapshot(folder).replacing(["a", "b"]):
        assert MergeSnapshot(folder).names == []
    with pytest.raises(FileExistsError), stale_snapshot.replacing(["b", "c"]):
        pass
    assert len(MergeSnapshot(folder).names) == 1 and MergeSnapshot(folder).replaced == {
        "a",
        "b",
    }
