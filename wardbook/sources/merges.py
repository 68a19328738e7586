"""Compaction of the small folders left by frequent loads, without modifying the originals.

Each merge writes a new folder with a manifest of the folders it replaces. Readers skip the replaced folders, and reads
planned before the merge are unaffected.
"""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager

from wardbook.sources.folders import Folder

_MERGE_PREFIX = "merge="
_REPLACED_MANIFEST = "_replaced.json"


def select_folders_to_compact(sizes: Mapping[str, int]) -> list[str]:
    """Select folders to compact, repeatedly excluding the largest while it is bigger than the rest combined.

    A row only moves into a folder at least twice as large, which keeps write amplification logarithmic.
    """
    candidates = sorted(sizes, key=sizes.get)
    total_size = sum(sizes.values())
    while candidates and 2 * sizes[candidates[-1]] > total_size:
        total_size -= sizes[candidates.pop()]
    return candidates if len(candidates) > 1 else []


class MergeSnapshot:
    """A snapshot of the merges in a folder: their ``names`` and the relative paths they have ``replaced``."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self.names = folder.names(_MERGE_PREFIX)
        self.replaced = {
            path
            for name in self.names
            for path in (folder / name).read_note(_REPLACED_MANIFEST)
        }

    @contextmanager
    def replacing(self, paths: Iterable[str]) -> Iterator[Folder]:
        """Yield a staging folder that supersedes ``paths`` on exit. Raise ``FileExistsError`` on a concurrent merge."""
        with (
            self.folder / f"{_MERGE_PREFIX}{len(self.names) + 1:06d}"
        ).draft() as staging:
            yield staging
            staging.write_note(_REPLACED_MANIFEST, sorted(paths))
            staging.publish()
