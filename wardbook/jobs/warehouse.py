"""Storage layout for a site's tables, staging directories and checkpoints."""

from __future__ import annotations

import uuid
from contextlib import suppress
from datetime import datetime
from functools import cached_property

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from wardbook.functions.periods import run_clock, format_run_label
from wardbook.jobs.audit import AuditLog
from wardbook.schemas import NOTICES
from wardbook.sources.folders import Folder
from wardbook.sources.scratch import create_scratch_folder
from wardbook.sources.statistics import FileStatisticsStore
from wardbook.sources.tables import AppendTable, VersionedTable
from wardbook.sources.targets import FolderTarget

DEFAULT_TARGETS = ("primary", "secondary")


class Warehouse:
    """Shared root folder for all job output. Audit logs may be stored elsewhere."""

    def __init__(self, folder: Folder, audit: AuditLog | None = None):
        self.spark = folder.spark
        self.folder = folder
        self.audit = audit or AuditLog.in_folder(folder)
        self.statistics = FileStatisticsStore(folder / "facility_stats")
        self.notices = AppendTable(folder / "notices", NOTICES)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the session's scratch space for trial runs."""
        return cls(create_scratch_folder(spark, "warehouse"))

    def with_audit(self, audit: AuditLog) -> Warehouse:
        """Return a warehouse with the same folder and a different audit log."""
        return Warehouse(self.folder, audit)

    def batch_name(self, label: str) -> str:
        """Append the warehouse ID to a batch label, so sites writing to one target in the same hour do not collide."""
        return f"{label}-{self._identity}"

    @cached_property
    def _identity(self) -> str:
        return get_or_create_note(
            self.folder / "identity", "identity.json", uuid.uuid4().hex[:12]
        )

    def tonight(self) -> datetime:
        """Return the run time of today's nightly run, which is fixed when the run first starts."""
        now = run_clock()
        return run_clock(
            get_or_create_note(
                self.folder / "nights" / str(now.date()),
                "run_time.json",
                now.isoformat(),
            )
        )

    def staging(self, job_id: str, as_of: datetime) -> Folder:
        """Return the dedicated staging directory for a job run."""
        return self.folder / "staging" / job_id / format_run_label(as_of)

    def checkpoint(self, job_id: str) -> Folder:
        """Return the checkpoint directory for a streaming job's progress and state."""
        return self.folder / "checkpoints" / job_id

    def targets(self) -> list[FolderTarget]:
        """Return the default replication targets."""
        return [
            FolderTarget(name, self.folder / "targets" / name)
            for name in DEFAULT_TARGETS
        ]

    def superseded(self) -> list[str]:
        """Return the paths of table data superseded by later versions, for a retention policy to expire."""
        targets_dir = self.folder / "targets"
        parent_dirs = [
            self.folder,
            self.folder / "extracts",
            *(targets_dir / name for name in targets_dir.names("[^_]")),
        ]
        table_dirs = [
            parent / name for parent in parent_dirs for name in parent.names("[^_]")
        ]
        return [
            path
            for table_dir in table_dirs
            for path in VersionedTable(table_dir, StructType()).superseded()
        ]


def get_or_create_note[Note](folder: Folder, filename: str, default: Note) -> Note:
    """Read a metadata file, creating it from ``default`` on first use. The first writer wins, even in a race."""
    if not folder.exists():
        with suppress(FileExistsError), folder.draft() as staging_dir:
            staging_dir.write_note(filename, default)
            staging_dir.publish()
    return folder.read_note(filename)
