"""Table maintenance jobs that upsert changes and archive old visits."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardbook.functions.periods import TimeLike, run_clock, timestamp_ntz_literal
from wardbook.jobs.warehouse import Warehouse
from wardbook.operators.skew import lookup_join
from wardbook.plans import replica
from wardbook.plans.cohorts import ADMISSION_KEYS, IS_LIVE, filter_not_null
from wardbook.plans.inpatient import current_records
from wardbook.schemas import ADMISSIONS, PATIENTS, VISITS
from wardbook.sources.folders import Folder
from wardbook.sources.scratch import materialize
from wardbook.sources.tables import VersionedTable

_MOVE = "move"


def partitioned_by_entry_month(folder: Folder, schema: StructType) -> VersionedTable:
    return VersionedTable(folder, schema, "entry_month", "trunc(entered_at, 'MM')")


class PatientReplica:
    """A replica of the patient master table and the version history derived from it."""

    def __init__(self, warehouse: Warehouse):
        self.table = VersionedTable(warehouse.folder / "patients_replica", PATIENTS)
        self._history = warehouse.folder / "patient_history"

    def merge(self, master_df: DataFrame) -> None:
        """Atomically upsert patients from the master table, preserving newer edits in the replica."""
        self.table.rewrite(
            lambda existing_df: replica.upsert_replica(master_df, existing_df)
        )

    def write_history(self, master_df: DataFrame, replica_df: DataFrame) -> DataFrame:
        """Write and return the dated history of addresses and deposits. Note that ``merge`` discards old versions."""
        versions = replica.build_version_history(master_df, replica_df)
        table = VersionedTable(self._history, versions.schema)
        table.replace(versions)
        return table.read()


class CurrentAdmissions:
    """Maintains the latest record for each admission.

    Cancellations are stored as tombstones and filtered out on read. A late-arriving older record
    therefore cannot restore a cancelled admission, and the result does not depend on merge order.
    """

    def __init__(self, warehouse: Warehouse):
        self.table = partitioned_by_entry_month(
            warehouse.folder / "current_admissions", ADMISSIONS
        )

    def merge(self, records: DataFrame) -> None:
        """Upsert new records, rewriting only the affected month partitions."""
        if not self.table.partitions():
            self.table.replace(current_records(records))
            return
        changes = materialize(current_records(records), "admission-changes")
        matched_df = self.table.read().join(changes, ADMISSION_KEYS, "left_semi")
        if months := self.table.partitions_of(changes.unionByName(matched_df)):
            self.table.rewrite(
                lambda existing_df: current_records(existing_df.unionByName(changes)),
                months,
            )

    def read(self) -> DataFrame:
        return self.table.read().filter(IS_LIVE)


class VisitStore:
    """The live visit table and its archive."""

    def __init__(self, warehouse: Warehouse):
        self.live = VersionedTable(warehouse.folder / "visits", VISITS)
        self.archive = partitioned_by_entry_month(
            warehouse.folder / "visits_archive", VISITS
        )

    def archive_before(self, cutoff: TimeLike) -> None:
        """Move live visits entered before ``cutoff`` to the archive, replacing rows with the same ``visit_no``.

        The archive is committed first, with a marker recording what was moved. If the job is interrupted
        at that point, the next run detects the unmatched marker and only deletes those rows from the live table.
        """
        self._clear_live()
        snapshot = self.live.current()
        expired_df = self.live.read(version=snapshot).filter(
            F.col("entered_at") < timestamp_ntz_literal(cutoff)
        )
        months = self.archive.partitions_of(expired_df)
        if not months:
            return
        archived_df = filter_not_null(self.archive.read(), "visit_no").select(
            "visit_no", "entered_at"
        )
        matched_df = lookup_join(
            archived_df,
            expired_df.select("visit_no").distinct(),
            ["visit_no"],
            "left_semi",
        )
        matched_df = materialize(matched_df, "archived-copies")
        matched_keys = matched_df.select("visit_no").distinct()
        self.archive.rewrite(
            lambda existing_df: lookup_join(
                existing_df, matched_keys, ["visit_no"], "left_anti"
            ).unionByName(expired_df),
            months | self.archive.partitions_of(matched_df),
            marks={
                _MOVE: {
                    "live_version": snapshot.number,
                    "cutoff": run_clock(cutoff).isoformat(),
                }
            },
        )
        self._clear_live()

    def _clear_live(self) -> None:
        """Delete the most recently archived rows from the live table, unless they have already been deleted."""
        move_marker = self.archive.current().marks.get(_MOVE)
        if (
            move_marker is not None
            and self.live.current().marks.get(_MOVE) != move_marker
        ):
            self.live.rewrite(
                self._without_moved(**move_marker), marks={_MOVE: move_marker}
            )

    def _without_moved(
        self, live_version: int, cutoff: str
    ) -> Callable[[DataFrame], DataFrame]:
        is_before_cutoff = F.col("entered_at") < timestamp_ntz_literal(cutoff)
        if self.live.current().number == live_version:
            return lambda existing_df: existing_df.filter(
                ~is_before_cutoff | F.col("entered_at").isNull()
            )
        # Visits added since the interrupted move are not archived yet, so keep them for the next move regardless of age.
        archived_df = self.live.read(version=self.live.version(live_version)).filter(
            is_before_cutoff
        )
        return lambda existing_df: existing_df.exceptAll(archived_df)
