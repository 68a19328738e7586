"""Propagate deletes to a destination: remove patients purged from the master, along with all their records.

Earlier table versions still contain the deleted rows, and are moved from each table's directory to its history
directory. To erase them permanently, expire the paths listed by ``Warehouse.superseded``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.codes import SUCCEEDED
from wardbook.functions.periods import TimeLike, run_clock, format_run_label
from wardbook.functions.sql import named
from wardbook.jobs.maintenance import (
    PatientReplica,
    VisitStore,
    partitioned_by_entry_month,
)
from wardbook.jobs.warehouse import Warehouse
from wardbook.operators.merge import union_all
from wardbook.operators.skew import lookup_join
from wardbook.plans.outcomes import LOAD_TASK
from wardbook.schemas import BIGINT, SOURCE_TABLES, TEXT, columns
from wardbook.session import parallel_map
from wardbook.sources.scratch import materialized
from wardbook.sources.tables import AppendTable, VersionedTable

JOB_ID = "replica_patient_purge"

_REMOVAL_SCHEMA = columns(
    table_name=TEXT, facility_id=BIGINT, removed_rows=BIGINT, removed_patients=BIGINT
)


class PatientPurge:
    """Cascades patient deletes across the six warehouse tables that reference patients."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        visit_store = VisitStore(warehouse)
        self.tables = {
            "patients_replica": PatientReplica(warehouse).table,
            "visits": visit_store.live,
            "visits_archive": visit_store.archive,
        } | {
            name: partitioned_by_entry_month(
                warehouse.folder / name, SOURCE_TABLES[name]
            )
            for name in ("admissions", "patient_profiles", "requisitions")
        }
        self._purged = VersionedTable(
            warehouse.folder / "purged_patients", columns(patient_id=BIGINT)
        )
        self._removals = AppendTable(
            warehouse.folder / "purge_removals", _REMOVAL_SCHEMA
        )

    def run(self, master_df: DataFrame, as_of: TimeLike | None = None) -> None:
        """Delete all rows for patients who are in the patient replica but not in ``master_df``.

        The patient IDs are persisted before any table is modified. If a previous purge is unfinished,
        this run resumes it with the saved IDs, regardless of the master's current contents.
        """
        if self._purged.current().marks.get("finished", True):
            replica_ids_df = (
                self.tables["patients_replica"].read().select("patient_id").distinct()
            )
            metadata = {"finished": False, "run_at": format_run_label(run_clock(as_of))}
            self._purged.replace(
                replica_ids_df.join(
                    master_df.select("patient_id"), "patient_id", "left_anti"
                ),
                metadata,
            )
        purge_version = self._purged.current()
        audit_run = self.warehouse.audit.run(
            JOB_ID, run_clock(purge_version.marks["run_at"]), str(purge_version.number)
        )

        def purge_table(table_name: str) -> None:
            with audit_run.task(f"{LOAD_TASK}:{table_name}"):
                self._clear(table_name, f"{purge_version.number}+{table_name}")

        parallel_map(self.warehouse.spark, purge_table, self.tables)
        audit_run.record(
            [(f"{LOAD_TASK}:{name}", SUCCEEDED, None) for name in self.tables]
        )
        self._purged.rewrite(
            lambda df: df.limit(0),
            marks={"finished": True, "last": purge_version.number},
        )

    def _clear(self, table_name: str, batch: str) -> None:
        """Record the deletion counts, then rewrite only the affected partitions."""
        table = self.tables[table_name]
        purged_ids_df = self._purged.read()
        keys_df = table.read().select("patient_id", "facility_id", "entered_at")
        with materialized(
            lookup_join(keys_df, purged_ids_df, ["patient_id"], "left_semi"),
            "purged-rows",
        ) as deletes_df:
            count_exprs = named(
                removed_rows="count(*)", removed_patients="count(DISTINCT patient_id)"
            )
            self._removals.append(
                deletes_df.groupBy("facility_id").agg(
                    F.lit(table_name).alias("table_name"), *count_exprs
                ),
                batch,
            )
            if not deletes_df.isEmpty():
                partitions = (
                    table.partitions_of(deletes_df) if table.partition_by else None
                )
                table.rewrite(
                    lambda df: lookup_join(
                        df, purged_ids_df, ["patient_id"], "left_anti"
                    ),
                    partitions,
                )
        for path in table.superseded():
            if (relative_path := path.removeprefix(f"{table.folder.path}/")) != path:
                (table.folder / relative_path).move_to(
                    table.folder.history() / relative_path
                )

    def report(self) -> DataFrame:
        """Return the last purge's deletion counts and the current row counts, per table and facility."""
        last_purge_batches = self._removals.batches(
            f"{self._purged.current().marks.get('last')}+"
        )
        retained_df = union_all(
            table.read().selectExpr(
                f"'{name}' AS table_name", "facility_id", "1L AS kept_rows"
            )
            for name, table in self.tables.items()
        )
        total_exprs = {
            name: f"coalesce(sum({name}), 0)"
            for name in ("removed_rows", "removed_patients", "kept_rows")
        }
        combined_df = self._removals.read(last_purge_batches).unionByName(
            retained_df, allowMissingColumns=True
        )
        return combined_df.groupBy("table_name", "facility_id").agg(
            *named(**total_exprs)
        )
