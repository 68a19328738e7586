"""Inpatient history, partitioned and bucketed for efficient monthly reporting.

Admissions are partitioned by entry month, so a report scans only one month of them. Discharge summaries may have
been entered at any time, so all profile documents must be scanned. Both tables are therefore bucketed by stay, which
lets profiles be joined to admissions without being shuffled.

A hot stay key, such as a placeholder shared by much of a load, would skew its bucket. Its rows are salted across all
buckets using the ``lane`` column and stored in separate partitions, which a report deduplicates before joining.

Every load adds a file to each bucket. Compaction merges small loads into one directory with the same layout.
"""

import re
from collections import defaultdict
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.codes import SUCCEEDED
from wardbook.functions.periods import TimeLike, month_start, run_clock
from wardbook.jobs.warehouse import Warehouse, get_or_create_note
from wardbook.operators.merge import union_all
from wardbook.operators.skew import hot_key_predicate, shuffle_partitions
from wardbook.plans import inpatient
from wardbook.plans.cohorts import (
    STAY_KEYS,
    FacilityIds,
    filter_by_facilities,
    finished_summaries,
    filter_not_null,
)
from wardbook.plans.outcomes import LOAD_TASK
from wardbook.schemas import (
    ADMISSIONS,
    INT,
    PATIENT_PROFILES,
    extend_schema,
    require_columns,
)
from wardbook.session import run_concurrently
from wardbook.sources.bucketed import BucketedTable, Partition
from wardbook.sources.folders import Folder
from wardbook.sources.merges import MergeSnapshot, select_folders_to_compact

JOB_ID = "reporting_store_load"
COMPACT_TASK = "compact"

_STORE_NAME = "reporting_store"
_LOAD_PREFIX = "load="
_ENTRY_MONTH = "coalesce(string(trunc(entered_at, 'MM')), 'undated')"
_KEYS = [*STAY_KEYS, "lane"]
_IN_PLACE, _SPREAD = "placed", "spread"
_DISCHARGE_EXPRS = [*STAY_KEYS, "dept_code", "to_date(discharged_at) AS day"]


class _StoreListing:
    """A point-in-time snapshot of the store's directories."""

    def __init__(self, folder: Folder):
        # List merges first, so that no listed merge can contain data from a load missing from this snapshot.
        self.folder = folder
        self.merges = MergeSnapshot(folder)
        self._homes = self.merges.names + folder.names(_LOAD_PREFIX)

    def parts(self, table: BucketedTable, **partition_filters: str) -> list[Partition]:
        """Return the matching partitions, excluding those replaced by compaction so that each row appears once."""
        partitions = (
            partition
            for name in self._homes
            for partition in table.parts(name, self.folder / name, **partition_filters)
        )
        return [
            partition
            for partition in partitions
            if self.place(partition) not in self.merges.replaced
        ]

    def place(self, partition: Partition) -> str:
        return partition.folder.path.removeprefix(f"{self.folder.path}/")


class ReportingStore:
    """The warehouse's reporting store. ``buckets`` is fixed on first use and defaults to the shuffle partition count."""

    def __init__(self, warehouse: Warehouse, buckets: int | None = None):
        self.folder = warehouse.folder / _STORE_NAME
        self._audit = warehouse.audit
        buckets = get_or_create_note(
            self.folder / "layout",
            "buckets.json",
            buckets or shuffle_partitions(warehouse.spark),
        )
        self.admissions = BucketedTable(
            self.folder,
            "admissions",
            extend_schema(ADMISSIONS, lane=INT),
            ["entry_month", "spacing"],
            _KEYS,
            buckets,
        )
        self.profiles = BucketedTable(
            self.folder,
            "patient_profiles",
            extend_schema(PATIENT_PROFILES, lane=INT),
            ["spacing"],
            _KEYS,
            buckets,
        )

    def loads(self) -> list[str]:
        """Return the names of all committed loads."""
        return [
            name.removeprefix(_LOAD_PREFIX) for name in self.folder.names(_LOAD_PREFIX)
        ]

    def load(
        self,
        load_name: str,
        admissions_df: DataFrame,
        profiles_df: DataFrame,
        as_of: TimeLike | None = None,
    ) -> None:
        """Atomically append to both tables, unless ``load_name`` is already committed. No files are rewritten."""
        if not re.fullmatch(r"[\w.-]+", load_name):
            raise ValueError(f"{load_name!r} cannot be the name of a load")
        audit_run = self._audit.run(JOB_ID, run_clock(as_of), load_name)
        with audit_run.task(LOAD_TASK):
            require_columns("admissions", admissions_df.schema, ADMISSIONS)
            require_columns("patient_profiles", profiles_df.schema, PATIENT_PROFILES)
            if not self._home(load_name).exists():
                with self._home(load_name).draft() as draft:
                    run_concurrently(
                        self.folder.spark,
                        partial(_write, self.admissions, admissions_df, draft),
                        partial(_write, self.profiles, profiles_df, draft),
                    )
                    draft.publish()
        audit_run.record([(LOAD_TASK, SUCCEEDED, None)])

    def compact(self, as_of: TimeLike | None = None) -> int:
        """Compact small loads of profiles and of each month's admissions. Return the number of partitions replaced.

        Compaction is atomic, so loads and reports can run during it. If two compactions overlap, the later one fails.
        Salts are recomputed, which also catches hot keys that were too rare to detect in any single small load.
        """
        with self._audit.run(JOB_ID, run_clock(as_of)).task(COMPACT_TASK):
            listing = _StoreListing(self.folder)
            candidates = [
                (table, _find_compaction_candidates(listing.parts(table)))
                for table in (self.admissions, self.profiles)
            ]
            replaced_paths = sorted(
                listing.place(partition)
                for _, partitions in candidates
                for partition in partitions
            )
            if replaced_paths:
                with listing.merges.replacing(replaced_paths) as merge_dir:
                    write_tasks = [
                        partial(_write, table, table.read(partitions), merge_dir)
                        for table, partitions in candidates
                        if partitions
                    ]
                    run_concurrently(self.folder.spark, *write_tasks)
        return len(replaced_paths)

    def read(self, table: BucketedTable) -> DataFrame:
        """Read all rows of ``admissions`` or ``profiles``, without the salt column."""
        return table.read(_StoreListing(self.folder).parts(table)).drop("lane")

    def report(
        self,
        facilities_df: DataFrame,
        as_of: TimeLike,
        facility_ids: FacilityIds = None,
        include_last_day: bool = False,
    ) -> DataFrame:
        """Build the monthly report, equivalent to running ``inpatient.monthly_report`` on all loaded rows."""
        listing = _StoreListing(self.folder)
        admission_partitions = listing.parts(
            self.admissions, entry_month=str(month_start(as_of, -1))
        )
        profile_partitions = listing.parts(self.profiles)

        def filter_partitions(
            partitions: list[Partition], spacing: str
        ) -> list[Partition]:
            return [
                partition
                for partition in partitions
                if partition.values["spacing"] == spacing
            ]

        def read_admissions(partitions: list[Partition]) -> DataFrame:
            return inpatient.reported_records(
                self.admissions.read(partitions), as_of, facility_ids, include_last_day
            )

        def read_discharges(partitions: list[Partition]) -> DataFrame:
            return filter_not_null(
                read_admissions(partitions), "discharged_at"
            ).selectExpr(*_DISCHARGE_EXPRS, "lane")

        def read_summaries(partitions: list[Partition]) -> DataFrame:
            return filter_by_facilities(
                finished_summaries(self.profiles.read(partitions)), facility_ids
            ).select(_KEYS)

        unsalted_summaries_df = read_summaries(
            filter_partitions(profile_partitions, _IN_PLACE)
        ).hint("merge")
        matches = [
            read_discharges(filter_partitions(admission_partitions, _IN_PLACE)).join(
                unsalted_summaries_df, _KEYS, "left_semi"
            )
        ]
        if salted_partitions := filter_partitions(admission_partitions, _SPREAD):
            # A literal salt would be optimised out of the join keys, forcing a shuffle of the profiles.
            deduplicated_df = (
                read_discharges(salted_partitions)
                .groupBy(*STAY_KEYS, "dept_code", "day")
                .agg(F.expr("min(lane) * 0 AS lane"))
            )
            matches.append(
                deduplicated_df.join(unsalted_summaries_df, _KEYS, "left_semi")
            )
        if salted_partitions := filter_partitions(profile_partitions, _SPREAD):
            deduplicated_df = (
                read_discharges(admission_partitions).drop("lane").distinct()
            )
            matches.append(
                deduplicated_df.join(
                    read_summaries(salted_partitions).select(STAY_KEYS).distinct(),
                    STAY_KEYS,
                    "left_semi",
                )
            )
        matches = union_all(df.drop("lane") for df in matches)
        return inpatient.report_from_matches(
            read_admissions(admission_partitions), matches, facilities_df
        )

    def _home(self, load_name: str) -> Folder:
        return self.folder / f"{_LOAD_PREFIX}{load_name}"


def superseded(warehouse: Warehouse) -> list[str]:
    """Return the paths of directories replaced by compaction, for a retention policy to expire."""
    store_dir = warehouse.folder / _STORE_NAME
    return [
        (store_dir / path).path
        for path in sorted(MergeSnapshot(store_dir).replaced)
        if (store_dir / path).exists()
    ]


def _find_compaction_candidates(partitions: list[Partition]) -> list[Partition]:
    """Return the partitions to compact. Months are evaluated separately so closed ones are not repeatedly rewritten."""
    loads_by_month = defaultdict(lambda: defaultdict(list))
    for partition in partitions:
        loads_by_month[partition.values.get("entry_month")][partition.load].append(
            partition
        )
    candidates = []
    for loads in loads_by_month.values():
        load_sizes = {
            name: sum(partition.folder.size() for partition in load_partitions)
            for name, load_partitions in loads.items()
        }
        candidates += [
            partition
            for name in select_folders_to_compact(load_sizes)
            for partition in loads[name]
        ]
    return candidates


def _write(table: BucketedTable, rows: DataFrame, home: Folder) -> None:
    table.write(
        _salt_hot_keys(rows.withColumn("entry_month", F.expr(_ENTRY_MONTH))), home
    )


def _salt_hot_keys(rows: DataFrame) -> DataFrame:
    """Salt rows with hot stay keys; others get salt 0. The hash includes the partition ID to spread identical rows."""
    is_hot_key = hot_key_predicate(rows, STAY_KEYS)
    is_hot_key = F.lit(False) if is_hot_key is None else is_hot_key
    salt = F.when(is_hot_key, F.hash(*rows.columns, F.spark_partition_id())).otherwise(
        0
    )
    return rows.withColumns(
        {"lane": salt, "spacing": F.when(is_hot_key, _SPREAD).otherwise(_IN_PLACE)}
    )
