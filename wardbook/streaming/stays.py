"""Stateful streaming jobs that track individual stays, whose records and documents may arrive out of order."""

from pyspark.sql import DataFrame

from wardbook.functions.sql import named
from wardbook.jobs.compaction import compact, list_uncompacted_batches
from wardbook.jobs.warehouse import Warehouse
from wardbook.plans.cohorts import (
    ADMISSION_KEYS,
    IS_LIVE,
    STAY_KEYS,
    finished_summaries,
    filter_not_null,
)
from wardbook.plans.inpatient import current_records
from wardbook.schemas import BIGINT, DATE, BOOLEAN, INT, TIME, columns
from wardbook.sources.source import ParquetSource
from wardbook.sources.tables import AppendTable, VersionedTable
from wardbook.streaming.base import ROCKSDB_STATE_STORE_CONFIG, StreamJob

_OPEN_STAYS_SCHEMA = columns(
    facility_id=BIGINT, admission_no=BIGINT, dept_code=INT, admitted_at=TIME
)
_OCCUPANCY_SCHEMA = columns(
    facility_id=BIGINT, dept_code=INT, open_stays=BIGINT, oldest_admitted_at=TIME
)
_DISCHARGES_SCHEMA = columns(
    **dict.fromkeys(STAY_KEYS, BIGINT),
    discharge_day=DATE,
    has_summary=BOOLEAN,
    summary_at=TIME,
)


class Occupancy(StreamJob):
    """Tracks open stays per department.

    The state store holds the current record of every stay. Each micro-batch emits only the affected stays
    and rewrites only the list of open stays, so its cost does not grow with the number of closed stays.
    """

    job_id = "stream_open_stays"
    default_settings = ROCKSDB_STATE_STORE_CONFIG

    def __init__(self, source: ParquetSource, warehouse: Warehouse):
        super().__init__(source, warehouse)
        self.open_stays = VersionedTable(
            warehouse.folder / "open_stays", _OPEN_STAYS_SCHEMA
        )
        self.table = VersionedTable(warehouse.folder / "occupancy", _OCCUPANCY_SCHEMA)

    def changes(self) -> DataFrame:
        return current_records(self.source.stream("admissions"))

    def apply(self, changes_df: DataFrame, batch_name: str) -> None:
        is_open = f"{IS_LIVE} AND admitted_at IS NOT NULL AND discharged_at IS NULL"
        open_stays_df = changes_df.filter(is_open).select(_OPEN_STAYS_SCHEMA.names)
        self.open_stays.rewrite(
            lambda existing_df: existing_df.join(
                changes_df, ADMISSION_KEYS, "left_anti"
            ).unionByName(open_stays_df)
        )
        by_department = self.open_stays.read().groupBy("facility_id", "dept_code")
        self.table.replace(
            by_department.agg(
                *named(open_stays="count(*)", oldest_admitted_at="min(admitted_at)")
            )
        )

    def read(self) -> DataFrame:
        return self.table.read()


class SummaryMatching(StreamJob):
    """Tracks whether and when a finished summary was entered for each discharge.

    A stream-stream outer join would require a watermark limiting how late either side can arrive. Instead,
    both streams are unioned and aggregated per stay, so either can arrive arbitrarily late.

    Each micro-batch appends only the changed discharges, and reads return the latest state of each.
    Compaction runs whenever the number of uncompacted batches reaches ``batches_per_compaction``.
    """

    job_id = "stream_summary_matching"
    default_settings = ROCKSDB_STATE_STORE_CONFIG
    batches_per_compaction = 500

    def __init__(self, source: ParquetSource, warehouse: Warehouse):
        super().__init__(source, warehouse)
        self.table = AppendTable(
            warehouse.folder / "matched_discharges", _DISCHARGES_SCHEMA
        )

    def changes(self) -> DataFrame:
        discharged_stays_df = filter_not_null(
            self.source.stream("admissions").filter(IS_LIVE), "discharged_at"
        )
        discharges_df = discharged_stays_df.selectExpr(
            *STAY_KEYS, "to_date(discharged_at) AS day"
        )
        summaries_df = finished_summaries(
            self.source.stream("patient_profiles")
        ).select(*STAY_KEYS, "entered_at")
        return (
            filter_not_null(
                discharges_df.unionByName(summaries_df, allowMissingColumns=True),
                *STAY_KEYS,
            )
            .groupBy(*STAY_KEYS)
            .agg(
                *named(
                    days="collect_set(day)",
                    has_summary="bool_or(day IS NULL)",
                    summary_at="min(entered_at)",
                )
            )
            .selectExpr(
                *STAY_KEYS,
                "explode(days) AS discharge_day",
                "has_summary",
                "summary_at",
            )
        )

    def apply(self, changes_df: DataFrame, batch_name: str) -> None:
        self.table.append(changes_df, batch_name)
        if len(list_uncompacted_batches(self.table)) >= self.batches_per_compaction:
            compact(self.table, "discharge_day", combine=_get_latest_discharge_state)

    def read(self) -> DataFrame:
        return _get_latest_discharge_state(self.table.read())


def _get_latest_discharge_state(discharges: DataFrame) -> DataFrame:
    """Return the latest state of each discharge.

    An update can only add a summary or move its timestamp earlier, so row order does not matter.
    """
    agg_exprs = named(has_summary="bool_or(has_summary)", summary_at="min(summary_at)")
    return discharges.groupBy(*STAY_KEYS, "discharge_day").agg(*agg_exprs)
