"""Streaming versions of the monthly indicators, using the same aggregation rules as the batch reports."""

from pyspark.sql import DataFrame

from wardbook.functions.periods import is_last_day_of_month
from wardbook.jobs.warehouse import Warehouse
from wardbook.operators.merge import replace_by_key
from wardbook.plans import inpatient, lab, outpatient
from wardbook.plans.cohorts import (
    FACILITY_MONTH_KEYS,
    IS_LIVE,
    filter_not_null,
    reportable_visits,
    with_facility_name,
)
from wardbook.schemas import (
    BIGINT,
    DATE,
    INT,
    LAB_MEASURES,
    OUTPATIENT_MEASURES,
    TEXT,
    columns,
)
from wardbook.sources.source import ParquetSource, Source
from wardbook.sources.tables import VersionedTable
from wardbook.streaming.base import (
    ROCKSDB_STATE_STORE_CONFIG,
    StreamJob,
    accumulate_counts,
    deduplicate_stream,
)


class MonthlyIndicators(StreamJob):
    """Aggregates measures per known facility and month. State holds one row per group, regardless of input volume.

    Facility master data is reloaded for every micro-batch from ``master_source``, which defaults to ``source``.
    """

    table_name: str
    measures: list[str]
    state_partitions = 4

    def __init__(
        self,
        source: ParquetSource,
        warehouse: Warehouse,
        master_source: Source | None = None,
    ):
        super().__init__(source, warehouse)
        self.masters = master_source or source
        measure_types = dict.fromkeys(self.measures, BIGINT)
        schema = columns(
            facility_id=BIGINT, facility_name=TEXT, year=INT, month=INT, **measure_types
        )
        self.table = VersionedTable(warehouse.folder / self.table_name, schema)

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        updates_df = with_facility_name(batch_df, self.masters.table("facilities"))
        self.table.rewrite(
            lambda existing_df: replace_by_key(
                existing_df, updates_df, FACILITY_MONTH_KEYS
            )
        )

    def read(self) -> DataFrame:
        return self.table.read()


class OutpatientIndicators(MonthlyIndicators):
    """Updates outpatient measures as live and archived visits arrive, excluding the last day of each month."""

    job_id = "stream_outpatient_monthly"
    table_name = "outpatient_indicators"
    measures = OUTPATIENT_MEASURES

    def changes(self) -> DataFrame:
        visits_df = reportable_visits(
            self.source.stream("visits"), self.source.stream("visits_archive")
        )
        return outpatient.count_visits(
            filter_not_null(visits_df, "facility_id").filter(
                ~is_last_day_of_month("entered_at")
            )
        )


class LabIndicators(MonthlyIndicators):
    """Updates laboratory measures as requisitions arrive."""

    job_id = "stream_lab_stats_upsert"
    table_name = "lab_indicators"
    measures = LAB_MEASURES

    def changes(self) -> DataFrame:
        return lab.count_stages(self.source.stream("requisitions"))


class DailyAdmissions(StreamJob):
    """Counts distinct admissions per facility and day. Duplicates are dropped no matter how late they arrive."""

    job_id = "stream_admission_counts"
    default_settings = ROCKSDB_STATE_STORE_CONFIG

    def __init__(self, source: ParquetSource, warehouse: Warehouse):
        super().__init__(source, warehouse)
        schema = columns(facility_id=BIGINT, admission_day=DATE, admissions=BIGINT)
        self.table = VersionedTable(
            warehouse.folder / "daily_admissions", schema, "year", "year(admission_day)"
        )

    def changes(self) -> DataFrame:
        admissions_df = filter_not_null(
            self.source.stream("admissions").filter(IS_LIVE),
            "facility_id",
            "admitted_at",
        )
        return deduplicate_stream(inpatient.admission_events(admissions_df))

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        counts_df = batch_df.selectExpr(
            "facility_id", "day AS admission_day", "1L AS admissions"
        )
        accumulate_counts(
            self.table, counts_df, ["facility_id", "admission_day"], batch_id
        )

    def read(self) -> DataFrame:
        return self.table.read()
