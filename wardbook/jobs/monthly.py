"""Monthly outpatient, inpatient and lab loads for the statistics table.

Each computes its report for the month before the run, stages it as CSV and loads the staged rows.
The outpatient load must run first because it inserts the run date's rows, which the other two update.
All take the same arguments and return the number of statistics rows written.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame

from wardbook.functions.periods import TimeLike, previous_month, run_clock
from wardbook.jobs.warehouse import Warehouse
from wardbook.plans import inpatient, lab, outpatient
from wardbook.plans.cohorts import FACILITY_MONTH_KEYS, FacilityIds
from wardbook.plans.outcomes import EXPORT_TASK, LOAD_TASK
from wardbook.schemas import INPATIENT_MEASURES, LAB_MEASURES, REPORT_TIME_COLUMNS
from wardbook.sources.source import Source
from wardbook.sources.statistics import Statistics
from wardbook.sources.tables import CsvStagingArea


@dataclass(frozen=True)
class MonthlyLoad:
    job_id: str
    report: Callable[[Source, datetime, FacilityIds, bool], DataFrame]
    load: Callable[[Statistics, DataFrame, date], int]

    def run(
        self,
        source: Source,
        warehouse: Warehouse,
        as_of: TimeLike | None = None,
        facility_ids: FacilityIds = None,
        include_last_day: bool = False,
        statistics: Statistics | None = None,
    ) -> int:
        """Load the report into ``statistics`` (default: ``warehouse.statistics``) and audit the run."""
        as_of = run_clock(as_of)
        audited_run = warehouse.audit.run(self.job_id, as_of)
        with audited_run.task(EXPORT_TASK):
            monthly_source = source.focused_on(
                previous_month(as_of), REPORT_TIME_COLUMNS
            )
            report = self.report(monthly_source, as_of, facility_ids, include_last_day)
            staging_area = CsvStagingArea(
                warehouse.staging(self.job_id, as_of), report.schema, keep_empty=True
            )
            staging_area.replace(report)
        with audited_run.task(LOAD_TASK):
            staged = staging_area.read()
            rows_written = self.load(
                statistics or warehouse.statistics, staged, as_of.date()
            )
        audited_run.record_facilities(staged)
        return rows_written


def _build_outpatient_report(
    source: Source, as_of: datetime, facility_ids: FacilityIds, last_day: bool
) -> DataFrame:
    tables = map(source.checked, ("visits", "visits_archive", "facilities"))
    return outpatient.monthly_report(*tables, as_of, facility_ids, last_day)


def _build_inpatient_report(
    source: Source, as_of: datetime, facility_ids: FacilityIds, last_day: bool
) -> DataFrame:
    tables = map(source.checked, ("admissions", "patient_profiles", "facilities"))
    return inpatient.monthly_report(*tables, as_of, facility_ids, last_day)


def _build_lab_report(
    source: Source, as_of: datetime, facility_ids: FacilityIds, _last_day: bool
) -> DataFrame:
    return lab.monthly_report(
        *map(source.checked, ("requisitions", "facilities")), as_of, facility_ids
    )


def _insert_outpatient_stats(
    statistics: Statistics, staged: DataFrame, day: date
) -> int:
    row_count = staged.count()
    if row_count:
        statistics.insert(staged, day)
    return row_count


def _update_inpatient_stats(
    statistics: Statistics, staged: DataFrame, day: date
) -> int:
    return statistics.update(staged, day, INPATIENT_MEASURES, FACILITY_MONTH_KEYS)


def _update_lab_stats(statistics: Statistics, staged: DataFrame, day: date) -> int:
    return statistics.update(staged, day, LAB_MEASURES, ["facility_id"])


OUTPATIENT_LOAD = MonthlyLoad(
    "outpatient_monthly_load", _build_outpatient_report, _insert_outpatient_stats
)
INPATIENT_LOAD = MonthlyLoad(
    "inpatient_monthly_load", _build_inpatient_report, _update_inpatient_stats
)
LAB_LOAD = MonthlyLoad("lab_monthly_load", _build_lab_report, _update_lab_stats)
