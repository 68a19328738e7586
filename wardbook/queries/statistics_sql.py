"""SQL queries for the expected state of the statistics table after each job."""

from wardbook.queries.common_sql import (
    HAS_SUMMARY,
    LAB_COUNTS,
    VALID_INPATIENT_RECORDS,
    REPORTABLE_VISITS,
    TODAY,
    VISIT_COUNTS,
    year_month,
)
from wardbook.queries.inpatient_sql import DISCHARGE_COUNTS, INPATIENT_MONTHLY_REPORT
from wardbook.queries.lab_sql import LAB_MONTHLY
from wardbook.queries.outpatient_sql import OUTPATIENT_MONTHLY
from wardbook.queries.replication_sql import CATALOG_REPLICATION
from wardbook.schemas import INPATIENT_MEASURES, LAB_MEASURES, OUTPATIENT_MEASURES

_INPATIENT_AND_LAB_MEASURES = INPATIENT_MEASURES + LAB_MEASURES
_FACILITY_JOIN_CONDITION = (
    f"t.snapshot_date = {TODAY} AND r.facility_id = t.facility_id"
)
_FACILITY_MONTH_JOIN_CONDITION = (
    f"{_FACILITY_JOIN_CONDITION} AND r.year = t.year AND r.month = t.month"
)


def _build_updated_stats_sql(
    report_sql: str, join_condition: str, measures: list[str]
) -> str:
    replacements = ", ".join(
        f"coalesce(r.{name}, t.{name}) AS {name}" for name in measures
    )
    return f"SELECT t.* REPLACE ({replacements}) FROM facility_stats t LEFT JOIN ({report_sql}) r ON {join_condition}"


STAGED_OUTPATIENT_REPORT = OUTPATIENT_MONTHLY

INSERTED_STATISTICS_ROWS = f"""
SELECT *, {", ".join(f"NULL::BIGINT AS {name}" for name in _INPATIENT_AND_LAB_MEASURES)}, {TODAY} AS snapshot_date
FROM ({OUTPATIENT_MONTHLY})
"""

OUTPATIENT_MONTHLY_LOAD = f"""
SELECT * FROM facility_stats t WHERE NOT EXISTS (FROM ({OUTPATIENT_MONTHLY}) r WHERE {_FACILITY_MONTH_JOIN_CONDITION})
UNION ALL {INSERTED_STATISTICS_ROWS}
"""

INPATIENT_MONTHLY_LOAD = _build_updated_stats_sql(
    INPATIENT_MONTHLY_REPORT, _FACILITY_MONTH_JOIN_CONDITION, INPATIENT_MEASURES
)

LAB_MONTHLY_LOAD = LAB_UPDATE_PREVIEW = _build_updated_stats_sql(
    LAB_MONTHLY, _FACILITY_JOIN_CONDITION, LAB_MEASURES
)

STATS_UPDATE_UNKEYED = _build_updated_stats_sql(
    f'{DISCHARGE_COUNTS} ORDER BY "month" DESC, "year" DESC, facility_id DESC LIMIT 1',
    f"t.snapshot_date = {TODAY}",
    ["discharges"],
)

FACILITY_SNAPSHOT = FACILITY_SNAPSHOT_LOAD = PARTITIONED_SNAPSHOT = f"""
SELECT o.*, {", ".join(_INPATIENT_AND_LAB_MEASURES)}, {TODAY} AS snapshot_date
FROM ({OUTPATIENT_MONTHLY}) o
LEFT JOIN ({INPATIENT_MONTHLY_REPORT}) i USING (facility_id, "year", "month")
LEFT JOIN ({LAB_MONTHLY}) l USING (facility_id)
"""

SNAPSHOT_BACKFILL = f"""
WITH o AS (
    SELECT facility_id, {year_month("entered_at")}, {VISIT_COUNTS}
    FROM {REPORTABLE_VISITS} WHERE year(entered_at) < 2024 GROUP BY ALL),
records AS (
    SELECT *, last_day(admitted_at) = last_day(entered_at) AS came,
        last_day(discharged_at) = last_day(entered_at) AS went, {HAS_SUMMARY} AS done
    FROM {VALID_INPATIENT_RECORDS} s),
i AS (
    SELECT facility_id, {year_month("entered_at")},
        count(DISTINCT row(dept_code, admission_no, admitted_at::DATE)) FILTER (came) AS admissions,
        count(admission_no) FILTER (went) AS discharges,
        count(DISTINCT row(dept_code, admission_no, discharged_at::DATE)) FILTER (went AND done) AS summaries
    FROM records GROUP BY ALL),
l AS (SELECT facility_id, {year_month("required_at")}, {LAB_COUNTS} FROM requisitions GROUP BY ALL)
SELECT facility_id, facility_name, {", ".join(OUTPATIENT_MEASURES)}, "month", "year", {", ".join(_INPATIENT_AND_LAB_MEASURES)},
    last_day(make_date("year", "month", 1)) + 1 AS snapshot_date
FROM o JOIN facilities USING (facility_id)
LEFT JOIN (FROM i WHERE least(admissions, discharges, summaries) > 0) USING (facility_id, "year", "month")
LEFT JOIN l USING (facility_id, "year", "month")
"""

_LATEST_MEASURES = ", ".join(
    f"first({name} ORDER BY snapshot_date DESC, {name} DESC) FILTER ({name} IS NOT NULL) AS {name}"
    for name in OUTPATIENT_MEASURES + _INPATIENT_AND_LAB_MEASURES
)

STATS_MONTH_CLOSE = f"""
SELECT facility_id, "year", "month", {_LATEST_MEASURES},
    count(DISTINCT snapshot_date) AS load_days, max(snapshot_date) AS last_snapshot_date
FROM facility_stats GROUP BY ALL
"""

_CLOSED_LAST_MONTH = (
    f"""FROM ({STATS_MONTH_CLOSE}) WHERE "year" = 2023 AND "month" = 12"""
)

STATISTICS_DRIFT = (
    f"WITH fresh AS ({FACILITY_SNAPSHOT}), closed AS ({_CLOSED_LAST_MONTH})"
    + " UNION ALL ".join(
        f"""SELECT facility_id, "year", "month", '{name}' AS measure, c.{name} AS stored_value, f.{name} AS source_value
    FROM fresh f FULL JOIN closed c USING (facility_id, "year", "month") WHERE c.{name} IS DISTINCT FROM f.{name}"""
        for name in OUTPATIENT_MEASURES + _INPATIENT_AND_LAB_MEASURES
    )
)

NIGHTLY_RUN = f"""
WITH inserted AS ({OUTPATIENT_MONTHLY_LOAD})
SELECT 'outpatient_monthly_load' AS job_id, 'succeeded' AS status, count(*) AS row_count FROM ({OUTPATIENT_MONTHLY})
UNION ALL SELECT 'inpatient_monthly_load', 'succeeded', count(*)
    FROM inserted t JOIN ({INPATIENT_MONTHLY_REPORT}) r ON {_FACILITY_MONTH_JOIN_CONDITION}
UNION ALL SELECT 'lab_monthly_load', 'succeeded', count(*) FROM inserted t JOIN ({LAB_MONTHLY}) r ON {_FACILITY_JOIN_CONDITION}
UNION ALL SELECT 'catalog_replication', if(bool_or(status = 'failed'), 'failed', 'succeeded'),
    coalesce(sum(row_count), 0)::BIGINT FROM ({CATALOG_REPLICATION})
"""
