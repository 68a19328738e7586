"""Named queries that expose intermediate report steps, for tracing a published metric back to its source rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.codes import PRESCRIBED
from wardbook.functions.numbers import rounded_percent
from wardbook.functions.periods import (
    TimeLike,
    interval_literal,
    previous_month,
    day_period,
    timestamp_ntz_literal,
    year_month,
)
from wardbook.functions.sql import named
from wardbook.operators.columns import empty_to_null
from wardbook.operators.joins import scalar_lookup
from wardbook.operators.merge import union_all
from wardbook.operators.skew import lookup_join
from wardbook.plans import (
    catalog,
    cohorts,
    inpatient,
    lab,
    outcomes,
    outpatient,
    quality,
)
from wardbook.plans.cohorts import ADMISSION_KEYS, STAY_KEYS, filter_not_null
from wardbook.queries.common import VISIT_TABLES, AS_OF, read
from wardbook.queries.inpatient import (
    admission_counts,
    discharge_counts,
    inpatient_monthly_report,
)
from wardbook.schemas import OUTPATIENT_MEASURES, REPLICATED_TABLES
from wardbook.sources.source import ParquetSource

# Outpatient report


def reportable_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visits that pass the report's filter, which also drops those with a null visit type."""
    return cohorts.reportable_visits(*read(spark, data_dir, *VISIT_TABLES))


def visits_with_facility_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join facility names to reportable visits, dropping visits at unknown facilities as the report does."""
    (facilities,) = read(spark, data_dir, "facilities")
    visits = reportable_visits(spark, data_dir).select(
        "facility_id", "visit_no", "entered_at"
    )
    return lookup_join(
        visits,
        facilities.select("facility_id", "facility_name"),
        ["facility_id"],
        "inner",
    )


def visit_registration_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each reportable visit as new, returning or uncounted (null registration flag)."""
    kind = F.when(F.expr(outpatient.IS_NEW), "new").when(
        F.expr(outpatient.IS_RETURNING), "returning"
    )
    return reportable_visits(spark, data_dir).select(
        "visit_no", "reg_flag", kind.otherwise("uncounted").alias("kind")
    )


def visit_prescription_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each reportable visit's confirmation status to 1 for a prescription and 0 otherwise."""
    flag = f"decode(confirm_status, {PRESCRIBED}, 1, 0) AS prescribed"
    return reportable_visits(spark, data_dir).selectExpr(
        "visit_no", "confirm_status", flag
    )


def visit_flags_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, returning and prescription visits per visit type, including types the report excludes."""
    valid_visits = union_all(read(spark, data_dir, *VISIT_TABLES)).filter(
        cohorts.IS_LIVE
    )
    return valid_visits.groupBy("visit_type").agg(*named(**outpatient.VISIT_COUNTS))


def visit_reporting_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reportable visit with the month in which the nightly runs should report it."""
    reporting_month = "trunc(add_months(entered_at, 1), 'MM') AS reported_in"
    return reportable_visits(spark, data_dir).selectExpr(
        "visit_no", "entered_at", reporting_month
    )


def visit_report_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visit's monthly cutoff date and whether the visit was entered before it."""
    cutoffs = visit_reporting_months(spark, data_dir).withColumn(
        "cutoff", F.date_sub("reported_in", 1)
    )
    return cutoffs.selectExpr(
        "visit_no", "entered_at", "cutoff", "entered_at < cutoff AS is_reported"
    )


def live_and_archived_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits per facility and month, separately for the live and archive tables."""
    return union_all(
        outpatient.count_visits(df.filter(cohorts.IS_REPORTABLE_VISIT)).select(
            F.lit(table_name).alias("table_name"), "*"
        )
        for table_name, df in ParquetSource(spark, data_dir)
        .tables(VISIT_TABLES)
        .items()
    )


def visits_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outpatient measures per facility and full calendar month, before facility names are joined."""
    return outpatient.count_visits(reportable_visits(spark, data_dir))


def network_visits_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the per-table, per-facility outpatient measures to monthly network totals."""
    totals = {measure: f"sum({measure})" for measure in OUTPATIENT_MEASURES}
    return (
        live_and_archived_counts(spark, data_dir)
        .groupBy("year", "month")
        .agg(*named(**totals))
    )


def prescriptions_per_thousand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prescriptions per thousand new and returning visits by facility and month, to six decimal places."""
    rate = "try_divide(CAST(1000 * rx_visits AS DECIMAL(19)), CAST(new_visits + returning_visits AS DECIMAL(19)))"
    return visits_per_month(spark, data_dir).selectExpr(
        *cohorts.FACILITY_MONTH_KEYS,
        "new_visits + returning_visits AS visits",
        f"CAST({rate} AS DECIMAL(10, 6)) AS rx_per_thousand",
    )


# Inpatient report


def admission_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all inpatient records in ward register format."""
    (admissions,) = read(spark, data_dir, "admissions")
    return admissions.selectExpr(
        *STAY_KEYS,
        "dept_code AS department",
        "admitted_at AS came_at",
        "discharged_at AS left_at",
    )


def reported_inpatient_records(
    spark: SparkSession, data_dir: str, as_of: TimeLike = AS_OF
) -> DataFrame:
    """Return the inpatient report's source records: those entered last month, excluding its last day."""
    return inpatient.reported_records(*read(spark, data_dir, "admissions"), as_of)


def admission_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every inpatient record with its admission timestamp truncated to a date."""
    return inpatient.admission_events(*read(spark, data_dir, "admissions"))


def distinct_admissions(
    spark: SparkSession, data_dir: str, as_of: TimeLike = AS_OF
) -> DataFrame:
    """Return the deduplicated admissions that the report counts."""
    return inpatient.admission_events(
        reported_inpatient_records(spark, data_dir, as_of)
    ).distinct()


def admissions_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct admissions per department over all records, including those with a null number or date."""
    by_department = admission_days(spark, data_dir).groupBy("facility_id", "dept_code")
    return by_department.agg(
        *named(admissions="count(DISTINCT struct(admission_no, day))")
    )


def admission_counts_with_name(
    spark: SparkSession, data_dir: str, as_of: TimeLike = AS_OF
) -> DataFrame:
    """Return admission counts with the facility name, which is null for unknown facilities."""
    (facilities,) = read(spark, data_dir, "facilities")
    return scalar_lookup(
        admission_counts(spark, data_dir, as_of),
        facilities,
        "facility_id",
        "facility_name",
    )


def discharge_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inpatient records that have a discharge timestamp."""
    return filter_not_null(*read(spark, data_dir, "admissions"), "discharged_at")


def discharge_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year and month in which each discharge record is counted."""
    return discharge_records(spark, data_dir).select(
        *ADMISSION_KEYS, *year_month("discharged_at")
    )


def discharge_month_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the year and month of each discharge record as zero-padded strings."""
    discharge_date = F.to_date("discharged_at")
    return discharge_records(spark, data_dir).select(
        *ADMISSION_KEYS,
        F.date_format(discharge_date, "yyyy").alias("year_label"),
        F.date_format(discharge_date, "MM").alias("month_label"),
    )


def discharge_period_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each discharge record's year and month labels to a sortable yyyyMM number, such as 202312."""
    period = "CAST(year_label || month_label AS DECIMAL(8, 0)) AS period"
    return discharge_month_labels(spark, data_dir).selectExpr(*ADMISSION_KEYS, period)


def summarised_discharge_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return discharge records whose stay has a finished summary. Multiple summaries do not duplicate a record."""
    records = discharge_records(spark, data_dir)
    summary_keys = (
        cohorts.finished_summaries(*read(spark, data_dir, "patient_profiles"))
        .select(*STAY_KEYS)
        .distinct()
    )
    return lookup_join(records, summary_keys, STAY_KEYS, "left_semi").select(
        records.columns
    )


def finished_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patient documents that qualify as finished discharge summaries."""
    return cohorts.finished_summaries(*read(spark, data_dir, "patient_profiles"))


def summary_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of discharges with a summary per facility and discharge month."""
    admissions, profiles = read(spark, data_dir, "admissions", "patient_profiles")
    counts = inpatient.count_completion(
        filter_not_null(admissions.filter(cohorts.IS_LIVE), "facility_id"), profiles
    )
    return counts.withColumn(
        "summary_percent", rounded_percent("summaries", "discharges")
    )


def inpatient_counts(
    spark: SparkSession, data_dir: str, as_of: TimeLike = AS_OF
) -> DataFrame:
    """Join the report's admission, discharge and summary counts, keeping only months that have all three."""
    records = reported_inpatient_records(spark, data_dir, as_of)
    completion = inpatient.count_completion(
        records, *read(spark, data_dir, "patient_profiles")
    )
    return inpatient.join_counts(inpatient.count_admissions(records), completion)


def unreported_admissions(
    spark: SparkSession, data_dir: str, as_of: TimeLike = AS_OF
) -> DataFrame:
    """Count admissions per facility that the report drops because their month has no discharge with a summary."""
    return spark.sql(
        """
        WITH lost AS (SELECT * FROM {counted} ANTI JOIN {reported} USING (facility_id, year, month))
        SELECT facility_id, count(*) AS lost_months, sum(admissions) AS lost_admissions FROM lost GROUP BY facility_id
        """,
        counted=admission_counts(spark, data_dir, as_of),
        reported=inpatient_counts(spark, data_dir, as_of),
    )


def discharge_counts_in_load_order(
    spark: SparkSession, data_dir: str, as_of: TimeLike = AS_OF
) -> DataFrame:
    """Sort discharge counts by month number first, so January sorts ahead of the previous December."""
    return discharge_counts(spark, data_dir, as_of).orderBy(
        "month", "year", "facility_id"
    )


def first_reported_facility(
    spark: SparkSession, data_dir: str, as_of: TimeLike = AS_OF
) -> DataFrame:
    """Return the facility in the first row of the inpatient report, used to label a single-site run."""
    return (
        inpatient_monthly_report(spark, data_dir, as_of)
        .limit(1)
        .select("facility_id", "facility_name")
    )


# Laboratory report


def all_requisitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the requisitions source table and validate its schema."""
    return ParquetSource(spark, data_dir).checked("requisitions")


def reported_requisitions(
    spark: SparkSession, data_dir: str, as_of: TimeLike = AS_OF
) -> DataFrame:
    """Return the laboratory report's source requisitions: those due on any day of last month."""
    (requisitions,) = read(spark, data_dir, "requisitions")
    return requisitions.filter(previous_month(as_of).holds("required_at"))


def requisitions_due_today(
    spark: SparkSession, data_dir: str, as_of: TimeLike = AS_OF
) -> DataFrame:
    """Return the requisitions due at any time on the run date."""
    (requisitions,) = read(spark, data_dir, "requisitions")
    return requisitions.filter(day_period(as_of).holds("required_at"))


def requisitions_booked_ahead(
    spark: SparkSession, data_dir: str, as_of: TimeLike | None = AS_OF
) -> DataFrame:
    """Return the requisitions due after ``as_of``, or after the current time if ``as_of`` is ``None``."""
    (requisitions,) = read(spark, data_dir, "requisitions")
    with_run_time = requisitions.select(
        "request_no",
        "facility_id",
        "required_at",
        timestamp_ntz_literal(as_of).alias("run_at"),
    )
    return with_run_time.filter("required_at > run_at")


def requisition_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first day of each requisition's report month."""
    (requisitions,) = read(spark, data_dir, "requisitions")
    return requisitions.selectExpr(
        "request_no", "facility_id", "trunc(required_at, 'MM') AS report_month"
    )


def lab_stages_per_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests, samples and results per test code across the network."""
    (requisitions,) = read(spark, data_dir, "requisitions")
    return requisitions.groupBy("test_code").agg(*named(**lab.STAGE_COUNTS))


# Replication and audit


def source_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each table eligible for replication."""
    return quality.count_table_rows(
        ParquetSource(spark, data_dir).tables(REPLICATED_TABLES)
    )


def recent_requisitions(
    spark: SparkSession, data_dir: str, as_of: TimeLike = AS_OF
) -> DataFrame:
    """Return the requisitions a replication run copies: those entered in the last ten minutes, bounds inclusive."""
    return catalog.recent_rows(*read(spark, data_dir, "requisitions"), as_of)


def visit_lookbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start of the polling lookback window when each visit arrives, and whether it covers the entry time."""
    (visits,) = read(spark, data_dir, "visits")
    with_lookback = visits.withColumn(
        "looks_back_to", F.col("received_at") - interval_literal(catalog.LOOKBACK)
    )
    return with_lookback.selectExpr(
        "visit_no",
        "entered_at",
        "looks_back_to",
        "entered_at >= looks_back_to AS is_in_reach",
    )


def documents_as_delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patient documents as a replication target receives them, with empty notes converted to null."""
    return empty_to_null(*read(spark, data_dir, "patient_profiles"))


def success_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit message for each successful load."""
    return outcomes.success_rows(*read(spark, data_dir, "task_outcomes")).select(
        "outcome_id", "message"
    )
