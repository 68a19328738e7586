"""Named data quality queries on the source tables."""

from pyspark.sql import DataFrame, SparkSession

from wardbook.functions.periods import TimeLike
from wardbook.jobs.intake import AdmissionIngestion, DocumentIngestion
from wardbook.jobs.warehouse import Warehouse
from wardbook.plans import quality
from wardbook.queries.common import VISIT_TABLES, AS_OF, FIRST_DAY, read
from wardbook.schemas import ACTIVITY_TABLES
from wardbook.sources.source import ParquetSource


def admissions_validation(
    spark: SparkSession, data_dir: str, as_of: TimeLike = AS_OF
) -> DataFrame:
    """Split inpatient records into clean and quarantine tables and return all records with their validation errors."""
    ingestion = AdmissionIngestion(Warehouse.scratch(spark))
    ingestion.validate(ParquetSource(spark, data_dir), as_of)
    return ingestion.read()


def staged_lines_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each staged CSV record into a typed table or quarantine it with a reason, and return all records."""
    ingestion = DocumentIngestion(Warehouse.scratch(spark))
    ingestion.load(*read(spark, data_dir, "staged_lines"))
    return ingestion.read()


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source column: null, empty string and distinct counts, and the most common value's frequency."""
    return quality.profile_columns(
        ParquetSource(spark, data_dir).tables(ACTIVITY_TABLES)
    )


def unknown_reference_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows whose facility or patient ID is missing from the master tables, which joins would silently drop."""
    source = ParquetSource(spark, data_dir)
    master_tables = {
        "facility_id": source.table("facilities"),
        "patient_id": source.table("patients"),
    }
    return quality.unknown_ids(source.tables(ACTIVITY_TABLES), master_tables)


def live_archive_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find visits present in both the live and archive tables, which the outpatient report double-counts."""
    return quality.live_archive_overlap(*read(spark, data_dir, *VISIT_TABLES))


def last_day_omission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the visits and inpatient records that reports omit by excluding the last day of each month."""
    return quality.count_last_day_omissions(
        *read(spark, data_dir, *VISIT_TABLES, "admissions")
    )


def feed_silences(
    spark: SparkSession,
    data_dir: str,
    as_of: TimeLike = AS_OF,
    first_day: TimeLike = FIRST_DAY,
) -> DataFrame:
    """Find feed gaps of three days or more per facility and table, which may cause reports to undercount."""
    tables = ParquetSource(spark, data_dir).tables(ACTIVITY_TABLES)
    tables["visits"] = tables["visits"].unionByName(tables.pop("visits_archive"))
    return quality.find_feed_gaps(tables, first_day, as_of)
