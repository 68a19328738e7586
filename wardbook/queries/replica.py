"""Named queries that reconcile and synchronize table replicas with their source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.numbers import loses_precision_as_double
from wardbook.functions.periods import TimeLike, month_start
from wardbook.jobs.maintenance import PatientReplica, VisitStore
from wardbook.jobs.purge import PatientPurge
from wardbook.jobs.warehouse import Warehouse
from wardbook.operators.columns import decimals_to_double
from wardbook.operators.merge import union_all
from wardbook.plans import replica
from wardbook.queries.common import VISIT_TABLES, AS_OF, read
from wardbook.session import parallel_map, run_concurrently
from wardbook.sources.scratch import create_scratch_folder
from wardbook.sources.tables import CsvStagingArea

_MASTER_AND_REPLICA_TABLES = ("patients", "patients_replica")


def replica_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the patient master into its replica and return the updated replica."""
    master_df, replica_df = read(spark, data_dir, *_MASTER_AND_REPLICA_TABLES)
    destination = PatientReplica(Warehouse.scratch(spark))
    destination.table.replace(replica_df)
    destination.merge(master_df)
    return destination.table.read()


def replica_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the patient master with its replica by patient ID, listing the columns that differ."""
    return replica.reconcile_replica(
        *read(spark, data_dir, *_MASTER_AND_REPLICA_TABLES)
    )


def replica_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare master and replica control totals per facility and day to identify slices to resync."""
    return replica.compute_control_totals(
        *read(spark, data_dir, *_MASTER_AND_REPLICA_TABLES)
    )


def replica_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each patient's address and deposit from the replica's accumulated versions."""
    return PatientReplica(Warehouse.scratch(spark)).write_history(
        *read(spark, data_dir, *_MASTER_AND_REPLICA_TABLES)
    )


def replica_patient_purge(
    spark: SparkSession, data_dir: str, as_of: TimeLike = AS_OF
) -> DataFrame:
    """Propagate patient deletes from the master to a destination and report removed and retained row counts."""
    purge = PatientPurge(Warehouse.scratch(spark))
    parallel_map(
        spark,
        lambda name: purge.tables[name].replace(*read(spark, data_dir, name)),
        purge.tables,
    )
    purge.run(*read(spark, data_dir, "patients"), as_of)
    return purge.report()


def visits_archival(
    spark: SparkSession, data_dir: str, as_of: TimeLike = AS_OF
) -> DataFrame:
    """Archive visits from months closed by ``as_of`` and return the union of the live and archive tables."""
    visits_df, archive_df = read(spark, data_dir, *VISIT_TABLES)
    store = VisitStore(Warehouse.scratch(spark))
    run_concurrently(
        spark,
        lambda: store.live.replace(visits_df),
        lambda: store.archive.replace(archive_df),
    )
    store.archive_before(month_start(as_of))
    tables = zip(VISIT_TABLES, (store.live, store.archive), strict=True)
    return union_all(
        table.read().select(F.lit(name).alias("table_name"), "*")
        for name, table in tables
    )


def csv_stage_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the patient master through CSV staging, preserving text, high-precision numbers and timestamps."""
    return _round_trip_csv(*read(spark, data_dir, "patients"))


def documents_through_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip patient documents with long multiline notes through CSV, reading columns by position."""
    return _round_trip_csv(*read(spark, data_dir, "patient_profiles"))


def decimal_to_double_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the patient master's decimal columns to double, flagging health card numbers that lose precision."""
    (patients_df,) = read(spark, data_dir, "patients")
    return decimals_to_double(
        patients_df.withColumn("card_changed", loses_precision_as_double("health_card"))
    )


def replica_as_doubles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the patient replica's decimal columns to double, for export to a system with no decimal type."""
    return decimals_to_double(*read(spark, data_dir, "patients_replica"))


def _round_trip_csv(df: DataFrame) -> DataFrame:
    staging_area = CsvStagingArea(
        create_scratch_folder(df.sparkSession, "staging"), df.schema
    )
    staging_area.replace(df)
    return staging_area.read()
