"""Named queries for the replication catalog and catalog-driven replication jobs."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.periods import (
    DAY,
    HOUR,
    TimeLike,
    Period,
    month_start,
    run_clock,
)
from wardbook.jobs import landing, pseudonyms, replication
from wardbook.jobs.catch_up import CatchUpReplicator
from wardbook.jobs.warehouse import Warehouse
from wardbook.operators.merge import union_all
from wardbook.plans import catalog, quality
from wardbook.queries.common import AS_OF, read
from wardbook.schemas import BIGINT, INT, REPLICATED_TABLES, TEXT, TIME, columns
from wardbook.session import parallel_map
from wardbook.sources.local import from_rows
from wardbook.sources.scratch import create_scratch_folder
from wardbook.sources.source import ParquetSource
from wardbook.streaming.feeds import ReplicationJob

_LOAD_RESULT_SCHEMA = columns(
    table_name=TEXT, target=TEXT, status=TEXT, row_count=BIGINT
)

# Target column names for the admissions table, in source column order.
_STAY_LIST_COLUMNS = (
    "stay_no",
    "site",
    "patient_id",
    "department",
    "keyed_at",
    "entered_at",
    "left_at",
    "is_valid",
)


def catalog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tables listed in the replication catalog."""
    return catalog.listed_tables(*read(spark, data_dir, "sync_catalog"))


def catalog_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog's target column names by table and column position."""
    return catalog.listed_columns(*read(spark, data_dir, "sync_catalog"))


def catalog_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each catalog entry against the source columns, including its column list if valid."""
    source = ParquetSource(spark, data_dir)
    column_counts = {
        name: len(source.stored(name).columns) for name in REPLICATED_TABLES
    }
    return catalog.validate(source.table("sync_catalog"), column_counts)


def change_counts(
    spark: SparkSession, data_dir: str, as_of: TimeLike = AS_OF
) -> DataFrame:
    """Count each catalog table's rows entered within ten-minute and one-day lookback windows."""
    source = ParquetSource(spark, data_dir)
    run_date = run_clock(as_of).date()
    tables = source.focused_on(Period(run_date - DAY, run_date)).tables(
        REPLICATED_TABLES
    )
    return catalog.change_counts(
        source.table("sync_catalog"), tables, as_of, [catalog.LOOKBACK, DAY]
    )


def polling_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits missed or duplicated by a ten-minute lookback on daily and ten-minute schedules."""
    return catalog.polling_gaps(*read(spark, data_dir, "visits"))


def lookback_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each facility's share of late-arriving visits for lookbacks from ten minutes to 30 days."""
    return catalog.lookback_coverage(
        *read(spark, data_dir, "visits"),
        [catalog.LOOKBACK, HOUR, DAY, 7 * DAY, 30 * DAY],
    )


def catalog_replication(
    spark: SparkSession,
    data_dir: str,
    as_of: TimeLike = AS_OF,
    lookback: timedelta = catalog.LOOKBACK,
) -> DataFrame:
    """Replicate each catalog table's recent rows (ten minutes by default) to two targets and return load results."""
    source = ParquetSource(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    loads = replication.replicate(
        source, warehouse, warehouse.targets(), as_of, lookback, REPLICATED_TABLES
    )
    return _loads_to_dataframe(spark, loads)


def daily_replication(
    spark: SparkSession, data_dir: str, as_of: TimeLike = AS_OF
) -> DataFrame:
    """Run catalog replication with a one-day lookback to avoid gaps between nightly runs."""
    return catalog_replication(spark, data_dir, as_of, DAY)


def visit_fan_out(
    spark: SparkSession, data_dir: str, as_of: TimeLike = AS_OF
) -> DataFrame:
    """Stage the last day's visits once, load them into two targets and return the load results."""
    source = ParquetSource(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    return _loads_to_dataframe(
        spark,
        replication.replicate_table(
            source, warehouse, warehouse.targets(), "visits", as_of, DAY
        ),
    )


def incremental_extract(
    spark: SparkSession,
    data_dir: str,
    as_of: TimeLike = AS_OF,
    lookback: timedelta = DAY,
) -> DataFrame:
    """Stage each catalog table's recent rows (one day by default) and list the staged records."""
    source = ParquetSource(spark, data_dir)
    extracts = replication.extract_changes(
        source, Warehouse.scratch(spark), as_of, lookback, REPLICATED_TABLES
    )
    output_schema = columns(
        table_name=TEXT, record_no=BIGINT, facility_id=BIGINT, entered_at=TIME
    )
    staged_dfs = [
        df.select(F.lit(name), df.columns[0], "facility_id", "entered_at").toDF(
            *output_schema.names
        )
        for name, df in extracts.items()
    ]
    return union_all(staged_dfs or [from_rows(spark, [], output_schema)])


def partitioned_extract(
    spark: SparkSession, data_dir: str, as_of: TimeLike = AS_OF
) -> DataFrame:
    """Land the sources partitioned by entry month, then extract the last day's rows with partition pruning."""
    landed_source = landing.land(
        ParquetSource(spark, data_dir),
        create_scratch_folder(spark, "landed"),
        landing.REPLICATION_LAYOUTS,
    )
    return incremental_extract(spark, landed_source.folder, as_of)


def pseudonymised_copy(
    spark: SparkSession, data_dir: str, secret: str = "trial"
) -> DataFrame:
    """Build a development copy of the patient tables and return each row's pseudonym and non-null value count."""
    warehouse = Warehouse.scratch(spark)
    target = warehouse.targets()[0]
    loads = pseudonyms.copy_pseudonymised(
        ParquetSource(spark, data_dir), warehouse, target, secret, as_of=AS_OF
    )
    if failed_loads := [load for load in loads if load.error]:
        raise RuntimeError(f"tables could not be copied: {failed_loads}")

    def summarise_records(table_name: str) -> DataFrame:
        df = target.stored_table(table_name).read()
        return df.selectExpr(
            f"'{table_name}' AS table_name",
            f"{'bigint(NULL)' if table_name == 'patients' else df.columns[0]} AS record_no",
            *("patient_key", "facility_id", "entered_at"),
            "birth_year" if table_name == "patients" else "int(NULL) AS birth_year",
            f"{' + '.join(f'int({column} IS NOT NULL)' for column in df.columns)} AS filled_values",
        )

    return union_all(parallel_map(spark, summarise_records, pseudonyms.PATIENT_TABLES))


def mapped_initial_load(
    spark: SparkSession, data_dir: str, as_of: TimeLike = AS_OF
) -> DataFrame:
    """Run a full load of the catalog tables into a new target and count populated values per mapped column."""
    warehouse = Warehouse.scratch(spark)
    target = warehouse.targets()[0]
    entries = replication.resolve_catalog_entries(
        ParquetSource(spark, data_dir), REPLICATED_TABLES
    )
    loads = replication.load_history(entries, warehouse, target, as_of)
    if failed_loads := [
        load
        for entry, load in zip(entries, loads, strict=True)
        if load.error and not entry.error
    ]:
        raise RuntimeError(
            f"tables with a usable catalog entry could not be loaded: {failed_loads}"
        )
    loaded_entries = [entry for entry in entries if not entry.error]

    def profile_target_columns(entry: replication.Entry) -> DataFrame:
        target_df = target.read(
            entry.table_name, entry.rows.toDF(*entry.column_names).schema
        )
        source_column = F.element_at(F.lit(entry.rows.columns), F.col("column_no"))
        return quality.count_populated_values({entry.table_name: target_df}).select(
            "table_name",
            "column_no",
            source_column,
            "column_name",
            "row_count",
            "filled_rows",
        )

    output_schema = columns(
        table_name=TEXT,
        column_no=INT,
        source_column=TEXT,
        target_column=TEXT,
        row_count=BIGINT,
        filled_rows=BIGINT,
    )
    return union_all(
        [
            profile_target_columns(entry).toDF(*output_schema.names)
            for entry in loaded_entries
        ]
        or [from_rows(spark, [], output_schema)]
    )


def admissions_under_other_names(
    spark: SparkSession, data_dir: str, column_names: Sequence[str] = _STAY_LIST_COLUMNS
) -> DataFrame:
    """Load admissions into a target with columns renamed by position, then read them back."""
    target = Warehouse.scratch(spark).targets()[0]
    renamed_df = replication.to_target_format(
        *read(spark, data_dir, "admissions"), column_names
    )
    target.load("admissions", replication.INITIAL_BATCH, renamed_df)
    return target.read("admissions", renamed_df.schema)


def replication_catch_up(
    spark: SparkSession,
    data_dir: str,
    as_of: TimeLike = AS_OF,
    earlier_runs: Sequence[TimeLike] | None = None,
) -> DataFrame:
    """Return the visits replica after a post-outage catch-up run at ``as_of``.

    ``earlier_runs`` defaults to the first two nightly runs of the month.
    """
    (visits_df,) = read(spark, data_dir, "visits")
    if earlier_runs is None:
        earlier_runs = [month_start(as_of), month_start(as_of) + DAY]
    replicator = CatchUpReplicator(Warehouse.scratch(spark), "visits", visits_df.schema)
    for run_at in (*earlier_runs, as_of):
        replicator.run(visits_df, run_at)
    return replicator.destination.read()


def streamed_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available admissions files to two targets and return the replicated rows."""
    warehouse = Warehouse.scratch(spark)
    stream = ReplicationJob(
        ParquetSource(spark, data_dir), warehouse, warehouse.targets(), "admissions"
    )
    stream.drain()
    return stream.read()


def _loads_to_dataframe(
    spark: SparkSession, loads: Sequence[replication.Load]
) -> DataFrame:
    return from_rows(
        spark,
        [(load.table_name, load.target, load.status, load.rows_held) for load in loads],
        _LOAD_RESULT_SCHEMA,
    )
