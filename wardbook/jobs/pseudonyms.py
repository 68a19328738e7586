"""Development copies without names, addresses, card numbers or notes that still support joins and reports.

Rows are transformed on read and written directly to the target, so nothing is staged. Visit times and numbers are
preserved, so the data is pseudonymous, not anonymous: anyone who knows a patient's visits can re-identify them.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.codes import FAILED
from wardbook.functions.periods import TimeLike, run_clock
from wardbook.jobs.replication import Load, load_batch, record_outcomes
from wardbook.jobs.warehouse import Warehouse
from wardbook.schemas import ACTIVITY_TABLES, SOURCE_TABLES, TEXT, columns
from wardbook.session import parallel_map
from wardbook.sources.local import from_rows
from wardbook.sources.source import Source
from wardbook.sources.targets import Target

JOB_ID = "pseudonymised_copy"
PATIENT_TABLES = ("patients", *ACTIVITY_TABLES)


@dataclass(frozen=True)
class PseudonymPolicy:
    """Column pseudonymisation rules, matched case-insensitively in every table.

    ``replaced`` maps ID columns to pseudonym columns, ``years`` maps date columns to year columns, and
    ``dropped`` lists the columns to remove.
    """

    replaced: Mapping[str, str] = field(
        default_factory=lambda: {"patient_id": "patient_key"}
    )
    years: Mapping[str, str] = field(
        default_factory=lambda: {"birth_date": "birth_year"}
    )
    dropped: Collection[str] = ("full_name", "address", "health_card", "note")

    def columns(self) -> set[str]:
        return {name.lower() for name in (*self.replaced, *self.years, *self.dropped)}


def pseudonymised(
    df: DataFrame, secret: str, policy: PseudonymPolicy = PseudonymPolicy()
) -> DataFrame:
    """Apply ``policy`` to ``df``. IDs become the SHA-256 hex digest of ``<secret>:<id>``; nulls are preserved."""
    if not secret:
        raise ValueError("without a secret, anyone could compute the pseudonyms")
    # Pass the secret as a scalar subquery. A literal would leak into query plans, event logs and error messages.
    prefix = from_rows(
        df.sparkSession, [(f"{secret}:",)], columns(prefix=TEXT)
    ).scalar()
    overrides: dict[str, Column | None] = {
        name.lower(): F.year(name).alias(new_name)
        for name, new_name in policy.years.items()
    }
    for name, new_name in policy.replaced.items():
        overrides[name.lower()] = F.sha2(
            F.concat(prefix, F.col(name).cast("string")), 256
        ).alias(new_name)
    overrides |= dict.fromkeys(map(str.lower, policy.dropped))
    projection = (
        overrides.get(name.lower(), df[index]) for index, name in enumerate(df.columns)
    )
    return df.select([column for column in projection if column is not None])


def copy_pseudonymised(
    source: Source,
    warehouse: Warehouse,
    target: Target,
    secret: str,
    policy: PseudonymPolicy = PseudonymPolicy(),
    tables: Collection[str] = PATIENT_TABLES,
    as_of: TimeLike | None = None,
) -> list[Load]:
    """Load and audit a full pseudonymised copy of each table. Reruns skip tables that are already loaded.

    A table fails if it is missing a column that the policy expects, since the column may just have been renamed.
    Only the exception type is reported, because the message may contain row data.
    """
    batch = warehouse.batch_name("pseudonymised")

    def copy_table(table_name: str) -> Load:
        try:
            df = source.stored(table_name)
            expected_columns = policy.columns() & set(
                SOURCE_TABLES[table_name].names if table_name in SOURCE_TABLES else ()
            )
            if missing_columns := sorted(
                expected_columns - set(map(str.lower, df.columns))
            ):
                return Load(
                    table_name,
                    target.name,
                    FAILED,
                    error=f"the policy expects the columns {missing_columns}",
                )
            load = load_batch(
                target, table_name, batch, pseudonymised(df, secret, policy)
            )
        except Exception as error:
            return Load(table_name, target.name, FAILED, error=type(error).__name__)
        return replace(load, error=load.error and load.error.partition(":")[0])

    loads = parallel_map(source.spark, copy_table, tables)
    record_outcomes(warehouse.audit.run(JOB_ID, run_clock(as_of), batch), loads)
    return loads
