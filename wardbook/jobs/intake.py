"""Ingestion jobs that load valid rows into a table and quarantine invalid rows with a rejection reason."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from wardbook.functions.csv_records import LOADED, parse_csv_records
from wardbook.functions.periods import TimeLike, run_clock
from wardbook.jobs.warehouse import Warehouse
from wardbook.plans.quality import validate_admissions
from wardbook.schemas import (
    ADMISSIONS,
    BIGINT,
    INT,
    PATIENT_PROFILES,
    TEXT,
    columns,
    extend_schema,
)
from wardbook.sources.scratch import materialized
from wardbook.sources.source import Source
from wardbook.sources.tables import AppendTable, PublishedTable

HEADER = "header"
IS_LOADED = f"status = '{LOADED}'"
IS_REJECTED = f"status NOT IN ('{LOADED}', '{HEADER}')"

_LINE_SCHEMA = columns(file_id=BIGINT, line_no=INT)


def parse_documents(lines: DataFrame) -> DataFrame:
    """Parse staged CSV lines into document fields and a ``status``, keeping the raw text of rejected lines.

    The first line of each file is marked as a header, and its contents are ignored.
    """
    return (
        parse_csv_records(lines, "line_text", PATIENT_PROFILES)
        .withColumn("status", F.expr(f"if(line_no = 1, '{HEADER}', status)"))
        .withColumn("line_text", F.expr(f"if({IS_REJECTED}, line_text, NULL)"))
    )


class DocumentIngestion:
    """Loads staged CSV records of patient documents into a typed table, quarantining rejected records."""

    def __init__(self, warehouse: Warehouse):
        document_schema = StructType(_LINE_SCHEMA.fields + PATIENT_PROFILES.fields)
        self.documents = AppendTable(warehouse.folder / "documents", document_schema)
        self.quarantine = AppendTable(
            warehouse.folder / "documents_quarantine",
            extend_schema(_LINE_SCHEMA, status=TEXT, line_text=TEXT),
        )

    def load(self, lines: DataFrame) -> None:
        """Append the records in ``lines`` that have not already been ingested."""
        with materialized(parse_documents(lines), "documents") as parsed_df:
            self.documents.append_missing(
                parsed_df.filter(IS_LOADED), _LINE_SCHEMA.names
            )
            self.quarantine.append_missing(
                parsed_df.filter(IS_REJECTED), _LINE_SCHEMA.names
            )

    def read(self) -> DataFrame:
        """Return all ingested records with their status. Document fields are null for quarantined records."""
        loaded_df = self.documents.read().withColumn("status", F.lit(LOADED))
        records = loaded_df.unionByName(
            self.quarantine.read(), allowMissingColumns=True
        )
        return records.select(*_LINE_SCHEMA.names, "status", *PATIENT_PROFILES.names)


class AdmissionIngestion:
    """Splits inpatient records into clean and quarantine tables before reporting."""

    def __init__(self, warehouse: Warehouse):
        self.clean = PublishedTable(warehouse.folder / "admissions_clean", ADMISSIONS)
        self.quarantine = PublishedTable(
            warehouse.folder / "admissions_quarantine",
            extend_schema(ADMISSIONS, problems=ArrayType(TEXT)),
        )

    def validate(self, source: Source, as_of: TimeLike | None = None) -> None:
        """Validate the source schema and then each record, overwriting the previous run's output."""
        records = validate_admissions(
            source.checked("admissions"), source.checked("facilities"), run_clock(as_of)
        )
        with materialized(records, "checked") as validated_df:
            self.quarantine.replace(validated_df.filter("size(problems) > 0"))
            self.clean.replace(validated_df.filter("size(problems) = 0"))

    def read(self) -> DataFrame:
        """Return all clean and quarantined records, with any validation errors in ``problems``."""
        clean_df = self.clean.read().selectExpr(
            "*", "CAST(array() AS ARRAY<STRING>) AS problems"
        )
        return clean_df.unionByName(self.quarantine.read())
