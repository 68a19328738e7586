"""Stage a table slice once, so that all targets receive the same rows and retries do not re-read the source."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from wardbook.sources.folders import Folder
from wardbook.sources.tables import csv_reader, csv_writer, write_and_count

_COLUMNS_FILE = "_columns.json"

# Returns the slice staged in a folder, or ``None`` if it is empty. The read callback runs only if it is not yet staged.
StagingFunction = Callable[[Folder, Callable[[], DataFrame]], DataFrame | None]


def stage_as_parquet(home: Folder, read: Callable[[], DataFrame]) -> DataFrame | None:
    reader = home.spark.read
    if not home.exists():
        df = read()
        reader = reader.schema(df.schema)
        with home.draft() as staging:
            if not write_and_count(df, staging):
                return None
            staging.publish()
    return reader.parquet(home.path)


def stage_as_csv(home: Folder, read: Callable[[], DataFrame]) -> DataFrame | None:
    """Stage a slice as CSV with a header and a JSON schema sidecar, for sites that exchange slices as text.

    Empty strings are read back as null; all other values round-trip unchanged. Array or struct columns raise an error.
    """

    def read_staged(folder: Folder) -> DataFrame:
        return (
            csv_reader(folder.spark)
            .schema(StructType.fromJson(folder.read_note(_COLUMNS_FILE)))
            .load(folder.path)
        )

    if not home.exists():
        df = read()
        with home.draft() as staging:
            csv_writer(df).save(staging.path)
            staging.write_note(_COLUMNS_FILE, df.schema.jsonValue())
            if read_staged(staging).isEmpty():
                return None
            staging.publish()
    return read_staged(home)
