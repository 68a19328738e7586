"""Build sources from configuration, such as a per-site JSON file.

place     a directory, or ``db:NAME`` for a connection defined in the session config
schema    the database schema, if different from the connection's default
split     for database tables, the column used to partition reads
layouts   for time-partitioned Parquet tables, the ``TimePartitionLayout`` fields, using the site's names throughout
tables    canonical table name -> site table name
columns   canonical column name, or ``table.column`` -> site column name
schemas   a config per schema, used instead of all other keys; tables are then named ``schema.table``
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from wardbook.sources.database import Database, DatabaseSource
from wardbook.sources.layouts import TimePartitionLayout
from wardbook.sources.naming import RenamedSource, MultiSchemaSource
from wardbook.sources.source import ParquetSource, Source

_DATABASE_PREFIX = "db:"
_CONFIG_KEYS = {"place", "schema", "split", "layouts", "tables", "columns"}


def resolve_database(spark: SparkSession, location: str) -> Database | None:
    """Return the database for a ``db:NAME`` location, or ``None`` if the location is a directory."""
    return (
        Database.named(spark, location.removeprefix(_DATABASE_PREFIX))
        if location.startswith(_DATABASE_PREFIX)
        else None
    )


def build_source_from_config(spark: SparkSession, config: Mapping) -> Source:
    """Build a source from ``config``, rejecting unknown keys as likely typos."""
    if config.keys() == {"schemas"}:
        return MultiSchemaSource(
            {
                name: build_source_from_config(spark, schema_config)
                for name, schema_config in config["schemas"].items()
            }
        )
    if not {"place"} <= config.keys() <= _CONFIG_KEYS:
        raise ValueError(
            f"a source needs a place and may have {sorted(_CONFIG_KEYS)}, but has {sorted(config)}"
        )
    if database := resolve_database(spark, config["place"]):
        source = DatabaseSource(database, config.get("split"), config.get("schema"))
    else:
        layouts = {
            table: TimePartitionLayout(**fields)
            for table, fields in config.get("layouts", {}).items()
        }
        source = ParquetSource(spark, config["place"], layouts=layouts)
    name_mappings = config.get("tables"), config.get("columns")
    return RenamedSource(source, *name_mappings) if any(name_mappings) else source
