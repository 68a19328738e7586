"""Source adapters for site-specific table and column names, and for tables spread across multiple schemas."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from wardbook.functions.text import validate_identifier
from wardbook.schemas import SOURCE_TABLES, SchemaMismatch
from wardbook.sources.source import Source


class RenamedSource(Source):
    """A source that exposes a site's tables under the canonical names used by jobs. Unmapped names pass through.

    ``tables`` and ``columns`` map canonical names to site names. A ``table.column`` key applies to that table, and an
    unqualified key to all other tables with that column. Column order is preserved, and columns may swap names.
    """

    def __init__(
        self,
        site: Source,
        tables: Mapping[str, str] | None = None,
        columns: Mapping[str, str] | None = None,
    ):
        self.spark = site.spark
        self.site = site
        self._tables = dict(tables or {})
        self._columns = dict(columns or {})

    def stored(self, name: str) -> DataFrame:
        """Read a table with canonical column names. Fail fast if a mapped column is missing or mapped twice."""
        site = self.site
        table = self._tables.get(name, name)
        defaults = self._names_in("")
        overrides = self._names_in(name)
        if hint := self.focus_of(name):
            site = site.focused_on(
                hint.period,
                {table: (defaults | overrides).get(hint.column, hint.column)},
            )
        df = site.stored(table)

        site_cols = [column.lower() for column in df.columns]
        expected_cols = {*site_cols, *SOURCE_TABLES.get(name, StructType()).names}
        mapping = {
            dst: src
            for dst, src in defaults.items()
            if src in site_cols or dst in expected_cols
        } | overrides
        if missing := sorted(set(mapping.values()) - set(site_cols)):
            raise SchemaMismatch(f"{table}: there is no column {', '.join(missing)}")
        renames = {src: dst for dst, src in mapping.items()}
        if len(renames) < len(mapping):
            raise SchemaMismatch(
                f"{table}: one column is given for several of {sorted(mapping)}"
            )
        # Prefix unmapped site columns whose names would collide with a renamed column.
        collision_renames = {dst: f"site_{dst}" for dst in mapping}
        return df.toDF(
            *(
                (collision_renames | renames).get(column.lower(), column)
                for column in df.columns
            )
        )

    def declared(self, name: str, schema: StructType) -> DataFrame:
        """Conform a table to ``schema``, casting numeric types. Missing columns and time-to-numeric casts fail."""
        df = self.stored(name)
        if missing := [
            column
            for column in schema.names
            if column not in map(str.lower, df.columns)
        ]:
            raise SchemaMismatch(
                f"{self._tables.get(name, name)}: no column is named for {', '.join(missing)}"
            )
        return df.to(schema)

    def _names_in(self, table: str) -> dict[str, str]:
        entries = ((*key.rpartition("."), src) for key, src in self._columns.items())
        return {dst: src.lower() for scope, _, dst, src in entries if scope == table}


class MultiSchemaSource(Source):
    """A composite of several sources, with tables addressed as ``schema.table``."""

    has_schemas = True

    def __init__(self, members: Mapping[str, Source]):
        self.members = {
            validate_identifier(schema): source for schema, source in members.items()
        }
        self.spark = next(iter(members.values())).spark

    def stored(self, name: str) -> DataFrame:
        source, table = self._resolve(name)
        return source.stored(table)

    def declared(self, name: str, schema: StructType) -> DataFrame:
        source, table = self._resolve(name)
        return source.declared(table, schema)

    def _resolve(self, name: str) -> tuple[Source, str]:
        schema, _, table = name.rpartition(".")
        if schema not in self.members:
            raise KeyError(f"{name} is in none of the schemas {sorted(self.members)}")
        source = self.members[schema]
        hint = self.focus_of(name)
        return (
            source.focused_on(hint.period, {table: hint.column}) if hint else source
        ), table
