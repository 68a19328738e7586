"""Bulk column transformations for loading data between systems."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, StringType, StructType


def empty_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column. Whitespace is preserved."""
    return _convert_columns_of_type(df, StringType, "nullif({}, '')")


def decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double. Integers above 2**53 may lose precision."""
    return _convert_columns_of_type(df, DecimalType, "double({})")


def _convert_columns_of_type(
    df: DataFrame, data_type: type[DataType], template: str
) -> DataFrame:
    names = [field.name for field in df.schema if isinstance(field.dataType, data_type)]
    return df.withColumns(
        {name: F.expr(template.format(f"`{name}`")) for name in names}
    )


def rename_by_position(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename columns by position, even if a new name currently belongs to another column."""
    if len(names) != len(df.columns):
        raise ValueError(f"{len(names)} names were given for {len(df.columns)} columns")
    return df.toDF(*names)


def conform_to_schema(
    df: DataFrame, schema: StructType, defaults: Mapping[str, Column] | None = None
) -> DataFrame:
    """Select and cast columns to match the target ``schema``, filling missing columns with a default or null."""
    columns = dict(defaults or {}) | {
        name: F.col(name) for name in df.columns if name in schema.names
    }
    null_lit = F.lit(None)
    return df.select(
        [
            columns.get(field.name, null_lit).cast(field.dataType).alias(field.name)
            for field in schema
        ]
    )
