"""Strict CSV parsing and type validation using built-in Spark expressions.

Spark's ``from_csv`` accepts stray and unclosed quotes and does not report why it rejects a record.
Quarantining needs strict validation and a rejection reason, so records are matched against the grammar below.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LOADED = "loaded"
BAD_SHAPE = "bad_shape"
BAD_NUMBER = "bad_number"
BAD_TIME = "bad_time"

# Matches one field and its trailing comma, anchored at the end of the previous match. Possessive
# quantifiers prevent backtracking, keeping matching linear in the field length.
_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^",\r\n]*+),'
_INTEGER_PATTERN = r"\A(-?[0-9]+)(?:\.0)?\z"
_TIMESTAMP_PATTERN = r"\A((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?)\z"

# Maps each supported non-string type to its required pattern and the error status for an invalid value.
_PARSE_RULES = {
    LongType(): (_INTEGER_PATTERN, BAD_NUMBER),
    IntegerType(): (_INTEGER_PATTERN, BAD_NUMBER),
    TimestampNTZType(): (_TIMESTAMP_PATTERN, BAD_TIME),
}


def parse_csv_records(df: DataFrame, column: str, schema: StructType) -> DataFrame:
    """Parse the CSV record in ``column``, adding ``status`` and the ``schema`` columns mapped by position.

    Empty fields become null, whitespace is preserved and backslashes are literal. Integers may end in
    ``.0``. Any status other than ``loaded`` identifies the first error, and the parsed columns are then null.
    """
    non_string_fields = [field for field in schema if field.dataType != StringType()]
    if unsupported := [
        field.name for field in non_string_fields if field.dataType not in _PARSE_RULES
    ]:
        raise TypeError(
            f"no strict CSV spelling is known for the columns {unsupported}"
        )

    split_df = df.withColumn(
        "_fields", F.expr(f"regexp_extract_all({column} || ',', r'{_FIELD_PATTERN}')")
    )
    is_well_formed = F.expr(
        f"size(_fields) = {len(schema)} AND array_join(_fields, ',') = {column}"
    )
    unquoted_df = split_df.withColumns(
        {_text(field): _unquote_field(index) for index, field in enumerate(schema)}
    )
    typed_df = unquoted_df.withColumns(
        {field.name: _cast_field(field) for field in schema}
    )

    status = F.when(~is_well_formed.eqNullSafe(True), BAD_SHAPE)
    for error_status in (BAD_NUMBER, BAD_TIME):
        for field in non_string_fields:
            if _PARSE_RULES[field.dataType][1] == error_status:
                status = status.when(
                    F.expr(f"{_text(field)} IS NOT NULL AND {field.name} IS NULL"),
                    error_status,
                )
    return typed_df.withColumn("status", status.otherwise(LOADED)).selectExpr(
        *df.columns,
        "status",
        *(f"if(status = '{LOADED}', {name}, NULL) AS {name}" for name in schema.names),
    )


def _text(field: StructField) -> str:
    return f"_{field.name}_text"


def _unquote_field(index: int) -> Column:
    raw = f"get(_fields, {index})"
    unquoted = f"""replace(substring({raw}, 2, length({raw}) - 2), '""', '"')"""
    return F.expr(f"""nullif(if(startswith({raw}, '"'), {unquoted}, {raw}), '')""")


def _cast_field(field: StructField) -> Column:
    if field.dataType == StringType():
        return F.col(_text(field))
    pattern, _ = _PARSE_RULES[field.dataType]
    return F.expr(
        f"try_cast(regexp_extract({_text(field)}, r'{pattern}') AS {field.dataType.simpleString()})"
    )
