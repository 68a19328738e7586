"""Schema evolution checks for tables whose existing files are never rewritten."""

from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    ShortType,
    StructField,
    StructType,
    TimestampNTZType,
)

from wardbook.schemas import SchemaMismatch

# Integral types from narrowest to widest, mapped to the decimal precision their Parquet physical type requires.
_DIGITS = {ByteType: 10, ShortType: 10, IntegerType: 10, LongType: 20}


def can_widen_from(target_type: DataType, source_type: DataType) -> bool:
    """Return whether Spark can losslessly read Parquet data written as ``source_type`` using ``target_type``."""
    match source_type, target_type:
        case IntegralType(), IntegralType():
            return list(_DIGITS).index(type(source_type)) <= list(_DIGITS).index(
                type(target_type)
            )
        case IntegralType(), DecimalType():
            return (
                _DIGITS[type(source_type)] <= target_type.precision - target_type.scale
            )
        case DecimalType(), DecimalType():
            return (
                source_type.scale <= target_type.scale
                and source_type.precision - source_type.scale
                <= target_type.precision - target_type.scale
            )
        case ByteType() | ShortType() | IntegerType() | FloatType(), DoubleType():
            return True
        case DateType(), TimestampNTZType():
            return True
        case ArrayType(), ArrayType():
            return can_widen_from(target_type.elementType, source_type.elementType)
        case StructType(), StructType():
            return not _incompatible_changes(source_type, target_type)
    return source_type.simpleString() == target_type.simpleString()


def _types(schema: StructType) -> dict[str, DataType]:
    return {field.name.lower(): field.dataType for field in schema}


def _incompatible_changes(old_schema: StructType, new_schema: StructType) -> list[str]:
    new_types = _types(new_schema)
    return [
        f"{name} was {old_type.simpleString()} and is now {new_types[name].simpleString() if name in new_types else 'missing'}"
        for name, old_type in _types(old_schema).items()
        if name not in new_types or not can_widen_from(new_types[name], old_type)
    ]


def changed_fields(old_schema: StructType, new_schema: StructType) -> list[StructField]:
    """Return the fields of ``new_schema`` that are missing from ``old_schema`` or have a different type there."""
    old_types = {
        name: data_type.simpleString() for name, data_type in _types(old_schema).items()
    }
    return [
        field
        for field in new_schema
        if old_types.get(field.name.lower()) != field.dataType.simpleString()
    ]


def check_schema_evolution(old_schema: StructType, new_schema: StructType) -> list[str]:
    """Describe the columns that ``new_schema`` adds or widens. Columns are matched by name, ignoring order and case.

    Any other change raises ``SchemaMismatch``, regardless of the data: a narrower type, an unrelated type, or a
    dropped column. A renamed column is treated as dropped.
    """
    if breaking_changes := _incompatible_changes(old_schema, new_schema):
        raise SchemaMismatch("; ".join(breaking_changes))
    old_types = {
        name: data_type.simpleString() for name, data_type in _types(old_schema).items()
    }
    new_types = {
        name: data_type.simpleString() for name, data_type in _types(new_schema).items()
    }
    return [
        (
            f"widened {name} from {old_types[name]} to {new_type}"
            if name in old_types
            else f"added {name} {new_type}"
        )
        for name, new_type in new_types.items()
        if old_types.get(name) != new_type
    ]


def merge_schemas(left_schema: StructType, right_schema: StructType) -> StructType:
    """Return a schema that can read files written with either input: all columns, each with the wider type."""
    fields = {field.name.lower(): field for field in left_schema}
    for field in right_schema:
        existing_field = fields.setdefault(field.name.lower(), field)
        if can_widen_from(field.dataType, existing_field.dataType):
            fields[field.name.lower()] = field
        elif not can_widen_from(existing_field.dataType, field.dataType):
            conflicting_types = f"{existing_field.dataType.simpleString()} and {field.dataType.simpleString()}"
            raise SchemaMismatch(f"{field.name} is held both as {conflicting_types}")
    return StructType(list(fields.values()))
