"""Missing value handling. Null and float NaN are missing; empty strings and infinities are not."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StructField,
    StructType,
    VariantType,
)

from sideline.functions.columns import column, quote_identifier

_FLOAT_TYPES = (FloatType, DoubleType)


def nan_as_null(field: StructField) -> Column:
    """Return the column with NaN replaced by null."""
    if isinstance(field.dataType, _FLOAT_TYPES):
        return F.expr(
            f"if(isnan({quote_identifier(field.name)}), NULL, {quote_identifier(field.name)})"
        )
    return column(field.name)


def is_missing(field: StructField) -> Column:
    """Return whether the column's value is null or NaN. The result is never null."""
    return F.isnull(nan_as_null(field))


def finite_sql(name: str) -> str:
    """Build SQL that casts a numeric column to double, with null for missing or infinite values."""
    cast_sql = f"CAST({quote_identifier(name)} AS DOUBLE)"
    # Spark orders NaN above infinity, so one comparison excludes both.
    return f"if(abs({cast_sql}) < double('inf'), {cast_sql}, NULL)"


def finite(name: str) -> Column:
    """Return :func:`finite_sql` as a column expression."""
    return F.expr(finite_sql(name))


def to_comparable(field: StructField) -> Column:
    """Normalize a column for grouping and sorting, treating NaN as null at any nesting depth."""
    if isinstance(field.dataType, _FLOAT_TYPES):
        return nan_as_null(field)
    return _to_comparable(column(field.name), field.dataType)


def fingerprint(value: Column) -> Column:
    """Return a 64-bit hash of a :func:`to_comparable` value, or null if it is missing."""
    return F.when(F.isnotnull(value), F.xxhash64(value))


def _to_comparable(value: Column, data_type: DataType) -> Column:
    if not _needs_normalization(data_type):
        return value
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda element: _to_comparable(element, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return F.array_sort(_to_comparable(F.map_entries(value), ArrayType(entry_type)))
    if isinstance(data_type, StructType):
        fields = [
            _to_comparable(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(data_type, VariantType):
        return F.to_json(value)
    return F.when(~F.isnan(value), value)


def _needs_normalization(data_type: DataType) -> bool:
    if isinstance(data_type, ArrayType):
        return _needs_normalization(data_type.elementType)
    if isinstance(data_type, StructType):
        return any(_needs_normalization(field.dataType) for field in data_type)
    return isinstance(data_type, (*_FLOAT_TYPES, MapType, VariantType))
