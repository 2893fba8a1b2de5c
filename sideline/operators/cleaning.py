"""Automatic cleaning: standard column names, and numbers in place of text such as ``20 years``.

Cleaning takes one aggregation to choose the columns and is otherwise a projection, so rows are
never shuffled, dropped or reordered.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sideline.functions.columns import (
    column,
    require_columns,
    explode_column_stats,
    text_columns,
)
from sideline.functions.missing import nan_as_null
from sideline.functions.names import standard_name, standardize_names
from sideline.functions.numbers import (
    first_number,
    has_unit,
    is_bare_number,
    localized_number,
    extract_number_text,
)
from sideline.sources.tables import create_small_df

_DETECTION_SCHEMA = (
    "column_name string, non_null_count bigint, unit_count bigint, bare_count bigint, "
    "selected boolean"
)


def standardize_columns(table: DataFrame) -> DataFrame:
    """Give every column its standard name. Raises ``ValueError`` if two names collide."""
    return table.toDF(*standardize_names(table.columns))


def detect_unit_columns(
    table: DataFrame, units: Sequence[str], min_share: float = 0.5
) -> DataFrame:
    """For each text column, the evidence that it holds numbers with one of the units.

    A column is ``selected`` if some value has a unit, and at least ``min_share`` of its non-null
    values either have one or are bare numbers. Names play no part, and a column of digits alone,
    such as a lot code, stays text.
    """
    figures = {}
    for name in text_columns(table):
        text = column(name)
        figures[name] = (
            F.count(text),
            F.count_if(has_unit(text, units)),
            F.count_if(is_bare_number(text)),
        )
    if not figures:
        return create_small_df(table.sparkSession, [], _DETECTION_SCHEMA)
    counts = table.agg(
        explode_column_stats(figures, "non_null_count", "unit_count", "bare_count")
    )
    numeric_enough = (
        F.expr("unit_count + bare_count") >= F.col("non_null_count") * min_share
    )
    return counts.withColumn("selected", (F.col("unit_count") > 0) & numeric_enough)


def get_unit_column_names(
    table: DataFrame, units: Sequence[str], min_share: float = 0.5
) -> list[str]:
    """Names of the columns that :func:`detect_unit_columns` selects, in table order."""
    verdicts = detect_unit_columns(table, units, min_share).collect()
    return [verdict.column_name for verdict in verdicts if verdict.selected]


def extract_numbers(
    table: DataFrame, names: Collection[str] = (), decimal_mark: str | None = None
) -> DataFrame:
    """Turn the named columns into doubles, and NaN in any float column into null.

    Text gives its first number, or null if it has none. A named column that is already numeric
    keeps its values, so applying this twice changes nothing. Giving ``.`` or ``,`` as the
    ``decimal_mark`` makes the other one a thousands separator.
    """
    if decimal_mark not in (None, ".", ","):
        raise ValueError(f"The decimal mark is '.' or ',', not {decimal_mark!r}.")
    localized = partial(localized_number, decimal_mark=F.lit(decimal_mark))
    read = localized if decimal_mark else first_number
    require_columns(table, names)
    changed = {}
    for field in table.schema:
        if field.name in names and isinstance(field.dataType, StringType):
            changed[field.name] = read(column(field.name))
        elif field.name in names:
            changed[field.name] = nan_as_null(field).cast("double")
        elif field.dataType.typeName() in ("float", "double"):
            changed[field.name] = nan_as_null(field)
    return table.withColumns(changed)


def extract_number_texts(table: DataFrame, names: Collection[str]) -> DataFrame:
    """Reduce the named text columns to their first number, or null, but leave them text."""
    return table.withColumns(
        {name: extract_number_text(column(name)) for name in names}
    )


def extract_localized_numbers(
    table: DataFrame, names: Sequence[str], mark_column: str
) -> DataFrame:
    """Read the named text columns by each row's decimal mark.

    Adds ``misread``, which is true where :func:`extract_numbers` would give something else.
    """
    numbers = {
        name: localized_number(column(name), column(mark_column)) for name in names
    }
    plain = F.array(*[first_number(column(name)) for name in names])
    return table.withColumns(
        {**numbers, "misread": F.array(*numbers.values()) != plain}
    )


def clean(
    table: DataFrame,
    units: Sequence[str] = (),
    convert: Sequence[str] = (),
    min_share: float = 0.5,
    decimal_mark: str | None = None,
) -> DataFrame:
    """Clean a table in one call, keeping all rows and columns in their order.

    Text columns whose values carry one of the ``units`` become numbers, and so do those named in
    ``convert``. With ``convert`` alone, no job runs until the result is used.
    """
    named = standardize_columns(table)
    chosen = get_unit_column_names(named, units, min_share) if units else []
    return extract_numbers(named, [*chosen, *map(standard_name, convert)], decimal_mark)
