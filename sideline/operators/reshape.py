"""Unpivot helpers for aggregating several columns with a single scan and group-by."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from sideline.functions.columns import column, columns
from sideline.sources.tables import create_single_row_df


def stack_columns(
    df: DataFrame,
    exprs: Mapping[str, Column],
    name_col: str,
    value_col: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot ``exprs`` to long format, with keys in ``name_col`` and values in ``value_col``.

    Unlike ``unpivot``, this generates one loop instead of duplicating code for each column, so
    wide tables stay within the JVM's compilation limits.
    """
    exploded = F.posexplode(F.array(*exprs.values())).alias("_position", value_col)
    name_expr = F.get(F.lit(list(exprs)), "_position").alias(name_col)
    return df.select(*columns(keep), exploded).select(
        *columns(keep), name_expr, value_col
    )


def unpivot_sections(
    df: DataFrame, section_cols: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot grouping columns into ``section`` (column name) and ``label`` (string value)."""
    label_exprs = {name: column(name).cast("string") for name in section_cols}
    return stack_columns(df, label_exprs, "section", "label", keep)


def group_by_sections_with_total(
    df: DataFrame, section_cols: Sequence[str], keep: Sequence[str]
) -> GroupedData:
    """Group rows by section and label, adding a ``total`` section that contains every row.

    Count rows using the ``row`` column. A placeholder row ensures that an empty table still has a
    total; ``row`` and all other data columns are null in it, so it is not counted.
    """
    marked_df = df.withColumns({"total": F.lit(None), "row": F.lit(True)})
    placeholder_df = create_single_row_df(df.sparkSession).select(
        F.lit("total").alias("section")
    )
    unpivoted_df = unpivot_sections(marked_df, ["total", *section_cols], [*keep, "row"])
    return unpivoted_df.unionByName(placeholder_df, allowMissingColumns=True).groupBy(
        "section", "label"
    )


def unpivot_labels(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Unpivot the given columns into ``(column_name, label)`` string rows, dropping nulls."""
    non_null_df = unpivot_sections(df, column_names).filter("label IS NOT NULL")
    return non_null_df.withColumnRenamed("section", "column_name")
