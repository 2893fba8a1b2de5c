"""Frequency-weighted aggregates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sideline.functions.columns import quote_identifier

_WEIGHTED_MEAN_SQL = (
    "try_divide(sum({w} * {x}), sum({w}) FILTER (WHERE {x} IS NOT NULL))"
)

# Uses centred co-moments, because the naive sum of squares loses precision on large values.
_WEIGHTED_SUM_SQUARES_SQL = f"greatest(regr_sxy({{w}} * {{x}}, {{x}}) - {_WEIGHTED_MEAN_SQL} * regr_sxy({{w}}, {{x}}), 0)"


def weighted_mean(value_column: str, weight_column: str) -> Column:
    """Compute the weighted mean of a column's non-null values."""
    return F.expr(
        _WEIGHTED_MEAN_SQL.format(
            x=quote_identifier(value_column), w=quote_identifier(weight_column)
        )
    )


def squared_deviations(value_column: str, weight_column: str) -> Column:
    """Compute the weighted sum of squared deviations from the mean in one pass; 0 if no values."""
    return F.expr(
        _WEIGHTED_SUM_SQUARES_SQL.format(
            x=quote_identifier(value_column), w=quote_identifier(weight_column)
        )
    )
