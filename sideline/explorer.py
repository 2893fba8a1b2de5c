"""Exploratory data analysis for notebooks."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType

from sideline.functions.columns import column
from sideline.functions.names import standard_name
from sideline.operators.cleaning import (
    get_unit_column_names,
    extract_numbers,
    standardize_columns,
)
from sideline.operators.correlation import correlation_matrix
from sideline.operators.distributions import density_curves, histograms, numeric_summary
from sideline.operators.missingness import build_missing_matrix, missing_overview
from sideline.operators.profile import profile_alerts
from sideline.operators.quality import quality_report
from sideline.sources.csv_files import open_csv
from sideline.sources.tables import create_small_df


class Explorer:
    """Profiles CSV files or an existing DataFrame, returning each report as a DataFrame.

    ``df`` holds the data with standardized column names. Text columns containing any of ``units``
    are parsed as numbers. ``ids`` lists the key columns, which are excluded from charts and
    statistics. Inside a ``with`` block the data is cached, so files are parsed only once.
    """

    def __init__(
        self,
        source: DataFrame | str | os.PathLike,
        units: Sequence[str] = (),
        ids: Sequence[str] = (),
        spark: SparkSession | None = None,
    ) -> None:
        self._opened = None
        if not isinstance(source, DataFrame):
            self._opened = open_csv(
                spark or SparkSession.active(), str(source), as_written=False
            )
            source = self._opened.table()
        self.raw = standardize_columns(source)
        self.ids = [standard_name(name) for name in ids]
        self.unit_columns = get_unit_column_names(self.raw, units) if units else []
        self.df = extract_numbers(self.raw, self.unit_columns)

    def __enter__(self) -> Explorer:
        self.raw.persist()
        return self

    def __exit__(self, *_: object) -> None:
        self.raw.unpersist()

    def head(self, n: int = 5) -> DataFrame:
        """Return the first ``n`` rows by id, or ``n`` arbitrary rows if there are no id columns."""
        sort_columns = [column(name).asc_nulls_last() for name in self.ids]
        return (self.df.orderBy(*sort_columns) if sort_columns else self.df).limit(n)

    def set_aside(self) -> DataFrame:
        """Count rejected records by file and reason."""
        if self._opened:
            return self._opened.set_aside()
        return create_small_df(
            self.df.sparkSession, [], "file string, reason string, n_records bigint"
        )

    def report(self) -> DataFrame:
        """Report size, duplicates, and missing values per column before and after cleaning."""
        return quality_report(self.raw, self.unit_columns)

    def describe(self) -> DataFrame:
        """Return count, mean, standard deviation, min, max and quartiles per numeric column."""
        return numeric_summary(self.df, self.ids)

    def alerts(self) -> DataFrame:
        """Return data quality alerts for columns that need attention before modelling."""
        return profile_alerts(self.df, self.ids)

    def visualize(self, mode: str) -> DataFrame:
        """Return chart data for ``distributions``, ``density``, ``correlation`` or ``missing``.

        ``missing`` is bucketed by ranges of the first id column if it is an integer; otherwise it
        has one flag per row and column.
        """
        chart_builders = {
            "distributions": histograms,
            "density": density_curves,
            "correlation": correlation_matrix,
            "missing": _build_missing_matrix,
        }
        if mode not in chart_builders:
            raise ValueError(
                f"Unknown chart {mode!r}; choose from {list(chart_builders)}."
            )
        return chart_builders[mode](self.df, self.ids)


def _build_missing_matrix(table: DataFrame, ids: Sequence[str]) -> DataFrame:
    if ids and isinstance(table.schema[ids[0]].dataType, IntegralType):
        return missing_overview(table, ids[0])
    return build_missing_matrix(table, ids)
