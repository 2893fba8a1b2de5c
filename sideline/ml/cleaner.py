"""Cleaning as a pipeline stage, with the column selection fixed at training time.

A scoring batch may contain only unitless numbers, or free text that happens to mention days.
Inferring the columns per batch would produce a schema that differs from the training schema.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sideline.functions.columns import column
from sideline.functions.names import standard_name
from sideline.ml.stages import Stage, Trainer
from sideline.operators.cleaning import (
    get_unit_column_names,
    clean,
    extract_number_texts,
    extract_numbers,
    standardize_columns,
)


@dataclass(eq=False)
class FittedCleaner(Stage):
    """Standardizes column names and parses the ``numbers`` columns as doubles in every batch.

    ``others`` maps additional columns required by downstream stages to their SQL types. Columns of
    either kind that are missing from a batch are added as nulls. Columns in ``number_texts`` are
    reduced to their numeric part but remain strings.
    """

    numbers: Sequence[str]
    others: Mapping[str, str] = field(default_factory=dict)
    number_texts: Sequence[str] = ()

    def complete(self, dataset: DataFrame) -> DataFrame:
        """Align the schema without parsing numbers, for stages that still need the units."""
        standardized_df = standardize_columns(dataset)
        missing_cols = [
            name
            for name in (*self.numbers, *self.others)
            if name not in standardized_df.columns
        ]
        aligned_df = standardized_df.withColumns(
            dict.fromkeys(missing_cols, F.lit(None))
        )
        dtypes = dict(aligned_df.dtypes)
        casts = {
            name: column(name).try_cast(dtype)
            for name, dtype in self.others.items()
            if dtypes[name] != dtype
        }
        return aligned_df.withColumns(casts)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        parsed_df = extract_numbers(self.complete(dataset), self.numbers)
        return extract_number_texts(parsed_df, self.number_texts)


@dataclass(eq=False)
class Cleaner(Trainer):
    """Detects the string columns whose values contain one of the ``units``.

    ``fit`` fixes the column selection, skipping ``exclude`` (typically the target, which is absent
    at scoring time). ``transform`` needs no prior fit and infers the columns from its input.
    """

    units: Sequence[str]
    exclude: Sequence[str] = ()
    min_share: float = 0.5

    def _fit(self, dataset: DataFrame) -> FittedCleaner:
        candidates_df = standardize_columns(dataset).drop(
            *map(standard_name, self.exclude)
        )
        return FittedCleaner(
            get_unit_column_names(candidates_df, self.units, self.min_share)
        )

    def transform(self, dataset: DataFrame) -> DataFrame:
        """Fit on the dataset and clean it in one call."""
        return clean(dataset, convert=self.fit(dataset).numbers)
