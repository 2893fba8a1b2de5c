"""Turning numbers and labels into features, with statistics from training rows only."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import islice

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sideline.functions.columns import (
    column,
    numeric_columns,
    quote_identifier,
    require_columns,
)
from sideline.functions.missing import finite, finite_sql
from sideline.functions.weighted import squared_deviations, weighted_mean
from sideline.ml.stages import Stage, Trainer
from sideline.ml.terms import TermTable, make_term
from sideline.operators.joins import estimate_size_in_bytes
from sideline.operators.ordering import with_row_number
from sideline.operators.reshape import unpivot_sections
from sideline.runtime import materialize, run_concurrently
from sideline.sources.tables import create_small_df

# A vocabulary within both limits is sorted in memory, which saves several small jobs.
FEW_LABELS = 5_000
MAX_IN_MEMORY_LABEL_BYTES = 1_000


def double_sql(value: float) -> str:
    """A float as an exact SQL constant."""
    return f"double('{float(value)!r}')"


@dataclass(eq=False)
class FittedPreprocessor(Stage):
    """Adds ``features``: the standardized numbers, then one indicator per training label.

    ``scales`` maps each numeric column to its training mean and deviation, ``n_labels`` each label
    column to its number of indicators, and ``slots`` tells which of them a label sets.
    ``n_rows`` is the number of rows that all this was learnt from. The remaining fields are the
    settings of :class:`Preprocessor`.
    """

    scales: Mapping[str, Sequence[float]]
    n_labels: Mapping[str, int]
    slots: TermTable | None = None
    n_rows: float = 0
    soft_tails: bool = False
    with_unknown: Sequence[str] = ()

    @property
    def n_features(self) -> int:
        """The length of the feature vector."""
        return len(self.scales) + sum(self.n_labels.values())

    @property
    def effective_inputs(self) -> list[str]:
        """The inputs that can make a feature differ from zero."""
        numbers = [name for name, (_, deviation) in self.scales.items() if deviation]
        return numbers + [name for name, size in self.n_labels.items() if size]

    def encode(self, rows: DataFrame) -> DataFrame:
        """Add ``<number>_z`` and ``<label>_slot``, the readable form of the feature vector.

        A missing number gives 0. A null or unseen label has a null slot and sets no indicator.
        """
        entries = {name: f"_entry{index}" for index, name in enumerate(self.n_labels)}
        rows = self.slots.look_up(rows, entries) if entries else rows
        encoded = {f"{name}_z": self._standardized(name) for name in self.scales}
        for name, entry in entries.items():
            unknown = self.n_labels[name] - 1 if name in self.with_unknown else "NULL"
            encoded[f"{name}_slot"] = F.expr(f"coalesce({entry}.slot, {unknown})")
        return rows.withColumns(encoded).drop(*entries.values())

    def _standardized(self, name: str) -> Column:
        mean, deviation = map(double_sql, self.scales[name])
        z = f"coalesce(try_divide({finite_sql(name)} - {mean}, {deviation}), 0)"
        return F.expr(f"asinh({z})" if self.soft_tails else z)

    def assemble(self, encoded: DataFrame) -> DataFrame:
        """Add the vector ``features`` that MLlib takes to rows from :meth:`encode`."""
        # MLlib gets positional names, since it cannot cope with every character in the caller's.
        numbers = {f"_z{i}": column(f"{name}_z") for i, name in enumerate(self.scales)}
        labels = {
            f"_slot{i}": label
            for i, label in enumerate(self.n_labels.items())
            if label[1]
        }
        # One extra slot stands for "none" and is dropped. Declaring the sizes spares a scan.
        slots = [
            F.coalesce(column(f"{name}_slot"), F.lit(size)).alias(
                slot, metadata={"ml_attr": {"type": "nominal", "num_vals": size + 1}}
            )
            for slot, (name, size) in labels.items()
        ]
        rows = encoded.withColumns(numbers).select("*", *slots)
        indicators = [f"{slot}_indicators" for slot in labels]
        if labels:
            encoder = OneHotEncoder(inputCols=list(labels), outputCols=indicators)
            rows = encoder.fit(rows).transform(rows)
        assembler = VectorAssembler(
            inputCols=[*numbers, *indicators], outputCol="features"
        )
        return assembler.transform(rows).drop(*numbers, *labels, *indicators)

    def linear_score(self, weights: Sequence[float]) -> Column:
        """An intercept and one weight per feature, applied to rows from :meth:`encode`.

        This is plain arithmetic in generated code, many times faster than building vectors.
        """
        remaining = map(float, weights)
        terms = [double_sql(next(remaining))]
        terms += [
            f"{double_sql(next(remaining))} * {quote_identifier(name + '_z')}"
            for name in self.scales
        ]
        for name, size in self.n_labels.items():
            # As one text, the weights parse quickly; the optimizer folds them to a constant array.
            listed = ",".join(map(repr, [*islice(remaining, size), 0.0]))
            by_slot = f"CAST(split('{listed}', ',') AS array<double>)"
            terms.append(
                f"{by_slot}[coalesce({quote_identifier(name + '_slot')}, {size})]"
            )
        return F.expr(" + ".join(terms))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.assemble(self.encode(dataset))


@dataclass(eq=False)
class Preprocessor(Trainer):
    """Learns to fill, centre and scale the numeric ``inputs`` and to one-hot encode the others.

    Gaps are filled with the mean, and the sample deviation is taken after filling. Labels are
    compared exactly and numbered by code point. ``weight`` names a column that says how many rows
    each row stands for. Every label gets an indicator, however rare it is.

    With ``soft_tails``, standardized values grow only logarithmically far from the mean. The label
    columns in ``with_unknown`` get a last indicator for null and unseen labels.
    """

    inputs: Sequence[str]
    weight: str | None = None
    soft_tails: bool = False
    with_unknown: Sequence[str] = ()

    def _fit(self, dataset: DataFrame) -> FittedPreprocessor:
        require_columns(dataset, self.inputs)
        numbers = [name for name in self.inputs if name in numeric_columns(dataset)]
        labels = [name for name in self.inputs if name not in numbers]
        weight = column(self.weight) if self.weight else F.lit(1)
        rows = dataset.withColumn("_weight", weight.cast("double"))
        (n_rows, scales), (n_labels, slots) = run_concurrently(
            rows.sparkSession,
            [
                lambda: _compute_scaling_stats(rows, numbers),
                lambda: self._slots(rows, labels),
            ],
        )
        sizes = {
            name: size + (name in self.with_unknown) for name, size in n_labels.items()
        }
        return FittedPreprocessor(
            scales, sizes, slots, n_rows, self.soft_tails, self.with_unknown
        )

    def _slots(
        self, rows: DataFrame, labels: list[str]
    ) -> tuple[dict[str, int], TermTable | None]:
        if not labels:
            return {}, None
        seen = unpivot_sections(rows, labels).filter("label IS NOT NULL").distinct()
        terms = seen.select(
            make_term(column("section"), column("label")).alias("term"),
            column("section").alias("column_name"),
        )
        return _index_terms_in_memory(terms, labels) or _index_terms_as_table(
            terms, labels
        )


def _index_terms_in_memory(
    terms: DataFrame, labels: list[str]
) -> tuple[dict, TermTable] | None:
    """The slots of a small vocabulary, or nothing if it has too many labels or too long a one."""
    short = f"if(octet_length(term) <= {MAX_IN_MEMORY_LABEL_BYTES}, term, NULL)"
    found = terms.selectExpr(short, "column_name").limit(FEW_LABELS + 1).collect()
    if len(found) > FEW_LABELS or any(term is None for term, _ in found):
        return None
    ordered = {
        name: sorted(term for term, owner in found if owner == name) for name in labels
    }
    slots = [
        (term, name, slot) for name in labels for slot, term in enumerate(ordered[name])
    ]
    table = create_small_df(
        terms.sparkSession, slots, "term string, column_name string, slot int"
    )
    sizes = {name: len(ordered[name]) for name in labels}
    return sizes, TermTable(table, n_bytes=2 * MAX_IN_MEMORY_LABEL_BYTES * len(slots))


def _index_terms_as_table(
    terms: DataFrame, labels: list[str]
) -> tuple[dict, TermTable]:
    numbered = with_row_number(terms, [F.col("term")], by=["column_name"])
    slots = materialize(
        numbered.selectExpr("term", "column_name", "int(place - 1) AS slot")
    )
    sizes = [F.count_if(F.col("column_name") == name) for name in labels]
    n_bytes, *n_labels = slots.agg(estimate_size_in_bytes(slots), *sizes).first()
    return dict(zip(labels, n_labels, strict=True)), TermTable(slots, n_bytes)


def _compute_scaling_stats(rows: DataFrame, numbers: list[str]) -> tuple[float, dict]:
    """The number of rows, and each number's mean and deviation."""
    figures = [
        F.struct(weighted_mean(name, "_weight"), squared_deviations(name, "_weight"))
        for name in numbers
    ]
    values = rows.withColumns({name: finite(name) for name in numbers})
    n_rows, *found = values.agg(F.sum("_weight"), *figures).first()
    if not n_rows:
        raise ValueError("There are no training rows to learn from.")
    scales = {}
    for name, (mean, squares) in zip(numbers, found, strict=True):
        # A column without values, or too large to be summed, is given no say.
        usable = mean is not None and math.isfinite(mean + squares)
        scales[name] = (
            (mean, math.sqrt(squares / max(n_rows - 1, 1))) if usable else (0.0, 0.0)
        )
    return n_rows, scales
