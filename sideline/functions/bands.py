"""Risk bands: labelled buckets for the number of days a player is out."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Bands:
    """Band labels in ascending order, and the inclusive lower edge of each band after the first."""

    labels: Sequence[str]
    edges: Sequence[float]

    def __post_init__(self) -> None:
        if not self.edges or len(self.labels) != len(self.edges) + 1:
            raise ValueError(
                "Bands need at least one edge, and one more label than edges."
            )
        if len(set(self.labels)) != len(self.labels):
            raise ValueError(f"Band labels must differ: {self.labels}")
        if any(low >= high for low, high in pairwise(self.edges)):
            raise ValueError(f"Band edges must rise: {self.edges}")

    @classmethod
    def of(cls, bands: Bands | Mapping[str, Sequence]) -> Bands:
        """Return a ``Bands`` instance unchanged, or deserialize one from a mapping."""
        return (
            bands
            if isinstance(bands, Bands)
            else cls(tuple(bands["labels"]), tuple(bands["edges"]))
        )

    def __len__(self) -> int:
        return len(self.labels)

    def all_labels(self) -> Column:
        """Return the labels as an array literal."""
        return F.lit(list(self.labels))

    def index_of(self, value: Column) -> Column:
        """Return the zero-based index of the band containing the value, or null for null input."""
        return reduce(
            operator.add, [(value >= edge).cast("int") for edge in self.edges]
        )

    def label_at(self, index: Column) -> Column:
        """Return the label of the band at the given index."""
        return F.get(self.all_labels(), index)

    def label_of(self, value: Column) -> Column:
        """Return the label of the band containing the value."""
        return self.label_at(self.index_of(value))

    def probability_columns(
        self, map_column: str = "risk_probabilities"
    ) -> list[Column]:
        """Flatten a map of probabilities into ``p_low``, ``p_medium`` and so on."""
        return [
            F.col(map_column)[label].alias(f"p_{label.lower()}")
            for label in self.labels
        ]


# Out for up to one week, up to four weeks, up to twelve weeks, or longer.
RISK_BANDS = Bands(labels=("Low", "Medium", "High", "Critical"), edges=(8, 29, 85))


def array_argmax(values: Column) -> Column:
    """Return the zero-based index of an array's largest element, taking the first on ties."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")
