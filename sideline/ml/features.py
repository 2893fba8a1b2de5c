"""Feature engineering. All features are computed row-wise, so no data leaks between rows."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sideline.functions.columns import column, columns, text_columns
from sideline.functions.labels import plain_label
from sideline.functions.missing import finite
from sideline.functions.numbers import first_number
from sideline.functions.units import height_in_centimetres, weight_in_kilograms
from sideline.injuries import CATEGORICAL_COLUMNS, OUTCOME_COLUMNS
from sideline.ml.stages import Stage, check_no_leakage
from sideline.ml.terms import TermTable

RISK_INDEX = "composite_risk_index"

MINUTES_PER_MATCH = 90
PEAK_AGE = 27
SEASON_START_MONTH = 7

# Maps each measurement input column to its output feature name and its string parser.
MEASUREMENTS = {
    "player_age": ("age_years", first_number),
    "weight": ("weight_kg", weight_in_kilograms),
    "height": ("height_cm", height_in_centimetres),
    "minutes_played": ("recent_minutes", first_number),
}


@dataclass(eq=False)
class RiskIndex(Stage):
    """Adds ``composite_risk_index``: a sum of scaled values times a factor per categorical column.

    By default this is age in decades, times the ``factors`` of the injury and the position. Null
    or unknown categories use a factor of 1; a missing numeric value makes the index null.
    """

    factors: TermTable
    divisors: Mapping[str, float] = field(default_factory=lambda: {"player_age": 10.0})
    labels: Sequence[str] = CATEGORICAL_COLUMNS

    def __post_init__(self) -> None:
        super().__post_init__()
        check_no_leakage(self.inputs, OUTCOME_COLUMNS)

    @property
    def inputs(self) -> list[str]:
        """The input columns used to compute the index."""
        return [*self.divisors, *self.labels]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        index = sum(
            _read_numeric_column(dataset, name) / divisor
            for name, divisor in self.divisors.items()
        )
        factor_cols = {
            name: f"_factor{i}" for i, name in enumerate(sorted(self.labels))
        }
        for factor_col in factor_cols.values():
            index *= F.coalesce(f"{factor_col}.factor", F.lit(1.0))
        enriched_df = self.factors.look_up(dataset, factor_cols)
        return enriched_df.withColumn(RISK_INDEX, index).drop(*factor_cols.values())


def _read_numeric_column(
    df: DataFrame, name: str, parser: Callable[[Column], Column] = first_number
) -> Column:
    return parser(column(name)) if name in text_columns(df) else finite(name)


def _career_stage(age: Column) -> Column:
    """Return decades past peak age, saturated so a birth year entered as age cannot skew a fit."""
    return F.atan((age - PEAK_AGE) / 10)


def _body_mass_index(weight: Column, height: Column) -> Column:
    return F.try_divide(weight, (height / 100) ** 2)


def _is_recurrence(injury: Column) -> Column:
    return injury.rlike(r"(?i)\(again\)").cast("double")


def _veteran_load(age: Column, minutes: Column) -> Column:
    """Return recent matches times decades past peak age, as older players recover more slowly."""
    return (
        F.when(age < PEAK_AGE, 0.0).otherwise(_career_stage(age))
        * minutes
        / MINUTES_PER_MATCH
    )


def _is_weekend(weekday: Column) -> Column:
    return plain_label(weekday).isin("saturday", "sunday").cast("double")


def _months_into_season(injured_on: Column) -> Column:
    return F.pmod(F.month(injured_on.try_cast("date")) - SEASON_START_MONTH, F.lit(12))


class Feature(NamedTuple):
    """A derived feature: its name, its source columns and the function that computes it."""

    name: str
    sources: tuple[str, ...]
    formula: Callable[..., Column]


FEATURES = (
    Feature("career_stage", ("age_years",), _career_stage),
    Feature("body_mass_index", ("weight_kg", "height_cm"), _body_mass_index),
    Feature("log_risk_index", (RISK_INDEX,), F.log),
    Feature("position_name", ("player_position",), plain_label),
    Feature("injury_name", ("injury",), plain_label),
    Feature("is_recurrence", ("injury",), _is_recurrence),
    Feature("veteran_load", ("age_years", "recent_minutes"), _veteran_load),
    Feature("is_weekend", ("match_day",), _is_weekend),
    Feature("months_into_season", ("injured_on",), _months_into_season),
)


@dataclass(eq=False)
class FeatureEngineer(Stage):
    """Adds the :data:`MEASUREMENTS` and :data:`FEATURES` that can be derived from the ``inputs``.

    Pass raw measurements, since cleaning strips their units: ``160 lbs`` and ``1,81 m`` are
    converted, and outliers are kept. Each categorical column is preserved alongside a normalized
    version in which ``KNEE BRUISE (left)`` is the same injury as ``Knee bruise``.
    """

    inputs: Sequence[str]

    def __post_init__(self) -> None:
        super().__post_init__()
        check_no_leakage(self.inputs, OUTCOME_COLUMNS)

    @property
    def measures(self) -> list[str]:
        """The output column names of the measurements among the inputs."""
        return [MEASUREMENTS[name][0] for name in self.inputs if name in MEASUREMENTS]

    @property
    def features(self) -> list[Feature]:
        """The features whose source columns are all available."""
        available_cols = {*self.inputs, *self.measures}
        return [
            feature for feature in FEATURES if set(feature.sources) <= available_cols
        ]

    @property
    def outputs(self) -> list[str]:
        """The model's input columns: measurements, features, categoricals and unreplaced inputs."""
        replaced_cols = {
            source for feature in self.features for source in feature.sources
        } - {*CATEGORICAL_COLUMNS}
        passthrough_cols = [
            name for name in self.inputs if name not in {*MEASUREMENTS, *replaced_cols}
        ]
        return [
            *self.measures,
            *[feature.name for feature in self.features],
            *passthrough_cols,
        ]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        measurement_exprs = {
            output_col: _read_numeric_column(dataset, name, parser)
            for name, (output_col, parser) in MEASUREMENTS.items()
            if name in self.inputs
        }
        feature_exprs = {
            name: formula(*columns(sources)) for name, sources, formula in self.features
        }
        return dataset.withColumns(measurement_exprs).withColumns(feature_exprs)
