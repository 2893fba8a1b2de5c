"""Tests that approximate results stay within their documented error bounds."""

import numpy as np
import pandas as pd
import pytest

from sideline.operators.distributions import density_curves
from sideline.plans import dashboard, exploration
from sideline.plans.exploration_sql import MEASURES
from sideline.plans.shared_sql import CLEANED, cells


@pytest.fixture(scope="module")
def measures(duck):
    result = duck.sql(
        f"SELECT column_name, list(x) FROM {MEASURES} WHERE x IS NOT NULL GROUP BY 1"
    )
    return {name: np.array(values) for name, values in result.fetchall()}


def assert_near_rank(values, estimate, quantile, rank_error):
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (quantile + rank_error) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - rank_error) * len(values) - 1


def assert_densities_match_reference(curves_df, columns):
    non_constant = {
        name: values for name, values in columns.items() if values.min() < values.max()
    }
    curves_pdf = curves_df.toPandas().sort_values("point")
    assert set(curves_pdf["column_name"]) == set(non_constant)
    for name, curve in curves_pdf.groupby("column_name"):
        values = non_constant[name]
        grid = np.linspace(values.min(), values.max(), 100)
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        kernels = np.exp(-0.5 * ((grid[:, None] - values) / bandwidth) ** 2)
        expected = kernels.mean(axis=1) / (bandwidth * np.sqrt(2 * np.pi))
        np.testing.assert_allclose(curve["x"], grid, atol=1e-9)
        np.testing.assert_allclose(
            curve["density"], expected, atol=0.01 * expected.max()
        )


def test_density_curves(spark, data_dir, measures):
    assert_densities_match_reference(
        exploration.density_curves(spark, data_dir), measures
    )


def test_density_curves_with_most_values_between_two_grid_points(spark):
    values = np.append(np.random.default_rng(0).normal(size=20_000), [-1e4, 1e4])
    assert_densities_match_reference(
        density_curves(spark.createDataFrame(pd.DataFrame({"x": values}))),
        {"x": values},
    )


def test_approx_quantiles(spark, data_dir, measures):
    rows = exploration.approx_quantiles(spark, data_dir).collect()
    assert len(rows) == 7 * len(measures)
    for name, pct, n, estimate in rows:
        assert n == len(measures[name])
        assert_near_rank(measures[name], estimate, pct / 100, 0.001)


def test_approx_distinct_counts(spark, data_dir, duck):
    exact = duck.sql(f"""SELECT column_name, count(*) FILTER (NOT missing),
            count(DISTINCT text) FILTER (NOT missing)
        FROM {cells("injury_records")} GROUP BY 1""").fetchall()
    estimates = exploration.approx_distinct_counts(spark, data_dir).collect()
    for row, (name, n_values, n_distinct) in zip(
        sorted(estimates), sorted(exact), strict=True
    ):
        assert row[:2] == (name, n_values)
        assert abs(row.approx_distinct - n_distinct) <= max(2, 0.05 * n_distinct)
        assert min(n_values, 1) <= row.approx_distinct <= n_values


def test_approx_frequent_values(spark, data_dir, duck):
    exact = duck.sql(
        f"""SELECT column_name, text, count(*), sum(count(*)) OVER (PARTITION BY column_name)
        FROM {cells("injury_records")}
        WHERE NOT missing AND column_name IN {exploration.HIGH_CARDINALITY_COLUMNS} GROUP BY 1, 2"""
    ).fetchall()
    estimates = {
        row[:2]: row
        for row in exploration.approx_frequent_values(spark, data_dir).collect()
    }
    for name, value, n, n_values in exact:
        row = estimates.pop((name, value), None)
        if row is None:
            assert n < 0.01 * n_values
        else:
            assert row.n_values == n_values and n >= 0.005 * n_values
            assert abs(row.approx_count - n) <= 0.005 * n_values
    assert not estimates


def test_approx_kpi_summary(spark, data_dir, duck):
    exact = duck.sql(
        f"SELECT league, season, count(DISTINCT player_id), list(days) FROM {CLEANED} GROUP BY 1, 2"
    ).fetchall()
    estimates = {
        row[:2]: row for row in dashboard.approx_kpi_summary(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact)
    for league, season, n_players, days in exact:
        row, non_null_days = estimates[league, season], np.array(
            [value for value in days if value is not None]
        )
        assert (row.n_records, row.n_known) == (len(days), len(non_null_days))
        assert abs(row.approx_players - n_players) <= max(2, 0.1 * n_players)
        assert_near_rank(non_null_days, row.median_days, 0.5, 0.01)
        assert_near_rank(non_null_days, row.p90_days, 0.9, 0.01)
