"""Tests for data quality metrics, charts and correlations on small tables with edge-case values."""

from decimal import Decimal
from itertools import combinations
from math import inf, isnan, nan

import numpy as np
import pandas as pd
import pytest

from sideline import Explorer
from sideline.operators import (
    correlation,
    distributions,
    kpis,
    missingness,
    profile,
    quality,
    sketches,
)
from sideline.runtime import session_settings
from tests.support import assert_rows, get_physical_plan


def nan_to_none(value):
    return None if isnan(value) else value


@pytest.fixture(scope="module")
def gappy():
    rng = np.random.default_rng(5)
    base = rng.normal(size=400).round(1)
    pdf = pd.DataFrame(
        {
            "base": base,
            "close": np.round((base + rng.normal(size=400)) * 8) / 8,
            "constant": 0.1,
            "flat_where_sparse": np.where(
                np.arange(400) % 7 == 3, 0.3, rng.normal(1e4, 9, 400)
            ),
            "sparse": np.where(np.arange(400) % 7 == 3, rng.normal(size=400), nan),
            "void": nan,
        }
    )
    return pdf.mask(rng.random(pdf.shape) < 0.15)


def test_nan_and_null_are_missing_but_empty_values_and_infinity_are_not(table):
    rows = [(1.0, "", []), (nan, None, None), (None, "a", [None]), (inf, "a", [1])]
    counts_df = quality.null_counts(
        table("x double, text string, list array<int>", *rows)
    )
    assert_rows(
        counts_df,
        [("x", 2, 0.5, 4, 3), ("text", 1, 0.25, 4, 3), ("list", 1, 0.25, 4, 3)],
    )


def test_duplicate_detection_handles_missing_values_maps_and_long_strings(table):
    long_text = "x" * 500
    rows = [
        (None, [nan, 1.0], {"a": 1, "b": 2}, long_text),
        (nan, [None, 1.0], {"b": 2, "a": 1}, long_text),
        (nan, [1.0, None], {"a": 1, "b": 2}, long_text),
        (nan, [nan, 1.0], {"a": 1, "b": 2}, long_text + "!"),
    ]
    df = table(
        "x double, list array<double>, lookup map<string,int>, text string", *rows
    )
    assert_rows(quality.duplicate_rows(df), [(4, 4, 3, 1)])


def test_reports_handle_empty_table(table):
    empty_df = table("id bigint, x double")
    columns = empty_df.columns
    assert_rows(quality.table_shape(empty_df), [(0, 2)])
    assert_rows(quality.duplicate_rows(empty_df), [(0, 2, 0, 0)])
    assert_rows(
        quality.quality_report(empty_df),
        [(name, 0, 0, None, 0, 2, 0) for name in columns],
    )
    assert_rows(
        profile.profile_table(empty_df),
        [(name, "numeric", 0, 0, 0, *[None] * 3) for name in columns],
    )
    assert_rows(
        distributions.numeric_summary(empty_df),
        [(name, 0, *[None] * 7) for name in columns],
    )
    assert_rows(
        correlation.correlation_matrix(empty_df),
        [(a, b, 0, None) for a in columns for b in columns],
    )
    assert_rows(correlation.rank_correlations(empty_df), [("id", "x", 0, None)])
    assert_rows(
        sketches.approx_distinct_counts(empty_df), [(name, 0, 0) for name in columns]
    )
    assert_rows(missingness.missing_overview(empty_df, "id"), [])
    for report in (
        distributions.histograms,
        distributions.density_curves,
        missingness.missing_patterns,
        missingness.missing_correlation,
        profile.profile_alerts,
        sketches.approx_quantiles,
    ):
        assert_rows(report(empty_df), [])


def test_kpis_include_grand_total_for_empty_table(table):
    empty_df = table("league string, player_id bigint, days double, player_age double")
    assert_rows(
        kpis.compute_section_kpis(empty_df, ["league"]),
        [("total", None, 0, 0, 0, None, None, None)],
    )
    assert_rows(
        kpis.kpi_drilldown(empty_df, ["league"], "days"), [(0, None, 0, 0, None, None)]
    )


def test_explorer_caches_table_only_inside_context_manager(table):
    with Explorer(table("Days string", ("3 days",)), units=["day"]) as explorer:
        assert "InMemoryTableScan" in get_physical_plan(explorer.report())
    assert "InMemoryTableScan" not in get_physical_plan(explorer.report())


def test_histograms_keep_empty_bins_and_include_max_in_last_bin(table):
    rows = [(value, Decimal("2.5"), None) for value in (0.0, 1.0, 9.0, inf, nan, None)]
    bins_df = distributions.histograms(
        table("x double, same decimal(3,1), void float", *rows), bins=3
    )
    assert_rows(
        bins_df,
        [
            ("x", 0, 0.0, 3.0, 2),
            ("x", 1, 3.0, 6.0, 0),
            ("x", 2, 6.0, 9.0, 1),
            ("same", 0, 2.5, 2.5, 6),
        ],
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_pearson_matches_pandas_regardless_of_batching_and_offsets(
    spark, gappy, partitions
):
    expected_corr = gappy.corr()
    expected_corr.loc["constant"] = expected_corr["constant"] = nan
    expected_corr.loc["sparse", "flat_where_sparse"] = expected_corr.loc[
        "flat_where_sparse", "sparse"
    ] = nan
    expected = [
        (a, b, int((gappy[a] + gappy[b]).count()), nan_to_none(expected_corr[a][b]))
        for a in gappy
        for b in gappy
    ]
    shifted_df = spark.createDataFrame(
        gappy.assign(close=gappy["close"] + 2.0**30)
    ).repartition(partitions)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}
    ):
        assert_rows(
            correlation.correlation_matrix(shifted_df), expected, tolerance=1e-7
        )


@pytest.mark.parametrize("situation", ["many_slices", "no_broadcast"])
def test_spearman_ranks_pairwise_complete_rows(spark, gappy, request, situation):
    request.getfixturevalue(situation)
    expected_corr = gappy.corr(method="spearman")
    expected = [
        (a, b, int((gappy[a] + gappy[b]).count()), nan_to_none(expected_corr[a][b]))
        for a, b in combinations(gappy, 2)
    ]
    assert_rows(correlation.rank_correlations(spark.createDataFrame(gappy)), expected)


def test_key_buckets_are_exact_across_full_bigint_range(table):
    df = table(
        "id bigint, x int",
        (-(2**63), 1),
        (-1, None),
        (0, 1),
        (2**63 - 1, None),
        (None, 1),
    )
    overview_df = missingness.missing_overview(df, "id").select(
        "bucket", "null_fraction"
    )
    assert_rows(overview_df, [(0, 0.0), (24, 1.0), (25, 0.0), (49, 1.0), (None, 0.0)])


def test_profile_alerts_reports_each_alert_type(table):
    rows = [
        (
            2**60 + n,
            float(n),
            2.0 * n,
            99.0 * (n == 0),
            inf if n == 1 else None,
            "same",
            None,
        )
        for n in range(12)
    ]
    schema = "id bigint, a double, b double, tail double, odd double, label string, void date"
    assert_rows(
        profile.profile_alerts(table(schema, *rows), ids=["id"]),
        [
            ("correlated", "a", "b", 1.0),
            ("skewed", "tail", "", 10 / 11**0.5),
            ("infinite", "odd", "", 1.0),
            ("constant", "odd", "", 1.0),
            ("often_missing", "odd", "", 11 / 12),
            ("constant", "label", "", 12.0),
            ("all_missing", "void", "", 1.0),
        ],
    )


def test_imbalanced_categorical_column_is_not_flagged_as_skewed(table):
    assert_rows(
        profile.profile_alerts(table("label string", ("rare",), *[("usual",)] * 30)), []
    )


def test_explorer_end_to_end_with_special_characters_in_names(spark, tmp_path):
    path = tmp_path / "full season - 1.csv"
    path.write_text(
        "Id,A.b (U),Out `days`\n3,20 years,4 days\n1,30,Unknown\n2,25 years,9\n2,25 years,9\n"
    )
    explorer = Explorer(path, units=["year", "day"], ids=["Id"], spark=spark)
    age_col, days_col = "a.b_(u)", "out_`days`"
    assert explorer.head(1).collect() == [(1, 30.0, None)]
    assert_rows(
        explorer.report(),
        [
            ("id", 0, 0, 0.0, 4, 3, 1),
            (age_col, 0, 0, 0.0, 4, 3, 1),
            (days_col, 0, 1, 0.25, 4, 3, 1),
        ],
    )
    assert_rows(
        explorer.describe().select("column_name", "q2"),
        [(age_col, 25.0), (days_col, 9.0)],
    )
    assert_rows(
        explorer.visualize("distributions").groupBy("column_name").sum("n"),
        [(age_col, 4), (days_col, 3)],
    )
    assert_rows(explorer.visualize("correlation").select("correlation"), [(1.0,)] * 4)
    assert_rows(
        explorer.visualize("missing").where("null_fraction > 0"),
        [(0, days_col, 1, 1.0)],
    )
    assert explorer.visualize("density").count() == 200
    assert {row.alert for row in explorer.alerts().collect()} == {
        "often_missing",
        "correlated",
    }
    with pytest.raises(ValueError, match="Unknown chart"):
        explorer.visualize("pie")


@pytest.mark.parametrize(
    "report",
    [
        quality.quality_report,
        profile.profile_table,
        profile.profile_alerts,
        distributions.numeric_summary,
        correlation.rank_correlations,
        missingness.missing_correlation,
        sketches.approx_quantiles,
    ],
)
def test_reports_handle_column_name_collisions(table, report):
    rows = [
        (1.0, None, 3.0, "a", 1),
        (None, 2.0, 3.0, None, 2),
        (4.0, 8.0, 3.0, "b", 3),
    ]
    df = table(
        "value double, n double, count double, column_name string, `a.b` int", *rows
    )
    assert report(df).count() == report(df.toDF(*"vwxyz")).count() > 0
