"""Tests for the physical plan properties that determine how queries scale."""

import re

import pytest

from sideline.operators.joins import join_salted
from sideline.plans import cleaning, dashboard, exploration, features, quality
from sideline.sources.tables import read_table
from tests.support import assert_rows, get_physical_plan


def named(query):
    return query.__name__


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


@pytest.mark.parametrize(
    "query",
    [
        cleaning.clean_table,
        cleaning.extract_numeric_locale,
        quality.missing_matrix,
        dashboard.search_rows,
        features.engineer_features,
        features.composite_risk_index,
    ],
    ids=named,
)
def test_row_wise_queries_have_no_shuffles_or_python_udfs(spark, tiny_data_dir, query):
    plan = get_physical_plan(query(spark, tiny_data_dir))
    assert count_shuffles(plan) == 0 and "Python" not in plan


def test_cleaning_preserves_column_pruning_and_predicate_pushdown(spark, tiny_data_dir):
    plan = get_physical_plan(dashboard.kpi_monthly_trend(spark, tiny_data_dir))
    assert "ReadSchema: struct<league:string,injured_on:date,days:string>" in plan
    assert "PushedFilters: [IsNotNull(injured_on)]" in plan


def test_quality_report_scans_input_once(spark, tiny_data_dir):
    assert (
        get_physical_plan(quality.quality_report(spark, tiny_data_dir)).count(
            "FileScan"
        )
        == 1
    )


def test_salted_join_spreads_null_and_hot_keys(spark, no_broadcast, many_slices):
    key_expr = "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN 0 ELSE id END AS key"
    skewed_df = spark.range(30_000, numPartitions=30).selectExpr(key_expr)
    lookup_df = spark.range(30_000).selectExpr("id AS key", "-id AS value")
    joined_df = join_salted(skewed_df, lookup_df, ["key"], how="left")
    result_pdf = joined_df.selectExpr("*", "spark_partition_id() AS task").toPandas()
    assert len(result_pdf) == 30_000 and result_pdf.value.equals(-result_pdf.key)
    assert result_pdf.task.value_counts(normalize=True).max() < 0.25


def test_large_rank_lookups_are_salted_and_match_broadcast_result(
    spark, tiny_data_dir, request
):
    expected = exploration.rank_correlation_matrix(spark, tiny_data_dir).collect()
    request.getfixturevalue("no_broadcast")
    result_df = exploration.rank_correlation_matrix(spark, tiny_data_dir)
    value_exchanges = re.findall(
        r"Exchange hashpartitioning.*\bx\d#.*", get_physical_plan(result_df)
    )
    assert value_exchanges and all("_salt" in exchange for exchange in value_exchanges)
    assert_rows(result_df, expected)
