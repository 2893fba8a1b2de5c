"""Check running totals, ranks, quantiles and player history against brute force on skewed data."""

import random
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from sideline.operators import browse
from sideline.operators.distributions import numeric_summary
from sideline.operators.history import build_player_history
from sideline.operators.kpis import kpi_summary
from sideline.operators.ordering import (
    with_row_number,
    with_running_totals,
    top_k_per_group,
)
from sideline.operators.quantiles import compress_for_quantiles
from sideline.runtime import session_settings
from tests.support import assert_rows

pytestmark = pytest.mark.usefixtures("many_slices")

SCHEMA = "team string, id int, amount bigint"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    teams = ["hot"] * 8 + [None, "", "z"]
    return [
        (rng.choice(teams), n, rng.choice([None, *range(-5, 40)])) for n in range(600)
    ]


def test_running_totals_continue_across_partitions(table, rows):
    expected = []
    for team, row_id, amount in rows:
        peers = [
            (peer_id, value)
            for name, peer_id, value in rows
            if name == team and value is not None
        ]
        preceding = [value for peer_id, value in peers if peer_id < row_id]
        total = sum(value for _, value in peers)
        expected.append(
            (
                team,
                row_id,
                amount,
                amount,
                sum(preceding),
                total,
                max(preceding, default=None),
            )
        )
    df = table(SCHEMA, *rows).withColumn("peak", F.col("amount"))
    assert_rows(
        with_running_totals(df, ["team"], [F.col("id")], ["amount"], ["peak"]), expected
    )


def test_skewed_group_is_spread_across_partitions(table, rows):
    totals_df = with_running_totals(
        table(SCHEMA, *rows), ["team"], [F.col("id")], ["amount"]
    )
    result_rows = totals_df.withColumn("task", F.spark_partition_id()).collect()
    assert len({row.task for row in result_rows if row.team == "hot"}) >= 3
    assert max(Counter(row.task for row in result_rows).values()) < 1.2 * len(rows) / 8


def test_global_row_number_returns_rows_in_sort_order(table, rows):
    numbered_df = with_row_number(
        table(SCHEMA, *rows), [F.desc_nulls_last("amount"), F.asc("id")]
    )
    sorted_rows = sorted(rows, key=lambda row: (row[2] is None, -(row[2] or 0), row[1]))
    assert numbered_df.collect() == [
        (*row, rank) for rank, row in enumerate(sorted_rows, 1)
    ]
    assert with_row_number(table(SCHEMA), [F.asc("id")]).collect() == []


@pytest.mark.parametrize("k", [3, 2_000])
def test_top_k_per_group(table, rows, k):
    expected = [
        (*row, rank)
        for team in {row[0] for row in rows}
        for rank, row in enumerate(
            [row for row in reversed(rows) if row[0] == team][:k], 1
        )
    ]
    assert_rows(
        top_k_per_group(table(SCHEMA, *rows), ["team"], [F.desc("id")], k), expected
    )


@pytest.mark.parametrize(
    ("page", "places"), [(2, range(8, 15)), (215, range(1499, 1501)), (300, [])]
)
def test_pagination_handles_early_last_and_out_of_range_pages(spark, page, places):
    page_df = browse.get_page(
        spark.range(3_000), [F.desc("id")], "id < 1500", page, page_size=7
    )
    assert_rows(
        page_df, [(row_number, 1500 - row_number, 1500) for row_number in places]
    )


def test_ungrouped_kpi_summary_returns_one_row(table, rows):
    values = [float(row[2]) for row in rows if row[2] is not None]
    stats = (sum(values), np.mean(values), np.median(values), min(values), max(values))
    df = table(SCHEMA, *rows).selectExpr("double(amount) AS amount")
    assert_rows(kpi_summary(df, [], "amount"), [(len(rows), len(values), *stats)])
    assert_rows(kpi_summary(df.limit(0), [], "amount"), [(0, 0, *[None] * 5)])


def test_quantile_compression_preserves_exact_quartiles(spark):
    df = spark.range(40_002, numPartitions=5).selectExpr(
        "exp(randn(1) * 3) AS tail",
        "if(id % 3 = 0, 1e9, 1e9 + rand(2)) AS hot",
        "if(id < 6, double(id), NULL) AS few",
    )
    pdf = df.toPandas()
    expected = [(name, *pdf[name].quantile([0.25, 0.5, 0.75])) for name in pdf]
    summary_df = numeric_summary(df, narrow_from=0).select(
        "column_name", "q1", "q2", "q3"
    )
    assert_rows(summary_df, expected, tolerance=1e-15)
    assert (
        compress_for_quantiles(df, ["tail"], [0.25, 0.5, 0.75])
        .select("tail")
        .distinct()
        .count()
        < 200
    )


@pytest.mark.parametrize("rows_per_task", [0, 100, 10_000])
def test_player_history_matches_brute_force_for_hot_and_regular_keys(
    spark, table, rows_per_task
):
    rng, year = random.Random(2), timedelta(days=365)
    # The base timestamp falls in a daylight saving time gap in the session time zone.
    timestamps = [
        datetime(2021, 3, 14, 2, 30)
        + years * year
        + timedelta(hours=hours, microseconds=micros)
        for years in (-52, 0, 1, 2)
        for hours in (0, 1, 22)
        for micros in (0, 1)
    ]
    choices = (
        [1, 1, 1, 1, 2, 3, None],
        ["Knock", "knock", None],
        [None, 1.5, -3.0, 20.0],
        timestamps,
    )
    records = [(n, *map(rng.choice, choices)) for n in range(300)]
    expected = []
    for record_id, player_id, injury, _, reported_at in records:
        history = [
            row
            for row in records
            if player_id is not None and row[1] == player_id and row[4] < reported_at
        ]
        expected.append(
            (
                record_id,
                player_id,
                len(history),
                sum(reported_at - row[4] <= year for row in history),
                sum(injury is not None and row[2] == injury for row in history),
                sum((row[3] or 0.0 for row in history), 0.0),
                min(
                    ((reported_at.date() - row[4].date()).days for row in history),
                    default=None,
                ),
            )
        )
    schema = "record_id long, player_id long, injury string, days double, reported_at timestamp_ntz"
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert_rows(
            build_player_history(table(schema, *records, *records[:40]), rows_per_task),
            expected,
        )
