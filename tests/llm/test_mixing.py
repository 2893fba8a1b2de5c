"""Tests for temperature mixing: solving for the exponent and sampling sources by weight."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sideline.llm.mixing import MixtureConfig, mix_sources, solve_exponent
from sideline.llm.queries import temperature_mix
from tests.llm.made_up import tokenize
from tests.support import assert_rows

SIZES = np.array([9000.0, 400, 100])
N_SOURCES = np.array([1.0, 2, 2])


def expected_weights(config):
    sizes = np.repeat(SIZES, N_SOURCES.astype(int))
    raw_weights = sizes ** solve_exponent(SIZES, N_SOURCES, config)
    return raw_weights / raw_weights.sum()


def test_exponent_meets_target_entropy():
    weights = expected_weights(MixtureConfig(entropy=0.8, max_epochs=100))
    assert -weights @ np.log(weights) / np.log(5) == pytest.approx(0.8)
    assert expected_weights(MixtureConfig(entropy=0.1))[0] == pytest.approx(0.9)


def test_max_epochs_takes_precedence_over_target_entropy():
    assert expected_weights(MixtureConfig(entropy=1, max_epochs=3))[
        -1
    ] * 10_000 / 100 == pytest.approx(3)
    with pytest.raises(ValueError, match="cannot fill"):
        expected_weights(MixtureConfig(max_epochs=2, budget=20_001))


def test_sampling_fills_token_budgets_by_epoch_regardless_of_partitioning(
    spark, many_slices
):
    source_expr = (
        "CASE WHEN id % 20 = 0 THEN NULL WHEN id % 5 = 1 THEN 'small' ELSE 'large' END"
    )
    documents_df = spark.range(4000).selectExpr(
        "id AS doc_id", f"{source_expr} AS source", "0 AS epoch"
    )
    config = MixtureConfig(1, 10, budget=24_000)
    token_counts = F.col("doc_id") % 9 + 1
    mixed, mixed_repartitioned = (
        mix_sources(df, config, token_counts)
        .toPandas()
        .sort_values(["progress", "doc_id"])
        for df in (documents_df, documents_df.repartition(3))
    )
    assert mixed.values.tolist() == mixed_repartitioned.values.tolist()
    for source, sampled in mixed.fillna("none").groupby("source"):
        assert 8000 - 9 < sampled.n_tokens.sum() <= 8000
        assert not sampled.duplicated(["doc_id", "epoch"]).any()
        full_epoch_sizes = sampled.groupby("epoch").size().iloc[:-1]
        assert (
            full_epoch_sizes == {"none": 200, "small": 800, "large": 3000}[source]
        ).all()
        assert sampled[sampled.progress <= 0.1].n_tokens.sum() == pytest.approx(
            800, abs=9
        )
    epoch_orderings = {
        tuple(sampled.doc_id)
        for _, sampled in mixed[mixed.source.isna()].groupby("epoch")
    }
    assert len(epoch_orderings) > 3


def test_single_source_with_edge_case_rows_is_returned_unchanged(table):
    rows = [(1, None, None, 1), (2, "", None, 2), (None, "a " * 200_000, None, 3)] * 2
    documents_df = table(
        "doc_id bigint, text string, source string, `row.draw` int", *rows
    )
    assert_rows(mix_sources(documents_df, MixtureConfig(), annotate=False), rows)
    assert mix_sources(documents_df.limit(0), MixtureConfig(budget=5)).isEmpty()


def test_query_samples_each_source_by_weight(spark, data_dir, duck):
    documents = duck.sql("SELECT * FROM documents").df()
    token_counts = documents.text.map(lambda text: len(tokenize(text)) + 1)
    mixed = temperature_mix(spark, data_dir).toPandas()
    assert len(mixed.merge(documents)) == len(mixed)
    weights = mixed.groupby("source").weight.first()
    assert -weights @ np.log(weights) / np.log(len(weights)) == pytest.approx(0.999)
    shortfall = (weights * token_counts.sum()).round() - mixed.groupby(
        "source"
    ).n_tokens.sum()
    assert shortfall.between(0, token_counts.groupby(documents.source).max()).all()
