"""Tests for the quality and toxicity classifiers.

All texts are synthetic, including the toxic and low-quality ones.
"""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sideline.llm.block_max import BlockMaxIndex
from sideline.llm.quality import fit_quality_model, compute_text_features
from sideline.llm.queries import quality_scores, toxicity_scores, load_training_examples
from sideline.llm.term_selection import select_terms
from sideline.llm.terms import count_terms
from sideline.llm.toxicity import fit_toxicity_model
from tests.llm.made_up import random_prose

EXAMPLE_SCHEMA = "doc_id bigint, text string, label int"
INSULTS = ["blighter", "buffoon", "numbskull", "wretch"]
EDGE_CASE_TEXTS = [None, "", " \n", "?", "😀", "x" * 100_000, "word " * 300_000]


def holdout_predictions_by_label(result_df, duck, label_col):
    scored = result_df.select("doc_id", "held_out", "score", "predicted").toPandas()
    assert sorted(scored.doc_id) == sorted(
        duck.sql("SELECT doc_id FROM documents").df().doc_id
    )
    assert scored.score.between(0, 1).all()
    assert scored.held_out.tolist() == [
        zlib.crc32(b"%d" % id_) % 5 == 0 for id_ in scored.doc_id
    ]
    holdout = scored[scored.held_out].merge(duck.sql("SELECT * FROM labels").df())
    return (
        holdout.predicted[holdout[label_col] == 0],
        holdout.predicted[holdout[label_col] == 1],
    )


def test_training_examples_exclude_holdout_set(spark, data_dir):
    ids = [
        row.doc_id for row in load_training_examples(spark, data_dir, "toxic").collect()
    ]
    assert ids and all(zlib.crc32(b"%d" % id_) % 5 for id_ in ids)


def test_quality_accuracy_on_holdout_set(spark, data_dir, duck):
    low_quality, high_quality = holdout_predictions_by_label(
        quality_scores(spark, data_dir), duck, "quality"
    )
    assert high_quality.mean() >= 0.98 and low_quality.mean() <= 0.1


def test_quality_scores_are_gaussian_posteriors(table):
    rng = random.Random(1)
    texts = [random_prose(rng, rng.randint(20, 200)) for _ in range(120)]
    texts[:40] = [
        text.replace(" ", rng.choice([" | ", "!! ", " 0 "])) for text in texts[:40]
    ]
    rows = [(id_, text, int(id_ >= 40)) for id_, text in enumerate(texts)]
    invalid_rows = [(None, "###", None), (0, "###", 7)]
    model = fit_quality_model(
        table(EXAMPLE_SCHEMA, *rows, *invalid_rows), pooling=0, shrinkage=0.9
    )

    eval_texts = [*texts, *EDGE_CASE_TEXTS]
    features = compute_text_features(pa.array([text or "" for text in eval_texts]))
    diagonal = np.diag(np.maximum(features[:120].var(axis=0), 1e-3))
    log_joints = []
    for class_features in (features[:40], features[40:120]):
        covariance = 0.1 * np.cov(class_features.T, ddof=0) + 0.9 * diagonal
        centered = features - class_features.mean(0)
        distances = (centered * np.linalg.solve(covariance, centered.T).T).sum(axis=1)
        log_joints.append(
            np.log(len(class_features) + 1)
            - (np.linalg.slogdet(covariance)[1] + distances) / 2
        )
    scored_rows = (
        table("text string", *zip(eval_texts))
        .select(model.score(F.col("text")))
        .collect()
    )
    expected = np.exp(log_joints[1] - np.logaddexp(*log_joints))
    np.testing.assert_allclose([score for (score,) in scored_rows], expected, rtol=1e-6)


def test_text_features_are_independent_of_batching():
    texts = ["a a a a a a", "", "a a a", "B2 #\nb", "a"]
    unbatched = [compute_text_features(pa.array([text]))[0] for text in texts]
    np.testing.assert_array_equal(compute_text_features(pa.array(texts)), unbatched)


@pytest.mark.parametrize(
    ("rows", "score"), [([], 0.5), ([(1, "a", 1), (1, None, 1)], 0.75)]
)
def test_quality_falls_back_to_prior_when_a_class_is_missing(table, rows, score):
    model = fit_quality_model(table(EXAMPLE_SCHEMA, *rows))
    scored_df = table("text string", ("any",), (None,)).select(
        model.score(F.col("text"))
    )
    assert [row[0] for row in scored_df.collect()] == pytest.approx([score] * 2)


def test_toxicity_accuracy_on_holdout_set(spark, data_dir, duck):
    non_toxic, toxic = holdout_predictions_by_label(
        toxicity_scores(spark, data_dir), duck, "toxic"
    )
    assert non_toxic.mean() <= 0.02 and toxic.mean() >= 0.6


def test_toxicity_detects_insults_in_long_texts_and_explains_score(table):
    rng = random.Random(2)

    def make_toxic_text():
        return f"{random_prose(rng, 40)} {', '.join(rng.sample(INSULTS, 2))}! {random_prose(rng, 40)}"

    rows = [(id_, make_toxic_text(), 1) for id_ in range(60)]
    rows += [(id_, random_prose(rng, 80), 0) for id_ in range(60, 400)]
    examples_df = table(
        EXAMPLE_SCHEMA, *rows, *rows[-3:], (None, None, 0), (401, "wretch", None)
    )
    examples_df = examples_df.selectExpr("*", "1 AS draw", "2 AS terms")
    model = fit_toxicity_model(examples_df, examples_df, max_examples=350)
    assert model.n_examples.sum() <= 353

    long_toxic_text = f"{random_prose(rng, 20_000)} BUFFOON,wretch"
    eval_df = table(
        "text string",
        *zip(
            [long_toxic_text, long_toxic_text, random_prose(rng, 500), *EDGE_CASE_TEXTS]
        ),
    )
    toxic, duplicate, *non_toxic = (
        row[0] for row in eval_df.select(model.assess(F.col("text"))).collect()
    )
    assert (
        toxic == duplicate
        and toxic.score > 0.9
        and {"buffoon$", "wretch$"} <= set(toxic.terms)
    )
    nearest = max(toxic.neighbours, key=lambda neighbour: neighbour.cosine)
    assert nearest == toxic.neighbours[0] and nearest.toxic == 1
    assert "buffoon" in rows[nearest.doc_id][1] and "wretch" in rows[nearest.doc_id][1]
    assert all(0 <= prediction.score < 0.1 for prediction in non_toxic)


@pytest.mark.parametrize(
    ("rows", "score"), [([], 0.5), ([(1, "a", 0), (2, None, 0)], 0.25)]
)
def test_toxicity_falls_back_to_prior_when_a_class_is_missing(table, rows, score):
    model = fit_toxicity_model(table(EXAMPLE_SCHEMA, *rows), table(EXAMPLE_SCHEMA))
    scored_df = table("text string", ("any",)).select(
        model.assess(F.col("text"))["score"]
    )
    assert scored_df.first()[0] == pytest.approx(score, abs=1e-4)


def test_count_terms_counts_words_and_prefixes():
    result = count_terms(pa.array(["Ábcd,ab ÁBCD", "…"]))
    counts = dict(
        zip(
            result.vocabulary.take(result.terms).to_pylist(), result.counts, strict=True
        )
    )
    assert counts == {"ábcd$": 2, "ábcd": 2, "ábc": 2, "ab$": 1}
    assert result.other_words.tolist() == [0, 1]


def test_duplicate_examples_do_not_dominate_term_selection():
    duplicate_entries = [(row, term) for row in range(500) for term in range(100)]
    # Each term of the duplicated example also occurs in a few negative examples.
    negative_entries = [
        (600 + term * 3 + n, term) for term in range(100) for n in range(3)
    ]
    rows, terms = np.array(
        [
            *duplicate_entries,
            *negative_entries,
            *[(row, 100) for row in range(500, 520)],
        ]
    ).T
    assert 100 in select_terms(
        rows, terms, (np.arange(5000) < 520).astype(int), 0.1, 20
    )


def test_block_max_search_is_exact_and_skips_blocks(monkeypatch):
    rng = np.random.default_rng(3)
    dense = rng.integers(1, 4, (3000, 30)) * (rng.random((3000, 30)) < 0.1)
    dense = np.array(sorted(dense.tolist()))
    dense[:64, 0] = 50
    index = BlockMaxIndex(*np.nonzero(dense), dense[dense > 0].astype(float), 30)
    for query in dense[::60]:
        dot_products = dense @ query
        expected = [
            i for i in np.argsort(-dot_products, kind="stable")[:10] if dot_products[i]
        ]
        actual, scores = index.search(
            np.flatnonzero(query), query[query > 0].astype(float), 10
        )
        assert (
            actual.tolist() == expected
            and scores.tolist() == dot_products[expected].tolist()
        )

    scanned_blocks = []
    original_products = index._products
    monkeypatch.setattr(
        index,
        "_products",
        lambda *args: scanned_blocks.extend(args[2]) or original_products(*args),
    )
    index.search(np.array([0, 29]), np.ones(2), 10)
    assert len(scanned_blocks) < index.n_blocks / 10
