"""Text quality classifier using regularised quadratic discriminant analysis (Friedman, 1989).

Each class is modelled as a Gaussian over twelve text features. Fitting needs only per-class
counts, sums and sums of products, so it takes a single pass over all labelled rows.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from sideline.functions.columns import column
from sideline.llm.arrays import (
    combine_hashes,
    count_pairs,
    to_list_array,
    find_run_starts,
)
from sideline.llm.words import TokenizedTexts, iter_text_chunks, make_text_udf

FEATURE_NAMES = (
    "words",
    "word_length",
    "words_per_line",
    "capitals",
    "digits",
    "stops",
    "symbols",
    "short_words",
    "words_without_letters",
    "repeated_words",
    "doubled_words",
    "repeated_triples",
)
SHORT_WORD_LETTERS = 3
# Smoothing term added to ratio denominators to avoid extreme values for very short texts.
PRIOR_COUNT = 2
_LETTER, _CAPITAL, _DIGIT, _STOP, _SYMBOL, _CONTINUATION = range(6)
_BYTE_CLASSES = np.full(256, _LETTER)
_BYTE_CLASSES[:128] = _SYMBOL
_BYTE_CLASSES[128:192] = _CONTINUATION
_BYTE_CLASSES[list(string.ascii_lowercase.encode())] = _LETTER
_BYTE_CLASSES[list(string.ascii_uppercase.encode())] = _CAPITAL
_BYTE_CLASSES[list(string.digits.encode())] = _DIGIT
_BYTE_CLASSES[list(b".,")] = _STOP


def compute_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURE_NAMES`` per text: log-scaled sizes and square roots of ratios."""
    words = TokenizedTexts.of(texts)
    n_words = words.counts()
    rows, codes, term_counts = count_pairs(words.rows, words.codes)

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return np.bincount(rows, term_counts * word_values[codes], len(texts))

    class_counts = _count_character_classes(words.distinct)
    n_letters = class_counts[:, _LETTER] + class_counts[:, _CAPITAL]
    n_chars = sum_per_text(class_counts[:, :_CONTINUATION].sum(axis=1))
    n_lines = np.array(
        [text.count(b"\n") + 1 for text in texts.cast(pa.binary()).to_pylist()]
    )
    char_counts = [
        sum_per_text(class_counts[:, char_class])
        for char_class in (_CAPITAL, _DIGIT, _STOP, _SYMBOL)
    ]
    word_counts = [
        sum_per_text((n_letters > 0) & (n_letters <= SHORT_WORD_LETTERS)),
        sum_per_text(n_letters == 0),
        n_words - np.bincount(rows, minlength=len(texts)),
        n_words
        - np.bincount(
            words.rows[find_run_starts(words.rows, words.codes)], None, len(texts)
        ),
        _count_repeated_trigrams(words),
    ]
    return np.column_stack(
        [
            *np.log1p([n_words, n_chars / np.maximum(n_words, 1), n_words / n_lines]),
            *np.sqrt(char_counts / (n_chars + PRIOR_COUNT)),
            *np.sqrt(word_counts / (n_words + PRIOR_COUNT)),
        ]
    )


def _count_character_classes(words: pa.Array) -> np.ndarray:
    content = pc.binary_join(to_list_array(words.cast(pa.binary()), [len(words)]), b"")[
        0
    ].as_py()
    n_classes = _CONTINUATION + 1
    flat_indices = np.repeat(
        np.arange(len(words)) * n_classes, pc.binary_length(words).to_numpy()
    )
    flat_indices += _BYTE_CLASSES[np.frombuffer(content, np.uint8)]
    return np.bincount(flat_indices, minlength=len(words) * n_classes).reshape(
        -1, n_classes
    )


def _count_repeated_trigrams(words: TokenizedTexts) -> np.ndarray:
    """Count the word trigrams in each text that already occurred at least twice in that text."""
    codes = words.codes.astype(np.uint64)
    in_same_text = words.rows[:-2] == words.rows[2:]
    trigram_hashes = combine_hashes(combine_hashes(codes[:-2], codes[1:-1]), codes[2:])[
        in_same_text
    ]
    keys = np.sort(
        words.rows[2:][in_same_text].astype(np.uint64) << 44 | trigram_hashes >> 20
    )
    repeated_keys = keys[2:][keys[2:] == keys[:-2]]
    return np.bincount((repeated_keys >> 44).astype(np.int64), minlength=words.n_texts)


@dataclass(frozen=True)
class ClassDensity:
    """A class's log prior and Gaussian, with the covariance stored as its inverse Cholesky factor."""

    mean: np.ndarray
    whitening: np.ndarray
    log_prior: float

    def log_joint(self, features: np.ndarray) -> np.ndarray:
        """Return each row's log joint probability, up to a constant shared by all classes."""
        # Unlike a BLAS product, einsum gives bit-identical results at any position in a batch.
        whitened = np.einsum("nj,kj->nk", features - self.mean, self.whitening)
        mahalanobis = (whitened**2).sum(axis=1)
        return self.log_prior + np.log(np.diag(self.whitening)).sum() - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    """Class densities for low-quality (label 0) and high-quality (label 1) documents."""

    poor: ClassDensity
    good: ClassDensity

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is high quality. Null is scored as empty."""
        return make_text_udf(self._score, "double")(text)

    def _score(self, texts: pa.Array) -> pa.Array:
        features = compute_text_features(texts)
        log_odds = self.good.log_joint(features) - self.poor.log_joint(features)
        return pa.array(np.exp(-np.logaddexp(0, -log_odds)))


def fit_quality_model(
    examples: DataFrame,
    label_col: str = "label",
    text_col: str = "text",
    pooling: float = 0.3,
    shrinkage: float = 0.1,
) -> QualityModel:
    """Fit the classifier on all rows labelled 0 or 1, without deduplicating them.

    Each class covariance is shrunk towards the pooled covariance by ``pooling``, then towards the
    diagonal of overall variances by ``shrinkage``. If either class has no rows, every text scores
    the smoothed prior of the positive class, which is 0.5 for empty input.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError("pooling must lie in [0, 1] and shrinkage in (0, 1].")
    labelled = examples.select(
        column(label_col).try_cast("int").alias("label"),
        column(text_col).cast("string").alias("text"),
    ).filter("label IN (0, 1)")
    moment_sums = (
        labelled.mapInArrow(_compute_class_moments, "cell bigint, total double")
        .groupBy("cell")
        .sum("total")
    )
    moments = np.zeros((2, len(FEATURE_NAMES) + 1, len(FEATURE_NAMES) + 1))
    for flat_index, total in moment_sums.collect():
        moments.flat[flat_index] = total
    return QualityModel(*_fit_class_densities(moments, pooling, shrinkage))


def _compute_class_moments(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Accumulate the per-class Gram matrix of the features, with a leading column of ones."""
    moments = np.zeros((2, len(FEATURE_NAMES) + 1, len(FEATURE_NAMES) + 1))
    for chunk, texts in iter_text_chunks(batches):
        design_matrix = np.column_stack(
            [np.ones(len(texts)), compute_text_features(texts)]
        )
        for label in (0, 1):
            class_rows = design_matrix[chunk["label"].to_numpy() == label]
            moments[label] += class_rows.T @ class_rows
    yield pa.record_batch({"cell": np.arange(moments.size), "total": moments.ravel()})


def _fit_class_densities(
    moments: np.ndarray, pooling: float, shrinkage: float
) -> list[ClassDensity]:
    def fit_gaussian(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        scaled = sums / max(sums[0, 0], 1)
        return scaled[0, 1:], scaled[1:, 1:] - np.outer(scaled[0, 1:], scaled[0, 1:])

    counts = moments[:, 0, 0]
    priors = (counts + 1) / (counts.sum() + 2)
    overall_params = fit_gaussian(moments.sum(axis=0))
    class_params = [
        fit_gaussian(sums) if counts.all() else overall_params for sums in moments
    ]
    pooled_cov = sum(
        prior * class_cov
        for prior, (_, class_cov) in zip(priors, class_params, strict=True)
    )
    # The variance floor stops a feature that was constant in training from dominating the score.
    diagonal_cov = np.diag(np.maximum(np.diag(overall_params[1]), 1e-3))
    densities = []
    for prior, (mean, class_cov) in zip(priors, class_params, strict=True):
        blended_cov = (1 - pooling) * class_cov + pooling * pooled_cov
        cholesky_factor = np.linalg.cholesky(
            (1 - shrinkage) * blended_cov + shrinkage * diagonal_cov
        )
        densities.append(
            ClassDensity(mean, np.linalg.inv(cholesky_factor), float(np.log(prior)))
        )
    return densities
