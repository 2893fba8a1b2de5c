"""k-nearest-neighbour toxicity classifier using exact TF-IDF cosine similarity.

Each text is a vector over the terms that predict the label, plus one dimension for all
out-of-vocabulary (OOV) words, which distinguishes one match in a long text from several in a short
one. The nearest labelled examples vote with inverse-distance weights, and Platt scaling fitted on
leave-one-out votes converts the vote to a probability.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from sideline.llm.arrays import to_list_array, lengths_to_offsets
from sideline.llm.block_max import BlockMaxIndex
from sideline.llm.term_selection import find_candidate_terms, select_terms
from sideline.llm.terms import TERM_CHUNK_BYTES, count_terms
from sideline.llm.words import make_text_udf
from sideline.runtime import stored

CANDIDATES_PER_TERM = 16
N_EVIDENCE = 3
# Added to every distance so that an exact match gets a large but finite weight.
MIN_DISTANCE = 0.05
_TERM_COUNTS_TYPE = "struct<terms: array<int>, counts: array<int>>"
_PREDICTION_TYPE = pa.struct(
    {
        "score": pa.float64(),
        "terms": pa.list_(pa.string()),
        "neighbours": pa.list_(
            pa.struct(
                {"doc_id": pa.int64(), "cosine": pa.float64(), "toxic": pa.float64()}
            )
        ),
    }
)


@dataclass(frozen=True)
class Vocabulary:
    """Bag-of-words vectorizer. The last term id is reserved for out-of-vocabulary words."""

    terms: list[str]

    def bags(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's sorted term ids (``terms``) and their ``counts``."""
        term_counts = count_terms(texts, pa.array(self.terms, pa.string()))
        sizes = np.bincount(term_counts.rows, minlength=len(texts))
        ends = lengths_to_offsets(sizes)[1:]
        # Add one to the OOV count so that an empty text still has a non-zero vector.
        term_ids = np.insert(term_counts.terms, ends, len(self.terms))
        counts = np.insert(term_counts.counts, ends, term_counts.other_words + 1)
        # OOV-only vectors have the same direction regardless of count, so fix the count at 1.
        counts[(ends + np.arange(len(texts)))[sizes == 0]] = 1
        list_arrays = [
            to_list_array(values.astype(np.int32), sizes + 1)
            for values in (term_ids, counts)
        ]
        return pa.StructArray.from_arrays(list_arrays, ["terms", "counts"])


@dataclass(frozen=True)
class ToxicityModel:
    """k-NN model over an index of deduplicated example vectors and their label counts."""

    vocabulary: Vocabulary
    idf: np.ndarray
    index: BlockMaxIndex
    doc_ids: list[int | None]
    n_examples: np.ndarray
    n_toxic: np.ndarray
    k: int
    calibration: tuple[float, float] = (0.0, 0.0)

    def assess(self, text: Column) -> Column:
        """Return a struct column with the full text's toxicity ``score`` and supporting evidence.

        The evidence is the matched ``terms`` and the nearest ``neighbours``, each with an example
        ``doc_id``, its ``cosine`` similarity and the ``toxic`` fraction of examples with the same
        vector. Null and empty texts score the same as any text with no matched terms. Identical
        texts get identical results.
        """
        return make_text_udf(
            self._assess, from_arrow_type(_PREDICTION_TYPE), TERM_CHUNK_BYTES
        )(text)

    def neighbours(
        self, terms: list[int], counts: list[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``k + 1`` nearest vectors and their cosines. The extra is for leave-one-out."""
        term_ids = np.array(terms)
        weights = _compute_normalized_tfidf(
            self.idf[term_ids], np.array(counts), np.zeros_like(term_ids)
        )
        return self.index.search(term_ids, weights, self.k + 1)

    def vote(
        self,
        neighbour_ids: np.ndarray,
        cosines: np.ndarray,
        held_out_label: int | None = None,
    ) -> float:
        """Return the distance-weighted toxic fraction of the ``k`` nearest examples.

        Examples with the same vector share their slots in the top ``k`` equally. If
        ``held_out_label`` is given, one example with that label is excluded from the nearest vector.
        """
        n_examples = self.n_examples[neighbour_ids]
        n_toxic = self.n_toxic[neighbour_ids]
        if held_out_label is not None:
            n_examples[0] -= 1
            n_toxic[0] = np.clip(n_toxic[0] - held_out_label, 0, n_examples[0])
        n_votes = np.diff(np.minimum(lengths_to_offsets(n_examples), self.k))
        weights = n_votes / (1 - cosines + MIN_DISTANCE)
        return float(
            weights @ (n_toxic / np.maximum(n_examples, 1)) / max(weights.sum(), 1e-12)
        )

    def _assess(self, texts: pa.Array) -> pa.Array:
        bags = [
            tuple(map(tuple, bag.values()))
            for bag in self.vocabulary.bags(texts).to_pylist()
        ]
        predictions = {bag: self._verdict(*bag) for bag in set(bags)}
        return pa.array([predictions[bag] for bag in bags], _PREDICTION_TYPE)

    def _verdict(self, terms: list[int], counts: list[int]) -> tuple:
        neighbour_ids, cosines = self.neighbours(terms, counts)
        slope, intercept = self.calibration
        score = 1 / (1 + np.exp(-slope * self.vote(neighbour_ids, cosines) - intercept))
        top_neighbours = [
            (
                self.doc_ids[vector_id],
                min(cosine, 1.0),
                self.n_toxic[vector_id] / self.n_examples[vector_id],
            )
            for vector_id, cosine in zip(
                neighbour_ids[:N_EVIDENCE], cosines, strict=False
            )
        ]
        return (
            score,
            [self.vocabulary.terms[term_id] for term_id in terms[:-1]],
            top_neighbours,
        )


def fit_toxicity_model(
    examples_df: DataFrame,
    corpus_df: DataFrame,
    k: int = 15,
    max_examples: int = 50_000,
    max_postings: int = 4_000_000,
    max_terms: int = 512,
) -> ToxicityModel:
    """Fit on ``examples_df`` (``doc_id``, ``text``, ``label``) with IDF from ``corpus_df.text``.

    Document frequencies are computed over the whole corpus. The classifier is trained on rows
    labelled 0 or 1, sampled by a hash of their ids. The sample is capped at ``max_examples`` ids
    and ``max_postings`` total postings, which bounds the size of the index sent to every task.
    Duplicate rows each count. Unless both labels are present, every text gets the same score.
    """
    sample_df = stored(_sample_examples(examples_df, max_examples))
    n_rows, n_toxic = sample_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    prior = (n_toxic + 1) / (n_rows + 2)

    candidates = Vocabulary(
        find_candidate_terms(sample_df, prior, CANDIDATES_PER_TERM * max_terms)
    )
    bags = (
        _vectorize_within_budget(sample_df, candidates, max_postings)
        .select("label", "terms")
        .toArrow()
    )
    selected_ids = select_terms(
        *_flatten_postings(bags["terms"]), bags["label"].to_numpy(), prior, max_terms
    )
    vocabulary = Vocabulary([candidates.terms[term_id] for term_id in selected_ids])

    vectors_df = stored(
        _vectorize_within_budget(sample_df, vocabulary, max_postings)
        .groupBy("terms", "counts")
        .agg(
            F.min("doc_id").alias("id"),
            F.count("*").alias("n"),
            F.sum("label").alias("toxic"),
        )
    )
    # Sort so that vectors with the same terms share blocks, which keeps block-max bounds tight.
    vectors = vectors_df.orderBy("terms", "counts").toArrow()
    idf = _compute_idf(corpus_df, vocabulary)
    (rows, term_ids), (_, counts) = _flatten_postings(
        vectors["terms"]
    ), _flatten_postings(vectors["counts"])
    index = BlockMaxIndex(
        rows, term_ids, _compute_normalized_tfidf(idf[term_ids], counts, rows), len(idf)
    )
    vector_metadata = (
        vectors["id"].to_pylist(),
        vectors["n"].to_numpy(),
        vectors["toxic"].to_numpy(),
    )
    model = ToxicityModel(vocabulary, idf, index, *vector_metadata, k)
    return replace(
        model,
        calibration=_fit_platt_scaling(
            *_compute_leave_one_out_votes(model, vectors_df)
        ),
    )


def _sample_examples(examples_df: DataFrame, max_examples: int) -> DataFrame:
    """Sample the examples with the smallest id hashes, finding the cutoff without reading text."""
    labelled_df = examples_df.selectExpr(
        "bigint(doc_id)",
        "string(text)",
        "try_cast(label AS int) label",
        "xxhash64(doc_id) draw",
    ).where("label IN (0, 1)")
    cutoff = (
        labelled_df.select("draw")
        .orderBy("draw")
        .limit(max_examples)
        .agg(F.max("draw"))
        .first()[0]
    )
    return labelled_df.where(F.col("draw") <= F.lit(cutoff))


def _vectorize_within_budget(
    sample_df: DataFrame, vocabulary: Vocabulary, max_postings: int
) -> DataFrame:
    bag = make_text_udf(vocabulary.bags, _TERM_COUNTS_TYPE, TERM_CHUNK_BYTES)(
        F.col("text")
    )
    bags_df = stored(
        sample_df.withColumn("bag", bag).select("doc_id", "label", "draw", "bag.*")
    )
    posting_counts = (
        bags_df.groupBy("draw").agg(F.sum(F.size("terms"))).toArrow().sort_by("draw")
    )
    n_within_budget = np.cumsum(posting_counts[1].to_numpy()).searchsorted(
        max_postings, side="right"
    )
    return bags_df.where(
        F.col("draw") <= F.lit(pc.max(posting_counts["draw"][:n_within_budget]).as_py())
    )


def _flatten_postings(list_column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    combined = list_column.combine_chunks()
    return pc.list_parent_indices(combined).to_numpy(), combined.flatten().to_numpy()


def _compute_normalized_tfidf(
    idf: np.ndarray, counts: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Compute sublinear TF-IDF weights, L2-normalized per row."""
    weights = (1 + np.log(counts)) * idf
    return weights / np.sqrt(np.bincount(rows, weights**2))[rows]


def _compute_idf(corpus_df: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    term_ids = make_text_udf(vocabulary.bags, _TERM_COUNTS_TYPE, TERM_CHUNK_BYTES)(
        F.col("text")
    )["terms"]
    doc_counts_df = (
        corpus_df.select(F.explode(term_ids).alias("term")).groupBy("term").count()
    )
    doc_frequencies = np.zeros(len(vocabulary.terms) + 1)
    for term_id, frequency in doc_counts_df.collect():
        doc_frequencies[term_id] = frequency
    # Every bag contains the OOV term (the last id), so its frequency is the document count.
    return 1 + np.log((1 + doc_frequencies[-1]) / (1 + doc_frequencies))


def _compute_leave_one_out_votes(
    model: ToxicityModel, vectors_df: DataFrame
) -> list[np.ndarray]:
    """Return the leave-one-out vote, label and example count for each (vector, label) pair."""
    schema = pa.schema({"vote": pa.float64(), "label": pa.int64(), "n": pa.int64()})

    def compute_votes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = []
            for vector in batch.to_pylist():
                neighbours = model.neighbours(vector["terms"], vector["counts"])
                for label, n in enumerate(
                    [vector["n"] - vector["toxic"], vector["toxic"]]
                ):
                    if n:
                        records.append(
                            {
                                "vote": model.vote(*neighbours, label),
                                "label": label,
                                "n": n,
                            }
                        )
            yield pa.RecordBatch.from_pylist(records, schema)

    table = vectors_df.mapInArrow(compute_votes, from_arrow_schema(schema)).toArrow()
    return [values.to_numpy() for values in table.sort_by("vote").columns]


def _fit_platt_scaling(
    votes: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept. Smoothed targets keep both finite."""
    n_toxic = counts @ labels
    n_clean = counts @ (1 - labels)
    targets = np.where(labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    features = np.column_stack([votes, np.ones(len(votes))])
    params = np.zeros(2)
    ridge = 1e-6 * np.eye(2)
    for _ in range(200):
        probs = 1 / (1 + np.exp(-features @ params))
        hessian = (features.T * (counts * probs * (1 - probs))) @ features + ridge
        step = np.linalg.solve(
            hessian, features.T @ (counts * (targets - probs)) - ridge @ params
        )
        params += step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-7:
            return float(params[0]), float(params[1])
    raise RuntimeError("The calibration did not converge.")
