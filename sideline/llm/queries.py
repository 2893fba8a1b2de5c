"""Named corpus queries, each applying an operator to a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sideline.llm.embedding_dedup import find_near_duplicate_vectors
from sideline.llm.html_text import extract_main_text
from sideline.llm.minhash import near_duplicates
from sideline.llm.mixing import MixtureConfig, mix_sources
from sideline.llm.multi_index import (
    estimate_search_budget,
    build_multi_index,
    find_nearest_neighbours,
)
from sideline.llm.pieces import decode_pieces, encode_pieces, load_piece_model
from sideline.llm.quality import fit_quality_model
from sideline.llm.toxicity import fit_toxicity_model
from sideline.operators.joins import broadcast_if_small
from sideline.runtime import spread
from sideline.sources.tables import read_table

CLASSIFIER_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
QUERY_STRIDE = 20
N_NEIGHBOURS = 20
DUPLICATE_COSINE_THRESHOLD = 0.93


def held_out(n_folds: int) -> Column:
    """Return whether a document is in the one fold of ``n_folds`` held out from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds == 0).alias("held_out")


def load_training_examples(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Load ``doc_id``, ``text`` and ``label`` for the labelled documents that are not held out."""
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(F.col(label_col).isNotNull() & ~held_out(CLASSIFIER_FOLDS))
        .select("doc_id", F.col(label_col).alias("label"))
    )
    return _load_texts(spark, data_dir).join(broadcast_if_small(labels), "doc_id")


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a mixture the same size as the corpus, with near-uniform source weights."""
    return mix_sources(read_table(spark, data_dir, "documents"), MixtureConfig())


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, along with its length in code points."""
    pages = spread(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return extract_main_text(pages).select("page_id", "url", "text", n_chars)


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document and check whether decoding reproduces the original text."""
    model = load_piece_model()
    encoded = encode_pieces(_load_texts(spark, data_dir), model)
    return decode_pieces(encoded, model, output_col="decoded").select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and its predicted label."""
    model = fit_quality_model(load_training_examples(spark, data_dir, "quality"))
    scored = _load_texts(spark, data_dir).withColumn(
        "score", model.score(F.col("text"))
    )
    return scored.select(
        "doc_id", held_out(CLASSIFIER_FOLDS), "score", _predict_label(QUALITY_THRESHOLD)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, with the terms and examples that explain it."""
    texts = _load_texts(spark, data_dir)
    model = fit_toxicity_model(load_training_examples(spark, data_dir, "toxic"), texts)
    scored = texts.select("doc_id", model.assess(F.col("text")).alias("verdict"))
    return scored.select("doc_id", "verdict.*").select(
        "doc_id",
        held_out(CLASSIFIER_FOLDS),
        "score",
        _predict_label(TOXICITY_THRESHOLD),
        "terms",
        "neighbours",
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents and flag the one to keep in each cluster."""
    return near_duplicates(_load_texts(spark, data_dir))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    index = build_multi_index(embeddings)
    budget = estimate_search_budget(index, queries, N_NEIGHBOURS)
    return find_nearest_neighbours(index, queries, N_NEIGHBOURS, budget)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings per label and flag the one to keep in each cluster."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_near_duplicate_vectors(
        embeddings, DUPLICATE_COSINE_THRESHOLD, group_col="label"
    )


def _load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def _predict_label(threshold: float) -> Column:
    return (F.col("score") >= threshold).cast("int").alias("predicted")
