"""Corpus pipeline from raw documents to token ids: filter, deduplicate, mix and tokenize.

Each stage is a function of ``(spark, docs, sf_dir)`` and receives the full output of the previous
stage. The classifiers are trained on the labelled documents in ``sf_dir``, since earlier stages
filter out examples that later ones need for training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sideline.llm.minhash import drop_near_duplicates
from sideline.llm.mixing import MixtureConfig, mix_sources
from sideline.llm.pieces import encode_pieces, load_piece_model
from sideline.llm.quality import fit_quality_model
from sideline.llm.queries import (
    QUALITY_THRESHOLD,
    TOXICITY_THRESHOLD,
    load_training_examples,
)
from sideline.llm.toxicity import fit_toxicity_model
from sideline.runtime import stored
from sideline.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose quality score meets the threshold."""
    model = fit_quality_model(load_training_examples(spark, sf_dir, "quality"))
    return docs.filter(model.score(F.col("text")) >= QUALITY_THRESHOLD)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose toxicity score is below the threshold."""
    model = fit_toxicity_model(load_training_examples(spark, sf_dir, "toxic"), docs)
    return docs.filter(model.assess(F.col("text"))["score"] < TOXICITY_THRESHOLD)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def even_out_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, preserving the total token count."""
    return mix_sources(docs, MixtureConfig(), annotate=False)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each document's text with ``token_ids`` and ``n_tokens``."""
    encoded_df = encode_pieces(docs, load_piece_model()).drop("text")
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("bigint"))


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_copy),
    ("mixing", even_out_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
