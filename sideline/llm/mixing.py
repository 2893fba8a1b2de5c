"""Temperature sampling to rebalance the sources of a corpus within a token budget.

A source with a fraction ``p`` of the tokens gets a weight proportional to ``p ** exponent``. An
exponent of 1 preserves the original distribution and 0 makes it uniform. Each source is then read
in shuffled blocks, over as many epochs as needed, until its share of the budget is used up.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sideline.functions.columns import column
from sideline.llm.words import WORD_PATTERN
from sideline.operators.joins import broadcast_if_small, join_lookup
from sideline.operators.ordering import with_running_totals
from sideline.runtime import stored

BISECTION_STEPS = 60
_TOLERANCE = 1e-12


@dataclass(frozen=True)
class MixtureConfig:
    """Targets and limits for a data mixture.

    ``entropy`` is the target entropy of the weights as a fraction of the maximum, so 1 means
    uniform weights. No source is read more than ``max_epochs`` times; this limit takes precedence
    over ``entropy``. ``budget`` is the number of tokens to sample and defaults to the corpus size.
    """

    entropy: float = 0.999
    max_epochs: float = 2.0
    budget: int | None = None

    def __post_init__(self) -> None:
        if not 0 <= self.entropy <= 1 or self.max_epochs <= 0 or (self.budget or 0) < 0:
            raise ValueError(f"{self} is out of range.")


def solve_exponent(
    sizes: np.ndarray, n_sources: np.ndarray, config: MixtureConfig
) -> float:
    """Solve for the exponent, given that ``n_sources[i]`` sources have ``sizes[i]`` tokens each.

    Entropy and repetition both decrease as the exponent grows, so each bound is found by bisection.
    """
    total_tokens = sizes @ n_sources
    budget = total_tokens if config.budget is None else config.budget
    if budget > config.max_epochs * total_tokens:
        raise ValueError(
            f"{total_tokens:.0f} tokens cannot fill {config} within its epochs."
        )

    def compute_weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (sizes**exponent @ n_sources)

    def meets_entropy_target(exponent: float) -> bool:
        entropy = (
            -(compute_weights(exponent) * np.log(compute_weights(exponent))) @ n_sources
        )
        return entropy >= config.entropy * np.log(n_sources.sum()) - _TOLERANCE

    def meets_epoch_limit(exponent: float) -> bool:
        return (
            budget * compute_weights(exponent) / sizes
        ).max() <= config.max_epochs + _TOLERANCE

    return max(
        _bisect_nearest_feasible(meets_entropy_target, 1.0, 0.0),
        _bisect_nearest_feasible(meets_epoch_limit, 0.0, 1.0),
    )


def _bisect_nearest_feasible(
    is_feasible: Callable[[float], bool], target: float, feasible: float
) -> float:
    """Return the value nearest ``target`` satisfying ``is_feasible``, which holds at ``feasible``."""
    if is_feasible(target):
        return target
    for _ in range(BISECTION_STEPS):
        midpoint = (target + feasible) / 2
        target, feasible = (
            (target, midpoint) if is_feasible(midpoint) else (midpoint, feasible)
        )
    return feasible


def compute_source_weights(sources: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add ``exponent``, ``weight`` and ``budget`` to a table of per-source ``tokens`` counts.

    Only distinct source sizes are collected to the driver: fewer than ``sqrt(2 * n)`` for n tokens.
    """
    histogram = sources.groupBy("tokens").count().toArrow().sort_by("tokens")
    sizes, n_sources = (values.to_numpy().astype(float) for values in histogram.columns)
    exponent = solve_exponent(sizes, n_sources, config) if len(sizes) else 1.0
    budget = float(sizes @ n_sources) if config.budget is None else config.budget
    weight = F.pow("tokens", exponent) / float(sizes**exponent @ n_sources)
    return sources.withColumns(
        {
            "exponent": F.lit(exponent),
            "weight": weight,
            "budget": F.round(weight * budget).cast("bigint"),
        }
    )


def mix_sources(
    documents: DataFrame,
    config: MixtureConfig,
    token_count: Column | None = None,
    id_col: str = "doc_id",
    source_col: str = "source",
    rows_per_block: int = 64,
    seed: int = 0,
    annotate: bool = True,
) -> DataFrame:
    """Sample a mixture with one row per occurrence of a document, keeping all of its columns.

    ``token_count`` is a document's size, by default the word count of ``text`` plus an end token;
    nulls and values below 1 count as 1. ``annotate`` adds or overwrites these columns:

    - ``n_tokens``, and ``weight``: the fraction of the budget allocated to the document's source.
    - ``epoch``: the number of times the document was sampled before.
    - ``progress``: the fraction of the source's budget used through this row, in (0, 1]. Sorting by
      it gives a training order that interleaves the sources in their target proportions.

    A source stops at the first document that would exceed its budget, so the shortfall is smaller
    than that document. Null is a regular source, duplicate rows are separate documents, and empty
    input gives an empty result. The result depends on ``seed``, not on partitioning.
    """
    if token_count is None:
        token_count = F.regexp_count("text", F.lit(WORD_PATTERN)) + 1
    keyed_docs = documents.select(
        F.struct("*").alias("row"),
        F.xxhash64(column(source_col)).alias("source"),
        F.xxhash64(column(id_col), F.lit(seed)).alias("draw"),
        F.greatest(token_count, F.lit(1)).cast("bigint").alias("n_tokens"),
    )
    doc_sizes = stored(keyed_docs.drop("row"))
    source_totals = doc_sizes.groupBy("source").agg(
        F.sum("n_tokens").alias("tokens"),
        F.ceil(F.count("*") / rows_per_block).alias("n_blocks"),
    )
    source_weights = compute_source_weights(stored(source_totals), config)

    def assign_blocks(df: DataFrame) -> DataFrame:
        weighted = join_lookup(df, source_weights, ["source"], ["draw"])
        return weighted.withColumn("block", F.pmod("draw", "n_blocks"))

    # Each window partition holds about rows_per_block documents, regardless of source size.
    block_window = Window.partitionBy("source", "block").orderBy("draw", "n_tokens")
    running_total = F.sum("n_tokens").over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    sampled = (
        assign_blocks(keyed_docs)
        .withColumn("in_block", running_total)
        .join(
            broadcast_if_small(_build_block_schedule(assign_blocks(doc_sizes), seed)),
            ["source", "block"],
        )
        .withColumn("spent", F.col("block_start") + F.col("in_block"))
        .filter("spent <= budget")
        .withColumn("progress", F.col("spent") / F.col("budget"))
    )
    annotation_cols = ["n_tokens", "weight", "epoch", "progress"] if annotate else []
    passthrough_cols = [
        name for name in documents.columns if name.lower() not in annotation_cols
    ]
    return sampled.select(
        *[F.col("row")[name].alias(name) for name in passthrough_cols], *annotation_cols
    )


def _build_block_schedule(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Compute each block's start offset in its source's token stream, per epoch within budget."""
    blocks = doc_sizes.groupBy("source", "block", "tokens", "budget").agg(
        F.sum("n_tokens").alias("size")
    )
    epochs = F.sequence(F.lit(0), F.expr("int(greatest(budget - 1, 0) div tokens)"))
    block_epochs = stored(blocks.withColumn("epoch", F.explode(epochs)))
    random_order = [F.xxhash64("source", "block", "epoch", F.lit(seed)), F.col("block")]
    block_offsets = with_running_totals(
        block_epochs, ["source", "epoch"], random_order, ["size"]
    )
    return stored(
        block_offsets.withColumn("block_start", F.expr("epoch * tokens + size_before"))
        .filter("block_start < budget")
        .select("source", "block", "epoch", "block_start")
    )
