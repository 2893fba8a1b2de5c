"""Scoring jobs for whole tables and for individual JSON requests."""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sideline.injuries import REQUEST_SCHEMA
from sideline.ml.store import require_trained
from sideline.sources.json_records import parse_records
from sideline.sources.versions import DraftVersion, Version, VersionedFolder


def score_table(model: Transformer, df: DataFrame, output_dir: str) -> Version:
    """Publish every row with its predictions as ``scores``. Raises if the model is untrained."""
    require_trained(model)
    with VersionedFolder(df.sparkSession, output_dir).publish() as draft:
        draft.write("scores", model.transform(df))
    return draft


def score_requests(model: Transformer, requests: DataFrame, output_dir: str) -> Version:
    """Append new requests to ``results`` or ``quarantine``, deduplicating by ``request_id``."""
    require_trained(model)
    with VersionedFolder(requests.sparkSession, output_dir).publish(
        inherit=True
    ) as draft:
        new_requests_df = requests.dropDuplicates(["request_id"])
        if draft.parts:
            scored_ids_df, rejected_ids_df = (
                draft.table(name).select("request_id")
                for name in ("results", "quarantine")
            )
            new_requests_df = new_requests_df.join(
                scored_ids_df.union(rejected_ids_df), "request_id", "left_anti"
            )
        append_answers(model, draft, new_requests_df)
    return draft


def append_answers(
    model: Transformer, draft: DraftVersion, requests: DataFrame
) -> None:
    """Append results for valid requests, and quarantine the rest with their ``reject_reason``."""
    is_rejected = F.isnotnull("reject_reason")
    scored_df = model.transform(parse_records(requests, REQUEST_SCHEMA))
    columns_by_table = {
        "results": [
            name
            for name in scored_df.columns
            if name not in ("payload", "reject_reason")
        ],
        "quarantine": [*requests.columns, "reject_reason"],
    }
    output_df = scored_df.withColumn("payload", F.when(is_rejected, F.col("payload")))
    draft.route(
        output_df,
        F.when(is_rejected, "quarantine").otherwise("results"),
        columns_by_table,
        append=True,
    )
