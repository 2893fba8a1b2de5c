"""Streaming inference for prediction requests."""

from __future__ import annotations

from functools import partial

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from sideline.jobs.scoring import append_answers
from sideline.ml.store import require_trained
from sideline.streaming.delivery import deduplicate_stream, publish_batches


def score_request_stream(
    model: Transformer, requests: DataFrame, output_dir: str
) -> DataStreamWriter:
    """Deduplicate requests by ``request_id``, score them and append them to ``results``.

    Malformed requests are appended to ``quarantine`` instead.
    """
    require_trained(model)
    return publish_batches(
        deduplicate_stream(requests, "request_id"),
        output_dir,
        partial(append_answers, model),
    )
