"""Backfills that run each streaming job over a full stored table in several micro-batches.

Each function returns the job's published output after all input has been processed.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from sideline.injuries import (
    INGEST_SCHEMA,
    KEY_COLUMN,
    UNIT_COLUMNS,
    parse_unit_columns,
)
from sideline.plans.cleaning import get_or_create_revised_table
from sideline.plans.files import replace_path_with_file_id, unpack_dataset
from sideline.plans.stored_model import answer_columns, request_model
from sideline.runtime import new_run_folder
from sideline.sources.csv_checks import DatasetError
from sideline.sources.tables import read_table
from sideline.sources.versions import VersionedFolder
from sideline.streaming.delivery import BACKFILL_BATCHES, backfill, run_available_now
from sideline.streaming.ingest import (
    FILES_PER_BATCH,
    ingest_csv_stream,
    merge_revision_stream,
)
from sideline.streaming.monitors import monitor_quality, track_kpis
from sideline.streaming.scoring import score_request_stream


def stream_clean_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the injury files in micro-batches and return the cleaned table."""
    n_files = (
        read_table(spark, data_dir, "dataset_files")
        .filter("dataset = 'injuries'")
        .count()
    )
    if n_files == 0:
        raise DatasetError("The archive holds no injury files.")
    output = VersionedFolder(spark, new_run_folder(spark, "clean"))
    writer = ingest_csv_stream(
        spark,
        unpack_dataset(spark, data_dir),
        output.path,
        INGEST_SCHEMA,
        UNIT_COLUMNS,
        files_per_batch=min(math.ceil(n_files / BACKFILL_BATCHES), FILES_PER_BATCH),
    )
    run_available_now(spark, writer)
    return replace_path_with_file_id(output.current().table("records"))


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid request exactly once on arrival and return the results."""
    model = request_model(spark, data_dir)
    requests_df = read_table(spark, data_dir, "score_requests")
    output = VersionedFolder(spark, new_run_folder(spark, "answers"))
    backfill(
        requests_df,
        lambda stream_df: score_request_stream(model, stream_df, output.path),
    )
    return (
        output.current()
        .table("results")
        .select("request_id", "requested_at", *answer_columns())
    )


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly counts of rows, duplicates and missing values per feed."""
    records_df = read_table(spark, data_dir, "injury_records")
    monitored_df = records_df.select(
        KEY_COLUMN, "feed", "reported_at", "days", "player_age"
    )
    output = VersionedFolder(spark, new_run_folder(spark, "quality"))
    backfill(monitored_df, lambda stream_df: monitor_quality(stream_df, output.path))
    return output.current().table("counts")


def stream_kpi_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling four-week KPIs per league, including late-arriving records."""
    records_df = read_table(spark, data_dir, "injury_records").select(
        "league", "injured_on", "days"
    )
    output = VersionedFolder(spark, new_run_folder(spark, "kpis"))
    backfill(records_df, lambda stream_df: track_kpis(stream_df, output.path))
    return output.current().table("kpis")


def stream_merge_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the streamed revisions into the stored clean table and return the result."""
    table = get_or_create_revised_table(spark, data_dir)
    revisions_df = read_table(spark, data_dir, "injury_revisions")
    backfill(
        revisions_df,
        lambda stream_df: merge_revision_stream(parse_unit_columns(stream_df), table),
    )
    return table.read()
