"""Last-write-wins resolution of record versions.

Versions are ordered by ``revised_at`` and then ``revision_id``; both are null for the original
record, so it sorts first. Keeping the latest version is idempotent and independent of the order in
which revisions are applied, provided that withdrawn records are retained as tombstones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sideline.functions.columns import column, columns
from sideline.operators.joins import broadcast_if_small


def as_initial_versions(records_df: DataFrame) -> DataFrame:
    """Deduplicate records and add the version columns that mark them as initial versions."""
    return records_df.distinct().withColumns(
        {
            "revised_at": F.lit(None).cast("timestamp_ntz"),
            "revision_id": F.lit(None).cast("bigint"),
            "withdrawn": F.lit(False),
        }
    )


def get_latest_versions(versions_df: DataFrame, key_col: str) -> DataFrame:
    """Return the latest version of each record, using map-side partial aggregation."""
    non_key_cols = [name for name in versions_df.columns if name != key_col]
    latest = F.max_by(
        F.struct(*columns(non_key_cols)), F.struct("revised_at", "revision_id")
    )
    return (
        versions_df.groupBy(column(key_col))
        .agg(latest.alias("_latest"))
        .select(column(key_col), "_latest.*")
    )


def apply_revisions(
    current_df: DataFrame, revisions_df: DataFrame, key_col: str
) -> DataFrame:
    """Upsert revisions into a table that holds one version per record.

    Only revised records are compared. If their keys are small enough to broadcast, the rest of
    the table passes through without a shuffle.
    """
    revised_keys_df = broadcast_if_small(revisions_df.select(column(key_col)))
    candidates_df = current_df.join(revised_keys_df, key_col, "left_semi").unionByName(
        revisions_df
    )
    return current_df.join(revised_keys_df, key_col, "left_anti").unionByName(
        get_latest_versions(candidates_df, key_col)
    )


def get_active_records(versions_df: DataFrame) -> DataFrame:
    """Filter withdrawn records out of the latest versions, keeping the ``revision_id`` column."""
    return versions_df.filter(~F.col("withdrawn")).drop("revised_at", "withdrawn")
