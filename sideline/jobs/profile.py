"""A numeric profile that is updated incrementally, without rereading earlier batches."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sideline.operators.measures import (
    select_finite_measures,
    merge_moments,
    moments,
    with_std_dev,
)
from sideline.sources.tables import create_small_df
from sideline.sources.versions import VersionedFolder

_HISTORY_SCHEMA = (
    "batch_id string, column_name string, n bigint, null_count bigint, mean_value double, "
    "std_dev double, min_value double, max_value double"
)


class RunningProfile:
    """Stores the cumulative moments of every numeric column after each batch."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = VersionedFolder(spark, folder)

    def add(
        self, batch_df: DataFrame, batch_id: str, exclude: Collection[str] = ()
    ) -> bool:
        """Merge a batch into the profile. Returns ``False`` without reading it if already added."""
        if batch_id in self._folder.latest().notes.get("batches", []):
            return False
        with self._folder.publish(inherit=True) as draft:
            processed_batch_ids = draft.notes.setdefault("batches", [])
            moments_df = moments(select_finite_measures(batch_df, exclude))
            if processed_batch_ids:
                moments_df = merge_moments(
                    draft.newest_part("moments").drop("batch_id"), moments_df
                )
            draft.write(
                "moments",
                moments_df.select(F.lit(batch_id).alias("batch_id"), "*"),
                append=True,
            )
            processed_batch_ids.append(batch_id)
        return True

    def current(self) -> DataFrame:
        """Return the cumulative profile of all batches added so far."""
        return with_std_dev(self._folder.current().newest_part("moments")).drop(
            "batch_id"
        )

    def history(self) -> DataFrame:
        """Return the profile snapshot after each ``batch_id``; empty if no batch has been added."""
        latest_version = self._folder.latest()
        if latest_version.number == 0:
            return create_small_df(latest_version.spark, [], _HISTORY_SCHEMA)
        return with_std_dev(latest_version.table("moments"))
