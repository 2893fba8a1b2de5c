"""A merge-on-read table of cleaned records that supports upserts and deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sideline.functions.columns import columns
from sideline.injuries import KEY_COLUMN
from sideline.operators.revisions import (
    apply_revisions,
    as_initial_versions,
    get_latest_versions,
    get_active_records,
)
from sideline.sources.versions import DraftVersion, Version, VersionedFolder


class MergeOnReadTable:
    """A base table (``settled``) plus a log of uncompacted revisions (``pending``).

    Write cost scales with the batch rather than the table, and revisions are visible to readers
    immediately. The table is compacted when pending revisions exceed ``pending_share`` of its
    rows or ``pending_batches`` batches. Revisions may be late, duplicated or out of order.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: str = KEY_COLUMN,
        pending_share: float = 0.1,
        pending_batches: int = 30,
    ) -> None:
        self.folder = VersionedFolder(spark, folder)
        self.key = key
        self.pending_share = pending_share
        self.pending_batches = pending_batches

    def create(self, records_df: DataFrame) -> None:
        """Create the table from cleaned records unless it exists, so reruns preserve revisions."""
        if self.folder.latest().number == 0:
            with self.folder.publish() as draft:
                self._settle(draft, as_initial_versions(records_df))

    def merge(self, revisions_df: DataFrame) -> None:
        """Apply cleaned revisions as upserts and deletes, rewriting the table atomically."""
        with self.folder.publish(inherit=True) as draft:
            self._add_pending(draft, revisions_df)
            self._settle(draft, self._versions(draft))

    def add_batch(self, draft: DraftVersion, revisions_df: DataFrame) -> None:
        """Append cleaned revisions to a draft of this table, compacting if over a threshold."""
        self._add_pending(draft, revisions_df)
        max_pending_rows = self.pending_share * draft.notes["n_settled"]
        exceeds_row_limit = draft.table("pending").count() > max_pending_rows
        if exceeds_row_limit or draft.n_appends("pending") > self.pending_batches:
            self._settle(draft, self._versions(draft))

    def read(self) -> DataFrame:
        """Return the active records, each with the ``revision_id`` of its latest revision, if any."""
        return get_active_records(self._versions(self.folder.current()))

    def _add_pending(self, draft: DraftVersion, revisions_df: DataFrame) -> None:
        if "settled" not in draft.parts:
            raise FileNotFoundError(
                f"There is no table to revise in {self.folder.path}."
            )
        aligned_df = revisions_df.select(*columns(draft.schema("settled").names))
        draft.write("pending", get_latest_versions(aligned_df, self.key), append=True)

    def _versions(self, snapshot: Version) -> DataFrame:
        if "pending" not in snapshot.parts:
            return snapshot.table("settled")
        return apply_revisions(
            snapshot.table("settled"), snapshot.table("pending"), self.key
        )

    def _settle(self, draft: DraftVersion, versions_df: DataFrame) -> None:
        draft.write("settled", versions_df)
        draft.omit("pending")
        draft.notes["n_settled"] = draft.table("settled").count()
