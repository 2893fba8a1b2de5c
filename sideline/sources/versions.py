"""Versioned output folders with atomic commits.

A run writes its files to a new subfolder and then commits a small, numbered manifest that lists
them. Readers use the highest-numbered manifest, so an interrupted run has no visible effect and a
successful one replaces all outputs atomically::

    clean/
        _versions/0000000001.json
        _versions/0000000002.json        <- current
        20250701T020000-1f0c9a2e/records/part-....parquet
        20250702T020000-77b0d415/records/part-....parquet

Nothing is overwritten or deleted, so queries on an earlier version keep working; expiring old
subfolders is left to the storage retention policy. Concurrent writers are not supported.

The cost of finding the latest manifest and the number of parts in an appended table are both
logarithmic in the number of versions, so long-running streams do not slow down over time.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from sideline.runtime import run_concurrently
from sideline.sources.filesystem import FileSystem, escape_glob

_MANIFEST_DIR = "_versions"
# Compaction threshold: this many parts with the same append count are merged into one.
PARTS_PER_MERGE = 16


def _count_appends(part: str) -> int:
    match = re.search(r"-of-([0-9]+)-appends$", part)
    return int(match[1]) if match else 1


@dataclass
class Version:
    """A snapshot of a versioned folder: its named outputs, with summary metadata in ``notes``."""

    spark: SparkSession
    root: str
    number: int = 0
    parts: dict[str, list[str]] = field(default_factory=dict)
    schemas: dict[str, dict] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def path(self, name: str) -> str:
        """Return the path of an output that consists of a single part."""
        (part,) = self.parts[name]
        return f"{self.root}/{part}"

    def schema(self, name: str) -> StructType:
        """Return the schema that a table was written with."""
        return StructType.fromJson(self.schemas[name])

    def table(self, name: str) -> DataFrame:
        """Read a Parquet table as of this version, including all appended parts."""
        return self._read(name, self.parts[name])

    def newest_part(self, name: str) -> DataFrame:
        """Read only the most recently appended part of a table."""
        return self._read(name, self.parts[name][-1:])

    def n_appends(self, name: str) -> int:
        """Return the number of writes that make up a table, including compacted ones."""
        return sum(map(_count_appends, self.parts[name]))

    def _read(self, name: str, parts: list[str]) -> DataFrame:
        paths = [escape_glob(f"{self.root}/{part}") for part in parts]
        return self.spark.read.schema(self.schema(name)).parquet(*paths)


@dataclass
class DraftVersion(Version):
    """An uncommitted version, visible only to its writer."""

    subfolder: str = field(
        default_factory=lambda: f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    )

    def reserve(self, name: str, schema: StructType | None = None) -> str:
        """Register and return a path for an output the caller writes, e.g. a model or CSV files."""
        self.parts[name] = [f"{self.subfolder}/{name}"]
        if schema is not None:
            self.schemas[name] = schema.jsonValue()
        return self.path(name)

    def write(self, name: str, df: DataFrame, append: bool = False) -> None:
        """Write a Parquet table, replacing or appending to the inherited table of that name."""
        existing_parts = self._parts_to_extend(name, df.schema) if append else []
        df.write.parquet(self.reserve(name, df.schema))
        self.parts[name] = existing_parts + self.parts[name]

    def write_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Write multiple tables concurrently."""
        run_concurrently(
            self.spark, [partial(self.write, *table) for table in tables.items()]
        )

    def route(
        self,
        df: DataFrame,
        target: Column,
        table_columns: Mapping[str, Sequence[str]],
        append: bool = False,
    ) -> None:
        """Route each row to the one table named by ``target``, in a single partitioned write.

        ``table_columns`` maps each table name to the columns that it exposes.
        """
        folder = f"{self.subfolder}/{'-or-'.join(table_columns)}"
        schemas = {
            name: StructType([df.schema[c] for c in columns])
            for name, columns in table_columns.items()
        }
        existing_parts = {
            name: self._parts_to_extend(name, schemas[name])
            for name in table_columns
            if append
        }
        df.withColumn("routed_to", target).write.partitionBy("routed_to").parquet(
            f"{self.root}/{folder}"
        )
        fs = FileSystem(self.spark)
        for name, schema in schemas.items():
            part = f"{folder}/routed_to={name}"
            new_parts = [part] if fs.exists(f"{self.root}/{part}") else []
            self.parts[name] = existing_parts.get(name, []) + new_parts
            self.schemas[name] = schema.jsonValue()

    def _parts_to_extend(self, name: str, schema: StructType) -> list[str]:
        if (
            name in self.schemas
            and self.schema(name).simpleString() != schema.simpleString()
        ):
            raise ValueError(
                f"Cannot append {schema.simpleString()} to the table {name!r}, "
                f"which is {self.schema(name).simpleString()}."
            )
        parts = self.parts.get(name, [])
        while len(recent_parts := parts[-PARTS_PER_MERGE:]) == PARTS_PER_MERGE:
            if _count_appends(recent_parts[0]) > _count_appends(recent_parts[-1]):
                break
            compacted_part = f"{self.subfolder}/{name}-of-{sum(map(_count_appends, recent_parts))}-appends"
            self._read(name, recent_parts).write.parquet(
                f"{self.root}/{compacted_part}"
            )
            parts = [*parts[:-PARTS_PER_MERGE], compacted_part]
        return parts

    def omit(self, name: str) -> None:
        """Remove an inherited output from this version without deleting its files."""
        self.parts.pop(name, None)
        self.schemas.pop(name, None)


class VersionedFolder:
    """An output folder that jobs publish versions to and readers open by its root path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._files = FileSystem(spark)

    def latest(self) -> Version:
        """Return the latest version, or an empty version 0 if nothing has been published."""
        manifest_path = self._newest_manifest()
        manifest = (
            json.loads(self._files.read_text(manifest_path)) if manifest_path else {}
        )
        return Version(self.spark, self.path, **manifest)

    def _manifest(self, version_number: int) -> str:
        return f"{self.path}/{_MANIFEST_DIR}/{version_number:010d}.json"

    def _newest_manifest(self) -> str | None:
        """Return the path of the latest manifest, or ``None`` if there is none.

        Version numbers are contiguous, so this uses exponential then binary search. It falls back
        to a glob listing if the earliest manifests have expired.
        """
        if not self._files.exists(self._manifest(1)):
            return self._files.last_match(
                f"{escape_glob(self.path)}/{_MANIFEST_DIR}/*.json"
            )
        low, high = 1, 2
        while self._files.exists(self._manifest(high)):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            if self._files.exists(self._manifest(mid)):
                low = mid
            else:
                high = mid
        return self._manifest(low)

    def current(self) -> Version:
        """Return the latest version. Raises ``FileNotFoundError`` if none has been published."""
        version = self.latest()
        if version.number == 0:
            reason = (
                "was never finished"
                if self._files.exists(self.path)
                else "does not exist"
            )
            raise FileNotFoundError(
                f"Nothing is published in {self.path}: it {reason}."
            )
        return version

    @contextmanager
    def publish(self, inherit: bool = False) -> Iterator[DraftVersion]:
        """Yield a draft and commit it as the current version if the context exits without error.

        With ``inherit``, the draft starts from the current outputs and notes instead of empty.
        """
        previous = self.latest()
        inherited = (
            (previous.parts, previous.schemas, previous.notes) if inherit else ()
        )
        draft = DraftVersion(self.spark, self.path, previous.number + 1, *inherited)
        yield draft
        manifest = {
            key: getattr(draft, key) for key in ("number", "parts", "schemas", "notes")
        }
        self._files.create_text(self._manifest(draft.number), json.dumps(manifest))


def publish_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Publish ``df`` as the only table in a new version of ``folder`` and read it back."""
    with VersionedFolder(df.sparkSession, folder).publish() as draft:
        draft.write(name, df)
    return draft.table(name)
