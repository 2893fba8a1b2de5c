"""File operations that the DataFrame API lacks, for any storage accessible to the session."""

from __future__ import annotations

import re
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class FileSystem:
    """Access to local storage, HDFS and object stores using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession) -> None:
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()

    def _locate(self, path: str):
        hadoop_path = self._new_path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at this literal path."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def last_match(self, pattern: str) -> str | None:
        """Return the lexicographically last path matching a glob, or ``None`` if none match."""
        fs, hadoop_path = self._locate(pattern)
        try:
            matches = fs.globStatus(hadoop_path)
        except Py4JJavaError as error:
            if "Illegal file pattern" not in str(error.java_exception):
                raise
            return None
        return matches[len(matches) - 1].getPath().toString() if matches else None

    def resolve(self, path: str) -> str:
        """Resolve a file, folder or glob pattern to a path for a Spark reader.

        Literal paths are glob-escaped. Raises ``FileNotFoundError`` if nothing matches.
        """
        path = str(path)
        if self.exists(path):
            return escape_glob(path)
        if self.last_match(path) is None:
            raise FileNotFoundError(f"No such file or folder: {path}")
        return path

    def read_text(self, path: str) -> str:
        """Read the contents of a small UTF-8 file."""
        fs, hadoop_path = self._locate(path)
        if not fs.exists(hadoop_path):
            raise FileNotFoundError(f"No such file: {path}")
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small text file. An existing file is never overwritten."""
        fs, hadoop_path = self._locate(path)
        temp_path = self._new_path(hadoop_path.getParent(), f".{uuid.uuid4().hex}.tmp")
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path.toString(), path)

    def rename(self, source_path: str, target_path: str) -> None:
        """Move a file written by this run to its final path, failing if the target exists."""
        fs, hadoop_path = self._locate(target_path)
        if fs.exists(hadoop_path) or not fs.rename(
            self._new_path(source_path), hadoop_path
        ):
            raise FileExistsError(f"Another run has already written {target_path}.")
