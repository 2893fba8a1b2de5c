"""Spark session utilities for configuration, shared storage, checkpointing and concurrency."""

from __future__ import annotations

import gc
import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")
Store = Callable[[DataFrame], DataFrame]

MAX_CONCURRENT_ACTIONS = 8

_SETTINGS_LOCK = threading.Lock()

# The JVM does not JIT-compile generated methods above this size, and interpreting them is slower
# than Spark's fallback from whole-stage codegen.
WIDE_TABLE_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

# Let AQE coalesce cached plans, which otherwise keep every shuffle partition regardless of size.
_ADAPTIVE_CACHE_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}

SESSION_DEFAULTS = {
    **WIDE_TABLE_SETTINGS,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Recording the Python call site of every expression dominates planning time on wide tables.
_STARTUP_SETTINGS = {"spark.python.sql.dataFrameDebugging.enabled": "false"}


def build_session(conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session, applying library defaults for settings the caller has not set.

    The library also works with sessions created elsewhere.
    """
    spark = SparkSession.builder.config(
        map={**_STARTUP_SETTINGS, **(conf or {})}
    ).getOrCreate()
    for key, value in get_unset_settings(spark, SESSION_DEFAULTS).items():
        spark.conf.set(key, value)
    return spark


def get_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of ``settings`` that are not explicitly set on the session."""
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="sideline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so the result survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared folder as Parquet and read the result back.

    Unlike a checkpoint, the table supports column pruning and gives the planner size
    statistics.
    """
    return _write_and_reload(rows, new_run_folder(rows.sparkSession, "table"))


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary folder under the shared folder and delete it on exit."""
    folder = new_run_folder(spark, "scratch")
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    fs.mkdirs(path)
    try:
        yield folder
    finally:
        fs.delete(path, True)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like :func:`stored` for temporary tables that are deleted on exit.

    Tables are written to a :func:`scratch_folder`. Each table's upstream shuffle files are removed
    as soon as it is written.
    """

    def store(rows: DataFrame) -> DataFrame:
        pinned_df = pin_input_splits(rows)
        stored_df = _write_and_reload(pinned_df, f"{folder}/{uuid.uuid4().hex}")
        pinned_df.rdd.cleanShuffleDependencies(blocking=True)
        return stored_df

    with scratch_folder(spark) as folder:
        yield store


def _write_and_reload(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def free_shuffle_files(spark: SparkSession) -> None:
    """Trigger cleanup of the shuffle files and broadcasts of completed queries.

    Spark removes them once their plans are garbage-collected, but only forces a GC every 30 minutes.
    """
    gc.collect()
    # Listeners keep a reference to the latest query, so run a trivial one to release it.
    spark.range(1, numPartitions=1).collect()
    spark._jvm.System.gc()


def pin_input_splits(rows: DataFrame) -> DataFrame:
    """Pin the input splits of ``rows`` so that every later scan partitions files identically."""
    spark = rows.sparkSession
    pinned_jdf = spark._jsparkSession.createDataFrame(
        rows._jdf.toDF().rdd(), rows._jdf.schema()
    )
    return DataFrame(pinned_jdf, spark)


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks the session can run concurrently."""
    return spark.sparkContext.defaultParallelism


def spread(rows: DataFrame) -> DataFrame:
    """Repartition ``rows`` to one partition per core if it has fewer partitions than cores.

    Intended for small inputs with expensive per-row processing.
    """
    n_cores = get_parallelism(rows.sparkSession)
    return rows.repartition(n_cores) if rows.rdd.getNumPartitions() < n_cores else rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the context. Lost partitions are recomputed from lineage."""
    if rows.storageLevel != StorageLevel.NONE:
        yield rows
        return
    with session_settings(rows.sparkSession, _ADAPTIVE_CACHE_SETTINGS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings and restore the previous values on exit.

    If concurrent contexts apply the same setting, only the one that changed it restores it.
    """
    previous_settings = {}
    try:
        with _SETTINGS_LOCK:
            for key, value in settings.items():
                previous_value = spark.conf.get(key, None)
                if previous_value != value:
                    spark.conf.set(key, value)
                    previous_settings[key] = previous_value
        yield
    finally:
        for key, previous_value in previous_settings.items():
            if previous_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous_value)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions in a thread pool and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
