"""Spark session configuration and concurrent execution of independent jobs."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Files can decompress to 100x their size, so allow large broadcasts only on AQE runtime sizes.
    "spark.sql.autoBroadcastJoinThreshold": "1m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32m",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Smaller partitions cost more in task overhead than they save, and produce small files.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "6m",
    # One full pipeline run generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # The JVM interprets longer methods, which is slower than running without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A task holds several off-heap copies of each Arrow batch that it sends to Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "3m",
    # Recording the Python call site of every column expression slows plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Stored tables are mostly text, which zstd compresses much better than the default codec.
_CODECS = {"parquet": "zstd"}
_MAX_BROADCAST_BYTES = 512 * 2**20
_PACKED_SCAN_SETTINGS = {"spark.sql.files.openCostInBytes": "64k"}

_MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# Per session: the original value of that setting, followed by one limit per active write.
_writer_limits: dict[SparkSession, list[int]] = {}
_writer_limits_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. Without `master`, spark-submit sets it."""
    builder = SparkSession.builder.appName("ludomart").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_write_options(storage_format: str) -> dict[str, str]:
    """Return the writer options for a storage format."""
    return {"compression": _CODECS[storage_format]} if storage_format in _CODECS else {}


def broadcast_budget(spark: SparkSession) -> int:
    """Return the memory limit in bytes for one broadcast, at most 1/8 of the smallest heap."""
    context = spark.sparkContext
    jvm_context = context._jsc.sc()
    heap_bytes = context._jvm.java.lang.Runtime.getRuntime().maxMemory()
    if not jvm_context.isLocal():
        heap_bytes = min(heap_bytes, jvm_context.executorMemory() * 2**20)
    max_result_bytes = (
        jvm_context.conf().getSizeAsBytes("spark.driver.maxResultSize", "1g")
        or heap_bytes
    )
    return min(heap_bytes // 8, max_result_bytes // 2, _MAX_BROADCAST_BYTES)


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings, and restore them when the context exits."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def packed_scans(spark: SparkSession) -> Iterator[None]:
    """Temporarily lower the file open cost to pack more small files into each scan partition.

    By default Spark counts every file as at least 4 MB. Each task would turn a few small files into
    one small output file with its own dictionaries and footer, and this would repeat in each layer.
    """
    with temporary_settings(spark, _PACKED_SCAN_SETTINGS):
        yield


@contextmanager
def unsorted_writes(spark: SparkSession, folders: int) -> Iterator[None]:
    """Let each task write to `folders` partition directories concurrently, avoiding a sort.

    Contexts may overlap across threads. The last one to exit restores the session's setting.
    """
    with _writer_limits_lock:
        limits = _writer_limits.setdefault(
            spark, [int(spark.conf.get(_MAX_WRITERS_SETTING))]
        )
        limits.append(folders + 1)
        spark.conf.set(_MAX_WRITERS_SETTING, max(limits))
    try:
        yield
    finally:
        with _writer_limits_lock:
            limits.pop()
            if not limits[1:]:
                spark.conf.set(_MAX_WRITERS_SETTING, *_writer_limits.pop(spark))


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent actions concurrently, so one job's stragglers do not leave the cluster idle.

    Results are returned in the order of `actions`. Errors are raised after all actions finish.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
