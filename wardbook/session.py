"""Helpers for creating a SparkSession and running independent jobs concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Recording the Python call site of every column expression makes building a plan several times slower.
_SETTINGS = {"spark.python.sql.dataFrameDebugging.enabled": False}

_LOCAL_SETTINGS = {
    "spark.ui.enabled": False,
    "spark.ui.showConsoleProgress": False,
    # Without its native library, Hadoop spawns a process per local file, and checksum files double that overhead.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": False,
    # Listing local directories on the driver is faster than launching a partition discovery job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": 10_000,
}


def build_session(
    app_name: str, settings: Mapping[str, object] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Jobs need no special settings, so the rest is left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=_SETTINGS | dict(settings or {}))
        .getOrCreate()
    )


def build_local_session(
    app_name: str, cores: int, settings: Mapping[str, object] | None = None
) -> SparkSession:
    """Get or create a local-mode SparkSession tuned for small tables."""
    parallelism_settings = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": cores,
    }
    return build_session(
        app_name, _LOCAL_SETTINGS | parallelism_settings | dict(settings or {})
    )


def parallel_map(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool so their Spark jobs run concurrently.

    A single small table cannot saturate a cluster. Threads inherit the caller's job group and scheduler pool.
    """
    with ThreadPoolExecutor(max_workers) as executor:
        futures = [
            executor.submit(inheritable_thread_target(spark)(func), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> None:
    """Run independent steps concurrently and wait for all of them to finish."""
    parallel_map(spark, lambda step: step(), steps)
