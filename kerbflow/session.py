"""SparkSession setup and job execution helpers."""

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Performance tuning only; these settings never affect results.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Small local runs lose most of their time to idle cores, memory allocation and code compilation.
LOCAL_SETTINGS = {
    "spark.buffer.pageSize": "4m",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=1g"
    ),
}

# Maps (session, config key) to (original value, reference count of active overrides).
_overrides: dict[tuple[SparkSession, str], tuple[str | None, int]] = {}
_overrides_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("kerbflow").config(map=DEFAULT_SETTINGS)
    if master:
        builder = builder.master(master)
    if master and master.startswith("local"):
        builder = builder.config(map=LOCAL_SETTINGS)
    return builder.config(map=dict(settings or {})).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the original values on exit.

    Contexts may overlap across threads; the last to exit restores the value saved by the first.
    """
    with _overrides_lock:
        for key, value in settings.items():
            original, ref_count = _overrides.get(
                (spark, key), (spark.conf.get(key, None), 0)
            )
            _overrides[spark, key] = (original, ref_count + 1)
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _overrides_lock:
            for key in settings:
                original, ref_count = _overrides.pop((spark, key))
                if ref_count > 1:
                    _overrides[spark, key] = (original, ref_count - 1)
                elif original is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, original)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently so small jobs use cores large ones leave idle."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        targets = [inheritable_thread_target(spark)(action) for action in actions]
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]
