"""Helpers for creating a Spark session and safely sharing a caller-owned one."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache, wraps
from threading import RLock
from typing import TypeVar

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Performance tuning for this workload. Results do not depend on these settings.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # A payload can be several megabytes and decompresses to about 14 times its stored size.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.sql.parquet.compression.codec": "zstd",
    # Unlike the default INT96, this type has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A build generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # By default, Spark lists the snapshot log with one task per directory.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "16",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_SINGLE_MACHINE_SETTINGS = {
    "spark.driver.memory": "6g",
    "spark.sql.shuffle.partitions": "16",
}

# The reference count and original value for each active config override.
_ACTIVE_SCOPE_COUNTS: Counter[tuple] = Counter()
_ORIGINAL_CONF_VALUES: dict[tuple, str | None] = {}
_CONF_LOCK = RLock()


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings.

    On a cluster, ``spark-submit`` sets the master.
    """
    builder = SparkSession.builder.appName("halfhourly")
    if master:
        builder = builder.master(master)
        if is_single_machine(master):
            builder = builder.config(map=_SINGLE_MACHINE_SETTINGS)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def is_single_machine(master: str) -> bool:
    return master.partition("[")[0] == "local"


@contextmanager
def scoped_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session setting, restoring it when the last scope using that value exits."""
    scope_key = spark, name, value
    with _CONF_LOCK:
        _ORIGINAL_CONF_VALUES.setdefault(scope_key, spark.conf.get(name, None))
        _ACTIVE_SCOPE_COUNTS[scope_key] += 1
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _CONF_LOCK:
            _ACTIVE_SCOPE_COUNTS[scope_key] -= 1
            if not _ACTIVE_SCOPE_COUNTS[scope_key]:
                del _ACTIVE_SCOPE_COUNTS[scope_key]
                if (original_value := _ORIGINAL_CONF_VALUES.pop(scope_key)) is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, original_value)


def built_once(build: Callable[..., Result]) -> Callable[..., Result]:
    """Cache an expression per SparkContext, since building each node requires a JVM call."""
    lock = RLock()

    @cache
    def build_for_context(_context: SparkContext, *args) -> Result:
        return build(*args)

    @wraps(build)
    def wrapper(*args) -> Result:
        with lock:
            return build_for_context(SparkContext.getOrCreate(), *args)

    return wrapper


def run_concurrently(
    func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to a few independent items, one thread each, in the caller's job group."""
    spark, items = SparkSession.active(), list(items)
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
