"""Helpers for Spark session creation, configuration, size estimation and concurrent actions."""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = "spark.crashline.rowsPerTask"

_SHUFFLED_BYTES_PER_ROW = 1024
_STORED_BYTES_PER_ROW = 64

_settings_lock = Lock()
_active_settings: dict[tuple, ExitStack] = {}
_settings_ref_counts: Counter[tuple] = Counter()


def start_session(builder: SparkSession.Builder | None = None) -> SparkSession:
    """Get or create a session with DataFrame debugging disabled for faster plan construction.

    Any other session also works: results do not depend on the session time zone or ANSI mode.
    """
    builder = builder or SparkSession.builder.appName("crashline")
    return builder.config(
        "spark.python.sql.dataFrameDebugging.enabled", "false"
    ).getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def held_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override one setting like `settings`, with reference counting so that threads can share the override.

    The last thread to exit restores the previous value.
    """
    key = spark, name, value
    with _settings_lock:
        if not _settings_ref_counts[key]:
            _active_settings[key] = ExitStack()
            _active_settings[key].enter_context(settings(spark, {name: value}))
        _settings_ref_counts[key] += 1
    try:
        yield
    finally:
        with _settings_lock:
            _settings_ref_counts[key] -= 1
            if not _settings_ref_counts[key]:
                del _settings_ref_counts[key]
                _active_settings.pop(key).close()


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows a task may process for one key before that key is split.

    Unless configured, the limit is derived from the advisory partition size, allowing for wide rows.
    """
    if configured_rows := spark.conf.get(ROWS_PER_TASK, None):
        return int(configured_rows)
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return max(
        spark._jvm.org.apache.spark.util.Utils.byteStringAsBytes(size)
        // _SHUFFLED_BYTES_PER_ROW,
        1,
    )


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_small(df: DataFrame) -> bool:
    """Return whether `df` fits in a single task according to Spark's size estimate. Does not trigger a job."""
    return (
        _estimated_bytes(df) <= rows_per_task(df.sparkSession) * _STORED_BYTES_PER_ROW
    )


def will_be_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within Spark's auto broadcast join threshold."""
    return _estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    All actions finish before the first failure is raised, so no writes are left running in the background.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _estimated_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
