"""Spark session setup and session-level utilities."""

import math
import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfwatch.sources.layout import get_wave_count

T = TypeVar("T")

# Maximum number of independent Spark actions that one job submits concurrently.
MAX_CONCURRENT_ACTIONS = 6

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Per-session count of the active ``releasing_shuffles`` contexts that keep shuffle cleanup enabled.
_shuffle_cleanup_refcounts: Counter[SparkSession] = Counter()
_shuffle_cleanup_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the CLI and tests. Resource sizing is left to ``spark-submit`` or ``settings``."""
    builder = (
        SparkSession.builder.appName("shelfwatch")
        .config("spark.ui.enabled", "false")
        .config(map=settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files as soon as each query in the context finishes, instead of at garbage collection.

    Contexts may overlap across threads. The last one to exit restores the original setting.
    """
    with _shuffle_cleanup_lock:
        manages_conf = (
            spark in _shuffle_cleanup_refcounts
            or spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "false"
        )
        if manages_conf:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
            _shuffle_cleanup_refcounts[spark] += 1
    try:
        yield
    finally:
        with _shuffle_cleanup_lock:
            if manages_conf and _shuffle_cleanup_refcounts[spark] > 1:
                _shuffle_cleanup_refcounts[spark] -= 1
            elif manages_conf:
                del _shuffle_cleanup_refcounts[spark]
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    over: DataFrame | None = None,
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    Training runs many short stages and leaves cores idle between them, which concurrent fits can use. Each
    fit also caches its own copy of the data, so concurrency decreases as the input DataFrame ``over`` grows.
    """
    pool = ThreadPoolExecutor(
        min(
            max_workers,
            math.ceil(
                MAX_CONCURRENT_ACTIONS / (1 if over is None else get_wave_count(over))
            ),
        )
    )
    try:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, using Arrow to avoid starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
