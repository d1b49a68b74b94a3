"""Spark session defaults and helpers.

Results do not depend on these settings: the library also runs in an externally created session,
in any time zone, with or without ANSI mode.
"""

import sys
from collections.abc import Callable, Hashable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import lru_cache, wraps
from typing import TypeVar

import pyarrow as pa
from pyspark import SparkConf, SparkContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # In local mode all tasks share the driver's memory, and each may have several files open.
    "spark.driver.memory": "4g",
    # One open file per outcome lets conversion tasks avoid sorting page text by outcome.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterative jobs and streams reuse more generated classes than the 100 Spark caches by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With a class loader per session, every stream would recompile these classes.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every expression doubles the JVM calls to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, ``spark-submit`` determines it."""
    conf = SparkConf().setAppName("pagewright")
    for key, value in DEFAULT_SPARK_CONF.items():
        conf.setIfMissing(key, value)
    conf.setAll(list((settings or {}).items()))
    if master:
        conf.setMaster(master)
    return SparkSession.builder.config(conf=conf).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Mapping], schema: StructType
) -> DataFrame:
    """Create a DataFrame from in-memory rows via Arrow, so reading it needs no Python worker."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def built_once(build: Callable[..., T]) -> Callable[..., T]:
    """Cache the column expressions returned by ``build`` per Spark context.

    Each expression node requires several JVM calls, so building a large expression takes seconds.
    """
    cached_build = lru_cache(lambda _context, *args: build(*args))

    @wraps(build)
    def wrapper(*args: Hashable) -> T:
        return cached_build(SparkContext.getOrCreate(), *args)

    return wrapper


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions with each task, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def set_conf_if_unset(spark: SparkSession, key: str, value: str) -> None:
    """Set a config value if unset. It is never reverted because running queries keep reading it."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that the user has not set.

    The changes are visible to other threads, so they must be safe to make while a query is running.
    """
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
