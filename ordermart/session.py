"""Helpers for creating a Spark session and sharing it between concurrent steps."""

import contextvars
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_MAX_CONCURRENT_STEPS = 8

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Skew detection uses compressed size, and rows that share a key compress several times better than others.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Beyond 2,000 partitions Spark reports only average shuffle block sizes, which would hide hot keys.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Prefer shuffled hash join to sort-merge join when every partition on one side is within this size at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A load or micro-batch generates more classes than the default cache size of 100, forcing recompilation each run.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording the Python call site of every Column makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings. ``master`` defaults to the one set by spark-submit."""
    builder = SparkSession.builder.appName("ordermart").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def configure(spark: SparkSession) -> list[str]:
    """Apply the recommended settings to an existing session; return the unapplied keys that must be set at startup."""
    for key in filter(spark.conf.isModifiable, SETTINGS):
        spark.conf.set(key, SETTINGS[key])
    return [
        key for key, value in SETTINGS.items() if spark.conf.get(key, None) != value
    ]


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, step: Callable[[str], Result], names: Iterable[str]
) -> dict[str, Result]:
    """Run ``step`` concurrently for each name, so that small tables don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=_MAX_CONCURRENT_STEPS) as pool:
        futures = {
            name: pool.submit(
                contextvars.copy_context().run,
                inheritable_thread_target(spark)(step),
                name,
            )
            for name in names
        }
        return {name: future.result() for name, future in futures.items()}
