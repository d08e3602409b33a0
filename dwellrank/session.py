"""SparkSession creation and utilities."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The remaining settings reduce overhead for the many small jobs in iterative steps: skip call-site capture
    # for column expressions, cache generated classes and share them between a session and its streams, and
    # connect to Python workers over Unix domain sockets to avoid TCP latency.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.unix.domain.socket.enabled": "true",
}

# Keep streaming state on executor disks instead of the heap. Changelog checkpointing uploads only changed keys.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def build_session(options: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session tuned for these jobs. A session with Spark's defaults also works."""
    return (
        SparkSession.builder.appName("dwellrank")
        .config(map={**_DEFAULTS, **(options or {})})
        .getOrCreate()
    )


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings for jobs and streams started in the block, restoring the previous values on exit.

    Settings already at the requested value are neither set nor restored, so blocks in multiple threads may overlap.
    """
    originals = {
        key: current
        for key, value in settings.items()
        if (current := spark.conf.get(key, None)) != value
    }
    for key in originals:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key, value in originals.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def cached_by(frame: DataFrame, key: str, *then_sorted_by: str) -> Iterator[DataFrame]:
    """Cache a materialized DataFrame, partitioned and sorted by ``key``, for repeated aggregations on that key.

    Caching preserves lineage, so lost partitions are recomputed. Adaptive query execution does not repartition
    a cached plan, so the partition count is derived from the row count.
    """
    n_partitions = task_count(
        frame.sparkSession, frame.count(), fewest=25_000, most=5_000_000
    )
    partitioned = (
        frame.repartition(n_partitions, key)
        .sortWithinPartitions(key, *then_sorted_by)
        .persist()
    )
    try:
        yield partitioned
    finally:
        partitioned.unpersist()


def task_count(spark: SparkSession, n_rows: int, *, fewest: int, most: int) -> int:
    """Return the number of tasks to use for a compute-heavy stage over ``n_rows`` rows.

    Each task processes no more than about ``most`` rows. Idle cores are used as long as each still gets about
    ``fewest`` rows. The result is at least two, so that small and large inputs get the same query plan.
    """
    parallelism = min(spark.sparkContext.defaultParallelism, math.ceil(n_rows / fewest))
    return max(2, parallelism, math.ceil(n_rows / most))


def inline_rows(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a small DataFrame, such as report headings, as a local relation so that reading it launches no tasks."""
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row, strict=True)) for row in rows],
        to_arrow_schema(struct),
    )
    return spark.createDataFrame(table, struct)
