"""Intermediate tables materialized on shared storage, so that they survive executor loss.

The location is the session's ``spark.checkpoint.dir``, which is required except in local mode.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from dwellrank.errors import NoSharedFolderError
from dwellrank.sources.files import Location

# The tables registered with each active ``scratch_scope``, outermost first.
_SCOPES: ContextVar[tuple[list[ScratchTable], ...]] = ContextVar(
    "scratch_scopes", default=()
)


def shared_folder(spark: SparkSession) -> Location:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise NoSharedFolderError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="dwellrank-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return Location(spark, checkpoint_dir)


class ManagedFolder(Location):
    """A uniquely named directory, under ``shared_folder`` by default. The library deletes only these directories."""

    def __init__(
        self, spark: SparkSession, purpose: str, parent: Location | None = None
    ) -> None:
        super().__init__(
            spark,
            ((parent or shared_folder(spark)) / f"{purpose}-{uuid.uuid4().hex}").path,
        )

    def remove(self) -> None:
        file_system, path = self.hadoop()
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)

    def remove_at_exit(self) -> None:
        file_system, path = self.hadoop()
        file_system.deleteOnExit(path)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Truncate a DataFrame's lineage while preserving its partitioning."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def write_with_metrics(
    frame: DataFrame,
    path: str,
    metrics: dict[str, Column],
    file_format: str = "parquet",
    **options: Any,
) -> dict[str, Any]:
    """Write a DataFrame to a new directory and return aggregate metrics observed in the same pass."""
    if not metrics:
        frame.write.save(path, file_format, **options)
        return {}
    observation = Observation()
    observed_df = frame.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    observed_df.write.save(path, file_format, **options)
    return observation.get


class ScratchTable:
    """A materialized intermediate result, or loop state that is replaced on each iteration.

    Reading it back from Parquet truncates the lineage and gives the planner accurate size statistics, so Spark
    broadcasts it only if it really is small. Each version is written to its own directory, which is
    deleted when the version is superseded, its ``scratch_scope`` exits or the application ends.
    """

    rows: DataFrame
    measures: dict[str, Any]

    def __init__(self, frame: DataFrame, **metrics: Column) -> None:
        self._write(frame, metrics)
        if scopes := _SCOPES.get():
            scopes[-1].append(self)

    @property
    def path(self) -> str:
        return self._folder.path

    def as_result(self) -> DataFrame:
        """Return the rows for use after the current scope exits. Ownership moves to the enclosing scope, if any."""
        *outer_scopes, current_scope = _SCOPES.get()
        current_scope.remove(self)
        if outer_scopes:
            outer_scopes[-1].append(self)
        return self.rows

    def replace(self, frame: DataFrame, **metrics: Column) -> None:
        """Write a new version, which may be derived from the current one. Invalidates the previous ``rows``."""
        previous_dir = self._folder
        self._write(frame, metrics)
        previous_dir.remove()

    def discard(self) -> None:
        """Delete the table's files now instead of at application exit."""
        self._folder.remove()

    def _write(self, frame: DataFrame, metrics: dict[str, Column]) -> None:
        folder = ManagedFolder(frame.sparkSession, "scratch")
        self.measures = write_with_metrics(frame, folder.path, metrics)
        self.rows = frame.sparkSession.read.schema(frame.schema).parquet(folder.path)
        self._folder = folder
        folder.remove_at_exit()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables created in this scope on exit, even after a failure. Also works as a decorator."""
    tables: list[ScratchTable] = []
    token = _SCOPES.set((*_SCOPES.get(), tables))
    try:
        yield
    finally:
        _SCOPES.reset(token)
        for table in tables:
            table.discard()


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage, so that a plan can reuse it without recomputation."""
    return ScratchTable(frame).rows
