"""Base classes, file source and replay helper shared by the streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from dwellrank.sources.files import Location
from dwellrank.sources.scratch import scratch_scope
from dwellrank.sources.shop import declared_schema


def read_file_stream(
    spark: SparkSession, table: str, path: str, max_files: int = 1000
) -> DataFrame:
    """Stream a source table's Parquet files from a landing directory, at most ``max_files`` per micro-batch."""
    return (
        spark.readStream.schema(declared_schema(table))
        .option("maxFilesPerTrigger", max_files)
        .parquet(path)
    )


class StreamJob(ABC):
    """A streaming job that keeps its checkpoint and outputs in one shared directory and resumes from it on restart."""

    def __init__(self, folder: Location) -> None:
        self.folder = folder

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with the given trigger ``interval``. By default, process all available data and stop."""
        writer = self.prepare(*streams).writeStream.option(
            "checkpointLocation", (self.folder / "checkpoint").path
        )
        return self.write(
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the output stream from the job's input streams."""
        [stream] = streams
        return stream

    @abstractmethod
    def write(self, writer: DataStreamWriter) -> StreamingQuery:
        """Attach the sink and start the query."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output as of the last completed micro-batch."""


class MergeJob(StreamJob):
    """Merges each micro-batch into stored tables, versioned by batch ID so that replays are idempotent."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch. Its scratch tables are deleted afterwards."""

    def write(self, writer: DataStreamWriter) -> StreamingQuery:
        return writer.foreachBatch(scratch_scope()(self.apply)).start()


def replay(
    job: StreamJob, sources: Mapping[str, DataFrame], batch_filters: Sequence[Column]
) -> DataFrame:
    """Replay stored tables through a job, for example to test it on historical data, and return its result.

    Each predicate in ``batch_filters`` selects the next rows to append to the job's landing directory. The job
    processes them and stops, so every run after the first restarts from the checkpoint.
    """
    landing_paths = {table: (job.folder / "landing" / table).path for table in sources}
    for batch_filter in batch_filters:
        for table, df in sources.items():
            df.filter(batch_filter).write.mode("append").parquet(landing_paths[table])
        job.start(
            *(
                read_file_stream(job.folder.spark, table, path)
                for table, path in landing_paths.items()
            )
        ).awaitTermination()
    return job.result()
