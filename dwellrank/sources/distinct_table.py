"""An append-only table that deduplicates rows within and across batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, lit
from pyspark.sql.types import StructType

from dwellrank.session import inline_rows
from dwellrank.sources.files import Location
from dwellrank.sources.probing import (
    KEY_HASH,
    ROW_GROUP_ROWS,
    WRITER_OPTIONS,
    KeyProbe,
    with_key_hash,
)


class DistinctTable:
    """A Parquet table partitioned by ``day`` (days since the Unix epoch) and by the batch that added the row.

    Duplicates share the same day, so a batch scans only its own days, prefiltered on ``keys`` before the shuffle.
    Duplicates are detected no matter how late they arrive. ``columns_ddl`` is the schema without ``day``.

    Once a day has accumulated ``compact_every`` batches, they are compacted into one directory under the highest
    batch ID, which readers use instead. Each row is compacted at most once.
    """

    def __init__(
        self,
        folder: Location,
        columns_ddl: str,
        keys: Sequence[str] = (),
        compact_every: int = 30,
    ) -> None:
        self.schema = f"{columns_ddl}, day int"
        self.columns = StructType.fromDDL(self.schema).names
        self.keys = list(keys or self.columns)
        self.compact_every = compact_every
        self._loose = folder / "batches"
        self._compacted = folder / "compacted"

    def add(self, batch_id: int, df: DataFrame, days: Iterable[int]) -> DataFrame:
        """Append and return the distinct rows not seen in earlier batches. ``days`` must include every day in ``df``.

        A replayed batch overwrites its own partitions with the same rows. Partial aggregation removes duplicates
        before the shuffle, so a heavily duplicated row does not cause skew. ``df`` is evaluated more than
        once, so it should be read directly from files.
        """
        days = list(days)
        for day in days if batch_id >= self.compact_every else ():
            self._compact_if_due(day, before=batch_id)
        probe = KeyProbe(df.select(self.columns), self.keys, stored=True)
        existing_df = probe.narrow(
            self._scan(days, lambda stored_id: stored_id < batch_id)
        ).drop(KEY_HASH)
        combined_df = probe.rows.unionByName(existing_df, allowMissingColumns=True)
        new_df = (
            combined_df.groupBy(self.columns)
            .agg(F.max("batch_id").alias("batch_id"))
            .filter("batch_id IS NULL")
        )
        # If every task can fill a row group for each day, reducing the file count is not worth a second shuffle.
        n_files = len(days) * df.sparkSession.sparkContext.defaultParallelism
        self._write(
            new_df,
            self._loose,
            batch_id,
            rebalance=probe.n_keys < n_files * ROW_GROUP_ROWS,
        )
        return self._scan(days, lambda stored_id: stored_id == batch_id).drop(KEY_HASH)

    def read(self, days: Iterable[int] | None = None) -> DataFrame:
        """Read rows with their ``batch_id``, optionally limited to ``days``. Skips file listing for other days."""
        return self._scan(days).drop(KEY_HASH)

    def rows_for(self, probe: KeyProbe, days: Iterable[int]) -> DataFrame:
        """Like ``read``, but return only rows that match the probe's keys."""
        return probe.find_in(self._scan(days)).drop(KEY_HASH)

    def candidates_for(self, probe: KeyProbe, days: Iterable[int]) -> DataFrame:
        """Return a superset of ``rows_for``, which saves a shuffle when a join on the keys follows."""
        return probe.narrow(self._scan(days)).drop(KEY_HASH)

    def _compact_if_due(self, day: int, before: int) -> None:
        last_compacted = max(
            _partition_values(self._compacted / f"day={day}"), default=-1
        )
        pending_ids = [
            batch_id
            for batch_id in _partition_values(self._loose / f"day={day}")
            if last_compacted < batch_id < before
        ]
        if len(pending_ids) >= self.compact_every:
            self._write(
                self._scan([day], pending_ids.__contains__),
                self._compacted,
                max(pending_ids),
            )

    def _scan(
        self,
        days: Iterable[int] | None,
        batch_filter: Callable[[int], bool] = lambda _: True,
    ) -> DataFrame:
        spark = self._loose.spark
        schema = f"{self.schema}, {KEY_HASH} long, batch_id long"
        stored_days = set(_partition_values(self._loose))
        compacted_days = set(_partition_values(self._compacted))
        paths_by_root: dict[str, list[str]] = {}
        for day in sorted(
            stored_days if days is None else stored_days.intersection(days)
        ):
            compacted = (
                _partition_values(self._compacted / f"day={day}")
                if day in compacted_days
                else []
            )
            uncompacted = [
                batch_id
                for batch_id in _partition_values(self._loose / f"day={day}")
                if batch_id > max(compacted, default=-1)
            ]
            for root, batch_ids in (
                (self._compacted, compacted),
                (self._loose, uncompacted),
            ):
                for batch_id in filter(batch_filter, batch_ids):
                    paths_by_root.setdefault(root.path, []).append(
                        (root / f"day={day}" / f"batch_id={batch_id}").path
                    )
        df = inline_rows(spark, schema, [])
        for root, paths in paths_by_root.items():
            df = df.unionByName(
                spark.read.schema(schema).option("basePath", root).parquet(*paths)
            )
        return df

    def _write(
        self, df: DataFrame, root: Location, batch_id: int, *, rebalance: bool = True
    ) -> None:
        """Write a batch, committing each partition by rename. Rebalancing writes one file per small partition."""
        df = df.select(self.columns).withColumn("batch_id", lit(batch_id))
        output_df = df.hint("rebalance", "day") if rebalance else df
        writer = with_key_hash(output_df, self.keys).write.options(
            partitionOverwriteMode="dynamic", **WRITER_OPTIONS
        )
        writer.parquet(root.path, mode="overwrite", partitionBy=["day", "batch_id"])


def distinct_days(df: DataFrame) -> list[int]:
    """Return the sorted distinct ``day`` values. Safe to collect, as there is at most one per calendar date."""
    return sorted(df.agg(collect_set("day")).first()[0])


def _partition_values(folder: Location) -> list[int]:
    """Parse integer partition values from the ``key=value`` subdirectory names."""
    return [int(name.partition("=")[2]) for name in folder.names() if "=" in name]
