"""Merge-on-read upserts and deletes on plain Parquet, writing only the changed keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, expr, lit, rank
from pyspark.sql.types import StructType

from dwellrank.session import inline_rows
from dwellrank.sources.files import Location
from dwellrank.sources.probing import KEY_HASH, WRITER_OPTIONS, KeyProbe, with_key_hash
from dwellrank.sources.scratch import scratch_scope

_COMMITTED = "_committed.json"


class KeyedTable:
    """A single-writer table updated in numbered versions, such as one per streaming micro-batch.

    Each version stores only the changed keys, and its rows supersede all earlier rows for those keys.
    A version becomes visible once its commit marker is written. Commits are idempotent, so batches can be
    replayed safely. After every ``compact_every`` versions the table is compacted into a snapshot, so a read
    never scans more than that many directories. Key matching is null-safe.
    """

    def __init__(
        self,
        folder: Location,
        schema: str,
        keys: Sequence[str],
        compact_every: int = 20,
    ) -> None:
        self.folder = folder
        self.schema = schema
        self.keys = list(keys)
        self.columns = StructType.fromDDL(schema).names
        self.compact_every = compact_every

    def has(self, version: int) -> bool:
        return (self._folder("changes", version) / _COMMITTED).exists()

    def latest_version(self) -> int | None:
        active_dirs = self._live_folders()
        return int(active_dirs[0].partition("-")[0]) if active_dirs else None

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table's current state, or its state immediately prior to version ``before``."""
        return self._newest(self._scan(self._live_folders(before)))

    def rows_for(self, probe: KeyProbe, before: int | None = None) -> DataFrame:
        """Like ``read``, but return only rows that match the probe's keys. Other keys are filtered out of the scan."""
        return self._newest(probe.find_in(self._scan(self._live_folders(before))))

    def written_in(self, version: int) -> DataFrame:
        """Return the rows committed in a version, including tombstones."""
        return self._scan([self._name("changes", version)]).select(self.columns)

    def commit(self, version: int, df: DataFrame, delete_where: str = "false") -> None:
        """Upsert rows as the given version. Rows matching ``delete_where`` delete their key instead."""
        if not self.has(version):
            metadata_columns = [
                lit(version).cast("long").alias("_version"),
                expr(delete_where).alias("_deleted"),
            ]
            self._write(
                df.select(*self.columns, *metadata_columns),
                self._folder("changes", version),
            )
        self._compact_if_due()

    def merge(
        self,
        version: int,
        updates: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Union the updates with the existing rows for their keys, apply ``combine`` and commit the result."""
        if self.has(version):
            return
        if self.latest_version() is None:
            self.commit(version, combine(updates))
            return
        with scratch_scope():
            probe = KeyProbe(updates, self.keys)
            self.commit(
                version,
                combine(
                    self.rows_for(probe).select(updates.columns).unionByName(probe.rows)
                ),
            )

    def _compact_if_due(self) -> None:
        if len(self._live_folders()) > self.compact_every:
            version = self.latest_version()
            snapshot_df = self.read().withColumns(
                {"_version": lit(version).cast("long"), "_deleted": lit(False)}
            )
            self._write(snapshot_df, self._folder("snapshot", version))

    def _live_folders(self, before: int | None = None) -> list[str]:
        """List committed directories, newest first, up to and including the latest snapshot."""
        active_dirs = []
        for name in reversed(self.folder.names()):
            version, _, kind = name.partition("-")
            if not version.isdigit() or (before is not None and int(version) >= before):
                continue
            if (self.folder / name / _COMMITTED).exists():
                active_dirs.append(name)
                if kind == "snapshot":
                    break
        return active_dirs

    def _scan(self, dir_names: Sequence[str]) -> DataFrame:
        spark = self.folder.spark
        schema = f"{self.schema}, _version long, _deleted boolean, {KEY_HASH} long"
        if not dir_names:
            return inline_rows(spark, schema, [])
        return spark.read.schema(schema).parquet(
            *((self.folder / name).path for name in dir_names)
        )

    def _newest(self, history_df: DataFrame) -> DataFrame:
        version_rank = rank().over(
            Window.partitionBy(self.keys).orderBy(desc("_version"))
        )
        return (
            history_df.withColumn("_age", version_rank)
            .filter("_age = 1 AND NOT _deleted")
            .select(self.columns)
        )

    def _write(self, df: DataFrame, folder: Location) -> None:
        sorted_df = with_key_hash(df, self.keys).sortWithinPartitions(self.keys)
        sorted_df.write.options(**WRITER_OPTIONS).mode("overwrite").parquet(folder.path)
        (folder / _COMMITTED).write_json({"keys": self.keys})

    def _folder(self, kind: str, version: int) -> Location:
        return self.folder / self._name(kind, version)

    @staticmethod
    def _name(kind: str, version: int) -> str:
        return f"{version:012d}-{kind}"
