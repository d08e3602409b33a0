"""A date-partitioned table of user-brand totals, updated incrementally from batches of views."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set

from dwellrank.functions.dates import is_valid_day
from dwellrank.operators.interactions import (
    Lookups,
    merge_totals,
    aggregate_interactions,
)
from dwellrank.sources.catalog import create_partitioned_table, replace_partitions
from dwellrank.sources.files import Location
from dwellrank.sources.scratch import ManagedFolder, ScratchTable

log = logging.getLogger(__name__)

_KEYS = ("dt", "userid", "brand_cd")
_COLUMNS = "dt string, userid string, brand_cd string, n_events long, stay double"
_STAGED, _APPLIED = "staged.json", "applied.json"


@dataclass(frozen=True)
class DailyDwell:
    """A catalog ``table`` of daily totals and the ``journal`` folder that tracks the batches applied to it.

    Incrementing a total is not idempotent, but overwriting a partition is. Each batch therefore stages the full
    new contents of the affected partitions in the journal, writes a marker, and only then overwrites the table's
    partitions. After an interruption at any step, the next call completes the batch without double counting.
    """

    lookups: Lookups
    table: str
    journal: Location

    def merge(self, batch_id: str, views: DataFrame) -> bool:
        """Merge a batch of views into the daily totals. Return False if the batch was already applied."""
        create_partitioned_table(self.journal.spark, self.table, _COLUMNS, "dt")
        for name in self.journal.names():
            self._apply_if_staged(self.journal / name)
        entry = self.journal / batch_id
        if (entry / _APPLIED).exists():
            log.info("delivery %s is already in %s", batch_id, self.table)
            return False
        totals = aggregate_interactions(
            views.filter(is_valid_day()), self.lookups, ["dt"]
        )
        increment = ScratchTable(totals, days=collect_set("dt"))
        existing_totals = self.read().filter(col("dt").isin(increment.measures["days"]))
        staging_dir = ManagedFolder(self.journal.spark, "staged-days", parent=entry)
        # The aggregation reuses the range partitioning, which also yields few files per day, so the copy needs no shuffle.
        combined = existing_totals.unionByName(increment.rows).repartitionByRange(
            *_KEYS
        )
        merge_totals(combined, _KEYS).sortWithinPartitions(*_KEYS).write.parquet(
            staging_dir.path
        )
        (entry / _STAGED).write_json({"path": staging_dir.qualified()})
        self._apply_if_staged(entry)
        increment.discard()
        staging_dir.remove()
        return True

    def read(self) -> DataFrame:
        """``(dt, userid, brand_cd, n_events, stay)``. The null brand has rows too, for the users' totals."""
        return self.journal.spark.table(self.table).select(*_KEYS, "n_events", "stay")

    def _apply_if_staged(self, entry: Location) -> None:
        if not (entry / _APPLIED).exists() and (entry / _STAGED).exists():
            df = entry.spark.read.schema(_COLUMNS).parquet(
                (entry / _STAGED).read_json()["path"]
            )
            (entry / _APPLIED).write_json(
                {
                    "days": sorted(
                        replace_partitions(df, self.table, "dt", rebalance=False)
                    )
                }
            )
