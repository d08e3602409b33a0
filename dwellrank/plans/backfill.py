"""Backfill ratings for past target dates into a date-partitioned table."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from dwellrank.plans.ratings import TARGET, ratings_by_target
from dwellrank.settings import DateWindow, ActivityThresholds
from dwellrank.sources.catalog import (
    create_partitioned_table,
    partition_values,
    replace_partitions,
)
from dwellrank.sources.scratch import scratch_scope
from dwellrank.sources.shop import Shop

log = logging.getLogger(__name__)

_COLUMNS = f"{TARGET} string, userid string, brand_cd string, staytime_ratio double"


def backfill_ratings(
    shop: Shop,
    windows: Sequence[DateWindow],
    minimums: ActivityThresholds,
    table: str,
    *,
    redo: bool = False,
    windows_per_pass: int = 7,
) -> DataFrame:
    """Write each window's ratings to its target date's partition and return the rows for those dates.

    Existing partitions are skipped, so rerunning an interrupted backfill resumes it. With ``redo``
    they are overwritten instead. Partitions for other dates are never modified.
    """
    spark = shop.item_views.sparkSession
    create_partitioned_table(spark, table, _COLUMNS, TARGET)
    completed_targets = set() if redo else partition_values(spark, table)
    pending_windows = [
        window for window in windows if window.target_label not in completed_targets
    ]
    for offset in range(0, len(pending_windows), windows_per_pass):
        batch = pending_windows[offset : offset + windows_per_pass]
        targets = [window.target_label for window in batch]
        with scratch_scope():
            replace_partitions(
                ratings_by_target(shop, batch, minimums),
                table,
                TARGET,
                expected=targets,
            )
        log.info("backfilled %s", ", ".join(targets))
    partition_filter = col(TARGET).isin([window.target_label for window in windows])
    return (
        spark.table(table)
        .filter(partition_filter)
        .select(TARGET, "userid", "brand_cd", "staytime_ratio")
    )
