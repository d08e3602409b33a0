"""Tests for idempotency and crash recovery in incremental batch jobs."""

from __future__ import annotations

import tempfile
from datetime import date
from unittest import mock

import pytest

from dwellrank.errors import MissingColumnsError
from dwellrank.functions.dates import logged_before
from dwellrank.operators.interactions import Lookups, aggregate_interactions
from dwellrank.plans import backfill, daily_dwell
from dwellrank.plans.daily_dwell import DailyDwell
from dwellrank.plans.sliding_window import SlidingTotals
from dwellrank.plans.view_log import ViewLog
from dwellrank.settings import DateWindow, ActivityThresholds
from dwellrank.sources import scratch
from dwellrank.sources.catalog import partition_values
from dwellrank.sources.files import Location
from tests.compare import assert_rows_equal
from tests.failures import SimulatedCrash, crash_on_call
from tests.shops import SMALL_TABLES, small_shop, source, view


def test_reloading_a_day_overwrites_only_its_partition(spark, folder, table):
    view_log = ViewLog(spark, table, f"{table}_quarantine")
    batches = {
        "first": [
            view("20240101", "d1", 1, 1),
            view("20240102", "d1", 1, 2),
            view(None, "d1", 1, 3, "2024-01-01"),
        ],
        "second": [
            view("20240102", "d2", 1, 5),
            view("20240102", "d2", 1, 5),
            view("", None, 1, 7, "2024-01-01"),
        ],
    }
    for name, rows in batches.items():
        source(spark, "item_views", rows).write.parquet((folder / name).path)
        view_log.load((folder / name).path)
    expected = [
        ("20240101", "stored", 1, 1, 1.0),
        ("20240102", "stored", 2, 1, 10.0),
        (None, "quarantined", 1, 1, 3.0),
        ("", "quarantined", 1, 0, 7.0),
    ]
    assert_rows_equal(view_log.summary(), expected)

    source(spark, "item_views", batches["second"][:2]).write.mode("overwrite").parquet(
        (folder / "second").path
    )
    view_log.load((folder / "second").path)
    assert_rows_equal(view_log.summary(), expected[:3])


def test_load_rejects_log_missing_a_required_column(spark, folder, table):
    small_shop(spark).item_views.drop("staytime").write.parquet((folder / "log").path)
    with pytest.raises(MissingColumnsError, match="staytime"):
        ViewLog(spark, table, f"{table}_quarantine").load((folder / "log").path)
    assert not spark.catalog.tableExists(table)


@pytest.mark.parametrize(
    "failure",
    [
        (Location, "write_json", 1),
        (daily_dwell, "replace_partitions", 1),
        (Location, "write_json", 2),
    ],
    ids=["while staging", "before the table changes", "after the table changed"],
)
def test_interrupted_batch_is_merged_exactly_once(spark, folder, table, failure):
    daily_totals = DailyDwell(Lookups(small_shop(spark)), table, folder)
    first_df, second_df, third_df = (
        source(spark, "item_views", [view("20240101", "d1", 5, dwell)])
        for dwell in (1, 10, 100)
    )
    assert daily_totals.merge(
        "first",
        first_df.union(source(spark, "item_views", [view("20240102", "d2", 1, 4)])),
    )
    with crash_on_call(*failure), pytest.raises(SimulatedCrash):
        daily_totals.merge("second", second_df)
    assert daily_totals.merge("third", third_df)
    daily_totals.merge("second", second_df)
    assert not daily_totals.merge("second", second_df)
    assert_rows_equal(
        daily_totals.read(),
        [("20240101", "d1", None, 3, 111.0), ("20240102", "d2", "A", 2, 8.0)],
    )


def test_interrupted_batch_recovers_without_scratch_folder(spark, folder, table):
    daily_totals = DailyDwell(Lookups(small_shop(spark)), table, folder)
    views_df = source(spark, "item_views", [view("20240101", "d1", 1, 4)])
    with tempfile.TemporaryDirectory() as scratch_dir, crash_on_call(
        daily_dwell, "replace_partitions"
    ), pytest.raises(SimulatedCrash):
        with mock.patch.object(
            scratch, "shared_folder", lambda _: Location(spark, scratch_dir)
        ):
            daily_totals.merge("first", views_df)
    assert not daily_totals.merge("first", views_df)
    assert_rows_equal(daily_totals.read(), [("20240101", "d1", "A", 1, 4.0)])


def test_sliding_totals_match_full_recompute(spark, folder):
    late_views = [
        view("20240108", "d1", 2, 3, "2024-01-10"),
        view("20240106", "d1", 2, 9, "2024-01-10"),
    ]
    shop = small_shop(spark, item_views=SMALL_TABLES["item_views"] + late_views)
    totals = SlidingTotals(shop, 2, folder)
    for day in (9, 10, 10, 13):
        window = DateWindow(date(2024, 1, day), 2)
        changes_df = totals.move_to(window.target)
        available_views_df = shop.item_views.filter(
            window.covers() & logged_before(window.shifted(1).target)
        )
        assert_rows_equal(
            totals.read(), aggregate_interactions(available_views_df, Lookups(shop))
        )
    assert ("d1", None, "delete", 1, 10.0, None, None) in changes_df.collect()
    with pytest.raises(ValueError, match="already past"):
        totals.move_to(date(2024, 1, 11))


def test_backfill_resumes_missing_partitions_and_recomputes_only_requested_dates(
    spark, table
):
    shop = small_shop(spark)
    thresholds = ActivityThresholds(1, 1)
    windows = [DateWindow(date(2024, 1, day), 0) for day in (6, 7, 8, 9)]
    with crash_on_call(backfill, "ratings_by_target", call=2), pytest.raises(
        SimulatedCrash
    ):
        backfill.backfill_ratings(shop, windows, thresholds, table, windows_per_pass=2)
    assert partition_values(spark, table) == {"20240106", "20240107"}

    with crash_on_call(backfill, "ratings_by_target", call=2):
        resumed_df = backfill.backfill_ratings(
            shop, windows, thresholds, table, windows_per_pass=2
        )
    assert_rows_equal(
        resumed_df,
        [
            ("20240107", "d1", "A", 1.0),
            ("20240108", "d1", "A", 1.0),
            ("20240109", "d2", "A", 1.0),
        ],
    )

    corrected_shop = small_shop(spark, item_views=[view("20240108", "d2", 2, 1)])
    backfill.backfill_ratings(corrected_shop, windows[2:], thresholds, table, redo=True)
    corrected_df = backfill.backfill_ratings(shop, windows, thresholds, table)
    assert_rows_equal(
        corrected_df, [("20240107", "d1", "A", 1.0), ("20240108", "d2", "B", 1.0)]
    )
