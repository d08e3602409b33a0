"""Test limits on broadcast size, shuffles and per-task memory using synthetic data."""

from __future__ import annotations

import re
from contextlib import closing
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from dwellrank.model import broadcast_solver, fold_in, search
from dwellrank.model.als import fit_als
from dwellrank.model.factors import BRAND_SIDE
from dwellrank.model.problem import TrainingProblem
from dwellrank.model.propensity import predict_purchase_propensity
from dwellrank.model.training import fit
from dwellrank.operators.catalog_gaps import infer_missing_brands
from dwellrank.operators.interactions import Lookups, interactions
from dwellrank.plans.daily_dwell import DailyDwell
from dwellrank.plans.ratings import prepare, ratings_by_target
from dwellrank.session import inline_rows
from dwellrank.settings import JobSettings
from dwellrank.sources import probing
from dwellrank.sources.distinct_table import DistinctTable
from dwellrank.sources.keyed_table import KeyedTable
from dwellrank.sources.scratch import materialize
from dwellrank.streaming.activity import BrandDayStream, EligibilityStream
from dwellrank.streaming.recommendations import RecommendationStream
from tests.brute_force import DenseRatings, solve_nonnegative_features
from tests.compare import assert_rows_equal
from tests.shops import (
    RATINGS_SCHEMA,
    SMALL_SETTINGS,
    SMALL_WINDOW,
    random_ratings,
    small_shop,
)
from tests.test_storage import metric_sum


@pytest.mark.parametrize("n_keys", [8000, 20_000])
def test_key_probe_broadcast_size_is_bounded(
    spark, folder, set_conf, monkeypatch, n_keys
):
    history_df = spark.range(30_000).selectExpr(
        "nullif(string(id), '7') AS key", "int(id) AS value"
    )
    table = KeyedTable(folder, "key string, value int", ["key"])
    table.commit(0, history_df)
    set_conf("spark.sql.adaptive.enabled", False)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(probing, "_MAX_BROADCAST_HASHES", 1000)
    matched_df = table.rows_for(
        probing.KeyProbe(history_df.filter(f"value < {n_keys}"), ["key"])
    )
    assert sorted(row.value for row in matched_df.collect()) == list(range(n_keys))
    assert (
        metric_sum(
            matched_df._jdf.queryExecution().executedPlan(),
            "BroadcastExchange",
            "numOutputRows",
        )
        <= 1000
    )


def executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written during the test."""
    plans = []
    original_init = DataFrameWriter.__init__

    def spy_init(writer: DataFrameWriter, df: DataFrame) -> None:
        plans.append(executed_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", spy_init)
    return plans


def test_broadcast_als_avoids_feature_shuffle_and_matches_join_based_als(
    spark, written_plans
):
    ratings = inline_rows(spark, RATINGS_SCHEMA, random_ratings(40, 8, 2))
    broadcast_model = fit_als(ratings, SMALL_SETTINGS.model)
    assert not any("array_append(features" in plan for plan in written_plans)
    assert_rows_equal(
        broadcast_model.factors,
        fit_als(ratings, SMALL_SETTINGS.model, max_sent_brands=0).factors,
    )


@pytest.mark.parametrize("n_exchanges", [1, 10])
def test_block_pivoting_minimizes_loss_for_varying_rating_counts(
    monkeypatch, n_exchanges
):
    monkeypatch.setattr(fold_in, "_EXCHANGES", n_exchanges)
    monkeypatch.setattr(fold_in, "_SHARES_PER_STACK", 10)
    rng = np.random.default_rng(1)
    factors = rng.random((30, 4)) ** 3
    brand_indices = [
        rng.choice(30, length, replace=False) for length in rng.integers(1, 9, 40)
    ]
    ratios = [rng.random(len(idx)) ** 4 for idx in brand_indices]
    expected = [
        solve_nonnegative_features(factors[idx], shares, 0.02)
        for idx, shares in zip(brand_indices, ratios)
    ]
    actual = fold_in.solve_batch_features(
        factors, pa.array(brand_indices), pa.array(ratios), 0.02
    )
    np.testing.assert_allclose(actual, expected, atol=1e-7)


def test_block_size_is_bounded_with_many_users_and_few_brands(spark):
    empty_df = spark.range(0)
    n_users = 10_000_000
    n_ratings = 900_000_000
    users = search.VectorTable(empty_df, "userid", n_users)
    brands = search.VectorTable(empty_df, "brand_cd", 1000)
    n_user_blocks, n_brand_blocks = search._choose_block_counts(
        users, brands, search.Exclusions(empty_df, n_ratings)
    )
    assert (
        n_brand_blocks == 1
        and n_users / n_user_blocks <= 5000
        and n_ratings / n_user_blocks <= 200_000
    )


def test_stream_updates_daily_totals_without_join(spark, folder, written_plans):
    shop = small_shop(spark)
    job = RecommendationStream(folder, shop, mock.Mock(), SMALL_SETTINGS)
    job._add_and_expire(shop.item_views, 0, SMALL_WINDOW, SMALL_WINDOW)
    assert "Join" not in written_plans[-1]
    assert job.totals.read().count() == 7
    job._add_and_expire(
        shop.item_views.limit(0), 1, SMALL_WINDOW, SMALL_WINDOW.shifted(3)
    )
    assert_rows_equal(job.totals.read(), [("d1", "20240111", "A", 1, 99.0)])


def test_multi_window_ratings_aggregate_per_pair_and_use_explicit_partition_count(
    spark, written_plans
):
    shop = small_shop(spark)
    minimums = SMALL_SETTINGS.minimums
    windows = [SMALL_WINDOW.shifted(-1), SMALL_WINDOW]
    ratings = ratings_by_target(shop, windows, minimums)
    assert not any(
        re.search(r"keys=\[target_dt#\d+, userid", plan) for plan in written_plans
    )
    assert re.findall(
        r"Exchange hashpartitioning.*\), (\w+)", executed_plan(ratings)
    ) == ["REPARTITION_BY_NUM"]
    expected = {
        window.target_label: prepare(shop, JobSettings(window, minimums)).ratings()
        for window in windows
    }
    assert_rows_equal(
        ratings,
        [(target, *row) for target, df in expected.items() for row in df.collect()],
    )


@pytest.fixture
def stored_shop(spark):
    """Return the small shop dataset with its item views materialized to files."""
    shop = small_shop(spark)
    shop.item_views = materialize(shop.item_views)
    return shop


def count_view_scans(plans: list[str]) -> int:
    return sum(
        len(re.findall(r"FileScan parquet \[[^\]]*itemid", plan)) for plan in plans
    )


def test_eligibility_computes_counts_and_timestamps_in_one_scan(
    stored_shop, folder, set_conf, written_plans
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    job = EligibilityStream(folder, stored_shop, 3, ["kids"])
    job.apply(stored_shop.item_views.coalesce(1), 0)
    assert count_view_scans(written_plans) == 1
    eligibility_df = job.result().selectExpr(
        "userid", "n_events", "day(eligible_at)", "day(affinity_at)"
    )
    assert_rows_equal(eligibility_df, [("d1", 5, 10, None), ("d2", 4, 10, 10)])


def test_brand_day_stream_shuffles_views_only_for_lookup_joins(
    stored_shop, folder, set_conf, written_plans
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    job = BrandDayStream(folder, stored_shop, grace_days=10_000)
    job.apply(stored_shop.item_views.filter(SMALL_WINDOW.covers()), 0)
    [plan] = [plan for plan in written_plans if count_view_scans([plan])]
    assert (
        plan.count("Exchange hashpartitioning") == 2 * plan.count("SortMergeJoin") == 4
    )
    df = interactions(
        stored_shop.item_views.filter(SMALL_WINDOW.covers()), job.lookups
    ).dropna(subset="brand_cd")
    assert_rows_equal(
        job.result().select("dt", "brand_cd", "n_events"),
        df.groupBy("dt", "brand_cd").count(),
    )


def test_propensity_scans_views_once_for_both_windows(stored_shop, written_plans):
    scored_df = predict_purchase_propensity(stored_shop, SMALL_WINDOW, horizon=1)
    assert count_view_scans([*written_plans, executed_plan(scored_df)]) == 1
    assert_rows_equal(
        scored_df.drop("probability"),
        [("d1", "A"), ("d1", "B"), ("d1", "T"), ("d2", "A"), ("d2", "T")],
    )


def test_epoch_uses_one_python_worker_per_task_and_small_arrow_batches(
    spark, monkeypatch
):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    calls = []
    original_checkpoint = broadcast_solver.checkpoint

    def spy_checkpoint(df: DataFrame) -> DataFrame:
        calls.append((executed_plan(df).count("MapInArrow"), spark.conf.get(conf_key)))
        return original_checkpoint(df)

    monkeypatch.setattr(broadcast_solver, "checkpoint", spy_checkpoint)
    original_value = spark.conf.get(conf_key)
    fit(
        TrainingProblem(
            inline_rows(spark, RATINGS_SCHEMA, random_ratings(40, 8, 2)),
            SMALL_SETTINGS.model,
        )
    )
    assert calls == [(1, str(2**20))] and spark.conf.get(conf_key) == original_value


def test_infer_missing_brands_shuffles_twice_by_device_day(
    stored_shop, set_conf, written_plans
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    inferred_df = infer_missing_brands(
        stored_shop.item_views.union(stored_shop.item_views), stored_shop.products
    )
    assert (
        sum(
            plan.count("hashpartitioning(pcid")
            for plan in [*written_plans, executed_plan(inferred_df)]
        )
        == 2
    )
    assert_rows_equal(inferred_df, [(5, 1, "B", 1, 1)])


def test_large_model_emits_fewer_partial_sums_after_first_epoch(spark, monkeypatch):
    monkeypatch.setattr(broadcast_solver, "_RATINGS_PER_TASK", 10)
    rows = random_ratings(40, 8, 2)
    problem = TrainingProblem(
        inline_rows(spark, RATINGS_SCHEMA, rows), SMALL_SETTINGS.model
    )
    brands = problem.at_start(problem.vocabulary(BRAND_SIDE), BRAND_SIDE).toArrow()
    with closing(broadcast_solver.BroadcastSolver(problem, brands)) as solver:
        partial_sum_counts = []
        for _ in range(problem.params.n_epochs):
            solver.step()
            partial_sum_counts.append(solver._state.filter("sums IS NOT NULL").count())
        assert partial_sum_counts[0] > 8 and partial_sum_counts[1] == 2
        assert_rows_equal(
            solver.factors(), DenseRatings(rows, problem.params).factor_rows()
        )


def test_daily_dwell_merge_writes_without_extra_shuffle(spark, folder, table):
    shop = small_shop(spark)
    daily_dwell = DailyDwell(Lookups(shop), table, folder)
    df_class = type(shop.item_views)
    with mock.patch.object(
        df_class, "hint", autospec=True, side_effect=df_class.hint
    ) as mock_hint:
        daily_dwell.merge("first", shop.item_views)
    mock_hint.assert_not_called()
    assert daily_dwell.read().count() == 8 and len(daily_dwell.read().inputFiles()) == 5


def test_distinct_table_deduplicates_without_extra_write_or_join(
    spark, folder, written_plans
):
    table = DistinctTable(folder, "value int")
    table.add(0, inline_rows(spark, table.schema, [(1, 1), (None, 1)]), [1])
    inserted_df = table.add(
        1, inline_rows(spark, table.schema, [(None, 1), (2, 1), (2, 1)]), [1]
    )
    assert len(written_plans) == 2 and "Join" not in written_plans[1]
    assert_rows_equal(inserted_df, [(2, 1, 1)])


def test_large_batch_skips_rebalance(spark, folder, written_plans):
    table = DistinctTable(folder, "value long")
    n_rows = 2 * probing.ROW_GROUP_ROWS * spark.sparkContext.defaultParallelism
    df = spark.range(n_rows).selectExpr("id AS value", "1 AS day")
    assert table.add(0, df.filter("value < 10"), [1]).count() == 10
    assert table.add(1, df, [1]).count() == n_rows - 10
    assert ["REBALANCE" in plan for plan in written_plans] == [True, False]
