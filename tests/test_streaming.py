"""Test that streaming jobs match batch results regardless of arrival order, failures and restarts."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import rand, to_date

from dwellrank.model.problem import TrainingProblem
from dwellrank.model.training import fit
from dwellrank.plans.ratings import prepare
from dwellrank.plans.recommend import prepare_training_data
from dwellrank.queries import streams
from dwellrank.queries.standard import SETTINGS
from dwellrank.session import inline_rows
from dwellrank.settings import ModelParams
from dwellrank.sources.files import Location
from dwellrank.sources.shop import Shop
from dwellrank.streaming.activity import BrandDayStream, EligibilityStream
from dwellrank.streaming.job import read_file_stream
from dwellrank.streaming.purchases import RecentPurchaseStream, ViewedPurchaseStream
from dwellrank.streaming.recommendations import RecommendationStream
from dwellrank.streaming.shares import (
    DecayedDwellStream,
    DwellShareStream,
    TopBrandStream,
)
from dwellrank.streaming.views import InteractionStream, UniqueViewStream
from tests.brute_force import DenseRatings
from tests.compare import assert_rows_equal
from tests.failures import crash_on_call
from tests.shops import (
    RATINGS_SCHEMA,
    SMALL_SETTINGS,
    edge_case_rows,
    small_shop,
    source,
    view,
    write_shop,
)

VIEWS = ["item_views"]
JOBS = {
    "stream_interactions": (
        lambda folder, shop: InteractionStream(folder, shop, f"t_{uuid.uuid4().hex}"),
        VIEWS,
    ),
    "stream_unique_views": (lambda folder, _: UniqueViewStream(folder), VIEWS),
    "stream_dwell_shares": (DwellShareStream, VIEWS),
    "stream_top_brands": (TopBrandStream, VIEWS),
    "stream_decayed_dwell": (DecayedDwellStream, VIEWS),
    "stream_brand_days": (BrandDayStream, VIEWS),
    "stream_user_eligibility": (EligibilityStream, VIEWS),
    "stream_recent_purchases": (
        lambda folder, _: RecentPurchaseStream(folder),
        ["purchases"],
    ),
    "stream_viewed_purchases": (
        lambda folder, _: ViewedPurchaseStream(folder),
        [*VIEWS, "purchases"],
    ),
}


def deliver(job, **tables):
    """Append rows to each source's input directory and run the job until they are processed."""
    paths = {table: (job.folder / "in" / table).path for table in tables}
    for table, df in tables.items():
        df.coalesce(1).write.mode("append").parquet(paths[table])
    job.start(
        *(
            read_file_stream(job.folder.spark, table, path)
            for table, path in paths.items()
        )
    ).awaitTermination()


def deliver_views(job, *rows):
    deliver(job, item_views=source(job.folder.spark, "item_views", list(rows)))


@pytest.fixture(scope="module")
def scrambled(spark, data_root, tmp_path_factory):
    """Run every job on edge-case rows split randomly into micro-batches, replaying the second batch."""
    data_dir = write_shop(
        f"{data_root}/sf0.001",
        tmp_path_factory.mktemp("shop"),
        edge_case_rows(),
        keep_sample=False,
    )
    shop = Shop.from_folder(spark, data_dir)
    root = tmp_path_factory.mktemp("streams")

    def run_job(name):
        job_factory, tables = JOBS[name]
        job = job_factory(Location(spark, str(root / name)), shop)
        source_dfs = {
            table: shop.table(table).withColumn("part", (rand(1) * 3).cast("int"))
            for table in tables
        }
        for batch_id in range(3):
            deliver(
                job,
                **{
                    table: df.filter(f"part = {batch_id}").drop("part")
                    for table, df in source_dfs.items()
                },
            )
            if batch_id == 1:
                for commit_file in ("1", ".1.crc"):
                    (root / name / "checkpoint" / "commits" / commit_file).unlink()
        return job.result()

    with ThreadPoolExecutor(4) as pool:
        yield data_dir, {name: pool.submit(run_job, name) for name in JOBS}


def test_top_brand_stream_recovers_from_crash_between_table_commits(spark, folder):
    job = TopBrandStream(folder, small_shop(spark), k=1)
    deliver_views(
        job,
        view("20240101", "d1", 1, 3),
        view("20240101", "d1", 2, 1),
        view("20240101", "d2", 1, 5),
    )
    assert_rows_equal(job.result(), [("d1", "A", "0.75"), ("d2", "A", "1.0")])

    with crash_on_call(job.lists, "commit"), pytest.raises(StreamingQueryException):
        deliver_views(job, view("20240102", "d1", 2, 8), view("20240102", "d2", 1, -5))
    deliver_views(job)
    assert_rows_equal(job.result(), [("d1", "B", "0.75")])

    deliver_views(job, view("20240103", "d1", 1, 8))
    assert_rows_equal(job.result(), [("d1", "A", "0.55")])


def test_views_logged_after_grace_period_are_quarantined(spark, folder):
    job = BrandDayStream(folder, small_shop(spark))
    on_time_view = view("20240101", "d1", 1, 3, "2024-01-03T23:59")
    late_view = view("20240101", "d2", 1, 4, "2024-01-04")
    deliver_views(
        job, on_time_view, late_view, view("20240101", "d1", 2, None, "2024-01-04")
    )
    assert_rows_equal(
        job.result(), [("20240101", "A", 1, 1, 3.0, 2), ("20240101", "B", 0, 0, 0.0, 1)]
    )
    quarantined_df = job.too_late().select("userid", "brand_cd", "staytime")
    assert_rows_equal(
        quarantined_df, [("d2", "A", 4.0), ("d2", "A", 4.0), ("d1", "B", None)]
    )


def test_recommendation_stream_emits_only_changed_lists(spark, folder):
    shop = small_shop(spark)
    model = fit(
        TrainingProblem(prepare(shop, SMALL_SETTINGS).ratings(), SMALL_SETTINGS.model)
    )
    job = RecommendationStream(folder, shop, model, SMALL_SETTINGS)
    deliver_views(
        job,
        view("20240110", "d1", 1, 4),
        view("20240110", "d2", 3, 4),
        view("20230101", "d1", 3, 99),
    )
    initial_lists = {row.userid: row.brand.split(",") for row in job.result().collect()}
    assert (initial_lists["d1"], initial_lists["d2"][0]) == (["A", "B"], "T")

    # d2 views the same brand again, so its shares are unchanged, while d1 gains affinity.
    deliver_views(job, view("20240111", "d2", 3, 9), view("20240111", "d1", 3, 12))
    [changed_row] = job.changes(1).collect()
    assert (
        changed_row.userid,
        changed_row.brand[0],
        changed_row.score.split(",")[0],
    ) == ("d1", "T", "0.75")

    deliver_views(job, view("20240112", "d2", 3, -13))
    assert_rows_equal(job.changes(2), [("d2", None, None, 2)])
    assert_rows_equal(job.result(), [changed_row])


def test_model_refresh_updates_brand_factors_and_adds_new_brands(spark, folder):
    model = fit(
        TrainingProblem(
            inline_rows(spark, RATINGS_SCHEMA, [("d1", "A", 1.0)]), SMALL_SETTINGS.model
        )
    )
    job = RecommendationStream(
        folder,
        small_shop(spark),
        model,
        SMALL_SETTINGS,
        refresh_every=2,
        refresh_epochs=2,
    )
    deliver_views(job, view("20240110", "d1", 1, 4), view("20240110", "d2", 2, 4))
    assert_rows_equal(job.result(), [("d1", "A", "1.0", 0)])

    with crash_on_call(job.lists, "commit"), pytest.raises(StreamingQueryException):
        deliver_views(job, view("20240111", "d2", 2, 1))
    deliver_views(job)
    assert_rows_equal(job.result().drop("score"), [("d1", "A,B", 1), ("d2", "B,A", 1)])
    assert (
        job.model_at(2).brands.filter("brand_cd = 'A'").first().features
        != model.brands.first().features
    )


def test_window_advances_with_arrival_time_and_expires_old_views(spark, folder):
    shop = small_shop(spark)
    model = fit(
        TrainingProblem(prepare(shop, SMALL_SETTINGS).ratings(), SMALL_SETTINGS.model)
    )
    job = RecommendationStream(folder, shop, model, SMALL_SETTINGS)
    deliver_views(
        job,
        view("20240108", "d1", 3, 9),
        view("20240110", "d1", 1, 1),
        view("20240108", "d2", 1, 4),
    )
    assert {row.userid: "T" in row.brand for row in job.result().collect()} == {
        "d1": True,
        "d2": False,
    }

    deliver_views(job, view("20991231", "d2", 3, 500, "2024-01-10"))
    assert_rows_equal(job.changes(1), [])

    # Even a non-member's view advances the window by a day. d1 loses its affinity, and d2 has no views in the window.
    deliver_views(job, view("20240111", "d4", 1, 1))
    assert job.window_at(2) == SMALL_SETTINGS.window.shifted(1)
    assert_rows_equal(job.result().drop("score"), [("d1", "A,B", 2)])
    assert_rows_equal(
        job.totals.read().select("userid", "dt"),
        [("d1", "20240110"), ("d2", "20991231")],
    )


def test_streaming_recommendations_approximate_batch_results(
    spark, data_root, monkeypatch
):
    data_dir, training_dfs = f"{data_root}/sf0.01", []
    shop = Shop.from_folder(spark, data_dir)
    monkeypatch.setattr(
        streams,
        "fit",
        lambda problem: training_dfs.append(problem.ratings) or fit(problem),
    )
    streamed = {
        row.userid: (
            dict(zip(row.brand.split(","), map(float, row.score.split(","))))
            if row.score
            else {}
        )
        for row in streams.stream_model_updates(spark, data_dir).collect()
    }
    initial_shop = Shop(
        lambda name: shop.table(name).filter(
            "logged_at < '2024-03-11'" if name in VIEWS else "true"
        )
    )
    assert_rows_equal(training_dfs[0], prepare(initial_shop, SETTINGS).ratings())

    [last_day] = shop.item_views.agg(to_date(F.max("logged_at"))).first()
    data = prepare_training_data(
        shop, replace(SETTINGS, window=replace(SETTINGS.window, target=last_day))
    )
    ratings = data.ratings.collect()
    restricted = {row.brand_cd for row in data.restricted.collect()}
    baseline, reseeded = (
        DenseRatings(ratings, ModelParams(seed=seed)).lists(restricted)
        for seed in (42, 43)
    )
    assert set(streamed) == set(baseline)
    score_pairs = [
        (streamed[user][brand], share)
        for user, brand, share in ratings
        if brand in streamed[user]
    ]
    assert all(score == round(share * 1000) / 1000 for score, share in score_pairs)

    def count_baseline_overlap(lists):
        return sum(
            len(dict(lists[user]).keys() & dict(entries).keys())
            for user, entries in baseline.items()
        )

    # Many predictions are nearly tied, so compare against the overlap between two batch runs with different seeds.
    assert count_baseline_overlap(streamed) > count_baseline_overlap(reseeded)
    assert len(score_pairs) == pytest.approx(
        sum(brand in dict(baseline[user]) for user, brand, _ in ratings), rel=0.1
    )
