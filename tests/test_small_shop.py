"""Test each pipeline stage against hand-computed results for the small shop dataset."""

from __future__ import annotations

from dataclasses import replace

import pytest

from dwellrank.errors import MissingColumnsError
from dwellrank.model.factors import FactorModel, ModelSize
from dwellrank.model.scoring import (
    rank_brand_audiences,
    predict_pairs,
    rank_brands,
    similar_brands,
)
from dwellrank.operators.audits import profile_stages, audit_dropped_views
from dwellrank.operators.interactions import (
    Lookups,
    aggregate_interactions,
    interactions,
)
from dwellrank.operators.ranking import format_lists
from dwellrank.operators.restrictions import no_affinity_users, restricted_brands
from dwellrank.operators.shares import decayed_shares, positive_shares
from dwellrank.plans.ratings import prepare
from dwellrank.plans.recommend import build_filtered_lists
from dwellrank.session import inline_rows
from dwellrank.settings import ModelParams
from dwellrank.sources.shop import Shop
from tests.compare import assert_rows_equal
from tests.shops import (
    FACTORS_SCHEMA,
    RATINGS_SCHEMA,
    SMALL_SETTINGS,
    SMALL_WINDOW,
    small_shop,
)

SHARES = [("d1", "A", 0.6), ("d1", "B", 0.2), ("d2", "A", 0.25), ("d2", "T", 0.75)]


@pytest.fixture(scope="module")
def shop(spark):
    return small_shop(spark)


@pytest.fixture(scope="module")
def views(shop):
    return shop.item_views.filter(SMALL_WINDOW.covers())


@pytest.fixture(scope="module")
def ratings(spark):
    return inline_rows(spark, RATINGS_SCHEMA, SHARES)


@pytest.fixture(scope="module")
def restricted(shop):
    return restricted_brands(shop.item_categories, ["kids"])


@pytest.fixture(scope="module")
def model(spark):
    weights = [
        ("u", "d1", 2, 1.0),
        ("u", "d2", 2, 0.5),
        ("b", "A", 2, 0.1),
        ("b", "B", 1, 0.5),
        ("b", "T", 1, 1.5),
    ]
    factors = inline_rows(
        spark, FACTORS_SCHEMA, [(*row[:3], [row[3]]) for row in weights]
    )
    return FactorModel(factors, ModelParams(n_factors=1), ModelSize(2, 3, 4))


def test_interactions(shop, views):
    d1_rows = [
        ("20240108", "d1", "A", 30.0),
        ("20240110", "d1", "B", 10.0),
        ("20240110", "d1", "T", 0.0),
    ]
    d2_rows = [("20240109", "d2", "A", 5.0), ("20240110", "d2", "T", 15.0)]
    assert_rows_equal(
        interactions(views, Lookups(shop)),
        [*d1_rows, ("20240110", "d1", None, 10.0), *d2_rows, *d2_rows],
    )


def test_count_once_deduplicates_memberships(shop, views):
    assert (
        interactions(views, Lookups(shop, count_once=True))
        .filter("userid = 'd2'")
        .count()
        == 2
    )
    assert prepare(shop, replace(SMALL_SETTINGS, count_once=True)).n_interactions == 6


def test_audit_accounts_for_every_view(shop):
    expected = [
        ("outside_window", 2, 198.0, 0),
        ("no_device", 0, 0.0, 0),
        ("unmapped_device", 1, 8.0, 0),
        ("not_graded", 1, 8.0, 0),
        ("unknown_item", 1, 7.0, 0),
        ("deal_item", 1, 50.0, 0),
        ("kept", 6, 70.0, 8),
    ]
    assert_rows_equal(audit_dropped_views(shop, SMALL_WINDOW), expected)


def test_profile_counts_null_brand(shop, views):
    totals = aggregate_interactions(views, Lookups(shop))
    profile = profile_stages(
        {"all": totals, "none": totals.filter("userid = 'nobody'")}
    )
    assert_rows_equal(profile, [("all", 2, 4, 8, 100.0), ("none", 0, 0, 0, None)])


def test_total_dwell_time_includes_null_brand(shop, views):
    assert_rows_equal(
        positive_shares(aggregate_interactions(views, Lookups(shop))), SHARES
    )


def test_decayed_dwell_time_is_rounded_per_view(shop, views):
    shares = decayed_shares(views, Lookups(shop), SMALL_WINDOW.target).drop(
        "tot_stay", "staytime_ratio"
    )
    d1_rows = [("d1", "A", 27.0, 2), ("d1", "B", 10.0, 0), ("d1", "T", 0.0, 0)]
    assert_rows_equal(shares, [*d1_rows, ("d2", "A", 10.0, 1), ("d2", "T", 28.0, 0)])


def test_affinity_requires_restricted_brand_rating(ratings, restricted):
    assert_rows_equal(restricted, [("T",)])
    assert_rows_equal(no_affinity_users(ratings, restricted), [("d1", 2)])
    assert_rows_equal(
        no_affinity_users(ratings, restricted.filter("false")), [("d1", 2), ("d2", 2)]
    )


def test_ratings_override_clipped_predictions_and_ties_break_by_brand_code(
    model, ratings, restricted
):
    expected = [
        ("d1", 1, "T", 1.0, False, True),
        ("d1", 2, "A", 0.6, True, False),
        ("d1", 3, "B", 0.2, True, False),
        ("d2", 1, "T", 0.75, True, False),
        ("d2", 2, "A", 0.25, True, False),
        ("d2", 3, "B", 0.25, False, False),
    ]
    assert_rows_equal(rank_brands(model, ratings, restricted), expected)


@pytest.mark.parametrize(
    ("length", "refill", "expected"),
    [
        (2, False, [("d1", "A", "0.6"), ("d2", "T,A", "0.75,0.25")]),
        (1, False, [("d1", "", ""), ("d2", "T", "0.75")]),
        (1, True, [("d1", "A", "0.6"), ("d2", "T", "0.75")]),
    ],
)
def test_filtering_restricted_brands_shortens_lists_unless_refilled(
    model, ratings, restricted, length, refill, expected
):
    settings = replace(SMALL_SETTINGS, list_length=length, refill=refill)
    assert_rows_equal(
        format_lists(build_filtered_lists(model, ratings, restricted, settings)),
        expected,
    )


def test_restricted_audiences_include_only_users_with_affinity(
    model, ratings, restricted
):
    assert_rows_equal(
        rank_brand_audiences(model, ratings, restricted, 5), [("B", 1, "d2", 0.25)]
    )


def test_prediction_is_null_for_unknown_ids(spark, model, ratings):
    expected = [
        ("d1", "A", "rated", 0.1),
        ("d1", "T", "new", 1.0),
        ("d1", "Z", "unknown_brand", None),
        ("d9", "Z", "unknown_user", None),
    ]
    pairs = inline_rows(
        spark, "userid string, brand_cd string", [row[:2] for row in expected]
    )
    assert_rows_equal(predict_pairs(model, ratings, pairs), expected)


def test_brand_with_zero_vector_has_no_neighbors(spark):
    factors = inline_rows(
        spark,
        FACTORS_SCHEMA,
        [("b", "A", 1, [3, 4]), ("b", "B", 1, [2, 0]), ("b", "Z", 1, [0, 0])],
    )
    actual = similar_brands(
        FactorModel(factors, ModelParams(n_factors=2), ModelSize(0, 3, 3))
    )
    assert_rows_equal(
        actual.drop("n_ratings", "features"),
        [("A", ["B"], [0.6]), ("B", ["A"], [0.6]), ("Z", [], [])],
    )


def test_source_columns_are_cast_to_expected_types(spark):
    views = [(20240110, 7, "1", "4"), (20240110, 7, "not a number", "4")]
    shop = Shop.from_frames(
        item_views=inline_rows(
            spark, "dt int, pcid long, itemid string, staytime string", views
        ),
        device_map=inline_rows(spark, "pcid int, userid int", [(7, 5)]),
        member_grades=inline_rows(spark, "cust_no long, ec_cust_grd_cd int", [(5, 1)]),
        products=inline_rows(
            spark, "prd_id int, brd_id int, deal_flag string", [(1, 12, "N")]
        ),
    )
    views_in_window = shop.item_views.filter(SMALL_WINDOW.covers())
    assert_rows_equal(
        interactions(views_in_window, Lookups(shop)), [("20240110", "7", "12", 4.0)]
    )


def test_source_missing_required_column_is_rejected(shop):
    with pytest.raises(MissingColumnsError, match="deal_flag"):
        Shop.from_frames(products=shop.products.drop("deal_flag")).table("products")
