"""Check reports against hand-computed results on a small synthetic dataset with ties, nulls and a zero total."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

import pytest

from dwellrank.model.factors import FactorModel, ModelSize
from dwellrank.model.scoring import explain
from dwellrank.operators.backtests import brand_exposure, list_diversity
from dwellrank.operators.catalog_gaps import restriction_gaps
from dwellrank.session import inline_rows
from dwellrank.settings import TODDLER_CATEGORIES, ModelParams
from tests.compare import assert_rows_equal
from tests.query_runner import QueryRunner
from tests.shops import FACTORS_SCHEMA, RATINGS_SCHEMA, view, write_shop

KIDS = TODDLER_CATEGORIES[0]
NOON = datetime(2024, 3, 18, 12)
TABLES = {
    "item_views": [
        # d1 has 60 s each on A and B, 0 s on T and 80 s with a null brand. It has exactly five branded views.
        view("20240220", "d1", 1, 30),
        view("20240220", "d1", 1, 30),
        view("20240220", "d1", 2, 20),
        view("20240301", "d1", 2, 40, "2024-03-04"),
        view("20240301", "d1", 3, 0),
        view("20240301", "d1", 5, 80),
        # d2 maps to two graded customers, so its views count twice.
        view("20240220", "d2", 1, 1000),
        view("20240301", "d2", 3, 3000),
        view("20240301", "d2", 1, 1000),
        # d3's dwell time sums to zero. Item 6 maps to both A and B.
        view("20240310", "d3", 6, 5, "2024-03-09T23:59"),
        view("20240310", "d3", 3, -10),
        view("20240229", "d4", 2, 8),
        view("20240229", "d4", 1, math.nan),
        # Ungraded customer, deal item, invalid date, date before the window, and null device ID.
        view("20240301", "d5", 1, 7),
        view("20240301", "d1", 4, 9),
        view("20240230", "d1", 1, 9, "2024-03-01"),
        view("20240208", "d1", 1, 9),
        view("20240301", None, 99, None),
    ],
    "device_map": [
        *zip("d1 d2 d2 d3 d4 d5 d6 d7".split(), "c1 c1 c2 c3 c4 c5 guest c3".split()),
        (None, "c1"),
    ],
    "member_grades": [
        ("c1", "G1"),
        ("c2", "G2"),
        ("c3", "G1"),
        ("c4", "G2"),
        ("c5", None),
    ],
    "products": [
        *(
            (item, brand, "N", "item")
            for item, brand in [
                (1, "A"),
                (1, "A"),
                (2, "B"),
                (3, "T"),
                (6, "A"),
                (6, "B"),
            ]
        ),
        *(
            (4, "B", "Y", "deal"),
            (5, None, "N", "rug"),
            (7, "C", "n", "mug"),
            (None, "A", "N", "ghost"),
        ),
    ],
    "item_categories": list(
        zip(
            "AAABBTTTU",
            ["home", "home", "art", "sofa", "home", KIDS, "toys", None, KIDS],
        )
    ),
    "purchases": [
        (1, "20240223", "d1", 1, NOON),
        (2, "20240219", "d2", 1, NOON),
        (3, "20240311", "d1", 2, NOON),
        (3, "20240311", "d1", 2, NOON),
        (4, "20240317", "d4", 6, NOON),
        (5, "20240318", "d2", 3, NOON),
        (6, None, "d1", 98, NOON),
        (7, "20240312", "d3", 3, NOON),
    ],
}

ACTIVE_DAY_COUNTS = {
    31: (1, 1, 1),
    19: (4, 2, 5),
    10: (2, 1, 2),
    9: (8, 3, 7),
    0: (2, 1, 3),
}
ROW_DUPLICATE_NULL_COUNTS = {
    "item_views": (18, 1, 1),
    "device_map": (9, 0, 1),
    "member_grades": (5, 0, 1),
    "products": (10, 1, 2),
    "item_categories": (9, 1, 1),
    "purchases": (8, 1, 1),
}
D1_AND_D2_SHARES = [
    ("A", 2, 2060.0, 2060 / 5200),
    ("B", 1, 60.0, 60 / 5200),
    ("T", 2, 3000.0, 3000 / 5200),
]
D2_SHARES = [("A", 1, 2000.0, 0.4), ("T", 1, 3000.0, 0.6)]
D3_SHARES = [("A", 1, 5.0, None), ("B", 1, 5.0, None), ("T", 1, -10.0, None)]
D4_SHARES = [("A", 1, 0.0, 0.0), ("B", 1, 8.0, 1.0)]
BANDS = {
    0: (5, 2, 0.4),
    3: (2, 1, 0.5),
    4: (1, 0, 0.0),
    6: (1, 0, 0.0),
    10: (1, 1, 1.0),
}
COUNTS_AFTER_PRUNING = {(1, 1): (17, 4, 3, 10), (5, 1): (12, 2, 3, 5)}


def flatten_by_owner(**rows_by_owner: list[tuple]) -> list[tuple]:
    return [(owner, *row) for owner, rows in rows_by_owner.items() for row in rows]


EXPECTED = {
    "window_calendar": [
        (
            f"{date(2024, 3, 10) - timedelta(age):%Y%m%d}",
            age,
            *ACTIVE_DAY_COUNTS.get(age, (0, 0, 0)),
        )
        for age in range(61)
    ],
    "source_quality_report": [
        *(
            (table, metric, n)
            for table, counts in ROW_DUPLICATE_NULL_COUNTS.items()
            for metric, n in zip(
                ("total_rows", "repeated_rows", "rows_with_null"), counts
            )
        ),
        *flatten_by_owner(
            item_views=[("bad_date", 1), ("unknown_item", 1), ("bad_dwell", 2)],
            purchases=[("bad_date", 1), ("unknown_item", 1)],
            device_map=[("unknown_customer", 1), ("conflicting_keys", 1)],
            member_grades=[("conflicting_keys", 0)],
            products=[("conflicting_keys", 1)],
        ),
    ],
    "late_view_report": [
        ("20240208", 1, 0, 0, 0, 0.0, 0),
        ("20240220", 4, 0, 0, 0, 0.0, 0),
        ("20240229", 2, 0, 0, 0, 0.0, 0),
        ("20240301", 8, 1, 0, 3, 40.0, 3),
        ("20240310", 2, 0, 1, 0, 0.0, 0),
    ],
    "restriction_audit": [("T", 2, 1, 1, 1), ("U", 1, 1, 0, 0)],
    "product_brands": [
        (1, "A", 1),
        (2, "B", 1),
        (3, "T", 1),
        (5, None, 1),
        (6, "A", 2),
        (6, "B", 2),
    ],
    "deduplicated_shares": flatten_by_owner(
        d1=[
            ("A", 1, 2, 30.0, 30 / 170),
            ("B", 2, 2, 60.0, 60 / 170),
            ("T", 1, 1, 0.0, 0.0),
        ],
        d2=[("A", 2, 4, 2000.0, 0.4), ("T", 1, 2, 3000.0, 0.6)],
        d3=[("A", 1, 1, 5.0, None), ("B", 1, 1, 5.0, None), ("T", 1, 1, -10.0, None)],
        d4=[("A", 1, 1, 0.0, 0.0), ("B", 1, 1, 8.0, 1.0)],
    ),
    "customer_shares": flatten_by_owner(
        c1=D1_AND_D2_SHARES, c2=D2_SHARES, c3=D3_SHARES, c4=D4_SHARES
    ),
    "household_shares": flatten_by_owner(
        d1=D1_AND_D2_SHARES, d3=D3_SHARES, d4=D4_SHARES
    ),
    "category_shares": flatten_by_owner(
        d1=[("home", 2, 120.0, 0.6), (KIDS, 1, 0.0, 0.0), (None, 0, 80.0, 0.4)],
        d2=[("home", 1, 4000.0, 0.4), (KIDS, 1, 6000.0, 0.6)],
        d3=[("home", 2, 10.0, None), (KIDS, 1, -10.0, None)],
        d4=[("home", 2, 8.0, 1.0)],
    ),
    "preference_drift": [("d1", 0.75, "A", "B", 1), ("d2", 0.75, "A", "T", 1)],
    "idle_tab_effect": [("d2", 2000 / 3800 - 0.4, "T", "A", 1200.0)],
    "brand_scorecard": [
        ("A", 8, 4, 1, 4065.0, 2, False),
        ("B", 4, 3, 1, 73.0, 1, False),
        ("T", 4, 3, 0, 5990.0, 1, True),
    ],
    "grade_top_brands": flatten_by_owner(
        G1=[(1, "A", 3, 1.0, 1.0), (2, "T", 3, 1.0, 4 / 3), (3, "B", 2, 2 / 3, 8 / 9)],
        G2=[(1, "A", 2, 1.0, 1.0), (2, "B", 1, 0.5, 2 / 3), (3, "T", 1, 0.5, 2 / 3)],
    ),
    "cold_start_lists": [("d3", "A,B", 0), ("d4", "B,A", 1), ("d7", "A,B", 0)],
    "share_purchase_rates": [
        (band, *BANDS.get(band, (0, 0, None))) for band in range(11)
    ],
    "baseline_backtest": [("observed", 2, 2, 1.0, 0.75), ("popular", 2, 3, 1.0, 1.0)],
    "brand_funnel": [
        ("A", 4, 2, 1, 3.0, 0.25),
        ("B", 3, 0, 0, None, 0.0),
        ("T", 3, 0, 0, None, 0.0),
    ],
    "infer_missing_brands": [(5, 1, "B", 1, 1)],
    "restriction_gaps": [
        ("A", False, True, 2, 0.5, False),
        ("B", False, True, 1, 0.0, False),
        ("T", True, True, 1, 0.0, False),
    ],
    "threshold_sweep": [
        (
            user_min,
            brand_min,
            *COUNTS_AFTER_PRUNING.get((user_min, brand_min), (0, 0, 0, 0)),
        )
        for user_min in (1, 5, 10)
        for brand_min in (1, 50, 500, 5000)
    ],
}


@pytest.fixture(scope="module")
def runner(request, spark, data_root, tmp_path_factory):
    data_dir = write_shop(
        f"{data_root}/sf0.001",
        tmp_path_factory.mktemp("by-hand"),
        TABLES,
        keep_sample=False,
    )
    with QueryRunner(spark, data_dir, request) as runner:
        yield runner


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_rows(runner, name):
    assert_rows_equal(runner.rows(name), EXPECTED[name])


@pytest.fixture
def ratings(spark):
    return inline_rows(
        spark,
        RATINGS_SCHEMA,
        [("u", "A", 0.5), ("u", "B", 0.25), ("v", "A", 0.25), ("v", "T", 0.75)],
    )


@pytest.fixture
def ranked(spark):
    rows = flatten_by_owner(
        u=[(1, "T", 0.9, False, True), (2, "A", 0.5, True, False)],
        v=[
            (1, "T", 0.75, True, False),
            (2, "B", 0.3, False, False),
            (3, "A", 0.25, True, False),
        ],
    )
    schema = "userid string, list_pos int, brand_cd string, score double, observed boolean, hidden boolean"
    return inline_rows(spark, schema, rows)


def test_exposure_counts_first_visible_entry_and_includes_unlisted_brands(
    spark, ranked, ratings
):
    with_unlisted_df = ratings.union(
        inline_rows(spark, RATINGS_SCHEMA, [("w", "C", 1.0)])
    )
    expected = [
        ("A", 2, 2, 0, 0, 1),
        ("B", 1, 1, 1, 0, 0),
        ("T", 1, 2, 1, 1, 1),
        ("C", 1, 0, 0, 0, 0),
    ]
    assert_rows_equal(brand_exposure(ranked, with_unlisted_df), expected)


def test_diversity_ignores_hidden_entries(ranked, ratings):
    expected = [
        ("all", 4, 3, 2**1.5, (1 + 1 + 2 + 2) / 4, 1.0),
        ("observed", 3, 2, 3 / 2 ** (2 / 3), (1 + 1 + 2) / 3, 2 / 3),
        ("estimated", 1, 1, 1.0, 2.0, 1 / 3),
    ]
    assert_rows_equal(list_diversity(ranked, ratings), expected)


@pytest.mark.parametrize(
    ("weight", "because_of", "share"),
    [(3.0, "A", 0.5), (1.0, "T", 0.75), (9.0, "A", 0.75)],
)
def test_explain_weights_ratings_by_brand_similarity(
    spark, ranked, ratings, weight, because_of, share
):
    brand_factors = [
        ("b", "A", 2, [weight, 0.0]),
        ("b", "B", 1, [1.0, 1.0]),
        ("b", "T", 1, [0.0, 1.0]),
    ]
    model = FactorModel(
        inline_rows(spark, FACTORS_SCHEMA, brand_factors),
        ModelParams(n_factors=2),
        ModelSize(0, 3, 4),
    )
    assert_rows_equal(
        explain(model, ranked, ratings), [("v", 2, "B", 0.3, because_of, share)]
    )


def test_flags_brand_co_viewed_with_restricted_brands(spark):
    brands_by_user = {"u": "TUX", "v": "TUX", "w": "AB", "x": "AB", "y": "TY", "z": "X"}
    shares_df = inline_rows(
        spark,
        RATINGS_SCHEMA,
        [
            (user, brand, 0.1)
            for user, brands in brands_by_user.items()
            for brand in brands
        ],
    )
    restricted_df = inline_rows(spark, "brand_cd string", [("T",), ("U",)])
    gaps_df = restriction_gaps(
        shares_df,
        restricted_df,
        inline_rows(spark, "brd_id string, cate1 string", [("X", None)]),
        2,
    )
    assert_rows_equal(gaps_df.filter("suspect"), [("X", False, False, 2, 1.0, True)])
