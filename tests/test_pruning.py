"""Tests for iterative pruning of low-activity users and brands."""

from __future__ import annotations

import random
from collections import Counter
from unittest import mock

import pytest

from dwellrank.operators import interactions
from dwellrank.operators.pruning import prune
from dwellrank.queries.ratings import prune_activity
from dwellrank.session import inline_rows
from dwellrank.sources.shop import Shop
from tests.compare import assert_rows_equal
from tests.shops import TOTALS_SCHEMA, small_shop, source, view


def make_totals(spark, events):
    return inline_rows(
        spark, TOTALS_SCHEMA, [(*pair, n, 0.0) for pair, n in Counter(events).items()]
    )


def reference_prune(events, user_min, brand_min):
    trace = []
    while not trace or trace[-1][2] or trace[-1][4]:
        user_counts = Counter(user for user, brand in events if brand is not None)
        pruned_users = [user for user, _ in events if user_counts[user] < user_min]
        events = [event for event in events if event[0] not in pruned_users]
        brand_counts = Counter(brand for _, brand in events)
        pruned_brands = [
            brand
            for _, brand in events
            if brand is not None and brand_counts[brand] < brand_min
        ]
        events = [event for event in events if event[1] not in pruned_brands]
        trace.append(
            (
                len(trace) + 1,
                len(set(pruned_users)),
                len(pruned_users),
                len(set(pruned_brands)),
                len(pruned_brands),
                len(events),
            )
        )
    return events, trace


def test_removals_cascade_and_null_brand_rows_are_pruned_with_their_user(spark):
    brands_by_user = {
        "u1": ["A", "B", None],
        "u2": "AB",
        "u3": "BC",
        "u4": "CD",
        "u5": "EE",
        "u6": ["A", None],
    }
    events = [
        (user, brand) for user, brands in brands_by_user.items() for brand in brands
    ]
    result = prune(make_totals(spark, events), 2, 2)
    assert_rows_equal(
        result.trace(),
        [
            (1, 1, 2, 1, 1, 10),
            (2, 1, 1, 1, 1, 8),
            (3, 1, 1, 0, 0, 7),
            (4, 0, 0, 0, 0, 7),
        ],
    )
    retained_df = result.keep(
        inline_rows(spark, "userid string, brand_cd string", events)
    )
    assert_rows_equal(
        retained_df, [event for event in events if event[0] in ("u1", "u2", "u5")]
    )
    assert_rows_equal(prune(result.survivors(), 2, 2).survivors(), result.survivors())


def test_pruning_converges_on_long_chain(spark):
    events = [(f"u{i}", f"b{i + offset}") for i in range(12) for offset in (0, 1)] + [
        ("anchor", "b12")
    ] * 2
    result = prune(make_totals(spark, events), 2, 2)
    assert_rows_equal(result.survivors(), [("anchor", "b12", 2, 0.0)])
    assert_rows_equal(result.trace(), reference_prune(events, 2, 2)[1])


@pytest.mark.parametrize(
    ("user_min", "brand_min"),
    [(0, 0), (0, 9), (1, 1), (4, 6), (5, 9), (99, 1), (1, 999)],
)
def test_pruning_matches_reference_on_random_events(spark, user_min, brand_min):
    rng = random.Random(3)
    events = [
        (f"u{rng.randrange(40)}", rng.choice([None, *map(str, range(22))]))
        for _ in range(200)
    ]
    events.append(("unbranded", None))
    expected_events, expected_trace = reference_prune(events, user_min, brand_min)
    result = prune(make_totals(spark, events), user_min, brand_min)
    assert_rows_equal(result.survivors(), make_totals(spark, expected_events))
    assert_rows_equal(result.trace(), expected_trace)


def test_prune_activity_joins_views_only_once(spark, monkeypatch):
    shop = small_shop(spark)
    rows = [view("20240310", "d1", 1, 3)] * 5 + [view("20240310", "d2", 1, 4)] * 2
    shop.item_views = source(spark, "item_views", rows)
    monkeypatch.setattr(Shop, "from_folder", lambda *_: shop)
    with mock.patch.object(
        interactions, "with_brand", wraps=interactions.with_brand
    ) as join_spy:
        assert_rows_equal(
            prune_activity(spark, "unused"), [("20240310", "d1", "A", 3.0)] * 5
        )
    join_spy.assert_called_once()
