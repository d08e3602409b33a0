"""Test block-partitioned searches with blocks small enough to exercise every split and fallback."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import desc

from dwellrank.model.discovery import discover_brands
from dwellrank.model.problem import TrainingProblem
from dwellrank.model.retrieval import retrieve_top_brands
from dwellrank.model.search import (
    BLOCK_ROWS_KEY,
    Exclusions,
    VectorTable,
    find_top_matches,
)
from dwellrank.model.segments import taste_segments
from dwellrank.model.training import fit
from dwellrank.operators import overlap
from dwellrank.operators.purchases import pick_products
from dwellrank.operators.ranking import top_k
from dwellrank.session import inline_rows
from dwellrank.settings import ModelParams
from tests.brute_force import DenseRatings
from tests.compare import assert_rows_equal
from tests.shops import RATINGS_SCHEMA, random_ratings

ROWS = random_ratings(n_users=150, n_brands=30, per_user=3)


@pytest.fixture
def ratings(spark):
    return inline_rows(spark, RATINGS_SCHEMA, ROWS)


@pytest.mark.parametrize("block_rows", [12, 1000])
def test_top_matches_with_ties_exclusions_and_restrictions(spark, set_conf, block_rows):
    set_conf(BLOCK_ROWS_KEY, block_rows)
    rng = random.Random(1)
    left, right = (
        [
            (
                key,
                [rng.choice([0.0, 0.25, 0.2501, 1.0]) for _ in range(2)],
                rng.random() < 0.3,
            )
            for key in keys
        ]
        for keys in (
            list(map(str, range(40))),
            ["", "é", "\uffff", "😀", *map(str, range(90, 115))],
        )
    )
    excluded = {
        (row[0], other[0])
        for row in left
        for other in right
        if row[0] == "0" or rng.random() < 0.2
    }
    expected = []
    for key, features, is_restricted in left:
        candidates = [
            other
            for other in right
            if (key, other[0]) not in excluded and not (is_restricted and other[2])
        ]
        scores = [
            (
                -round(min(float(np.dot(features, other[1])), 1) * 1000),
                other[0].encode(),
            )
            for other in candidates
        ]
        expected += [
            (key, other.decode(), -score / 1000) for score, other in sorted(scores)[:4]
        ]

    matches = find_top_matches(
        VectorTable(
            inline_rows(spark, "a string, features array<double>, bar boolean", left),
            "a",
            len(left),
            "bar",
        ),
        VectorTable(
            inline_rows(spark, "b string, features array<double>, bar boolean", right),
            "b",
            len(right),
            "bar",
        ),
        4,
        Exclusions(
            inline_rows(
                spark, "a string, b string", [*excluded, ("1", "gone"), ("gone", "90")]
            ),
            len(excluded),
        ),
        rounded=True,
    )
    assert_rows_equal(
        top_k(matches, ["a"], [desc("score"), "b"], 4).drop("list_pos"), expected
    )


@pytest.mark.parametrize("shortlist", [2, 12])
def test_retrieval_is_exact_for_any_shortlist_size(ratings, shortlist):
    params = ModelParams(n_factors=4, n_epochs=4)
    dense = DenseRatings(ROWS, params)
    expected = [
        (user, rank, dense.brands[column], float(dense.estimates[row, column]))
        for user, row in dense.row.items()
        for rank, column in zip(
            (1, 2, 3),
            (c for c in np.argsort(-dense.estimates[row]) if not dense.rated[row, c]),
        )
    ]
    assert_rows_equal(
        retrieve_top_brands(
            fit(TrainingProblem(ratings, params)), ratings, 3, shortlist
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("block_size", "min_common", "min_users"), [(4, 1, 1), (7, 2, 15), (1000, 3, 1)]
)
def test_audience_overlaps(ratings, block_size, min_common, min_users):
    dense = DenseRatings(ROWS)
    counts = dense.rated.T.astype(int) @ dense.rated
    expected = [
        (
            dense.brands[a],
            dense.brands[b],
            int(counts[a, a]),
            int(counts[b, b]),
            int(counts[a, b]),
        )
        for a, b in itertools.permutations(range(len(dense.brands)), 2)
        if counts[a, b] >= min_common and min(counts[a, a], counts[b, b]) >= min_users
    ]
    overlaps_df = overlap.audience_overlaps(ratings, min_common, min_users, block_size)
    assert_rows_equal(overlaps_df.drop("jaccard", "list_pos"), expected)

    by_jaccard = sorted(
        (brand, -n / (size + other_size - n), other)
        for brand, other, size, other_size, n in expected
    )
    expected_top_k = [
        (brand, other, -neg_jaccard, rank)
        for _, neighbors in itertools.groupby(by_jaccard, key=lambda row: row[0])
        for rank, (brand, neg_jaccard, other) in zip((1, 2, 3), neighbors)
    ]
    top_k_df = overlap.audience_overlaps(
        ratings, min_common, min_users, block_size, k=3
    )
    assert_rows_equal(
        top_k_df.select("brand_cd", "other_cd", "jaccard", "list_pos"), expected_top_k
    )


def test_cooccurrence_counts_are_complete_when_flushed_early(monkeypatch):
    monkeypatch.setattr(overlap, "_CELLS_PER_CHUNK", 20)
    monkeypatch.setattr(overlap, "_MAX_COUNTERS", 50)
    rng = random.Random(2)
    baskets = [rng.sample(range(70), rng.randint(1, 9)) for _ in range(60)]
    batch = pa.record_batch(
        dict.fromkeys(["numbers", "sizes", "other_numbers", "other_sizes"], baskets)
    )
    batch = batch.append_column("same_block", pa.array([True] * len(baskets)))
    outputs = list(overlap._count_cooccurrences(iter([batch[:25], batch[25:]])))
    pair_counts = Counter()
    for row in pa.Table.from_batches(outputs).to_pylist():
        pair_counts.update(
            {
                divmod(cell, 2**32): count
                for cell, count in zip(row["cells"], row["counts"])
            }
        )
    assert len(outputs) > 1
    assert pair_counts == Counter(
        pair for basket in baskets for pair in itertools.permutations(basket, 2)
    )


def test_discovery_falls_back_to_popularity(spark):
    viewed = {
        "u1": "AB",
        "u2": "A",
        "u3": "C",
        "u4": "AB",
        **dict.fromkeys(["u5", "u6", "u7", "u8"], "D"),
    }
    ratings = inline_rows(
        spark,
        RATINGS_SCHEMA,
        [(user, brand, 0.5) for user, brands in viewed.items() for brand in brands],
    )
    rows = sorted(discover_brands(ratings, 2).collect())
    actual = {
        user: "".join(row.brand_cd for row in rows if row.userid == user)
        for user in viewed
    }
    assert actual == {
        "u1": "DC",
        "u2": "BD",
        "u3": "DA",
        "u4": "DC",
        **dict.fromkeys(["u5", "u6", "u7", "u8"], "AB"),
    }


def test_users_with_identical_ratings_share_segment(spark):
    profiles = [[("A", 0.9), ("B", 0.1)], [("A", 0.5), ("B", 0.5)], [("C", 0.2)]]
    rows = [
        (f"{group}-{i}", *share)
        for group, profile in enumerate(profiles)
        for i in range(5)
        for share in profile
    ]
    assignments = taste_segments(inline_rows(spark, RATINGS_SCHEMA, rows), 12).collect()
    assert len(assignments) == 15
    assert len({(row.userid[0], row.segment) for row in assignments}) == 3


@pytest.mark.parametrize("shelf_size", [1, 2, 64])
def test_product_selection_is_independent_of_candidate_list_size(spark, shelf_size):
    items = [(1, "A", 9), (3, "A", 5), (2, "A", 5), (4, "A", 0), (1, "B", 9)]
    purchases = [
        ("some", 1),
        ("most", 1),
        ("most", 2),
        ("most", 3),
        ("gap", 1),
        ("gap", 3),
        ("other", 2),
    ]
    expected = [
        ("none", "A", 1, 9),
        ("some", "A", 2, 5),
        ("some", "B", None, None),
        ("most", "A", 4, 0),
        ("gap", "A", 2, 5),
    ]
    selected_df = pick_products(
        inline_rows(
            spark, "userid string, brand_cd string", [row[:2] for row in expected]
        ),
        inline_rows(spark, "prd_id long, brand_cd string, n_views long", items),
        inline_rows(spark, "userid string, prd_id long", purchases),
        shelf_size,
    )
    assert_rows_equal(selected_df, expected)
