"""Check queries with no SQL equivalent against brute-force results or error bounds, using enough data to train on."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest

from dwellrank.settings import ModelParams
from tests.brute_force import DenseRatings, format_entries, solve_nonnegative_features
from tests.compare import assert_rows_equal, connect, sql_rows
from tests.query_runner import QueryRunner
from tests.shops import edge_case_rows, write_shop


@pytest.fixture(scope="module")
def runner(request, spark, data_root, tmp_path_factory):
    data_dir = write_shop(
        f"{data_root}/sf0.01", tmp_path_factory.mktemp("awkward"), edge_case_rows()
    )
    with QueryRunner(spark, data_dir, request) as runner:
        yield runner


@pytest.fixture(scope="module")
def select(runner):
    """Return a function that selects from the result of a named SQL query."""

    def select_rows(columns: str, query_name: str, clauses: str = "") -> list[tuple]:
        return sql_rows(query_name, runner.data_dir, columns, clauses)

    return select_rows


@pytest.fixture(scope="module")
def dense(runner):
    return DenseRatings(sql_rows("prepare_ratings", runner.data_dir))


@pytest.fixture(scope="module")
def restricted(runner):
    return {brand for (brand,) in sql_rows("restricted_brands", runner.data_dir)}


@pytest.fixture(scope="module")
def cohorts(runner):
    return {
        name: DenseRatings(rows)
        for name, rows in group_by_first_column(
            sql_rows("split_cohorts", runner.data_dir)
        ).items()
    }


def group_by_first_column(rows) -> dict:
    """Group rows by their first column, collecting the remaining columns as tuples."""
    groups = defaultdict(list)
    for key, *values in rows:
        groups[key].append(tuple(values))
    return groups


def ranked_lists(rows) -> dict[str, list[tuple[str, float]]]:
    """Group ``(owner, list_pos, entry, value)`` rows into lists, checking for rank gaps, duplicates and sort order."""
    lists = {}
    for owner, entries in group_by_first_column(rows).items():
        positions, names, values = zip(*sorted(entries))
        assert positions == tuple(range(1, len(entries) + 1))
        assert len(set(names)) == len(names)
        assert list(values) == sorted(values, reverse=True)
        lists[owner] = list(zip(names, values))
    return lists


def assert_unrated_lists(recommendations, dense):
    for user, row_idx in dense.row.items():
        assert len(recommendations.get(user, [])) == min(
            10, (~dense.rated[row_idx]).sum()
        )
        assert not any(
            dense.rated[row_idx, dense.column[brand]]
            for brand, _ in recommendations.get(user, [])
        )


def test_train_brand_model(runner, dense):
    assert_rows_equal(runner.rows("train_brand_model"), dense.factor_rows())
    assert dense.estimates[~dense.rated].std() > 0.01


def test_solver_comparison(runner, dense):
    rows_by_solver = {row.solver: row for row in runner.rows("solver_comparison")}
    assert rows_by_solver["multiplicative"].loss == pytest.approx(
        dense.loss(*dense.weights), rel=1e-9
    )
    assert rows_by_solver["als"].loss == pytest.approx(
        rows_by_solver["multiplicative"].loss, rel=0.02
    )


def test_recommend_with_decay(runner, select, restricted):
    decayed_dwell_sql = "sum(round_even(dwell * pow(0.96, age + 1), 0))"
    ratings = select(
        f"userid, brand_cd, {decayed_dwell_sql} / nullif(sum({decayed_dwell_sql}) OVER (PARTITION BY userid), 0) AS ratio",
        "pruned_interactions",
        "GROUP BY userid, brand_cd QUALIFY brand_cd IS NOT NULL AND ratio > 0",
    )
    expected = [
        (user, *format_entries(entries), "")
        for user, entries in DenseRatings(ratings).lists(restricted).items()
    ]
    assert_rows_equal(runner.rows("recommend_with_decay"), expected)


def test_recommend_by_cohort(runner, cohorts, restricted):
    expected = [
        (
            name,
            user,
            int(cohort.rated[cohort.row[user]].sum()),
            *format_entries(entries),
        )
        for name, cohort in cohorts.items()
        for user, entries in cohort.lists(restricted).items()
    ]
    assert_rows_equal(runner.rows("recommend_by_cohort"), expected)


def test_merge_cohort_lists(runner, dense, cohorts, restricted):
    blended_scores = dense.weights[0] @ dense.weights[1].T
    for cohort in (cohorts["affinity"], cohorts["no_affinity"]):
        cohort_idx = np.ix_(
            [dense.row[user] for user in cohort.users],
            [dense.column[brand] for brand in cohort.brands],
        )
        blended_scores[cohort_idx] = (
            blended_scores[cohort_idx] + cohort.weights[0] @ cohort.weights[1].T
        ) / 2
    expected = [
        (
            user,
            "affinity" if user in cohorts["affinity"].row else "no_affinity",
            *format_entries(entries),
        )
        for user, entries in dense.lists(
            restricted, np.clip(blended_scores, 0, 1)
        ).items()
    ]
    assert_rows_equal(runner.rows("merge_cohort_lists"), expected)


def test_model_backtest(runner, dense, restricted):
    recommendations = dense.lists(restricted)
    expected = []
    for user, purchased in group_by_first_column(
        sql_rows("bought_brands", runner.data_dir)
    ).items():
        if user in recommendations:
            brands, scores = [brand for brand, _ in recommendations[user]], [
                score for _, score in recommendations[user]
            ]
            hits = {
                rank: brand
                for rank, brand in enumerate(brands, 1)
                if (brand,) in purchased
            }
            n_new_hits = sum(
                not dense.rated[dense.row[user], dense.column[brand]]
                for brand in hits.values()
            )
            ideal_dcg = sum(
                1 / math.log2(i + 2) for i in range(min(10, len(purchased)))
            )
            ndcg = sum(1 / math.log2(rank + 1) for rank in hits) / ideal_dcg
            expected.append(
                (user, len(purchased), brands, scores, len(hits), n_new_hits, ndcg)
            )
    assert_rows_equal(runner.rows("model_backtest"), expected)


def test_list_changes(runner, restricted):
    ratings_by_date = group_by_first_column(
        sql_rows("backfill_ratings", runner.data_dir)
    )
    old_lists, new_lists = (
        DenseRatings(ratings_by_date[target]).lists(restricted)
        for target in ("20240309", "20240310")
    )
    expected = []
    for user in old_lists.keys() | new_lists.keys():
        before, after = (
            [brand for brand, _ in lists.get(user, [])]
            for lists in (old_lists, new_lists)
        )
        conditions = {
            "added": user not in old_lists,
            "removed": user not in new_lists,
            "same": before == after,
            "reordered": set(before) == set(after),
            "changed": True,
        }
        n_retained = len(set(before) & set(after))
        expected.append(
            (
                user,
                next(filter(conditions.get, conditions)),
                n_retained,
                len(after) - n_retained,
                len(before) - n_retained,
            )
        )
    assert_rows_equal(runner.rows("list_changes"), expected)


def test_warm_start_model(runner, dense):
    previous_model = DenseRatings(
        group_by_first_column(sql_rows("backfill_ratings", runner.data_dir))["20240309"]
    )
    rows = {(row.side, row.id): row for row in runner.rows("warm_start_model")}
    previous_ids = {"u": previous_model.row, "b": previous_model.column}
    expected = [
        (side, id_, id_ in previous_ids[side], n_ratings)
        for side, id_, n_ratings, _ in dense.factor_rows()
    ]
    assert_rows_equal([row[:4] for row in rows.values()], expected)
    user_factors = np.array([rows["u", user].features for user in dense.users])
    brand_factors = np.array([rows["b", brand].features for brand in dense.brands])
    assert min(user_factors.min(), brand_factors.min()) >= 0
    assert dense.loss(user_factors, brand_factors) <= 1.01 * dense.loss(*dense.weights)


def test_fold_in_users(runner, select, dense):
    shares = select(
        "userid, brand_cd, staytime_ratio", "dwell_shares", "WHERE staytime_ratio > 0"
    )
    unseen_user_ratings = group_by_first_column(
        row for row in shares if row[0] not in dense.row and row[1] in dense.column
    )
    rows = runner.rows("fold_in_users")
    assert_rows_equal(
        [row[:2] for row in rows],
        [(user, len(ratings)) for user, ratings in unseen_user_ratings.items()],
    )
    for row in rows:
        brands, ratios = zip(*unseen_user_ratings[row.userid])
        brand_factors = dense.weights[1][[dense.column[brand] for brand in brands]]
        np.testing.assert_allclose(
            row.features,
            solve_nonnegative_features(brand_factors, np.array(ratios), 0.06),
            atol=1e-6,
        )


def test_holdout_predictions(runner, dense):
    rows = runner.rows("holdout_predictions")
    assert_rows_equal(
        [row[:3] for row in rows], sql_rows("prepare_ratings", runner.data_dir)
    )
    assert 0.18 < np.mean([row.held_out for row in rows]) < 0.22
    model = DenseRatings(row[:3] for row in rows if not row.held_out)
    assert_rows_equal(
        rows, [(*row[:4], expected_prediction(model, row)) for row in rows]
    )
    assert rmse(model, rows, held_out=False) < 0.65 * rmse(None, rows, held_out=False)
    assert (
        rmse(model, rows, held_out=False)
        < rmse(model, rows, held_out=True)
        < rmse(None, rows, held_out=True)
    )


def expected_prediction(model: DenseRatings, row) -> float | None:
    if row.userid in model.row and row.brand_cd in model.column:
        return float(model.estimates[model.row[row.userid], model.column[row.brand_cd]])
    return None


def rmse(model: DenseRatings | None, rows, held_out: bool) -> float:
    """Return the RMSE on the holdout or training rows. If ``model`` is None, use a baseline that always predicts 0."""
    pairs = [
        (row.staytime_ratio, expected_prediction(model, row) if model else 0)
        for row in rows
        if row.held_out == held_out
    ]
    return math.sqrt(
        np.mean(
            [
                (rating - prediction) ** 2
                for rating, prediction in pairs
                if prediction is not None
            ]
        )
    )


def test_tune_brand_model(runner):
    split_rows = runner.rows("holdout_predictions")
    expected = []
    for n_factors in (5, 20):
        for penalty in (0.02, 0.06, 0.12):
            params = replace(ModelParams(), n_factors=n_factors, penalty=penalty)
            model = DenseRatings(
                (row[:3] for row in split_rows if not row.held_out), params
            )
            n_test = sum(
                row.held_out and row.estimate is not None for row in split_rows
            )
            errors = rmse(model, split_rows, held_out=False), rmse(
                model, split_rows, held_out=True
            )
            expected.append((n_factors, penalty, len(split_rows), n_test, *errors))
    best_rmse = min(row[-1] for row in expected)
    assert_rows_equal(
        runner.rows("tune_brand_model"),
        [(*row, row[-1] == best_rmse) for row in expected],
    )


def test_similar_brands(runner, dense):
    rows = runner.rows("similar_brands")
    assert_rows_equal(
        [row[:3] for row in rows],
        [row[1:] for row in dense.factor_rows() if row[0] == "b"],
    )
    unit_vectors = dense.weights[1] / np.linalg.norm(
        dense.weights[1], axis=1, keepdims=True
    )
    similarity_matrix = unit_vectors @ unit_vectors.T
    np.fill_diagonal(similarity_matrix, -1)
    for row in rows:
        similarities = similarity_matrix[dense.column[row.brand_cd]]
        assert len(set(row.neighbors)) == 10
        np.testing.assert_allclose(
            row.cosines,
            similarities[[dense.column[brand] for brand in row.neighbors]],
            atol=1e-9,
        )
        np.testing.assert_allclose(
            row.cosines, np.sort(similarities)[::-1][:10], atol=1e-9
        )


def test_discover_new_brands(runner, select, dense):
    recommendations = ranked_lists(runner.rows("discover_new_brands"))
    assert_unrated_lists(recommendations, dense)
    future_views = set(
        select(
            "userid, brand_cd",
            "all_interactions",
            "WHERE dt BETWEEN '20240311' AND '20240317'",
        )
    )
    popularity_baseline = np.argsort(
        np.where(dense.rated, 0, -dense.rated.sum(0)), axis=1, kind="stable"
    )[:, :10]
    baseline_hits = sum(
        (user, dense.brands[col_idx]) in future_views
        and not dense.rated[row_idx, col_idx]
        for user, row_idx in dense.row.items()
        for col_idx in popularity_baseline[row_idx]
    )
    assert (
        sum(
            (user, brand) in future_views
            for user, entries in recommendations.items()
            for brand, _ in entries
        )
        > 1.2 * baseline_hits
    )


def test_taste_segments(runner, dense):
    rows = sorted(runner.rows("taste_segments"))
    assert [(row.userid, row.n_ratings) for row in rows] == list(
        zip(dense.users, dense.rated.sum(1))
    )
    segment_ids, labels = np.unique([row.segment for row in rows], return_inverse=True)
    assert set(segment_ids) <= set(range(12))
    centroids = np.array(
        [dense.values[labels == label].mean(0) for label in range(len(segment_ids))]
    )
    sq_distances = np.array(
        [np.square(dense.values - centroid).sum(1) for centroid in centroids]
    ).T
    assigned_sq_distances = sq_distances[np.arange(len(rows)), labels]
    np.testing.assert_allclose(
        [row.sq_distance for row in rows], assigned_sq_distances, atol=1e-9
    )
    assert np.mean(assigned_sq_distances <= sq_distances.min(1) + 1e-9) >= 0.98
    assert (
        assigned_sq_distances.sum()
        <= 0.9 * np.square(dense.values - dense.values.mean(0)).sum()
    )


def test_sample_interactions(runner, select):
    sample_counts = Counter(
        repr(tuple(row)) for row in runner.rows("sample_interactions")
    )
    assert sample_counts.total() == 10_000
    assert sample_counts <= Counter(
        map(repr, select("userid, brand_cd, staytime", "extract_interactions"))
    )


def test_read_published_lists(runner, dense, restricted):
    expected = []
    for user, entries in dense.lists(restricted).items():
        if not entries or any("," in brand for brand, _ in entries):
            expected.append(
                ("20240310", user, 0, None, None, "misaligned" if entries else "empty")
            )
        else:
            expected += [
                ("20240310", user, rank, *entry, "listed")
                for rank, entry in enumerate(entries, 1)
            ]
    assert_rows_equal(runner.rows("read_published_lists"), expected)


def test_seed_stability(runner, dense, restricted):
    ratings = sql_rows("prepare_ratings", runner.data_dir)
    results_by_key = defaultdict(list)
    for seed in range(42, 47):
        for user, entries in (
            DenseRatings(ratings, ModelParams(seed=seed)).lists(restricted).items()
        ):
            for rank, (brand, score) in enumerate(entries, 1):
                results_by_key[
                    user, brand, bool(dense.rated[dense.row[user], dense.column[brand]])
                ].append((rank, score))
    expected = []
    for key, seed_results in results_by_key.items():
        ranks, scores = zip(*seed_results)
        expected.append(
            (*key, len(seed_results), min(ranks), max(ranks), min(scores), max(scores))
        )
    assert_rows_equal(runner.rows("seed_stability"), expected)
