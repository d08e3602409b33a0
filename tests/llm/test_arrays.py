"""Tests for searching, sorting and hashing flat arrays."""

from __future__ import annotations

import numpy as np
import pytest

from dwellrank.llm.arrays import hash_pairs, argsort_pairs, lookup_indices


def test_lookup_indices_returns_first_occurrence():
    assert lookup_indices(
        np.array([7, -3, 7, 5]), np.array([5, 7, 8, -3])
    ).tolist() == [3, 0, -1, 1]
    assert lookup_indices(np.empty(0, np.int64), np.array([5])).tolist() == [-1]


@pytest.mark.parametrize(
    ("n_pairs", "bound"), [(0, 1), (1000, 5), (1000, 2**26), (1000, 2**31)]
)
def test_argsort_pairs_is_stable_across_value_ranges(n_pairs, bound):
    first, second = np.random.default_rng(1).integers(bound, size=(2, n_pairs))
    assert argsort_pairs(first, second).tolist() == np.lexsort([second, first]).tolist()


def test_hash_pairs_is_independent_of_array_length():
    values = np.arange(100_000)
    assert hash_pairs(values, 0)[1].astype(np.uint64) == 0xE220A8397B1DCDAF
    assert (
        hash_pairs(values, 3).tolist()
        == np.concatenate(
            [hash_pairs(chunk, 3) for chunk in np.split(values, 100)]
        ).tolist()
    )
