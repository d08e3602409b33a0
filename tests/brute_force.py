"""Brute-force reference implementations of the model's computations, using dense matrices."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from functools import cached_property

import numpy as np

from dwellrank.settings import ModelParams


class DenseRatings:
    """A dense user-by-brand rating matrix, with ids sorted in byte order and 0 for missing ratings."""

    def __init__(
        self,
        ratings: Iterable[tuple[str, str, float]],
        params: ModelParams = ModelParams(),
    ) -> None:
        ratings = list(ratings)
        self.params = params
        self.users = sorted({user for user, _, _ in ratings})
        self.brands = sorted({brand for _, brand, _ in ratings})
        self.row = {user: row for row, user in enumerate(self.users)}
        self.column = {brand: column for column, brand in enumerate(self.brands)}
        self.values = np.zeros((len(self.users), len(self.brands)))
        for user, brand, rating in ratings:
            self.values[self.row[user], self.column[brand]] = rating
        self.rated = self.values > 0

    def _seeded(self, side: str, ids: list[str]) -> np.ndarray:
        hash_keys = [
            [
                f"{self.params.seed}|{side}|{id_}|{f}"
                for f in range(self.params.n_factors)
            ]
            for id_ in ids
        ]
        hashes = [
            [int(hashlib.md5(key.encode()).hexdigest()[:8], 16) for key in row]
            for row in hash_keys
        ]
        return (np.array(hashes) + 0.5) / 2**32

    @cached_property
    def weights(self) -> tuple[np.ndarray, np.ndarray]:
        """The trained user and brand factor matrices."""
        p = self._seeded("u", self.users)
        q = self._seeded("b", self.brands)
        for _ in range(self.params.n_epochs):
            predicted = p @ q.T * self.rated
            p, q = (
                p
                * (self.values @ q)
                / (
                    predicted @ q + self.params.penalty * self.rated.sum(1)[:, None] * p
                ),
                q
                * (self.values.T @ p)
                / (
                    predicted.T @ p
                    + self.params.penalty * self.rated.sum(0)[:, None] * q
                ),
            )
        return p, q

    @cached_property
    def estimates(self) -> np.ndarray:
        p, q = self.weights
        return np.clip(p @ q.T, 0, 1)

    def factor_rows(self) -> list[tuple]:
        p, q = self.weights
        sides = (
            ("u", self.users, self.rated.sum(1), p),
            ("b", self.brands, self.rated.sum(0), q),
        )
        return [
            (side, *row)
            for side, ids, n, weights in sides
            for row in zip(ids, n.tolist(), weights.tolist())
        ]

    def loss(self, p: np.ndarray, q: np.ndarray) -> float:
        squared_norms = np.square(p).sum(1)[:, None] + np.square(q).sum(1)
        return float(
            (np.square(self.values - p @ q.T) + self.params.penalty * squared_norms)[
                self.rated
            ].sum()
        )

    def lists(
        self, restricted: set[str], estimates: np.ndarray | None = None
    ) -> dict[str, list[tuple[str, float]]]:
        """Return each user's top 10 ``(brand, score)`` pairs, dropping restricted brands unless the user rated any."""
        scores = np.rint(
            np.where(
                self.rated,
                self.values,
                self.estimates if estimates is None else estimates,
            )
            * 1000
        )
        is_restricted = np.array([brand in restricted for brand in self.brands])
        lists = {}
        for user, row in self.row.items():
            has_affinity = (self.rated[row] & is_restricted).any()
            top_k = [
                c
                for c in np.argsort(-scores[row], kind="stable")[:10]
                if has_affinity or not is_restricted[c]
            ]
            lists[user] = [
                (self.brands[column], float(scores[row, column]) / 1000)
                for column in top_k
            ]
        return lists


def format_entries(entries: list[tuple[str, float]]) -> tuple[str, str]:
    return ",".join(brand for brand, _ in entries), ",".join(
        str(score) for _, score in entries
    )


def solve_nonnegative_features(
    fixed_factors: np.ndarray, ratings: np.ndarray, penalty: float
) -> np.ndarray:
    """Solve regularized non-negative least squares against ``fixed_factors`` by projected gradient descent."""
    gram = fixed_factors.T @ fixed_factors + penalty * len(ratings) * np.eye(
        fixed_factors.shape[1]
    )
    rhs = fixed_factors.T @ ratings
    step = 1 / np.linalg.norm(gram, 2)
    features = np.zeros(fixed_factors.shape[1])
    for _ in range(1000):
        features = np.maximum(features + step * (rhs - gram @ features), 0)
    return features
