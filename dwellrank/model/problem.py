"""The training problem shared by the broadcast and join solvers.

Training minimizes the sum of ``(r - p.q)^2 + penalty * (|p|^2 + |q|^2)`` over all ratings ``r``, where ``p``
and ``q`` are the user and brand features. Unrated pairs are treated as missing, not zero.

Each epoch applies the multiplicative update rule of Luo et al., "An Efficient Non-Negative
Matrix-Factorization-Based Approach to Collaborative Filtering" (2014), to both sides simultaneously. A weight
``w`` of an id with ``n`` ratings becomes ``w * sum(r * v) / (sum(p.q * v) + penalty * n * w)``, where ``v`` is
the other side's weight for the same factor. The sums run over the id's observed and predicted ratings (the
join solver's ``wanted`` and ``reached`` columns). The weight is unchanged if the denominator is 0.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from dwellrank.model.factors import ID_COLUMNS
from dwellrank.settings import ModelParams


@dataclass(frozen=True)
class TrainingProblem:
    """Ratings ``(*by, userid, brand_cd, staytime_ratio)`` and where their training starts.

    Each ``by`` group gets a model of its own. A ``by`` column named ``penalty``, ``seed`` or ``n_factors`` sets that
    parameter for its group; ``params.n_factors`` must then be the largest. Ids found in the factor table
    ``start`` begin there, and the others at their seeded values times ``seed_scale``.
    """

    ratings: DataFrame
    params: ModelParams = ModelParams()
    by: tuple[str, ...] = ()
    start: DataFrame | None = None
    seed_scale: float = 1.0

    def vocabulary(self, side: str) -> DataFrame:
        """Return ``(*by, id, n_ratings)`` for each user or brand in the ratings."""
        return self.ratings.groupBy(*self.by, col(ID_COLUMNS[side]).alias("id")).agg(
            count("*").alias("n_ratings")
        )

    def at_start(self, ids: DataFrame, side: str) -> DataFrame:
        """Add initial ``features`` and ``shrinkage`` (``penalty * n_ratings``) to one side's vocabulary.

        Seeded weights are derived from the MD5 of ``seed|side|id|factor``, so they are deterministic across
        clusters and partitionings. Groups with fewer factors are zero-padded, and the padding stays zero.
        """
        digest = f"md5(concat_ws('|', string({self._parameter('seed')}), '{side}', id, string(factor)))"
        uniform = f"(bigint(conv(left({digest}, 8), 16, 10)) + 0.5D) / {2**32}"
        weight = f"if(factor < {self._parameter('n_factors')}, {uniform} * double({self.seed_scale!r}), 0D)"
        features = (
            f"transform(sequence(0, {self.params.n_factors - 1}), factor -> {weight})"
        )
        if self.start is not None:
            warm_start = self.start.filter(f"side = '{side}'").selectExpr(
                *self.by, "id", "features AS stored"
            )
            ids = ids.join(warm_start, [*self.by, "id"], "left")
            padding = f"array_repeat(0D, {self.params.n_factors} - array_size(stored))"
            features = f"coalesce(concat(stored, {padding}), {features})"
        shrinkage = f"double({self._parameter('penalty')}) * n_ratings"
        return ids.selectExpr(
            "*", f"{shrinkage} AS shrinkage", f"{features} AS features"
        ).drop("stored")

    def as_factors(self, state: DataFrame) -> DataFrame:
        """Convert solver state to a factor table, removing the zero padding."""
        features = f"slice(features, 1, {self._parameter('n_factors')}) AS features"
        return state.selectExpr(*self.by, "side", "id", "n_ratings", features)

    def _parameter(self, name: str) -> str:
        return name if name in self.by else repr(getattr(self.params, name))


@dataclass(frozen=True)
class FitMetrics:
    """Training metrics for a set of weights, summed over all ratings."""

    n_ratings: int
    total_fit: float
    squared_error: float
    penalty_cost: float

    @property
    def loss(self) -> float:
        return self.squared_error + self.penalty_cost

    @property
    def rmse(self) -> float:
        return math.sqrt(self.squared_error / self.n_ratings)

    @property
    def mean_fit(self) -> float:
        return self.total_fit / self.n_ratings
