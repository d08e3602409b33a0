"""Join-based training for any number of users and brands. Neither side has to fit in memory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from dwellrank.functions.vectors import dot, vector_sum
from dwellrank.model.factors import BRAND_SIDE, USER_SIDE, with_features
from dwellrank.model.problem import FitMetrics, TrainingProblem
from dwellrank.sources.scratch import ScratchTable

_UPDATE_EXPR = """transform(features, (weight, factor) ->
    coalesce(try_divide(weight * wanted[factor], reached[factor] + shrinkage * weight), weight))"""


class JoinSolver:
    """Runs each epoch by joining ratings to the materialized factors, aggregating by id and writing the new factors."""

    def __init__(self, problem: TrainingProblem) -> None:
        self._problem = problem
        users, brands = (
            problem.at_start(problem.vocabulary(side), side).withColumn(
                "side", lit(side)
            )
            for side in (USER_SIDE, BRAND_SIDE)
        )
        self._state = ScratchTable(users.unionByName(brands))
        self._state_columns = self._state.rows.columns

    def step(self) -> FitMetrics:
        """Run one epoch and return the fit metrics for the weights before the update."""
        by = self._problem.by
        n_factors = self._problem.params.n_factors
        state = self._state.rows.select(self._state_columns)
        unpivot_expr = f"""stack(2, '{USER_SIDE}', userid, brand_features, '{BRAND_SIDE}', brand_cd, user_features)
                              AS (side, id, partner)"""
        sums = (
            with_features(self._problem.ratings, state, by)
            .withColumn("fit", dot("user_features", "brand_features", n_factors))
            .selectExpr(*by, "staytime_ratio", "fit", unpivot_expr)
            .groupBy(*by, "side", "id")
            .agg(
                vector_sum("partner", n_factors, "staytime_ratio").alias("wanted"),
                vector_sum("partner", n_factors, "fit").alias("reached"),
                expr("sum(fit) AS total_fit"),
                expr(
                    "sum((staytime_ratio - fit) * (staytime_ratio - fit)) AS squared_error"
                ),
            )
        )
        updated = (
            state.join(sums, [*by, "side", "id"])
            .withColumn(
                "penalty_cost",
                col("shrinkage") * dot("features", "features", n_factors),
            )
            .withColumn("features", expr(_UPDATE_EXPR))
            .drop("wanted", "reached")
        )
        rating_metrics = {
            name: expr(f"sum(if(side = '{USER_SIDE}', {name}, 0))")
            for name in ("n_ratings", "total_fit", "squared_error")
        }
        self._state.replace(
            updated, penalty_cost=F.sum("penalty_cost"), **rating_metrics
        )
        return FitMetrics(
            **{name: total or 0 for name, total in self._state.measures.items()}
        )

    def factors(self) -> DataFrame:
        """Return the current factor table. It must be materialized before the next ``step`` or ``close``."""
        return self._problem.as_factors(self._state.rows)

    def close(self) -> None:
        self._state.discard()
