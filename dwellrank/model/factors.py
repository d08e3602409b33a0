"""The fitted factor model, stored as one table with a feature vector for every user and brand in the ratings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnotnull, when

from dwellrank.functions.scores import clip_to_unit
from dwellrank.functions.vectors import dot
from dwellrank.operators.skew import lookup_join
from dwellrank.settings import ModelParams

USER_SIDE = "u"
BRAND_SIDE = "b"
ID_COLUMNS = {USER_SIDE: "userid", BRAND_SIDE: "brand_cd"}
FACTOR_COLUMNS = ("side", "id", "n_ratings", "features")


@dataclass(frozen=True)
class ModelSize:
    """User, brand and rating counts of a factor table, used to size downstream tasks."""

    n_users: int
    n_brands: int
    n_ratings: int

    @staticmethod
    def measures() -> dict[str, Column]:
        """Return the aggregate expressions that compute each field from a factor table."""
        return {
            "n_users": expr(f"count_if(side = '{USER_SIDE}')"),
            "n_brands": expr(f"count_if(side = '{BRAND_SIDE}')"),
            "n_ratings": expr(
                f"coalesce(sum(if(side = '{BRAND_SIDE}', n_ratings, 0)), 0)"
            ),
        }


@dataclass(frozen=True)
class FactorModel:
    """One fitted model per ``by`` group. ``factors`` has the columns ``(*by, side, id, n_ratings, features)``."""

    factors: DataFrame
    params: ModelParams
    size: ModelSize
    by: tuple[str, ...] = ()

    @property
    def users(self) -> DataFrame:
        """User factors as ``(*by, userid, n_ratings, features)``."""
        return select_side(self.factors, USER_SIDE)

    @property
    def brands(self) -> DataFrame:
        """Brand factors as ``(*by, brand_cd, n_ratings, features)``."""
        return select_side(self.factors, BRAND_SIDE)

    def estimate(self, pairs: DataFrame) -> DataFrame:
        """Add ``known_user``, ``known_brand`` and, where both are true, an ``estimate`` clipped to [0, 1]."""
        prediction = clip_to_unit(
            dot("user_features", "brand_features", self.params.n_factors)
        )
        return (
            with_features(pairs, self.factors, self.by)
            .withColumns(
                {
                    "known_user": isnotnull("user_features"),
                    "known_brand": isnotnull("brand_features"),
                }
            )
            .withColumn(
                "estimate", when(expr("known_user AND known_brand"), prediction)
            )
            .drop("user_features", "brand_features")
        )


def select_side(factors: DataFrame, side: str) -> DataFrame:
    """Filter a factor table to users or brands, renaming ``id`` to the matching ratings column."""
    return (
        factors.filter(f"side = '{side}'")
        .drop("side")
        .withColumnRenamed("id", ID_COLUMNS[side])
    )


def with_features(
    pairs: DataFrame, factors: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Left-join ``user_features`` and ``brand_features`` onto user-brand pairs; null for ids without factors."""
    for side, feature_col in (
        (USER_SIDE, "user_features"),
        (BRAND_SIDE, "brand_features"),
    ):
        join_keys = [*by, ID_COLUMNS[side]]
        pairs = lookup_join(
            pairs,
            select_side(factors, side).selectExpr(
                *join_keys, f"features AS {feature_col}"
            ),
            join_keys,
            "left",
        )
    return pairs
