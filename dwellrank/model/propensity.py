"""Purchase propensity: the probability that a member device orders a brand it has viewed.

A logistic regression is trained on the window ending one horizon earlier, whose labels are known by the target
date, and then scores the current window. No data after the target date is read.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    exp,
    expr,
    greatest,
    lit,
    log1p,
)

from dwellrank.functions.dates import age_days
from dwellrank.functions.dwell import finite_dwell
from dwellrank.operators.interactions import Lookups, with_brand
from dwellrank.operators.purchases import bought_brands
from dwellrank.operators.skew import lookup_join
from dwellrank.settings import DateWindow
from dwellrank.sources.scratch import ScratchTable, materialize, scratch_scope
from dwellrank.sources.shop import Shop

# Each feature is log1p-transformed before it is passed to the model.
_NUMERIC_FEATURES = (
    "n_views",
    "n_days",
    "dwell",
    "fresh_days",
    "latest_age",
    "n_orders",
    "user_views",
    "user_days",
    "user_brands",
    "user_orders",
    "user_latest_age",
    "100 * dwell / (user_dwell + 1)",
    "100 * n_views / user_views",
    "brand_views",
    "100 * (brand_orders + 1) / (brand_views + 20)",
)
_MIN_PROBABILITY = 1e-6


def predict_purchase_propensity(
    shop: Shop, window: DateWindow, horizon: int = 7
) -> DataFrame:
    """``(userid, brand_cd, probability)`` that a viewed pair orders in the ``horizon`` days after the window."""
    lookups = Lookups(shop, count_once=True, stored=True)
    train_window = window.shifted(-horizon)
    daily_views = materialize(
        with_brand(
            shop.item_views.filter(train_window.covers() | window.covers()), lookups
        )
        .filter("brand_cd IS NOT NULL")
        .groupBy("userid", "brand_cd", "dt")
        .agg(
            count("*").alias("n_views"),
            F.sum(log1p(greatest(finite_dwell(), lit(0.0)))).alias("dwell"),
        )
        .sortWithinPartitions("userid")
    )
    with scratch_scope():
        log_odds = _fit_log_odds(
            _build_features(
                daily_views,
                shop,
                lookups,
                train_window,
                bought_brands(shop, train_window.following(horizon)),
            )
        )
    probability = _MIN_PROBABILITY + (1 - 2 * _MIN_PROBABILITY) / (1 + exp(-log_odds))
    return _build_features(daily_views, shop, lookups, window).select(
        "userid", "brand_cd", probability.alias("probability")
    )


def _build_features(
    daily_views: DataFrame,
    shop: Shop,
    lookups: Lookups,
    window: DateWindow,
    positive_pairs: DataFrame | None = None,
) -> DataFrame:
    """``(userid, brand_cd, features, label)`` from a window's views and orders: of the pair, the user and the brand.

    ``label`` marks the pairs among the ``outcomes``. They meet the views and orders in a single shuffle by user.
    """
    pair_keys = ("userid", "brand_cd")
    user_window = Window.partitionBy("userid")
    age = age_days(window.target)
    order_lines = with_brand(shop.purchases.filter(window.covers()), lookups, "prdid")
    order_counts = order_lines.groupBy(*pair_keys).agg(
        count_distinct("ord_no").alias("n_orders"), lit(False).alias("label")
    )
    events = daily_views.filter(window.covers()).unionByName(
        order_counts, allowMissingColumns=True
    )
    if positive_pairs is not None:
        events = events.unionByName(
            positive_pairs.withColumn("label", lit(True)), allowMissingColumns=True
        )
    viewed_pairs = (
        events.repartition("userid")
        .groupBy(*pair_keys)
        .agg(
            F.sum("n_views").alias("n_views"),
            count("dt").alias("n_days"),
            F.sum("dwell").alias("dwell"),
            F.sum(F.pow(0.85, age)).alias("fresh_days"),
            F.min(age).alias("latest_age"),
            F.sum("n_orders").alias("n_orders"),
            (count_if("label") > 0).alias("label"),
        )
        .filter("n_days > 0")
    )
    user_aggs = {
        "user_views": F.sum("n_views"),
        "user_days": F.sum("n_days"),
        "user_dwell": F.sum("dwell"),
        "user_brands": count("*"),
        "user_orders": F.sum("n_orders"),
        "user_latest_age": F.min("latest_age"),
    }
    pairs = viewed_pairs.fillna(0).join(lookups.devices, "userid", "left_semi")
    pairs = materialize(
        pairs.withColumns(
            {name: agg.over(user_window) for name, agg in user_aggs.items()}
        )
    )
    brand_totals = pairs.groupBy("brand_cd").agg(
        expr("sum(n_views) brand_views"), expr("sum(n_orders) brand_orders")
    )
    features = array([log1p(expr(feature_expr)) for feature_expr in _NUMERIC_FEATURES])
    return lookup_join(pairs, materialize(brand_totals), "brand_cd").select(
        *pair_keys, features.alias("features"), "label"
    )


def _fit_log_odds(examples: DataFrame) -> Column:
    """Fit the model and return its log odds as an expression over ``features``, or a constant if a class is missing."""
    train_table = ScratchTable(
        examples.select("features", "label"),
        yes=count_if("label"),
        no=count_if(~col("label")),
    )
    if not all(train_table.measures.values()):
        return lit(
            math.log(
                (train_table.measures["yes"] + 1) / (train_table.measures["no"] + 1)
            )
        )
    vectors = train_table.rows.select(
        array_to_vector("features").alias("features"), col("label").cast("double")
    )
    model = LogisticRegression(regParam=1e-3, tol=1e-5).fit(vectors)
    terms = (
        col("features")[index] * float(weight)
        for index, weight in enumerate(model.coefficients)
    )
    return sum(terms, lit(model.intercept))
