"""Approximate aggregations using Spark's mergeable sketches, whose size is bounded regardless of data volume."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
)

from dwellrank.functions.dates import day_number
from dwellrank.functions.dwell import has_finite_dwell
from dwellrank.session import inline_rows

# 2**14 registers give distinct counts a relative standard error of 0.8%.
_HLL_BITS = 14

# A frequent-items sketch of this size overestimates a count by at most 0.022% of all rows.
_TRACKED_ITEMS = 10_000

# Task-level sketches are merged in this many groups before the final merge.
_MERGE_GROUPS = 256


def _distinct_sketch(*columns: str) -> Column:
    """Build an HLL sketch of ``columns``, skipping rows with any null. Hashing first ensures empty strings count."""
    all_non_null = expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))
    return hll_sketch_agg(when(all_non_null, xxhash64(*columns)), _HLL_BITS)


def daily_profile(member_views: DataFrame) -> DataFrame:
    """Return exact ``n_rows`` and approximate distinct users, brands and pairs per ``dt`` and for ``dt = 'all'``.

    The overall row merges the daily sketches, so the views are scanned only once.
    """
    metrics = {
        "n_users": ["userid"],
        "n_brands": ["brand_cd"],
        "n_pairs": ["userid", "brand_cd"],
    }
    sketches = [
        _distinct_sketch(*columns).alias(name) for name, columns in metrics.items()
    ]
    estimates = [
        coalesce(hll_sketch_estimate(hll_union_agg(name)), lit(0)).alias(name)
        for name in metrics
    ]
    default_total_row = inline_rows(
        member_views.sparkSession, "dt string, n_rows long", [("all", 0)]
    )
    return (
        member_views.groupBy("dt")
        .agg(F.sum("n_matches").alias("n_rows"), *sketches)
        .withColumn("dt", explode(array("dt", lit("all"))))
        .unionByName(default_total_row, allowMissingColumns=True)
        .groupBy("dt")
        .agg(F.sum("n_rows").alias("n_rows"), *estimates)
    )


def rolling_reach(member_views: DataFrame, days: int) -> DataFrame:
    """Count events and estimate distinct users per brand and active day, over that day and the preceding ``days``."""
    trailing_window = (
        Window.partitionBy("brand_cd").orderBy("day_number").rangeBetween(-days, 0)
    )
    return (
        member_views.filter("brand_cd IS NOT NULL")
        .groupBy("brand_cd", "dt")
        .agg(
            F.sum("n_matches").alias("n_events"),
            _distinct_sketch("userid").alias("users"),
        )
        .withColumn("day_number", day_number())
        .select(
            "brand_cd",
            "dt",
            F.sum("n_events").over(trailing_window).alias("n_events"),
            hll_sketch_estimate(hll_union_agg("users").over(trailing_window)).alias(
                "n_users"
            ),
        )
    )


def dwell_quantiles(
    interactions: DataFrame, quantiles: Mapping[str, float], rank_error: float = 0.0005
) -> DataFrame:
    """Return the exact count and maximum, and the named approximate quantiles, of finite dwell times per brand."""
    estimates = percentile_approx(
        "staytime", list(quantiles.values()), round(1 / rank_error)
    )
    return (
        interactions.filter(isnotnull("brand_cd") & has_finite_dwell())
        .groupBy("brand_cd")
        .agg(
            count("*").alias("n_values"),
            F.max("staytime").alias("max_stay"),
            estimates.alias("estimates"),
        )
        .withColumns(
            {name: col("estimates")[index] for index, name in enumerate(quantiles)}
        )
        .drop("estimates")
    )


def heavy_hitters(
    df: DataFrame, columns_by_kind: Mapping[str, str], min_share: float = 0.001
) -> DataFrame:
    """Return ``(kind, id, n_views)`` for values estimated to occur in at least ``min_share`` of the rows.

    ``columns_by_kind`` maps each ``kind`` to the column to profile. Each task shuffles one fixed-size sketch per
    column instead of its keys. Counts are never underestimated, so no heavy hitter is missed.
    """
    sketches = [
        expr(f"approx_top_k_accumulate(string({column}), {_TRACKED_ITEMS})").alias(kind)
        for kind, column in columns_by_kind.items()
    ]
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {_TRACKED_ITEMS}), {_TRACKED_ITEMS}) AS frequent"
    return (
        df.withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(count("*").alias("n_rows"), *sketches)
        .unpivot("n_rows", list(columns_by_kind), "kind", "sketch")
        .groupBy("kind")
        .agg(F.sum("n_rows").alias("n_rows"), expr(top_k_sql))
        .selectExpr("kind", "n_rows", "inline(frequent) AS (id, n_views)")
        .filter(isnotnull("id") & (col("n_views") / col("n_rows") >= min_share))
        .drop("n_rows")
    )
