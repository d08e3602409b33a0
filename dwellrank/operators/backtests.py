"""Backtests of dwell-time shares and brand lists against later purchases, plus exposure, diversity and churn metrics.

``purchased_brands`` is always a table of distinct ``(userid, brand_cd)``, and ``ranked`` is the output of
``dwellrank.model.scoring.rank_brands``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    first,
    inline,
    lit,
    log2,
    struct,
    try_divide,
    when,
)

from dwellrank.operators.ranking import (
    collect_in_rank_order,
    most_popular_brands,
    observed_top_brands,
)
from dwellrank.operators.skew import with_membership_flag
from dwellrank.session import inline_rows
from dwellrank.settings import LIST_LENGTH


def purchase_rates(
    shares: DataFrame, purchased_brands: DataFrame, n_bands: int = 10
) -> DataFrame:
    """Compute the conversion rate of user-brand pairs per equal-width share band. Band 0 means no positive share."""
    band = expr(
        f"int(if(staytime_ratio > 0, ceil(least(staytime_ratio, 1D) * {n_bands:d}), 0)) AS band"
    )
    counts = (
        with_membership_flag(shares, purchased_brands, "converted")
        .groupBy(band)
        .agg(count("*").alias("n_pairs"), count_if("converted").alias("n_converted"))
    )
    bands = inline_rows(
        shares.sparkSession, "band int", [(i,) for i in range(n_bands + 1)]
    )
    return (
        bands.join(counts, "band", "left")
        .fillna(0)
        .withColumn("rate", try_divide("n_converted", "n_pairs"))
    )


def baseline_backtest(
    shares: DataFrame, purchased_brands: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Compute hit rate and recall for two baselines: each user's top brands and the most popular brands overall.

    Only users with a positive share in ``shares`` and at least one purchased brand are evaluated.
    """
    baselines = {
        "observed": observed_top_brands(shares, k).select("userid", "brand_cd"),
        "popular": most_popular_brands(shares, k).select("brand_cd"),
    }
    purchases = purchased_brands.join(
        shares.select("userid").distinct(), "userid", "left_semi"
    )
    for name, recommendations in baselines.items():
        purchases = with_membership_flag(purchases, recommendations, name)
    per_user = purchases.groupBy("userid").agg(
        count("*").alias("n_bought"),
        *(count_if(name).alias(name) for name in baselines),
    )
    metrics = [
        struct(
            lit(name).alias("baseline"),
            count("*").alias("n_users"),
            expr(f"coalesce(sum({name}), 0) AS n_hits"),
            expr(f"avg(int({name} > 0)) AS hit_rate"),
            expr(f"avg({name} / n_bought) AS recall"),
        )
        for name in baselines
    ]
    return per_user.agg(array(*metrics).alias("results")).select(inline("results"))


def _with_shown_position(ranked: DataFrame) -> DataFrame:
    """Add ``shown_pos``, an entry's position among the user's visible entries, or null if it is hidden."""
    running_visible_count = count_if(~col("hidden")).over(
        Window.partitionBy("userid").orderBy("list_pos")
    )
    return ranked.withColumn("shown_pos", when(~col("hidden"), running_visible_count))


def list_backtest(
    ranked: DataFrame, purchased_brands: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return the visible list, hits, hits on unrated brands and NDCG for each user with a list and a purchase."""
    purchase_counts = purchased_brands.groupBy("userid").agg(
        count("*").alias("n_bought")
    )
    entries = with_membership_flag(
        _with_shown_position(ranked.join(purchase_counts, "userid")),
        purchased_brands,
        "was_bought",
    )
    ideal_dcg = f"aggregate(sequence(1L, least(n_bought, {k:d})), 0D, (gain, place) -> gain + 1 / log2(place + 1))"
    return (
        entries.withColumn("is_hit", expr("was_bought AND NOT hidden"))
        .groupBy("userid", "n_bought")
        .agg(
            collect_in_rank_order("brand_cd", "NOT hidden").alias("brands"),
            collect_in_rank_order("score", "NOT hidden").alias("scores"),
            expr("int(count_if(is_hit)) AS n_hits"),
            expr("int(count_if(is_hit AND NOT observed)) AS n_new_hits"),
            expr("sum(if(is_hit, 1 / log2(shown_pos + 1), 0)) AS gain"),
        )
        .withColumn("ndcg", expr(f"gain / {ideal_dcg}"))
        .drop("gain")
    )


def brand_exposure(ranked: DataFrame, ratings: DataFrame) -> DataFrame:
    """Count each rated brand's list entries: total, model-estimated, hidden and shown in first position."""
    exposure = (
        _with_shown_position(ranked)
        .groupBy("brand_cd")
        .agg(
            count("*").alias("n_top"),
            expr("count_if(NOT observed) AS n_estimated"),
            expr("count_if(hidden) AS n_hidden"),
            expr("count_if(shown_pos = 1) AS n_first"),
        )
    )
    rating_counts = ratings.groupBy("brand_cd").agg(count("*").alias("n_ratings"))
    return rating_counts.join(exposure, "brand_cd", "left").fillna(0)


def list_diversity(ranked: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute brand diversity metrics for visible entries, by source: ``observed``, ``estimated`` and ``all``.

    ``coverage`` is the fraction of rated brands that appear, and ``effective_brands`` is the number of equally
    exposed brands that would give the same entropy. ``novelty`` is the entries' mean self-information in bits,
    based on each brand's fraction of all ratings.
    """
    rating_counts = ratings.groupBy("brand_cd").agg(count("*").alias("n_ratings"))
    n_rated_brands, n_all_ratings = (
        rating_counts.select(agg).scalar() for agg in (count("*"), F.sum("n_ratings"))
    )
    return (
        ranked.filter("NOT hidden")
        .withColumn(
            "source",
            expr("explode(array('all', if(observed, 'observed', 'estimated')))"),
        )
        .groupBy("source", "brand_cd")
        .agg(count("*").alias("n"))
        .join(rating_counts, "brand_cd")
        .withColumn("surprise", log2(n_all_ratings / col("n_ratings")))
        .groupBy("source")
        .agg(
            expr("sum(n) AS n_entries"),
            expr("count(*) AS n_brands"),
            expr("sum(n) * exp(-sum(n * ln(n)) / sum(n)) AS effective_brands"),
            expr("sum(n * surprise) / sum(n) AS novelty"),
        )
        .withColumn("coverage", col("n_brands") / n_rated_brands)
    )


def list_changes(
    lists: DataFrame, version_col: str, old_version: str, new_version: str
) -> DataFrame:
    """Compare each user's ``brands`` between two versions, identified by their values in ``version_col``."""
    status_sql = """CASE WHEN old IS NULL THEN 'added'
                     WHEN new IS NULL THEN 'removed'
                     WHEN old = new THEN 'same'
                     WHEN sort_array(old) = sort_array(new) THEN 'reordered'
                     ELSE 'changed' END"""
    pivot_cols = [
        first(when(col(version_col) == version, col("brands")), ignorenulls=True).alias(
            name
        )
        for name, version in (("old", old_version), ("new", new_version))
    ]
    return (
        lists.groupBy("userid")
        .agg(*pivot_cols)
        .withColumn(
            "n_kept", expr("coalesce(array_size(array_intersect(old, new)), 0)")
        )
        .selectExpr(
            "userid",
            f"{status_sql} AS status",
            "n_kept",
            "coalesce(array_size(new), 0) - n_kept AS n_entered",
            "coalesce(array_size(old), 0) - n_kept AS n_left",
        )
    )
