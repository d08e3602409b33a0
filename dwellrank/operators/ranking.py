"""Top-k selection per group and aggregation of ranked rows into lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, desc, expr, row_number

from dwellrank.functions.scores import array_to_csv, round_score, format_scores
from dwellrank.settings import LIST_LENGTH


def top_k(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group, with their 1-based rank in ``list_pos``.

    Spark limits every input partition to ``k`` rows per group before the shuffle, so no single task
    receives all rows of a skewed group.
    """
    position = row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
    return df.withColumn("list_pos", position).filter(f"list_pos <= {k:d}")


def top_brands_by_score(
    scores: DataFrame, k: int = LIST_LENGTH, by: Sequence[str] = ()
) -> DataFrame:
    """Return each user's top ``k`` rows by ``score``, breaking ties by ascending brand id."""
    return top_k(scores, ["userid", *by], [desc("score"), "brand_cd"], k)


def observed_top_brands(shares: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Return ``(userid, list_pos, brand_cd, score)`` for each user's top ``k`` shares, rounded before ranking."""
    ranked = top_brands_by_score(
        shares.withColumn("score", round_score("staytime_ratio")), k
    )
    return ranked.select("userid", "list_pos", "brand_cd", "score")


def most_popular_brands(pairs: DataFrame, k: int = LIST_LENGTH) -> DataFrame:
    """Return ``(brand_cd, n_users)`` for the top ``k`` brands by row count, breaking ties by ascending brand id."""
    brand_counts = pairs.groupBy("brand_cd").agg(count("*").alias("n_users"))
    return brand_counts.orderBy(desc("n_users"), "brand_cd").limit(k)


def collect_in_rank_order(column: str, where: str = "true") -> Column:
    """Build an aggregate that collects a column of ``top_k`` output into an array ordered by ``list_pos``."""
    return expr(
        f"sort_array(collect_list(if({where}, struct(list_pos, {column}), NULL))).{column}"
    )


def collect_lists(
    ranked: DataFrame, by: Sequence[str] = (), where: str = "true"
) -> DataFrame:
    """Collect aligned ``brands`` and ``scores`` arrays per user. Both are empty if no entry matches ``where``."""
    return ranked.groupBy(*by, "userid").agg(
        collect_in_rank_order("brand_cd", where).alias("brands"),
        collect_in_rank_order("score", where).alias("scores"),
    )


def format_lists(lists: DataFrame) -> DataFrame:
    """Replace the ``brands`` and ``scores`` arrays with comma-separated ``brand`` and ``score`` strings."""
    csv_columns = {
        "brand": array_to_csv(col("brands")),
        "score": format_scores(col("scores")),
    }
    return lists.withColumns(csv_columns).drop("brands", "scores")
