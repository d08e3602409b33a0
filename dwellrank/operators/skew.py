"""Join helpers that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnotnull, lit


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Equi-join ``facts``, which may have skewed keys, with a lookup table that has few rows per key.

    Spark broadcasts the lookup table if it is small enough. Otherwise adaptive query execution (AQE) splits
    each skewed partition across tasks, but only if both inputs come directly from a shuffle and no downstream
    operator relies on the join's partitioning. Grouping by the join key just before or after the join
    silently disables this optimization. Null-safe equality partitions by derived expressions that never
    match a grouping's partitioning, so this join stays eligible for skew handling.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if not match_nulls:
        all_non_null = " AND ".join(f"{key} IS NOT NULL" for key in join_keys)
        lookup = lookup.filter(all_non_null)
        if how in ("inner", "left_semi"):
            facts = facts.filter(all_non_null)
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return facts.join(lookup.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def with_membership_flag(
    facts: DataFrame, lookup: DataFrame, flag_column: str
) -> DataFrame:
    """Add a boolean column indicating whether each row's key exists in ``lookup``, whose rows must be distinct."""
    joined = lookup_join(
        facts, lookup.withColumn(flag_column, lit(True)), lookup.columns, "left"
    )
    return joined.withColumn(flag_column, isnotnull(flag_column))
