"""Rounding and formatting of preference scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    call_function,
    col,
    greatest,
    least,
    lit,
    rint,
    transform,
)

SCORE_SCALE = 1000


def round_score(score_col: str) -> Column:
    """Round to three decimal places using half-even rounding.

    Rounding is applied to the double ``score_col * 1000``. Spark's ``round`` and ``bround`` use the
    decimal representation instead and give different results for some ties.
    """
    return rint(col(score_col) * SCORE_SCALE) / SCORE_SCALE


def clip_to_unit(value: Column) -> Column:
    """Clip a non-null value to the rating scale [0, 1]."""
    return least(greatest(value, lit(0.0)), lit(1.0))


def array_to_csv(values: Column) -> Column:
    """Join an array into a comma-separated string (empty for an empty array). Commas in values are not escaped."""
    return array_join(values.cast("array<string>"), ",")


def format_scores(scores: Column) -> Column:
    """Format rounded scores as CSV with one to three decimals, such as ``0.5,1.0``, never in scientific notation."""
    return array_to_csv(
        transform(
            scores, lambda score: call_function("format_number", score, lit("0.0##"))
        )
    )
