"""Column expressions for dwell time, the number of seconds a product page stayed open."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rint, try_divide, when

from dwellrank.functions.dates import age_days


def has_finite_dwell() -> Column:
    """Check whether ``staytime`` is finite. Spark orders NaN above infinity, so this also rejects NaN."""
    return F.abs("staytime") < math.inf


def has_positive_dwell() -> Column:
    return has_finite_dwell() & (col("staytime") > 0)


def finite_dwell() -> Column:
    """Return ``staytime`` for summing, with null, NaN and infinite values replaced by 0. Negative values are kept."""
    return when(has_finite_dwell(), col("staytime")).otherwise(0.0)


def decayed_dwell(target_date: date, decay_rate: float) -> Column:
    """Return dwell time weighted by ``decay_rate ** (age_days + 1)``, rounded to whole seconds."""
    return rint(finite_dwell() * F.pow(decay_rate, age_days(target_date) + 1))


def safe_ratio(numerator_col: str, denominator_col: str) -> Column:
    """Divide two columns, returning 0 if the numerator is 0 and null if only the denominator is 0."""
    return when(col(numerator_col) == 0, 0.0).otherwise(
        try_divide(numerator_col, denominator_col)
    )
