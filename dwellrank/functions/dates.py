"""Column expressions for dates stored as ``yyyyMMdd`` strings."""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    datediff,
    expr,
    isnotnull,
    lit,
    replace,
    to_date,
    unix_date,
    when,
)

# Regex for valid Gregorian dates. Matching it is several times cheaper than trying to parse every row.
_MONTH_AND_DAY = "(?:0[1-9]|1[0-2])(?:0[1-9]|1[0-9]|2[0-8])|(?:0[13-9]|1[0-2])(?:29|30)|(?:0[13578]|1[02])31"
_MULTIPLE_OF_FOUR = "(?:[02468][048]|[13579][26])"
_LEAP_YEAR = f"[0-9]{{2}}(?!00){_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00"
_VALID_DAY = rf"\A(?:[0-9]{{4}}(?:{_MONTH_AND_DAY})|(?:{_LEAP_YEAR})0229)\z"


def is_valid_day(date_col: str = "dt") -> Column:
    """Check that the value is a valid date of exactly eight ASCII digits, without trimming or cleaning. Never null."""
    return isnotnull(date_col) & col(date_col).rlike(_VALID_DAY)


def parse_day(date_col: str) -> Column:
    """Parse a ``yyyyMMdd`` string into a date, returning null if it is invalid."""
    int_expr = f"int({date_col})"
    return when(
        is_valid_day(date_col),
        expr(
            f"make_date({int_expr} div 10000, {int_expr} div 100 % 100, {int_expr} % 100)"
        ),
    )


def day_number(date_col: str = "dt") -> Column:
    """Convert a ``yyyyMMdd`` string to days since the Unix epoch, returning null if it is invalid."""
    return unix_date(parse_day(date_col))


def format_day(epoch_day_col: str) -> Column:
    """Format days since the Unix epoch as ``yyyyMMdd``. Inverse of ``day_number``."""
    return replace(date_from_unix_date(epoch_day_col).cast("string"), lit("-"))


def days_between(start_col: str, end_col: str) -> Column:
    """Return the number of days from ``start_col`` to ``end_col``."""
    return datediff(parse_day(end_col), parse_day(start_col))


def age_days(target_date: date, day: str = "dt") -> Column:
    """Return the number of days from the event date to ``target_date``, which itself has age 0."""
    return datediff(lit(target_date.isoformat()).cast("date"), parse_day(day))


def logged_before(day: date) -> Column:
    """Check whether a row was logged before ``day``. Time zone independent and eligible for predicate pushdown."""
    return expr(f"logged_at < TIMESTAMP_NTZ '{day.isoformat()} 00:00:00'")


def arrival_period_filters(cutoff_dates: Sequence[date]) -> list[Column]:
    """Return filters that split rows by arrival time: before, between and after the ascending ``cutoff_dates``."""
    before_cutoffs = [lit(False), *map(logged_before, cutoff_dates), lit(True)]
    return [
        ~before_start & before_end
        for before_start, before_end in itertools.pairwise(before_cutoffs)
    ]


def arrival_lag_days(day: str = "dt", arrival: str = "logged_at") -> Column:
    """Return the calendar days from the event date to the row's arrival. Negative for future-dated rows."""
    return datediff(to_date(arrival), parse_day(day))
