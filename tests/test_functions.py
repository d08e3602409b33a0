"""Tests for date, dwell time, score and vector functions, and for job settings."""

from __future__ import annotations

import math
from datetime import date

import pytest
from pyspark.sql.functions import array, col, lit

from dwellrank.functions.dates import day_number, format_day, is_valid_day
from dwellrank.functions.dwell import finite_dwell, safe_ratio
from dwellrank.functions.scores import round_score, format_scores
from dwellrank.functions.vectors import with_unit_vector
from dwellrank.session import inline_rows
from dwellrank.settings import DateWindow, JobSettings, ActivityThresholds, ModelParams
from tests.compare import assert_rows_equal
from tests.shops import SMALL_WINDOW


def test_window_includes_both_ends_and_the_leap_day():
    assert DateWindow(date(2024, 3, 1), 2).labels == [
        "20240228",
        "20240229",
        "20240301",
    ]
    assert DateWindow(date(2024, 3, 1), 0).labels == ["20240301"]
    assert DateWindow(date(2024, 3, 1), -1).labels == []
    assert DateWindow(date(2023, 12, 30), 9).following(2).labels == [
        "20231231",
        "20240101",
    ]


@pytest.mark.parametrize(
    ("n_interactions", "expected"), [(0, 0), (1000, 1), (1001, 2), (10**12, 5000)]
)
def test_adaptive_brand_minimum(n_interactions, expected):
    assert ActivityThresholds(adaptive=True).brand_minimum(n_interactions) == expected
    assert ActivityThresholds().brand_minimum(n_interactions) == 5000


@pytest.mark.parametrize(
    "build",
    [
        lambda: DateWindow("2024-03-10", 30),
        lambda: DateWindow(date(2024, 3, 10), None),
        lambda: ActivityThresholds(user=-1),
        lambda: ModelParams(n_factors=0),
        lambda: ModelParams(penalty=math.nan),
        lambda: JobSettings(SMALL_WINDOW, list_length=0),
        lambda: JobSettings(SMALL_WINDOW, decay_rate=1.5),
    ],
)
def test_invalid_settings_are_rejected(build):
    with pytest.raises(ValueError):
        build()


def test_only_yyyymmdd_dates_are_valid(spark):
    valid = ["20240229", "19700101", "00010101", "15821010", "99991231"]
    # Dates corrupted on purpose for this test.
    invalid = [
        None,
        "",
        "20230229",
        "20241301",
        "00000000",
        "202403011",
        "20240301\n",
        " 2024031",
        "2024-3-1",
    ]
    dates_df = inline_rows(spark, "dt string", [(dt,) for dt in valid + invalid])
    parsed_df = dates_df.select(
        "dt", is_valid_day().alias("valid"), day_number().alias("day")
    )
    round_trip_df = parsed_df.withColumn("day", format_day("day"))
    assert_rows_equal(
        round_trip_df,
        [(dt, True, dt) for dt in valid] + [(dt, False, None) for dt in invalid],
    )


def test_valid_days_match_gregorian_calendar(spark):
    candidates_df = spark.range(1890_00_00, 2111_00_00).selectExpr("string(id) AS dt")
    day_numbers = (
        candidates_df.filter(is_valid_day())
        .select(day_number())
        .toArrow()
        .column(0)
        .to_pylist()
    )
    start, end = ((date(year, 1, 1) - date(1970, 1, 1)).days for year in (1890, 2111))
    assert day_numbers == list(range(start, end))


def test_null_and_non_finite_dwell_default_to_zero(spark):
    dwell_df = inline_rows(
        spark,
        "staytime double",
        [(None,), (math.nan,), (math.inf,), (-math.inf,), (-3.0,), (2.5,)],
    )
    assert [row[0] for row in dwell_df.select(finite_dwell()).collect()] == [
        0,
        0,
        0,
        0,
        -3,
        2.5,
    ]


def test_safe_ratio_handles_zero_denominator(spark):
    totals_df = inline_rows(
        spark, "part double, total double", [(0, 0), (0, 4), (3, 0), (-1, -4), (6, 4)]
    )
    assert [
        row[0] for row in totals_df.select(safe_ratio("part", "total")).collect()
    ] == [0, 0, None, 0.25, 1.5]


def test_scores_round_half_to_even_and_format_as_shortest_decimal(spark):
    scores_df = spark.range(2001).select((col("id") / 2000).alias("score"))
    formatted_rows = scores_df.select(
        "score", format_scores(array(round_score("score")))
    ).collect()
    assert all(
        text == str(round(score * 1000) / 1000) for score, text in formatted_rows
    )
    assert (
        spark.range(1).select(format_scores(lit([123456789.5, 2e7]))).first()[0]
        == "123456789.5,20000000.0"
    )


def test_normalization_handles_near_zero_and_zero_vectors(spark):
    vectors_df = inline_rows(
        spark,
        "id int, features array<double>",
        [(1, [3e-200, 4e-200]), (2, [0.0, 0.0])],
    )
    assert_rows_equal(
        with_unit_vector(vectors_df, 2).select("id", "direction"),
        [(1, [0.6, 0.8]), (2, None)],
    )
