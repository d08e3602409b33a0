"""Source data audits: volume, data quality and rows dropped during extraction."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_format,
    date_sub,
    expr,
    isnotnull,
    lit,
    to_date,
    when,
)

from dwellrank.functions.dates import arrival_lag_days, is_valid_day
from dwellrank.functions.dwell import finite_dwell, has_finite_dwell
from dwellrank.operators.interactions import IS_REGULAR_PRODUCT, Lookups, with_brand
from dwellrank.operators.members import member_devices
from dwellrank.operators.skew import lookup_join
from dwellrank.session import inline_rows
from dwellrank.settings import DateWindow
from dwellrank.sources.shop import COLUMNS, Shop

# Table -> (finding name, foreign key column, referenced table, referenced column).
_FOREIGN_KEYS = {
    "item_views": ("unknown_item", "itemid", "products", "prd_id"),
    "purchases": ("unknown_item", "prdid", "products", "prd_id"),
    "device_map": ("unknown_customer", "userid", "member_grades", "cust_no"),
}

# Table -> (key column, column that should have a single value per key).
_FUNCTIONAL_DEPENDENCIES = {
    "device_map": ("pcid", "userid"),
    "member_grades": ("cust_no", "ec_cust_grd_cd"),
    "products": ("prd_id", "brd_id"),
}

# Reasons extraction drops a view within the date window. The first match takes precedence.
_DROP_REASONS = {
    "no_device": "userid IS NULL",
    "unmapped_device": "is_mapped IS NULL",
    "not_graded": "n_matches IS NULL",
    "unknown_item": "n_brands IS NULL",
    "deal_item": "n_brands = 0",
}


def profile_stages(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Exact size and density of each named table of ``(userid, brand_cd, n_events)``.

    The null brand counts as one brand. Density is interactions per user-brand cell in percent, so it
    can exceed 100, and it is null for an empty stage.
    """
    stage_counts = [
        totals.select(
            lit(stage).alias("stage"),
            expr("count(DISTINCT userid) AS n_users"),
            expr(
                "count(DISTINCT brand_cd) + least(count_if(brand_cd IS NULL), 1) AS n_brands"
            ),
            expr("coalesce(sum(n_events), 0) AS n_rows"),
        )
        for stage, totals in stages.items()
    ]
    density = expr("try_divide(100D * n_rows, double(n_users) * n_brands)")
    return reduce(DataFrame.unionByName, stage_counts).withColumn(
        "density_pct", density
    )


def window_calendar(shop: Shop, window: DateWindow) -> DataFrame:
    """Return every date in the window with its age and its view, device and interaction counts, zero-filled."""
    views = shop.item_views.filter(window.covers())
    traffic = views.groupBy("dt").agg(
        count("*").alias("n_views"), count_distinct("pcid").alias("n_devices")
    )
    member_traffic = (
        with_brand(views, Lookups(shop))
        .groupBy("dt", "userid")
        .agg(count("*").alias("n_events"))
        .join(member_devices(shop), "userid")
        .groupBy("dt")
        .agg(expr("sum(n_events * n_matches) AS n_interactions"))
    )
    age = col("id").cast("int")
    day = date_sub(lit(window.target.isoformat()).cast("date"), age)
    calendar = views.sparkSession.range(0, window.days + 1, 1, 1).select(
        date_format(day, "yyyyMMdd").alias("dt"), age.alias("age_days")
    )
    return (
        calendar.join(traffic, "dt", "left")
        .join(member_traffic, "dt", "left")
        .fillna(0)
    )


def audit_source_quality(shop: Shop) -> DataFrame:
    """Return ``(table_name, finding, n)`` counts of source data quality issues that drop or duplicate views."""
    counts = [
        findings.unpivot([], findings.columns, "finding", "n").select(
            lit(table).alias("table_name"), "finding", "n"
        )
        for table in COLUMNS
        for findings in _run_table_checks(shop, table)
    ]
    return reduce(DataFrame.unionByName, counts).fillna(0)


def _run_table_checks(shop: Shop, table: str) -> Iterator[DataFrame]:
    """Yield single-row DataFrames with one count column per finding."""
    df = shop.table(table)
    row_count = col("count")
    yield df.groupBy(df.columns).count().agg(
        F.sum(row_count).alias("total_rows"),
        F.sum(row_count - 1).alias("repeated_rows"),
        *(
            F.sum(when(condition, row_count)).alias(name)
            for name, condition in _row_quality_checks(df.columns).items()
        ),
    )
    if table in _FOREIGN_KEYS:
        finding, column, ref_table, ref_column = _FOREIGN_KEYS[table]
        ref_keys = (
            shop.table(ref_table).select(col(ref_column).alias(column)).distinct()
        )
        key_counts = df.filter(isnotnull(column)).groupBy(column).count()
        yield key_counts.join(ref_keys, column, "left_anti").agg(
            F.sum(row_count).alias(finding)
        )
    if table in _FUNCTIONAL_DEPENDENCIES:
        key, value = _FUNCTIONAL_DEPENDENCIES[table]
        values_per_key = df.select(key, value).dropna().distinct().groupBy(key).count()
        yield values_per_key.agg(count_if(row_count > 1).alias("conflicting_keys"))


def _row_quality_checks(columns: list[str]) -> dict[str, Column]:
    checks = {
        "rows_with_null": expr(" OR ".join(f"{column} IS NULL" for column in columns))
    }
    if "dt" in columns:
        checks["bad_date"] = ~is_valid_day()
    if "staytime" in columns:
        checks["bad_dwell"] = (col("staytime") < 0) | ~has_finite_dwell()
    return checks


def audit_dropped_views(shop: Shop, window: DateWindow) -> DataFrame:
    """Count all logged views by outcome (drop reason or kept), along with the interactions they produce."""
    views = shop.item_views
    volume_aggs = [count("*").alias("n_views"), F.sum(finite_dwell()).alias("stay")]
    outside_window = views.filter(~window.covers().eqNullSafe(True)).agg(
        lit("outside_window").alias("outcome"), *volume_aggs
    )

    items = (
        shop.products.selectExpr(
            "prd_id AS itemid", "brd_id", f"{IS_REGULAR_PRODUCT} AS is_regular"
        )
        .distinct()
        .groupBy("itemid")
        .agg(count_if("is_regular").alias("n_brands"))
    )
    mapped_devices = (
        shop.device_map.selectExpr("pcid AS userid")
        .distinct()
        .withColumn("is_mapped", lit(True))
    )
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in _DROP_REASONS.items()
    )
    in_window = (
        lookup_join(views.filter(window.covers()), items, "itemid", "left")
        .groupBy(col("pcid").alias("userid"), "n_brands")
        .agg(*volume_aggs)
        .join(mapped_devices, "userid", "left")
        .join(member_devices(shop), "userid", "left")
        .groupBy(expr(f"CASE {when_clauses} ELSE 'kept' END AS outcome"))
        .agg(
            F.sum("n_views").alias("n_views"),
            F.sum("stay").alias("stay"),
            expr("sum(n_views * n_matches * n_brands) AS n_interactions"),
        )
    )
    outcome_names = ("outside_window", *_DROP_REASONS, "kept")
    outcomes = inline_rows(
        views.sparkSession, "outcome string", [(name,) for name in outcome_names]
    )
    return outcomes.join(
        in_window.unionByName(outside_window, allowMissingColumns=True),
        "outcome",
        "left",
    ).fillna(0)


def audit_late_views(views: DataFrame) -> DataFrame:
    """Report late- and early-arriving views per valid event date, and the days until 99% of views had arrived."""
    day_window = Window.partitionBy("dt")
    return (
        views.groupBy("dt", to_date("logged_at").alias("arrived_on"))
        .agg(count("*").alias("n_views"), F.sum(finite_dwell()).alias("stay"))
        .withColumn("lag_days", arrival_lag_days(arrival="arrived_on"))
        .filter(is_valid_day())
        .withColumn("n_so_far", F.sum("n_views").over(day_window.orderBy("lag_days")))
        .withColumn("n_in_all", F.sum("n_views").over(day_window))
        .groupBy("dt")
        .agg(
            F.sum("n_views").alias("n_views"),
            expr("sum(if(lag_days > 0, n_views, 0)) AS n_late"),
            expr("sum(if(lag_days < 0, n_views, 0)) AS n_early"),
            F.max("lag_days").alias("max_lag_days"),
            expr("sum(if(lag_days > 0, stay, 0)) AS late_stay"),
            expr(
                "min(if(100 * n_so_far >= 99 * n_in_all, lag_days, NULL)) AS days_to_99"
            ),
        )
    )
