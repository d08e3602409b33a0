"""Data quality checks on the source tables, to run before relying on the nightly recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dwellrank.operators import audits, catalog_gaps, restrictions
from dwellrank.operators.shares import positive_shares
from dwellrank.queries.standard import WINDOW, StandardRun
from dwellrank.settings import DateWindow
from dwellrank.sources.shop import Shop


def window_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily volume for the target date and the preceding 60 days to detect missing days."""
    return audits.window_calendar(
        Shop.from_folder(spark, data_dir), DateWindow(WINDOW.target, 60)
    )


def source_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues in the six source tables that silently drop or duplicate views."""
    return audits.audit_source_quality(Shop.from_folder(spark, data_dir))


def view_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every logged view as kept or dropped by extraction, with the drop reason."""
    return audits.audit_dropped_views(Shop.from_folder(spark, data_dir), WINDOW)


def late_view_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each day's traffic arrives after midnight, too late for that night's run."""
    return audits.audit_late_views(Shop.from_folder(spark, data_dir).item_views)


def restriction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cause and impact of each brand restriction to find those due to a miscategorized listing."""
    run = StandardRun(spark, data_dir)
    return restrictions.restriction_audit(
        run.prepared.ratings(), run.shop.item_categories
    )


def restriction_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unrestricted brands whose viewers resemble those of toddler brands, suggesting a missing listing."""
    run = StandardRun(spark, data_dir)
    return catalog_gaps.restriction_gaps(
        positive_shares(run.totals), run.restricted, run.shop.item_categories
    )


def infer_missing_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the brand of each regular item that lacks one from co-views on the same device and day."""
    shop = Shop.from_folder(spark, data_dir)
    return catalog_gaps.infer_missing_brands(shop.item_views, shop.products)
