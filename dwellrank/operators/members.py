"""Map devices to customers who have a membership grade."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from dwellrank.operators.skew import lookup_join
from dwellrank.sources.shop import Shop


def _device_customer_links(shop: Shop) -> DataFrame:
    return shop.device_map.filter("pcid IS NOT NULL").selectExpr(
        "pcid AS userid", "userid AS cust_no"
    )


def _grade_records(shop: Shop) -> DataFrame:
    return shop.member_grades.filter("ec_cust_grd_cd IS NOT NULL").selectExpr(
        "cust_no", "ec_cust_grd_cd AS grade"
    )


def graded_links(shop: Shop) -> DataFrame:
    """Return ``(userid, cust_no, n_records)`` for each device-map row whose customer has a grade.

    ``n_records`` is the customer's number of grade records.
    """
    record_counts = (
        _grade_records(shop).groupBy("cust_no").agg(count("*").alias("n_records"))
    )
    return lookup_join(_device_customer_links(shop), record_counts, "cust_no")


def member_devices(shop: Shop) -> DataFrame:
    """Return ``(userid, n_matches, n_customers)`` for each device linked to a customer with a grade.

    Neither source has a unique key, so the join fans out: a device's views count once for each match
    between a device-map row and a grade record. ``n_matches`` is that multiplier.
    """
    return (
        graded_links(shop)
        .groupBy("userid")
        .agg(
            F.sum("n_records").alias("n_matches"),
            count_distinct("cust_no").alias("n_customers"),
        )
    )


def device_grades(shop: Shop) -> DataFrame:
    """Return distinct ``(userid, grade)``, covering the grades of all customers linked to each device."""
    return (
        lookup_join(
            _device_customer_links(shop), _grade_records(shop).distinct(), "cust_no"
        )
        .select("userid", "grade")
        .distinct()
    )
