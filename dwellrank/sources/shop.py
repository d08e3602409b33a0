"""Load the shop's six source tables from a catalog, a Parquet directory or existing DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dwellrank.errors import MissingColumnsError
from dwellrank.functions.dates import logged_before

COLUMNS = {
    "item_views": {
        "dt": "string",
        "pcid": "string",
        "itemid": "bigint",
        "staytime": "double",
        "logged_at": "timestamp_ntz",
    },
    "device_map": {"pcid": "string", "userid": "string"},
    "member_grades": {"cust_no": "string", "ec_cust_grd_cd": "string"},
    "products": {
        "prd_id": "bigint",
        "brd_id": "string",
        "deal_flag": "string",
        "prd_nm": "string",
    },
    "item_categories": {"brd_id": "string", "cate1": "string"},
    "purchases": {
        "ord_no": "bigint",
        "dt": "string",
        "pcid": "string",
        "prdid": "bigint",
        "logged_at": "timestamp_ntz",
    },
}

# Columns that the recommendation job does not require.
_OPTIONAL_COLUMNS = {"logged_at", "prd_nm", "ord_no"}
_ITEM_ID_COLUMNS = {"itemid", "prd_id", "prdid"}


def declared_schema(table: str) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in COLUMNS[table].items())


def require_columns(df: DataFrame, required: Iterable[str], source: str) -> None:
    actual_columns = {name.lower() for name in df.columns}
    if missing := [name for name in required if name not in actual_columns]:
        raise MissingColumnsError(f"{source} lacks the column(s) {', '.join(missing)}")


def read_validated(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Read Parquet files with a table's declared schema, raising ``MissingColumnsError`` if a column is missing.

    Applying the schema without validation would silently fill missing columns with nulls.
    """
    require_columns(spark.read.parquet(path), COLUMNS[table], path)
    return spark.read.schema(declared_schema(table)).parquet(path)


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Cast a source table's columns to their declared types.

    Numeric dates, device IDs and brand IDs are cast to strings. String item IDs remain strings,
    because they may be non-numeric.
    """
    declared = COLUMNS[table]
    require_columns(
        df, [name for name in declared if name not in _OPTIONAL_COLUMNS], table
    )
    actual = {name.lower(): dtype for name, dtype in df.dtypes}
    types = declared | {
        name: "string"
        for name in declared
        if name in _ITEM_ID_COLUMNS and actual[name] == "string"
    }
    return df.select(
        [
            col(name).cast(dtype).alias(name)
            for name, dtype in types.items()
            if name in actual
        ]
    )


class Shop:
    """The shop's source tables. Each is loaded lazily, so only the tables that a job reads need to exist."""

    def __init__(self, load_table: Callable[[str], DataFrame]) -> None:
        self.table = load_table

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Shop:
        """Load tables from ``<folder>/<table>.parquet`` using the declared schemas."""
        return cls(
            lambda table: spark.read.schema(declared_schema(table)).parquet(
                f"{folder}/{table}.parquet"
            )
        )

    @classmethod
    def from_catalog(
        cls,
        spark: SparkSession,
        database: str | None = None,
        names: Mapping[str, str] | None = None,
    ) -> Shop:
        """Load tables from a catalog database. ``names`` overrides the fully qualified names of individual tables."""
        names = {
            table: f"{database}.{table}" if database else table for table in COLUMNS
        } | dict(names or {})
        return cls(lambda table: conform_to_schema(spark.table(names[table]), table))

    @classmethod
    def from_frames(cls, **dataframes: DataFrame) -> Shop:
        return cls(lambda table: conform_to_schema(dataframes[table], table))

    def as_of(self, day: date) -> Shop:
        """Return a ``Shop`` limited to the views and orders logged before the start of ``day``."""

        def load_table(name: str) -> DataFrame:
            return (
                self.table(name).filter(logged_before(day))
                if "logged_at" in COLUMNS[name]
                else self.table(name)
            )

        return Shop(load_table)

    @cached_property
    def item_views(self) -> DataFrame:
        return self.table("item_views")

    @cached_property
    def device_map(self) -> DataFrame:
        return self.table("device_map")

    @cached_property
    def member_grades(self) -> DataFrame:
        return self.table("member_grades")

    @cached_property
    def products(self) -> DataFrame:
        return self.table("products")

    @cached_property
    def item_categories(self) -> DataFrame:
        return self.table("item_categories")

    @cached_property
    def purchases(self) -> DataFrame:
        return self.table("purchases")
