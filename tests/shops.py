"""Synthetic shop datasets for tests. All IDs and deliberately invalid values are fictitious."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from dwellrank.session import inline_rows
from dwellrank.settings import (
    TODDLER_CATEGORIES,
    DateWindow,
    JobSettings,
    ActivityThresholds,
    ModelParams,
    format_day,
)
from dwellrank.sources.shop import COLUMNS, Shop, declared_schema

RATINGS_SCHEMA = "userid string, brand_cd string, staytime_ratio double"
TOTALS_SCHEMA = "userid string, brand_cd string, n_events long, stay double"
FACTORS_SCHEMA = "side string, id string, n_ratings long, features array<double>"

SMALL_WINDOW = DateWindow(date(2024, 1, 10), 2)
SMALL_SETTINGS = JobSettings(
    SMALL_WINDOW,
    ActivityThresholds(1, 1),
    ModelParams(2, 2),
    restricted_categories=("kids",),
)


def view(
    dt: str | None,
    device: str | None,
    item: int | None,
    dwell: float | None,
    logged_at: str = "",
) -> tuple:
    """Build an ``item_views`` row. The log timestamp defaults to noon on ``dt``."""
    arrival_time = (
        datetime.fromisoformat(logged_at)
        if logged_at
        else datetime.strptime(f"{dt}12", "%Y%m%d%H")
    )
    return dt, device, item, dwell, arrival_time


SMALL_TABLES = {
    "item_views": [
        view("20240107", "d1", 1, 99),  # before the window
        view("20240108", "d1", 1, 30),
        view("20240109", "d1", 4, 50),  # deal item
        view("20240110", "d1", 2, 10),
        view(
            "20240110", "d1", 3, 0
        ),  # zero dwell time on a restricted brand gives no affinity
        view("20240110", "d1", 5, 10),  # null brand
        view("20240111", "d1", 1, 99),  # after the window
        view(
            "20240109", "d2", 1, 5
        ),  # d2 maps to two customers with member grades, so its views count twice
        view("20240110", "d2", 3, 15),
        view("20240110", "d2", 9, 7),  # not in the catalog
        view("20240110", "d3", 1, 8),  # null member grade
        view("20240110", "d4", 1, 8),  # not in device_map
    ],
    "device_map": [("d1", "c1"), ("d2", "c1"), ("d2", "c2"), ("d3", "c3")],
    "member_grades": [("c1", "G"), ("c2", "S"), ("c3", None)],
    "products": [
        (1, "A", "N", "lamp"),
        (1, "A", "N", "desk lamp"),
        (2, "B", "N", "chair"),
        (3, "T", "N", "rattle"),
        (4, "B", "Y", "stool"),
        (5, None, "N", "rug"),
    ],
    "item_categories": [("T", "kids"), ("T", "kids"), ("A", "home"), (None, "kids")],
    "purchases": [
        (1, "20240109", "d2", 10, datetime(2024, 1, 9)),
        (1, "20240109", "d2", 9, datetime(2024, 1, 9)),
        (2, "20240110", "d2", 9, datetime(2024, 1, 10)),
        (3, "20240110", "d4", 1, datetime(2024, 1, 10)),
    ],
}


def source(spark: SparkSession, table: str, rows: list[tuple]) -> DataFrame:
    return inline_rows(spark, declared_schema(table), rows)


def small_shop(spark: SparkSession, **overrides: list[tuple]) -> Shop:
    """Build a shop small enough to verify by hand, with optional per-table overrides."""
    return Shop(
        lambda table: source(spark, table, overrides.get(table, SMALL_TABLES[table]))
    )


def random_ratings(
    n_users: int, n_brands: int, per_user: int, seed: int = 0
) -> list[tuple[str, str, float]]:
    """Generate sparse ratings with one user who rated every brand and one brand that every user rated."""
    rng = random.Random(seed)
    pairs = {
        (user, brand)
        for user in range(n_users)
        for brand in [0, *rng.sample(range(n_brands), per_user)]
    }
    pairs |= {(0, brand) for brand in range(n_brands)}
    return [
        (f"u{user}", str(brand), rng.uniform(0.02, 0.6))
        for user, brand in sorted(pairs)
    ]


def write_shop(
    sample_dir: str,
    output_dir: Path,
    extra_rows: dict[str, list[tuple]],
    keep_sample: bool = True,
) -> str:
    """Write the sample tables plus ``extra_rows``, reusing only their schemas if ``keep_sample`` is false."""
    for table in COLUMNS:
        sample = pq.read_table(f"{sample_dir}/{table}.parquet")
        extra = pa.Table.from_pylist(
            [dict(zip(COLUMNS[table], row)) for row in extra_rows.get(table, [])],
            sample.schema,
        )
        pq.write_table(
            pa.concat_tables([sample, extra]) if keep_sample else extra,
            output_dir / f"{table}.parquet",
        )
    return str(output_dir)


def edge_case_rows() -> dict[str, list[tuple]]:
    """Generate random combinations of values that tend to break joins, aggregations, date parsing and sorting."""
    rng = random.Random(7)
    devices = [
        "",
        " ",
        "odd",
        "ODD",
        "odd ",
        "é",
        "e\u0301",
        "\uffff",
        "😀",
        "a,b",
        "it's",
        "x" * 2000,
        None,
    ]
    customers = ["", "k1", "k2", "k3", "odd", "0k1", None]
    brands = ["", " 12", "12", "12.0", "100", "99", "a,b", "\uffff", "😀", "null", None]
    items = [-5, 0, 7, 8, 9, 10, 11, 12, 13, 100, 2**62, None]
    dwell_times = [
        0.0,
        -0.0,
        0.5,
        1.0,
        3.0,
        40.0,
        250.0,
        -1.0,
        -30.0,
        math.nan,
        math.inf,
        -math.inf,
        None,
    ]
    invalid_dates = [
        None,
        "",
        "20240230",
        "20230229",
        "2024-03-01",
        "20240301\n",
        "+2024031",
        "２０２４０３０１",
    ]
    boundary_dates = [
        "19700101",
        "20991231",
        "20240208",
        "20240209",
        "20240229",
        "20240310",
        "20240311",
        "20240318",
    ]

    def random_date_and_arrival_time() -> tuple[str | None, datetime]:
        day_start = datetime(2024, 2, 5) + timedelta(days=rng.randrange(42))
        dt = (
            rng.choice(invalid_dates + boundary_dates)
            if rng.random() < 0.15
            else format_day(day_start.date())
        )
        return dt, day_start + timedelta(
            hours=rng.choice([-1, 0, 0, 9, 9, 24, 71, 72, 200])
        )

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        return rows + rng.sample(rows, len(rows) // 10)

    choice = rng.choice
    event_times = [random_date_and_arrival_time() for _ in range(650)]
    views = add_duplicates(
        [
            (dt, choice(devices), choice(items), choice(dwell_times), ts)
            for dt, ts in event_times[:500]
        ]
    )
    orders = add_duplicates(
        [
            (choice([1, 2, 3]), dt, choice(devices), choice(items), ts)
            for dt, ts in event_times[500:]
        ]
    )
    device_mappings = add_duplicates(
        [(device, choice(customers)) for device in devices * 2]
    )
    # Add one device whose dwell times sum to zero, and one whose negative dwell time pushes another share above 1.
    views += [view("20240301", "even", 7, 6), view("20240308", "even", 8, -6)] * 3
    views += [view("20240301", "over", 7, 9), view("20240308", "over", 8, -6)] * 3
    return {
        "item_views": views,
        "purchases": orders,
        "device_map": [*device_mappings, ("even", "k1"), ("over", "k1")],
        "member_grades": [
            ("k1", "G1"),
            *((customer, choice(["G2", "g1", "", None])) for customer in customers * 2),
        ],
        "products": [(item, brand, "N", None) for item, brand in zip(items, brands)]
        + add_duplicates(
            [
                (item, choice(brands), choice(["N", "N", "Y", "n", "N ", None]), "item")
                for item in items
            ]
        ),
        "item_categories": [
            (choice(brands), choice([TODDLER_CATEGORIES[0], "1", "", None]))
            for _ in range(12)
        ],
    }
