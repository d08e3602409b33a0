"""Command-line interface for the nightly job."""

from __future__ import annotations

import argparse
import logging
import re
from collections.abc import Sequence
from datetime import date

from dwellrank.errors import DwellrankError
from dwellrank.model.store import ModelStore
from dwellrank.plans.recommend import recommend
from dwellrank.session import build_session
from dwellrank.settings import (
    LIST_LENGTH,
    TODDLER_CATEGORIES,
    DateWindow,
    JobSettings,
    ActivityThresholds,
    ModelParams,
)
from dwellrank.sources.shop import COLUMNS, Shop

log = logging.getLogger("dwellrank")


def iso_date(text: str) -> date:
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        raise ValueError(text)
    return date.fromisoformat(text)


def path(text: str) -> str:
    if not text.strip():
        raise ValueError(text)
    return text


def table_name(text: str) -> str:
    if not re.fullmatch(r"\w+(\.\w+){0,2}", text):
        raise ValueError(text)
    return text


def source_table(text: str) -> tuple[str, str]:
    source, _, name = text.partition("=")
    if source not in COLUMNS:
        raise ValueError(text)
    return source, table_name(name)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "dwellrank", description="Publish each member device's preferred brands."
    )
    run_group = parser.add_argument_group("the run")
    run_group.add_argument(
        "--target-date",
        type=iso_date,
        required=True,
        help="the window's last day, as YYYY-MM-DD",
    )
    run_group.add_argument(
        "--days",
        type=int,
        required=True,
        help="how many days before the target also count",
    )
    run_group.add_argument(
        "--brand-min", type=int, required=True, help="interactions that a brand needs"
    )
    run_group.add_argument(
        "--user-min", type=int, required=True, help="interactions that a user needs"
    )
    run_group.add_argument(
        "--adaptive",
        action="store_true",
        help="ask no brand for over 0.1%% of all interactions",
    )
    run_group.add_argument(
        "--count-once",
        action="store_true",
        help="do not multiply views by repeated memberships",
    )
    run_group.add_argument(
        "--model",
        type=path,
        required=True,
        help="shared folder for the model and its progress",
    )
    run_group.add_argument(
        "--output-table",
        type=table_name,
        default="brand_lists",
        help="the ORC table to replace",
    )

    source_group = parser.add_argument_group(
        "where the source tables are (default: the current database)"
    )
    location_group = source_group.add_mutually_exclusive_group()
    location_group.add_argument(
        "--database", type=table_name, help="a catalog database"
    )
    location_group.add_argument(
        "--data-dir", type=path, help="a folder with a <table>.parquet for each"
    )
    source_group.add_argument(
        "--table",
        type=source_table,
        action="append",
        default=[],
        metavar="SOURCE=NAME",
        help=f"the catalog name of one of {', '.join(COLUMNS)}",
    )

    model_group = parser.add_argument_group("the model")
    model_group.add_argument("--factors", type=int, default=ModelParams.n_factors)
    model_group.add_argument("--epochs", type=int, default=ModelParams.n_epochs)
    model_group.add_argument("--penalty", type=float, default=ModelParams.penalty)
    model_group.add_argument("--seed", type=int, default=ModelParams.seed)

    list_group = parser.add_argument_group("the lists")
    list_group.add_argument("--list-length", type=int, default=LIST_LENGTH)
    list_group.add_argument(
        "--restricted-categories", nargs="+", default=TODDLER_CATEGORIES, metavar="CODE"
    )
    list_group.add_argument(
        "--decay-rate",
        type=float,
        help="weight dwell time by this factor per day of age",
    )
    list_group.add_argument(
        "--purchase-days",
        type=int,
        help="list the products ordered up to this many days back",
    )
    list_group.add_argument(
        "--refill",
        action="store_true",
        help="replace hidden brands by the next best ones",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job. The exit code is 2 for invalid arguments and 1 if the job aborted without publishing."""
    parser = _parser()
    args = parser.parse_args(argv)
    if args.data_dir and args.table:
        parser.error(
            "--table names catalog tables and cannot be combined with --data-dir"
        )
    try:
        settings = JobSettings(
            window=DateWindow(args.target_date, args.days),
            minimums=ActivityThresholds(args.user_min, args.brand_min, args.adaptive),
            model=ModelParams(args.factors, args.epochs, args.penalty, args.seed),
            restricted_categories=tuple(args.restricted_categories),
            list_length=args.list_length,
            count_once=args.count_once,
            decay_rate=args.decay_rate,
            purchase_days=args.purchase_days,
            refill=args.refill,
        )
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session()
    if args.data_dir:
        shop = Shop.from_folder(spark, args.data_dir)
    else:
        shop = Shop.from_catalog(spark, args.database, dict(args.table))
    try:
        recommend(shop, settings, ModelStore(spark, args.model), args.output_table)
    except DwellrankError as job_error:
        log.error("nothing published: %s", job_error)
        return 1
    return 0
