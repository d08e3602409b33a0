"""End-to-end publishing tests: table replacement, run reports and failure handling."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from dwellrank.cli import main
from dwellrank.errors import (
    EmptyInputError,
    IncompletePublicationError,
    TableLayoutError,
)
from dwellrank.model.factors import ModelSize
from dwellrank.model.store import ModelStore
from dwellrank.plans.publication import Publication, list_entries
from dwellrank.plans.ratings import store_interactions
from dwellrank.plans.recommend import recommend, stage_run
from dwellrank.session import inline_rows
from dwellrank.settings import DateWindow, ActivityThresholds
from dwellrank.sources import catalog
from dwellrank.sources.catalog import releases_folder, replace_table
from dwellrank.sources.scratch import shared_folder
from tests.compare import assert_rows_equal
from tests.failures import SimulatedCrash, crash_on_call
from tests.shops import SMALL_SETTINGS, SMALL_TABLES, SMALL_WINDOW, small_shop, source

ARGUMENTS = {
    "--target-date": "2024-01-10",
    "--days": "2",
    "--brand-min": "1",
    "--user-min": "1",
    "--model": "model",
}


def build_cli_args(arguments: dict[str, str | None]) -> list[str]:
    return [
        f"{option}={value}" for option, value in arguments.items() if value is not None
    ]


def test_staged_run_is_not_visible_until_published(spark, folder, table):
    shop = small_shop(spark)
    store = ModelStore(spark, folder.path)
    first_df = recommend(shop, SMALL_SETTINGS, store, table)
    first_rows = first_df.collect()
    assert {row.userid for row in first_rows} == {"d1", "d2"}
    assert all(file.endswith(".orc") for file in first_df.inputFiles())

    staged = stage_run(
        shop,
        replace(SMALL_SETTINGS, window=DateWindow(date(2024, 1, 8), 0)),
        store,
        table,
    )
    assert (staged.report.trained_on, staged.report.n_lists) == (ModelSize(1, 1, 1), 1)
    assert (staged.release.folder / "_report.json").read_json()["profile"]["pruned"][
        "density_pct"
    ] == 100
    assert_rows_equal(spark.table(table), first_rows)
    staged.publish()
    assert_rows_equal(spark.table(table), [("d1", "A", "1.0", "")])
    assert_rows_equal(first_df.filter("true"), first_rows)


@pytest.mark.parametrize(
    ("changes", "reason"),
    [
        ({"window": DateWindow(SMALL_WINDOW.target, -1)}, "no interactions"),
        ({"window": SMALL_WINDOW.shifted(100)}, "no interactions"),
        ({"restricted_categories": ("unheard of",)}, "restricted category"),
        ({"minimums": ActivityThresholds(user=1, brand=50)}, "no ratings"),
    ],
)
def test_empty_run_writes_nothing(spark, folder, table, changes, reason):
    with pytest.raises(EmptyInputError, match=reason):
        recommend(
            small_shop(spark),
            replace(SMALL_SETTINGS, **changes),
            ModelStore(spark, folder.path),
            table,
        )
    assert not spark.catalog.tableExists(table)
    assert folder.names() == []


def test_empty_extraction_writes_nothing(spark, table):
    with pytest.raises(EmptyInputError):
        store_interactions(
            small_shop(spark), DateWindow(SMALL_WINDOW.target, -1), table
        )
    assert not spark.catalog.tableExists(table)


def test_failed_write_leaves_table_unchanged(spark, table):
    replace_table(spark.range(2), table, "orc")
    with pytest.raises(PySparkException):
        replace_table(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('lost')) AS id"),
            table,
            "orc",
        )
    assert_rows_equal(spark.table(table), [(0,), (1,)])


def test_schema_or_format_mismatch_leaves_table_unchanged(spark, table):
    spark.range(2).write.saveAsTable(table)
    for df, file_format in (
        (spark.range(1), "orc"),
        (spark.range(1).selectExpr("'x' AS name", "id"), "parquet"),
    ):
        with pytest.raises(TableLayoutError):
            replace_table(df, f"default.{table}", file_format)
        assert_rows_equal(spark.table(table), [(0,), (1,)])


def test_crash_during_schema_evolution_leaves_table_readable(spark, table):
    replace_table(spark.range(1), table, "orc")
    evolved_df = spark.range(5, 6).selectExpr("id", "3 AS n_listed")
    with crash_on_call(catalog, "sql_text"), pytest.raises(SimulatedCrash):
        replace_table(evolved_df, table, "orc")
    assert_rows_equal(spark.table(table), [(0, None)])
    assert_rows_equal(replace_table(evolved_df, table, "orc"), [(5, 3)])


def test_release_can_omit_trailing_columns(spark, table):
    replace_table(spark.range(1).selectExpr("id", "3 AS n_listed"), table, "orc")
    assert_rows_equal(replace_table(spark.range(5, 6), table, "orc"), [(5,)])
    assert_rows_equal(spark.table(table), [(5, None)])


def test_run_cleans_up_scratch_tables_and_publication_survives_table_drop(
    spark, folder, table, caplog
):
    releases_dir = releases_folder(spark, table)
    shared_dir = shared_folder(spark)
    names_before = set(shared_dir.names())
    staged = stage_run(
        small_shop(spark), SMALL_SETTINGS, ModelStore(spark, folder.path), table
    )
    assert set(shared_dir.names()) == names_before
    with pytest.raises(IncompletePublicationError, match="nothing"):
        Publication.latest(releases_dir)

    published_rows = staged.publish().collect()
    assert "forgets" in caplog.text
    spark.sql(f"DROP TABLE {table}")
    publication = Publication.latest(releases_dir)
    assert publication.target_dt == "20240110"
    assert_rows_equal(publication.restore(table), published_rows)

    next(Path(urlparse(publication.folder.path).path).glob("*.orc")).unlink()
    with pytest.raises(IncompletePublicationError, match="missing"):
        Publication.latest(releases_dir)


def test_list_entries_flags_empty_and_misaligned_lists(spark):
    lists = [
        ("u", ", 7", "1.0,0.5"),
        ("v", "", ""),
        ("w", "a,b", "0.5"),
        ("x", "", "0.25"),
    ]
    expected = [
        ("u", 1, "", 1.0, "listed"),
        ("u", 2, " 7", 0.5, "listed"),
        ("v", 0, None, None, "empty"),
        ("w", 0, None, None, "misaligned"),
        ("x", 1, "", 0.25, "listed"),
    ]
    assert_rows_equal(
        list_entries(
            inline_rows(spark, "userid string, brand string, score string", lists)
        ),
        expected,
    )


def test_cli_reads_catalog_tables_and_logs_report(spark, folder, table, caplog):
    spark.sql(f"CREATE DATABASE {table}")
    for name, rows in SMALL_TABLES.items():
        source(spark, name, rows).write.saveAsTable(
            f"{table}.{'goods' if name == 'products' else name}"
        )
    arguments = ARGUMENTS | {
        "--model": folder.path,
        "--database": table,
        "--table": f"products={table}.goods",
        "--output-table": f"{table}.lists",
        "--restricted-categories": "kids",
        "--epochs": "2",
        "--purchase-days": "14",
    }
    with caplog.at_level(logging.INFO, "dwellrank"):
        assert main(build_cli_args(arguments)) == 0
        assert main(build_cli_args(arguments | {"--days": "-1"})) == 1
    assert_rows_equal(
        spark.table(f"{table}.lists").select("userid", "prdid"),
        [("d1", ""), ("d2", "9,10")],
    )
    for line in (
        "extracted: 2 users, 4 brands, 8 rows",
        "4 ratings of 2 users for 3 brands",
        "published 2 lists",
    ):
        assert line in caplog.text
    assert "nothing published: there are no interactions" in caplog.text


@pytest.mark.parametrize(
    "changes",
    [
        *({option: None} for option in ARGUMENTS),
        {"--target-date": "20240110"},
        {"--target-date": "2024-02-30"},
        {"--days": "a week"},
        {"--brand-min": "-1"},
        {"--user-min": "1.5"},
        {"--model": " "},
        {"--output-table": "lists; --"},
        {"--table": "unknown=x"},
    ],
    ids=str,
)
def test_missing_and_malformed_arguments_are_rejected(changes):
    with pytest.raises(SystemExit) as exit_info:
        main(build_cli_args(ARGUMENTS | changes))
    assert exit_info.value.code == 2
