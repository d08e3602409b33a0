"""Compare queries with their reference SQL, where available, on sample data with added edge cases."""

from __future__ import annotations

import pytest

from dwellrank.queries import cli, sql
from tests.compare import assert_matches_sql
from tests.query_runner import QUERIES, QueryRunner
from tests.shops import edge_case_rows, write_shop


@pytest.fixture(scope="module")
def runner(request, spark, data_root, tmp_path_factory):
    data_dir = write_shop(
        f"{data_root}/sf0.001", tmp_path_factory.mktemp("awkward"), edge_case_rows()
    )
    with QueryRunner(spark, data_dir, request) as runner:
        yield runner


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []


def test_cli_lists_and_runs_queries(spark, runner, tmp_path, capsys):
    assert cli.main([]) == 0
    assert "member_devices: The devices of graded customers" in capsys.readouterr().out
    output_path = str(tmp_path / "devices")
    assert (
        cli.main(
            ["member_devices", "--data-dir", runner.data_dir, "--output", output_path]
        )
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(output_path), "member_devices", runner.data_dir
    )
