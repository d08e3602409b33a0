"""Tests for ScratchTable, KeyedTable and DistinctTable."""

from __future__ import annotations

import math
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, count

from dwellrank.errors import NoSharedFolderError
from dwellrank.session import inline_rows
from dwellrank.sources import probing
from dwellrank.sources.distinct_table import DistinctTable, distinct_days
from dwellrank.sources.files import Location
from dwellrank.sources.keyed_table import KeyedTable
from dwellrank.sources.probing import KeyProbe
from dwellrank.sources.scratch import ScratchTable, scratch_scope, shared_folder
from tests.compare import assert_rows_equal
from tests.failures import SimulatedCrash, crash_on_call

ENTRIES_SCHEMA = "key string, value int"


def test_scratch_table_uses_shared_folder_and_deletes_only_its_own_versions(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    (shared_dir / "scratch-of-another-run").mkdir()
    paths_before = set(shared_dir.iterdir())
    table = ScratchTable(spark.range(3))
    table.replace(table.rows.filter("id > 0"), n=count("*"))
    [version_dir] = {
        Path(urlparse(file).path).parent for file in table.rows.inputFiles()
    }
    assert set(shared_dir.iterdir()) == paths_before | {version_dir}
    assert table.measures == {"n": 2}


def test_shared_folder_has_no_local_fallback_on_cluster():
    mock_spark = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(NoSharedFolderError):
        shared_folder(mock_spark)


def test_keyed_table_upserts_and_deletes_by_key_across_compactions(spark, folder):
    table = KeyedTable(folder, ENTRIES_SCHEMA, ["key"], compact_every=2)
    versions = [
        ([("a", 1), ("a", 2), (None, 3)], [("a", 1), ("a", 2), (None, 3)]),
        ([("a", 4), ("b", 5)], [("a", 4), ("b", 5), (None, 3)]),
        ([("b", None)], [("a", 4), (None, 3)]),
        ([], [("a", 4), (None, 3)]),
        ([("b", 6), (None, 7)], [("a", 4), ("b", 6), (None, 7)]),
    ]
    assert_rows_equal(table.read(), [])
    for version, (rows, expected) in enumerate(versions):
        table.commit(
            version,
            inline_rows(spark, ENTRIES_SCHEMA, rows),
            delete_where="value IS NULL",
        )
        assert_rows_equal(table.read(), expected)
    assert all("snapshot" in file for file in table.read().inputFiles())
    assert_rows_equal(table.read(before=2), versions[1][1])
    keys_df = inline_rows(spark, "key string", [(None,), (None,), ("z",)])
    assert_rows_equal(table.rows_for(KeyProbe(keys_df, ["key"])), [(None, 7)])


def test_keyed_table_commits_are_atomic_and_immutable(spark, folder):
    table = KeyedTable(folder, ENTRIES_SCHEMA, ["key"])
    with crash_on_call(Location, "write_json"), pytest.raises(SimulatedCrash):
        table.commit(0, inline_rows(spark, ENTRIES_SCHEMA, [("a", 1)]))
    assert_rows_equal(table.read(), [])
    for value in (2, 3):
        table.commit(0, inline_rows(spark, ENTRIES_SCHEMA, [("a", value)]))
    assert_rows_equal(table.read(), [("a", 2)])


@pytest.mark.parametrize("compact_every", [2, 30])
def test_distinct_table_deduplicates_across_batches(spark, folder, compact_every):
    table = DistinctTable(folder, "value double", compact_every=compact_every)
    batches = [
        (
            0,
            [(0.0, 1), (math.nan, 1), (None, 1), (None, 1)],
            [(0.0, 1), (math.nan, 1), (None, 1)],
        ),
        (1, [(0.0, -2)], [(0.0, -2)]),
        (1, [(0.0, -2)], [(0.0, -2)]),
        (2, [(-0.0, 1), (-math.nan, 1), (None, 1), (5.0, 1)], [(5.0, 1)]),
        (3, [], []),
        (4, [(None, 1), (5.0, 1), (6.0, 1)], [(6.0, 1)]),
        (4, [(None, 1), (5.0, 1), (6.0, 1)], [(6.0, 1)]),
    ]
    for batch_id, rows, expected in batches:
        batch_df = inline_rows(spark, table.schema, rows)
        assert_rows_equal(
            table.add(batch_id, batch_df, distinct_days(batch_df)).drop("batch_id"),
            expected,
        )
    assert table.read().count() == 6
    assert len(table.read().inputFiles()) == (3 if compact_every == 2 else 4)


def metric_sum(plan, node_name, metric):
    """Sum a metric over the executed plan's nodes whose names start with `node_name`."""
    value = (
        plan.metrics().apply(metric).value()
        if plan.nodeName().startswith(node_name)
        else 0
    )
    return value + sum(
        metric_sum(plan.children().apply(i), node_name, metric)
        for i in range(plan.children().size())
    )


def test_key_lookup_avoids_full_shuffle_and_prunes_scan_for_small_batches(
    spark, folder, set_conf, monkeypatch
):
    history_df = spark.range(400_000).selectExpr(
        "string(id) AS key", "int(id) AS value", "1 AS day"
    )
    keyed = KeyedTable(folder / "keyed", ENTRIES_SCHEMA, ["key"])
    distinct = DistinctTable(folder / "days", ENTRIES_SCHEMA, ["key"])
    keyed.commit(0, history_df)
    distinct.add(0, history_df, [1])
    set_conf("spark.sql.adaptive.enabled", False)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(probing, "_MAX_BROADCAST_HASHES", 6000)

    for n_keys, max_scanned_rows in ((3, 3 * 16_384), (8000, 800_000)):
        probe = KeyProbe(history_df.filter(col("value") < n_keys), ["key"])
        for matched_df in (keyed.rows_for(probe), distinct.rows_for(probe, [1])):
            assert sorted(row.value for row in matched_df.collect()) == list(
                range(n_keys)
            )
            plan = matched_df._jdf.queryExecution().executedPlan()
            assert (
                metric_sum(plan, "Scan parquet", "numOutputRows")
                <= max_scanned_rows + 3 * n_keys
            )
            assert metric_sum(plan, "Exchange", "shuffleRecordsWritten") <= 4 * n_keys


def test_scratch_scope_deletes_all_tables_except_result(spark):
    with scratch_scope():
        with scratch_scope():
            intermediate_table = ScratchTable(spark.range(3))
            final_table = ScratchTable(intermediate_table.rows.filter("id > 0"))
            result = final_table.as_result()
        assert (
            result.count() == 2
            and not Location(spark, intermediate_table.path).exists()
        )
    assert not Location(spark, final_table.path).exists()
