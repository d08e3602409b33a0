"""Test helper for running the built-in queries."""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame, Row, SparkSession

from dwellrank.queries.cli import find_queries

QUERIES = find_queries()


class QueryRunner(ThreadPoolExecutor):
    """Thread pool that eagerly submits the queries referenced by a module's selected tests.

    On small datasets, Spark job scheduling dominates query time, so running queries concurrently is much faster.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, request: pytest.FixtureRequest
    ) -> None:
        super().__init__(max_workers=4)
        self.spark = spark
        self.data_dir = data_dir
        self._results: dict[str, Future] = {}
        for test in request.session.items:
            parameters = test.callspec.params if hasattr(test, "callspec") else {}
            name = parameters.get("name", test.name.removeprefix("test_"))
            if test.module is request.module and name in QUERIES:
                self._start(name)

    def __exit__(self, *_: object) -> None:
        self.shutdown(cancel_futures=True)

    def _start(self, name: str) -> Future:
        if name not in self._results:
            self._results[name] = self.submit(QUERIES[name], self.spark, self.data_dir)
        return self._results[name]

    def frame(self, name: str) -> DataFrame:
        return self._start(name).result()

    def rows(self, name: str) -> list[Row]:
        return self.frame(name).collect()
