"""Allow or block URLs using rules stored in a sorted, memory-mapped array of digests.

A rule ``(host, path, verdict)`` matches its host and all subdomains if its path is a prefix of the URL's path. The
rule with the longest ``host + path`` takes precedence, and ties go to the longer host.

Spark hashes and sorts the rules, and each task writes its digest range as an Arrow file. Every executor fetches the
files once and its workers memory-map them, so a list of millions of hosts uses memory only for the pages accessed,
and the URLs are never shuffled. Each batch of keys is looked up with one binary search over their 64-bit xxhash
digests, and matches are verified against the stored string to rule out hash collisions.

A null URL, or one without ``://``, has an empty host and path and matches no rule. Ports and usernames are part of the
host. A rule without a path covers its entire host. Rules with no host or an unknown verdict are ignored. If a rule is
listed with both verdicts, ``block`` takes precedence.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    lit,
    octet_length,
    regexp_extract,
    xxhash64,
)

from dwellrank.llm.corpus import ascii_lower, staged
from dwellrank.sources.files import Location
from dwellrank.sources.scratch import ManagedFolder

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# Must match the seed of Spark's xxhash64.
_SEED = 42


@dataclass(frozen=True)
class UrlFilter:
    """A URL filter backed by digest files on the executors, with a default verdict for URLs that match no rule."""

    files: tuple[str, ...]
    longest_key: int
    default: str

    @classmethod
    def build(
        cls, rules: DataFrame, default: str = "allow", file_bytes: int = 64 << 20
    ) -> UrlFilter:
        """Build an index of ``(host, path, verdict)`` rows, partitioned into files of about ``file_bytes``."""
        spark = rules.sparkSession
        entries = staged(
            _build_index_entries(rules),
            size=F.sum(octet_length("key") + 24),
            longest=F.max(F.length("key")),
        )
        folder = ManagedFolder(spark, "url-rules")
        file_names = DigestIndex.write(
            entries.rows,
            folder,
            math.ceil((entries.measures["size"] or 1) / file_bytes),
        )
        for name in file_names:
            spark.sparkContext.addFile((folder / name).qualified())
        # Replacement executors fetch the files again, so keep them for the lifetime of the application.
        folder.remove_at_exit()
        entries.discard()
        return cls(file_names, entries.measures["longest"] or 0, default)

    def judge(
        self, pages: DataFrame, id_column: str = "page_id", url_column: str = "url"
    ) -> DataFrame:
        """Return ``(id, host, path, rule, verdict)`` for every row. ``rule`` is null if no rule matches."""
        parsed = pages.select(id_column, *_parse_host_and_path(url_column))
        decision = self._decision(col("host"), col("path"))
        return parsed.withColumn("decision", decision).select(
            *parsed.columns, "decision.*"
        )

    def allowed(self, pages: DataFrame, url_column: str = "url") -> DataFrame:
        return pages.filter(
            self._decision(*_parse_host_and_path(url_column))["verdict"] == "allow"
        )

    def _decision(self, host: Column, path: Column) -> Column:
        settings = astuple(self)

        def evaluate_batch(hosts: pa.Array, paths: pa.Array) -> pa.Array:
            return _evaluate_urls(*settings, hosts, paths)

        return arrow_udf(evaluate_batch, "rule string, verdict string")(host, path)


class DigestIndex:
    """Memory-mapped tables, range-partitioned and sorted by ``digest``, with the original string in ``key``."""

    def __init__(self, paths: Sequence[str]) -> None:
        self._parts = [
            pa.ipc.open_stream(pa.memory_map(path)).read_all() for path in paths
        ]

    @staticmethod
    def write(entries: DataFrame, folder: Location, n_files: int) -> tuple[str, ...]:
        """Write rows with a ``digest`` and ``key`` to a new folder as up to ``n_files`` sorted files.

        Returns the file names.
        """

        def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if batches := list(batches):
                table = pa.Table.from_batches(batches).combine_chunks()
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, table.schema) as writer:
                    writer.write_table(table)
                yield pa.record_batch({"content": [sink.getvalue().to_pybytes()]})

        partitioned = entries.repartitionByRange(
            n_files, "digest"
        ).sortWithinPartitions("digest")
        # The text writer stores bytes unchanged on any file system. Arrow ignores the trailing newline it appends.
        partitioned.mapInArrow(serialize, "content binary").selectExpr(
            "string(content)"
        ).write.text(folder.path, "none")
        return tuple(
            sorted(
                name
                for name, size in folder.sizes().items()
                if size and name.startswith("part-")
            )
        )

    def find(self, keys: Sequence[str], column: str) -> Iterator[tuple[int, object]]:
        """Yield the position in ``keys`` and the ``column`` value of each matching key, skipping null values."""
        digests = np.fromiter(
            (xxhash.xxh64_intdigest(key.encode(), _SEED) for key in keys), np.uint64
        ).view(np.int64)
        key_array = np.array(keys, object)
        for partition in self._parts:
            stored_digests = partition["digest"].to_numpy()
            candidates = np.flatnonzero(
                (stored_digests[0] <= digests) & (digests <= stored_digests[-1])
            )
            cursor, end = (
                np.searchsorted(stored_digests, digests[candidates], side)
                for side in ("left", "right")
            )
            while (has_more := cursor < end).any():
                candidates, cursor, end = (
                    candidates[has_more],
                    cursor[has_more],
                    end[has_more],
                )
                is_match = (
                    partition["key"].take(cursor).to_numpy() == key_array[candidates]
                )
                matches = zip(
                    candidates[is_match],
                    partition[column].take(cursor[is_match]).to_pylist(),
                    strict=True,
                )
                yield from (
                    (position, value)
                    for position, value in matches
                    if value is not None
                )
                cursor = cursor + 1


def _parse_host_and_path(url_column: str) -> tuple[Column, Column]:
    host, path = (
        regexp_extract(coalesce(url_column, lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return ascii_lower(host).alias("host"), path.alias("path")


def _build_index_entries(rules: DataFrame) -> DataFrame:
    """Build index entries that map each ``host + path`` to its verdict and each host to its rules' path lengths."""
    host = ascii_lower("host").alias("host")
    path = coalesce("path", lit("")).alias("path")
    valid_rules = rules.select(host, path, "verdict").filter(
        "host <> '' AND NOT contains(host, '/') AND left(path, 1) IN ('', '/') AND verdict IN ('allow', 'block')"
    )
    keyed = valid_rules.selectExpr(
        "stack(2, host || path, verdict, NULL, host, NULL, length(path)) AS (key, verdict, size)"
    )
    merged = keyed.groupBy("key").agg(
        F.max("verdict").alias("verdict"), collect_set("size").alias("path_lengths")
    )
    return merged.withColumn("digest", xxhash64("key"))


def _evaluate_urls(
    files: Sequence[str],
    max_key_length: int,
    default: str,
    hosts: pa.Array,
    paths: pa.Array,
) -> pa.Array:
    index = DigestIndex([SparkFiles.get(name) for name in files])
    # A suffix longer than the longest key cannot match, no matter how many labels the host has.
    host_suffixes = [host[-max_key_length - 1 :] for host in hosts.to_pylist()]
    rules = [None] * len(hosts)
    verdicts = [default] * len(hosts)
    for row, rule, verdict in _find_matching_rules(
        index, host_suffixes, paths.to_pylist()
    ):
        if len(rule) > len(rules[row] or ""):
            rules[row], verdicts[row] = rule, verdict
    return pa.StructArray.from_arrays(
        [pa.array(rules, pa.string()), pa.array(verdicts)], ["rule", "verdict"]
    )


def _find_matching_rules(
    index: DigestIndex, hosts: list[str], paths: list[str]
) -> Iterator[tuple[int, str, str]]:
    """Yield ``(row, rule, verdict)`` for every matching rule, from each URL's full host up to its top-level domain."""
    pending = list(enumerate(hosts))
    while pending:
        rows, rules = [], []
        for position, lengths in index.find(
            [host for _, host in pending], "path_lengths"
        ):
            row, host = pending[position]
            prefixes = [
                host + paths[row][:length]
                for length in lengths
                if length <= len(paths[row])
            ]
            rules += prefixes
            rows += [row] * len(prefixes)
        for position, verdict in index.find(rules, "verdict"):
            yield rows[position], rules[position], verdict
        pending = [
            (row, host.partition(".")[2]) for row, host in pending if "." in host
        ]
