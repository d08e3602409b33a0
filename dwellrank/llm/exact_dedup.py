"""Exact deduplication as a stateful stream over a growing folder of Parquet files.

Two streaming queries run in sequence. The first reads each new document once and appends its digest and *locator*
(file path and row index) to a digest index, stored in ``ledger``. The second aggregates that index into keyed RocksDB
state, with no watermark and therefore no eviction. For each digest it holds the id to keep, the number of copies and
the locator of the first copy. The state holds no text, and copies are partially aggregated before the shuffle, so a
hot key costs one row per task.

A repeated digest is only a candidate duplicate (a *hit*). Its texts are fetched by locator and compared byte for
byte. If they differ, the digest is flagged as a hash collision and its documents are grouped by full text instead.

Texts are compared without normalization, with null equal to empty. Among duplicates the largest ``doc_id`` is kept,
and a null id only if there is no other. Rows that tie on both id and text are all reported as kept;
``drop_exact_duplicates`` returns one of them.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    current_timestamp,
    expr,
    lit,
    sha2,
    struct,
)
from pyspark.sql.streaming import DataStreamWriter

from dwellrank.llm.corpus import (
    broadcast_if_small,
    keep_one_per_key,
    row_key,
    staged,
    select_texts,
    text_or_empty,
)
from dwellrank.operators.skew import with_membership_flag, lookup_join
from dwellrank.session import ROCKSDB_STATE_CONFIG, configured, inline_rows
from dwellrank.sources.files import Location
from dwellrank.sources.scratch import ManagedFolder, scratch_scope

_DOCUMENTS_SCHEMA = "doc_id long, text string"
_DIGEST_INDEX_SCHEMA = "key struct<doc_id: long, content: long>, digest string, locator struct<file: string, row: long>"
_GROUPS_SCHEMA = "digest string, keep_id long, group_size long, collided boolean"
_LOCATOR_EXPR = (
    "struct(_metadata.file_path AS file, _metadata.row_index AS row) AS locator"
)


def sha256(text: Column) -> Column:
    return sha2(text, 256)


class ExactDeduplicator:
    """Incrementally deduplicates ``source``, a Parquet file or folder of immutable files, with state in ``state_dir``."""

    def __init__(
        self,
        source: str,
        state_dir: Location,
        digest: Callable[[Column], Column] = sha256,
    ) -> None:
        self._spark = state_dir.spark
        self._source = Location(self._spark, source)
        self._folder = state_dir
        self._digest = digest

    def catch_up(self) -> None:
        """Ingest the files added since the last call from any process. Safe to retry after a failure."""
        new_docs = self._spark.readStream.schema(_DOCUMENTS_SCHEMA).parquet(
            self._source_pattern()
        )
        entries = new_docs.select(
            row_key(),
            self._digest(text_or_empty()).alias("digest"),
            expr(_LOCATOR_EXPR),
        )
        index_path = (self._folder / "ledger").path
        self._drain(
            entries.writeStream.format("parquet").option("path", index_path), "ledger"
        )

        entries = self._spark.readStream.schema(_DIGEST_INDEX_SCHEMA).parquet(
            index_path
        )
        state = (
            entries.withColumn("batch_time", current_timestamp())
            .groupBy("digest")
            .agg(
                F.max("key.doc_id").alias("keep_id"),
                count("*").alias("group_size"),
                F.min(struct("batch_time", "locator"))["locator"].alias("locator"),
            )
        )
        updates = state.unionByName(
            entries.select("digest", "locator"), allowMissingColumns=True
        )
        self._drain(
            updates.writeStream.outputMode("update").foreachBatch(self._check_hits),
            "state",
        )

    def decisions(self) -> DataFrame:
        """Return ``(doc_id, keep_id, group_size, kept, digest, key)`` for every document ingested so far."""
        groups = staged(
            self._read("groups", _GROUPS_SCHEMA)
            .groupBy("digest")
            .agg(
                *(
                    F.max(name).alias(name)
                    for name in ("keep_id", "group_size", "collided")
                )
            ),
            n_collided=count_if("collided"),
        )
        assignments = lookup_join(
            self._read("ledger", _DIGEST_INDEX_SCHEMA), groups.rows, "digest"
        )
        if groups.measures["n_collided"]:
            collided_docs = self._with_texts(
                assignments.filter("collided").drop("keep_id", "group_size")
            )
            text_groups = collided_docs.groupBy("text").agg(
                expr("max(key.doc_id) keep_id"), expr("count(*) group_size")
            )
            assignments = assignments.filter("NOT collided").unionByName(
                lookup_join(collided_docs, text_groups, "text").drop("text")
            )
        return assignments.selectExpr(
            "key.doc_id",
            "keep_id",
            "group_size",
            "key.doc_id <=> keep_id AS kept",
            "digest",
            "key",
        )

    def _drain(self, writer: DataStreamWriter, checkpoint_name: str) -> None:
        checkpoint = self._folder / "checkpoints" / checkpoint_name
        with configured(
            self._spark,
            {
                **ROCKSDB_STATE_CONFIG,
                "spark.sql.streaming.stateStore.unloadOnCommit": "true",
            },
        ):
            query = (
                writer.option("checkpointLocation", checkpoint.path)
                .trigger(availableNow=True)
                .start()
            )
        query.awaitTermination()

    def _check_hits(self, batch_df: DataFrame, _batch_id: int) -> None:
        """Check the micro-batch for hash collisions against each digest's first copy, and append the state updates.

        Replaying a batch is idempotent because the written values never decrease and readers take the maximum.
        """
        with scratch_scope():
            staged_batch = staged(batch_df)
            # Re-read in the main session: the streaming session disables AQE, and with it skew join handling.
            updates = self._spark.read.schema(batch_df.schema).parquet(
                staged_batch.path
            )
            groups = updates.filter("group_size IS NOT NULL").drop("locator")
            hits = lookup_join(
                updates,
                groups.filter("group_size > 1").select("digest"),
                "digest",
                "left_semi",
            )
            distinct_texts = (
                self._with_texts(hits.select("digest", "locator"))
                .select("digest", "text")
                .distinct()
            )
            collisions = (
                distinct_texts.groupBy("digest")
                .count()
                .filter("count > 1")
                .select("digest")
            )
            with_membership_flag(
                groups, staged(collisions).rows, "collided"
            ).write.parquet((self._folder / "groups").path, "append")

    def _with_texts(self, entries: DataFrame) -> DataFrame:
        """Look up the text for each locator, reading only the referenced files. Collects one row per file."""
        entries = staged(entries).rows
        files = [
            _escape_glob(unquote(file))
            for (file,) in entries.select("locator.file").distinct().collect()
        ]
        if not files:
            return entries.withColumn("text", lit(""))
        texts = (
            self._spark.read.schema(_DOCUMENTS_SCHEMA)
            .parquet(*files)
            .select(expr(_LOCATOR_EXPR), text_or_empty())
        )
        return texts.join(broadcast_if_small(entries, most_rows=250_000), "locator")

    def _read(self, name: str, schema: str) -> DataFrame:
        table = self._folder / name
        if not table.exists():
            return inline_rows(self._spark, schema, [])
        return self._spark.read.schema(schema).parquet(table.path)

    def _source_pattern(self) -> str:
        """Return the source path. File streams need a folder or glob, so a file becomes a glob matching only itself."""
        path = _escape_glob(self._source.qualified())
        parent, _, name = path.rpartition("/")
        return f"{parent}/{{{name}}}" if self._source.is_file() else path


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return one row per distinct text. Texts are first written to Parquet so that locators can reference them."""
    temp_dir = ManagedFolder(docs.sparkSession, "exact-dedup")
    try:
        select_texts(docs).write.parquet(
            (temp_dir / "landing").path, compression="zstd"
        )
        deduplicator = ExactDeduplicator((temp_dir / "landing").path, temp_dir)
        deduplicator.catch_up()
        return keep_one_per_key(docs, deduplicator.decisions().filter("kept"))
    finally:
        temp_dir.remove()


def _escape_glob(path: str) -> str:
    """Escape Hadoop glob metacharacters."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
