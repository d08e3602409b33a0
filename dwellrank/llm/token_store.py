"""Store a tokenized corpus as Parquet list columns, laid out for predicate pushdown and column pruning.

Each file is a *shard*, and shards are in ascending ``doc_id`` order with one row per document: ``doc_id``, ``shard``,
``offset`` (the number of preceding tokens in the shard), ``n_tokens`` and the list ``ids``. Because rows are sorted,
a ``doc_id`` range filter prunes row groups by their statistics and pages by the page index. Queries on the other
columns never read ``ids``.

Null or empty text is stored as just the end-of-document token. Null document ids sort first, and documents with the
same id are ordered by a hash of their text. Duplicate rows are preserved.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    octet_length,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from dwellrank.llm.arrays import to_list_array
from dwellrank.llm.corpus import select_texts
from dwellrank.llm.tokenizing import TextEncoder, compute_checksums
from dwellrank.session import inline_rows, task_count

# Token ids are declared non-nullable, which saves the writer a definition level per id.
_ENCODED_SCHEMA = StructType(
    [
        *(StructField(name, LongType()) for name in ("doc_id", "offset", "n_tokens")),
        StructField("ids", ArrayType(IntegerType(), containsNull=False)),
    ]
)
_DOCUMENTS_PER_READ = 512


@dataclass(frozen=True)
class StorageLayout:
    """Parquet encoding and size settings. A page is the smallest unit a reader decodes; documents are never split.

    ``dictionary`` suits token ids, which are low-cardinality and unsorted. Ascending columns always use ``delta``.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    shard_text_bytes: int = 64 << 20
    row_group_bytes: int = 16 << 20
    row_group_documents: int = 20_000
    page_bytes: int = 512 << 10
    page_documents: int = 256

    def writer_options(self) -> dict[str, object]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"unknown encoding {self.encoding!r}")
        return {
            "compression": "zstd",
            # Parquet v2 delta-encodes every integer column that is not dictionary-encoded.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.block.row.count.limit": self.row_group_documents,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_documents,
            "parquet.page.size.row.check.min": 1,
        }


def write_tokens(
    docs: DataFrame,
    path: str,
    encoder: TextEncoder,
    layout: StorageLayout = StorageLayout(),
) -> None:
    """Tokenize all documents into a new directory. Sorting comes first because text is smaller than its token ids."""

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for doc_ids, ids, offsets in encoder.encode(batches):
            columns = [
                doc_ids,
                tokens_written + offsets[:-1],
                np.diff(offsets),
                to_list_array(ids, offsets),
            ]
            yield pa.record_batch(columns, ["doc_id", "offset", "n_tokens", "ids"])
            tokens_written += len(ids)

    [text_bytes] = select_texts(docs).agg(F.sum(octet_length("text") + 1)).first()
    max_shard_bytes = layout.shard_text_bytes
    n_shards = task_count(
        docs.sparkSession,
        text_bytes or 0,
        fewest=max_shard_bytes // 16 + 1,
        most=max_shard_bytes,
    )
    sort_keys = ("doc_id", xxhash64("text"))
    shards = (
        select_texts(docs)
        .repartitionByRange(n_shards, *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    encoded = shards.mapInArrow(encode_shard, _ENCODED_SCHEMA).withColumn(
        "shard", spark_partition_id()
    )
    encoded.write.options(**layout.writer_options()).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, ids)``, where ``start`` is the document's global token offset.

    Filters on ``doc_id`` and column selection are pushed down to the Parquet scan.
    """
    return _with_start_offset(spark.read.parquet(path), path).select(
        "doc_id", "start", "n_tokens", "ids"
    )


def checksum_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, ids_crc32)``, decoding each shard with Arrow as a training job would."""

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (content for batch in batches for content in batch["content"]):
            for rows in pq.ParquetFile(content.as_buffer()).iter_batches(
                _DOCUMENTS_PER_READ, use_threads=False
            ):
                ids = rows["ids"]
                token_stats = {
                    "n_tokens": ids.value_lengths().cast(pa.int64()),
                    "ids_crc32": compute_checksums(ids),
                }
                yield pa.record_batch(
                    {name: rows[name] for name in ("doc_id", "shard", "offset")}
                    | token_stats
                )

    files = spark.read.format("binaryFile").load(path).select("content")
    checksums = files.mapInArrow(
        read_shards,
        "doc_id long, shard int, offset long, n_tokens long, ids_crc32 long",
    )
    return _with_start_offset(checksums, path).select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )


def _with_start_offset(df: DataFrame, path: str) -> DataFrame:
    """Add the global offset ``start`` by broadcasting one offset per shard, computed from ``n_tokens`` alone."""
    spark = df.sparkSession
    sizes = sorted(spark.read.parquet(path).groupBy("shard").sum("n_tokens").collect())
    starts = zip(
        (shard for shard, _ in sizes),
        accumulate((size for _, size in sizes), initial=0),
        strict=False,
    )
    shard_offsets = broadcast(
        inline_rows(spark, "shard int, shard_start long", list(starts))
    )
    return df.join(shard_offsets, "shard").withColumn(
        "start", col("shard_start") + col("offset")
    )
