"""Shared operator helpers: reading documents, building row keys, materializing steps and filtering by key."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    crc32,
    lit,
    struct,
    translate,
    xxhash64,
)

from dwellrank.operators.skew import lookup_join
from dwellrank.session import configured
from dwellrank.sources.scratch import ScratchTable

# Rows hold full texts or large arrays, so Arrow batches and Parquet row groups are capped in bytes. Shuffle files
# are safe to clean up once a step's result is materialized.
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.block.size": str(16 << 20),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``(doc_id, text)``, replacing null text with an empty string."""
    return docs.select(col("doc_id").cast("long"), text_or_empty())


def text_or_empty() -> Column:
    return coalesce("text", lit("")).alias("text")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def row_key() -> Column:
    """Build the ``key`` column from a document's id and text hash. It is never null, even if id and text both are."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return struct(doc_id, xxhash64(text_or_empty()).alias("content")).alias("key")


def held_out(n_folds: int) -> Column:
    """Flag holdout documents: the CRC-32 of the id as a string is divisible by ``n_folds``. False for a null id."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % n_folds
    return fold.eqNullSafe(0).alias("held_out")


def staged(df: DataFrame, **measures: Column) -> ScratchTable:
    """Materialize an intermediate result in shared scratch storage, where it survives executor loss."""
    with configured(df.sparkSession, _STEP_SETTINGS):
        return ScratchTable(df, **measures)


def broadcast_if_small(staged_df: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """Broadcast a staged table of short keys if it has at most ``most_rows`` rows, so joins avoid shuffling texts."""
    return broadcast(staged_df) if staged_df.count() <= most_rows else staged_df


def keep_one_per_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents matching ``keys``. For a key duplicated in ``keys``, one arbitrary matching row is kept."""
    key_counts = staged(
        keys.groupBy("key").count(), repeated=count_if(col("count") > 1)
    )
    matched = lookup_join(
        _wrap_with_key(docs),
        broadcast_if_small(key_counts.rows.select("key")),
        "key",
        "left_semi",
    )
    return (
        matched.dropDuplicates(["key"]) if key_counts.measures["repeated"] else matched
    ).select("row.*")


def drop_by_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose key is not in ``keys``."""
    excluded_keys = broadcast_if_small(staged(keys.select("key").distinct()).rows)
    return lookup_join(_wrap_with_key(docs), excluded_keys, "key", "left_anti").select(
        "row.*"
    )


def _wrap_with_key(docs: DataFrame) -> DataFrame:
    """Add the row key and nest the caller's columns in a struct to avoid column name collisions."""
    return docs.select(row_key(), struct("*").alias("row"))
