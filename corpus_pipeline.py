"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``, ``labels``
and ``benchmark`` tables. Every stage except the last filters ``docs`` without modifying the remaining rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dwellrank.llm.corpus import read_table, staged
from dwellrank.llm.decontamination import drop_contaminated
from dwellrank.llm.exact_dedup import drop_exact_duplicates
from dwellrank.llm.minhash import SimilarityConfig
from dwellrank.llm.near_dedup import drop_near_duplicates
from dwellrank.llm.packing import split_into_pieces, pack_pieces
from dwellrank.llm.queries import (
    SEQUENCE_TOKENS,
    load_default_encoder,
    train_toxicity_model,
)
from dwellrank.sources.scratch import scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the documents and labels, then drop flagged rows. Keeps null and empty texts."""
    return train_toxicity_model(docs, read_table(spark, sf_dir, "labels")).drop_toxic(
        docs
    )


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest ID. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ID in each connected component at similarity >= 0.8. Texts with no words are kept."""
    return drop_near_duplicates(docs, SimilarityConfig(percent=80, shingle_words=5))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item. Keeps null texts."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece with its token ``ids``, ``sequence_id`` and ``offset``. Null text yields only EOS."""
    return pack_pieces(
        split_into_pieces(docs, load_default_encoder(spark), SEQUENCE_TOKENS),
        SEQUENCE_TOKENS,
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    previous_result = None
    for _name, stage in STAGES:
        with scratch_scope():
            result = staged(stage(spark, docs, sf_dir))
            docs = result.as_result()
        if previous_result:
            previous_result.discard()
        previous_result = result
    return docs
