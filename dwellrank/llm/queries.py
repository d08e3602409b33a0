"""The corpus operators with their production settings, exposed as functions of ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url). The ``TOKENIZER_DIR`` environment variable points to the
directory containing the tokenizer file.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, isnotnull, lit

from dwellrank.llm.corpus import held_out, read_table
from dwellrank.llm.decontamination import contamination_report
from dwellrank.llm.exact_dedup import ExactDeduplicator
from dwellrank.llm.minhash import SimilarityConfig
from dwellrank.llm.near_dedup import find_near_duplicates
from dwellrank.llm.packing import split_into_pieces, pack_pieces
from dwellrank.llm.quality import fit_quality_model
from dwellrank.llm.suffix_tree import fit_suffix_tree
from dwellrank.llm.token_store import checksum_tokens, write_tokens
from dwellrank.llm.tokenizing import TextEncoder
from dwellrank.llm.toxicity import ToxicityModel, fit_toxicity_model
from dwellrank.llm.tree_scoring import score_documents
from dwellrank.llm.url_filter import UrlFilter
from dwellrank.session import inline_rows
from dwellrank.sources.scratch import ManagedFolder

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_TOKENS = 4096
LABEL_FOLDS = 5
TEXT_FOLDS = 10
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def load_default_encoder(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> TextEncoder:
    return TextEncoder(
        spark,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        END_ID,
    )


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on the labels outside the holdout set. Negative labels are used only to estimate the class prior."""
    train_labels = labels.filter(isnotnull("doc_id") & ~held_out(LABEL_FOLDS))
    doc_labels = train_labels.groupBy("doc_id").agg(
        F.max((col("toxic") == 1).cast("int")).alias("toxic")
    )
    [prior] = doc_labels.agg(avg("toxic")).first()
    return fit_toxicity_model(docs, doc_labels.filter("toxic = 1"), prior or 0.0)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, return the retained id and the size of its exact-duplicate group."""
    folder = ManagedFolder(spark, "exact-dedup")
    deduplicator = ExactDeduplicator(f"{data_dir}/documents.parquet", folder)
    deduplicator.catch_up()
    folder.remove_at_exit()
    return (
        deduplicator.decisions().drop("key").withColumnRenamed("digest", "text_sha256")
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token ids and return each document's location and checksum from the written files."""
    folder = ManagedFolder(spark, "tokens")
    write_tokens(
        read_table(spark, data_dir, "documents"),
        folder.path,
        load_default_encoder(spark),
    )
    folder.remove_at_exit()
    return checksum_tokens(spark, folder.path)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, applied rule and verdict. Pages that match no rule are allowed."""
    rules = inline_rows(spark, "host string, path string, verdict string", URL_RULES)
    return UrlFilter.build(rules).judge(read_table(spark, data_dir, "pages"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained with 20% of the labels held out."""
    docs = read_table(spark, data_dir, "documents")
    model = train_toxicity_model(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", held_out(LABEL_FOLDS), model.score().alias("score"))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component, at 85% Jaccard similarity over five-word shingles."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(percent=85)
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade and whether it is likely to be well formed.

    The two labels map to three grades: 0 is low quality, 1 is well formed but toxic, and 2 is well formed and
    non-toxic.
    """
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(~held_out(LABEL_FOLDS))
    ratings = labels.selectExpr(
        "doc_id", "CASE quality WHEN 0 THEN 0 WHEN 1 THEN 2 - toxic END AS grade"
    )
    graded = fit_quality_model(docs, ratings, n_grades=3).grade(docs, min_grade=1)
    meets_threshold = (col("tail_probability") >= 0.5).alias("kept")
    return graded.select(
        "doc_id",
        held_out(LABEL_FOLDS),
        "expected_grade",
        "tail_probability",
        meets_threshold,
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset of each document, or of each piece of a long document."""
    pieces = split_into_pieces(
        read_table(spark, data_dir, "documents"),
        load_default_encoder(spark),
        SEQUENCE_TOKENS,
    )
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and summarize the matching benchmark items."""
    report = contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return report.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(array_sort(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree trained with 10% of the documents held out."""
    docs = read_table(spark, data_dir, "documents")
    tree = fit_suffix_tree(docs.filter(~held_out(TEXT_FOLDS)))
    train_tokens = lit(tree.n_tokens).cast("long").alias("train_tokens")
    scores = score_documents(docs, tree)
    return scores.select(
        "doc_id",
        held_out(TEXT_FOLDS),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )
