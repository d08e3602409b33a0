"""Near-duplicate detection with MinHash, tensored LSH banding and verification on the full shingle sets.

1. One scan sketches every document. Identical shingle sets collapse into one *node*, so duplicates add no further cost.
2. Half keys unique to one node are dropped, and pairs of the remaining ones form the LSH bucket keys.
3. Small buckets generate candidate pairs. Nodes in oversized (``crowded``) buckets use the exact search in ``crowds``.
4. Shingle sets are recomputed only for candidate nodes, and each pair is verified against them.
5. Connected components are computed from the verified edges, without collecting them to the driver.

Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle yields a single shingle.
A null text or one without words has no shingles and matches nothing. A component's id is its smallest ``doc_id``, or
null if all its ids are null. Duplicate rows get the same result; ``drop_near_duplicates`` returns one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_sort,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    size,
    struct,
)

from dwellrank.llm.corpus import broadcast_if_small, keep_one_per_key, row_key, staged
from dwellrank.llm.crowds import PrefixIndex
from dwellrank.llm.minhash import SimilarityConfig
from dwellrank.llm.tiles import find_similarity_edges
from dwellrank.operators.households import find_component_roots
from dwellrank.operators.skew import with_membership_flag, lookup_join
from dwellrank.sources.scratch import scratch_scope

# Buckets with more members than this are oversized. The threshold affects performance, not results.
MAX_SMALL_BUCKET_SIZE = 8


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for every document."""
    return _find_components(docs, similarity).selectExpr(
        "key.doc_id",
        "size AS n_shingles",
        "first.doc_id AS component_id",
        "key.doc_id <=> first.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each connected component."""
    return keep_one_per_key(
        docs, _find_components(docs, similarity).filter("key = first")
    )


@scratch_scope()
def _find_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``(key, size, first)`` per document, where ``first`` is the key of its component's representative."""
    sketches = staged(
        docs.select(row_key(), similarity.sketch().alias("sketch")).select(
            "key", "sketch.*"
        )
    ).rows
    by_sketch = sketches.filter("size > 0").groupBy("digest", "halves")
    nodes = by_sketch.agg(
        F.min(struct(isnull("key.doc_id").alias("nameless"), "key")).alias("first")
    )
    nodes = staged(
        nodes.sortWithinPartitions("digest").withColumn(
            "node", monotonically_increasing_id()
        )
    ).rows

    pairs, oversized_bucket_nodes = _find_candidate_pairs(nodes)
    shingle_sets = _build_shingle_sets(
        docs, nodes, pairs, oversized_bucket_nodes, similarity
    )
    prefix_index = PrefixIndex(shingle_sets.filter("crowded"), similarity.percent)
    roots = find_component_roots(
        _verify_pairs(
            pairs.unionByName(prefix_index.hub_pairs()), shingle_sets, similarity
        )
    )
    extra_edges = staged(
        find_similarity_edges(
            staged(prefix_index.families(roots)).rows, shingle_sets, similarity.percent
        ),
        size=count("*"),
    )
    if extra_edges.measures["size"]:
        roots = find_component_roots(roots.unionByName(extra_edges.rows))

    members = nodes.join(roots, "node", "left").selectExpr(
        "digest", "first", "coalesce(parent, node) AS root"
    )
    representatives = members.groupBy("root").agg(F.min("first")["key"].alias("first"))
    assignments = lookup_join(
        sketches,
        lookup_join(members.drop("first"), representatives, "root"),
        "digest",
        "left",
    )
    return staged(
        assignments.selectExpr("key", "size", "coalesce(first, key) AS first")
    ).as_result()


def _find_candidate_pairs(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the ``(node, other)`` candidate pairs from small buckets, and the nodes in oversized buckets."""
    half_keys = nodes.selectExpr("node", "explode(halves) AS half")
    shared_keys = lookup_join(
        half_keys,
        half_keys.groupBy("half").count().filter("count > 1").select("half"),
        "half",
        "left_semi",
    )
    eligible_nodes = staged(
        shared_keys.groupBy("node")
        .agg(collect_list("half").alias("halves"))
        .filter("size(halves) > 1")
    ).rows
    bucket_entries = _explode_pairs(eligible_nodes, "halves").selectExpr(
        "node", "xxhash64(low, high) AS bucket"
    )

    oversized_buckets = (
        bucket_entries.groupBy("bucket")
        .count()
        .filter(col("count") > MAX_SMALL_BUCKET_SIZE)
        .select("bucket")
    )
    # Group oversized buckets by node instead, so no collected array exceeds MAX_SMALL_BUCKET_SIZE.
    grouped = with_membership_flag(
        bucket_entries, oversized_buckets, "crowded"
    ).groupBy("crowded", expr("if(crowded, node, bucket)"))
    groups = grouped.agg(array_sort(collect_set("node")).alias("nodes")).filter(
        "crowded OR size(nodes) > 1"
    )
    groups = staged(groups.select("crowded", "nodes").distinct()).rows
    pairs = _explode_pairs(groups.filter("NOT crowded"), "nodes").selectExpr(
        "high AS node", "low AS other"
    )
    return pairs, groups.filter("crowded").selectExpr("nodes[0] AS node")


def _explode_pairs(df: DataFrame, small_array_col: str) -> DataFrame:
    exploded = df.withColumn("low", explode(small_array_col))
    return exploded.withColumn("high", explode(small_array_col)).filter("low < high")


def _build_shingle_sets(
    docs: DataFrame,
    nodes: DataFrame,
    pairs: DataFrame,
    oversized_bucket_nodes: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return ``(node, crowded, shingles)`` for each candidate node."""
    paired_nodes = pairs.selectExpr(
        "explode(array(node, other)) AS node", "false AS crowded"
    )
    candidates = paired_nodes.unionByName(
        oversized_bucket_nodes.withColumn("crowded", lit(True))
    ).groupBy("node")
    candidate_keys = candidates.agg(F.max("crowded").alias("crowded")).join(
        nodes.select("node", "first.key"), "node"
    )
    candidate_docs = lookup_join(
        docs.select(row_key(), "text"),
        broadcast_if_small(staged(candidate_keys).rows),
        "key",
    )
    deduplicated = candidate_docs.dropDuplicates(["node"])
    return staged(
        deduplicated.select("node", "crowded", similarity.shingles().alias("shingles"))
    ).rows


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs that meet the Jaccard threshold as ``(node, parent)`` edges pointing to the smaller node id."""
    edges = pairs.filter("node <> other").selectExpr(
        "greatest(node, other) node", "least(node, other) parent"
    )
    with_node_set = lookup_join(
        edges.distinct(), shingle_sets.select("node", "shingles"), "node"
    )
    with_both_sets = lookup_join(
        with_node_set,
        shingle_sets.selectExpr("node AS parent", "shingles AS others"),
        "parent",
    )
    overlap = size(array_intersect("shingles", "others"))
    total_size = size("shingles").cast("long") + size("others")
    meets_threshold = (100 + similarity.percent) * overlap.cast(
        "long"
    ) >= similarity.percent * total_size
    return with_both_sets.filter(meets_threshold).select("node", "parent")
