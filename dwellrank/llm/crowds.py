"""Exact similarity search for sets whose hash buckets are too large to enumerate all pairs.

Oversized buckets come from thousands of near-duplicates of one text, and from short texts that are mostly the same
boilerplate. With shingles ordered rarest first, two similar sets must share one among the first few of each, their
*prefixes* (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). This filters out
boilerplate, which sorts last. Near-duplicates do share prefixes, so each is first compared only with one
representative (*hub*) per shingle, and a group of n near-duplicates costs about n comparisons.

Sets that share a prefix shingle but remain unconnected, such as those just below the threshold, are grouped into
*families* for ``tiles`` to compare. No edge is lost, and an oversized bucket's pairs are never materialized as rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, expr, row_number

from dwellrank.llm.corpus import staged
from dwellrank.operators.skew import lookup_join

_POSITIONAL_FILTER = "reach >= other_size AND other_reach >= size"


class PrefixIndex:
    """Prefix index over ``(node, shingles)`` sets for a Jaccard similarity threshold of ``percent``.

    If a shingle is the rarest that two sets share, their overlap is at most ``rest``, the number of shingles in either
    set from that position on. ``reach`` is the largest partner size for which that overlap would meet the threshold.
    """

    def __init__(self, shingle_sets: DataFrame, percent: int) -> None:
        postings = shingle_sets.selectExpr(
            "node", "bigint(size(shingles)) AS size", "explode(shingles) AS shingle"
        )
        shared_shingles = postings.groupBy("shingle").count().filter("count > 1")
        by_frequency_desc = Window.partitionBy("node").orderBy(
            desc("count"), desc("shingle")
        )
        suffix_length = row_number().over(by_frequency_desc).cast("long")
        prefixes = (
            lookup_join(postings, shared_shingles, "shingle")
            .withColumn("rest", suffix_length)
            .filter(f"100 * rest >= {percent} * size")
        )
        max_partner_size = f"{100 + percent} * rest div {percent} - size AS reach"
        n_unshared = "size - max(rest) OVER (PARTITION BY node) AS n_unshared"
        self._prefixes = staged(
            prefixes.selectExpr(
                "shingle", "node", "size", "rest", max_partner_size, n_unshared
            )
        ).rows

    def hub_pairs(self) -> DataFrame:
        """Return ``(node, other)`` candidates with each prefix shingle's hub, the set with the fewest rarer shingles."""
        hub = expr(
            "min(struct(size - rest, node AS other, size AS other_size, reach AS other_reach)) AS hub"
        )
        hubs = (
            self._prefixes.filter("reach >= size")
            .groupBy("shingle")
            .agg(hub)
            .select("shingle", "hub.*")
        )
        return (
            lookup_join(self._prefixes, hubs, "shingle")
            .filter(_POSITIONAL_FILTER)
            .select("node", "other")
        )

    def families(self, roots: DataFrame) -> DataFrame:
        """Return ``(family, node, component, size, outside)``, given the current components as ``(node, parent)`` stars.

        Any edge between two components connects members of one family, at least one of which is ``outside`` its main
        component. A shingle's family id is the node with the fewest unshared shingles in its largest component, so the
        many prefix shingles of an oversized bucket map to only a few families.
        """
        postings = lookup_join(self._prefixes, roots, "node", "left").withColumn(
            "component", coalesce("parent", "node")
        )
        component_stats = postings.groupBy("shingle", "component").agg(
            expr(
                "struct(-count(*), min((n_unshared, node)) AS head, component) AS claim"
            ),
            F.min("size").alias("size"),
            F.max("reach").alias("reach"),
        )
        cross_component_shingles = (
            component_stats.groupBy("shingle")
            .agg(F.min("claim").alias("main"), count("*").alias("n"))
            .filter("n > 1")
        )
        bounds = (
            lookup_join(component_stats, cross_component_shingles, "shingle")
            .groupBy("shingle", "main")
            .agg(
                expr("struct(min(size) AS size, max(reach) AS reach) AS anyone"),
                expr(
                    """struct(min(size) FILTER (WHERE component <> main.component) AS size,
                          max(reach) FILTER (WHERE component <> main.component) AS reach) AS outsiders"""
                ),
            )
        )
        return (
            lookup_join(postings, staged(bounds).rows, "shingle")
            .withColumn("outside", expr("component <> main.component"))
            .withColumn("partners", expr("if(outside, anyone, outsiders)"))
            .withColumns(
                {
                    "other_size": col("partners.size"),
                    "other_reach": col("partners.reach"),
                }
            )
            .filter(_POSITIONAL_FILTER)
            .selectExpr(
                "main.head.node AS family", "node", "component", "size", "outside"
            )
            .distinct()
        )
