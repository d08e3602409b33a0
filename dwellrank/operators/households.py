"""Group devices into households: the connected components of the device-customer sign-in graph.

The components are found by alternating the large-star and small-star steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (2014). The number of iterations is logarithmic in the
length of the longest path, and the number of edges never grows. Each step is a min aggregation and a lookup
join, so the edges of a high-degree node, such as a shared terminal or guest account, never land in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, count, expr

from dwellrank.operators.skew import lookup_join
from dwellrank.sources.scratch import ScratchTable, materialize


def device_households(device_map: DataFrame) -> DataFrame:
    """Return ``(pcid, household, n_devices, n_customers)`` for each linked device.

    A household is identified by its lowest device ID.
    """
    links = device_map.filter("pcid IS NOT NULL AND userid IS NOT NULL")
    customers = materialize(
        links.groupBy("userid").agg(F.min("pcid").alias("first_device"))
    )
    edges = lookup_join(links, customers, "userid").selectExpr(
        "pcid AS node", "first_device AS parent"
    )
    roots = find_component_roots(edges).selectExpr(
        "node AS pcid", "parent AS household"
    )

    # Count each customer once, on their lowest device ID.
    devices = (
        links.selectExpr("pcid", "0L AS n_customers")
        .unionByName(customers.selectExpr("first_device AS pcid", "1L AS n_customers"))
        .groupBy("pcid")
        .agg(F.sum("n_customers").alias("n_customers"))
    )
    members = materialize(
        devices.join(roots, "pcid", "left").withColumn(
            "household", coalesce("household", "pcid")
        )
    )
    sizes = members.groupBy("household").agg(
        count("*").alias("n_devices"), F.sum("n_customers").alias("n_customers")
    )
    return lookup_join(members.select("pcid", "household"), sizes, "household")


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each node to its component's minimum node, given ``(node, parent)`` edges with ``parent <= node``.

    Root nodes have no row of their own in the result.
    """
    graph = ScratchTable(_drop_self_loops_and_duplicates(edges))
    while not _is_all_stars(graph.rows):
        graph.replace(
            _drop_self_loops_and_duplicates(_small_star(_large_star(graph.rows)))
        )
    return graph.rows


def _drop_self_loops_and_duplicates(edges: DataFrame) -> DataFrame:
    return edges.filter("node <> parent").distinct()


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's own minimum parent, if it has one."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    return lookup_join(edges, grandparents, "parent", "left").selectExpr(
        "node", "coalesce(lowest, parent) AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    with_min_parent = lookup_join(edges, _min_parents(edges), "node")
    return with_min_parent.selectExpr(
        "if(parent = lowest, node, parent) AS node", "lowest AS parent"
    )


def _is_all_stars(edges: DataFrame) -> bool:
    """Check for convergence: every node that has a parent has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, is_child)"
    )
    node_status = endpoints.groupBy("node").agg(
        expr("bool_or(is_child) AND count(*) > 1 AS unsettled")
    )
    return not node_status.agg(bool_or("unsettled")).first()[0]
