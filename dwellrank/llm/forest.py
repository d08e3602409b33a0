"""A random forest trained with MLlib and evaluated as a native column expression."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    col,
    from_json,
    lit,
    size,
    transform,
    when,
)

from dwellrank.sources.scratch import ManagedFolder

_TREES_SCHEMA = "array<array<struct<feature: int, threshold: double, left: int, right: int, share: double>>>"


@dataclass(frozen=True)
class Forest:
    """Trees stored as node lists, root first. Leaves point to themselves, so ``depth`` steps always end on a leaf."""

    trees: list[list[dict]]
    depth: int

    @classmethod
    def constant(cls, probability: float) -> Forest:
        return cls([[_make_leaf(0, probability)]], depth=0)

    @classmethod
    def fit(cls, examples: DataFrame, n_trees: int, depth: int) -> Forest:
        """Train on ``features`` (an array of doubles) and a boolean ``label``. Both classes must be present."""
        train_df = examples.select(
            array_to_vector("features").alias("features"), col("label").cast("double")
        )
        model = RandomForestClassifier(
            numTrees=n_trees, maxDepth=depth, minInstancesPerNode=2, seed=0
        ).fit(train_df)
        # Read the nodes from the saved model, which is MLlib's public representation of them.
        model_dir = ManagedFolder(examples.sparkSession, "forest")
        try:
            model.save(model_dir.path)
            node_rows = (
                examples.sparkSession.read.parquet((model_dir / "data").path)
                .select("treeID", "nodeData.*")
                .collect()
            )
        finally:
            model_dir.remove()
        trees: list[list[dict]] = [[] for _ in range(n_trees)]
        for node in sorted(node_rows, key=lambda node: node.id):
            trees[node.treeID].append(_convert_node(node))
        return cls(trees, depth)

    def probability(self, features: Column) -> Column:
        """Predict the positive-class probability: the reached leaf's fraction of positives, averaged over all trees."""
        trees = from_json(lit(json.dumps(self.trees)), _TREES_SCHEMA)

        def predict_tree(feature_values: Column, tree: Column) -> Column:
            def descend(node: Column, _step: Column) -> Column:
                goes_left = feature_values[node["feature"]] <= node["threshold"]
                return tree[when(goes_left, node["left"]).otherwise(node["right"])]

            return aggregate(array_repeat(lit(0), self.depth), tree[0], descend)[
                "share"
            ]

        def predict_forest(feature_values: Column) -> Column:
            return aggregate(
                trees,
                lit(0.0),
                lambda acc, tree: acc + predict_tree(feature_values, tree),
            ) / size(trees)

        # Bind the features to a lambda argument so they are evaluated once rather than at every node.
        return transform(array(features), predict_forest)[0]


def _make_leaf(node_id: int, probability: float) -> dict:
    return {
        "feature": 0,
        "threshold": 0.0,
        "left": node_id,
        "right": node_id,
        "share": probability,
    }


def _convert_node(node_row: Row) -> dict:
    node = _make_leaf(
        node_row.id, node_row.impurityStats[1] / sum(node_row.impurityStats)
    )
    if node_row.leftChild < 0:
        return node
    [threshold] = node_row.split.leftCategoriesOrThreshold
    children = {"left": node_row.leftChild, "right": node_row.rightChild}
    return (
        node
        | {"feature": node_row.split.featureIndex, "threshold": threshold}
        | children
    )
