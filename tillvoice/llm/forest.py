"""A random forest trained with MLlib and evaluated in Python tasks, so scoring needs no join back to the text."""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillvoice.sources.scratch import new_scratch_location


@dataclass(frozen=True)
class Forest:
    """The nodes of all trees in parallel arrays. A leaf is its own child, and ``chance`` is its label 1 probability."""

    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    chance: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of features."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = np.where(
                values <= self.threshold[nodes], self.left[nodes], self.right[nodes]
            )
        return self.chance[nodes].mean(axis=1)


def fit_forest(
    examples: DataFrame, num_trees: int, max_depth: int, seed: int
) -> Forest:
    """Train on rows with a ``features`` array and a 0/1 ``label``. ``num_trees`` and ``max_depth`` bound model size."""
    classifier = RandomForestClassifier(
        numTrees=num_trees,
        maxDepth=max_depth,
        featureSubsetStrategy="onethird",
        seed=seed,
    )
    model = classifier.fit(
        examples.select(array_to_vector(F.col("features")).alias("features"), "label")
    )
    model_path = new_scratch_location(examples.sparkSession, "forest")
    model.save(model_path)

    saved_nodes = examples.sparkSession.read.parquet(f"{model_path}/data").select(
        "treeID", "nodeData.*"
    )
    is_leaf = F.col("leftChild") < 0
    table = saved_nodes.select(
        "treeID",
        "id",
        F.greatest("split.featureIndex", F.lit(0)).alias("feature"),
        F.zeroifnull(F.get("split.leftCategoriesOrThreshold", 0)).alias("threshold"),
        *(
            F.when(is_leaf, F.col("id")).otherwise(F.col(f"{side}Child")).alias(side)
            for side in ("left", "right")
        ),
        (
            1
            - F.get("impurityStats", 0)
            / F.aggregate("impurityStats", F.lit(0.0), lambda acc, x: acc + x)
        ).alias("chance"),
    ).toArrow()
    table = table.sort_by([("treeID", "ascending"), ("id", "ascending")])
    nodes = {name: table[name].to_numpy() for name in table.column_names}
    root_offsets = np.arange(len(table)) - nodes["id"]
    left = root_offsets + nodes["left"]
    right = root_offsets + nodes["right"]
    return Forest(
        max_depth,
        np.unique(root_offsets),
        nodes["feature"],
        nodes["threshold"],
        left,
        right,
        nodes["chance"],
    )
