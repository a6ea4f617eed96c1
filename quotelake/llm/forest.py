"""A random forest trained with Spark MLlib and compiled to a single SQL expression.

The expression can score array elements in place, without exploding and regrouping the rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row

from quotelake.session import scratch_folder
from quotelake.sources.folders import temporary_folder


@dataclass(frozen=True)
class Forest:
    """A trained forest. Each tree maps node ids to nodes in Spark's saved model format; the root has id 0."""

    trees: Sequence[dict[int, Row]]

    def probability(self, features_expr: str) -> str:
        """Build SQL for the probability of label 1, averaged over trees. ``features_expr`` is an ``array<double>``."""

        def node_to_sql(tree: dict[int, Row], node: Row) -> str:
            if node.leftChild < 0:
                return f"{sum(node.impurityStats[1:]) / sum(node.impurityStats)!r}D"
            condition = f"{features_expr}[{node.split.featureIndex}] <= {node.split.leftCategoriesOrThreshold[0]!r}D"
            return f"IF({condition}, {node_to_sql(tree, tree[node.leftChild])}, {node_to_sql(tree, tree[node.rightChild])})"

        return f"({' + '.join(node_to_sql(tree, tree[0]) for tree in self.trees)}) / {len(self.trees)}"


def fit_forest(train_df: DataFrame, trees: int, depth: int, seed: int) -> Forest:
    """Fit a random forest on ``features`` (array of doubles) and ``label`` (0 or 1). Requires at least one row."""
    spark = train_df.sparkSession
    classifier = RandomForestClassifier(
        numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=seed
    )
    model = classifier.fit(
        train_df.select(array_to_vector("features").alias("features"), "label")
    )
    with temporary_folder(spark, scratch_folder(spark, "forest")) as temp_dir:
        model.save(f"{temp_dir}/model")
        nodes = spark.read.parquet(f"{temp_dir}/model/data").collect()
    fitted_trees = [
        {node.id: node for tree_id, node in nodes if tree_id == i} for i in range(trees)
    ]
    # With very few examples, the bootstrap sample of a tree can be empty.
    return Forest([tree for tree in fitted_trees if sum(tree[0].impurityStats)])
