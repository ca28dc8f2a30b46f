"""A random forest trained with MLlib and scored in plain SQL, including inside array functions."""

from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillbook.sources.scratch import create_scratch_folder


@dataclass(frozen=True)
class Forest:
    """Holds each tree's nodes keyed by id, in MLlib's saved model format. The root has id 0."""

    trees: list[dict[int, Row]]

    @classmethod
    def fit(
        cls, examples: DataFrame, num_trees: int, max_depth: int, seed: int = 0
    ) -> "Forest":
        """Train a forest to predict the boolean ``label`` from the double array ``features``."""
        if examples.isEmpty():
            return cls([])
        train_df = examples.select(
            array_to_vector(F.col("features")).alias("features"),
            F.col("label").cast("double"),
        )
        classifier = RandomForestClassifier(
            numTrees=num_trees,
            maxDepth=max_depth,
            featureSubsetStrategy="onethird",
            seed=seed,
        )
        path = f"{create_scratch_folder(examples.sparkSession, 'forest')}/model"
        classifier.fit(train_df).save(path)
        nodes: list[dict[int, Row]] = [{} for _ in range(num_trees)]
        for tree_id, node in examples.sparkSession.read.parquet(
            f"{path}/data"
        ).collect():
            nodes[tree_id][node.id] = node
        return cls(nodes)

    def sql(self, features: str) -> str:
        """Build a SQL expression for the positive-class probability.

        ``features`` names the feature array. The expression evaluates to 1 for an empty forest.
        """

        def node_to_sql(nodes: dict[int, Row], node: Row) -> str:
            if node.leftChild < 0:
                return f"{sum(node.impurityStats[1:]) / max(sum(node.impurityStats), 1)!r}D"
            (threshold,) = node.split.leftCategoriesOrThreshold
            left = node_to_sql(nodes, nodes[node.leftChild])
            right = node_to_sql(nodes, nodes[node.rightChild])
            return f"if({features}[{node.split.featureIndex}] <= {threshold!r}D, {left}, {right})"

        tree_exprs = [node_to_sql(nodes, nodes[0]) for nodes in self.trees] or ["1D"]
        return f"({' + '.join(tree_exprs)}) / {len(tree_exprs)}"
