"""Tree ensembles trained with Spark ML on all labelled rows and compiled to a single SQL expression for scoring."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, isnotnull, lit

from tallyhouse.llm.corpus import bounded_sample, content_hash

# The weight of each boosted tree after the first.
LEARNING_RATE = 0.3
# Target number of labelled rows per task during training.
ROWS_PER_TASK = 50_000

# Matches a split or leaf in a Spark ML tree's debug string, which lists nodes in preorder.
_NODE = re.compile(
    r"If \(feature (?P<feature>\d+) <= (?P<limit>\S+)\)|Predict: (?P<value>\S+)"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Tree count and maximum depth. Training uses all labelled rows unless ``max_rows`` is set."""

    trees: int = 15
    depth: int = 4
    max_rows: int | None = None


@dataclass(frozen=True)
class Ensemble:
    """A model as a SQL expression mapping a feature array ``x`` to a score in [0, 1]. Only the SQL needs persisting."""

    sql: str

    def score(self, features_col: str) -> Column:
        """Score the array in ``features_col``, evaluating it once regardless of how many splits reference it."""
        return expr(f"transform(array(`{features_col}`), x -> {self.sql})[0]")


def feature_array(features: Iterable[Column]) -> Column:
    """Assemble numeric and boolean columns into an array of doubles, filling nulls with 0."""
    return array(*(coalesce(feature.cast("double"), lit(0.0)) for feature in features))


def fit_boosted_trees(examples: DataFrame, config: TrainingConfig) -> Ensemble:
    """Fit gradient-boosted trees on ``features`` and a boolean ``label``. The score is the probability of true."""

    def fit_to_sql(train_df: DataFrame) -> str:
        classifier = GBTClassifier(
            maxIter=config.trees, maxDepth=config.depth, stepSize=LEARNING_RATE, seed=0
        )
        model = classifier.fit(train_df)
        terms = (
            f"{weight}D * {_tree_to_sql(tree.toDebugString)}"
            for weight, tree in zip(model.treeWeights, model.trees)
        )
        return f"1 / (1 + exp(-2 * ({' + '.join(terms)})))"

    return _fit(examples, config, fit_to_sql)


def fit_random_forest(examples: DataFrame, config: TrainingConfig) -> Ensemble:
    """Fit a random forest on ``features`` and a boolean ``label``. The score is the fraction of trees voting true."""

    def fit_to_sql(train_df: DataFrame) -> str:
        model = RandomForestClassifier(
            numTrees=config.trees, maxDepth=config.depth, seed=0
        ).fit(train_df)
        return f"({' + '.join(_tree_to_sql(tree.toDebugString) for tree in model.trees)}) / {config.trees}"

    return _fit(examples, config, fit_to_sql)


def _fit(
    examples: DataFrame, config: TrainingConfig, fit_to_sql: Callable[[DataFrame], str]
) -> Ensemble:
    """Fit on the labelled rows only. With a single class the score is that label; with no labels it is 0."""
    labelled_df = examples.filter(isnotnull("label"))
    if config.max_rows is not None:
        labelled_df = bounded_sample(labelled_df, config.max_rows)
    # Spark ML's sampling depends on partitioning and row order, so derive both from row content for reproducibility.
    num_partitions = max(1, math.ceil(labelled_df.count() / ROWS_PER_TASK))
    hashed_df = labelled_df.select(
        "features", "label", content_hash(labelled_df).alias("draw")
    )
    partitioned_df = hashed_df.repartition(num_partitions, "draw").sortWithinPartitions(
        "draw"
    )
    train_df = partitioned_df.select(
        array_to_vector("features").alias("features"), col("label").cast("double")
    ).cache()
    try:
        min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
        return Ensemble(
            f"{max_label or 0.0}D" if min_label == max_label else fit_to_sql(train_df)
        )
    finally:
        train_df.unpersist()


def _tree_to_sql(debug_string: str) -> str:
    def subtree_to_sql(nodes: Iterator[re.Match[str]]) -> str:
        node = next(nodes)
        if node["value"]:
            return f"{node['value']}D"
        return f"if(x[{node['feature']}] <= {node['limit']}D, {subtree_to_sql(nodes)}, {subtree_to_sql(nodes)})"

    return subtree_to_sql(_NODE.finditer(debug_string))
