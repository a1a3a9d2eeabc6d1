"""Test SQL-compiled tree ensembles, including parity with Spark ML, and their lexical features."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.llm.corpus import bounded_sample
from tallyhouse.llm.ensembles import (
    LEARNING_RATE,
    TrainingConfig,
    fit_boosted_trees,
    fit_random_forest,
)
from tallyhouse.llm.lexical import entropy, keyword_proximity, matched_char_ratio
from tests.support import evaluate, rows_of


@pytest.fixture(scope="module")
def examples(spark):
    features = np.random.default_rng(1).normal(size=(600, 3)) * [1e-7, 1, 1e9]
    labels = (features[:, 0] > 0) & (features[:, 2] < 5e8)
    return spark.createDataFrame(
        pa.table({"features": features.tolist(), "label": labels})
    )


def test_boosted_tree_probabilities_match_spark_ml(examples):
    ensemble = fit_boosted_trees(examples, TrainingConfig(trees=3, depth=2))
    sample_df = bounded_sample(examples, 600).select(
        "features", col("label").cast("double")
    )
    sample_df = sample_df.withColumn("vector", array_to_vector("features"))
    reference_model = GBTClassifier(
        featuresCol="vector", maxIter=3, maxDepth=2, stepSize=LEARNING_RATE, seed=0
    ).fit(sample_df)
    abs_error = F.abs(
        ensemble.score("features") - vector_to_array(col("probability"))[1]
    )
    assert reference_model.transform(sample_df).agg(F.max(abs_error)).first()[0] < 1e-12


def test_random_forest_score_is_vote_fraction(examples):
    forest = fit_random_forest(examples, TrainingConfig(trees=5, depth=4))
    votes = rows_of(examples, "label", forest.score("features") * 5)
    assert {count for _, count in votes} <= set(range(6))
    assert sum(label == (count > 2) for label, count in votes) > 570


@pytest.mark.parametrize(
    ("condition", "score"), [("label", 1), ("NOT label", 0), ("false", 0)]
)
def test_single_class_or_empty_training_data_gives_constant_score(
    examples, condition, score
):
    ensemble = fit_boosted_trees(examples.filter(condition), TrainingConfig())
    assert set(rows_of(examples, ensemble.score("features"))) == {(score,)}


def test_lexical_features(spark):
    def evaluate_feature(feature, *texts):
        return evaluate(spark, "text string", feature, [(text,) for text in texts])

    text_col = col("text")
    assert evaluate_feature(entropy(text_col), None, "", "aaa", "abab", "a🙂.*") == [
        None,
        0,
        0,
        1,
        2,
    ]
    assert evaluate_feature(matched_char_ratio(text_col, "[0-9]"), "", "a1b2") == [
        None,
        0.5,
    ]
    assert evaluate_feature(
        keyword_proximity(text_col, ["key"]),
        "apiKey = ",
        "KEY_id:",
        "monkey ",
        "key a b c",
        "",
    ) == [1, 0.5, 0, 0.25, 0]


def test_training_uses_every_labelled_row(spark):
    training_df = spark.range(60_000).selectExpr(
        "array(double(id % 2)) AS features", "id % 2 = 1 OR id < 20000 AS label"
    )
    ensemble = fit_boosted_trees(training_df, TrainingConfig(trees=1, depth=1))
    # One third of the even rows are positive, so their leaf value is the mean of (+1, -1, -1).
    assert training_df.select(ensemble.score("features")).first()[0] == pytest.approx(
        1 / (1 + np.exp(2 / 3)), abs=1e-12
    )
