"""Product category classification from name tokens and price band, using multinomial naive Bayes."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_append,
    array_max,
    array_position,
    coalesce,
    col,
    concat_ws,
    explode,
    floor,
    get,
    isnull,
    lit,
    log2,
    lower,
    nullif,
    regexp_extract_all,
    struct,
    when,
)

from tallyhouse.cleaning.normalize import filter_identified_products
from tallyhouse.functions.codes import CATEGORIES
from tallyhouse.functions.dates import timestamp
from tallyhouse.session import materialize
from tallyhouse.tables import STG_PRODUCTS

# Hash buckets per distinct term, to keep collisions rare as the vocabulary grows.
FEATURES_PER_TERM = 16


def labelled_products(staged_df: DataFrame, holdout_start: datetime) -> DataFrame:
    """Return each product's latest name, price and label, and its split: TRAINING, HELD_OUT or UNLABELLED.

    Labelled products first staged before ``holdout_start`` form the training set.
    """
    latest_record = F.max(
        struct(*STG_PRODUCTS.key, "product_name", "unit_price", "category")
    )
    products = filter_identified_products(staged_df).groupBy("product_id")
    products = products.agg(
        latest_record.alias("newest"), F.min("load_timestamp").alias("first_seen")
    )
    label = nullif(CATEGORIES.standardize("newest.category"), lit(CATEGORIES.fallback))
    split = (
        when(isnull(label), "UNLABELLED")
        .when(col("first_seen") < timestamp(holdout_start), "TRAINING")
        .otherwise("HELD_OUT")
    )
    return products.select(
        "product_id",
        split.alias("product_role"),
        label.alias("label"),
        "newest.product_name",
        "newest.unit_price",
    )


def predict_categories(
    df: DataFrame, feature_bounds: tuple[int, int] = (2**15, 2**24)
) -> DataFrame:
    """Fit on the TRAINING products and predict a category and confidence for each remaining product.

    ``feature_bounds`` is the minimum and maximum number of hashed features, which limits the model size.
    """
    tokens = regexp_extract_all(
        lower(coalesce("product_name", lit(""))), lit(r"[\p{L}\p{N}]+"), 0
    )
    price_band = concat_ws(" ", lit("price"), floor(log2("unit_price")).cast("string"))
    terms_df = df.select(
        "product_id",
        "product_role",
        "label",
        array_append(tokens, price_band).alias("terms"),
    )
    terms_df = materialize(terms_df, "labelled-products")
    train_df = terms_df.filter("product_role = 'TRAINING'")
    scoring_df = terms_df.filter("product_role <> 'TRAINING'")

    labels = sorted(row.label for row in train_df.select("label").distinct().collect())
    category = lit(None).cast("string")
    confidence = lit(None).cast("double")
    if labels:
        (vocab_size,) = (
            train_df.select(explode("terms").alias("term"))
            .agg(approx_count_distinct("term"))
            .first()
        )
        hash_dim = min(
            max(2 ** (vocab_size * FEATURES_PER_TERM).bit_length(), feature_bounds[0]),
            feature_bounds[1],
        )
        stages = [
            HashingTF(inputCol="terms", outputCol="features", numFeatures=hash_dim),
            NaiveBayes(labelCol="class"),
        ]
        label_index = (array_position(lit(labels), col("label")) - 1).cast("double")
        scoring_df = (
            Pipeline(stages=stages)
            .fit(train_df.withColumn("class", label_index))
            .transform(scoring_df)
        )
        category = get(lit(labels), col("prediction").cast("int"))
        confidence = F.round(array_max(vector_to_array(col("probability"))), 9)
    return scoring_df.select(
        "product_id",
        "product_role",
        "label",
        category.alias("predicted_category"),
        confidence.alias("confidence"),
    )
