"""K-means customer segmentation on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from tallyhouse.session import materialize

NUM_SEGMENTS = 5
RFM_FEATURES = ("recency_days", "order_count", "revenue")
SEED = 7
# K-means converges once no centroid moves more than this many standard deviations.
TOLERANCE = 0.01


def segment(rfm_df: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Add a ``segment`` column to the customer RFM metrics, numbering segments by ascending revenue.

    Features are log-transformed and standardized across all customers, so that no single feature or
    high-spending customer dominates the distances.
    """
    rfm_df = materialize(rfm_df, "buying-habits")
    log_features = [log1p(greatest(name, lit(0))) for name in RFM_FEATURES]
    stats = rfm_df.agg(
        *(array(avg(value), stddev_pop(value)) for value in log_features)
    ).first()
    if not any(stddev for _, stddev in stats):
        return rfm_df.withColumn("segment", lit(0))

    scaled_features = [
        (value - mean) / (stddev or 1.0)
        for value, (mean, stddev) in zip(log_features, stats)
    ]
    features_df = rfm_df.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    # The block solver fails if there are fewer distinct points than segments.
    model = KMeans(
        k=num_segments, seed=SEED, tol=TOLERANCE, maxIter=50, solver="row"
    ).fit(features_df.select("features"))
    centroids = model.clusterCenters()
    clusters_by_revenue = sorted(
        range(len(centroids)),
        key=lambda cluster: centroids[cluster][RFM_FEATURES.index("revenue")],
    )
    segment_id = array_position(lit(clusters_by_revenue), col("prediction")) - 1
    return model.transform(features_df).select(
        *rfm_df.columns, segment_id.cast("int").alias("segment")
    )
