"""Customer segmentation by policy count, claims, cancellations and total premium."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from policymart.analytics.customers import customer_activity
from policymart.learning.features import feature_vector
from policymart.scratch import materialize

SEGMENT_FEATURES = (
    "policy_count",
    "claim_count",
    "cancellation_count",
    "premium_total",
)


def segment_customers(
    events: DataFrame, num_segments: int = 6, seed: int = 0
) -> DataFrame:
    """Return each customer's zero-based k-means ``segment`` and that segment's size.

    Features are log-transformed and standardised, so neither fleet accounts nor the scale of
    premiums dominates the distances.
    """
    log_cols = {
        n: F.log1p(F.greatest(F.round(n, 6), F.lit(0))) for n in SEGMENT_FEATURES
    }
    activity = customer_activity(events).select("customer_id", *SEGMENT_FEATURES)
    customers = materialize(activity.withColumns(log_cols), "customers")
    stats = customers.agg(
        *(F.struct(F.avg(n), F.stddev_pop(n)) for n in log_cols)
    ).first()
    z_scores = [
        (F.col(n) - mean) / stddev
        for n, (mean, stddev) in zip(log_cols, stats)
        if stddev
    ]
    if z_scores:
        scaled = customers.withColumn("features", feature_vector(z_scores))
        kmeans = KMeans(k=num_segments, seed=seed, tol=0.02, predictionCol="segment")
        clustered = kmeans.fit(scaled).transform(scaled)
    else:
        clustered = customers.withColumn("segment", F.lit(0))
    segment_sizes = clustered.groupBy("segment").agg(F.count("*").alias("segment_size"))
    with_sizes = clustered.join(F.broadcast(segment_sizes), "segment", "left")
    return with_sizes.select("customer_id", "segment", "segment_size")
