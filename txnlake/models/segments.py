"""Segment customers by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.sources.workspace import materialize

# A feature with a standard deviation below this is constant apart from rounding error.
_CONSTANT_FEATURE_TOLERANCE = 1e-12


def segment_customers(
    payments: DataFrame, num_segments: int = 4, seed: int = 0
) -> DataFrame:
    """Return one row per customer with the RFM metrics and a k-means ``segment``.

    Frequency and amount are log-transformed so that a few very large customers do not dominate
    the clusters, and each feature is scaled to unit variance.
    """
    customers = materialize(
        payments.groupBy("customer_id").agg(
            F.count("*").alias("transactions"),
            F.avg("amount").alias("mean_amount"),
            F.max("event_date").alias("last_date"),
        )
    )
    features = [F.log("transactions"), F.log("mean_amount"), -F.unix_date("last_date")]
    latest_date, means, stddevs = customers.agg(
        F.max("last_date"),
        F.array(*map(F.avg, features)),
        F.array(*map(F.stddev_pop, features)),
    ).first()
    rfm_df = customers.withColumn(
        "idle_days", F.datediff(F.lit(latest_date), "last_date")
    )
    columns = ("customer_id", "transactions", "mean_amount", "idle_days")
    if latest_date is None:
        return rfm_df.select(*columns, F.lit(0).alias("segment"))

    scaled = [
        (
            (feature - mean) / stddev
            if stddev > _CONSTANT_FEATURE_TOLERANCE
            else F.lit(0.0)
        )
        for feature, mean, stddev in zip(features, means, stddevs)
    ]
    features_df = rfm_df.withColumn("features", array_to_vector(F.array(*scaled)))
    k_means = KMeans(
        k=num_segments,
        seed=seed,
        initSteps=num_segments,
        maxIter=100,
        tol=0.01,
        predictionCol="segment",
    )
    return k_means.fit(features_df).transform(features_df).select(*columns, "segment")
