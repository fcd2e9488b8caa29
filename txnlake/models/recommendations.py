"""Recommend merchants that a customer is likely to try next.

Customers are assigned to clusters (the ``taste`` column) by non-negative matrix factorisation of
all purchases, and each is recommended the most popular merchants in their cluster. This avoids
scoring every customer-merchant pair while keeping every merchant eligible for every customer.
"""

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.operators.stored import has_merchant
from txnlake.scaling.keys import join_hot, top_per_key, without_keys_in
from txnlake.scaling.sequences import running_sums
from txnlake.sources.workspace import materialize

# Approximate number of customer-merchant pairs per ALS block.
_PURCHASES_PER_BLOCK = 2_000_000


def recommend_merchants(
    silver: DataFrame, top_k: int = 5, tastes: int = 14
) -> DataFrame:
    """Return each customer's ``top_k`` recommended merchants, excluding those already paid."""
    purchases = materialize(
        silver.filter(has_merchant()).groupBy("customer_id", "merchant").count()
    )
    popularity = materialize(
        purchases.groupBy("merchant").agg(F.count("*").alias("reach"))
    )
    customers = materialize(_assign_clusters(purchases, popularity, tastes))

    # A customer's top unseen merchants are within the first (used + top_k) ranks of their cluster.
    ranks = F.explode(F.sequence(F.lit(1).cast("long"), F.col("used") + top_k))
    ranking = _rank_merchants(purchases, popularity, customers, tastes)
    candidates = join_hot(
        customers.withColumn("place", ranks), ranking, ["taste", "place"]
    )
    unseen = without_keys_in(candidates, purchases, ["customer_id", "merchant"])
    recommendations = top_per_key(unseen, ["customer_id"], ["place"], top_k)
    return recommendations.select("customer_id", "position", "merchant")


def _assign_clusters(
    purchases: DataFrame, popularity: DataFrame, tastes: int
) -> DataFrame:
    """Return each customer's dominant latent factor (``taste``) and merchant count (``used``)."""

    def with_row_number(df: DataFrame, order_by: str, output_col: str) -> DataFrame:
        return materialize(running_sums(df, [], [order_by], {output_col: F.lit(1)}))

    merchant_counts = materialize(
        purchases.groupBy("customer_id").agg(F.count("*").alias("used"))
    )
    num_blocks = -(-purchases.count() // _PURCHASES_PER_BLOCK)
    if not num_blocks:
        return merchant_counts.withColumn("taste", F.lit(0))
    customers = with_row_number(merchant_counts, "customer_id", "user")
    merchants = with_row_number(popularity, "merchant", "item")
    ratings = join_hot(
        join_hot(purchases, customers, ["customer_id"]), merchants, ["merchant"]
    )
    model = ALS(
        rank=tastes,
        implicitPrefs=True,
        nonnegative=True,
        maxIter=9,
        regParam=0.01,
        numUserBlocks=num_blocks,
        numItemBlocks=num_blocks,
        seed=0,
    ).fit(ratings.select("user", "item", F.col("count").alias("rating")))

    # A factor's scale is arbitrary, so weight it by its sum over all merchants.
    weights = model.itemFactors.agg(
        *[F.sum(F.get("features", i)) for i in range(tastes)]
    ).first()
    scores = F.zip_with(
        "features", F.lit(list(weights)), lambda factor, weight: factor * weight
    )
    cluster = (F.array_position(scores, F.array_max(scores)) - 1).cast("int")
    assignments = model.userFactors.select(
        F.col("id").alias("user"), cluster.alias("taste")
    )
    return customers.join(assignments, "user").select("customer_id", "taste", "used")


def _rank_merchants(
    purchases: DataFrame, popularity: DataFrame, customers: DataFrame, tastes: int
) -> DataFrame:
    """Rank all merchants per cluster as ``place``, by in-cluster then overall customer count."""
    customer_counts = (
        join_hot(purchases, customers, ["customer_id"])
        .groupBy("taste", "merchant")
        .count()
    )
    merchant_scores = materialize(
        popularity.withColumn("taste", F.explode(F.lit(list(range(tastes)))))
        .join(customer_counts, ["taste", "merchant"], "left")
        .select(
            "taste",
            (-F.zeroifnull("count")).alias("by_fans"),
            (-F.col("reach")).alias("by_reach"),
            "merchant",
        )
    )
    order_by = ["by_fans", "by_reach", "merchant"]
    return running_sums(merchant_scores, ["taste"], order_by, {"place": F.lit(1)})
