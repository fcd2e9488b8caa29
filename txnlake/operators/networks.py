"""Graph analysis of transaction-event and customer-merchant relationships in Silver."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnlake.operators.stored import has_merchant
from txnlake.scaling.frames import cached
from txnlake.scaling.graphs import connected_components
from txnlake.scaling.keys import BROADCAST_ROWS, join_hot
from txnlake.scaling.overlaps import compute_set_overlaps
from txnlake.sources.workspace import materialize


def get_customer_merchant_pairs(silver: DataFrame) -> DataFrame:
    """Return the distinct customer-merchant pairs with at least one payment."""
    return silver.filter(has_merchant()).select("customer_id", "merchant").distinct()


def find_duplicate_clusters(silver: DataFrame) -> DataFrame:
    """Cluster transactions linked transitively by shared event ids. Each cluster is one payment.

    Each transaction is linked only to the minimum transaction id of its event, so the edge count
    grows linearly with the row count rather than quadratically.
    """
    event_transactions = materialize(
        silver.select("event_id", "transaction_id").distinct()
    )
    events = event_transactions.groupBy("event_id").agg(
        F.min("transaction_id").alias("lowest"), F.count("*").alias("transactions")
    )
    edges = (
        join_hot(
            event_transactions, events.filter(F.col("transactions") > 1), ["event_id"]
        )
        .filter(F.col("transaction_id") != F.col("lowest"))
        .select(F.col("lowest").alias("left"), F.col("transaction_id").alias("right"))
    )
    # Count each event once, in the cluster of its minimum transaction id.
    event_counts = events.groupBy(F.col("lowest").alias("node")).agg(
        F.count("*").alias("events")
    )
    members = materialize(
        connected_components(materialize(edges)).join(event_counts, "node", "left")
    )
    clusters = members.groupBy("component").agg(
        F.min("node").alias("cluster_id"),
        F.count("*").alias("cluster_transactions"),
        F.sum("events").alias("cluster_events"),
    )
    return join_hot(members, clusters, ["component"]).select(
        F.col("node").alias("transaction_id"), *clusters.columns[1:]
    )


def compute_merchant_affinity(silver: DataFrame, min_shared: int = 5) -> DataFrame:
    """Compute ``lift`` for merchant pairs with at least ``min_shared`` customers in common."""
    pairs = materialize(get_customer_merchant_pairs(silver))
    customer_counts = materialize(
        pairs.groupBy("merchant").count().filter(F.col("count") >= min_shared)
    )
    eligible_pairs = join_hot(pairs, customer_counts, ["merchant"], "left_semi")
    overlaps = (
        compute_set_overlaps(
            eligible_pairs, "merchant", "customer_id", set_bound=customer_counts.count()
        )
        .toDF("merchant_a", "merchant_b", "shared_customers")
        .filter(F.col("shared_customers") >= min_shared)
    )
    for side in ("a", "b"):
        side_counts = customer_counts.toDF(f"merchant_{side}", f"customers_{side}")
        overlaps = join_hot(overlaps, side_counts, [f"merchant_{side}"])
    total_customers = pairs.agg(F.count_distinct("customer_id").cast("double")).scalar()
    count_product = F.col("customers_a").cast("double") * F.col("customers_b")
    return overlaps.select(
        "merchant_a",
        "merchant_b",
        "shared_customers",
        "customers_a",
        "customers_b",
        (F.col("shared_customers") * total_customers / count_product).alias("lift"),
    )


def compute_dispute_rates(silver: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute each customer's dispute rate (``own_rate``) on labelled transactions, 0 if none."""
    transactions = silver.select("customer_id", "transaction_id").distinct()
    return (
        join_hot(transactions, labels, ["transaction_id"], "left")
        .groupBy("customer_id")
        .agg(
            F.coalesce(F.avg(F.col("disputed").cast("double")), F.lit(0.0)).alias(
                "own_rate"
            )
        )
    )


def propagate_risk(
    rates: DataFrame,
    pairs: DataFrame,
    iterations: int = 10,
    merchant_bound: int = BROADCAST_ROWS,
) -> DataFrame:
    """Propagate dispute rates between customers through their shared merchants.

    In each iteration, a merchant's score is the mean risk of its customers, and a customer's risk
    is the average of their own rate and their merchants' mean score. Only merchant scores are
    materialized between iterations.

    With at most ``merchant_bound`` merchants, each customer's edges fit in one task, so the edges
    are partitioned by customer once and not shuffled again. Above that threshold, every
    iteration shuffles them.
    """
    rates = materialize(rates)
    pairs = materialize(pairs)
    merchants = pairs.select("merchant").distinct()
    merchant_ids = materialize(
        merchants.withColumn("merchant_id", F.monotonically_increasing_id())
    )
    can_broadcast = merchant_ids.count() <= merchant_bound
    indexed_pairs = join_hot(pairs, merchant_ids, ["merchant"]).drop("merchant")
    edges = join_hot(indexed_pairs, rates, ["customer_id"])
    if can_broadcast:
        edges = edges.repartition("customer_id").sortWithinPartitions("customer_id")
    else:
        edges = materialize(edges)

    def join_scores(merchant_scores: DataFrame) -> DataFrame:
        lookup = F.broadcast(merchant_scores) if can_broadcast else merchant_scores
        return join_hot(edges, lookup, ["merchant_id"])

    def compute_neighbour_risk(merchant_scores: DataFrame) -> DataFrame:
        return (
            join_scores(merchant_scores)
            .groupBy("customer_id")
            .agg(F.avg("value").alias("nearby"))
        )

    def with_neighbour_risk(merchant_scores: DataFrame) -> DataFrame:
        if not can_broadcast:
            return join_hot(
                edges, compute_neighbour_risk(merchant_scores), ["customer_id"]
            )
        mean = F.avg("value").over(Window.partitionBy("customer_id"))
        return join_scores(merchant_scores).withColumn("nearby", mean)

    risk = F.coalesce((F.col("own_rate") + F.col("nearby")) / 2, "own_rate")
    with cached(edges):
        scored_edges = edges.withColumn("nearby", F.col("own_rate"))
        for _ in range(iterations):
            merchant_scores = materialize(
                scored_edges.groupBy("merchant_id").agg(F.avg(risk).alias("value"))
            )
            scored_edges = with_neighbour_risk(merchant_scores)
        customers = rates.join(
            materialize(compute_neighbour_risk(merchant_scores)), "customer_id", "left"
        )
    return customers.select("customer_id", "own_rate", risk.alias("risk"))
