"""Predict the probability that a payment will be disputed.

A logistic regression on how far the amount exceeds the customer and merchant averages, how rarely
the customer uses the currency, the time of day and the merchant. Features are hashed into a
fixed-size vector, so unseen merchants need no special handling.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.functions.instants import floor_div
from txnlake.models.features import Habits
from txnlake.sources.workspace import materialize

_NUM_HASHED_FEATURES = 2**14

# The precision of a Gaussian prior on each weight. It shrinks rare merchants' weights toward zero.
_PRIOR_PRECISION = 2.0

_AMOUNT_DIMENSIONS = ("customer", "merchant")


class DisputeModel:
    """Predicts disputes from saved payment profiles and regression weights."""

    def __init__(self, spark: SparkSession, path: str):
        """Load the model that :meth:`train` saved to ``path``."""
        self.habits = Habits(spark, path)
        self.regression = LogisticRegressionModel.load(f"{path}/weights")

    @classmethod
    def train(cls, payments: DataFrame, labels: DataFrame, path: str) -> "DisputeModel":
        """Profile all ``payments``, fit the regression on the labelled ones, and save both."""
        spark = payments.sparkSession
        stats = Habits.learn(payments, [*_AMOUNT_DIMENSIONS, "wallet"], path)
        labelled = _with_features(payments.join(labels, "transaction_id"), stats)
        # Each iteration runs a job over the training data, so rebalance into a few even partitions.
        label = F.col("disputed").cast("double")
        train_df = materialize(labelled.select("features", label).hint("rebalance"))

        # Add one example per class with all-zero features to keep the intercept finite.
        classes_df = spark.range(2, numPartitions=1).selectExpr(
            "double(id) disputed", "0d zero"
        )
        smoothing_df = (
            _build_feature_hasher("zero")
            .transform(classes_df)
            .select(*train_df.columns)
        )
        regression = LogisticRegression(
            labelCol="disputed",
            family="binomial",
            regParam=_PRIOR_PRECISION / (train_df.count() + 2),
            standardization=False,
            maxIter=50,
            tol=1e-4,
        )
        regression.fit(train_df.union(smoothing_df)).save(f"{path}/weights")
        return cls(spark, path)

    def score(self, payments: DataFrame) -> DataFrame:
        """Add each payment's dispute probability as ``score``, from 0 to 1."""
        scored = self.regression.transform(_with_features(payments, self.habits))
        return scored.select(
            *payments.columns, vector_to_array("probability")[1].alias("score")
        )


def _with_features(payments: DataFrame, stats: Habits) -> DataFrame:
    currency_count, total_count = (
        stats.usual(dim, "payments") for dim in ("wallet", "customer")
    )
    features = {
        "unfamiliar_currency": 1 - (currency_count + 1) / (total_count + 1),
        "eighth_of_day": floor_div(F.col("hour"), 3).cast("string"),
    }
    for dimension in _AMOUNT_DIMENSIONS:
        excess = F.log("amount") - stats.usual(dimension, "mean")
        features[f"excess_for_{dimension}"] = excess
        # A hinge feature lets the model fit a different slope for large excesses.
        features[f"large_excess_for_{dimension}"] = F.greatest(excess - 1, F.lit(0.0))
    enriched = stats.describe(payments).withColumns(features)
    return _build_feature_hasher(*features, "merchant_name").transform(enriched)


def _build_feature_hasher(*columns: str) -> FeatureHasher:
    return FeatureHasher(
        inputCols=list(columns), outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
