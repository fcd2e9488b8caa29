"""Plans that train models on the stored Silver layer and apply them to later payments."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake import schemas
from txnlake.models.anomalies import AnomalyModel
from txnlake.models.disputes import DisputeModel
from txnlake.models.forecast import forecast_volume
from txnlake.models.recommendations import recommend_merchants
from txnlake.models.segments import segment_customers
from txnlake.operators.networks import get_customer_merchant_pairs
from txnlake.plans.history import stage_payments, read_stored_payments
from txnlake.plans.replay import run_unique_events_stream
from txnlake.sources.dataset import Dataset
from txnlake.sources.workspace import new_run_path
from txnlake.streaming.live_tables import LiveScores

# Models are trained on payments before this cutoff and evaluated on the rest.
HOLDOUT_START = datetime(2025, 3, 24, tzinfo=timezone.utc)

_BEHAVIOUR_COLUMNS = ("customer_id", "amount", "currency", "merchant", "event_ts")


def dispute_scores(
    spark: SparkSession, data_dir: str, holdout: datetime = HOLDOUT_START
) -> DataFrame:
    """Train and save the dispute model, then return each holdout payment's score and label."""
    payments = stage_payments(spark, data_dir, "transaction_id", *_BEHAVIOUR_COLUMNS)
    labels = Dataset(spark, data_dir).dispute_labels()
    is_train = F.col("event_ts") < holdout
    model = DisputeModel.train(
        payments.filter(is_train), labels, new_run_path(spark, "disputes")
    )
    return (
        model.score(payments.filter(~is_train))
        .join(labels, "transaction_id", "left")
        .select("transaction_id", "customer_id", "disputed", "score")
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into four segments by recency, frequency and monetary value (RFM)."""
    return segment_customers(read_stored_payments(spark, data_dir))


def hourly_volume_forecast(
    spark: SparkSession, data_dir: str, holdout: datetime = HOLDOUT_START
) -> DataFrame:
    """Return a one-week forecast of hourly payment volume per partition, with actuals."""
    return forecast_volume(read_stored_payments(spark, data_dir), holdout)


def merchant_recommendations(
    spark: SparkSession, data_dir: str, holdout: datetime = HOLDOUT_START
) -> DataFrame:
    """Recommend five new merchants per customer, and flag those they paid in the holdout period."""
    silver = Dataset(spark, data_dir).silver()
    is_train = F.col("event_ts") < holdout
    holdout_pairs = get_customer_merchant_pairs(silver.filter(~is_train)).withColumn(
        "hit", F.lit(True)
    )
    return (
        recommend_merchants(silver.filter(is_train))
        .join(holdout_pairs, ["customer_id", "merchant"], "left")
        .select("customer_id", "position", "merchant", F.isnotnull("hit").alias("hit"))
    )


def payment_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the anomaly model on the stored Silver layer and score each streamed event."""
    history = stage_payments(spark, data_dir, *_BEHAVIOUR_COLUMNS)
    model = AnomalyModel.train(history, new_run_path(spark, "anomalies"))
    scores = LiveScores(
        spark,
        new_run_path(spark, "scores"),
        lambda events: model.score(events.select(*schemas.PAYMENT.names)),
    )
    run_unique_events_stream(spark, data_dir, scores)
    return scores.table.read()
