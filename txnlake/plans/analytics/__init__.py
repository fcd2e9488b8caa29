"""Revenue, customer and risk analytics on payments in the stored Silver layer."""

from pyspark.sql import DataFrame, SparkSession

from txnlake.operators import customers, networks, revenue, risk, senders
from txnlake.plans.history import stage_payments, read_stored_payments
from txnlake.sources.dataset import Dataset
from txnlake.sources.layer import Layer
from txnlake.sources.workspace import new_run_path

_PURCHASE_COLUMNS = ("transaction_id", "customer_id", "merchant", "currency", "amount")


def revenue_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by currency, day and merchant, with subtotals."""
    return revenue.compute_subtotals(read_stored_payments(spark, data_dir))


def daily_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five customers by spend for each day."""
    return revenue.get_daily_top_customers(read_stored_payments(spark, data_dir))


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled daily revenue per merchant, with a running total and a weekly average."""
    return revenue.compute_merchant_trends(read_stored_payments(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of amounts per merchant and currency."""
    return revenue.estimate_amount_quantiles(read_stored_payments(spark, data_dir))


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer profile table and return it."""
    columns = ("customer_id", "amount", "merchant", "event_ts", "event_date")
    profiles = customers.profiles(stage_payments(spark, data_dir, *columns))
    return Layer.create(new_run_path(spark, "customers"), profiles).read()


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and spend for weekly cohorts of new customers."""
    return customers.compute_weekly_cohorts(read_stored_payments(spark, data_dir))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and use them to estimate 1-, 7- and 28-day active customers."""
    sketches = customers.build_daily_sketches(Dataset(spark, data_dir).silver())
    return customers.estimate_active_customers(
        Layer.create(new_run_path(spark, "sketches"), sketches).read()
    )


def customer_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer's trailing ten-minute and one-day spend as of each payment."""
    columns = ("transaction_id", "customer_id", "event_ts", "amount")
    return risk.compute_velocity(stage_payments(spark, data_dir, *columns))


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely double charges, which deduplication misses because their IDs differ."""
    return risk.find_double_charges(
        stage_payments(spark, data_dir, *_PURCHASE_COLUMNS, "event_ts")
    )


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments far above the merchant's typical amount."""
    return risk.find_amount_outliers(
        stage_payments(spark, data_dir, *_PURCHASE_COLUMNS)
    )


def merchant_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup table mapping merchant name variants to their canonical name."""
    return senders.merchant_spellings(
        stage_payments(spark, data_dir, "merchant", "amount")
    )


def merchant_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift for pairs of merchants that share customers."""
    return networks.compute_merchant_affinity(Dataset(spark, data_dir).silver())


def dispute_risk_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend each customer's dispute rate with rates propagated through shared merchants."""
    dataset = Dataset(spark, data_dir)
    dispute_rates = networks.compute_dispute_rates(
        dataset.silver(), dataset.dispute_labels()
    )
    return networks.propagate_risk(
        dispute_rates, networks.get_customer_merchant_pairs(dataset.silver())
    )
