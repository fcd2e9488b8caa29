"""Payment profiles by customer, merchant and other dimensions, used by the scoring models."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.functions.instants import utc_hour
from txnlake.scaling.frames import run_concurrently
from txnlake.scaling.keys import join_hot, join_salted
from txnlake.sources import files
from txnlake.sources.layer import Layer

# The grouping columns for each profile dimension.
PROFILE_DIMENSIONS = {
    "customer": ["customer_id"],
    "merchant": ["merchant_name"],
    "currency": ["currency_name"],
    "wallet": ["customer_id", "currency_name"],
    "hour": ["hour"],
}

# At this many payments, a group's statistics and the global statistics have equal weight.
_PRIOR_PAYMENTS = 3

# Floor on the stddev of log amounts, so a one-cent change to a fixed price is not an outlier.
_MIN_STDDEV = 0.05


class Habits:
    """Saved profiles of historical payments: one global (``overall``) and a table per dimension.

    A profile holds the payment count (``payments``) and the ``mean`` and standard deviation
    (``spread``) of the log amounts.
    """

    def __init__(self, spark: SparkSession, path: str):
        """Load the profiles that :meth:`learn` saved to ``path``."""
        metadata = files.read_note(spark, f"{path}/habits.json")
        if metadata is None:
            raise FileNotFoundError(f"There is no model at {path}.")
        self.overall = metadata["overall"]
        self.profiles = {
            dim: spark.read.schema(schema).parquet(f"{path}/{dim}")
            for dim, schema in metadata["tables"].items()
        }

    @classmethod
    def learn(
        cls, payments: DataFrame, dimensions: Collection[str], path: str
    ) -> "Habits":
        """Profile ``payments`` (one scan per dimension) and save to the new directory ``path``."""
        spark = payments.sparkSession
        log_amount = F.log("amount")
        count = F.count("*")
        overall = payments.agg(
            *_profile_aggregates(F.zeroifnull(F.avg(log_amount)), F.var_pop(log_amount))
        ).first()

        # Shrink the statistics of small groups toward the global values.
        weight = count / (count + _PRIOR_PAYMENTS)
        group_aggs = _profile_aggregates(
            weight * F.avg(log_amount) + (1 - weight) * overall["mean"],
            weight * F.var_pop(log_amount) + (1 - weight) * overall["spread"] ** 2,
        )

        def write_profiles(dimension: str) -> tuple[str, str]:
            df = (
                _with_dimensions(payments)
                .groupBy(*PROFILE_DIMENSIONS[dimension])
                .agg(*group_aggs)
            )
            return dimension, Layer.create(f"{path}/{dimension}", df).schema.toDDL()

        schemas = dict(
            run_concurrently(
                spark, *[partial(write_profiles, dim) for dim in dimensions]
            )
        )
        metadata = {"overall": overall.asDict(), "tables": schemas}
        files.write_note(spark, f"{path}/habits.json", metadata)
        return cls(spark, path)

    def describe(self, payments: DataFrame) -> DataFrame:
        """Enrich ``payments`` with the dimension columns and the profiles that :meth:`usual` reads.

        Customer-level profile tables are too large to broadcast, so a salted join handles skew.
        """
        enriched = base_df = _with_dimensions(payments)
        for dimension, profiles in self.profiles.items():
            keys = PROFILE_DIMENSIONS[dimension]
            profile = F.struct("payments", "mean", "spread").alias(f"usual_{dimension}")
            lookup = profiles.select(*keys, profile)
            if "customer_id" in keys:
                key_counts = base_df.select(*keys, F.lit(1).alias("count"))
                enriched = join_salted(
                    enriched, lookup, keys, payments.columns, "left", key_counts
                )
            else:
                enriched = join_hot(enriched, lookup, keys, "left")
        return enriched

    def usual(self, dimension: str, statistic: str) -> Column:
        """Return a statistic from a profile added by :meth:`describe`.

        Unseen groups default to a count of zero and the global amount statistics.
        """
        default = 0 if statistic == "payments" else self.overall[statistic]
        return F.coalesce(f"usual_{dimension}.{statistic}", F.lit(default))


def _profile_aggregates(mean: Column, variance: Column) -> list[Column]:
    stddev = F.greatest(F.sqrt(variance), F.lit(_MIN_STDDEV))
    return [F.count("*").alias("payments"), mean.alias("mean"), stddev.alias("spread")]


def _with_dimensions(payments: DataFrame) -> DataFrame:
    def normalize(column: str) -> Column:
        return F.lower(F.trim(F.coalesce(column, F.lit(""))))

    name_columns = {
        f"{column}_name": normalize(column) for column in ("merchant", "currency")
    }
    return payments.withColumns({**name_columns, "hour": utc_hour("event_ts")})
