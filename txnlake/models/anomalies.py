"""Unsupervised anomaly detection, trained on historical payments.

The score is the sum of five negative log-likelihood components. Two compare the amount with the
customer and merchant profiles; three measure how much rarer the merchant, the currency and the
hour are than a typical payment's. The largest component is reported as the reason, to help with
alert triage.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlake.functions.money import is_finite
from txnlake.models.features import Habits
from txnlake.scaling.frames import union_with_label
from txnlake.sources import files

# Payments that score above this are flagged. An amount alone needs five standard deviations.
ALERT_THRESHOLD = 12.0

# Component score for a NaN or infinite amount. Finite amounts always score less than half of this.
_NON_FINITE_SCORE = 1e9

_AMOUNT_DIMENSIONS = ("customer", "merchant")
_RARITY_DIMENSIONS = ("merchant", "currency", "hour")


class AnomalyModel:
    """Scores payments against saved profiles of normal behaviour."""

    def __init__(self, spark: SparkSession, path: str):
        """Load the model that :meth:`train` saved to ``path``."""
        self.habits = Habits(spark, path)
        self.typical_rarity = files.read_note(spark, f"{path}/rarity.json")

    @classmethod
    def train(cls, payments: DataFrame, path: str) -> "AnomalyModel":
        """Train on ``payments`` and save the model to the new directory ``path``."""
        stats = Habits.learn(
            payments, sorted({*_AMOUNT_DIMENSIONS, *_RARITY_DIMENSIONS}), path
        )
        weighted_rarity = F.col("payments") * _rarity_score(F.col("payments"), stats)
        mean_rarity = (
            union_with_label(
                "trait", {dim: stats.profiles[dim] for dim in _RARITY_DIMENSIONS}
            )
            .groupBy("trait")
            .agg(F.sum(weighted_rarity) / F.sum("payments"))
        )
        files.write_note(
            payments.sparkSession, f"{path}/rarity.json", dict(mean_rarity.collect())
        )
        return cls(payments.sparkSession, path)

    def score(self, payments: DataFrame) -> DataFrame:
        """Add ``score``, its largest component as ``reason``, and the ``unusual`` alert flag."""
        components = {
            f"amount_for_{dim}": self._odd_amount(dim) for dim in _AMOUNT_DIMENSIONS
        }
        components |= {
            f"rare_{dim}": self._rare_value(dim) for dim in _RARITY_DIMENSIONS
        }
        component_structs = [
            F.struct(F.col(name).alias("size"), F.lit(name).alias("name"))
            for name in components
        ]
        score = sum(map(F.col, components))
        enriched = self.habits.describe(payments).withColumns(components)
        return enriched.select(
            *payments.columns,
            score.alias("score"),
            F.greatest(*component_structs)["name"].alias("reason"),
            (score > ALERT_THRESHOLD).alias("unusual"),
        )

    def _odd_amount(self, dimension: str) -> Column:
        mean, stddev = (
            self.habits.usual(dimension, statistic) for statistic in ("mean", "spread")
        )
        z_score = (F.log("amount") - mean) / stddev
        return F.when(is_finite("amount"), z_score**2 / 2).otherwise(_NON_FINITE_SCORE)

    def _rare_value(self, dimension: str) -> Column:
        rarity = _rarity_score(self.habits.usual(dimension, "payments"), self.habits)
        return F.greatest(rarity - self.typical_rarity.get(dimension, 0.0), F.lit(0.0))


def _rarity_score(payment_count: Column, stats: Habits) -> Column:
    """Return the negative log of a value's relative frequency, including the current payment."""
    return -F.log((payment_count + 1) / (stats.overall["payments"] + 1))
