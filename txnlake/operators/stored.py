"""Views of the stored layers that remove duplicates caused by retries and resends."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake import schemas
from txnlake.functions.money import is_finite
from txnlake.scaling.keys import first_per_key


def deduplicate_silver(silver: DataFrame) -> DataFrame:
    """Deduplicate Silver by Kafka partition and offset, keeping the earliest write."""
    return first_per_key(silver, schemas.POSITION_COLUMNS, ["silver_processed_ts"])


def deduplicate_bronze(bronze: DataFrame) -> DataFrame:
    """Deduplicate Bronze by Kafka partition and offset, keeping the earliest write."""
    return first_per_key(bronze, schemas.POSITION_COLUMNS, ["bronze_ingest_ts"])


def deduplicate_quarantine(quarantine: DataFrame) -> DataFrame:
    """Deduplicate Quarantine by Kafka partition and offset, keeping the earliest write."""
    return deduplicate_bronze(quarantine)


def deduplicate_gold(gold: DataFrame) -> DataFrame:
    """Deduplicate Gold's partial aggregates by key, keeping the latest write."""
    return first_per_key(gold, schemas.GOLD_KEY_COLUMNS, [F.desc("gold_processed_ts")])


def get_unique_payments(silver: DataFrame) -> DataFrame:
    """Return the earliest Silver row per transaction, unless its amount is NaN or infinite."""
    deduplicated = first_per_key(
        silver, ["transaction_id"], ["silver_processed_ts", *schemas.POSITION_COLUMNS]
    )
    return deduplicated.filter(is_finite("amount"))


def has_merchant() -> Column:
    """Check that a row's merchant is neither null nor empty."""
    return F.col("merchant") != ""
