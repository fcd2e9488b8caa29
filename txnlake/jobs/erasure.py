"""Jobs that erase customer data from a lake, including raw payloads."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake.scaling.frames import run_concurrently, union_with_label
from txnlake.scaling.keys import broadcast_if_small, join_hot
from txnlake.sources.lake import Lake
from txnlake.sources.layer import Layer
from txnlake.sources.workspace import materialize


def erase_customers(lake: Lake, customers: DataFrame) -> DataFrame:
    """Delete all rows for ``customers`` (``customer_id``) from the stored layers of ``lake``.

    A row belongs to a customer if its customer ID or message key matches their ID. Only affected
    dates are rewritten, and the job is idempotent. Returns ``rows_before``, ``rows_after`` (read
    back from storage) and ``customers_erased`` for each ``layer`` and ``layer_date``. Stop the
    lake job first.
    """
    layers = {
        name: layer
        for name, layer in lake.layers().items()
        if layer is not lake.snapshot
    }
    customer_ids = materialize(
        customers.select(F.col("customer_id").cast("long")).dropna().distinct()
    )
    reports = run_concurrently(
        lake.spark,
        *[partial(erase_from, layer, customer_ids) for layer in layers.values()]
    )
    return union_with_label("layer", dict(zip(layers, reports))).select(
        "layer", *reports[0].columns
    )


def erase_from(layer: Layer, customers: DataFrame) -> DataFrame:
    """Erase ``customers`` from a single layer. See :func:`erase_customers`.

    ``customers`` must be deduplicated and is read multiple times.
    """
    ids_to_erase = broadcast_if_small(
        customers.select(F.col("customer_id").alias("_owner"))
    )
    date_col = F.col(layer.partition_by or "event_date").alias("layer_date")
    id_cols = _customer_id_columns(layer)

    def drop_customer_rows(df: DataFrame) -> DataFrame:
        for id_col in id_cols:
            df = join_hot(
                df.withColumn("_owner", id_col), ids_to_erase, ["_owner"], "left_anti"
            )
        return df.select(*layer.schema.names)

    def count_by_date(alias: str) -> DataFrame:
        return layer.read().groupBy(date_col).agg(F.count("*").alias(alias))

    candidate_ids = layer.read().select(
        date_col, F.explode(F.array(*id_cols)).alias("_owner")
    )
    matched_ids = join_hot(
        candidate_ids, ids_to_erase, ["_owner"], "left_semi"
    ).distinct()
    customer_counts = matched_ids.groupBy("layer_date").count()
    counts_before = materialize(
        count_by_date("rows_before").join(customer_counts, "layer_date", "left")
    )
    affected_dates = counts_before.dropna().select(F.col("layer_date").cast("string"))
    dates = [day for (day,) in affected_dates.collect()]
    if dates and layer.partition_by:
        layer.overwrite_partitions(
            drop_customer_rows(layer.read_partitions(dates)), may_be_empty=dates
        )
    elif dates:
        layer.overwrite(materialize(drop_customer_rows(layer.read())))

    return materialize(
        counts_before.join(count_by_date("rows_after"), "layer_date", "left").select(
            "layer_date",
            "rows_before",
            F.zeroifnull("rows_after").alias("rows_after"),
            F.zeroifnull("count").alias("customers_erased"),
        )
    )


def _customer_id_columns(layer: Layer) -> list[Column]:
    """Return the columns that identify a row's customer, ignoring non-canonical keys like ``007``."""
    if "kafka_key" not in layer.schema.names:
        return [F.col("customer_id")]
    numeric_key = F.col("kafka_key").try_cast("long")
    return [
        F.col("customer_id"),
        F.when(numeric_key.cast("string") == F.col("kafka_key"), numeric_key),
    ]
