"""Row counts and revenue totals for a lake's layers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlake.scaling.frames import union_with_label
from txnlake.session import default_settings
from txnlake.sources.lake import Lake
from txnlake.sources.layer import Layer

MAIN_LAYERS = ("bronze", "quarantine", "silver", "gold")

# Only the DataSource V2 Parquet reader can push a count down to the file footers.
_AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.sources.useV1SourceList": "avro,csv,json,kafka,orc,text",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def count_rows_by_date(lake: Lake) -> DataFrame:
    """Return the row count per main layer and date, with revenue where applicable."""
    layers = lake.layers()
    return (
        union_with_label(
            "layer",
            {name: _select_date_and_revenue(layers[name]) for name in MAIN_LAYERS},
        )
        .groupBy("layer", F.col("date").alias("layer_date"))
        .agg(F.count("*").alias("row_count"), F.sum("revenue").alias("revenue"))
    )


def count_rows_by_layer(lake: Lake) -> dict[str, int]:
    """Return the row count of each main layer from Parquet footer metadata."""
    layers = lake.layers()
    with default_settings(lake.spark, _AGGREGATE_PUSHDOWN_CONF):
        counts = {name: layers[name].read().groupBy().count() for name in MAIN_LAYERS}
        totals = dict(
            union_with_label("layer", counts).select("layer", "count").collect()
        )
    # A pushed-down count returns null for an empty layer.
    return {name: totals[name] or 0 for name in MAIN_LAYERS}


def compare_copies(lake: Lake) -> DataFrame:
    """Compare daily row counts and revenue of the folder and table copies of Silver and Gold."""
    layers = lake.layers()

    def union_copies(name: str) -> DataFrame:
        copies = {"folder": layers[name], "table": layers[f"{name}_table"]}
        return union_with_label(
            "copy",
            {copy: _select_date_and_revenue(layer) for copy, layer in copies.items()},
        )

    copy_filters = {copy: F.col("copy") == copy for copy in ("folder", "table")}
    return (
        union_with_label(
            "layer", {name: union_copies(name) for name in ("silver", "gold")}
        )
        .groupBy("layer", F.col("date").alias("partition_date"))
        .agg(
            *[
                F.count_if(condition).alias(f"{copy}_rows")
                for copy, condition in copy_filters.items()
            ],
            *[
                F.sum(F.when(condition, F.col("revenue"))).alias(f"{copy}_revenue")
                for copy, condition in copy_filters.items()
            ],
        )
    )


def _select_date_and_revenue(layer: Layer) -> DataFrame:
    """Select date and revenue. Revenue is null upstream of Silver, where amounts are unvalidated."""
    columns = layer.schema.names
    if "total_revenue" in columns:
        date_col = F.col("window_date")
        revenue_col = F.col("total_revenue")
    elif "silver_processed_ts" in columns:
        date_col = F.col("event_date")
        revenue_col = F.col("amount")
    else:
        date_col = F.col("event_date")
        revenue_col = F.lit(None).cast("double")
    return layer.read().select(date_col.alias("date"), revenue_col.alias("revenue"))
