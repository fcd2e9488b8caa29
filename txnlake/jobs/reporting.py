"""Job that runs every standard report whose source layer exists in the lake."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnlake import schemas
from txnlake.operators.reports import REPORTS
from txnlake.schemas import DOUBLE, INT, LONG, STRING, TIMESTAMP
from txnlake.sources.lake import Lake
from txnlake.sources.layer import create_empty_df

_SUMMARY_SCHEMA = schemas.schema(
    report=STRING,
    position=INT,
    customer_id=LONG,
    minute=TIMESTAMP,
    failure_reason=STRING,
    transactions=LONG,
    revenue=DOUBLE,
    avg_value=DOUBLE,
    unique_customers=LONG,
)

# Maps report-specific column names to their names in the summary.
_SUMMARY_COLUMN_MAP = {
    "window_start": "minute",
    "total_transactions": "transactions",
    "txn_sum_of_windows": "transactions",
    "n": "transactions",
    "total_revenue": "revenue",
    "revenue_sum_of_windows": "revenue",
    "avg_transaction_value": "avg_value",
    "avg_txn_value": "avg_value",
}


def run_reports(lake: Lake) -> dict[str, DataFrame]:
    """Return each report's result by name, skipping reports whose layer does not exist yet."""
    if not lake.exists():
        raise FileNotFoundError(
            f"There is no lake at {lake.root}. Run the lake job first."
        )
    required_layers = {report.layer for report in REPORTS.values()}
    layer_dfs = {
        name: layer.read()
        for name, layer in lake.layers().items()
        if name in required_layers and layer.exists()
    }
    return {
        name: report(layer_dfs[report.layer])
        for name, report in REPORTS.items()
        if report.layer in layer_dfs
    }


def build_report_summary(lake: Lake) -> DataFrame:
    """Union all reports into one DataFrame, with rows numbered in each report's sort order."""
    summary = create_empty_df(lake.spark, _SUMMARY_SCHEMA)
    for name, df in _add_row_numbers(run_reports(lake)).items():
        renamed = df.withColumnsRenamed(_SUMMARY_COLUMN_MAP).withColumn(
            "report", F.lit(name)
        )
        summary = summary.unionByName(renamed, allowMissingColumns=True)
    return summary.select(*_SUMMARY_SCHEMA.names)


def _add_row_numbers(results: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Add a ``position`` column to each report result.

    Unpartitioned windows are safe because results are small: a top-N list, or one row per
    failure reason.
    """
    numbered = {}
    for name, df in results.items():
        sort_order = REPORTS[name].order
        position = (
            F.row_number().over(Window.orderBy(*sort_order()))
            if sort_order
            else F.lit(1)
        )
        numbered[name] = df.withColumn("position", position)
    return numbered
