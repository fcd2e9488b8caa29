"""Directory layout of the data lake."""

import hashlib
from collections.abc import Sequence
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession

from txnlake import schemas
from txnlake.operators.added_fields import AddedField, build_added_schema
from txnlake.sources import files
from txnlake.sources.layer import Layer

# Layer names in dependency order, upstream first.
ALL_LAYERS = (
    "bronze",
    "quarantine",
    "silver",
    "silver_table",
    "gold",
    "gold_table",
    "snapshot",
)

_ADDED_FIELDS_FILE = "_added_fields.json"


class Lake:
    """The data lake layers stored under ``root``.

    Silver and Gold are stored twice: as Parquet directories that any engine can read, and as
    catalog tables in ``table_format`` (``delta`` requires its connector). The tables are named
    ``<table_prefix>silver_transactions`` and ``<table_prefix>gold_metrics``. The prefix may include
    a database, as in ``"payments."``; by default it is unique to the lake's path.

    Silver has an extra column for each of ``added_fields``. ``recovered`` tracks late messages
    that were backfilled into Silver, so that they are retained when their batch is reprocessed.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        table_format: str = "parquet",
        table_prefix: str | None = None,
    ):
        self.spark = spark
        self.root = root = files.qualify_path(spark, root)
        if table_prefix is None:
            table_prefix = f"lake_{hashlib.sha256(root.encode()).hexdigest()[:12]}_"

        def build_table_layer(name, schema, partition_by):
            path = f"{root}/tables/{name}"
            return Layer(
                spark, path, schema, partition_by, table_format, table_prefix + name
            )

        self.bronze = Layer(
            spark, f"{root}/bronze/transactions", schemas.BRONZE, "event_date"
        )
        self.quarantine = Layer(
            spark, f"{root}/quarantine/transactions", schemas.QUARANTINE
        )
        self.silver = Layer(
            spark, f"{root}/silver/transactions", schemas.SILVER, "event_date"
        )
        self.silver_table = build_table_layer(
            "silver_transactions", schemas.SILVER, "event_date"
        )
        self.gold = Layer(spark, f"{root}/gold/metrics", schemas.GOLD, "window_date")
        self.gold_table = build_table_layer("gold_metrics", schemas.GOLD, "window_date")
        self.snapshot = Layer(spark, f"{root}/gold/snapshot", schemas.SNAPSHOT)
        self.recovered = Layer(spark, f"{root}/silver/recovered", schemas.RECOVERED)
        metadata = files.read_note(spark, f"{root}/{_ADDED_FIELDS_FILE}") or {
            "fields": []
        }
        self._widen([AddedField(**field) for field in metadata["fields"]])

    def carry(self, fields: Sequence[AddedField]) -> None:
        """Add ``fields`` to the Silver schema. The new columns are null for existing rows."""
        self._widen(
            [
                *self.added_fields,
                *(field for field in fields if field not in self.added_fields),
            ]
        )
        metadata = {"fields": [asdict(field) for field in self.added_fields]}
        files.write_note(self.spark, f"{self.root}/{_ADDED_FIELDS_FILE}", metadata)

    def layers(self) -> dict[str, Layer]:
        """Return all layers, keyed by name."""
        return {name: getattr(self, name) for name in ALL_LAYERS}

    def require(self, name: str) -> DataFrame:
        """Read a layer, raising if it is missing so that a mistyped path does not read as empty."""
        layer = self.layers()[name]
        if not layer.exists():
            raise FileNotFoundError(f"There is no {name} layer at {layer.path}.")
        return layer.read()

    def copies(self, name: str) -> list[Layer]:
        """Return the ``silver`` or ``gold`` Parquet layer, plus its catalog table if it exists."""
        table = self.layers()[f"{name}_table"]
        return [self.layers()[name], *([table] if table.exists() else [])]

    def exists(self) -> bool:
        """Return whether the lake's root directory exists."""
        return files.exists(self.spark, self.root)

    def _widen(self, fields: list[AddedField]) -> None:
        silver_schema = schemas.schema(schemas.SILVER, build_added_schema(fields))
        self.added_fields = fields
        self.silver = replace(self.silver, schema=silver_schema)
        self.silver_table = replace(self.silver_table, schema=silver_schema)
