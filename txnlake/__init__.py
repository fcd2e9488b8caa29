"""A Spark lakehouse for payment events: ingestion, validation, maintenance and analytics."""

__version__ = "0.1.0"
