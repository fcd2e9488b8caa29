"""Ordered validation rules."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_failed_rule(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first rule whose failure condition is true, or null if all pass."""
    return F.coalesce(
        *[F.when(condition, F.lit(name)) for name, condition in rules.items()]
    )
