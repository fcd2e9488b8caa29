"""Memoization for column expressions that are expensive to build."""

from collections.abc import Callable, Hashable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext

Built = TypeVar("Built")


def built_once(build: Callable[..., Built]) -> Callable[..., Built]:
    """Memoize the columns that ``build`` returns, per Spark context.

    Each step in building an expression is a round trip to the JVM. For a payload parser these add
    up to about a second, which a stream would otherwise spend on every micro-batch.
    """

    @lru_cache(maxsize=16)
    def build_for_context(context: SparkContext, *args: Hashable) -> Built:
        return build(*args)

    @wraps(build)
    def wrapper(*args: Hashable) -> Built:
        return build_for_context(SparkContext.getOrCreate(), *args)

    return wrapper
