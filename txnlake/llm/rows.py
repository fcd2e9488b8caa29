"""Column and join helpers for document processing, using only built-in DataFrame functions."""

from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake.scaling.keys import join_salted

# Broadcast threshold for narrow rows. Executors need most of their memory for document text.
BROADCAST_ROWS = 100_000


def text_or_empty(text_col: str = "text") -> Column:
    """Cast ``text_col`` to a string, replacing null with "" and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(text_col).cast("string"), F.lit("")))


def document_key() -> Column:
    """Build a composite key that handles null or reused ids. Duplicate rows share a key."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if a nested lambda reuses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def join_results(
    df: DataFrame, key: Column, results: DataFrame, n_entries: int | None = None
) -> DataFrame:
    """Left join ``df`` with ``results``, which must have at most one row per ``key``.

    ``n_entries`` is the number of short values or array elements in ``results``. If it is known to
    be small, ``results`` is broadcast to avoid shuffling the text.
    """
    key_col = f"key_{uuid4().hex}"
    results = results.withColumnRenamed("key", key_col)
    if n_entries is not None and n_entries <= BROADCAST_ROWS:
        results = F.broadcast(results)
    result_columns = [column for column in results.columns if column != key_col]
    return (
        df.withColumn(key_col, key)
        .drop(*result_columns)
        .join(results, key_col, "left")
        .drop(key_col)
    )


def broadcast_or_salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[Column | str],
    how: str = "inner",
    sizes: DataFrame | None = None,
    entries: int | None = None,
) -> DataFrame:
    """Join a narrow, materialized ``lookup`` table on keys that may be skewed.

    Uses a broadcast join if the table is small and a salted join otherwise. Its size is its row
    count, or the number of ``entries`` if it holds arrays.
    """
    if (lookup.count() if entries is None else entries) <= BROADCAST_ROWS:
        return df.join(F.broadcast(lookup), list(keys), how)
    return join_salted(df, lookup, keys, salt_by, how, sizes)
