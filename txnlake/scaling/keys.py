"""Top-N selection and joins on potentially skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

# Maximum number of rows to broadcast, assuming a few fixed-width columns.
BROADCAST_ROWS = 1_000_000

# Salt up to this many of the largest keys, so no remaining key holds over 1/10,000 of the rows.
_MAX_SALTED_KEYS = 10_000
_ROWS_PER_SALT_BUCKET = 500
_MAX_SALT_BUCKETS = 8192

# Maximum number of values in an IN filter, and maximum bytes per value.
_LISTED_KEYS, _LISTED_BYTES = 2000, 200
_TOO_LONG_MARKER = "too long"


def top_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key sorted by ``order_by``, with a 1-based ``position``.

    Spark plans a limit on ``row_number`` as a group limit on both sides of the shuffle. Each
    task shuffles at most ``n`` rows per key, so a hot key never overloads a single partition.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("position", position).filter(F.col("position") <= n)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key sorted by ``order_by``, limiting rows before the shuffle."""
    return top_per_key(rows, keys, order_by, 1).drop("position")


def join_hot(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to ``lookup``, which has few rows per key.

    Adaptive query execution (AQE) broadcasts ``lookup`` if it is small at runtime, and otherwise
    splits the skewed partitions of ``rows``. It skips the split when the join shares partitioning
    with an upstream or downstream aggregate, which is typical when joining totals back to their
    source. Adding a key hash to the join keys gives the join its own partitioning.
    """
    left, right = _with_key_hash(rows, lookup, keys)
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[Column | str],
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, explicitly salting the hot keys of ``rows``.

    Each row's salt is derived from ``salt_cols``, and ``lookup`` rows are replicated once per
    salt bucket of their key. ``sizes`` holds the exact or estimated row ``count`` per key and
    only affects the salting. If it is omitted, ``rows`` are counted and therefore read twice.
    """
    sizes = rows.select(*keys, F.lit(1).alias("count")) if sizes is None else sizes
    num_buckets = F.least(
        F.ceil(F.col("count") / _ROWS_PER_SALT_BUCKET), F.lit(_MAX_SALT_BUCKETS)
    )
    hot_keys_df = F.broadcast(
        _with_key_hash(rows, sizes, keys)[1]
        .groupBy("_key_hash")
        .agg(F.sum("count").alias("count"))
        .filter(F.col("count") > _ROWS_PER_SALT_BUCKET)
        .orderBy(F.desc("count"), "_key_hash")
        .limit(_MAX_SALTED_KEYS)
        .select("_key_hash", num_buckets.alias("_slices"))
    )
    left, right = (
        df.join(hot_keys_df, "_key_hash", "left")
        .fillna({"_slices": 1})
        .drop("_key_hash")
        for df in _with_key_hash(rows, lookup, keys)
    )
    left = left.withColumn("_salt", F.pmod(F.xxhash64(*salt_cols), "_slices")).drop(
        "_slices"
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_slices") - 1))
    right = right.withColumn("_salt", all_salts).drop("_slices")
    return left.join(right, [*keys, "_salt"], how).drop("_salt")


def semi_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``other``, using a null-safe semi join."""
    return _null_safe_join(rows, other, keys, "left_semi")


def without_keys_in(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key does not exist in ``other``, using a null-safe anti join."""
    return _null_safe_join(rows, other, keys, "left_anti")


def anti_join_deduplicated(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Anti join like :func:`without_keys_in`, for rows just deduplicated on a non-null ``key``.

    Deduplication removes the skew, so the join can reuse the partitioning of both sides. An
    outer join is used because Spark would push an anti join down below the deduplication.
    """
    known_keys_df = other.select(key).distinct().withColumn("_known", F.lit(True))
    return (
        df.join(known_keys_df, key, "left")
        .filter(F.isnull("_known"))
        .select(*df.columns)
    )


def prefilter_by_key_hash(
    df: DataFrame, probe: DataFrame, key: str, probe_count: int
) -> DataFrame:
    """Drop rows of ``df`` that cannot match ``probe``, if this is possible without a shuffle.

    Only the key hashes of a small probe are broadcast, so key length does not affect the size.
    """
    if probe_count > BROADCAST_ROWS:
        return df
    hashed_df, hashed_probe_df = _with_key_hash(df, probe, [key])
    probe_hashes = F.broadcast(hashed_probe_df.select("_key_hash"))
    return hashed_df.join(probe_hashes, "_key_hash", "left_semi").drop("_key_hash")


def prune_by_key_values(df: DataFrame, probe: DataFrame, key: str) -> DataFrame:
    """Filter ``df`` to the ``key`` values in ``probe`` using an IN predicate.

    Unlike a join, the predicate is pushed down to the Parquet reader, which skips files and pages
    that cannot match. Returns ``df`` unfiltered if there are too many values or any is too long.
    """
    is_timestamp = df.schema[key].dataType == TimestampType()
    text = (F.unix_micros(key) if is_timestamp else F.col(key)).cast("string")
    hex_key = F.when(F.octet_length(text) > _LISTED_BYTES, _TOO_LONG_MARKER).otherwise(
        F.hex(text)
    )
    values = [
        value for (value,) in probe.select(hex_key).distinct().take(_LISTED_KEYS + 1)
    ]
    if len(values) > _LISTED_KEYS or _TOO_LONG_MARKER in values:
        return df
    sql_type = "bigint" if is_timestamp else df.schema[key].dataType.simpleString()
    literals = [
        f"CAST(string(X'{value}') AS {sql_type})"
        for value in values
        if value is not None
    ]
    literals = (
        [f"timestamp_micros({micros})" for micros in literals]
        if is_timestamp
        else literals
    )
    in_predicate = (
        F.expr(f"`{key}` IN ({', '.join(literals)})") if literals else F.lit(False)
    )
    return df.filter(in_predicate | F.isnull(key) if None in values else in_predicate)


def broadcast_if_small(
    lookup: DataFrame, max_row_count: float | None = None
) -> DataFrame:
    """Add a broadcast hint to a narrow ``lookup`` if it has few enough rows.

    Deciding up front avoids the shuffle write that the large side would finish before AQE switches
    to a broadcast join. Rows are counted unless a known upper bound is given in ``max_row_count``.
    """
    row_count = lookup.count() if max_row_count is None else max_row_count
    return F.broadcast(lookup) if row_count <= BROADCAST_ROWS else lookup


def _null_safe_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    left, right = _with_key_hash(rows, other.select(*keys).distinct(), keys)
    right = right.toDF(*[f"_other_{key}" for key in keys], "_other_hash")
    conditions = [
        "_key_hash = _other_hash",
        *[f"`{key}` <=> `_other_{key}`" for key in keys],
    ]
    return left.join(right, F.expr(" AND ".join(conditions)), how).drop("_key_hash")


def _with_key_hash(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> list[DataFrame]:
    """Add ``_key_hash`` to both DataFrames.

    Equal keys must have equal hashes, so keys are cast to the same type and collated strings
    are excluded.
    """
    key_types = {key: rows.schema[key].dataType for key in keys}
    hash_keys = [key for key in keys if "collate" not in key_types[key].simpleString()]
    key_hash = F.xxhash64(
        F.lit(0), *[F.col(key).try_cast(key_types[key]) for key in hash_keys]
    )
    return [df.withColumn("_key_hash", key_hash) for df in (rows, other)]
