"""SparkSession creation and default settings for the jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import RLock

from pyspark.sql import SparkSession

# Read at application startup. Override them with the ``settings`` of :func:`build_session`.
_LAUNCH_DEFAULTS = {
    # The jobs handle payment data, so the web UI is disabled by default.
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column triples plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A micro-batch generates more classes than the default 100, so the next would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Applied only if not already set by the launcher or the caller.
_SQL_DEFAULTS = {
    # Results do not depend on the session time zone; it only affects how timestamps are displayed.
    "spark.sql.session.timeZone": "UTC",
    # Unlike the legacy INT96 encoding, this one has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Settings that each table format's connector requires at application startup.
TABLE_FORMAT_SETTINGS = {
    "delta": {
        "spark.sql.extensions": "io.delta.sql.DeltaSparkSessionExtension",
        "spark.sql.catalog.spark_catalog": "org.apache.spark.sql.delta.catalog.DeltaCatalog",
    }
}

_settings_override_lock = RLock()


def build_session(
    app_name: str = "txnlake",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Build a SparkSession. On a cluster, the launcher sets resources and shuffle partitions."""
    builder = SparkSession.builder.appName(app_name)
    builder = builder.config(map={**_LAUNCH_DEFAULTS, **(settings or {})})
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_missing_settings(spark, _SQL_DEFAULTS | local_defaults(spark))
    return spark


def local_defaults(spark: SparkSession) -> dict[str, str]:
    """Return local-mode defaults: one shuffle partition per core instead of Spark's 200."""
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        return {}
    return {"spark.sql.shuffle.partitions": str(sc.defaultParallelism)}


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` not already set. Holds a lock, so keep the block short."""
    with _settings_override_lock:
        applied_keys = apply_missing_settings(spark, settings)
        try:
            yield
        finally:
            for key in applied_keys:
                spark.conf.unset(key)


def apply_missing_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    """Apply any ``settings`` not already set on the session and return their keys."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys
