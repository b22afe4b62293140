"""SparkSession defaults and library-specific configuration."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_GROUP_ROWS = "spark.gradeworks.maxGroupRows"
MAX_BROADCAST_BYTES = "spark.gradeworks.maxBroadcastBytes"

# Static configs that cannot be changed after the session starts.
_STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression slows query planning for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each job runs in its own application, so its stages and micro-batches can share compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}
# Runtime defaults; values passed to spark-submit take precedence.
_SQL_DEFAULTS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Pupil rows expand about 40x when read from Parquet, so keep input splits small.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "512k",
}


def build_session(
    app_name: str = "gradeworks", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's default configs and any ``overrides``.

    The master, memory and number of shuffle partitions are left to ``spark-submit``.
    """
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**_STARTUP_DEFAULTS, **(overrides or {})})
        .getOrCreate()
    )
    set_if_unset(spark, _SQL_DEFAULTS)
    return spark


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` to config keys that are not already set on the session."""
    applied_keys = set_if_unset(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def set_if_unset(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply ``defaults`` to config keys that are not already set on the session, and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently and return their results, so stragglers do not leave the cluster idle.

    Waits for all steps to finish, then raises the first failure in argument order, if any.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum rows per group for a single task; larger groups are split across tasks."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "50000"))


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold for a lookup table's measured size, in bytes."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(64 * 1024 * 1024)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, which caps how many tasks a group can be split across."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
