"""SparkSession setup and tuning for these jobs. Every job also runs on a user-provided session."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from threading import Lock

from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

# A movement takes about 60 bytes in a shuffle, so this coalesces partitions up to about 250,000 rows.
BYTES_PER_COALESCED_PARTITION = 16 << 20

# Settings needed to read and write movements on any session; see ``with_task_settings``.
TASK_SETTINGS = {
    # A movement takes about 14 bytes in Parquet and 20 times that in a sort or a hash table.
    "spark.sql.files.maxPartitionBytes": "16m",
    # A load writes a few partitions at once; one writer per partition avoids sorting the rows first.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{BYTES_PER_COALESCED_PARTITION >> 20}m",
}

# Parquet bytes per shuffle partition: also about 250,000 movements.
BYTES_PER_PARTITION = 4 << 20
# Parquet bytes per scan task: about 500,000 movements.
BYTES_PER_SPLIT = 8 << 20
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_MIN_SCAN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
_MIN_COALESCED_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.minPartitionNum"
_TUNING_LOCK = Lock()

DEFAULT_SETTINGS = {
    **TASK_SETTINGS,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even when that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Successive loads generate the same code, but it does not fit in the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # The JVM never JIT-compiles longer methods, so such stages run faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording the Python call site of every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def local_settings(cores: int) -> dict[str, str]:
    """Return settings for local mode, where inputs are small and planning takes as long as execution."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": "4g",
        "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "512k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "512k",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
    }


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with ``local_cores`` local threads or, if omitted, on the master set by spark-submit.

    ``settings`` and any spark-submit settings override the defaults in this module.
    """
    if local_cores:
        defaults = DEFAULT_SETTINGS | local_settings(local_cores)
    else:
        # The spark-submit settings can only be read once the JVM is attached.
        SparkContext._ensure_initialized()
        defaults = {
            key: value
            for key, value in DEFAULT_SETTINGS.items()
            if not SparkConf().contains(key)
        }
    return (
        SparkSession.builder.appName("snapledger")
        .config(map={**defaults, **(settings or {})})
        .getOrCreate()
    )


def with_task_settings(spark: SparkSession) -> SparkSession:
    """Apply any ``TASK_SETTINGS`` that the user has not set, and return the session.

    Spark sizes tasks by compressed bytes, so by default a task gets up to nine million movements. There is no
    per-read option for this and DataFrames are planned lazily, so the settings remain on the session.
    """
    for key, value in TASK_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def tune_partitions(spark: SparkSession, input_bytes: int, file_count: int = 0) -> None:
    """Tune partition counts for ``input_bytes`` of movements so tasks stay small before and after a shuffle."""
    tune_scan_partitions(spark, input_bytes, file_count)
    tune_shuffle_partitions(spark, input_bytes)
    tune_coalesced_partitions(spark, input_bytes)


def tune_scan_partitions(
    spark: SparkSession, input_bytes: int, file_count: int = 0
) -> None:
    """Scale the minimum scan partition count to ``input_bytes`` of movements, unless the user has set it.

    A task keeps its whole input in memory while counting rows by content or sorting them for a write. If the session
    allows large splits, Spark creates one per core, so task memory grows with the table. Requesting more splits bounds
    it without overriding the user's maximum split size. A Parquet row group is still read by a single task.

    Spark adds an open cost per file before dividing by the partition count. That cost is included here too;
    otherwise many small files would inflate the splits of the large files in the same scan.
    """
    cores = (
        spark.conf.get("spark.sql.leafNodeDefaultParallelism", None)
        or spark.sparkContext.defaultParallelism
    )
    scan_bytes = input_bytes + file_count * _get_bytes_setting(
        spark, "spark.sql.files.openCostInBytes"
    )
    _increase_setting(
        spark,
        _MIN_SCAN_PARTITIONS_KEY,
        scan_bytes // BYTES_PER_SPLIT + 1,
        default=int(cores),
    )


def tune_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Scale the initial shuffle partition count to ``input_bytes`` of movements, unless the user has set it.

    Adaptive query execution (AQE) coalesces small partitions but never splits those of an aggregate, a window or an
    outer join, so with a fixed count task memory grows with the table until it spills.
    """
    num_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    _increase_setting(
        spark,
        _INITIAL_PARTITIONS_KEY,
        input_bytes // BYTES_PER_PARTITION + 1,
        default=int(num_partitions),
    )


def tune_coalesced_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Scale the minimum coalesced partition count to ``input_bytes`` of movements, unless the user has set it.

    AQE coalesces partitions up to the session's advisory size. If that exceeds the size in ``TASK_SETTINGS``, it
    undoes ``tune_shuffle_partitions`` and leaves as few as one partition per core. A minimum count prevents this
    without overriding the user's advisory size; Spark logs that setting as deprecated, but offers no alternative.
    """
    advisory_size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    if _get_bytes_setting(spark, advisory_size_key) > BYTES_PER_COALESCED_PARTITION:
        parallelism_first = (
            spark.conf.get(
                "spark.sql.adaptive.coalescePartitions.parallelismFirst"
            ).lower()
            == "true"
        )
        default_min = spark.sparkContext.defaultParallelism if parallelism_first else 1
        _increase_setting(
            spark,
            _MIN_COALESCED_PARTITIONS_KEY,
            input_bytes // BYTES_PER_PARTITION + 1,
            default=default_min,
        )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> tuple:
    """Run independent Spark actions concurrently in the caller's job group and return their results."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return tuple(future.result() for future in futures)


def get_parallelism(spark: SparkSession) -> int:
    """Return the partition count for a step whose small input makes Spark underestimate the work."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def _get_bytes_setting(spark: SparkSession, key: str) -> int:
    return getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes(spark.conf.get(key))


def _increase_setting(
    spark: SparkSession, key: str, min_value: int, default: int
) -> None:
    """Increase a setting unless the user set it. Never lowers it, as earlier DataFrames may not be planned yet."""
    # Records the last value set here, to distinguish it from a value set by the user.
    tracking_key = f"snapledger.raised.{key}"
    with _TUNING_LOCK:
        current = spark.conf.get(key, None)
        is_user_set = current not in (None, spark.conf.get(tracking_key, None))
        if not is_user_set and min_value > int(current or default):
            for name in (key, tracking_key):
                spark.conf.set(name, min_value)
