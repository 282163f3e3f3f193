"""Spark session setup and helpers for running independent jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import wraps
from inspect import signature
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
# Runtime settings that can be changed on an active session.
_SQL_SETTINGS = {
    # Stop adaptive query execution from rendering every column of a wide plan again at each stage.
    "spark.sql.ui.explainMode": "simple",
    # The codegen cache key includes the class name, so keep names stable across stages.
    "spark.sql.codegen.useIdInClassName": "false",
    # With 177 columns, a batch of the default size no longer fits in the CPU cache.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Rows reach the writer clustered by partition, so tasks can skip the sort. Sized for two 12-month windows.
    "spark.sql.maxConcurrentOutputFileWriters": "25",
    # Listing a table's monthly partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # By default, the listing job runs one task per folder, up to 10,000 tasks.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
}
# Wide rows expand 12x off-heap after they reach Arrow. Other workloads perform better with larger batches.
_JOB_SETTINGS = _SQL_SETTINGS | {"spark.sql.execution.arrow.maxBytesPerBatch": "3m"}
_SETTINGS = _SQL_SETTINGS | {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A build generates several hundred classes; the default cache size would cause repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The codegen cache is also keyed by class loader.
    "spark.sql.artifact.isolation.enabled": "false",
    # Rows are exploded into months after the last shuffle, so even a small partition justifies its own task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Favor throughput over short GC pauses, and leave room for generated code. Clusters set their own JVM options.
_LOCAL_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m"
)

# Maps each session to its active job count and the config keys set for those jobs.
_tuned_sessions: dict[SparkSession, tuple[int, list[str]]] = {}
_tuned_sessions_lock = Lock()


def _is_local_master(master: str) -> bool:
    return master.partition("[")[0] == "local"


def start_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Return a session tuned for these jobs. The tuning does not affect their results."""
    builder = SparkSession.builder.appName("rosterflow").config(map=_SETTINGS)
    if master:
        builder = builder.master(master)
        if _is_local_master(master):
            builder = builder.config(
                "spark.driver.extraJavaOptions", _LOCAL_JVM_OPTIONS
            )
            # In local mode, listing a table's folders directly is faster than launching a listing job.
            builder = builder.config(
                "spark.sql.sources.parallelPartitionDiscovery.threshold", "2000"
            )
    spark = builder.config(map=settings or {}).getOrCreate()
    if is_local(spark) and not spark.sparkContext.getConf().contains(
        _SHUFFLE_PARTITIONS
    ):
        spark.conf.set(_SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    return spark


@contextmanager
def _job_settings(spark: SparkSession) -> Iterator[None]:
    with _tuned_sessions_lock:
        active_jobs, applied_keys = _tuned_sessions.get(spark) or (
            0,
            [key for key in _JOB_SETTINGS if spark.conf.get(key, None) is None],
        )
        if not active_jobs:
            for key in applied_keys:
                spark.conf.set(key, _JOB_SETTINGS[key])
        _tuned_sessions[spark] = active_jobs + 1, applied_keys
    try:
        yield
    finally:
        with _tuned_sessions_lock:
            active_jobs, applied_keys = _tuned_sessions.pop(spark)
            if active_jobs > 1:
                _tuned_sessions[spark] = active_jobs - 1, applied_keys
            else:
                for key in applied_keys:
                    spark.conf.unset(key)


def tuned[T](job: Callable[..., T]) -> Callable[..., T]:
    """Decorate a job to apply the wide-table settings in sessions not created by :func:`start_session`.

    Settings the user has already set are preserved; the rest are unset when the last decorated job finishes. The job's
    first argument must be the session or an object with a ``spark`` attribute.
    """
    first_param = next(iter(signature(job).parameters))

    @wraps(job)
    def wrapper(*args, **kwargs):
        first_arg = args[0] if args else kwargs[first_param]
        with _job_settings(getattr(first_arg, "spark", first_arg)):
            return job(*args, **kwargs)

    return wrapper


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, in a single process."""
    return _is_local_master(spark.sparkContext.master)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS))


def run_concurrently[T](
    spark: SparkSession, jobs: Iterable[Callable[[], T]]
) -> list[T]:
    """Submit jobs from separate threads so that their stages overlap, and return their results in order.

    All jobs finish before any error is raised, so none is left writing in the background.
    """
    jobs = list(jobs)
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def once[T](method: Callable[..., T]) -> Callable[..., T]:
    """Memoize a method per instance and arguments. Concurrent callers block until the first call completes."""

    @wraps(method)
    def memoized(self, *args):
        lock, result = (
            vars(self).setdefault("_once", {}).setdefault((method, args), (Lock(), []))
        )
        with lock:
            if not result:
                result.append(method(self, *args))
        return result[0]

    return memoized
