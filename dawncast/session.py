"""Spark session configuration, and helpers for fault-tolerant caching and checkpointing of intermediate results."""

import gc
import os
import pickle
import sys
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from functools import cache
from typing import Any

from pyspark import RDD, StorageLevel, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_REQUIRE_ALL_CLUSTER_KEYS_CONF = "spark.sql.requireAllClusterKeysForCoPartition"

# Maps (session, config key) to the original value, with one entry per active override.
_conf_overrides: dict[tuple[SparkSession, str], list[str]] = {}
_conf_overrides_lock = threading.Lock()

PARQUET_OPTIONS = {"compression": "zstd"}

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Each running task holds several off-heap copies of its Arrow batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(12 << 20),
    # A single forecast plan generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Local mode uses small memory pages and a throughput-oriented GC, since many short tasks share one heap.
LOCAL_DEFAULTS = {
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn1g -XX:ReservedCodeCacheSize=512m"
    + (" -XX:+UseTransparentHugePages" if sys.platform == "linux" else ""),
    "spark.buffer.pageSize": "4m",
    # Loopback TCP adds tens of milliseconds of latency to every short Python task.
    "spark.python.unix.domain.socket.enabled": str(sys.platform == "linux").lower(),
    "spark.sql.shuffle.partitions": str(os.cpu_count()),
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to ``spark-submit``."""
    defaults = SESSION_DEFAULTS | (
        LOCAL_DEFAULTS if master and master.startswith("local") else {}
    )
    builder = SparkSession.builder.appName("dawncast").config(
        map=defaults | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def executor_count(spark: SparkSession) -> int:
    """Return the number of running executors. Spark also lists the driver, which is excluded unless it runs alone."""
    return max(
        len(spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()) - 1, 1
    )


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


@cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary directory that is deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="dawncast-", ignore_cleanup_errors=True)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting it on the Spark context if needed.

    On a cluster, ``spark.checkpoint.dir`` must point to shared storage that survives executor loss. Local mode falls
    back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not sc.getCheckpointDir():
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_CONF} to a folder on storage that all executors share."
            )
        sc.setCheckpointDir(configured_dir or _get_process_temp_dir().name)
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/dawncast-{uuid.uuid4().hex}"


@contextmanager
def _override_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config. Contexts may overlap across threads; the last to exit restores it."""
    with _conf_overrides_lock:
        restore_stack = _conf_overrides.setdefault((spark, key), [])
        restore_stack.append(restore_stack[0] if restore_stack else spark.conf.get(key))
        spark.conf.set(key, value)
    try:
        yield
    finally:
        with _conf_overrides_lock:
            original_value = restore_stack.pop()
            if not restore_stack:
                del _conf_overrides[spark, key]
                spark.conf.set(key, original_value)


def enable_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files after each action in this context. They otherwise accumulate until garbage collection."""
    return _override_conf(spark, _SHUFFLE_CLEANUP_CONF, "true")


def enable_copartitioned_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Let joins skip the shuffle when both sides are co-partitioned on a subset of the join keys, such as the series.

    Spark otherwise shuffles both sides on all join keys to guard against skew. Partitioning by series is safe because
    the calendar bounds the number of rows per series.
    """
    return _override_conf(spark, _REQUIRE_ALL_CLUSTER_KEYS_CONF, "false")


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, so the result survives executor loss.

    Checkpointing truncates the lineage, so upstream shuffle files are no longer needed and are deleted immediately.
    """
    get_checkpoint_dir(rows.sparkSession)
    with enable_shuffle_cleanup(rows.sparkSession):
        return rows.select("*").checkpoint()


@contextmanager
def spooled(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage ``rows`` as Parquet for reuse across actions, in a scratch directory that is deleted on exit.

    Unlike :func:`cached`, this stores the data compressed and retains no upstream shuffle files. Any derived results
    must be written or collected inside the ``with`` block.
    """
    spark = rows.sparkSession
    scratch_dir = new_scratch_path(spark)
    try:
        with enable_shuffle_cleanup(spark):
            rows.write.options(**PARQUET_OPTIONS).parquet(scratch_dir)
        yield spark.read.schema(rows.schema).parquet(scratch_dir)
    finally:
        file_system, path = resolve_hadoop_path(spark, scratch_dir)
        file_system.delete(path, True)


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[[], T]
) -> Callable[[], T]:
    """Return a getter for use in tasks that calls ``factory`` once per Python worker and caches the result.

    ``factory`` is broadcast with its closure. A worker releases the result when it moves on to unrelated tasks.
    """
    broadcast = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(factory)})

    def get_or_create() -> T:
        worker_cache = broadcast.value
        if "result" not in worker_cache:
            worker_factory = pickle.loads(worker_cache["recipe"])
            _freeze_loaded_objects()
            worker_cache["result"] = worker_factory()
        return worker_cache["result"]

    return get_or_create


def _freeze_loaded_objects() -> None:
    """Exclude loaded libraries from the full garbage collection that a worker runs after every task.

    Scanning them takes longer than a short task. Previously frozen objects are collected first to avoid a memory leak.
    """
    gc.unfreeze()
    gc.collect()
    gc.freeze()


def run_concurrently[T](
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def ensure_min_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition ``rows`` if its partitions would use at most half of the cores; otherwise return it unchanged.

    Text compresses so well that a single small file, as in a typical micro-batch, can take minutes to parse.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(n_cores)
        if 2 * rows.rdd.getNumPartitions() <= n_cores
        else rows
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within this context. Lineage is preserved, so partitions lost with an executor are recomputed."""
    if rows.storageLevel.useMemory or rows.storageLevel.useDisk:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


class RollingCheckpoint:
    """Checkpoint the latest state of an iterative computation to shared storage.

    The state is also persisted on executor disks to reduce network I/O and heap usage. Saving a new state, or exiting
    the ``with`` block, deletes this object's previous checkpoint. No executor copy is kept while both checkpoints
    exist, so disk usage never exceeds twice the state size.
    """

    def __init__(self, spark: SparkSession) -> None:
        get_checkpoint_dir(spark)
        self._spark = spark
        self._saved: RDD | None = None

    def __enter__(self) -> "RollingCheckpoint":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._discard()

    def save(self, state: RDD) -> RDD:
        """Checkpoint ``state`` and return it with its lineage truncated."""
        if self._saved is not None:
            self._saved.unpersist(blocking=True)
        state.checkpoint()
        # Any job triggers the checkpoint write on completion. Use zero partitions to avoid computing the state twice.
        self._spark.sparkContext.runJob(state, lambda _: (), [])
        self._discard()
        self._saved = state.persist(StorageLevel.DISK_ONLY)
        # Count in the JVM to populate the disk cache without passing the records through Python again.
        state._jrdd.count()
        return state

    def _discard(self) -> None:
        if self._saved is None:
            return
        previous_state, self._saved = self._saved.unpersist(), None
        file_system, path = resolve_hadoop_path(
            self._spark, previous_state.getCheckpointFile()
        )
        file_system.delete(path, True)
