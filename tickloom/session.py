"""Spark session setup and the shared directory for checkpoints and intermediate tables."""

import atexit
import math
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial, reduce
from urllib.parse import urlparse

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

from tickloom.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 64 << 20
# Every pass scans the whole input, so cap the pass count and let each pass get larger instead.
MAX_PASSES = 4

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this encoding has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Broadcast based on runtime statistics only; size estimates from compressed files are far too low.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Checkpoints are written and read with this serializer; Java serialization is slower.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    # Without this, checkpoints would accumulate for the lifetime of a streaming query.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One micro-batch generates more classes than the default cache holds, which would force recompiling them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_scratch_dir: ContextVar[str | None] = ContextVar("scratch", default=None)
# Per session: the number of active ``brief_shuffles`` contexts and the original config value to restore.
_conf_overrides: dict[SparkSession, tuple[int, str]] = {}
_conf_overrides_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. Results do not depend on the session's config or time zone."""
    builder = SparkSession.builder.appName("tickloom").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def _is_local(sc: SparkContext) -> bool:
    return sc.master.startswith("local")


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it gets a temporary folder until Python exits.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if (
            not current_dir
            or urlparse(configured_dir).path.rstrip("/") + "/" not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not _is_local(sc):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        temp_dir = tempfile.mkdtemp(prefix="tickloom-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_working_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the active ``scratch_space``, or under the shared directory if there is none."""
    return f"{_scratch_dir.get() or get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Redirect checkpoints and working directories to a temporary directory that is deleted on exit.

    They cannot be read afterwards. Checkpoints are written as Parquet, which is much smaller than Spark's format.
    """
    folder = Folder(spark, new_working_dir(spark, "scratch"))
    token = _scratch_dir.set(folder.path)
    try:
        yield
    finally:
        _scratch_dir.reset(token)
        folder.remove()


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each action ends, instead of waiting for garbage collection.

    The setting is session-wide until the last such context exits. Streams started meanwhile keep it permanently.
    """
    with _conf_overrides_lock:
        ref_count, original_value = _conf_overrides.get(spark) or (
            0,
            spark.conf.get(SHUFFLE_CLEANUP_SETTING),
        )
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
        _conf_overrides[spark] = ref_count + 1, original_value
    try:
        yield
    finally:
        with _conf_overrides_lock:
            ref_count, original_value = _conf_overrides.pop(spark)
            if ref_count > 1:
                _conf_overrides[spark] = ref_count - 1, original_value
            else:
                spark.conf.set(SHUFFLE_CLEANUP_SETTING, original_value)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared directory, so the result survives executor loss."""
    spark = rows.sparkSession
    if _scratch_dir.get() is None:
        get_shared_dir(spark)
        return rows.checkpoint()
    return set_aside(rows, new_working_dir(spark, "rows"))


def set_aside(rows: DataFrame, path: str) -> DataFrame:
    """Materialize ``rows`` as Parquet in a new directory at ``path``, and read them back."""
    rows.write.option("parquet.enable.dictionary", "false").parquet(
        path, compression="zstd"
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def result_only(spark: SparkSession, work: Callable[[], DataFrame]) -> DataFrame:
    """Checkpoint the result of ``work`` and delete its intermediate checkpoints."""
    outer_context = copy_context()
    with scratch_space(spark):
        return outer_context.run(checkpoint, work())


def transform_in_passes(
    rows: DataFrame, key: str, work: Callable[[DataFrame], DataFrame], pass_rows: int
) -> DataFrame:
    """Compute and checkpoint ``work(rows)`` with limited peak disk usage. ``work`` must be independent per ``key``.

    Inputs larger than ``pass_rows`` are hash-bucketed by key, one bucket per pass. Only each pass's result is kept.
    """
    spark = rows.sparkSession
    outer_context = copy_context()
    with scratch_space(spark):
        rows = checkpoint(rows)
        num_passes = min(math.ceil(rows.count() / pass_rows), MAX_PASSES) or 1
        buckets = (
            rows.filter(f"pmod(xxhash64({key}), {num_passes}) = {bucket_id}")
            for bucket_id in range(num_passes)
        )
        results = [
            outer_context.run(result_only, spark, partial(work, bucket_df))
            for bucket_df in buckets
        ]
    return reduce(DataFrame.unionByName, results)


def checkpoint_and_release_shuffles(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` and delete the upstream shuffle files.

    Spark would keep those files until its next garbage collection, so a multi-pass job would need disk space
    for all of them at once. This also materializes an aggregate before it is joined back on its grouping key:
    Spark applies skew join optimization only when both sides are shuffled for that join.
    """
    checkpointed_df = checkpoint(rows)
    rows._jdf.queryExecution().toRdd().cleanShuffleDependencies(False)
    return checkpointed_df


def lookup_table(
    rows: DataFrame, max_rows: int = BROADCAST_ROWS, max_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Checkpoint ``rows`` and add a join hint: broadcast if within the row and byte limits, sort-merge otherwise.

    Size is measured on the rows cast to strings. Spark's own estimates assume an aggregate is as large as its input,
    so it may broadcast the wrong side.
    """
    checkpointed_df = checkpoint(rows)
    count, size = checkpointed_df.selectExpr(
        "count(*)", "coalesce(sum(octet_length(string(struct(*)))), 0)"
    ).first()
    return checkpointed_df.hint(
        "broadcast" if count <= max_rows and size <= max_bytes else "merge"
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, or a default large enough to use every core."""
    sc = spark.sparkContext
    default_partitions = (
        sc.defaultParallelism if _is_local(sc) else max(sc.defaultParallelism, 200)
    )
    return int(spark.conf.get("spark.sql.shuffle.partitions", str(default_partitions)))


def spread(rows: DataFrame, *keys: str | Column) -> DataFrame:
    """Repartition with an explicit partition count, so AQE does not coalesce small inputs that expand downstream."""
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently and return their results. All steps finish before any error is raised."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
