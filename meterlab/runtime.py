"""Session settings, shared scratch space and the size checks that keep tasks bounded."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import urlparse

import pyarrow.fs
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

MAX_GROUP_ROWS_KEY = "spark.meterlab.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 250_000
MAX_BROADCAST_ROWS = 100_000

# Defaults applied by the CLI; the master and cluster size come from spark-submit.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A job generates several hundred classes and reuses many of them across steps.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per home in a single task; larger homes are split."""
    return int(spark.conf.get(MAX_GROUP_ROWS_KEY, str(DEFAULT_MAX_GROUP_ROWS)))


def get_task_count(spark: SparkSession, waves: int = 1) -> int:
    """Return the partition count for a compute-heavy stage, which AQE would otherwise size by bytes.

    Uses the larger of ``waves`` tasks per core and the session's shuffle partitions. In local mode the
    shuffle partition count is capped, because Spark's default of 200 would mostly start idle Python workers.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    min_tasks = waves * spark.sparkContext.defaultParallelism
    is_local = spark.sparkContext.master.startswith("local")
    return max(
        min_tasks,
        min(shuffle_partitions, 4 * min_tasks) if is_local else shuffle_partitions,
    )


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Set the checkpoint directory from ``spark.checkpoint.dir`` and return this application's subdirectory.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if (
            current_dir is None
            or urlparse(configured_dir).path.strip("./") not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        temp_dir = tempfile.mkdtemp(prefix="meterlab-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{ensure_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Spark URI to an Arrow filesystem and path, rewriting the Hadoop S3 schemes that Arrow lacks."""
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", uri))


def checkpoint_and_release(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory, then delete its upstream shuffle files.

    The files are no longer needed, but Spark would keep them until the next driver garbage collection.
    Deleting them limits the disk usage of a multi-shuffle job to its largest step rather than the sum of all steps.
    """
    checkpointed_df = df.checkpoint()
    df.rdd.cleanShuffleDependencies(blocking=True)
    return checkpointed_df


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint the narrow side of a join and add a broadcast hint if it is within ``MAX_BROADCAST_ROWS``.

    Larger inputs use a shuffle join, where AQE can split skewed partitions.
    """
    ensure_checkpoint_dir(df.sparkSession)
    checkpointed_df = df.checkpoint()
    return (
        broadcast(checkpointed_df)
        if checkpointed_df.count() <= MAX_BROADCAST_ROWS
        else checkpointed_df
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently so that small stages do not leave the cluster idle."""
    ensure_checkpoint_dir(spark)
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it has too few input splits; larger scans are not shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or 2 * df.rdd.getNumPartitions() > parallelism:
        return df
    return df.repartition(parallelism)
