"""Spark runtime utilities for all jobs: session setup, shared storage and reliable checkpoints to truncate lineage."""

from __future__ import annotations

import math
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

Item = TypeVar("Item")
Result = TypeVar("Result")
# A function that materializes a DataFrame and returns the stored copy, such as ``scratch_table``.
Store = Callable[[DataFrame], DataFrame]

MAX_TASK_ROWS_SETTING = "spark.trialframe.maxTaskRows"
DEFAULT_MAX_TASK_ROWS = 1_000_000

_SKETCH_SALT_BUCKETS = 1000
_MIN_ROWS_PER_FILE = 25_000
_CLEANUP_STACK: ContextVar[ExitStack | None] = ContextVar("discards", default=None)

SESSION_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings, which do not affect job results."""
    builder = SparkSession.builder.appName("trialframe").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(spark: SparkSession, n_rows: int) -> int | None:
    """Return the shuffle partition count for ``n_rows``, or None to let Spark choose if they fit in one task.

    By default, Spark coalesces shuffle partitions by compressed size. Narrow rows compress so well that one task can
    end up sorting many millions of them. This count keeps the average task within ``spark.trialframe.maxTaskRows``.
    """
    max_task_rows = int(
        spark.conf.get(MAX_TASK_ROWS_SETTING, str(DEFAULT_MAX_TASK_ROWS))
    )
    return (
        max(math.ceil(n_rows / max_task_rows), get_shuffle_partitions(spark))
        if n_rows > max_task_rows
        else None
    )


def spread(rows: DataFrame, key_cols: Sequence[str], about_rows: int) -> DataFrame:
    """Repartition ``rows`` by ``key_cols``, sizing the partition count from the row estimate ``about_rows``."""
    n_partitions = estimate_num_partitions(rows.sparkSession, about_rows)
    return (
        rows.repartition(n_partitions, *key_cols)
        if n_partitions
        else rows.repartition(*key_cols)
    )


def repartition_evenly(rows: DataFrame, about_rows: int) -> DataFrame:
    """Repartition ``rows`` evenly, regardless of key, based on ``about_rows``. Small inputs are returned unchanged.

    Rows are hashed on their values and source partition ID, because round-robin repartitioning sorts every input
    partition first. Only exact duplicates from the same partition are guaranteed to stay colocated.
    """
    n_partitions = estimate_num_partitions(rows.sparkSession, about_rows)
    if not n_partitions:
        return rows
    hashable_cols = [
        name.replace("`", "``")
        for name, dtype in rows.dtypes
        if not re.search(r"\b(map|variant)\b", dtype)
    ]
    return rows.repartition(
        n_partitions, spark_partition_id(), *(f"`{name}`" for name in hashable_cols)
    )


def sketch_salt() -> Column:
    """Return a salt column for merging sketches in two stages: within each salt bucket, then across buckets.

    Each scan task produces a partial sketch. With a million scan tasks, no downstream task merges more than a thousand.
    """
    return (spark_partition_id() % _SKETCH_SALT_BUCKETS).alias("salt")


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach and which outlives them.

    A local session may leave it unset and gets a temporary folder. On a cluster no local folder would do.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="trialframe-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so that downstream steps survive executor loss."""
    shared_folder(rows.sparkSession)
    # ``toDF`` assigns new expression IDs, so the result can be joined to its source tables without ambiguity.
    return rows.toDF(*rows.columns).checkpoint()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a scratch directory under the shared directory and register it for deletion on application exit."""
    scratch_dir = f"{shared_folder(spark)}/trialframe-scratch-{uuid.uuid4().hex}"
    path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    if cleanup_stack := _CLEANUP_STACK.get():
        cleanup_stack.callback(fs.delete, path, True)
    return scratch_dir


@contextmanager
def discarding_scratch() -> Iterator[None]:
    """On exit, delete the scratch directories that this thread created inside the block.

    DataFrames that read from them are unusable afterwards, so write the block's result elsewhere.
    """
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_CLEANUP_STACK.reset, _CLEANUP_STACK.set(cleanup_stack))
        yield


def scratch_table(
    rows: DataFrame, partition_by: Sequence[str] = (), *, about_rows: int | None = None
) -> DataFrame:
    """Materialize ``rows`` as Parquet in a scratch directory and read them back, as an alternative to ``checkpoint``.

    Files give Spark accurate size statistics for choosing broadcast joins. A checkpoint only inherits its plan's
    estimate, which ignores explodes and grows without bound across iterative joins.

    Pass the row estimate ``about_rows`` if the table may be small, to avoid writing a tiny file per shuffle partition.
    """
    spark = rows.sparkSession
    if about_rows is not None and (
        n_files := 1 + about_rows // _MIN_ROWS_PER_FILE
    ) < get_shuffle_partitions(spark):
        rows = rows.repartition(n_files)
    path = f"{create_scratch_dir(spark)}/rows"
    rows.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared directory."""
    return output_dir or f"{shared_folder(spark)}/trialframe-{uuid.uuid4().hex}"


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one independent Spark action per item concurrently, so that small jobs do not leave executors idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
