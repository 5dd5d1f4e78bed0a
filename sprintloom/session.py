"""Spark session setup and helpers for checkpointing, partitioning and concurrent jobs."""

import atexit
import posixpath
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

_MIN_BYTES_PER_TASK = 2**16


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("sprintloom").config(
        map=dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporary_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session config value inside the `with` block and restore it on exit."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, and use it as the checkpoint directory if none is set.

    A local session falls back to a temporary directory that is deleted on exit. A cluster must
    configure one, because files on a node's local disk are lost if that node fails.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="sprintloom-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def resolve_output_dir(spark: SparkSession, output: str | None) -> str:
    """Return `output` if given, otherwise a unique path under the shared directory."""
    return output or posixpath.join(
        get_shared_dir(spark), "sprintloom", uuid.uuid4().hex
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_to_parquet(df: DataFrame) -> DataFrame:
    """Checkpoint `df` as Parquet, so downstream joins get accurate size statistics and column pruning."""
    path = resolve_output_dir(df.sparkSession, None)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df` without triggering a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the session's auto broadcast join threshold."""
    return estimate_size_bytes(df) <= _get_sql_conf(df).autoBroadcastJoinThreshold()


def choose_parallelism(df: DataFrame) -> int:
    """Return the default parallelism, reduced if `df` is too small to justify the overhead of that many tasks."""
    return min(
        df.sparkSession.sparkContext.defaultParallelism,
        estimate_size_bytes(df) // _MIN_BYTES_PER_TASK + 1,
    )


def repartition_if_small(
    df: DataFrame, sized_like: DataFrame | None = None
) -> DataFrame:
    """Repartition a small input across the available cores before expensive per-row work.

    An input with a full file split per core is already parallel and is not shuffled. Spark cannot
    reliably estimate the size of a join, so for join results pass a similarly sized table as `sized_like`.
    """
    reference_df = df if sized_like is None else sized_like
    return (
        df
        if _has_split_per_core(reference_df)
        else df.repartition(choose_parallelism(reference_df))
    )


def repartition_evenly(df: DataFrame, sized_like: DataFrame) -> DataFrame:
    """Rebalance skewed partitions. Unlike `repartition_if_small`, this also shuffles large inputs."""
    parallelism = choose_parallelism(sized_like)
    return df.repartition(
        max(parallelism, get_shuffle_partitions(df))
        if _has_split_per_core(sized_like)
        else parallelism
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session of `df`."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, func: Callable, arguments: Sequence) -> list:
    """Call `func` on each argument in a separate thread, so that the resulting Spark jobs run concurrently."""
    with ThreadPoolExecutor(max(len(arguments), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), argument)
            for argument in arguments
        ]
        return [future.result() for future in futures]


def _has_split_per_core(df: DataFrame) -> bool:
    cores = df.sparkSession.sparkContext.defaultParallelism
    return estimate_size_bytes(df) >= cores * _get_sql_conf(df).filesMaxPartitionBytes()


def _get_sql_conf(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()
