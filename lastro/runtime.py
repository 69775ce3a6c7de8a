"""Spark runtime utilities: session setup, shared scratch storage and concurrent actions."""

import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import lru_cache, partial
from os import PathLike
from typing import Any, TypeVar

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from lastro.sources import files

Item = TypeVar("Item")
Result = TypeVar("Result")

MIN_ROWS_PER_TASK = 20_000
EXCLUSIVE_RENAME_SCHEMES = ("hdfs:", "viewfs:", "abfs:", "abfss:")


def session_builder(name: str = "lastro") -> SparkSession.Builder:
    """Return a session builder. Master, memory and parallelism come from the cluster config."""
    return SparkSession.builder.appName(name).config("spark.ui.enabled", "false")


def apply_default_config(spark: SparkSession) -> None:
    """Apply the Spark settings the query plans are tuned for, unless they are already set.

    These settings affect performance only, not results.
    """
    n_cores = spark.sparkContext.defaultParallelism
    defaults = {
        # Split skewed join partitions even if that introduces an extra shuffle.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # By default, file listing uses up to 10,000 tasks regardless of the number of cores.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(n_cores),
        # Parquet data expands over 10x in a sort, so the default 128 MB partitions would spill.
        "spark.sql.files.maxPartitionBytes": "16m",
        # Scaled with maxPartitionBytes so each task still reads the same number of small files.
        "spark.sql.files.openCostInBytes": "512k",
    }
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def parallelism(spark: SparkSession) -> int:
    """Return the target number of tasks for a stage."""
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(n_partitions, spark.sparkContext.defaultParallelism)


def get_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return the task count for ``n_rows``: full parallelism, reduced to avoid tiny tasks."""
    return min(parallelism(spark), 1 + n_rows // MIN_ROWS_PER_TASK)


def to_uri(spark: SparkSession, path: str | PathLike) -> str:
    """Convert ``path`` to a URI. As in Spark, a path with no scheme uses the default filesystem."""
    return files.qualify_path(path, _default_file_system(spark))


@lru_cache(maxsize=8)
def _default_file_system(spark: SparkSession) -> str:
    (setting,) = spark.sql("SET fs.defaultFS").collect()
    return setting.value


def move_exclusively(spark: SparkSession, source: str, target: str) -> None:
    """Move a file, raising ``FileExistsError`` if the target exists.

    On HDFS, only one of several concurrent moves succeeds. Object stores have no exclusive rename,
    so they fall back to a non-atomic existence check.
    """
    if not target.startswith(EXCLUSIVE_RENAME_SCHEMES):
        files.move(source, target)
        return
    # Use Hadoop's rename because Arrow's overwrites an existing file.
    sc = spark.sparkContext
    hadoop_fs = sc._jvm.org.apache.hadoop.fs
    hadoop_conf = sc._jsc.hadoopConfiguration()
    file_context = hadoop_fs.FileContext.getFileContext(
        hadoop_fs.Path(target).toUri(), hadoop_conf
    )
    no_overwrite = sc._gateway.new_array(hadoop_fs.Options.Rename, 0)
    try:
        file_context.rename(
            hadoop_fs.Path(source), hadoop_fs.Path(target), no_overwrite
        )
    except Py4JJavaError as error:
        if (
            error.java_exception.getClass().getSimpleName()
            == "FileAlreadyExistsException"
        ):
            raise FileExistsError(target) from error
        raise


def get_scratch_root(spark: SparkSession) -> str:
    """This application's folder within the shared one that ``spark.checkpoint.dir`` names.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="lastro-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{to_uri(spark, checkpoint_dir)}/lastro-{sc.applicationId}"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique directory path in shared scratch storage."""
    return f"{get_scratch_root(spark)}/{files.unique_name(purpose)}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[str]:
    """Yield a scratch directory for intermediate tables and delete it on exit."""
    scratch_dir = new_scratch_path(spark, "temporary")
    sc = spark.sparkContext
    try:
        yield scratch_dir
    finally:
        # Scratch storage may be accessible only through Spark's Hadoop filesystems.
        path = sc._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)


def materialize(rows: DataFrame, within: str | None = None) -> DataFrame:
    """Write ``rows`` to shared scratch storage (under ``within``, if given) and read them back.

    This truncates the lineage in a way that survives executor loss, and gives the planner accurate
    size statistics.
    """
    spark = rows.sparkSession
    path = f"{within or get_scratch_root(spark)}/{files.unique_name('step')}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_measure(
    rows: DataFrame, *metrics: Column, within: str | None = None
) -> tuple[DataFrame, list[Any]]:
    """Materialize ``rows`` and compute the given aggregate metrics in the same pass."""
    observation = Observation()
    by_name = {f"measure_{index}": metric for index, metric in enumerate(metrics)}
    observed_df = rows.observe(
        observation, *(metric.alias(name) for name, metric in by_name.items())
    )
    materialized_df = materialize(observed_df, within)
    values = observation.get
    return materialized_df, [values[name] for name in by_name]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within a ``with`` block and unpersist them on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply a Spark action concurrently to a small number of items, such as tables or feeds."""
    return run_concurrently(spark, *(partial(action, item) for item in items))
