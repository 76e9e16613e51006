"""Spark session setup, the shared scratch directory and lineage truncation that survives executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from lakemart.sources.folders import Folder

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_MAX_CONCURRENT_ACTIONS = 16

# These settings do not affect results; every job also runs in a caller-provided session.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Keep small shuffles split across several tasks to share the cost of opening a file per partition.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "lakemart", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's defaults, overridden by ``settings``."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count or default parallelism, whichever is larger."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``, which all executors can access.

    The setting may be omitted only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and not (
        current_dir and Folder(spark, configured_dir).holds(current_dir)
    ):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(
            _create_temp_dir(spark, f"file://{tempfile.gettempdir()}", "lakemart")
        )
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory under the shared directory. It is deleted when the application exits."""
    return _create_temp_dir(spark, get_shared_dir(spark), prefix)


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, truncating the lineage."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Run :func:`checkpoint_dataframe` and compute the aggregate ``metrics`` in the same pass."""
    observation = Observation()
    checkpointed = checkpoint_dataframe(
        rows.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return checkpointed, observation.get


def materialize_parquet(rows: DataFrame, prefix: str) -> DataFrame:
    """Like :func:`checkpoint_dataframe`, but as Parquet, which is smaller for many narrow rows and allows scan pruning.

    Use this in loops that join a DataFrame with data derived from it. A checkpoint retains Spark's size estimate, which
    each such join squares, so after twenty iterations the planner would be working with million-digit numbers.
    """
    path = f"{create_scratch_dir(rows.sparkSession, prefix)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_parquet_with_metrics(
    rows: DataFrame, prefix: str, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Run :func:`materialize_parquet` and compute the aggregate ``metrics`` in the same pass."""
    observation = Observation()
    materialized = materialize_parquet(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in metrics.items())
        ),
        prefix,
    )
    return materialized, observation.get


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _create_temp_dir(spark: SparkSession, parent_dir: str, prefix: str) -> str:
    folder = Folder(spark, f"{parent_dir}/{prefix}-{uuid.uuid4().hex}").create()
    folder.file_system.deleteOnExit(folder.hadoop_path)
    return folder.path
