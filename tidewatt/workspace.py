"""Shared storage for intermediate data that survives executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tidewatt.sources.filesystem import Location
from tidewatt.sources.formats import file_writer

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """The folder that all machines can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder until Python exits.
    """
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    temp_dir = tempfile.mkdtemp(prefix="tidewatt-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    spark.sparkContext.setCheckpointDir(temp_dir)
    return spark.sparkContext.getCheckpointDir()


def new_run_path(spark: SparkSession, job: str) -> str:
    """Return a unique path for this run under the shared directory."""
    return f"{shared_folder(spark).rstrip('/')}/tidewatt/{job}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, job: str) -> Iterator[str]:
    """Yield a path from ``new_run_path`` and delete it when the context exits."""
    path = new_run_path(spark, job)
    try:
        yield path
    finally:
        Location(spark, path).remove()


def materialize(rows: DataFrame, free_shuffles: bool = False) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory, truncating lineage to avoid recomputation.

    With ``free_shuffles``, Spark deletes upstream shuffle files immediately instead of waiting for
    garbage collection. A job with several large steps then needs disk space for only one at a time.
    """
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
    if not free_shuffles:
        return rows.checkpoint()
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        # Spark reads this setting when a DataFrame is created, so create a new one to apply it.
        return rows.select("*").checkpoint()
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage ``rows`` as a Parquet table in the shared directory until the context exits.

    Unlike a cache, it survives executor loss, and Spark plans joins using the actual file sizes.
    """
    with scratch_folder(rows.sparkSession, "staged") as staging_path:
        yield stage_as_parquet(rows, staging_path)


def stage_as_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new Parquet table at ``path`` and read it back."""
    file_writer(rows, "parquet").save(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows`` (file size for a staged table) without running a job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
