"""Helpers for measuring the shuffle size, task counts and file scans of a Spark action."""

import uuid
from collections.abc import Callable
from pathlib import Path

import pytest

from tests.comparing import get_physical_plan


def measure_shuffle_bytes(spark, action: Callable[[], object]) -> int:
    """Return the total size of the shuffle files that ``action`` writes in a local session."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(local_dir.getPath()) for local_dir in disk_manager.localDirs()]

    def get_shuffle_file_sizes() -> dict[Path, int]:
        return {
            file: _size(file)
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        }

    existing_files = get_shuffle_file_sizes()
    action()
    return sum(
        size
        for file, size in get_shuffle_file_sizes().items()
        if file not in existing_files
    )


def measure_max_stage_tasks(spark, action: Callable[[], object]) -> int:
    """Return the maximum task count of any stage that ``action`` runs, including streaming stages."""
    first_job_id = _run_marker_job(spark)
    action()
    tracker = spark.sparkContext.statusTracker()
    jobs = [
        tracker.getJobInfo(job_id)
        for job_id in range(first_job_id, _run_marker_job(spark))
    ]
    stages = [
        tracker.getStageInfo(stage_id)
        for job in jobs
        if job
        for stage_id in job.stageIds
    ]
    return max(stage.numTasks for stage in stages if stage)


def capture_file_scans(spark, action: Callable[[], object]) -> list[str]:
    """Return the file scans, with paths, of each DataFrame that ``action`` writes, checkpoints or collects."""
    df_class, scans = type(spark.range(0)), []

    def record_scans(method):
        def wrapper(df):
            scans.extend(
                line
                for line in get_physical_plan(df, "simple").splitlines()
                if "FileScan" in line
            )
            return method(df)

        return wrapper

    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(
                df_class, "write", property(record_scans(df_class.write.fget))
            )
            patch.setattr(df_class, "collect", record_scans(df_class.collect))
            patch.setattr(df_class, "checkpoint", record_scans(df_class.checkpoint))
            action()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    return scans


def _run_marker_job(spark) -> int:
    """Run a single-task job and return its job ID."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    spark.range(1, numPartitions=1).collect()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return max(sc.statusTracker().getJobIdsForGroup(group_id))


def _size(file: Path) -> int:
    try:
        return file.stat().st_size
    except FileNotFoundError:
        return 0
