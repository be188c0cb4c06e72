"""Test that jobs with shuffles return the same rows after repeated shuffle output loss."""

import threading
from contextlib import contextmanager

import pytest

import corpus_pipeline
from tests.comparing import assert_same_rows
from tidewatt.llm import jobs


@contextmanager
def losing_shuffle_output(spark, every_jobs: int = 2):
    """Simulate executor loss by periodically unregistering all shuffle output.

    Yields the IDs of the jobs during which a failure was injected.
    """
    map_output_tracker = spark._jsc.sc().env().mapOutputTracker()
    status_tracker = spark.sparkContext.statusTracker()
    stop_event = threading.Event()
    affected_job_ids = []

    def inject_failures() -> None:
        while not stop_event.wait(0.01):
            job_id = max(status_tracker.getActiveJobsIds(), default=None)
            if job_id is not None and (
                not affected_job_ids or job_id >= affected_job_ids[-1] + every_jobs
            ):
                # In a local session, this is the ID of the only executor.
                map_output_tracker.removeOutputsOnExecutor(
                    spark.conf.get("spark.executor.id")
                )
                affected_job_ids.append(job_id)

    injector_thread = threading.Thread(target=inject_failures)
    injector_thread.start()
    try:
        yield affected_job_ids
    finally:
        stop_event.set()
        injector_thread.join()


def count_retried_stages(spark, job_ids: list[int]) -> int:
    status_tracker = spark.sparkContext.statusTracker()
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in status_tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        info.currentAttemptId > 0
        for info in map(status_tracker.getStageInfo, stage_ids)
        if info
    )


@pytest.mark.parametrize(
    "job", [corpus_pipeline.run, jobs.duplicate_embeddings, jobs.nearest_embeddings]
)
def test_shuffle_output_loss_does_not_change_results(spark, data_root, job):
    sf_dir = str(data_root / "sf0.001")
    expected = job(spark, sf_dir).collect()
    with losing_shuffle_output(spark) as affected_job_ids:
        actual = job(spark, sf_dir).collect()

    assert expected and count_retried_stages(spark, affected_job_ids)
    assert_same_rows(actual, expected)
