"""Test helpers for running jobs concurrently and simulating streaming query failures."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import pytest

# On small tables, query planning dominates a job's runtime and uses only one core.
_CONCURRENT_JOBS = 5


@contextmanager
def run_ahead(
    request: pytest.FixtureRequest, run: Callable
) -> Iterator[dict[str, Future]]:
    """Call ``run`` concurrently with the parameters of each selected test that uses the requesting fixture.

    Yields futures keyed by test node ID, so a job failure is reported by the corresponding test.
    """
    tests = [
        test
        for test in request.session.items
        if test.module is request.module and request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(_CONCURRENT_JOBS)
    try:
        yield {test.nodeid: pool.submit(run, **test.callspec.params) for test in tests}
    finally:
        pool.shutdown(cancel_futures=True)


def uncommit_last_batch(
    checkpoint_dir: Path, file_sink_dir: Path | None = None
) -> None:
    """Delete the latest commit log entry to simulate a crash just before the micro-batch commits.

    With ``file_sink_dir``, simulate an earlier crash: files are written but not yet in the sink's metadata log.
    """
    last_commit = max(
        (checkpoint_dir / "commits").glob("[0-9]*"), key=lambda entry: int(entry.name)
    )
    for entry in (
        [last_commit]
        if file_sink_dir is None
        else [last_commit, file_sink_dir / "_spark_metadata" / last_commit.name]
    ):
        entry.unlink()
        entry.with_name(f".{entry.name}.crc").unlink(missing_ok=True)
