"""Run small test cases concurrently, since each spends most of its time waiting on Spark planning and scheduling."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest


@contextmanager
def started(
    request: pytest.FixtureRequest, run: Callable[..., object]
) -> Iterator[dict[str, Future]]:
    """Submit ``run(session, **parameters)`` for each selected test in the module and yield futures keyed by test name."""
    spark = request.getfixturevalue("spark")
    tests = [item for item in request.session.items if item.module is request.module]
    pool = ThreadPoolExecutor(max_workers=4)
    try:
        yield {
            test.name: pool.submit(run, spark.newSession(), **test.callspec.params)
            for test in tests
        }
    finally:
        pool.shutdown(cancel_futures=True)
