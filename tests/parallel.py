"""Run small queries concurrently, since a single query leaves most cores idle."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession


@contextmanager
def side_by_side(
    request: pytest.FixtureRequest, spark: SparkSession, run: Callable
) -> Iterator[Callable[[pytest.Item], object]]:
    """Submit ``run(session, **params)`` to a thread pool for each selected test.

    Only tests in the requesting module that use the requesting fixture are included.
    Yields a function that blocks until a test's result is ready, or re-raises its exception.
    """
    test_items = [
        item
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(min(6, os.cpu_count()))
    try:
        futures = {
            item: pool.submit(run, spark.newSession(), **item.callspec.params)
            for item in test_items
        }
        yield lambda item: futures.pop(item).result()
    finally:
        pool.shutdown(cancel_futures=True)
