"""Running the cases of a test module side by side, as a small job keeps only one core busy."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest


@contextmanager
def started_cases(
    request: pytest.FixtureRequest, prepare: Callable
) -> Iterator[dict[str, Future]]:
    """Start the selected parametrized tests' work, and give each test's future by its node id.

    `prepare` takes a test's parameters and returns the function to run for it.
    """
    tests = [
        item
        for item in request.session.items
        if item.module is request.module and "outcome" in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            test.nodeid: pool.submit(prepare(**test.callspec.params)) for test in tests
        }
        pool.shutdown(cancel_futures=True)
