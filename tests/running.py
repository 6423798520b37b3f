"""Run parametrized test checks concurrently, since small Spark jobs spend most time waiting."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def start_checks(
    request: pytest.FixtureRequest, check: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Submit ``check(name)`` for each selected test using the fixture; yield futures by name."""
    names = {
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    }
    pool = ThreadPoolExecutor(max_workers=6)
    yield {name: pool.submit(check, name) for name in sorted(names)}
    pool.shutdown(cancel_futures=True)
