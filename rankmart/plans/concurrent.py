"""Submitting independent Spark jobs together.

Writes of different tables from one staged input do not depend on each
other; submitting them from a few driver threads lets their tasks share the
cluster instead of running one job after another. Results come back in the
order the tasks were given; the first error is raised after all finished.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")

# Most jobs submitted at once from one call.
MAX_CONCURRENT_JOBS = 6


def run_together(tasks: list[Callable[[], T]], max_jobs: int = MAX_CONCURRENT_JOBS) -> list[T]:
    """Run each task (a function that starts Spark jobs) in its own driver thread."""
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(max_jobs, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        errors = [f.exception() for f in futures]
    for error in errors:
        if error is not None:
            raise error
    return [f.result() for f in futures]
