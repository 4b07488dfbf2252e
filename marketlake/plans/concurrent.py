"""Submit independent Spark jobs together from driver threads.

Writes of unrelated tables (the four parent staging tables, the six
dimensions, empty tables of a new layout) do not depend on each other; sent
from separate threads, their stages share the cluster instead of waiting in
line.  Results come back by name and the first failure is raised.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

MAX_CONCURRENT_JOBS = 8


def run_together(tasks: dict[str, Callable[[], Any]]) -> dict[str, Any]:
    """Run every callable in its own thread and return their results by name."""
    if len(tasks) <= 1:
        return {name: task() for name, task in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(len(tasks), MAX_CONCURRENT_JOBS)) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: future.result() for name, future in futures.items()}
