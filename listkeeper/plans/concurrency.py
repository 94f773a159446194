"""Submitting independent Spark jobs side by side.

Writes to different tables do not depend on each other; submitting them from
a few threads lets the scheduler overlap their stages instead of waiting for
each small job in turn. Jobs writing to the same folder must not run this way.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from typing import Callable, Mapping, TypeVar

T = TypeVar("T")


def run_together(tasks: Mapping[str, Callable[[], T]], max_workers: int = 4) -> dict[str, T]:
    """Run each task in its own thread; returns results by name, re-raising the first failure."""
    if len(tasks) <= 1:
        return {name: fn() for name, fn in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}
