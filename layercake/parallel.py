"""Submitting independent Spark jobs side by side.

Spark schedules jobs submitted from different driver threads concurrently, so
independent table chains (one per entity) overlap their scheduling, commit and
listing latency instead of queuing behind each other.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")
R = TypeVar("R")


def run_concurrently(step: Callable[[T], R], items: list[T]) -> list[R]:
    """``[step(item) for item in items]`` with each call on its own thread, results in order.

    The first error is re-raised after every call has finished.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(items))) as pool:
        futures = [pool.submit(step, item) for item in items]
        return [f.result() for f in futures]
