"""Submit independent Spark jobs concurrently so that small jobs don't leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import cache
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run the steps in a thread pool and return their results in submission order.

    Steps inherit the caller's job group and scratch scope. Exceptions are raised only after all
    steps have finished, so no writes are in progress when the caller handles them.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        # Each step needs its own copy of the caller's local properties, where Spark stores the query execution ID.
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


def memoize(func: Callable[[], Any]) -> Callable[[], Any]:
    """Return a thread-safe cached wrapper: the first caller runs ``func`` and the others block until it finishes."""
    cached_func, lock = cache(func), Lock()

    def wrapper() -> Any:
        with lock:
            return cached_func()

    return wrapper
