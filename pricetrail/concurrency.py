"""Run independent Spark actions concurrently, so that their small stages share the cluster."""

from __future__ import annotations

import threading
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import wraps
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_MAX_CONCURRENT_ACTIONS = 20


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run the actions in threads that inherit the job group, and return their results by name."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action)
            )
            for name, action in actions.items()
        }
        return {name: future.result() for name, future in futures.items()}


def computed_once(compute: Callable[[Any], Any]) -> property:
    """Create a thread-safe cached property that is computed once per instance."""

    @wraps(compute)
    def get_or_compute(instance: Any) -> Any:
        cache = vars(instance).setdefault("_computed", {})
        locks = vars(instance).setdefault("_computing", {})
        with locks.setdefault(compute, threading.Lock()):
            if compute not in cache:
                cache[compute] = compute(instance)
            return cache[compute]

    return property(get_or_compute)
