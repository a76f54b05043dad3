"""Concurrent execution of independent Spark actions."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_CONCURRENT_ACTIONS = 10


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run actions concurrently so straggler tasks do not leave the cluster idle, and return their results.

    Actions inherit the caller's job group and scheduler pool. A failure is raised only after all actions finish.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
