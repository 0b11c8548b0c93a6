"""Concurrent execution of independent Spark actions."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_T = TypeVar("_T")


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], _T]]
) -> list[_T]:
    """Run actions in a thread pool so that straggler tasks do not leave the cluster idle.

    Actions inherit the caller's job group, tags and scratch scope. All finish before the first failure is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
