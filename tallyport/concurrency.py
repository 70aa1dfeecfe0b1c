"""Run independent Spark actions concurrently, so that none waits on another's straggler tasks."""

from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_CONCURRENT_ACTIONS = 8


class ActionPool(ThreadPoolExecutor):
    """Thread pool whose Spark jobs inherit the caller's job group.

    Exiting the ``with`` block waits for all submitted actions to finish.
    """

    def __init__(self, spark: SparkSession):
        super().__init__(_MAX_CONCURRENT_ACTIONS)
        self._spark = spark

    def start(self, action: Callable[[], Any]) -> Future:
        """Submit ``action`` to run on the next available thread."""
        return self.submit(inheritable_thread_target(self._spark)(action))


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], Any]]
) -> list[Any]:
    """Run ``actions`` concurrently and return their results in order.

    If an action fails, its exception is raised only after all actions have finished.
    """
    with ActionPool(spark) as pool:
        futures = [pool.start(action) for action in actions]
    return [future.result() for future in futures]
