"""Submit independent Spark jobs concurrently, so that small jobs do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8


class JobPool(ThreadPoolExecutor):
    """Thread pool that inherits the caller's job group, tags and scratch scope. Cancels pending jobs on exit."""

    def __init__(self, spark: SparkSession, max_workers: int = MAX_CONCURRENT_JOBS):
        super().__init__(max_workers)
        self._spark = spark

    def submit(self, job: Callable, /, *args, **kwargs) -> Future:
        return super().submit(
            copy_context().run,
            inheritable_thread_target(self._spark)(job),
            *args,
            **kwargs,
        )

    def __exit__(self, *exc_info) -> None:
        self.shutdown(cancel_futures=True)


def run_for_each(spark: SparkSession, job: Callable, items: Iterable) -> list:
    """Run `job` on all items concurrently. Return results in input order, or raise the first failure in that order."""
    with JobPool(spark) as pool:
        return list(pool.map(job, items))
