"""Run independent Spark actions concurrently so that small jobs can share the cluster."""

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


class SparkThreadPool(ThreadPoolExecutor):
    """A thread pool whose tasks inherit the caller's job group and scratch scope."""

    def __init__(self, spark: SparkSession):
        super().__init__()
        self.spark = spark

    def submit(
        self, action: Callable[..., Result], /, *arguments, **options
    ) -> Future[Result]:
        thread_target = inheritable_thread_target(self.spark)(action)
        return super().submit(copy_context().run, thread_target, *arguments, **options)


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run ``action`` concurrently on a few items, waiting for all before raising any failure."""
    with SparkThreadPool(spark) as pool:
        futures = {item: pool.submit(action, item) for item in items}
    return {item: future.result() for item, future in futures.items()}
