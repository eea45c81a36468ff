"""Submit independent Spark jobs concurrently so that small jobs do not leave the cluster idle."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Value = TypeVar("Value")

MAX_THREADS = 16


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Any]) -> list[Any]:
    """Run tasks concurrently and return their results in order. Tasks inherit the caller's job group and tags."""
    if len(tasks) < 2:
        return [task() for task in tasks]
    with ThreadPoolExecutor(min(len(tasks), MAX_THREADS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]


def for_each(
    spark: SparkSession, items: Iterable[Item], task: Callable[[Item], Value]
) -> dict[Item, Value]:
    """Run ``task`` concurrently for each distinct item and return the results keyed by item."""
    distinct_items = list(dict.fromkeys(items))
    return dict(
        zip(
            distinct_items,
            run_concurrently(spark, *(partial(task, item) for item in distinct_items)),
        )
    )


class LazyCache(Mapping[str, Value]):
    """Thread-safe mapping that computes each value once, on first access."""

    def __init__(
        self, spark: SparkSession, factories: Mapping[str, Callable[[], Value]]
    ):
        self.spark = spark
        self._makers = dict(factories)
        self._started: dict[str, Future[Value]] = {}
        self._lock = threading.Lock()

    def __getitem__(self, name: str) -> Value:
        factory, new_future = self._makers[name], Future()
        with self._lock:
            future = self._started.setdefault(name, new_future)
        if future is new_future:
            try:
                new_future.set_result(factory())
            except BaseException as error:
                # Propagate the error to waiting threads, but evict the entry so that a later call retries.
                del self._started[name]
                new_future.set_exception(error)
        return future.result()

    def __contains__(self, name: object) -> bool:
        return name in self._makers

    def __iter__(self) -> Iterator[str]:
        return iter(self._makers)

    def __len__(self) -> int:
        return len(self._makers)

    def fetch(self, *names: str) -> list[Value]:
        """Return the named values in order, computing uncached ones concurrently."""
        for_each(
            self.spark,
            (name for name in names if name not in self._started),
            self.__getitem__,
        )
        return [self[name] for name in names]
