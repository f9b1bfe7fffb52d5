"""Run independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SubmitFn = Callable[..., Future]


@contextmanager
def side_work(spark: SparkSession) -> Iterator[SubmitFn]:
    """Yield a ``submit(action, *args)`` function that runs an action in a background thread.

    On exit, wait for all submitted actions and raise if any of them failed. Each action inherits
    its caller's scratch scope and job group, so it is cancelled with the caller's jobs.
    """
    futures: list[Future] = []

    def submit(action: Callable, *args: object) -> Future:
        run_in_context = inheritable_thread_target(spark)(copy_context().run)
        futures.append(pool.submit(run_in_context, action, *args))
        return futures[-1]

    with ThreadPoolExecutor() as pool:
        yield submit
    for future in futures:
        future.result()
