"""Submit independent Spark jobs concurrently so that small jobs do not leave the cluster idle."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8
_CANCEL_INTERVAL_SECONDS = 0.1


def map_jobs(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` on the items concurrently. If any fail, raise the first error in input order."""
    with started_jobs(spark, job, items) as futures:
        return [future.result() for future in futures]


@contextmanager
def started_jobs(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> Iterator[list[Future[Result]]]:
    """Submit ``job`` for each item in the caller's job group and context. Cancel unfinished jobs on exit."""
    tag = f"smelthouse-{uuid.uuid4().hex}"

    def run_job(item: Item) -> Result:
        spark.sparkContext.addJobTag(tag)
        return job(item)

    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(run_job), item
            )
            for item in items
        ]
        try:
            yield futures
        finally:
            unfinished = [
                future
                for future in futures
                if not future.cancel() and not future.done()
            ]
            # Retry the cancellation: a thread that is still planning its query has no job to cancel yet.
            while unfinished:
                spark.sparkContext.cancelJobsWithTag(tag)
                unfinished = wait(unfinished, _CANCEL_INTERVAL_SECONDS).not_done
