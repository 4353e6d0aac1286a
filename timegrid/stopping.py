"""Graceful shutdown for long-running jobs. A stop request is a ``threading.Event`` that the job polls."""

from __future__ import annotations

import signal
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import contextmanager
from threading import Event, current_thread, main_thread
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

STOP_SIGNALS = (signal.SIGINT, signal.SIGTERM)
POLL_SECONDS = 0.2

Result = TypeVar("Result")


@contextmanager
def stop_on_signals(stop: Event) -> Iterator[None]:
    """Set ``stop`` on SIGINT or SIGTERM within the block. Receiving the same signal again terminates the process.

    Only the main thread can handle signals, so this is a no-op in other threads.
    """

    def handle_signal(signum: int, _: object) -> None:
        signal.signal(signum, signal.SIG_DFL)
        stop.set()

    handled_signals = STOP_SIGNALS if current_thread() is main_thread() else ()
    previous_handlers = {
        signum: signal.signal(signum, handle_signal) or signal.SIG_DFL
        for signum in handled_signals
    }
    try:
        yield
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def run_cancellable(
    spark: SparkSession, stop: Event, func: Callable[[], Result]
) -> Result | None:
    """Run ``func``, which must be safe to abandon. If ``stop`` is set, cancel its Spark jobs and return None."""
    sc = spark.sparkContext
    job_tag = f"timegrid-{uuid.uuid4().hex}"

    def run_with_job_tag() -> Result:
        sc.addJobTag(job_tag)
        return func()

    if stop.is_set():
        return None
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(run_with_job_tag))
        while wait([future], POLL_SECONDS).not_done:
            if stop.is_set():
                sc.cancelJobsWithTag(job_tag)
    return None if stop.is_set() else future.result()
