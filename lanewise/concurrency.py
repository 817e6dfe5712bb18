"""Helpers for running Spark actions concurrently and awaiting streaming queries."""

from __future__ import annotations

import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

POLL_SECONDS = 0.25


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions in threads and return their results; if any fails, raise once all are done.

    The threads inherit the caller's job group, so stopping a streaming query cancels them too.
    """
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def await_query(
    query: StreamingQuery, should_stop: Callable[[], bool] = lambda: False
) -> None:
    """Wait until the query terminates, fails or `should_stop` returns True, then stop it.

    Polls from Python so that Ctrl-C can interrupt the wait cleanly.
    """
    try:
        while query.isActive and not should_stop():
            time.sleep(POLL_SECONDS)
        if error := query.exception():
            raise error
    finally:
        query.stop()
