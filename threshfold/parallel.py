"""Submit independent Spark actions concurrently, so that short stages do not leave the cluster idle."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 8


def run_concurrently(spark: SparkSession, actions: Iterable[Callable[[], Any]]) -> list:
    """Run ``actions`` concurrently and return their results in input order.

    Actions inherit the caller's job group. If any fail, the first exception in input order is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Any], Any], arguments: Iterable
) -> list:
    """Apply ``action`` to each argument using ``run_concurrently``."""
    return run_concurrently(
        spark, [partial(action, argument) for argument in arguments]
    )


def run_named_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], Any]]
) -> dict[str, Any]:
    """Run ``actions`` using ``run_concurrently`` and return the results keyed by action name."""
    return dict(zip(actions, run_concurrently(spark, actions.values())))
