"""Helpers for running job steps concurrently and retrying failures."""

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from tracklake.sources.scratch import small_scans

log = logging.getLogger(__name__)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently to improve cluster utilization, and return their results.

    All steps finish before the first failure is raised, so a retry never races with an earlier writer.
    """
    # Session config is shared, so apply small_scans around the pool or the first step to finish could reset it.
    with small_scans(spark), ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def run_with_retries[Result](
    name: str, step: Callable[[], Result], retries: int
) -> Result:
    """Run a step, retrying up to ``retries`` times on failure. Raises if the final attempt fails."""
    for _ in range(retries):
        try:
            return step()
        except Exception:
            log.exception("Task %r failed and is tried again.", name)
    return step()
