"""Tests for running independent job steps concurrently."""

from threading import Barrier, Event

import pytest

from tests.building import Stopped
from tracklake.plans.steps import run_concurrently


def test_steps_run_concurrently_and_inherit_job_description(spark):
    barrier = Barrier(2, timeout=60)
    sc = spark.sparkContext

    def get_description() -> str:
        barrier.wait()
        return sc.getLocalProperty("spark.job.description")

    sc.setJobDescription("nightly")
    try:
        assert run_concurrently(spark, get_description, get_description) == [
            "nightly",
            "nightly",
        ]
    finally:
        sc.setJobDescription(None)


def test_failure_is_raised_after_other_steps_finish(spark):
    failed, finished = Event(), Event()

    def fail():
        failed.set()
        raise Stopped

    def finish_after_failure():
        failed.wait(60)
        spark.range(10).count()
        finished.set()

    with pytest.raises(Stopped):
        run_concurrently(spark, fail, finish_after_failure)
    assert finished.is_set()
