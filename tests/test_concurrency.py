"""Tests for running steps concurrently."""

from functools import partial
from threading import Barrier

from cardvigil.runtime.concurrency import run_concurrently


def test_concurrent_steps_have_isolated_local_properties(spark):
    barrier = Barrier(2)

    def run_step(name):
        spark.sparkContext.setLocalProperty("step", name)
        barrier.wait(60)
        return spark.sparkContext.getLocalProperty("step")

    assert run_concurrently(spark, partial(run_step, "a"), partial(run_step, "b")) == [
        "a",
        "b",
    ]
