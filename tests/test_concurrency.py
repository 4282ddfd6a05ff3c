"""Concurrent steps: all run when they succeed; the first error is raised and the rest stop."""

from __future__ import annotations

import threading

import pytest

from ovenline.plans.warehouse import run_concurrently


def test_all_steps_run(spark):
    done = []
    lock = threading.Lock()

    def step(i):
        def run():
            n = spark.range(1000).count()
            with lock:
                done.append((i, n))

        return run

    run_concurrently(spark, [step(i) for i in range(6)], 3, "test-group-ok")
    assert sorted(done) == [(i, 1000) for i in range(6)]


def test_first_error_is_raised(spark):
    started = []

    def failing():
        raise ValueError("made-up failure for the test")

    def slow():
        started.append(1)
        spark.range(2_000_000).selectExpr("sum(id)").collect()

    with pytest.raises(ValueError, match="made-up failure"):
        run_concurrently(spark, [failing] + [slow] * 4, 2, "test-group-fail")
    # The session still works after the group was cancelled.
    assert spark.range(10).count() == 10
