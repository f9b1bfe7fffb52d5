"""Test concurrent execution of Spark actions."""

from __future__ import annotations

import threading
import time

import pytest

from blotter.concurrency import side_work
from blotter.storage import SharedPath, materialize, scratch_scope


def test_actions_run_concurrently_with_caller(spark):
    barrier = threading.Barrier(3, timeout=30)
    with side_work(spark) as submit:
        submit(barrier.wait)
        submit(barrier.wait)
        barrier.wait()
    assert not barrier.broken


def test_action_exception_propagates_to_caller(spark):
    with pytest.raises(ZeroDivisionError), side_work(spark) as submit:
        submit(divmod, 1, 0)


def test_caller_exception_leaves_no_running_actions(spark):
    with pytest.raises(KeyError), side_work(spark) as submit:
        future = submit(time.sleep, 0.2)
        raise KeyError
    assert future.done()


def test_action_inherits_job_tags_and_scratch_scope(spark):
    sc = spark.sparkContext
    sc.addJobTag("caller")
    try:
        with scratch_scope(spark), side_work(spark) as submit:
            assert "caller" in submit(sc.getJobTags).result()
            scratch_file = SharedPath(
                spark, submit(materialize, spark.range(3)).result().inputFiles()[0]
            )
            assert scratch_file.exists()
    finally:
        sc.removeJobTag("caller")
    assert not scratch_file.exists()
