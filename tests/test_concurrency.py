from __future__ import annotations

import time

import pytest

from smelthouse.concurrency import map_jobs


def test_map_jobs_preserves_input_order(spark):
    assert map_jobs(
        spark, lambda size: spark.range(size).count(), range(12, 0, -1)
    ) == list(range(12, 0, -1))


def test_failure_cancels_jobs_not_yet_submitted(spark):
    def run_job(should_fail: bool) -> None:
        if should_fail:
            raise ValueError("first job")
        time.sleep(0.5)
        spark.range(10**13).selectExpr("max(hash(id))").collect()

    start_time = time.monotonic()
    with pytest.raises(ValueError, match="first job"):
        map_jobs(spark, run_job, [True, False])
    assert time.monotonic() - start_time < 60
