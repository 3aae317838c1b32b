"""Results when shuffle output keeps disappearing, as it does with every executor that is lost."""

from __future__ import annotations

import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from smelthouse.identity.queries import customer_identity_clusters
from smelthouse.incremental.queries import stable_customer_keys
from smelthouse.jobs.queries import load_silver
from smelthouse.plans.queries import fact_sales
from smelthouse.quality.queries import dropped_customer_records, quality_report
from smelthouse.reports.queries import customer_abc_classes
from tests.support import assert_matches_sql, plans_for_huge_tables

# The queries that salt rows, number them by partition, or count them while they are written.
RETRY_SENSITIVE_QUERIES = (
    fact_sales,
    load_silver,
    quality_report,
    dropped_customer_records,
    customer_abc_classes,
    stable_customer_keys,
    customer_identity_clusters,
)
EXECUTOR_LOSS_INTERVAL_SECONDS = 3


@contextmanager
def losing_shuffle_output(spark):
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    finished = threading.Event()

    def lose_everything_repeatedly():
        while not finished.wait(EXECUTOR_LOSS_INTERVAL_SECONDS):
            tracker.removeOutputsOnExecutor(spark.conf.get("spark.executor.id"))

    with ThreadPoolExecutor(1) as pool:
        losses = pool.submit(lose_everything_repeatedly)
        try:
            yield
        finally:
            finished.set()
        losses.result()


def count_retried_stages(spark) -> int:
    status = spark.sparkContext.statusTracker()
    jobs = filter(None, map(status.getJobInfo, status.getJobIdsForGroup("lossy")))
    stages = filter(
        None, (status.getStageInfo(stage) for job in jobs for stage in job.stageIds)
    )
    return sum(stage.currentAttemptId > 0 for stage in stages)


@pytest.mark.exhaustive
def test_results_do_not_change_when_stages_run_again(spark, medium_dir):
    def compare(query) -> None:
        spark.sparkContext.setJobGroup("lossy", query.__name__)
        assert_matches_sql(query(spark, medium_dir), medium_dir, query.__name__)

    with plans_for_huge_tables(spark), losing_shuffle_output(spark), ThreadPoolExecutor(
        1
    ) as pool:
        list(pool.map(compare, RETRY_SENSITIVE_QUERIES))
    assert count_retried_stages(spark) > 0
