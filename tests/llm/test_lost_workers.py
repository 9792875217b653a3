"""Tests that results are unchanged when shuffle files are repeatedly lost during a run."""

from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from tests.llm.corpus import count_row_occurrences
from tickloom.llm import queries

# Queries with multiple stages, each reading the output of earlier stages.
MULTI_STAGE_QUERIES = [
    queries.near_duplicate_groups,
    queries.secret_findings,
    queries.token_counts,
    queries.license_notices,
    queries.similar_embeddings,
    queries.repeated_passages,
]


def run_with_worker_loss(spark, action):
    """Run ``action`` while simulating loss of the only worker; return its result and the loss count.

    Each job is disrupted at most once, since Spark aborts a stage after several consecutive failures.
    """
    sc = spark.sparkContext
    scheduler = sc._jsc.sc().dagScheduler()
    host = sc.getConf().get("spark.driver.host")
    disrupted_jobs, loss_count = set(), 0
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(action)
        while wait([future], timeout=0.02).not_done:
            active_jobs = sc.statusTracker().getActiveJobsIds()
            if active_jobs and disrupted_jobs.isdisjoint(active_jobs):
                scheduler.workerRemoved("worker", host, "lost for the test")
                disrupted_jobs.update(active_jobs)
                loss_count += 1
    return future.result(), loss_count


@pytest.mark.parametrize("query", MULTI_STAGE_QUERIES)
def test_worker_loss_does_not_change_results(spark, small_sample, query):
    actual, loss_count = run_with_worker_loss(
        spark, lambda: count_row_occurrences(query(spark, small_sample))
    )
    assert loss_count > 3
    assert actual == count_row_occurrences(query(spark, small_sample))
