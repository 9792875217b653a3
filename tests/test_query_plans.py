"""Tests for the physical plan properties that determine job cost at scale."""

import re

import pytest

from tickloom.catalog import discover_jobs

# Maximum number of shuffles allowed per job.
EXPECTED_SHUFFLES = {
    "approx_moving_quantiles": 2,
    "higher_lower_wait_profile": 3,
    "moving_stats_each_horizon": 2,
    "price_bars": 2,
    "zscore_every_tick": 4,
    "zscore_horizon_agreement": 1,
    "zscore_trailing_per_tick": 1,
    "zscore_vs_next_move": 2,
}


@pytest.fixture
def plan_of(spark, small_sample, capsys):
    """Return a function that gets a job's plan, with auto-broadcast off to simulate large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)

    def explain(job):
        discover_jobs()[job](session, small_sample).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("job", EXPECTED_SHUFFLES)
def test_plan_is_partitioned_and_within_shuffle_limit(job, plan_of):
    plan = plan_of(job)
    assert len(re.findall(r"\(\d+\) Exchange", plan)) <= EXPECTED_SHUFFLES[job]
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|BatchEvalPython|Broadcast", plan
    )


def test_archive_scan_uses_column_pruning_and_predicate_pushdown(plan_of):
    plan = plan_of("moving_stats_each_horizon")
    assert "ReadSchema: struct<symbol:string,price:double,event_time:timestamp>" in plan
    assert "GreaterThan(price,0.0)" in plan


def test_each_topic_is_parsed_once(plan_of):
    assert plan_of("zscore_sentinel_literal").count("from_json(") == 2


def test_price_bars_plan_has_no_sort(plan_of):
    assert "Sort" not in plan_of("price_bars")
