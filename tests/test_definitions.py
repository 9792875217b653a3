"""Check that every job with an exact definition matches its reference SQL query."""

from functools import cache, partial

import pytest

from tests.compare import assert_same_rows, run_sql
from tests.conftest import SMALL_TASK_SETTINGS, with_settings
from tickloom.catalog import discover_jobs
from tickloom.definitions import list_sql_jobs, load_job_sql

JOBS = discover_jobs()
# Jobs that use a fallback code path when a group or broadcast would be too large.
SPLITTING_JOBS = [
    "baseline_zscore_stream",
    "cusum_level_shifts",
    "daily_risk_summary",
    "ewma_zscore_stream",
    "higher_lower_backfill",
    "higher_lower_stream",
    "higher_lower_unbounded",
    "momentum_indicators",
    "rising_chains",
    "robust_zscore_outliers",
    "sigma_clipped_stats",
    "stale_price_runs",
    "zscore_distribution_drift",
    "zscore_forward_returns",
    "zscore_round_trips",
    "zscore_trailing_per_tick",
    "zscore_vs_next_move",
]
# Expected row counts for jobs that produce output even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {"watermark_delay_sweep": 9, "stream_progress_monitor": 12}


@cache
def expected_rows(job, data_dir):
    return run_sql(data_dir, load_job_sql(job))


def check_against_sql(spark, job, data_dir, settings=None):
    result = JOBS[job](with_settings(spark, settings or {}), data_dir).toArrow()
    assert_same_rows(result, expected_rows(job, data_dir))


def test_every_sql_definition_has_a_job():
    assert set(list_sql_jobs()) <= set(JOBS)


@pytest.mark.parametrize("job", list_sql_jobs())
def test_matches_sql_on_sample_tables(job, overlapped, small_sample):
    overlapped(partial(check_against_sql, data_dir=small_sample))


@pytest.mark.parametrize("job", list_sql_jobs())
def test_matches_sql_on_edge_cases(job, overlapped, awkward_feed):
    overlapped(partial(check_against_sql, data_dir=awkward_feed))
    assert expected_rows(
        job, awkward_feed
    ).num_rows, "the feed gives this job nothing to show"


@pytest.mark.parametrize("job", SPLITTING_JOBS)
def test_matches_sql_when_groups_are_split(job, overlapped, awkward_feed):
    overlapped(
        partial(check_against_sql, data_dir=awkward_feed, settings=SMALL_TASK_SETTINGS)
    )


@pytest.mark.parametrize("job", JOBS)
def test_row_count_on_empty_tables(job, overlapped, empty_feed):
    def check(spark, job):
        assert JOBS[job](
            spark, empty_feed
        ).toArrow().num_rows == EMPTY_INPUT_ROW_COUNTS.get(job, 0)

    overlapped(check)
