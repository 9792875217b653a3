"""Tests for the key prefilter: no false negatives, few false positives and unchanged join results."""

from tests.conftest import with_settings
from tests.llm.corpus import count_row_occurrences
from tickloom.llm.sieve import join_known_keys, prefilter_by_key
from tickloom.operators.groups import MAX_BROADCAST_ROWS_SETTING


def make_keyed_df(spark, stop, step=1):
    return spark.range(0, stop, step).selectExpr("id AS cell", "xxhash64(id) AS key")


def test_prefilter_keeps_known_keys_with_few_false_positives(spark):
    session = with_settings(spark, {MAX_BROADCAST_ROWS_SETTING: "250"})
    input_df = make_keyed_df(session, 100_000)
    known_keys_df = make_keyed_df(session, 100_000, 100)
    retained_ids = {
        row.cell for row in prefilter_by_key(input_df, known_keys_df).collect()
    }
    assert retained_ids >= set(range(0, 100_000, 100))
    assert len(retained_ids) < 2_500


def test_join_results_match_with_and_without_prefilter(any_spark):
    input_df = make_keyed_df(any_spark, 2_000)
    known_keys_df = make_keyed_df(any_spark, 3_000, 7).select("key")
    joined_df = join_known_keys(input_df, known_keys_df.union(known_keys_df))
    assert count_row_occurrences(joined_df, "cell") == {
        (row_id,): 2 for row_id in range(0, 2_000, 7)
    }
    assert join_known_keys(input_df, known_keys_df.limit(0)).isEmpty()
