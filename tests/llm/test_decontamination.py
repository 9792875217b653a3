"""Tests that the prefix filter finds every window that a brute-force search finds."""

import random
from unittest import mock

import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
    BLANK_TEXTS,
    EDGE_CASE_TEXTS,
    assert_keeps_other_columns,
    collect_sorted_by_id,
    count_row_occurrences,
    documents,
    generate_text,
    table,
    with_clashing_columns,
    words,
)
from tickloom.llm.decontamination import OverlapConfig, find_contamination
from tickloom.llm.tables import SCHEMAS


def collect_contamination_hits(spark, texts, items, **options):
    benchmark_df = table(spark, SCHEMAS["benchmark"], items)
    results = []
    for row in collect_sorted_by_id(
        find_contamination(documents(spark, texts), benchmark_df, **options)
    ):
        hit_positions = [
            i for span in row["hit_spans"] for i in range(span["start"], span["end"])
        ]
        assert row["n_hit"] == len(hit_positions) == len(set(hit_positions))
        results.append((row["n_words"], set(hit_positions), row["item_ids"]))
    return results


@pytest.mark.parametrize("block_bytes", [1 << 24, 150])
def test_edge_cases_match_brute_force_with_single_and_multiple_blocks(
    spark, block_bytes
):
    item_words = words(1, 25)
    items = [
        (9, " ".join(item_words)),
        (10, " ".join(item_words[5:])),
        (2, "Two_words!"),
        (3, "É"),
        (3, "one"),
    ]
    items += [(None, "no name here"), (4, "a " * 30), (4, "a " * 30), (5, "?!")]
    items += enumerate(BLANK_TEXTS, 20)
    texts = [
        ", ".join(item_words).upper(),
        " ".join(item_words[:9]),
        # A window split across adjacent rows must not match.
        *[" ".join(item_words[:5]), " ".join(item_words[5:10])] * 3,
        f"{generate_text(2, 150_000)} {' '.join(item_words[15:])}",
        "two WORDS two-words words two",
        "No name here",
        "a " * 9,
        "a " * 300_000,
        *EDGE_CASE_TEXTS,
    ]
    actual = collect_contamination_hits(spark, texts, items, block_bytes=block_bytes)
    assert actual == brute_force.compute_contamination(texts, items)
    assert actual[0][2] == ["10", "9"]


def test_small_vocabulary_matches_brute_force(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices("abc", k=rng.randint(0, 300))) for _ in range(100)]
    items = [(n, " ".join(rng.choices("abc", k=rng.randint(5, 30)))) for n in range(40)]
    assert collect_contamination_hits(
        spark, texts, items
    ) == brute_force.compute_contamination(texts, items)


def test_partial_containment_tolerates_one_word_substitution(spark):
    item_words = [f"w{i}" for i in range(12)]
    single_edit_texts = [
        " ".join([*item_words[:i], "other", *item_words[i + 1 :]]) for i in range(12)
    ]
    double_edit_text = single_edit_texts[3].replace("w8", "other")
    overlap = OverlapConfig(window_words=12, containment=0.7)
    actual = collect_contamination_hits(
        spark,
        [*single_edit_texts, double_edit_text],
        [(1, " ".join(item_words))],
        overlap=overlap,
    )
    assert [len(hit_positions) for _, hit_positions, _ in actual] == [12] * 12 + [0]


def test_large_benchmark_is_joined_without_collecting_to_driver(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choices("abc", k=rng.randint(0, 700))) for _ in range(20)]
    items = [(n, " ".join(rng.choices("abc", k=rng.randint(6, 20)))) for n in range(20)]
    overlap = OverlapConfig(containment=0.7)
    expected = collect_contamination_hits(spark, texts, items, overlap=overlap)
    with mock.patch(
        "tickloom.llm.decontamination._shared_index", side_effect=AssertionError
    ):
        assert (
            collect_contamination_hits(
                spark, texts, items, overlap=overlap, block_bytes=100
            )
            == expected
        )
    assert any(hit_positions for _, hit_positions, _ in expected)


def test_empty_benchmark_produces_no_hits(spark):
    assert collect_contamination_hits(spark, ["a b", None], []) == [
        (2, set(), []),
        (0, set(), []),
    ]


def test_handles_null_and_duplicate_ids_and_conflicting_columns(spark):
    rows = [(1, "a b c"), (1, "a b c"), (1, "c"), (None, "a b"), (None, None)]
    input_df = with_clashing_columns(table(spark, SCHEMAS["documents"], rows))
    benchmark_df = with_clashing_columns(
        table(spark, SCHEMAS["benchmark"], [(1, "a b")])
    )
    result_df = find_contamination(input_df, benchmark_df)
    assert count_row_occurrences(result_df, "doc_id", "n_hit") == {
        (1, 2): 2,
        (1, 0): 1,
        (None, 2): 1,
        (None, 0): 1,
    }
    assert_keeps_other_columns(result_df, "n_words", "n_hit", "hit_spans", "item_ids")
