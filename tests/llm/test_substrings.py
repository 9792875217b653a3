"""Tests that LZ factorization against reference blocks removes exactly the words in repeated windows."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    count_row_occurrences,
    documents,
    generate_text,
    table,
    with_clashing_columns,
    words,
)
from tickloom.llm.lempel_ziv import ReferenceBlock
from tickloom.llm.substrings import remove_repeated_passages
from tickloom.llm.tables import SCHEMAS


def assert_matches_brute_force(spark, texts, window, **options):
    rows = collect_sorted_by_id(
        remove_repeated_passages(documents(spark, texts), window, **options)
    )
    for row, expected in zip(
        rows, brute_force.remove_repeats(texts, window), strict=True
    ):
        removed = {
            n
            for span in row["removed_spans"]
            for n in range(span["start"], span["end"])
        }
        assert (row["n_words"], removed, row["text"]) == expected
        assert row["n_removed"] == len(removed)
    return [row["n_removed"] for row in rows]


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("ab", max_size=30).map(" ".join), max_size=5), st.integers(1, 7)
)
def test_long_factors_cover_repeated_windows(texts, window):
    block = ReferenceBlock(pa.array(texts, pa.string()), window)
    covered = [set() for _ in texts]
    for text_index, start, end in zip(*block.long_factors()):
        covered[text_index].update(range(start, end))
    assert covered == [
        removed for _, removed, _ in brute_force.remove_repeats(texts, window)
    ]


def test_finds_overlapping_factors():
    block = ReferenceBlock(pa.array(["a b c d e", "a b c d", "c d e"]), 3)
    assert sorted(zip(*block.long_factors()))[:2] == [(0, 0, 4), (0, 2, 5)]


def test_handles_passages_near_window_length_and_edge_case_texts(spark):
    passage = [f"w{index}" for index in range(200)]
    texts = [
        " ".join(passage),
        f"{generate_text(1, 50)} {' '.join(passage[:34])} {generate_text(2, 50)}",
        "\n\t".join(passage[40:75]),
        " ".join(passage[40:75]).upper(),
        f"{generate_text(3, 150_000)} {' '.join(passage[120:])}",
        f"{generate_text(4, 40)} between {generate_text(4, 40)}",
        "once " * 35,
        "overlapping " * 36,
        "to and fro " * 20_000,
        *EDGE_CASE_TEXTS * 2,
    ]
    removed_counts = assert_matches_brute_force(spark, texts, 35)
    assert removed_counts[:9] == [115, 0, 35, 0, 80, 80, 0, 36, 60_000]


@pytest.mark.parametrize(
    ("window", "block_segments"), [(1, 2_000), (12, 2_000), (12, 3)]
)
def test_handles_common_lines_and_small_vocabulary(spark, window, block_segments):
    rng, common_line = random.Random(5), words(5, 14)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 60))) for _ in range(60)]
    texts += [
        " ".join([*words(n, 9), *common_line[: 8 + n % 7], *words(f"{n}", 9)])
        for n in range(60)
    ]
    assert any(
        assert_matches_brute_force(spark, texts, window, block_segments=block_segments)
    )


def test_handles_null_and_duplicate_ids_and_column_collisions(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (1, "x y z"),
        (None, "q b c"),
        (None, "p q r"),
        (),
    ]
    input_df = with_clashing_columns(table(spark, SCHEMAS["documents"], rows))
    assert count_row_occurrences(
        remove_repeated_passages(input_df, 2), "doc_id", "text"
    ) == {
        (1, ""): 2,
        (1, "x y z"): 1,
        (None, "q"): 1,
        (None, "p q r"): 1,
        (None, ""): 1,
    }
