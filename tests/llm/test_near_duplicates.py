"""Tests that near-duplicate groups match a brute-force all-pairs comparison."""

import random
from unittest import mock

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpus import (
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
from tickloom.llm import near_duplicates
from tickloom.llm.minhash import MinHashConfig, Sketcher
from tickloom.llm.near_duplicates import (
    TILE_SHINGLES,
    drop_near_duplicates,
    find_near_duplicates,
)
from tickloom.llm.tables import SCHEMAS

TRIGRAM_CONFIG = MinHashConfig(shingle_words=3, similarity=0.85)


def assert_matches_all_pairs(spark, texts, config, **options):
    expected = brute_force.near_duplicate_groups(
        dict(enumerate(texts)), config.shingle_words, config.similarity
    )
    actual = collect_sorted_by_id(
        find_near_duplicates(documents(spark, texts), config, **options)
    )
    assert [(row["n_shingles"], row["component_id"]) for row in actual] == list(
        expected.values()
    )
    assert all(row["kept"] == (row["doc_id"] == row["component_id"]) for row in actual)
    return [row["component_id"] for row in actual]


def apply_random_edits(original, rng, num_edits):
    edited = list(original)
    for index in rng.sample(range(len(edited)), num_edits):
        edited[index] = f"new{rng.random()}"
    return edited


def test_handles_edge_case_texts_threshold_ties_and_transitive_matches(spark):
    distinct_words = [f"w{index}" for index in range(22)]
    rng = random.Random(1)
    # 17 of 20 shingles is exactly the 85% threshold; 16 of 20 is below it.
    at_threshold = [
        " ".join(part)
        for part in (distinct_words, distinct_words[:19], distinct_words[4:])
    ]
    chain = [words(1, 80)]
    for _ in range(12):
        chain.append(apply_random_edits(chain[-1], rng, 2))
    rng.shuffle(chain)
    long_text = generate_text(2, 120_000)
    short_texts = [
        "One",
        "one two",
        "ONE\ttwo\n",
        "two one",
        "one two one",
        "é",
        "É",
        "a a a",
        "a a a a",
    ]
    texts = [
        *at_threshold,
        *map(" ".join, chain),
        long_text,
        f"{long_text} end",
        *short_texts,
        *EDGE_CASE_TEXTS * 2,
    ]
    components = assert_matches_all_pairs(spark, texts, TRIGRAM_CONFIG)
    assert components[:18] == [0, 0, 2, *[3] * 13, 16, 16]


def test_finds_pairs_missed_by_initial_centers_across_tiles(spark):
    """Template variants share buckets, but each matches only its own truncated copy."""
    template = [f"w{index}" for index in range(400)]
    rng = random.Random(2)
    variants = [apply_random_edits(template, rng, 3) for _ in range(30)]
    texts = [
        " ".join(tokens) for variant in variants for tokens in (variant, variant[:-1])
    ]
    unigram_config = MinHashConfig(shingle_words=1, similarity=0.99, band_rows=1)
    components = assert_matches_all_pairs(
        spark, texts, unigram_config, tile_shingles=8_000
    )
    assert components == [index // 2 * 2 for index in range(60)]


def test_skips_pairwise_comparison_for_templated_pages(spark):
    template = [generate_text(seed, 24) for seed in range(6)]
    texts = [f" field{index} ".join(template) for index in range(300)]
    with mock.patch.object(
        near_duplicates, "_links_of_strays", side_effect=AssertionError
    ):
        components = assert_matches_all_pairs(
            spark, texts, TRIGRAM_CONFIG, tile_shingles=5_000
        )
    assert components == list(range(300))


@pytest.mark.parametrize("tile", [TILE_SHINGLES, 3_000])
def test_handles_large_loosely_connected_cluster(spark, tile):
    variants, rng = [words(3, 150)], random.Random(3)
    for _ in range(300):
        variants.append(
            apply_random_edits(rng.choice(variants[:30]), rng, rng.randint(0, 5))
        )
    texts = list(map(" ".join, variants))
    components = assert_matches_all_pairs(
        spark, texts, TRIGRAM_CONFIG, tile_shingles=tile
    )
    assert 5 < len(set(components)) < 100


def test_handles_null_and_duplicate_ids_and_column_collisions(spark):
    a, b, c = (generate_text(seed, 30) for seed in "abc")
    rows = [
        (5, a),
        (5, a),
        (None, a),
        (7, a),
        (7, b),
        (None, c),
        (None, None),
        (9, ""),
        (9, ""),
    ]
    input_df = with_clashing_columns(table(spark, SCHEMAS["documents"], rows))
    assert count_row_occurrences(
        find_near_duplicates(input_df), "doc_id", "component_id", "kept"
    ) == {
        (5, 5, True): 2,
        (None, 5, False): 1,
        (7, 5, False): 1,
        (7, 7, True): 1,
        (None, None, True): 2,
        (9, 9, True): 2,
    }
    deduplicated_df = drop_near_duplicates(input_df)
    expected = [(5, a), (7, b), (None, c), (None, None), (9, "")]
    assert count_row_occurrences(deduplicated_df, "doc_id", "text") == dict.fromkeys(
        expected, 1
    )
    assert deduplicated_df.columns == input_df.columns
    assert_keeps_other_columns(deduplicated_df)


@pytest.mark.parametrize("size", [10, 100, 5_000])
def test_signature_match_rate_approximates_jaccard_similarity(size):
    """With ten shingles nearly all bins are filled by densification."""
    sketcher = Sketcher(MinHashConfig())
    rng = np.random.default_rng(4)
    bin_matches = []
    for _ in range(300):
        shingles = rng.integers(0, 2**64, size, np.uint64)
        subsets = shingles[: size * 9 // 10], shingles[size // 10 :]
        first, second = (sketcher.signature(np.sort(subset)) for subset in subsets)
        bin_matches.append(first == second)
    assert np.mean(bin_matches) == pytest.approx(0.8, abs=0.01)
    assert np.reshape(bin_matches, (300, -1, 6)).all(axis=2).any(axis=1).all()
