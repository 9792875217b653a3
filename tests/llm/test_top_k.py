"""Tests that top-k search matches brute force exactly while scoring fewer candidates."""

import math

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpus import table, with_clashing_columns
from tickloom.llm.pivot_index import build_index
from tickloom.llm.top_k import quantize, top_inner_products

VECTORS, QUERIES = (
    f"{name} bigint, vector array<bigint>" for name in ("vec_id", "query_id")
)


def search(spark, queries, vectors, k, **options):
    input_dfs = table(spark, QUERIES, queries), table(spark, VECTORS, vectors)
    result_df = top_inner_products(*map(with_clashing_columns, input_dfs), k, **options)
    return sorted(map(tuple, result_df.collect()))


def generate_clustered_vectors(count):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(8, 6))
    centroids *= 200 / np.linalg.norm(centroids, axis=1, keepdims=True)
    return (
        centroids[rng.integers(8, size=count)] + rng.normal(0, 8, (count, 6))
    ).astype(int)


def test_handles_duplicate_vectors_and_mixed_norms_in_small_blocks(spark):
    matrix = generate_clustered_vectors(1_500)
    matrix[::3], matrix[1::50], matrix[2::50] = matrix[0], 0, matrix[2::50] * 3
    vectors = list(enumerate(matrix.tolist(), -700))
    actual = search(spark, vectors[::10], vectors, 20, block_rows=40)
    assert actual == brute_force.top_k_inner_products(vectors[::10], vectors, 20)


@pytest.mark.parametrize("largest", [1, 2**29])
def test_handles_ties_and_scores_beyond_float_precision(spark, largest):
    matrix = largest - np.random.default_rng(2).integers(0, 3, (300, 5))
    vectors = list(enumerate(matrix.tolist()))
    actual = search(spark, vectors[:9], vectors, 7)
    assert actual == brute_force.top_k_inner_products(vectors[:9], vectors, 7)


def test_handles_large_norm_outliers_as_candidates_and_queries(spark):
    matrix = generate_clustered_vectors(400)
    matrix[::40] <<= 30
    matrix[1::40] <<= 54
    vectors = list(enumerate(matrix.tolist()))
    actual = search(spark, vectors[:5], vectors, 398)
    assert actual == brute_force.top_k_inner_products(vectors[:5], vectors, 398)


def test_handles_edge_case_rows(spark):
    valid_rows = [(1, [1, 2]), (1, [1, 2]), (2, [3, -4, 5]), (3, []), (4, [-1])]
    valid_rows += [(7, [2**62, 1]), (9, [-(2**63), 2**62]), (10, [2**40, 2**41])]
    invalid_rows = [(None, [9, 9]), (5, None), (6, [9, None])]
    queries = [*valid_rows, (8, [1, 1, 1, 1])]
    actual = search(spark, queries + invalid_rows, valid_rows + invalid_rows, 20)
    assert actual == brute_force.top_k_inner_products(queries, valid_rows, 20)
    assert search(spark, [], valid_rows, 1) == search(spark, valid_rows, [], 1) == []


def test_quantize_rounds_down_and_returns_null_for_non_finite_values(spark):
    vector = [0.999, -0.001, 1 / 64, math.nan, -math.inf, None, 3e38, -3e38]
    input_df = table(spark, "embedding array<float>", [(vector,)])
    expected = [63, -1, 1, None, None, None, 2**63 - 1, -(2**63)]
    assert input_df.select(quantize("embedding")).first()[0] == expected


def test_upper_bounds_hold_and_prune_most_annuli(spark):
    matrix = generate_clustered_vectors(6_000)
    index = build_index(table(spark, VECTORS, list(enumerate(matrix.tolist()))))
    annuli = index.entries.toArrow().sort_by("vec_id")["annulus"].to_numpy()
    scores = matrix[:50] @ matrix.T
    bounds = index.directory.bounds(matrix[:50])
    assert (scores <= bounds[:, index.directory.annuli.searchsorted(annuli)]).all()
    assert (bounds >= np.sort(scores)[:, [-20]]).mean() < 0.3
