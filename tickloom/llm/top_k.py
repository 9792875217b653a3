"""Exact top-k inner product search over a pivot-distance index (see :mod:`.pivot_index`).

Each query sorts the annuli by their upper bound and probes them in rounds of increasing size. After
each round, its k-th best score becomes the threshold, and annuli with a bound below it are pruned.

Each annulus is split into shards and the queries probing it into groups, both of bounded size, and
a task multiplies one shard by one group. This avoids skew from a heavily duplicated vector or from
an annulus that every query probes.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.scores import finite_or_null
from tickloom.llm.batches import Columns, CachedBroadcast, map_slices
from tickloom.llm.pivot_index import (
    PivotDirectory,
    PivotIndex,
    as_matrix,
    build_index,
    squared_lengths,
)
from tickloom.llm.tables import checkpoint
from tickloom.sources.store import create_empty_dataframe

_CANDIDATE_SCHEMA = "query bigint, vec_id bigint, score bigint"
_MAX_SCORE = np.iinfo(np.int64).max
_NO_THRESHOLD = -_MAX_SCORE
# Inner products are exact in float64 and int64 while the product of the norms is below these limits.
_FLOAT_EXACT_LIMIT = 2.0**52
_INT_EXACT_LIMIT = 2.0**62
_INITIAL_PROBE_COUNT = 4
_PROBE_GROWTH_FACTOR = 8
_MAX_SCORES_PER_BATCH = 1 << 20


def quantize(vector: Column | str, scale: float = 64) -> Column:
    """Quantize each component x to ``floor(scale * x)``, clamped to int64; null if not finite."""
    return F.transform(
        vector, lambda x: F.floor(finite_or_null(x.cast("double")) * scale)
    )


def top_inner_products(
    queries: DataFrame, vectors: DataFrame, k: int, block_rows: int = 8_192
) -> DataFrame:
    """Return up to ``k`` top matches per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``queries`` has ``query_id`` and ``vectors`` has ``vec_id``; both have a ``vector`` of integers.
    Ranks start at 1 and ties go to the smaller ``vec_id``. A query never matches a row with its own
    id. ``block_rows`` bounds the vectors and queries per task and does not affect the result.

    Rows with a null id, vector or component are dropped. Scores are clamped to +/-(2^63 - 1), and
    shorter vectors are zero-padded. Vectors and queries are not deduplicated: each row is handled
    separately. The result is empty if either input is empty. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = queries.sparkSession
    index = build_index(_select_valid_vectors(vectors, "vec_id"))
    keyed_queries = _select_valid_vectors(queries, "query_id").withColumn(
        "query", F.monotonically_increasing_id()
    )
    queries = checkpoint(keyed_queries)
    top_k = create_empty_dataframe(spark, f"{_CANDIDATE_SCHEMA}, rank int")
    if index is not None:
        directory = CachedBroadcast(spark, index.directory)
        probe_range = slice(0, _INITIAL_PROBE_COUNT)
        while probe_range.start < len(index.directory.annuli):
            thresholds = top_k.filter(F.col("rank") == k).selectExpr(
                "query", "score AS floor"
            )
            query_state = queries.join(thresholds, "query", "left")
            query_state = query_state.withColumn(
                "floor", F.coalesce("floor", F.lit(_NO_THRESHOLD))
            )
            probes = checkpoint(
                _plan_probes(query_state, index, directory, probe_range)
            )
            if probes.isEmpty():
                break
            candidates = _scan_annuli(probes, query_state, index, k, block_rows)
            top_k = checkpoint(_keep_top_k(top_k.drop("rank").union(candidates), k))
            probe_range = slice(
                probe_range.stop, probe_range.stop * _PROBE_GROWTH_FACTOR
            )
    return top_k.join(queries, "query").select("query_id", "rank", "vec_id", "score")


def _select_valid_vectors(df: DataFrame, id_column: str) -> DataFrame:
    typed = df.select(
        F.col(id_column).cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    is_valid = F.col(id_column).isNotNull() & F.forall("vector", F.isnotnull)
    return typed.toDF(id_column, "vector").filter(is_valid)


def _keep_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.withColumn("rank", rank).filter(F.col("rank") <= k)


def _plan_probes(
    queries: DataFrame,
    index: PivotIndex,
    directory: CachedBroadcast[PivotDirectory],
    probe_range: slice,
) -> DataFrame:
    """For each query, select the annuli ranked in ``probe_range`` that can reach its threshold."""
    dim = index.directory.pivots.shape[1]
    n_annuli = len(index.directory.annuli)

    def plan_batch(batch: pa.RecordBatch) -> Columns:
        matrix = as_matrix(batch["vector"], dim)
        # Compute bounds one query at a time so they are bit-identical and sort the same each round.
        bounds = np.concatenate(
            [directory.get().bounds(query[None]) for query in matrix]
        )
        order = (-bounds).argsort(axis=1, kind="stable")[:, probe_range]
        upper_bounds = np.take_along_axis(bounds, order, axis=1).clip(_NO_THRESHOLD)
        should_probe = upper_bounds >= batch["floor"].to_numpy()[:, None]
        return (
            batch["query"].take(should_probe.nonzero()[0]),
            directory.get().annuli[order[should_probe]],
        )

    return map_slices(
        queries, plan_batch, "query bigint, annulus int", (), row_bytes=dim + n_annuli
    )


def _scan_annuli(
    probes: DataFrame, queries: DataFrame, index: PivotIndex, k: int, block_rows: int
) -> DataFrame:
    """Cogroup each shard of an annulus with each group of queries probing it, and score them."""
    group_counts = probes.groupBy("annulus").agg(
        F.ceil(F.count("*") / block_rows).alias("groups")
    )
    splits = group_counts.join(index.sizes, "annulus")
    # Safe to broadcast: one row per annulus, and the pivot count bounds the number of annuli.
    splits = F.broadcast(
        splits.withColumn("shards", F.ceil(F.col("entries") / block_rows))
    )
    replicated_queries = (
        # Force a sort-merge join: probes are tiny on disk, so Spark would otherwise broadcast them.
        probes.hint("merge")
        .join(queries, "query")
        .join(splits, "annulus")
        .selectExpr(
            "annulus",
            "explode(sequence(0, shards - 1)) AS shard",
            "pmod(xxhash64(query), groups) AS group",
            *queries.columns,
        )
    )
    entries = index.entries.join(splits, "annulus").selectExpr(
        "annulus AS home",
        "pmod(xxhash64(entry), shards) AS shard",
        "explode(sequence(0, groups - 1)) AS group",
        "vec_id",
        "vector",
    )
    blocks = replicated_queries.groupBy("annulus", "shard", "group")
    dim = index.directory.pivots.shape[1]
    cogrouped = blocks.cogroup(entries.groupBy("home", "shard", "group"))
    return cogrouped.applyInArrow(
        lambda group, shard: _scan_block(group, shard, k, dim), _CANDIDATE_SCHEMA
    )


def _scan_block(queries: pa.Table, entries: pa.Table, k: int, dim: int) -> pa.Table:
    """Return each query's top ``k`` entries in this block that meet its score threshold."""
    entries = entries.sort_by("vec_id")
    ids = entries["vec_id"].to_numpy()
    vectors = as_matrix(entries["vector"], dim)
    candidates = [np.zeros((3, 0), np.int64)]
    for batch in (
        queries.to_batches(max(_MAX_SCORES_PER_BATCH // len(ids), 1))
        if len(ids)
        else ()
    ):
        scores = _inner_products(as_matrix(batch["vector"], dim), vectors)
        scores[batch["query_id"].to_numpy()[:, None] == ids] = _NO_THRESHOLD - 1
        kth_idx = max(len(ids) - k, 0)
        kth_scores = np.partition(scores, kth_idx, axis=1)[:, kth_idx]
        thresholds = np.maximum(kth_scores, batch["floor"].to_numpy())[:, None]
        is_above = scores > thresholds
        is_tied = scores == thresholds
        max_ties = k - is_above.sum(axis=1, keepdims=True)
        rows, columns = (
            is_above | (is_tied & (is_tied.cumsum(axis=1) <= max_ties))
        ).nonzero()
        query_keys = batch["query"].to_numpy()[rows]
        candidates.append(np.stack([query_keys, ids[columns], scores[rows, columns]]))
    return pa.table(
        list(np.concatenate(candidates, axis=1)), ["query", "vec_id", "score"]
    )


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using much faster float math when no sum can reach 2^53."""
    query_norms = np.sqrt(squared_lengths(queries))
    vector_norms = np.sqrt(squared_lengths(vectors))
    if query_norms.max() * vector_norms.max() < _FLOAT_EXACT_LIMIT:
        return (queries.astype(float) @ vectors.astype(float).T).astype(np.int64)
    scores = queries @ vectors.T
    for row in np.flatnonzero(query_norms * vector_norms.max() >= _INT_EXACT_LIMIT):
        may_overflow = query_norms[row] * vector_norms >= _INT_EXACT_LIMIT
        exact_scores = vectors[may_overflow].astype(object) @ queries[row].astype(
            object
        )
        scores[row, may_overflow] = exact_scores.clip(_NO_THRESHOLD, _MAX_SCORE)
    return scores
