"""Exact k-nearest-neighbour search over low-dimensional vectors, without a cross join.

Two levels of sampled pivots partition the space into Voronoi cells (as in Lu et al., 2012). For n
points, the first level has cbrt(n) pivots, whose regions serve as shuffle keys. Searching a point's
own region gives an upper bound on the distance to its k-th neighbour, and the point then probes
only the regions whose boundary lies within that bound. Each task partitions its share of a region
into second-level cells and prunes them by the same rule.

Skewed regions are split into shards, and their probes are salted into buckets (``party``). A point
with k duplicates in its own shard probes no other, so heavily duplicated vectors cost no more than
distinct ones.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tickloom.operators.arrays import column_to_numpy
from tickloom.operators.groups import max_group_rows, task_count
from tickloom.session import ship_code_with_tasks
from tickloom.sources.scratch import materialize

# Distances are computed for about this many pairs at a time.
_MAX_PAIRS_PER_BATCH = 1 << 22
# Distances that differ by less than this are ties.
_TIE_TOLERANCE = 2e-7

_POINT_SCHEMA = "id bigint, vector array<double>, region bigint"
_PROBE_SCHEMA = f"{_POINT_SCHEMA}, shard bigint, radius double"
_MATCH_SCHEMA = "id bigint, match_id bigint, distance double"


def nearest_neighbours(points: DataFrame, k: int) -> DataFrame:
    """Return each point's k nearest neighbours: rank (``place``), ``match_id`` and ``distance``.

    ``points`` needs ``id`` and ``vector``. It is read more than once and should be materialized.
    """
    spark = points.sparkSession
    ship_code_with_tasks()
    num_regions = math.ceil(math.cbrt(points.count()))
    sample = (
        points.select("vector")
        .distinct()
        .orderBy(F.xxhash64("vector"))
        .limit(num_regions)
    )
    pivots = _to_matrix(sample.toArrow()["vector"])

    def assign_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest = _nearest_pivots(_to_matrix(batch["vector"]), pivots)
            yield batch.append_column("region", pa.array(nearest))

    def count_splits(df: DataFrame, output_col: str) -> DataFrame:
        """Return the number of splits each region needs, broadcast as one row per pivot."""
        num_splits = F.ceil(F.count("*") / max_group_rows(spark)).alias(output_col)
        return F.broadcast(df.groupBy("region").agg(num_splits))

    def repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
        # Searches are expensive despite their small input, so stop Spark coalescing by size.
        return df.repartition(task_count(spark), *keys).groupBy(*keys)

    assigned_df = materialize(
        points.select("id", "vector").mapInArrow(assign_regions, _POINT_SCHEMA)
    )
    shard_counts = count_splits(assigned_df, "shards")
    sharded_df = assigned_df.join(shard_counts, "region").selectExpr(
        "*", "pmod(xxhash64(id), shards) AS shard"
    )
    shard_groups = repartition_and_group(sharded_df, "region", "shard")
    probe_plan = materialize(
        shard_groups.applyInArrow(
            lambda shard: _plan_probes(shard, pivots, k), _PROBE_SCHEMA
        )
    )

    salt_counts = count_splits(probe_plan, "parties")
    probe_df = (
        probe_plan.join(shard_counts, "region")
        .join(salt_counts, "region")
        .withColumn(
            "shard", F.expr("explode(sequence(nvl(shard, 0), nvl(shard, shards - 1)))")
        )
        .selectExpr(*probe_plan.columns, "pmod(xxhash64(id), parties) AS party")
    )
    build_df = sharded_df.join(salt_counts, "region").selectExpr(
        *(f"{name} AS host_{name}" for name in ("id", "vector", "region", "shard")),
        "explode(sequence(0, parties - 1)) AS host_party",
    )
    candidates = (
        repartition_and_group(probe_df, "region", "shard", "party")
        .cogroup(
            repartition_and_group(build_df, "host_region", "host_shard", "host_party")
        )
        .applyInArrow(lambda left, right: _probe_shard(left, right, k), _MATCH_SCHEMA)
    )
    rank = F.row_number().over(Window.partitionBy("id").orderBy("distance", "match_id"))
    return candidates.withColumn("place", rank).filter(F.col("place") <= k)


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = pc.list_flatten(vectors).to_numpy()
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def _squared_distances(
    points: np.ndarray, targets: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield pairwise squared distances from ``points`` to ``targets`` in batches of rows."""
    batch_size = max(1, _MAX_PAIRS_PER_BATCH // max(len(targets), 1))
    target_sq_norms = (targets**2).sum(axis=1)
    for start in range(0, len(points), batch_size):
        rows = slice(start, start + batch_size)
        sq_dists = -2 * points[rows] @ targets.T
        sq_dists += target_sq_norms
        sq_dists += (points[rows] ** 2).sum(axis=1, keepdims=True)
        yield rows, sq_dists.clip(0, out=sq_dists)


def _nearest_pivots(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    batches = _squared_distances(points, pivots)
    return np.concatenate([sq_dists.argmin(axis=1) for _, sq_dists in batches])


def _cell_distance_bounds(
    points: np.ndarray, pivots: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield lower bounds on the distance from each point to each pivot's cell (0 for its own).

    The boundary between two cells lies on the hyperplane halfway between their pivots.
    """
    for rows, sq_dists in _squared_distances(points, pivots):
        own_cells, inverse = np.unique(sq_dists.argmin(axis=1), return_inverse=True)
        pivot_sq_dists = np.concatenate(
            [batch for _, batch in _squared_distances(pivots[own_cells], pivots)]
        )
        excess = sq_dists - sq_dists.min(axis=1, keepdims=True) - _TIE_TOLERANCE**2
        yield rows, excess.clip(0) / (2 * (np.sqrt(pivot_sq_dists) + _TIE_TOLERANCE))[
            inverse
        ]


def _search_knn(
    points: np.ndarray, candidates: np.ndarray, k: int, radius: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each point's k nearest candidates, unsorted.

    If too few lie within a point's radius, the result is padded with index -1 at about that radius.
    """
    distinct, inverse = np.unique(candidates, axis=0, return_inverse=True)
    order = inverse.argsort(kind="stable")
    capped_indices = order[
        np.arange(len(order)) - inverse[order].searchsorted(inverse[order]) < k
    ]
    pivots = np.random.default_rng(0).choice(
        distinct, math.isqrt(len(distinct)) // 4 + 1, False
    )
    cell_ids = _nearest_pivots(candidates[capped_indices], pivots)
    cells = [capped_indices[cell_ids == cell] for cell in range(len(pivots))]

    nearest = np.full((len(points), k), -1)
    sq_dists = np.repeat((radius[:, None] + _TIE_TOLERANCE) ** 2, k, axis=1)
    search_radius = radius + _TIE_TOLERANCE

    def update_nearest(point_indices: np.ndarray, members: np.ndarray) -> None:
        for batch, new_sq_dists in _squared_distances(
            points[point_indices], candidates[members]
        ):
            rows = point_indices[batch]
            merged_sq_dists = np.hstack([sq_dists[rows], new_sq_dists])
            top_k = merged_sq_dists.argpartition(k - 1, axis=1)[:, :k]
            merged_indices = np.hstack(
                [nearest[rows], np.broadcast_to(members, new_sq_dists.shape)]
            )
            nearest[rows], sq_dists[rows] = (
                np.take_along_axis(a, top_k, 1)
                for a in (merged_indices, merged_sq_dists)
            )
            search_radius[rows] = np.sqrt(sq_dists[rows].max(axis=1)) + _TIE_TOLERANCE

    for rows, bounds in _cell_distance_bounds(points, pivots):
        # Search each point's own cell first, since it shrinks the search radius the most.
        for bound, members in zip(bounds.T, cells):
            update_nearest(rows.start + np.flatnonzero(bound == 0), members)
        for bound, members in zip(bounds.T, cells):
            update_nearest(
                rows.start
                + np.flatnonzero((bound > 0) & (bound <= search_radius[rows])),
                members,
            )
    return nearest, np.sqrt(sq_dists)


def _plan_probes(shard: pa.Table, pivots: np.ndarray, k: int) -> pa.Table:
    """Return the regions each point in a shard must probe. A null shard value means all shards."""
    vectors = _to_matrix(shard["vector"])
    region = shard["region"][0].as_py()
    radius = _search_knn(vectors, vectors, k + 1, np.full(len(vectors), np.inf))[1].max(
        axis=1
    )
    has_k_duplicates = radius < _TIE_TOLERANCE
    probes = []
    for rows, bounds in _cell_distance_bounds(vectors, pivots):
        in_radius = bounds <= radius[rows, None] + _TIE_TOLERANCE
        in_radius[has_k_duplicates[rows]] = np.arange(len(pivots)) == region
        probes.append(np.argwhere(in_radius) + [rows.start, 0])
    point_indices, probed_regions = np.concatenate(probes).T
    return pa.table(
        {
            "id": shard["id"].take(point_indices),
            "vector": shard["vector"].take(point_indices),
            "region": probed_regions,
            "shard": pa.array(
                column_to_numpy(shard, "shard")[point_indices],
                mask=~has_k_duplicates[point_indices],
            ),
            "radius": radius[point_indices],
        }
    )


def _probe_shard(probes: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    """Return each probe's k nearest neighbours within its radius in one shard, excluding itself."""
    ids = column_to_numpy(probes, "id")
    candidate_ids = column_to_numpy(shard, "host_id")
    if not (len(ids) and len(candidate_ids)):
        return pa.table({"id": ids[:0], "match_id": ids[:0], "distance": np.zeros(0)})
    vectors = _to_matrix(probes["vector"])
    candidate_vectors = _to_matrix(shard["host_vector"])
    nearest, _ = _search_knn(
        vectors, candidate_vectors, k + 1, column_to_numpy(probes, "radius")
    )
    probe_indices, slots = np.nonzero(
        (nearest >= 0) & (candidate_ids[nearest] != ids[:, None])
    )
    match_indices = nearest[probe_indices, slots]
    distance = np.linalg.norm(
        vectors[probe_indices] - candidate_vectors[match_indices], axis=1
    )
    return pa.table(
        {
            "id": ids[probe_indices],
            "match_id": candidate_ids[match_indices],
            "distance": distance,
        }
    )
