"""An index of integer vectors, keyed by nearest pivot and distance to that pivot.

Each pivot's vectors are partitioned into annuli at distance quantiles (based on Jagadish et al.,
2005). A directory of bounded size stores each annulus's radii and maximum squared norm. From these,
the triangle inequality bounds the inner product of a query with any vector in the annulus.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import Columns, CachedBroadcast, map_slices
from tickloom.llm.tables import checkpoint
from tickloom.llm.words import expand_ranges

MAX_PIVOTS = 4_096
# Maximum number of training vectors per pivot. Pivot choice affects performance but never results.
SAMPLE_PER_PIVOT = 16

_ANNULI_PER_PIVOT = 4
_KMEANS_ITERATIONS = 4
_SAMPLE_BATCH_SIZE = 1_024
# Distances are computed by subtracting large floats. This tolerance, relative to the squared terms,
# covers the rounding error.
_ROUNDING_TOLERANCE = 1e-6


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert integer lists to matrix rows, truncated or zero-padded to ``dim`` columns."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    if (lengths == dim).all():
        return values.reshape(len(lengths), dim)
    columns, rows = expand_ranges(np.zeros_like(lengths), lengths)
    matrix = np.zeros((len(lengths), dim), np.int64)
    in_bounds = columns < dim
    matrix[rows[in_bounds], columns[in_bounds]] = values[in_bounds]
    return matrix


def squared_lengths(matrix: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row as a float."""
    return np.square(matrix, dtype=float).sum(axis=1)


def _pivot_distances(matrix: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_norm_sums = squared_lengths(matrix)[:, None] + squared_lengths(pivots)
    return np.sqrt(
        np.maximum(squared_norm_sums - 2 * (matrix.astype(float) @ pivots.T), 0)
    )


@dataclass(frozen=True)
class PivotDirectory:
    """The pivots, plus the id, radii and maximum squared norm of each non-empty annulus."""

    pivots: np.ndarray
    annuli: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    longest: np.ndarray

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on the inner product for each query and annulus.

        ``2 dot(q, x) = |q|^2 + |x|^2 - |q - x|^2``, and ``|q - x|`` is at least the gap between the
        query's distance to the pivot and the annulus's radii.
        """
        pivot_distances = _pivot_distances(queries, self.pivots)[
            :, self.annuli // _ANNULI_PER_PIVOT
        ]
        gap = np.maximum(
            np.maximum(pivot_distances - self.outer, self.inner - pivot_distances), 0
        )
        query_sq_norms = squared_lengths(queries)[:, None]
        bounds = np.minimum(
            (query_sq_norms + self.longest - gap**2) / 2,
            np.sqrt(query_sq_norms * self.longest),
        )
        return bounds + _ROUNDING_TOLERANCE * (
            query_sq_norms + self.longest + self.outer**2
        )


@dataclass(frozen=True)
class PivotIndex:
    """``entries`` holds every vector with its annulus, and ``sizes`` the row count per annulus."""

    entries: DataFrame
    sizes: DataFrame
    directory: PivotDirectory


def build_index(vectors: DataFrame) -> PivotIndex | None:
    """Build an index over ``vec_id`` and ``vector`` rows, or return None if the input is empty."""
    num_vectors, dim = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    if num_vectors == 0:
        return None
    pivots = _fit_pivots(
        vectors, min(math.ceil(math.sqrt(num_vectors) / 8), MAX_PIVOTS), dim
    )
    broadcast_pivots = CachedBroadcast(vectors.sparkSession, pivots)

    def assign_pivots(batch: pa.RecordBatch) -> Columns:
        matrix = as_matrix(batch["vector"], dim)
        distances = _pivot_distances(matrix, broadcast_pivots.get())
        nearest = distances.argmin(axis=1), distances.min(axis=1)
        return *batch.columns, *nearest, squared_lengths(matrix)

    schema = (
        "vec_id bigint, vector array<bigint>, pivot int, distance double, square double"
    )
    assigned = map_slices(
        vectors, assign_pivots, schema, texts=(), row_bytes=len(pivots) + dim
    )
    assigned = checkpoint(assigned.withColumn("entry", F.monotonically_increasing_id()))

    quantiles = [i / _ANNULI_PER_PIVOT for i in range(1, _ANNULI_PER_PIVOT)]
    radii = assigned.groupBy("pivot").agg(
        F.percentile_approx("distance", quantiles, 100).alias("radii")
    )
    annulus_offset = F.size(
        F.filter("radii", lambda radius: radius < F.col("distance"))
    )
    # Checkpoint the approximate radii so every consumer sees the same values. One row per pivot.
    entries = assigned.join(F.broadcast(checkpoint(radii)), "pivot")
    entries = entries.withColumn(
        "annulus", F.col("pivot") * _ANNULI_PER_PIVOT + annulus_offset
    )
    annuli = checkpoint(
        entries.groupBy("annulus").agg(
            F.min("distance").alias("inner"),
            F.max("distance").alias("outer"),
            F.max("square").alias("longest"),
            F.count("*").alias("entries"),
        )
    )
    directory_table = annuli.drop("entries").toArrow().sort_by("annulus")
    return PivotIndex(
        entries.select("annulus", "entry", "vec_id", "vector"),
        annuli.select("annulus", "entries"),
        PivotDirectory(
            pivots, *(column.to_numpy() for column in directory_table.columns)
        ),
    )


def _fit_pivots(vectors: DataFrame, num_pivots: int, dim: int) -> np.ndarray:
    """Fit pivots by running a few k-means iterations on a sample of the vectors."""
    sample_df = vectors.orderBy(F.xxhash64("vec_id", "vector")).limit(
        num_pivots * SAMPLE_PER_PIVOT
    )
    sample = as_matrix(sample_df.toArrow()["vector"], dim).astype(float)
    batches = np.array_split(sample, math.ceil(len(sample) / _SAMPLE_BATCH_SIZE))
    pivots = sample[:num_pivots]
    for _ in range(_KMEANS_ITERATIONS):
        nearest = np.concatenate(
            [_pivot_distances(batch, pivots).argmin(axis=1) for batch in batches]
        )
        pivots = np.stack(
            [sample[nearest == pivot].mean(axis=0) for pivot in np.unique(nearest)]
        )
    return pivots
