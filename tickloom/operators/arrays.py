"""Helpers for applying NumPy and Arrow functions to groups of Spark rows.

Callers must bound the group size, either by time block or by row count; see :mod:`.groups`.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.operators.groups import max_group_rows
from tickloom.session import ship_code_with_tasks

# Large enough to amortize Python call overhead, small enough to fit in the CPU cache.
BUNDLE_ROWS = 30_000


def column_to_numpy(table: pa.Table, name: str) -> np.ndarray:
    """Convert an Arrow column to a NumPy array. Timestamps become epoch microseconds."""
    values = table[name]
    return (
        values.cast(pa.int64()) if pa.types.is_timestamp(values.type) else values
    ).to_numpy()


def take_or_null(table: pa.Table, name: str, rows: np.ndarray) -> pa.ChunkedArray:
    """Return a column's values at the given row indices, with null for index -1."""
    return table[name].take(pa.array(rows, mask=rows < 0))


def nan_as_null(values: np.ndarray) -> pa.Array:
    """Convert a NumPy array to an Arrow array, replacing NaN with null."""
    return pa.array(values, from_pandas=True)


def sort_table(table: pa.Table, order: Sequence[str]) -> pa.Table:
    """Sort a table by non-null numeric or timestamp columns.

    Timestamps are cast to UTC: Spark passes them in the session time zone but accepts only UTC.
    """
    for index, field in enumerate(table.schema):
        if pa.types.is_timestamp(field.type):
            utc_column = table[index].cast(pa.timestamp("us", "UTC"))
            table = table.set_column(index, field.name, utc_column)
    return table.take(
        np.lexsort([column_to_numpy(table, name) for name in reversed(order)])
    )


def compute_group_ids(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Assign each row a dense, zero-based group ID. The key columns must be non-null."""
    group_ids = np.zeros(table.num_rows, np.int64)
    for key in keys:
        encoded = table[key].combine_chunks().dictionary_encode()
        composite_ids = group_ids * len(encoded.dictionary) + encoded.indices.to_numpy()
        group_ids = (
            pa.array(composite_ids)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )
    return group_ids


def trace_path(successors: np.ndarray, start: int = 0) -> np.ndarray:
    """Return the indices visited by following ``successors`` from ``start``.

    Each successor must be a later index or past the end. Pointer doubling avoids a per-index loop.
    """
    size = len(successors)
    jumps = np.append(np.minimum(successors, size), size)
    path = np.array([min(start, size)])
    while path[-1] < size:
        jumps, path = jumps[jumps], np.append(path, jumps[path])
    return path[path < size]


def combine_locally(
    rows: DataFrame, combiner: Callable[[pa.Table], pa.Table], schema: StructType | str
) -> DataFrame:
    """Run a map-side combine over each input partition, in chunks of bounded size.

    Use this where a built-in aggregation does not apply, such as before a custom stateful operator.
    A key may still appear more than once in the output.
    """
    max_rows = max_group_rows(rows.sparkSession)

    def combine_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_rows += batch.num_rows
            if buffered_rows >= max_rows:
                yield from combiner(pa.Table.from_batches(buffer)).to_batches()
                buffer, buffered_rows = [], 0
        if buffer:
            yield from combiner(pa.Table.from_batches(buffer)).to_batches()

    ship_code_with_tasks()
    return rows.mapInArrow(combine_partition, schema)


def apply_sorted(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    function: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Apply a function to each group as a sorted Arrow table."""
    ship_code_with_tasks()
    return rows.groupBy(*keys).applyInArrow(
        lambda t: function(sort_table(t, order)), schema
    )


def apply_on_shared_timeline(
    rows: DataFrame,
    function: Callable[[pa.Table], Iterator[pa.Table]],
    schema: StructType | str,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    reach: int,
) -> DataFrame:
    """Apply a single-series function to many groups at once. ``order[0]`` must be the time column.

    Complete groups are sorted and concatenated. Each row gets a zero-based ``group`` ID and a
    synthetic ``clock`` that preserves gaps of up to ``reach`` microseconds and separates groups by
    more than that. A function whose window is within ``reach`` therefore cannot mix groups, and
    thousands of low-volume symbols cost one Python call rather than one each.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_key(batches):
            for result in function(with_shared_timeline(table, keys, order, reach)):
                yield from result.to_batches(BUNDLE_ROWS)

    ship_code_with_tasks()
    # Sorting on a single hash is enough to cluster each group and lets Spark use radix sort.
    hashed_df = rows.repartition(*keys).withColumn("key_hash", F.xxhash64(*keys))
    return hashed_df.sortWithinPartitions("key_hash").mapInArrow(
        process_partition, schema
    )


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], rows: int = BUNDLE_ROWS
) -> Iterator[pa.Table]:
    """Regroup sorted batches into tables of about ``rows`` that never split a ``key_hash``."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        hashes = batch["key_hash"].to_numpy()
        split_index = hashes.searchsorted(hashes[-1])
        if split_index and buffered_rows + split_index >= rows:
            yield pa.Table.from_batches([*buffer, batch[:split_index]])
            buffer = []
            buffered_rows = 0
            batch = batch[split_index:]
        buffer.append(batch)
        buffered_rows += batch.num_rows
    if buffer:
        yield pa.Table.from_batches(buffer)


def with_shared_timeline(
    batch: pa.Table, keys: Sequence[str], order: Sequence[str], reach: int
) -> pa.Table:
    """Sort the rows and add ``group`` and ``clock``; see :func:`apply_on_shared_timeline`."""
    group_ids = compute_group_ids(batch, keys)
    table = sort_table(
        batch.append_column("group", pa.array(group_ids)), ["group", *order]
    )

    time_deltas = np.diff(column_to_numpy(table, order[0])).clip(max=reach + 1)
    time_deltas[np.diff(column_to_numpy(table, "group")) != 0] = reach + 1
    return table.append_column("clock", pa.array(np.append(0, time_deltas.cumsum())))
