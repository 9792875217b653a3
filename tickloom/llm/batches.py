"""Helpers for applying vectorised functions to text in size-bounded Arrow batches."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.llm.tables import unique_column_name
from tickloom.session import ship_code_with_tasks

# Vectorised code uses about 30x the text size in memory, and is fastest when it fits in CPU cache.
DEFAULT_SLICE_BYTES = 1 << 19

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 1 << 23

Columns = Sequence[pa.Array | np.ndarray | list]
Value = TypeVar("Value")


class CachedBroadcast(Generic[Value]):
    """A broadcast value of bounded size, deserialised once and cached in each Python worker."""

    def __init__(self, spark: SparkSession, value: Value):
        ship_code_with_tasks()
        self._broadcast = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(value)}
        )

    def get(self) -> Value:
        cache = self._broadcast.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache.pop("packed"))
        return cache["value"]

    def release(self) -> None:
        """Destroy the broadcast. Only safe if no query plan will read it again."""
        self._broadcast.destroy()


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema to an Arrow schema. Driver only, as it requires a SparkSession."""
    return to_arrow_schema(StructType.fromDDL(schema))


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size up to ``limit``; oversized elements get their own."""
    offsets = np.append(0, np.cumsum(sizes, dtype=np.int64))
    start = 0
    while start < len(sizes):
        stop = max(
            int(offsets.searchsorted(offsets[start] + limit, "right")) - 1, start + 1
        )
        yield slice(start, stop)
        start = stop


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the length of each text in bytes, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def group_into_lists(
    values: pa.Array | np.ndarray, row_indices: np.ndarray, num_rows: int
) -> pa.ListArray:
    """Group values into one list per row. The values must be sorted by ``row_indices``."""
    offsets = row_indices.searchsorted(np.arange(num_rows + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def with_computed_columns(
    df: DataFrame,
    input_col: Column | str,
    compute: Callable[[pa.Array], Columns],
    schema: str,
    slice_bytes: int = DEFAULT_SLICE_BYTES,
) -> DataFrame:
    """Add or replace the columns that ``compute`` derives from one text column.

    Only the input column is sent to Python, so Spark can still prune the others.
    """
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in bounded_slices(byte_lengths(texts), slice_bytes):
                yield pa.record_batch(
                    list(compute(texts[chunk])), schema=output_schema
                ).to_struct_array()
            _release_arrow_memory()

    _configure_arrow_batch_size(df.sparkSession)
    struct_col = unique_column_name(df, "computed")
    # Mark the UDF nondeterministic so that filter pushdown does not evaluate it twice.
    compute_udf = F.arrow_udf(
        process_batches, StructType.fromDDL(schema)
    ).asNondeterministic()
    result_df = df.withColumn(struct_col, compute_udf(input_col))
    return result_df.withColumns(
        {name: F.col(struct_col)[name] for name in output_schema.names}
    ).drop(struct_col)


def map_slices(
    df: DataFrame,
    compute: Callable[[pa.RecordBatch], Columns],
    schema: str,
    texts: Sequence[str] = ("text",),
    row_bytes: int = 0,
) -> DataFrame:
    """Map each size-bounded slice of rows to any number of output rows.

    A row's size is the byte length of its ``texts`` columns plus ``row_bytes``.
    """
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.full(len(batch), row_bytes) + sum(
                byte_lengths(batch[col]) for col in texts
            )
            for chunk in bounded_slices(sizes, DEFAULT_SLICE_BYTES):
                yield pa.record_batch(list(compute(batch[chunk])), schema=output_schema)
            _release_arrow_memory()

    _configure_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_batches, schema)


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MB unless the session already sets a limit.

    The JVM and Python each buffer several batches per task, so the 64 MB default causes memory
    pressure on small executors.
    """
    ship_code_with_tasks()
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def _release_arrow_memory() -> None:
    """Return unused Arrow memory to the OS.

    Arrow's allocator retains freed memory, and Python workers live as long as their executor.
    """
    pa.default_memory_pool().release_unused()
