"""Running aggregates over ordered data that is too large for one task.

Rows are split into chunks that are contiguous in the sort order. Each chunk is processed
independently, and only one summary row per chunk is carried forward to later chunks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.operators.groups import find_skewed_groups, task_count
from tickloom.sources.scratch import materialize


def partition_by_range(
    df: DataFrame, order: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Split rows into evenly sized range partitions on a unique sort key.

    Adds ``part`` and a ``row_id`` that is consecutive within each partition. The result is
    materialized because the range bounds are sampled and every consumer must see the same ones.
    """
    partitioned_df = df.repartitionByRange(
        num_partitions or task_count(df.sparkSession), *order
    )
    id_cols = {
        "part": F.spark_partition_id(),
        "row_id": F.monotonically_increasing_id(),
    }
    return materialize(partitioned_df.sortWithinPartitions(*order).withColumns(id_cols))


def split_skewed_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], skewed_groups: DataFrame
) -> DataFrame:
    """Return the rows of the skewed groups, split by ``part`` into ranges that fit in a task."""
    total_shards = skewed_groups.agg(F.sum("shards")).first()[0]
    num_partitions = max(total_shards, df.sparkSession.sparkContext.defaultParallelism)
    skewed_df = df.join(skewed_groups, list(keys), "semi")
    return partition_by_range(skewed_df, [*keys, *order], num_partitions).drop("row_id")


def with_range_partitions(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add a ``part`` that increases with ``order`` and splits groups into ranges of bounded size."""
    skewed_groups = find_skewed_groups(df, keys)
    if skewed_groups is None:
        return df.withColumn("part", F.lit(0))
    unskewed_df = df.join(skewed_groups, list(keys), "anti").withColumn(
        "part", F.lit(0)
    )
    return unskewed_df.unionByName(split_skewed_groups(df, keys, order, skewed_groups))


def with_row_index(df: DataFrame, order: Sequence[str], output_col: str) -> DataFrame:
    """Add a consecutive, zero-based global row index, ordered by a unique sort key."""
    partitioned_df = partition_by_range(df, order)
    sizes = partitioned_df.groupBy("part").agg(
        F.count("*").alias("size"), F.min("row_id").alias("first")
    )
    preceding_count = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    # One row per task, so the size of this broadcast does not depend on the data.
    offsets = F.broadcast(
        sizes.select("part", (preceding_count - F.col("first")).alias("shift"))
    )
    row_index = (F.col("row_id") + F.col("shift")).alias(output_col)
    return partitioned_df.join(offsets, "part").select(*df.columns, row_index)


def with_preceding_max(
    df: DataFrame,
    values: Mapping[str, Column],
    *,
    keys: Sequence[str],
    chunk: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Add the maximum of each of ``values`` over the strictly preceding rows with the same keys.

    The ``chunk`` columns must be non-decreasing in ``order``. For a struct that starts with the
    sort columns, this gives the previous row, however far back it is. ``df`` is read twice.
    """

    def preceding_window(
        partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> WindowSpec:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        return window.rowsBetween(Window.unboundedPreceding, -1)

    group_keys = [*keys, *chunk]
    chunk_maxima = df.groupBy(*group_keys).agg(
        *(F.max(value).alias(n) for n, value in values.items())
    )
    preceding_maxima = chunk_maxima.select(
        *group_keys,
        *(
            F.max(n).over(preceding_window(keys, chunk)).alias(f"carried_{n}")
            for n in values
        ),
    )
    return (
        df.withColumns(
            {
                n: F.max(v).over(preceding_window(group_keys, order))
                for n, v in values.items()
            }
        )
        .join(preceding_maxima, group_keys)
        .select(*df.columns, *(F.greatest(n, f"carried_{n}").alias(n) for n in values))
    )
