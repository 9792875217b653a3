"""Exact medians from value counts, including for groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.ordering import split_skewed_groups


def with_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    skewed_groups: DataFrame | None,
) -> DataFrame:
    """Add each group's median as ``output_col``, and its ``total``, weighting rows by ``count``.

    For an even total, the median is the mean of the two middle values. ``skewed_groups`` are
    range-partitioned by value for ranking, so only their partition sizes go to a single task.
    """
    df = df.drop("total")
    group_window = Window.partitionBy(*keys)
    lower, upper = (
        F.expr(f"min(IF(2 * up_to {op} total, {value_col}, NULL))")
        for op in (">=", ">")
    )

    def running_count(partition_cols: Sequence[str], order_col: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        return F.sum("count").over(window.rowsBetween(Window.unboundedPreceding, 0))

    def with_window_median(unskewed_df: DataFrame) -> DataFrame:
        rank_cols = {
            "up_to": running_count(keys, value_col),
            "total": F.sum("count").over(group_window),
        }
        median = (lower.over(group_window) + upper.over(group_window)) / 2
        return (
            unskewed_df.withColumns(rank_cols)
            .withColumn(output_col, median)
            .drop("up_to")
        )

    if skewed_groups is None:
        return with_window_median(df)

    partition_keys = [*keys, "part"]
    partitioned_df = split_skewed_groups(df, keys, [value_col], skewed_groups)
    preceding_count = (running_count(keys, "part") - F.col("count")).alias("before")
    sizes = partitioned_df.groupBy(*partition_keys).agg(F.sum("count").alias("count"))
    offsets = sizes.select(
        *partition_keys,
        preceding_count,
        F.sum("count").over(group_window).alias("total"),
    )
    medians = (
        partitioned_df.join(offsets, partition_keys)
        .withColumn("up_to", F.col("before") + running_count(partition_keys, value_col))
        .groupBy(*keys, "total")
        .agg(((lower + upper) / 2).alias(output_col))
    )
    skewed_result = partitioned_df.drop("part").join(medians, list(keys))
    return with_window_median(df.join(skewed_groups, list(keys), "anti")).unionByName(
        skewed_result
    )
