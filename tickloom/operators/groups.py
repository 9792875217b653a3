"""Skew handling and size limits for groups and broadcasts.

Any symbol, or even a single timestamp of a symbol, may account for a large share of all rows.
Operators therefore partition time into blocks, count rows per group (one narrow pre-aggregated
scan) and shard groups that exceed ``spark.tickloom.maxGroupRows``. Sharding never changes results.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import floor_div
from tickloom.session import runs_locally
from tickloom.sources.scratch import materialize

MAX_GROUP_ROWS_SETTING = "spark.tickloom.maxGroupRows"
MAX_BROADCAST_ROWS_SETTING = "spark.tickloom.maxBroadcastRows"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per group that a task may hold in memory."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, "1000000"))


def max_broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a narrow table."""
    return int(spark.conf.get(MAX_BROADCAST_ROWS_SETTING, "200000"))


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks a stage needs to saturate the cluster.

    This is at least the number of shuffle partitions, unless that setting is unset in local mode,
    where Spark's default of 200 would overload a single machine.
    """
    parallelism = spark.sparkContext.defaultParallelism
    if runs_locally(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        return parallelism
    return max(int(spark.conf.get(SHUFFLE_PARTITIONS)), parallelism)


def broadcast_if_small(df: DataFrame, weight: Column | None = None) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it is small; otherwise joins shuffle it.

    ``weight`` is each row's equivalent in narrow rows, such as the size of an array column.
    """
    num_rows = df.count() if weight is None else df.agg(F.sum(weight)).first()[0] or 0
    return F.broadcast(df) if num_rows <= max_broadcast_rows(df.sparkSession) else df


def find_skewed_groups(
    df: DataFrame,
    keys: Sequence[str],
    also: Column | bool = False,
    size: Column | None = None,
) -> DataFrame | None:
    """Return the keys and required ``shards`` of groups too large for one task, or None if all fit.

    Groups matching the aggregate condition ``also`` are included even if one shard is enough. The
    aggregate ``size`` replaces the row count as the measure of group size.
    """
    spark = df.sparkSession
    group_limit = max_group_rows(spark)
    broadcast_limit = max_broadcast_rows(spark)
    size = F.count("*") if size is None else size
    skewed_df = (
        df.groupBy(*keys)
        .agg(
            F.ceil(size / group_limit).cast("int").alias("shards"),
            F.lit(also).alias("also"),
        )
        .filter("shards > 1 OR also")
        .drop("also")
    )
    collected = skewed_df.limit(broadcast_limit + 1).toArrow()
    if collected.num_rows == 0:
        return None
    if collected.num_rows > broadcast_limit:
        return materialize(skewed_df)
    return F.broadcast(spark.createDataFrame(collected, skewed_df.schema))


def explode_to_time_blocks(
    df: DataFrame, time_col: str, *, block: int, before: int = 0, after: int = 0
) -> DataFrame:
    """Replicate each row to every time ``block`` whose lookback or lookahead window includes it.

    Operations that look back at most ``before`` and ahead at most ``after`` can then be partitioned
    by block. ``at_home`` marks the copy in the row's own block.
    """
    micros = F.unix_micros(time_col)
    blocks = F.sequence(
        floor_div(micros - after, block), floor_div(micros + before, block)
    )
    exploded_df = df.withColumn("block", F.explode(blocks))
    return exploded_df.withColumn("at_home", F.col("block") == floor_div(micros, block))
