"""Result tables stored as standard partitioned Parquet, compatible with any Parquet reader."""

import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.sources.files import Location, ManagedFolder
from tickloom.sources.scratch import materialize

# Readers skip directories whose names begin with an underscore.
_PENDING_REWRITES_DIR = "_rewrites"
# Up to this many partitions, letting each task write to all of them is cheaper than a shuffle.
_FILES_PER_TASK = 8


def create_empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that does not require a Python worker."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.range(0).select(
        *(F.lit(None).cast(f.dataType).alias(f.name) for f in fields)
    )


def write_new_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new table and read it back, failing if the path already exists."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table with Hive-style partitioning. Concurrent writers are not supported."""

    path: str
    partition_by: tuple[str, ...]
    rebalance: bool = False

    @classmethod
    def by_day(cls, path: str, *partition_columns: str) -> "PartitionedTable":
        """Define a date-partitioned table, rebalanced so tasks do not each write to every day."""
        return cls(path, partition_columns, rebalance=True)

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the table, or return an empty DataFrame if nothing has been written yet."""
        if not any(Location(spark, f"{self.path}/{self.partition_by[0]}=*").matches()):
            return create_empty_dataframe(spark, schema)
        return spark.read.schema(schema).parquet(self.path).select(*schema.names)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving all others unchanged."""
        self._finish_interrupted_rewrites(df.sparkSession)
        self._swap_in(self._regrouped(df))

    def replace(self, df: DataFrame, **scope: object) -> None:
        """Overwrite the whole table, or the partitions matching ``scope``, with ``df``.

        ``scope`` maps partition columns to values, with ``*`` as a wildcard. Matching partitions
        that receive no rows are truncated. Other contents of the table directory are preserved.
        """
        spark = df.sparkSession
        self._finish_interrupted_rewrites(spark)
        previous_files = set(self._files(spark, **scope))
        self._swap_in(self._regrouped(df))
        empty_df = create_empty_dataframe(spark, df.drop(*self.partition_by).schema)
        stale_files = previous_files and previous_files.intersection(
            self._files(spark, **scope)
        )
        for partition_path in {file.rpartition("/")[0] for file in stale_files}:
            empty_df.write.mode("overwrite").parquet(partition_path)

    def current(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the table for an update, first recovering any interrupted rewrites."""
        self._finish_interrupted_rewrites(spark)
        return self.read(spark, schema)

    def is_new(self, spark: SparkSession) -> bool:
        """Return whether the table has no data files yet, so a write cannot lose any data."""
        self._finish_interrupted_rewrites(spark)
        return not any(self._files(spark))

    def partitions_of(
        self, updates_df: DataFrame, schema: StructType
    ) -> tuple[DataFrame, int]:
        """Return existing rows matching the updates' partition values, and the partition count."""
        existing_df = self.current(updates_df.sparkSession, schema)
        partition_values = updates_df.agg(
            *map(F.collect_set, self.partition_by)
        ).first()
        for column, values in zip(self.partition_by, partition_values):
            existing_df = existing_df.filter(F.col(column).isin(values))
        return existing_df, math.prod(map(len, partition_values))

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Rewrite the affected partitions with ``merge_fn(existing_df, updates_df)``.

        ``updates_df`` has the table's schema. It is read twice and should be cheap or materialized.

        Partition overwrites are not atomic and, unlike a rebuild, a merge cannot recompute lost
        data. The result is therefore written to a staging directory first, so the next write to
        the table can finish an interrupted overwrite.
        """
        spark = updates_df.sparkSession
        existing_df, num_partitions = self.partitions_of(updates_df, updates_df.schema)
        if num_partitions == 0:
            return
        merged_df = merge_fn(existing_df, updates_df)
        if num_partitions > _FILES_PER_TASK:
            merged_df = self._regrouped(merged_df)

        staging_dir = ManagedFolder(
            spark, f"{self.path}/{_PENDING_REWRITES_DIR}/{uuid.uuid4().hex}"
        )
        merged_df.write.mode("append").parquet(staging_dir.path)
        staging_dir.mark_complete()
        self._swap_in(spark.read.schema(updates_df.schema).parquet(staging_dir.path))
        staging_dir.remove()

    def insert(self, df: DataFrame) -> None:
        """Append a materialized DataFrame and compact the affected partitions."""
        partition_columns = list(self.partition_by)
        existing_df, _ = self.partitions_of(df, df.schema)
        existing_partitions_df = materialize(
            existing_df.select(partition_columns).distinct()
        )
        to_merge_df = df.join(existing_partitions_df, partition_columns, "semi")
        self.merge(
            to_merge_df,
            lambda old, new: old.unionByName(new).hint("rebalance", *partition_columns),
        )
        self.replace_partitions(
            df.join(existing_partitions_df, partition_columns, "anti")
        )

    def upsert(self, updates_df: DataFrame, key_columns: Sequence[str]) -> None:
        """Insert ``updates_df``, replacing existing rows that have the same non-null key."""
        self.merge(
            updates_df,
            lambda old, new: old.join(new, list(key_columns), "anti").unionByName(new),
        )

    def _files(self, spark: SparkSession, **scope: object) -> Iterator[str]:
        partition_globs = (
            f"{column}={scope.get(column, '*')}" for column in self.partition_by
        )
        return Location(
            spark, "/".join([self.path, *partition_globs, "part-*"])
        ).matches()

    def _regrouped(self, df: DataFrame) -> DataFrame:
        return df.hint("rebalance", *self.partition_by) if self.rebalance else df

    def _swap_in(self, df: DataFrame) -> None:
        writer = df.write.partitionBy(*self.partition_by)
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.path
        )

    def _finish_interrupted_rewrites(self, spark: SparkSession) -> None:
        """Apply fully staged rewrites left by an interrupted run.

        Another run owns the staging directories, so they are marked as applied, not deleted.
        """
        rewrites_dir = Location(spark, f"{self.path}/{_PENDING_REWRITES_DIR}")
        for name in rewrites_dir.names():
            staging_dir = rewrites_dir / name
            if staging_dir.is_complete() and not (staging_dir / "_APPLIED").exists():
                self._swap_in(spark.read.parquet(staging_dir.path))
                (staging_dir / "_APPLIED").write_text("")
