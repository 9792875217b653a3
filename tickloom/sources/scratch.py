"""Scratch storage for intermediate results in the cluster's shared checkpoint directory.

Data is stored under ``spark.checkpoint.dir``, so it survives executor loss. It is deleted when
the application that wrote it exits.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tickloom.session import runs_locally
from tickloom.sources.files import ManagedFolder

_scope: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not runs_locally(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickloom-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> ManagedFolder:
    """Create an empty directory, deleted on scope exit or, outside a scope, on application exit."""
    folder = ManagedFolder(
        spark, f"{get_shared_folder(spark)}/tickloom-{purpose}-{uuid.uuid4().hex}"
    )
    if (scope := _scope.get()) is None:
        folder.remove_on_exit()
    else:
        scope.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch directories created in the block on exit. Required for long-running jobs."""
    folders: list[ManagedFolder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.remove()


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if provided, or a new scratch directory for a trial run."""
    return output or create_scratch_folder(spark, "output").path


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared scratch storage as Parquet and read it back.

    This truncates lineage like a reliable checkpoint, and also gives downstream steps column
    pruning, predicate pushdown and accurate size statistics.
    """
    spark = rows.sparkSession
    path = create_scratch_folder(spark, "step").path
    # Size the dictionary to fit the symbols; building larger ones for prices only slows the write.
    rows.write.option("parquet.dictionary.page.size", 128 * 1024).mode(
        "append"
    ).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse within the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
