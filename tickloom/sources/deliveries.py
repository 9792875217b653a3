"""Exactly-once commits of named Parquet batches to a folder with concurrent streaming readers.

A batch is written to a hidden staging folder and marked complete. Its files are then moved into
place, and a second marker commits it. Markers are needed because object stores move files one at
a time, so an existing folder may be incomplete. A crash before the first marker leaves nothing
visible to readers, and a crash after it is recovered by the next delivery.
"""

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tickloom.sources.files import Location, ManagedFolder

# Low bits reserved for the partition ID, so that offsets interleave across a batch's tasks.
_TASK_BITS = 20
# Low bits of monotonically_increasing_id() that hold the row number within a partition.
_ROW_BITS = 33


class BatchCommitLog:
    """Commit log for the batches of a file-based topic. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Location(spark, path)
        if (self._folder / "_spark_metadata").exists():
            raise ValueError(
                f"{path} belongs to a file sink; readers would not see other batches"
            )
        # Readers skip folders whose names begin with an underscore.
        self._staged, self._offsets = (
            self._folder / "_staged",
            self._folder / "_offsets",
        )

    def finish_interrupted(self) -> None:
        """Commit batches that were fully staged but left uncommitted by a crash."""
        for entry in self._staged.names():
            batch_name = entry.rpartition("@")[0]
            staging_dir = self._staged / entry
            if staging_dir.is_complete() and not self.has(batch_name):
                self._move_in(staging_dir, batch_name)

    def has(self, batch_name: str) -> bool:
        """Return whether the batch is fully committed."""
        return self._home(batch_name).is_complete()

    def add(self, df: DataFrame, batch_name: str) -> None:
        """Stage and commit a batch, adding ``logged_at`` and ``msg_offset`` to messages if absent."""
        is_message_batch = "msg_value" in df.columns
        next_offset = self._unused_offset()
        if is_message_batch:
            metadata = {
                "logged_at": F.current_timestamp(),
                "msg_offset": _generate_offsets(next_offset),
            }
            df = df.withColumns(
                {name: col for name, col in metadata.items() if name not in df.columns}
            )
        write_metrics = Observation()
        max_offset = F.max("msg_offset" if is_message_batch else F.lit(0)).alias(
            "highest"
        )

        staging_dir = ManagedFolder(
            self._spark, f"{self._staged.path}/{batch_name}@{uuid.uuid4().hex}"
        )
        df.observe(write_metrics, max_offset).write.parquet(
            (staging_dir / "files").path
        )
        if (max_offset := write_metrics.get["highest"]) is not None:
            if max_offset >= next_offset:
                (self._offsets / str(next_offset)).move_to(
                    self._offsets / str(max_offset + 1)
                )
            staging_dir.mark_complete()
            self._move_in(staging_dir, batch_name)
        staging_dir.remove()

    def _unused_offset(self) -> int:
        """Return the next available offset, which is persisted as the name of an empty folder."""
        if not self._offsets.names():
            (self._offsets / "0").make_folder()
        return max(map(int, self._offsets.names()))

    def _home(self, batch_name: str) -> Location:
        return self._folder / f"delivery={batch_name}"

    def _move_in(self, staging_dir: Location, batch_name: str) -> None:
        """Publish staged files with increasing modification times, which streams use for ordering.

        If the filesystem supports setting those times, the whole batch is published at once.
        Otherwise files are timestamped on arrival, so they are moved one by one in order.
        """
        source_dir = staging_dir / "files"
        target_dir = self._home(batch_name)
        part_files = [file for file in source_dir.names() if file.startswith("part-")]
        part_files.sort(key=lambda file: int(file.split("-")[1]))
        if (
            all((source_dir / file).touch() for file in part_files)
            and not target_dir.exists()
        ):
            source_dir.move_to(target_dir)
        else:
            target_dir.make_folder()
            for file in part_files:
                (source_dir / file).move_to(target_dir / file)
        target_dir.mark_complete()


def _generate_offsets(start_offset: int) -> Column:
    """Generate unique offsets that increase within each partition, without a sort or a count."""
    row_index = F.monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)
    return F.shiftleft(row_index, _TASK_BITS) + F.spark_partition_id() + start_offset
