"""Track the progress of every micro-batch in running streaming queries."""

import threading
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import StreamingQueryProgress


class BatchListener(StreamingQueryListener):
    """Context manager that calls ``callback`` once for each finished micro-batch in the session.

    A query retains only its last 100 progress updates, whereas a listener receives all of them.
    """

    def __init__(
        self, spark: SparkSession, callback: Callable[[StreamingQueryProgress], None]
    ):
        self._streams = spark.streams
        self._handle = callback
        self._heard, self._lock = set(), threading.Lock()

    def __enter__(self) -> "BatchListener":
        self._streams.addListener(self)
        return self

    def __exit__(self, *exc_info) -> None:
        self._streams.removeListener(self)

    def flush(self, query: StreamingQuery) -> None:
        """Process the query's recent progress, as listener events may not have arrived yet."""
        for progress in get_finished_batches(query):
            self._hear(progress)

    def onQueryProgress(self, event) -> None:
        if _is_executed_batch(event.progress):
            self._hear(event.progress)

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass

    def _hear(self, progress: StreamingQueryProgress) -> None:
        with self._lock:
            if (key := (str(progress.runId), progress.batchId)) not in self._heard:
                self._heard.add(key)
                self._handle(progress)


def get_finished_batches(
    query: StreamingQuery, after: int = -1
) -> list[StreamingQueryProgress]:
    """Return progress updates for recently executed micro-batches with an ID above ``after``."""
    return [
        progress
        for progress in query.recentProgress
        if progress.batchId > after and _is_executed_batch(progress)
    ]


def await_input(query: StreamingQuery, num_rows: int, after: int = -1) -> int:
    """Wait until micro-batches with an ID above ``after`` have read at least ``num_rows`` rows.

    Return the ID of the last micro-batch counted.
    """
    while True:
        for progress in get_finished_batches(query, after):
            num_rows = num_rows - progress.numInputRows
            after = progress.batchId
        if num_rows <= 0:
            return after
        if query.awaitTermination(0.2):
            raise RuntimeError("the stream was stopped before it had read its input")


def _is_executed_batch(progress: StreamingQueryProgress) -> bool:
    """Return whether a micro-batch actually ran, since idle queries also report progress."""
    return "addBatch" in progress.durationMs
