"""Fake Kafka and MongoDB connectors implemented as Python data sources. No server is started.

Each uses a directory as its service address and stores each topic or collection in a subdirectory.
"""

import datetime
import pickle
import sys
import time
from pathlib import Path

from pyspark import cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def stored(folder: Path) -> list[dict]:
    """Return the records written to a topic or collection, in write order."""
    return [
        row
        for file in sorted(folder.glob("*"))
        for row in pickle.loads(file.read_bytes())
    ]


class _Writer(DataSourceWriter):
    def __init__(self, folder):
        self.folder = folder

    def write(self, rows):
        self.folder.mkdir(parents=True, exist_ok=True)
        payload = pickle.dumps([row.asDict() for row in rows])
        (self.folder / str(time.time_ns())).write_bytes(payload)
        return WriterCommitMessage()


def _read_records(folder, start=0, end=None):
    now = datetime.datetime.now()
    rows = list(enumerate(stored(folder)))[start:end]
    return [
        (offset, (row["key"] or "").encode(), row["value"].encode(), now)
        for offset, row in rows
    ]


class _Reader(DataSourceReader):
    def __init__(self, folder):
        self.folder = folder

    def read(self, partition):
        yield from _read_records(self.folder)


class _StreamReader(SimpleDataSourceStreamReader):
    def __init__(self, folder):
        self.folder = folder

    def initialOffset(self):
        return {"next": 0}

    def read(self, start):
        records = _read_records(self.folder, start["next"])
        return iter(records), {"next": start["next"] + len(records)}

    def readBetweenOffsets(self, start, end):
        return iter(_read_records(self.folder, start["next"], end["next"]))


class Kafka(DataSource):
    @classmethod
    def name(cls):
        return "kafka_stand_in"

    def schema(self):
        return "offset bigint, key binary, value binary, timestamp timestamp"

    def _folder(self, topic_option):
        return Path(self.options["kafka.bootstrap.servers"], self.options[topic_option])

    def reader(self, schema):
        return _Reader(self._folder("subscribe"))

    def simpleStreamReader(self, schema):
        assert self.options["startingOffsets"] == "earliest"
        return _StreamReader(self._folder("subscribe"))

    def writer(self, schema, overwrite):
        assert schema.names == ["key", "value"] and not overwrite
        return _Writer(self._folder("topic"))


class MongoDB(DataSource):
    @classmethod
    def name(cls):
        return "mongodb"

    def writer(self, schema, overwrite):
        assert self.options["operationType"] == "replace" and not overwrite
        return _Writer(
            Path(*map(self.options.get, ("connection.uri", "database", "collection")))
        )
