"""Merge the tick topic into an archive with one valid tick per symbol and event time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import date_of
from tickloom.sources.messages import decode_ticks
from tickloom.sources.scratch import materialize, resolve_output_folder
from tickloom.sources.store import PartitionedTable
from tickloom.sources.tables import archived_ticks, read_payloads, filter_valid_ticks

_MERGE_KEYS = ["symbol", "event_time", "event_date"]
_SOURCES = ("archive", "topic")


def deduplicate_ticks(ticks: DataFrame, source: str, order_by: str) -> DataFrame:
    """Return the first tick per symbol and event time, with its occurrence count in ``source``."""
    copy_counts = [
        (F.count("*") if name == source else F.lit(0).cast("long")).alias(
            f"{name}_copies"
        )
        for name in _SOURCES
    ]
    return (
        ticks.groupBy("symbol", "event_time")
        .agg(F.min_by("price", order_by).alias("price"), *copy_counts)
        .withColumn("event_date", date_of("event_time"))
    )


def merge_ticks(archive: PartitionedTable, ticks: DataFrame) -> None:
    """Upsert ticks from :func:`deduplicate_ticks` into their date partitions.

    Stored ticks are never deleted, and only prices from the archive source overwrite stored prices.
    Each count keeps the maximum seen across merges, so the merge is idempotent.
    """
    count_columns = [f"{source}_copies" for source in _SOURCES]
    price_expr = "IF(incoming.archive_copies > 0, incoming.price, nvl(stored.price, incoming.price))"

    def upsert(stored: DataFrame, incoming: DataFrame) -> DataFrame:
        joined = stored.alias("stored").join(
            incoming.alias("incoming"), _MERGE_KEYS, "full"
        )
        count_exprs = (
            f"greatest(stored.{name}, incoming.{name}) AS {name}"
            for name in count_columns
        )
        return joined.selectExpr(*_MERGE_KEYS, f"{price_expr} AS price", *count_exprs)

    if archive.is_new(ticks.sparkSession):
        archive.replace_partitions(ticks)
    else:
        archive.merge(materialize(ticks), upsert)


def merge_topic(archive: PartitionedTable, messages: DataFrame) -> None:
    """Merge the topic's new ticks into their date partitions. Stored prices are never changed."""
    ticks = filter_valid_ticks(decode_ticks(messages))
    merge_ticks(archive, deduplicate_ticks(ticks, "topic", "msg_offset"))


def tick_archive_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the tick archive, write it partitioned by date and merge in the tick topic.

    Ticks merged by earlier runs are retained, even if their messages have expired from the topic.
    """
    archive = PartitionedTable.by_day(
        resolve_output_folder(spark, output), "event_date"
    )
    deduplicated = deduplicate_ticks(
        archived_ticks(spark, data_dir), "archive", "tick_id"
    )
    stored = archive.current(spark, deduplicated.schema)
    merge_ticks(
        archive,
        deduplicated.join(stored, [*_MERGE_KEYS, "price", "archive_copies"], "anti"),
    )
    merge_topic(archive, read_payloads(spark, data_dir, "tick_messages"))
    return archive.read(spark, deduplicated.schema).selectExpr(
        "symbol",
        "event_time",
        "price",
        "IF(archive_copies > 0, 'archive', 'topic') AS source",
        "archive_copies + topic_copies AS copies",
        "event_date",
    )
