"""Schemas and readers for a feed's Parquet tables, resolved by name in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.scores import is_valid_price

ENVELOPE_SCHEMA = (
    "msg_offset bigint, msg_key string, msg_value string, logged_at timestamp"
)

SCHEMAS = {
    "price_ticks": (
        "tick_id bigint, symbol string, price double, event_time timestamp, received_at timestamp"
    ),
    "poll_responses": (
        "poll_id bigint, requested_symbol string, requested_at timestamp, http_status int,"
        " latency_ms int, response_body string"
    ),
    "tick_messages": ENVELOPE_SCHEMA,
    "moving_messages": ENVELOPE_SCHEMA,
    "zscore_messages": ENVELOPE_SCHEMA,
    "zscore_documents": (
        "doc_id bigint, symbol string, event_time timestamp, window_label string,"
        " zscore_price double"
    ),
    # ts is stored without a time zone; declaring it as timestamp reads it as UTC.
    "events": "event_id bigint, ts timestamp, event_type string, value double",
}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the table's path, which may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )


def read_payloads(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table of JSON payloads, repartitioning if needed so decoding uses all cores."""
    df = read_table(spark, data_dir, table_name)
    return spread(df) if has_fewer_splits_than_cores(df) else df


def has_fewer_splits_than_cores(df: DataFrame) -> bool:
    """Return whether a scan has fewer input splits than there are cores.

    Splits are sized by bytes on disk, and JSON compresses so well that a single split may hold a
    million messages.
    """
    return df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism


def spread(df: DataFrame) -> DataFrame:
    """Repartition to one partition per core, hashing to avoid the sort that round-robin needs."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *df.columns)


def drop_null_keys(df: DataFrame, time_column: str = "event_time") -> DataFrame:
    """Drop rows with a null symbol or timestamp."""
    return df.filter(f"symbol IS NOT NULL AND {time_column} IS NOT NULL")


def filter_valid_ticks(ticks: DataFrame) -> DataFrame:
    """Keep ticks with a symbol, an event time and a finite positive price, as statistics require."""
    return drop_null_keys(ticks).filter(is_valid_price("price"))


def archived_ticks(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Read ``tick_id``, ``symbol``, ``event_time`` and ``price`` for valid archived ticks."""
    ticks = filter_valid_ticks(read_table(spark, data_dir, "price_ticks"))
    return ticks.select("tick_id", "symbol", "event_time", "price", *extra_columns)
