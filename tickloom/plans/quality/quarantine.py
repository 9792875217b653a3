"""Tick message validation and quarantine of invalid records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.scores import is_finite, is_valid_price
from tickloom.sources.messages import decode_ticks
from tickloom.sources.scratch import materialize, resolve_output_folder
from tickloom.sources.store import write_new_table
from tickloom.sources.tables import read_payloads


def judge_messages(messages: DataFrame) -> DataFrame:
    """Decode tick messages and add the first failed check as ``reason`` (null for valid ticks)."""
    is_quoted_non_finite = ~is_finite("price") & _price_is_quoted()
    rejection_reason = (
        F.when(F.col("msg_value").isNull() | (F.col("msg_value") == ""), "empty")
        .when(F.col("payload").isNull(), "malformed")
        .when(F.col("symbol").isNull(), "no_symbol")
        .when(F.col("price").isNull() | is_quoted_non_finite, "no_price")
        .when(~is_valid_price("price"), "bad_price")
        .when(F.col("payload.event_time").isNull(), "no_time")
        .when(F.col("event_time").isNull(), "bad_time")
    )
    return decode_ticks(messages).withColumn("reason", rejection_reason)


def _price_is_quoted() -> Column:
    """Check whether the price is quoted by replacing non-finite literals with 0 and reparsing.

    The decoder accepts "NaN" and "Infinity" with or without quotes, but rejects a quoted "0".
    """
    finite_json = F.regexp_replace("msg_value", "[+-]?(NaN|Infinity|INF)", "0")
    return F.from_json(finite_json, "price double")["price"].isNull()


def tick_message_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the tick topic into a valid ticks table and a quarantine with rejection reasons."""
    tick_cols = ["msg_offset", "symbol", "price", "event_time"]
    validated = materialize(
        judge_messages(read_payloads(spark, data_dir, "tick_messages")).selectExpr(
            *tick_cols, "reason", "nvl2(reason, msg_value, NULL) AS msg_value"
        )
    )
    output_dir = resolve_output_folder(spark, output)
    write_new_table(
        validated.filter("reason IS NULL").select(*tick_cols), f"{output_dir}/ticks"
    )
    rejected = validated.filter("reason IS NOT NULL").select(
        "msg_offset", "reason", "msg_value"
    )
    return write_new_table(rejected, f"{output_dir}/quarantine")
