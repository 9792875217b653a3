"""JSON encoding and decoding for poll responses and the tick, statistics and z-score topics.

Decoders preserve every row and return null for unparseable values, so each job decides what to
drop. They support both streaming and batch DataFrames and parse each payload once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from tickloom.functions.scores import finite_or_null
from tickloom.functions.times import (
    ISO_MILLISECONDS,
    ISO_SECONDS,
    MILLISECOND,
    floor_time,
    parse_zoned_time,
)
from tickloom.horizons import STANDARD_LABELS

# DDL schemas for each payload type.
QUOTE_PAYLOAD_SCHEMA = "symbol string, price string"
TICK_PAYLOAD_SCHEMA = "symbol string, price double, event_time string"
MOVING_PAYLOAD_SCHEMA = (
    "timestamp string, symbol string,"
    " windows array<struct<window string, avg_price double, std_price double, warning string>>"
)
ZSCORE_PAYLOAD_SCHEMA = "timestamp string, symbol string, zscores array<struct<window string, zscore_price double>>"

# Placeholders written to a statistics message when a statistic is missing.
MISSING_SENTINEL = -1.0
MISSING_WARNING = "Warning: not enough data for window {label}"

HTTP_OK = 200
POLL_OUTCOMES = ("no_answer", "http_error", "bad_body", "tick")
TICK_PRECISION = 100 * MILLISECOND

_DECIMAL_NUMBER = r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"
# JSON values that can be extracted as substrings, without a parser.
_PLAIN_STRING = r'"[^"\\\x00-\x1f]*+"'
_PLAIN_NUMBER = r"(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"


def with_parsed_payload(
    df: DataFrame, schema_ddl: str, *derived_columns: Column, text: str = "msg_value"
) -> DataFrame:
    """Add a ``payload`` struct, null unless ``text`` holds exactly one complete JSON object.

    The payload and ``derived_columns`` are emitted by a generator to block predicate pushdown.
    Otherwise, every filter on these columns would parse the JSON again.
    """
    return (
        df.withColumn("frame", _parse_json(text, schema_ddl))
        .withColumn("payload", F.expr("IF(frame.complete, frame.body, NULL)"))
        .select(*df.columns, F.inline(F.array(F.struct("payload", *derived_columns))))
    )


def _parse_json(text: str, schema_ddl: str) -> Column:
    """Parse JSON into a struct of the decoded ``body`` and a ``complete`` validity flag.

    ``from_json`` alone ignores trailing text and treats malformed input like an empty object. To
    detect both, the input is wrapped as the first of exactly two fields in an outer object. The
    second is a sentinel keyed by a hash of the input, so the input cannot spoof it.
    """
    sentinel_key = F.xxhash64(text).cast("string")
    wrapper = F.from_json(
        F.concat(F.lit('{"body":'), text, F.lit(',"'), sentinel_key, F.lit('":null}')),
        f"map<string, struct<{schema_ddl}>>",
        {"allowSingleQuotes": "false"},
    )

    def unwrap(entries: Column) -> Column:
        is_complete = F.map_keys(entries) == F.array(F.lit("body"), sentinel_key)
        return F.struct(entries["body"].alias("body"), is_complete.alias("complete"))

    parsed = F.transform(F.array(wrapper), unwrap)[0]
    schema = StructType.fromDDL(schema_ddl)
    if any(isinstance(field.dataType, ArrayType) for field in schema):
        return parsed
    return _parse_json_fast_path(text, schema).otherwise(parsed)


def _parse_json_fast_path(text: str, schema: StructType) -> Column:
    """Parse JSON with exactly the schema's fields, in order and without escapes; otherwise null.

    Nearly all messages have this form, and splitting them on quotes is much cheaper than
    creating a JSON parser for each one.
    """

    def extract_before_quote(quote_number: int) -> str:
        return f"""substring_index(substring_index({text}, '"', {quote_number}), '"', -1)"""

    patterns, value_exprs, quote_count = [], [], 0
    for field in schema:
        if isinstance(field.dataType, StringType):
            quote_count += 4
            pattern = _PLAIN_STRING
            value_expr = extract_before_quote(quote_count)
        else:
            quote_count += 2
            number_expr = f"btrim({extract_before_quote(quote_count + 1)}, ':, }}')"
            pattern = _PLAIN_NUMBER
            value_expr = f"try_cast({number_expr} AS double)"
        patterns.append(f'"{field.name}": ?{pattern}')
        value_exprs.append(f"{value_expr} AS {field.name}")
    matches_fast_path = F.col(text).rlike(r"\A\{" + ", ?".join(patterns) + r"\}\z")
    parsed = F.expr(
        f"struct(struct({', '.join(value_exprs)}) AS body, true AS complete)"
    )
    return F.when(matches_fast_path, parsed)


def _decode(
    messages: DataFrame,
    schema_ddl: str,
    time_field: str,
    time_column: str,
    *payload_fields: str,
) -> DataFrame:
    parsed_time = parse_zoned_time(F.col(f"payload.{time_field}")).alias(time_column)
    decoded_df = with_parsed_payload(messages, schema_ddl, parsed_time)
    return decoded_df.select("*", *(f"payload.{name}" for name in payload_fields))


def decode_header(messages: DataFrame) -> DataFrame:
    """Decode only the ``symbol`` and ``event_time`` of statistics or z-score messages."""
    return _decode(
        messages, "timestamp string, symbol string", "timestamp", "event_time", "symbol"
    )


def decode_ticks(messages: DataFrame) -> DataFrame:
    """Add ``symbol``, ``event_time`` and ``price``. Prices sent as JSON strings are invalid."""
    return _decode(
        messages, TICK_PAYLOAD_SCHEMA, "event_time", "event_time", "symbol", "price"
    )


def decode_moving(messages: DataFrame) -> DataFrame:
    """Add ``symbol``, ``window_end`` and the ``windows`` array."""
    return _decode(
        messages, MOVING_PAYLOAD_SCHEMA, "timestamp", "window_end", "symbol", "windows"
    )


def decode_zscores(messages: DataFrame) -> DataFrame:
    """Add ``symbol``, ``event_time`` and the ``zscores`` array."""
    return _decode(
        messages, ZSCORE_PAYLOAD_SCHEMA, "timestamp", "event_time", "symbol", "zscores"
    )


def decode_waits(messages: DataFrame, direction: str) -> DataFrame:
    """Add ``symbol``, ``event_time`` and ``higher_window`` or ``lower_window``."""
    field = f"{direction}_window"
    decoded_df = _decode(
        messages, f"timestamp string, {field} double", "timestamp", "event_time", field
    )
    return decoded_df.withColumn("symbol", F.col("msg_key"))


def decode_responses(
    responses: DataFrame, precision: int = TICK_PRECISION
) -> DataFrame:
    """Parse poll responses into tick columns and classify each with an ``outcome``.

    The outcome is ``no_answer``, ``http_error``, ``bad_body`` or ``tick``. A tick requires a symbol
    and a finite price of any sign, as a JSON string or number. Its event time is the request time
    rounded down to ``precision``.
    """
    raw_price = F.col("payload.price")
    price = F.when(raw_price.rlike(_DECIMAL_NUMBER), raw_price.try_cast("double"))
    outcome = (
        F.when(F.col("http_status").isNull(), "no_answer")
        .when(F.col("http_status") != HTTP_OK, "http_error")
        .when(F.col("symbol").isNull() | F.col("price").isNull(), "bad_body")
        .otherwise("tick")
    )
    tick_columns = {
        "symbol": F.col("payload.symbol"),
        "price": finite_or_null("price"),
        "event_time": floor_time("requested_at", precision),
    }
    decoded_df = with_parsed_payload(
        responses, QUOTE_PAYLOAD_SCHEMA, price.alias("price"), text="response_body"
    )
    return decoded_df.withColumns(tick_columns).withColumn("outcome", outcome)


def explode_windows(statistics: DataFrame) -> DataFrame:
    """Explode decoded statistics into one row per non-null window, with a 1-based ``position``."""
    return (
        statistics.select(
            "symbol", "window_end", F.posexplode("windows").alias("index", "entry")
        )
        .filter("entry IS NOT NULL")
        .selectExpr("symbol", "window_end", "index + 1 AS position", "entry.*")
        .withColumnRenamed("window", "window_label")
    )


def explode_scores(
    scores: DataFrame, labels: Sequence[str] = STANDARD_LABELS
) -> DataFrame:
    """Explode decoded z-scores matching ``labels`` into rows, with a 0-based ``position``."""
    header_columns = ["msg_offset", "symbol", "event_time"]
    return (
        scores.select(
            *header_columns, F.posexplode("zscores").alias("position", "entry")
        )
        .selectExpr(
            *header_columns,
            "position",
            "entry.window AS window_label",
            "entry.zscore_price",
        )
        .filter(F.col("window_label").isin(*labels))
    )


def decode_score_entries(messages: DataFrame, *extra_columns: str) -> DataFrame:
    """Decode z-score messages into one row per entry, without filtering by label."""
    return (
        decode_zscores(messages)
        .withColumn("entry_count", F.size("zscores"))
        .select("symbol", "event_time", F.inline("zscores"), *extra_columns)
        .withColumnRenamed("window", "window_label")
    )


def extract_statistics_columns(labels: Sequence[str] = STANDARD_LABELS) -> list[Column]:
    """Extract ``avg_<label>`` and ``std_<label>`` from each label's first entry in ``windows``.

    Non-finite statistics become null. The missing-value sentinel is preserved: it is negative, so
    it cannot be mistaken for a valid standard deviation.
    """
    columns = []
    for label in labels:
        entry_expr = f"get(windows, int(array_position(windows.window, '{label}')) - 1)"
        for statistic in ("avg", "std"):
            value = F.expr(f"{entry_expr}.{statistic}_price")
            columns.append(finite_or_null(value).alias(f"{statistic}_{label}"))
    return columns


def encode_message(
    *fields: Column | str, time_format: str = ISO_MILLISECONDS
) -> list[Column]:
    """Build ``msg_key`` from ``symbol`` and ``msg_value`` as JSON, omitting null fields."""
    options = {
        "timeZone": "UTC",
        "timestampFormat": time_format,
        "ignoreNullFields": "true",
    }
    return [
        F.col("symbol").alias("msg_key"),
        F.to_json(F.struct(*fields), options).alias("msg_value"),
    ]


def encode_tick_message() -> list[Column]:
    """Encode ``symbol``, ``price`` and ``event_time`` as a message."""
    return encode_message("symbol", "price", "event_time")


def encode_moving_message(labels: Sequence[str] = STANDARD_LABELS) -> list[Column]:
    """Encode ``symbol``, ``window_end`` and the statistics for each label as a message."""

    def build_entry(label: str) -> Column:
        warning = MISSING_WARNING.format(label=label)
        return F.expr(
            f"struct('{label}' AS window, nvl(avg_{label}, {MISSING_SENTINEL}D) AS avg_price,"
            f" nvl(std_{label}, {MISSING_SENTINEL}D) AS std_price,"
            f" IF(std_{label} IS NULL, '{warning}', NULL) AS warning)"
        )

    return encode_message(
        F.col("window_end").alias("timestamp"),
        "symbol",
        F.array(*map(build_entry, labels)).alias("windows"),
        time_format=ISO_SECONDS,
    )


def encode_zscore_message() -> list[Column]:
    """Encode ``symbol``, ``event_time`` and the ``zscores`` array as a message."""
    return encode_message(F.col("event_time").alias("timestamp"), "symbol", "zscores")


def encode_wait_message(direction: str) -> list[Column]:
    """Encode ``event_time`` and ``<direction>_window`` as a message keyed by ``symbol``."""
    return encode_message(F.col("event_time").alias("timestamp"), f"{direction}_window")
