"""Schema drift detection: observed JSON fields compared with the declared schemas.

Messages have many distinct values but few distinct structures. Two regular expressions mask the
values of each message to produce a ``skeleton``. Skeletons are counted before the shuffle, and only
distinct ones are parsed.
"""

import json
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from tickloom.session import ship_code_with_tasks
from tickloom.sources.messages import (
    MOVING_PAYLOAD_SCHEMA,
    TICK_PAYLOAD_SCHEMA,
    ZSCORE_PAYLOAD_SCHEMA,
)
from tickloom.sources.tables import read_payloads

DECLARED_SCHEMAS = {
    "tick": TICK_PAYLOAD_SCHEMA,
    "moving": MOVING_PAYLOAD_SCHEMA,
    "zscore": ZSCORE_PAYLOAD_SCHEMA,
}

# String and number literals as defined by the JSON grammar.
_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    type(None): "null",
    dict: "object",
    list: "array",
}


def profile_payload_fields(messages: DataFrame) -> DataFrame:
    """Count messages per ``topic``, ``path`` and ``json_type``, with first and last seen times.

    Only well-formed JSON objects are counted. ``a[].b`` is field ``b`` of the elements of ``a``.
    """
    ship_code_with_tasks()
    fields_udf = F.udf(
        _fields, "array<struct<path string, json_type string>>", useArrow=True
    )
    skeleton_counts = messages.groupBy(
        "topic", _mask_json_values(F.col("msg_value")).alias("skeleton")
    ).agg(
        F.count("*").alias("messages"),
        F.min("logged_at").alias("first"),
        F.max("logged_at").alias("last"),
    )
    return (
        skeleton_counts.select("*", F.inline(fields_udf("skeleton")))
        .groupBy("topic", "path", "json_type")
        .agg(
            F.sum("messages").alias("message_count"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
    )


def _mask_json_values(raw_json: Column) -> Column:
    """Replace string values with "" and numbers with 0, without changing whether the JSON is valid.

    Each match is anchored to the end of the previous one, so none can start inside a string. Zeros
    are padded with spaces so that masking part of a malformed number cannot make it valid.
    """
    strings_masked = F.regexp_replace(
        raw_json,
        rf'\G((?:[^"]++|{_STRING_PATTERN}(?=\s*+:))*+){_STRING_PATTERN}',
        '$1""',
    )
    return F.regexp_replace(
        strings_masked,
        rf'\G((?:[^"\d-]++|{_STRING_PATTERN}|-I)*+){_NUMBER_PATTERN}',
        "$1 0 ",
    )


def _fields(skeleton: str | None) -> list[tuple[str, str]]:
    try:
        payload = json.loads(skeleton or "")
    except (ValueError, RecursionError):
        return []
    fields = set()
    stack = list(payload.items()) if isinstance(payload, dict) else []
    while stack:
        path, value = stack.pop()
        # A JSON escape can produce an unpaired surrogate, which cannot be encoded as UTF-8.
        fields.add((path.encode(errors="replace").decode(), _JSON_TYPES[type(value)]))
        if isinstance(value, dict):
            stack += [(f"{path}.{name}", member) for name, member in value.items()]
        elif isinstance(value, list):
            stack += [(f"{path}[]", element) for element in value]
    return sorted(fields)


def _declared_fields(data_type: DataType, path: str = "") -> Iterator[tuple[str, str]]:
    if isinstance(data_type, StructType):
        if path:
            yield path, "object"
        for field in data_type:
            yield from _declared_fields(
                field.dataType, f"{path}.{field.name}".lstrip(".")
            )
    elif isinstance(data_type, ArrayType):
        yield path, "array"
        yield from _declared_fields(data_type.elementType, f"{path}[]")
    else:
        yield path, "string" if isinstance(data_type, StringType) else "number"


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each field and type seen on the three topics and whether its schema declares it."""
    topics = (
        read_payloads(spark, data_dir, f"{topic}_messages").withColumn(
            "topic", F.lit(topic)
        )
        for topic in DECLARED_SCHEMAS
    )
    declared_fields = [
        F.lit([topic, *field])
        for topic, schema in DECLARED_SCHEMAS.items()
        for field in _declared_fields(StructType.fromDDL(schema))
    ]
    observed_fields = profile_payload_fields(reduce(DataFrame.union, topics))
    return observed_fields.withColumn(
        "declared", F.array("topic", "path", "json_type").isin(declared_fields)
    )
