"""Tests for message decoding rules. The malformed payloads are synthetic."""

import math

from pyspark.sql import functions as F

from tests.feeds import as_messages, timestamp_at, frame, collect_sorted_rows
from tickloom.functions.times import floor_time, order_key, parse_zoned_time
from tickloom.plans.quality.quarantine import judge_messages
from tickloom.sources.messages import decode_responses, decode_ticks
from tickloom.sources.tables import ENVELOPE_SCHEMA, SCHEMAS

TICK_TEMPLATE = '{"symbol":%s,"price":%s,"event_time":"2024-09-04T12:00:00.000Z"}'


def decoded(spark, decode, payloads, *columns):
    messages_df = frame(spark, ENVELOPE_SCHEMA, as_messages(list(payloads)))
    return [
        row[1:]
        for row in collect_sorted_rows(decode(messages_df), "msg_offset", *columns)
    ]


def test_parses_only_valid_timestamps_with_timezone(spark):
    expected_seconds = {
        "2024-09-04T12:00:10Z": 10,
        "2024-09-04T12:00:10.400Z": 10.4,
        "2024-09-04T19:00:10.400+07:00": 10.4,
        "2024-09-04T08:30:00-03:30": 0,
        "2024-09-04T12:00:10": None,
        "2024-09-04 12:00:10Z": None,
        "2024-09-04T12:00:10.4Z": None,
        "2024-09-04T12:00:10Z\n": None,
        "2024-09-31T12:00:10Z": None,
        "2024-09-04T24:00:00Z": None,
        "2024-09-04": None,
        "": None,
    }
    df = frame(spark, "text string", [(text,) for text in expected_seconds])
    assert (
        dict(collect_sorted_rows(df.select("text", parse_zoned_time(F.col("text")))))
        == expected_seconds
    )


def test_tick_rejection_reasons(spark):
    valid = TICK_TEMPLATE % ('"A"', 1)
    reasons = {
        valid: None,
        f" {valid}\n": None,
        TICK_TEMPLATE % ('""', "1e2"): None,
        None: "empty",
        "": "empty",
        " ": "malformed",
        "null": "malformed",
        valid[:-1]: "malformed",
        f"{valid} and more": "malformed",
        f"{valid}{valid}": "malformed",
        f'{valid},"x":1': "malformed",
        f'{valid},"body":{valid}': "malformed",
        f'{valid},"complete":true}}': "malformed",
        f"{valid}}}": "malformed",
        f"[{valid}]": "malformed",
        valid.replace('"', "'"): "malformed",
        "{}": "no_symbol",
        TICK_TEMPLATE % ("null", 1): "no_symbol",
        TICK_TEMPLATE % ('"A"', '"5.5"'): "no_price",
        TICK_TEMPLATE % ('"A"', '"NaN"'): "no_price",
        TICK_TEMPLATE % ('"A"', "NaN"): "bad_price",
        TICK_TEMPLATE % ('"A"', 'NaN,"meta":{"price":"N/A"}'): "bad_price",
        TICK_TEMPLATE % ('"A"', 'NaN,"meta":{"price":"NaN"}'): "bad_price",
        TICK_TEMPLATE % ('"A"', '"-Infinity","meta":{"price":NaN}'): "no_price",
        TICK_TEMPLATE % ('"A"', "-Infinity"): "bad_price",
        TICK_TEMPLATE % ('"A"', "1e999"): "bad_price",
        TICK_TEMPLATE % ('"A"', 0): "bad_price",
        valid.replace("event_time", "timestamp"): "no_time",
        valid.replace("Z", ""): "bad_time",
    }
    actual = decoded(spark, judge_messages, reasons, "reason")
    assert {text: reason for text, (reason,) in zip(reasons, actual)} == reasons


def test_quote_splitting_fast_path_matches_json_parser(spark):
    symbols = ['"A"', '""', '" é\U0001f600,:}"', r'"a\"b"', r'"A"', '"a\tb"', "7"]
    prices = [
        "1",
        "0.1",
        "12.5e-3",
        "1E+2",
        "007",
        "1.",
        ".5",
        "-2",
        "9" * 30,
        "0." + "1" * 30,
    ]
    plain = [TICK_TEMPLATE % (symbol, price) for symbol in symbols for price in prices]
    # A leading space forces the JSON parser fallback without changing any values.
    indented = [f" {text}" for text in plain]
    columns = ("symbol", "price", "event_time")
    fast_path_rows, parser_rows = (
        decoded(spark, decode_ticks, texts, *columns) for texts in (plain, indented)
    )
    assert fast_path_rows == parser_rows


def test_polled_prices_may_be_quoted_but_must_be_finite_numbers(spark):
    prices = {'"12.50"': 12.5, "12.5": 12.5, '"1e-3"': 0.001, "-2": -2, '"0"': 0}
    prices |= dict.fromkeys(
        ['"12,50"', '""', '"NaN"', "NaN", '"1e999"', '"1f"', "true", "null"]
    )
    bodies = [f'{{"symbol":"A","price":{text}}}' for text in prices]
    rows = [
        (poll_id, "A", timestamp_at(0), 200, 5, body)
        for poll_id, body in enumerate(bodies)
    ]
    responses_df = decode_responses(frame(spark, SCHEMAS["poll_responses"], rows))
    assert [
        price for _, price in collect_sorted_rows(responses_df, "poll_id", "price")
    ] == list(prices.values())


def test_floor_time_rounds_down_pre_epoch_timestamps(spark):
    pre_epoch_offset = -2_000_000_000.25
    df = frame(spark, "time timestamp", [(timestamp_at(pre_epoch_offset),)])
    assert collect_sorted_rows(df.select(floor_time("time", 1_000_000))) == [
        (math.floor(pre_epoch_offset),)
    ]


def test_order_key_sorts_by_time_then_bigint_tiebreaker(spark):
    pairs = [
        (time, number)
        for time in (-2e9, 0, 1e-6)
        for number in (-(2**63), -1, 2**63 - 1)
    ]
    df = frame(
        spark,
        "time timestamp, number bigint",
        [(timestamp_at(t), number) for t, number in pairs],
    )
    keyed_rows = collect_sorted_rows(
        df.select(order_key("time", "number"), "time", "number")
    )
    assert [row[1:] for row in keyed_rows] == pairs
    assert len({row[0] for row in keyed_rows}) == len(pairs)
