"""Small test feeds. All symbols, prices and malformed payloads are synthetic."""

import datetime
import json
import math
import os
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tickloom.sources.tables import SCHEMAS, get_table_path

NOON = datetime.datetime(2024, 9, 4, 12, tzinfo=datetime.UTC)
MIDNIGHT_OFFSET_S = -12 * 3600
LABELS = ("30s", "1m", "5m", "15m", "30m", "1h")

_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}
# Symbols that differ only in case, padding or Unicode form, or sort differently in UTF-16.
_EDGE_CASE_SYMBOLS = [
    "hot",
    " HOT",
    "",
    "é",
    "é",
    "Ａ",
    "\U0001f600",
    'a"b\\c',
    "L" * 300,
]
_INVALID_PRICES = [None, 0.0, -3.0, math.nan, math.inf]
_INVALID_TIMESTAMPS = [
    None,
    "",
    "2024-09-04",
    "2024-09-31T12:00:00Z",
    "2024-09-04T25:00:00.000Z",
]
_MALFORMED_PAYLOADS = [
    None,
    "",
    "   ",
    "not json",
    "null",
    "{}",
    '{"symbol":"HOT","pri',
    '[{"symbol":"HOT"}]',
]


def timestamp_at(seconds: float | None) -> datetime.datetime | None:
    """Return the timestamp ``seconds`` after ``NOON``."""
    return None if seconds is None else NOON + datetime.timedelta(seconds=seconds)


def iso_timestamp_at(seconds: float, offset_hours: int = 0) -> str:
    """Return the timestamp ``seconds`` after ``NOON`` in the ISO 8601 format used in messages."""
    tz = datetime.timezone(datetime.timedelta(hours=offset_hours))
    return (
        timestamp_at(seconds)
        .astimezone(tz)
        .isoformat(timespec="milliseconds")
        .replace("+00:00", "Z")
    )


def arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from rows and a flat Spark DDL schema."""
    fields = [field.split() for field in schema.split(",")]
    records = [{name: value for (name, _), value in zip(fields, row)} for row in rows]
    return pa.Table.from_pylist(
        records, pa.schema([(name, _TYPES[dtype]) for name, dtype in fields])
    )


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all tables to ``data_dir`` as Parquet. Tables not provided are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])),
            get_table_path(str(data_dir), name),
        )
    return str(data_dir)


def append_file(topic_dir: Path, table_name: str, rows: list[tuple]) -> None:
    """Append rows to a file-based topic as a new Parquet file."""
    topic_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(topic_dir.iterdir()))
    temp_path = topic_dir / f"_{file_index}"
    pq.write_table(arrow_table(SCHEMAS[table_name], rows), temp_path)
    # File streams process files in modification-time order, so each mtime must be unique.
    os.utime(temp_path, (NOON.timestamp() + file_index,) * 2)
    temp_path.rename(topic_dir / f"{file_index}.parquet")


def frame(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows))


def make_ticks_df(
    spark: SparkSession, prices: list[tuple], symbol: str = "A"
) -> DataFrame:
    """Build a DataFrame of valid ticks from (seconds, price) pairs, with ids in input order."""
    rows = [
        (tick_id, symbol, timestamp_at(time), price)
        for tick_id, (time, price) in enumerate(prices)
    ]
    return frame(
        spark, "tick_id bigint, symbol string, event_time timestamp, price double", rows
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, with timestamps as seconds after ``NOON``."""

    def normalize_value(value):
        return (
            (value - NOON).total_seconds()
            if isinstance(value, datetime.datetime)
            else value
        )

    table = df.select(*(columns or ["*"])).toArrow()
    rows = [tuple(map(normalize_value, row.values())) for row in table.to_pylist()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def tick_json(seconds: float, price, symbol: str = "A") -> str:
    return json.dumps(
        {"symbol": symbol, "price": price, "event_time": iso_timestamp_at(seconds)}
    )


def moving_stats_json(seconds: float, windows: list[tuple], symbol: str = "A") -> str:
    entries = [
        dict(zip(("window", "avg_price", "std_price"), entry)) or None
        for entry in windows
    ]
    return json.dumps(
        {"timestamp": iso_timestamp_at(seconds), "symbol": symbol, "windows": entries}
    )


def zscore_json(seconds: float, scores: list[tuple], symbol: str | None = "A") -> str:
    entries = [dict(zip(("window", "zscore_price"), entry)) or None for entry in scores]
    return json.dumps(
        {"timestamp": iso_timestamp_at(seconds), "symbol": symbol, "zscores": entries}
    )


def as_messages(payloads: list[str | None], first_offset: int = 0) -> list[tuple]:
    """Wrap payloads as topic rows with sequential offsets."""
    return [
        (offset, None, payload, timestamp_at(offset))
        for offset, payload in enumerate(payloads, first_offset)
    ]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate a feed with symbol and timestamp skew, long runs across boundaries and dirty data."""
    rng = random.Random(seed)
    event_types = ["a", "a", "b", "A", None]
    values = [1.0, 1.0, 2.5, 7.25, 1e4, *_INVALID_PRICES]
    tables = {
        "price_ticks": _generate_archive_rows(rng),
        "poll_responses": _generate_poll_responses(rng),
        "tick_messages": _generate_topic_messages(rng, _generate_tick_payloads(rng)),
        "moving_messages": _generate_topic_messages(
            rng, _generate_moving_stats_payloads(rng)
        ),
        "zscore_messages": _generate_topic_messages(
            rng, _generate_zscore_payloads(rng)
        ),
        "zscore_documents": _generate_documents(rng),
        "events": [
            (
                n // 2,
                timestamp_at(300 * rng.randrange(200)),
                rng.choice(event_types),
                rng.choice(values),
            )
            for n in range(400)
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _generate_random_walk(
    rng: random.Random, symbol: str, times, price: float, step: float
) -> list[tuple]:
    ticks = []
    for time in sorted(times):
        price = round(price + step * rng.randint(-2, 2), 8)
        ticks.append((symbol, price * 10 if rng.random() < 0.01 else price, time))
    return ticks


def _generate_market_ticks(rng: random.Random, centre: int, span: int) -> list[tuple]:
    """Generate (symbol, price, seconds) ticks, sampling times within ``span`` of ``centre``."""

    def sample_times(count: int) -> list[float]:
        steps = rng.choices([10, 1, 0.1], k=count)
        return [
            centre + round(rng.uniform(-span, span) / step) * step for step in steps
        ]

    hot_ticks = _generate_random_walk(
        rng, "HOT", sample_times(450) + [centre - 10] * 150, 25_000, 0.5
    )
    return [
        *hot_ticks,
        *(
            ("TWIN", price / 8, time)
            for _, price, time in hot_ticks
            if time != centre - 10
        ),
        *_generate_random_walk(rng, "TINY", sample_times(120), 0.00005, 1e-8),
        *(("RISE", 100.0 + n, centre - 700 + 15 * n) for n in range(2 * span // 20)),
        *(("PEG", 0.1, centre + 30 * n) for n in range(-5, 6)),
        *(
            tick
            for symbol in _EDGE_CASE_SYMBOLS
            for tick in _generate_random_walk(rng, symbol, sample_times(4), 5, 0.25)
        ),
        *(
            ("HOT", price, time)
            for price in _INVALID_PRICES
            for time in (centre, *sample_times(2))
        ),
        *((None, 1.0, time) for time in sample_times(3)),
    ]


def _generate_archive_rows(rng: random.Random) -> list[tuple]:
    sparse_times = [rng.uniform(-200_000, 0) for _ in range(60)]
    ticks = [
        *_generate_market_ticks(rng, MIDNIGHT_OFFSET_S, 1_000),
        *_generate_random_walk(rng, "THIN", sparse_times, 50, 1),
        *_generate_random_walk(
            rng,
            "EAST",
            [MIDNIGHT_OFFSET_S - 7 * 3600 + 20 * n for n in range(-9, 9)],
            50,
            1,
        ),
        *(
            ("WIDE", 100 + rng.gauss(0, 1) ** 3, MIDNIGHT_OFFSET_S + 40)
            for _ in range(130)
        ),
        ("HOT", 1.0, None),
    ]
    ticks += rng.sample(ticks, 30)
    tick_ids = rng.sample(range(-(2**61), 2**61), len(ticks))
    delays = rng.choices([0.2, 10, 10.1, 700, -5], [90, 2, 2, 4, 2], k=len(ticks))
    return [
        (tick_id, symbol, price, timestamp_at(time), timestamp_at((time or 0) + delay))
        for tick_id, (symbol, price, time), delay in zip(tick_ids, ticks, delays)
    ]


def _generate_poll_responses(rng: random.Random) -> list[tuple]:
    edge_case_prices = [
        "",
        "n/a",
        "12,50",
        "NaN",
        "Infinity",
        "1d",
        "0x10",
        2.5e3,
        True,
        "-1",
        "0",
    ]
    rows = []
    for poll_id, (symbol, price, time) in enumerate(
        _generate_market_ticks(rng, 30, 300)[::2]
    ):
        quote = rng.choice(edge_case_prices) if rng.random() < 0.1 else str(price)
        quote_json = json.dumps({"symbol": symbol, "price": quote})
        status = rng.choices([200, None, 429, 203], [17, 1, 1, 1])[0]
        response_body = (
            rng.choice(_MALFORMED_PAYLOADS) if rng.random() < 0.05 else quote_json
        )
        requested_at = timestamp_at(time + rng.uniform(0, 0.099))
        latency = status and rng.randrange(900)
        rows.append(
            (poll_id, symbol or "NONE", requested_at, status, latency, response_body)
        )
    return rows + rng.sample(rows, 20)


def _generate_topic_messages(rng: random.Random, payloads: list[tuple]) -> list[tuple]:
    """Build messages from (send time, payload) pairs; some are late, duplicated or malformed."""
    messages = (
        payloads
        + rng.sample(payloads, 10)
        + [(0, payload) for payload in _MALFORMED_PAYLOADS]
    )
    delays = rng.choices([0.3, 15, 200], [92, 4, 4], k=len(messages))
    arrivals = sorted(
        (time + delay, n) for n, ((time, _), delay) in enumerate(zip(messages, delays))
    )
    return [
        (3 * offset, None, messages[n][1], timestamp_at(time))
        for offset, (time, n) in enumerate(arrivals)
    ]


def _generate_tick_payloads(rng: random.Random) -> list[tuple]:
    payloads = []
    for symbol, price, time in _generate_market_ticks(rng, 0, 400):
        fields = {
            "symbol": symbol,
            "price": price,
            "event_time": iso_timestamp_at(time),
        }
        variants = [
            {**fields, "event_time": iso_timestamp_at(time, 7)},
            {**fields, "event_time": rng.choice(_INVALID_TIMESTAMPS)},
            {**fields, "price": str(price)},
            {"extra": {"price": 1}, **dict(reversed(fields.items()))},
            {"symbol": symbol, "price": price, "timestamp": iso_timestamp_at(time)},
            {"Symbol": symbol, "price": price, "event_time": iso_timestamp_at(time)},
        ]
        record = rng.choice(variants) if rng.random() < 0.1 else fields
        json_options = rng.choice([{}, {"separators": (",", ":")}, {"indent": 1}])
        payloads.append(
            (time, json.dumps(record, ensure_ascii=rng.random() < 0.5, **json_options))
        )
    return payloads


def _generate_window_entries(rng: random.Random, generate_values) -> list[tuple]:
    """Generate one entry per window label, or occasionally an edge-case array.

    An empty tuple represents a null entry.
    """
    entries, duplicates = (
        [(label, *generate_values()) for label in LABELS] for _ in range(2)
    )
    invalid_entries = [
        (),
        *((label, *generate_values()) for label in ("2h", "5m ", None)),
    ]
    edge_cases = [
        [],
        entries[:2],
        entries[::-1],
        entries + duplicates,
        invalid_entries + entries,
    ]
    return rng.choice(edge_cases) if rng.random() < 0.2 else entries


def _generate_moving_stats_payloads(rng: random.Random) -> list[tuple]:
    def generate_stats() -> tuple:
        valid_stats = (rng.uniform(90, 110), rng.uniform(0.5, 2))
        edge_cases = [
            (100, -1),
            (100, 0),
            (-1, -1),
            (100,),
            ("NaN", 1),
            (100, "NaN"),
            ("99", 1),
        ]
        return rng.choice(edge_cases) if rng.random() < 0.2 else valid_stats

    window_ends = [*range(-380, 380, 10), *range(-100, 100, 20), 3, -17]
    return [
        (
            end + rng.choice([0, 11, 25]),
            moving_stats_json(
                end, _generate_window_entries(rng, generate_stats), symbol
            ),
        )
        for symbol in ("HOT", "TINY", "PEG", "ONLY")
        for end in rng.sample(window_ends, 60)
    ]


def _generate_zscore(rng: random.Random) -> float | None:
    edge_cases = [None, math.nan, 0.0, 2.0, -2.0, 3.0, -3.0, 40.0]
    return (
        rng.choice(edge_cases) if rng.random() < 0.08 else round(rng.gauss(0, 1.8), 5)
    )


def _generate_zscore_payloads(rng: random.Random) -> list[tuple]:
    payloads = []
    for symbol in ("HOT", "HOT", "TINY", "", None):
        for time in rng.sample(range(-400, 400, 10), 40):
            reported_time = time - 7 * 3600 if rng.random() < 0.05 else time
            entries = _generate_window_entries(rng, lambda: (_generate_zscore(rng),))
            payloads.append((time + 130, zscore_json(reported_time, entries, symbol)))
    return [
        *payloads,
        (0, '{"timestamp":"noon","symbol":"HOT","zscores":[{"window":"1m"}]}'),
    ]


def _generate_documents(rng: random.Random) -> list[tuple]:
    times = [
        *range(MIDNIGHT_OFFSET_S - 200, MIDNIGHT_OFFSET_S + 200, 10),
        MIDNIGHT_OFFSET_S - 5,
        MIDNIGHT_OFFSET_S + 3,
        -400,
        None,
    ]
    keys = [
        (symbol, timestamp_at(time), label)
        for symbol in ("HOT", "TINY", *_EDGE_CASE_SYMBOLS, None)
        for time in times
        for label in (*LABELS, "2h")
        if rng.random() < 0.97
    ]
    keys += (
        rng.sample(keys, 100) + [("HOT", timestamp_at(MIDNIGHT_OFFSET_S), "5m")] * 150
    )
    documents = [(*key, _generate_zscore(rng)) for key in keys]
    documents += [
        ("RISE", timestamp_at(MIDNIGHT_OFFSET_S + 10 * n), "5m", 2 + n % 3 / 4)
        for n in range(-20, 380)
    ]
    rng.shuffle(documents)
    return [(doc_id, *document) for doc_id, document in enumerate(documents)]
