"""Helpers for comparing a job's output with the result of a reference SQL query."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.definitions import with_shared_relations
from tickloom.sources.tables import SCHEMAS, get_table_path

# Scores divide by small standard deviations, so they also need an absolute tolerance.
_RELATIVE_TOLERANCE = 1e-8
_ABSOLUTE_TOLERANCES = {
    "z": 1e-6,
    "max_diff_bp": 1e-6,
    "slope": 1e-9,
    "intercept": 1e-9,
    "mean_z": 1e-12,
}
# MACD subtracts two nearly equal prices, which amplifies relative error.
_ABSOLUTE_TOLERANCES |= {"macd": 1e-9}


def run_sql(data_dir: str, query: str, **extra_tables: pa.Table) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir`` and any ``extra_tables``."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(get_table_path(data_dir, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.read_parquet(str(files)).create_view(name)
        for name, table in extra_tables.items():
            conn.register(name, table)
        return conn.sql(query).to_arrow_table()


def read_relation(data_dir: str, name: str, columns: str = "*") -> pd.DataFrame:
    """Read a table or shared SQL relation into pandas using DuckDB."""
    return run_sql(
        data_dir, with_shared_relations(f"SELECT {columns} FROM {name}")
    ).to_pandas()


def as_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert to pandas, with timestamps as epoch microseconds to match the shared relations."""
    epoch_columns = {
        name: F.unix_micros(name) for name, dtype in df.dtypes if dtype == "timestamp"
    }
    return df.withColumns(epoch_columns).toArrow().to_pandas()


def _normalize_table(table: pa.Table) -> pa.Table:
    """Strip time zones, join lists into strings and sort rows by non-float columns first."""
    columns = {}
    for name, values in zip(table.column_names, table.columns):
        if pa.types.is_timestamp(values.type):
            values = values.cast(pa.timestamp("us"))
        elif pa.types.is_list(values.type):
            values = pc.binary_join(values, "|")
        columns[name] = values
    sort_keys = sorted(
        columns, key=lambda name: pa.types.is_floating(columns[name].type)
    )
    return pa.table(columns).sort_by([(name, "ascending") for name in sort_keys])


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if not pa.types.is_floating(left.type):
            assert left.equals(right), f"{name} differs"
            continue
        assert left.is_null().equals(right.is_null()), f"the nulls of {name} differ"
        atol = next(
            (
                tol
                for prefix, tol in _ABSOLUTE_TOLERANCES.items()
                if name.startswith(prefix)
            ),
            0,
        )
        np.testing.assert_allclose(
            left.to_numpy(),
            right.to_numpy(),
            rtol=_RELATIVE_TOLERANCE,
            atol=atol,
            err_msg=name,
        )
