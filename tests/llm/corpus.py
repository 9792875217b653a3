"""Small test corpora. All words and texts are synthetic."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tickloom.llm.batches import arrow_schema
from tickloom.llm.tables import SCHEMAS
from tickloom.sources.tables import get_table_path

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMNS = (
    "computed digest document found more key text_hash node root bucket seed words spans score rank"
    " findings notices n_tokens token_ids decoded n_words n_hit hit_spans item_ids lang_pred query"
    " kept leaf position window odd.name"
).split()
BLANK_TEXTS = [None, "", " \t\r\n\v\f "]
EDGE_CASE_TEXTS = [
    *BLANK_TEXTS,
    "one",
    "\0 a\0 a",
    "É é é İ ΑΣ ß \U0001f600\U0001f600 漢字かな",
    "no break line\u0085next\x1cfield",
    "x" * 50_000,
]

_SYLLABLES = "ba de ki lo mu na pe ri so tu ve wo".split()


def words(seed, count, syllables=_SYLLABLES):
    """Generate synthetic words deterministically from ``seed``."""
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(1, 5))) for _ in range(count)]


def generate_text(seed, count, syllables=_SYLLABLES):
    return " ".join(words(seed, count, syllables))


def to_arrow_table(schema, rows):
    pa_schema = arrow_schema(schema)
    return pa.Table.from_pylist(
        [dict(zip(pa_schema.names, row)) for row in rows], pa_schema
    )


def table(spark, schema, rows):
    """Build a DataFrame with multiple partitions. Omitted trailing columns default to null."""
    return spark.createDataFrame(to_arrow_table(schema, rows)).repartition(3)


def documents(spark, texts):
    """Build a ``documents`` DataFrame from texts, with sequential ids starting at 0."""
    return table(spark, SCHEMAS["documents"], list(enumerate(texts)))


def with_clashing_columns(rows):
    return rows.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS)
    )


def assert_keeps_other_columns(df, *output_columns):
    """Assert that each conflicting column outside ``output_columns`` appears once, unchanged."""
    assert len(set(df.columns)) == len(df.columns)
    rows = df.toArrow()
    for name in set(CONFLICTING_COLUMNS) - set(output_columns):
        assert set(rows[name].to_pylist()) == {"mine"}, name


def collect_sorted_by_id(df, id_column="doc_id"):
    """Collect rows as dictionaries, sorted by ``id_column``."""
    return df.toArrow().sort_by(id_column).to_pylist()


def count_row_occurrences(df, *columns):
    """Count the occurrences of each distinct row."""
    return Counter(tuple(row) for row in df.select(*(columns or ["*"])).collect())


def write_corpus(data_dir, **tables):
    """Write all corpus tables to ``data_dir`` as Parquet. Tables not provided are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            to_arrow_table(schema, tables.get(name, [])),
            get_table_path(str(data_dir), name),
        )
    return str(data_dir)


def read_sample_rows(data_dir, table_name):
    """Read a Parquet table as a list of dictionaries, sorted by its first column."""
    rows = pq.read_table(get_table_path(data_dir, table_name))
    return rows.sort_by(rows.column_names[0]).to_pylist()
