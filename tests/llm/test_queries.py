"""Tests for each query on the full sample tables and on empty tables."""

import html
import re
from functools import partial
from zlib import crc32

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows, run_sql
from tests.llm import brute_force
from tests.llm.brute_force import packed, sha256
from tests.llm.corpus import collect_sorted_by_id, read_sample_rows, write_corpus
from tickloom.llm import queries, statements
from tickloom.llm.tables import SCHEMAS
from tickloom.sources.tables import get_table_path

SQL_DEFINED_QUERIES = [
    "near_duplicate_groups",
    "benchmark_contamination",
    "similar_embeddings",
    "repeated_passages",
]
OTHER_QUERIES = [
    "secret_findings",
    "bpe_round_trip",
    "token_counts",
    "license_notices",
    "page_texts",
    "document_languages",
]


@pytest.fixture(scope="module")
def sample(medium_sample):
    return read_sample_rows(medium_sample, "documents")


def check_against_sql(spark, query, data_dir):
    tables = {name: pq.read_table(get_table_path(data_dir, name)) for name in SCHEMAS}
    expected = run_sql(data_dir, getattr(statements, query.upper()), **tables)
    assert_same_rows(getattr(queries, query)(spark, data_dir).toArrow(), expected)


@pytest.mark.parametrize("query", SQL_DEFINED_QUERIES)
def test_queries_match_reference_sql(query, overlapped, medium_sample):
    overlapped(partial(check_against_sql, data_dir=medium_sample))


@pytest.mark.parametrize("query", SQL_DEFINED_QUERIES + OTHER_QUERIES)
def test_empty_tables(query, overlapped, tmp_path):
    def check(spark, query):
        assert getattr(queries, query)(spark, data_dir).collect() == []

    data_dir = write_corpus(tmp_path)
    overlapped(check)


@pytest.mark.parametrize(
    "query",
    [name for name in SQL_DEFINED_QUERIES + OTHER_QUERIES if "embed" not in name],
)
def test_handles_invalid_utf8(query, overlapped, tmp_path):
    def check(spark, query):
        assert len(getattr(queries, query)(spark, data_dir).collect()) == 3

    # Synthetic test data with deliberately invalid UTF-8 bytes.
    texts = pa.array([b"a\xff b\xc3 " * count for count in (1, 40, 9_000)]).view(
        pa.string()
    )
    data_dir = write_corpus(tmp_path, benchmark=[(1, "a b")])
    ids = [1, 2, 3]
    columns = {
        "doc_id": ids,
        "page_id": ids,
        "text": texts,
        "html": texts,
        "lang": ["xx"] * 3,
    }
    for name in ("documents", "pages"):
        pq.write_table(pa.table(columns), get_table_path(data_dir, name))
    overlapped(check)


def test_secret_findings(spark, medium_sample, sample):
    rows = collect_sorted_by_id(queries.secret_findings(spark, medium_sample))
    for row, document in zip(rows, sample, strict=True):
        findings = brute_force.find_secrets(document["text"])
        spans = ",".join("{}:{}:{}".format(*finding) for finding in findings)
        counts = [spans.count(kind) for kind in ("assign", "access", "hex")]
        assert list(row.values()) == [document["doc_id"], *counts, sha256(spans), spans]
    assert any(row["n_assign"] for row in rows)


def test_token_ids_and_counts(spark, medium_sample, sample):
    tokenizer = brute_force.load_reference_tokenizer()
    round_trip_rows = collect_sorted_by_id(queries.bpe_round_trip(spark, medium_sample))
    count_rows = collect_sorted_by_id(queries.token_counts(spark, medium_sample))
    for round_trip_row, count_row, document in zip(
        round_trip_rows, count_rows, sample, strict=True
    ):
        ids = tokenizer.encode(document["text"], add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        num_bytes = len(document["text"].encode())
        assert list(round_trip_row.values())[1:] == [
            len(ids),
            sha256(packed(ids)),
            sha256(decoded),
        ]
        assert list(count_row.values())[1:] == [num_bytes, len(ids), len(ids) > 2048]


def test_license_notices(spark, medium_sample, sample):
    patterns = {
        "Apache-2.0": r"Apache\W+License\W+Version\W+2\W+0",
        "CC-BY-NC-4.0": r"CC\W+BY\W+NC\W+4\W+0",
        "GPL-3.0": r"GNU\W+General\W+Public\W+License\W+version\W+3",
        "LicenseRef-All-Rights-Reserved": r"All\W+rights\W+reserved",
        "MIT": r"under\W+the\W+MIT\W+License",
    }
    expected = [
        ",".join(
            name
            for name, pattern in patterns.items()
            if re.search(pattern, document["text"], re.I)
        )
        for document in sample
    ]
    actual = collect_sorted_by_id(queries.license_notices(spark, medium_sample))
    assert [row["licenses"] for row in actual] == expected
    assert any(expected)


def test_page_texts(spark, medium_sample):
    rows = collect_sorted_by_id(queries.page_texts(spark, medium_sample), "page_id")
    for row, page in zip(rows, read_sample_rows(medium_sample, "pages"), strict=True):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            re.sub("<.*?>", " ", block) for block in re.split("</?p>|</?h1>", article)
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        assert list(row.values()) == [page["page_id"], page["url"], text, len(text)]


def test_language_id_accuracy_on_held_out_documents(spark, medium_sample, sample):
    rows = collect_sorted_by_id(queries.document_languages(spark, medium_sample))
    folds = [crc32(b"%d" % document["doc_id"]) % 5 for document in sample]
    assert [row["held_out"] for row in rows] == [fold == 0 for fold in folds]
    is_correct = [
        row["lang_pred"] == d["lang"] for row, d in zip(rows, sample) if row["held_out"]
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct) > 100
    assert all(0 <= row["score"] <= 1 for row in rows)
