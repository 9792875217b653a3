"""Per-stage and end-to-end tests for the corpus pipeline. The password used here is fake."""

import pytest

import corpus_pipeline
from corpus_pipeline import DOCUMENT_COLUMNS, STAGES
from tests.llm.brute_force import load_reference_tokenizer, packed
from tests.llm.corpus import (
    collect_sorted_by_id,
    count_row_occurrences,
    generate_text,
    table,
    with_clashing_columns,
    write_corpus,
)
from tickloom.llm.tables import SCHEMAS

ITEM = generate_text("item", 20)
LONG = generate_text("long", 60_000)
EDGE_CASE_ROWS = [
    (1, LONG, "xx", "a", len(LONG)),
    (1, LONG, "xx", "a", len(LONG)),
    (None, generate_text(1, 30), None, None, None),
    (2, None, "xx", "a", None),
    (3, "", "xx", "a", 0),
]
# Expected output row count per doc_id when each stage runs on EDGE_CASE_ROWS.
EXPECTED_ID_COUNTS = {
    "language_id": {1: 2, None: 1},
    "near_dedup": {1: 1, None: 1, 2: 1, 3: 1},
    "decontamination": {1: 2, None: 1, 2: 1, 3: 1},
    "secret_scan": {1: 2, None: 1, 2: 1, 3: 1},
    "bpe_encoding": {1: 2, None: 1, 2: 1, 3: 1},
}


def test_pipeline_applies_every_stage(spark, tmp_path):
    texts = {
        1: generate_text(1, 200),
        2: "12 34 56 !!!",
        3: generate_text(1, 200),
        4: f"{generate_text(1, 200)} and more",
        5: f"{generate_text(5, 50)} {ITEM} {generate_text(6, 50)}",
        6: f"{generate_text(7, 50)} password = made-up-42 {generate_text(8, 50)}",
        7: LONG,
    }
    rows = [
        (n, text, "xx" if n < 7 else None, "a", len(text)) for n, text in texts.items()
    ]
    data_dir = write_corpus(tmp_path, documents=rows, benchmark=[(1, ITEM)])
    texts[6] = texts[6].replace("password = made-up-42", "[REDACTED]")
    token_ids = {
        n: load_reference_tokenizer().encode(texts[n], add_special_tokens=False).ids
        for n in (1, 6, 7)
    }
    expected = [
        [n, "xx", "a", len(texts[n]), len(token_ids[n]), packed(token_ids[n])]
        for n in token_ids
    ]
    assert [
        list(row.values())
        for row in collect_sorted_by_id(corpus_pipeline.run(spark, data_dir))
    ] == expected


@pytest.mark.parametrize("name", EXPECTED_ID_COUNTS)
def test_each_stage_handles_edge_case_rows_and_empty_input(name, overlapped, tmp_path):
    def check(spark, name):
        stage = dict(STAGES)[name]
        input_df = with_clashing_columns(
            table(spark, SCHEMAS["documents"], EDGE_CASE_ROWS)
        )
        result_df = stage(spark, input_df, data_dir)
        assert count_row_occurrences(result_df, "doc_id") == {
            (n,): count for n, count in EXPECTED_ID_COUNTS[name].items()
        }
        if stage is not STAGES[-1][1]:
            assert result_df.dtypes == input_df.select(DOCUMENT_COLUMNS).dtypes
        assert (
            stage(spark, table(spark, SCHEMAS["documents"], []), data_dir).collect()
            == []
        )

    data_dir = write_corpus(tmp_path, benchmark=[(1, ITEM)])
    overlapped(check)
    assert list(EXPECTED_ID_COUNTS) == [name for name, _ in STAGES]
