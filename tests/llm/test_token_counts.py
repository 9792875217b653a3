"""Tests that token counts match the reference tokenizers and duplicate content is encoded once."""

from sentencepiece import SentencePieceProcessor

from tests.conftest import SMALL_TASK_SETTINGS, with_settings
from tests.llm.brute_force import load_reference_tokenizer, tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    count_row_occurrences,
    documents,
    generate_text,
    table,
    with_clashing_columns,
)
from tickloom.llm.tables import SCHEMAS
from tickloom.llm.token_counts import count_tokens

TEXTS = [
    *EDGE_CASE_TEXTS,
    "a b",
    " a\n\nb ",
    "a<|endoftext|>b",
    "a<|ENDOFTEXT|>b",
    generate_text(1, 50_000),
]


def collect_token_counts(spark, texts, *options):
    return [
        row["n_tokens"]
        for row in collect_sorted_by_id(count_tokens(documents(spark, texts), *options))
    ]


def test_multiple_tokenizers_share_one_cache(spark, tmp_path):
    session = with_settings(spark, SMALL_TASK_SETTINGS)
    non_null_texts = [text or "" for text in TEXTS]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        expected = load_reference_tokenizer(name).encode_batch(
            non_null_texts, add_special_tokens=False
        )
        actual = collect_token_counts(
            session, TEXTS, tokenizer_file(name), str(tmp_path)
        )
        assert actual == list(map(len, expected))
    path = tokenizer_file("piece_bpe_32k.model")
    expected = SentencePieceProcessor(model_file=path).encode(non_null_texts)
    assert collect_token_counts(session, TEXTS, path, str(tmp_path)) == list(
        map(len, expected)
    )


def test_encodes_only_distinct_cache_misses(spark, tmp_path):
    cache_dir = str(tmp_path / "first")
    modified_cache_dir = str(tmp_path / "marked")
    assert collect_token_counts(
        spark, ["a b", "a  b\n", "a b", "c"], None, cache_dir
    ) == [2, 2, 2, 1]
    assert spark.read.parquet(cache_dir).count() == 2

    # Offset the cached counts to distinguish cache hits from recomputed results.
    cache_df = spark.read.parquet(cache_dir)
    cache_df.withColumn("n_tokens", cache_df.n_tokens + 100).write.parquet(
        modified_cache_dir
    )
    assert collect_token_counts(
        spark, ["a\tb", "c", "d e f", "d e f"], None, modified_cache_dir
    ) == [102, 101, 3, 3]
    assert spark.read.parquet(modified_cache_dir).count() == 3


def test_duplicate_cache_entries_are_counted_once(spark, tmp_path):
    collect_token_counts(spark, ["a b"], None, str(tmp_path))
    spark.read.parquet(str(tmp_path)).write.mode("append").parquet(str(tmp_path))
    assert collect_token_counts(spark, ["a b"], None, str(tmp_path)) == [2]


def test_handles_null_and_duplicate_ids_and_column_collisions(spark):
    rows = [(1, "é  a"), (1, "é  a"), (1, "a"), (None, "a"), (None, None)]
    input_df = with_clashing_columns(table(spark, SCHEMAS["documents"], rows))
    expected = {(1, 5, 2): 2, (1, 1, 1): 1, (None, 1, 1): 1, (None, 0, 0): 1}
    assert count_row_occurrences(count_tokens(input_df)) == expected
