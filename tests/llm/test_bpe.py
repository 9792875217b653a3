"""Tests that chunked encoding exactly matches the reference tokenizers on the full text."""

import random
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.brute_force import load_reference_tokenizer, packed, tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_keeps_other_columns,
    collect_sorted_by_id,
    count_row_occurrences,
    documents,
    generate_text,
    table,
    with_clashing_columns,
)
from tickloom.llm.bpe import (
    TOKEN_ID_DTYPE,
    concatenate_encodings,
    decode_documents,
    encode_documents,
)
from tickloom.llm.codecs import load_codec
from tickloom.llm.tables import SCHEMAS

WORD_LEVEL = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
EDGE_CASE_FRAGMENTS = [
    *"a ab the ing A Σ İ ß 7 ! ' 's 'll <|endoftext|> <|startoftext|> <|ENDOFTEXT|> <| |>".split(),
    *" \t\n\r\x1c\u0085  ཱི̖́각\U0001f600漢",
]

hypothesis_settings = settings(
    deadline=None, database=None, derandomize=True, max_examples=150
)
repeats = st.tuples(
    st.sampled_from(EDGE_CASE_FRAGMENTS), st.sampled_from([1, 1, 2, 3, 67, 301])
)
edge_case_texts = st.lists(repeats, max_size=12).map(
    lambda runs: "".join(fragment * n for fragment, n in runs)
)


@cache
def codec_of(name):
    return load_codec(tokenizer_file(name))


def encode_and_concatenate(codec, chunks):
    encodings = [np.array(ids, TOKEN_ID_DTYPE) for ids in codec.encode_each(chunks)]
    return concatenate_encodings(codec, chunks, encodings)[1].tolist()


@pytest.mark.parametrize("name", [WORD_LEVEL, BYTE_LEVEL, PIECES])
@hypothesis_settings
@given(edge_case_texts, st.lists(st.floats(0, 1), min_size=1, max_size=5))
def test_encoding_is_independent_of_chunk_boundaries(name, text, split_fractions):
    boundaries = [
        0,
        *sorted(int(fraction * len(text)) for fraction in split_fractions),
        len(text),
    ]
    chunks = [text[start:end] for start, end in zip(boundaries, boundaries[1:])]
    assert (
        encode_and_concatenate(codec_of(name), chunks)
        == codec_of(name).encode_each([text])[0]
    )


@pytest.mark.parametrize("cut", [1, 60, 200, 400, 590, 601])
def test_normalizes_long_combining_sequence_across_chunks(cut):
    text = "e" + "̖" * 600 + "́ end"
    codec = codec_of(WORD_LEVEL)
    assert (
        encode_and_concatenate(codec, [text[:cut], text[cut:]])
        == codec.encode_each([text])[0]
    )


@hypothesis_settings
@given(st.lists(edge_case_texts, max_size=4))
def test_word_cache_does_not_change_encoding(texts):
    codec = codec_of(WORD_LEVEL)
    assert codec.drops_white_space and not codec_of(BYTE_LEVEL).drops_white_space
    assert codec.encode(pa.array(texts, pa.string())).to_pylist() == codec.encode_each(
        texts
    )


@pytest.mark.parametrize("name", [WORD_LEVEL, BYTE_LEVEL])
def test_encode_and_decode_match_reference_tokenizer(spark, name):
    rng = random.Random(1)
    reference = load_reference_tokenizer(name)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=size))
        for size in (5, 50, 500, 5_000)
    ]
    texts += [
        generate_text(1, 100_000),
        "é" * 1_000,
        "é" * 1_001,
        " " * 3_000,
        *EDGE_CASE_TEXTS,
    ]
    expected = [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    path = tokenizer_file(name)
    encoded_df = encode_documents(
        documents(spark, texts), path, decode=True, leaf_chars=1_000
    )
    decoded_df = decode_documents(
        encoded_df.withColumnRenamed("decoded", "at_once"), path
    )
    for row, ids in zip(collect_sorted_by_id(decoded_df), expected, strict=True):
        assert (row["n_tokens"], row["token_ids"]) == (len(ids), packed(ids))
        assert (
            row["decoded"]
            == row["at_once"]
            == reference.decode(ids, skip_special_tokens=False)
        )
        assert name == WORD_LEVEL or row["decoded"] == (row["text"] or "")


def test_encode_and_decode_match_sentencepiece(spark):
    texts = [generate_text(2, 2_000), None, "a  b"]
    path = tokenizer_file(PIECES)
    reference = SentencePieceProcessor(model_file=path)
    encoded_df = encode_documents(
        documents(spark, texts), path, decode=True, leaf_chars=500
    )
    expected = [reference.encode(text or "") for text in texts]
    assert [
        (row["token_ids"], row["decoded"]) for row in collect_sorted_by_id(encoded_df)
    ] == [(packed(ids), reference.decode(ids) or "") for ids in expected]


def test_handles_null_and_duplicate_ids_and_conflicting_columns(spark):
    rows = [
        (1, "a " * 40),
        (1, "a " * 40),
        (None, "a " * 40),
        (1, "a"),
        (1, "a"),
        (None, None),
    ]
    input_df = with_clashing_columns(table(spark, SCHEMAS["documents"], rows))
    encoded_df = encode_documents(input_df, leaf_chars=16)
    expected = {(1, 40): 2, (None, 40): 1, (1, 1): 2, (None, 0): 1}
    assert count_row_occurrences(encoded_df, "doc_id", "n_tokens") == expected
    assert_keeps_other_columns(encoded_df, "n_tokens", "token_ids")


def test_null_token_ids_decode_to_empty_string(spark):
    assert (
        decode_documents(table(spark, "token_ids binary", [(None,)])).first().decoded
        == ""
    )
