"""Property-based tests comparing vectorized word and span operations with plain Python."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.brute_force import runs
from tests.llm.corpus import table
from tickloom.llm.batches import bounded_slices
from tickloom.llm.spans import SPANS_TYPE, merge_spans, replace_spans
from tickloom.llm.words import WHITESPACE_TABLE, TokenizedTexts, ngram_hashes

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)
pieces = st.sampled_from(["a", "b", "\0", "é", " ", "abcdefgh", " ", "\n", "\t "])
text_lists = st.lists(
    st.none() | st.lists(pieces, max_size=30).map("".join), max_size=6
)


def split(texts):
    return [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]


def tokenize_sliced_array(texts):
    """Tokenize the texts as a slice of a larger Arrow array, which is how operators receive them."""
    return TokenizedTexts(
        pa.array(["skipped", *texts], pa.string())[1:], WHITESPACE_TABLE
    )


@hypothesis_settings
@given(text_lists)
def test_tokenizes_and_joins_words(texts):
    words = tokenize_sliced_array(texts)
    assert words.counts.tolist() == list(map(len, split(texts)))
    joined = words.joined(np.arange(len(words)), words.counts)
    assert joined.to_pylist() == list(map(" ".join, split(texts)))


@hypothesis_settings
@given(text_lists, st.integers(1, 7))
def test_ngram_hashes_match_only_for_equal_ngrams(texts, size):
    words = tokenize_sliced_array(texts)
    hashes = ngram_hashes(words.hashes(), size)[words.runs(size)[0]].tolist()
    expected = [ngram for tokens in split(texts) for ngram in runs(tokens, size)]
    assert len(hashes) == len(expected)
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


@hypothesis_settings
@given(text_lists)
def test_spans_cover_flagged_words_within_each_text(texts):
    mask = np.array(["a" in word for tokens in split(texts) for word in tokens], bool)
    for tokens, spans in zip(
        split(texts), tokenize_sliced_array(texts).spans(mask).to_pylist(), strict=True
    ):
        flags = "".join("x" if "a" in word else "." for word in tokens)
        expected = [match.span() for match in re.finditer("x+", flags)]
        assert [tuple(span.values()) for span in spans] == expected


@hypothesis_settings
@given(st.lists(st.integers(0, 20)))
def test_slices_cover_input_and_respect_weight_limit(weights):
    batches = [
        weights[batch_slice] for batch_slice in bounded_slices(np.array(weights), 10)
    ]
    assert sum(batches, []) == weights
    assert all(sum(batch) <= 10 or len(batch) == 1 for batch in batches)


def test_spans_are_merged_and_replaced(spark):
    spans = [(6, 7), (0, 4), (1, 2), (4, 5), (6, 7)]
    input_df = table(
        spark,
        f"text string, spans {SPANS_TYPE}",
        [("a\U0001f600cde\U0001f600gh", spans)],
    )
    row = input_df.select(
        merge_spans(F.col("spans")), replace_spans(F.col("text"), F.col("spans"), "_")
    ).first()
    assert tuple(row) == ([(0, 5), (6, 7)], "_\U0001f600_h")
