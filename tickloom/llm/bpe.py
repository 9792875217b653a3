"""BPE encoding and decoding, with tree concatenation for long texts.

A long text is split recursively at its midpoint, ignoring token boundaries, and the leaves are
encoded in parallel tasks. Adjacent encodings are then merged bottom-up. A split can change nearby
tokens, so a window around each boundary is re-encoded, doubling in size until its tokens exactly
match those of both halves. The result is identical to encoding the unsplit text.
"""

from unicodedata import combining

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import (
    Columns,
    CachedBroadcast,
    arrow_schema,
    byte_lengths,
    map_slices,
    with_computed_columns,
)
from tickloom.llm.codecs import ENCODING_SLICE_BYTES, Codec, load_codec
from tickloom.llm.content_store import content_digest
from tickloom.llm.tables import unique_column_name, null_to_empty

# Token IDs use the same format as training shards: little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

_INITIAL_WINDOW_CHARS = 128
_MIN_MATCHING_TOKENS = 4


def encode_documents(
    df: DataFrame,
    tokenizer_path: str | None = None,
    *,
    decode: bool = False,
    leaf_chars: int = 32_768,
) -> DataFrame:
    """Tokenize ``text``, adding ``n_tokens`` and ``token_ids`` packed as ``TOKEN_ID_DTYPE``.

    If ``decode`` is set, the IDs are also decoded into a ``decoded`` column in the same pass. Texts
    of up to ``leaf_chars`` code points are encoded without splitting or shuffling.

    All rows are returned, including duplicates. Null and empty texts have no tokens and decode to
    an empty string. Invalid UTF-8 bytes are treated as U+FFFD. Other columns may be of any type;
    those with the same name as an output column are replaced.
    """
    if leaf_chars < 1:
        raise ValueError("a leaf holds at least one character")
    codec = CachedBroadcast(df.sparkSession, load_codec(tokenizer_path))
    schema = "n_tokens bigint, token_ids binary" + (
        ", decoded string" if decode else ""
    )
    merged_schema = f"digest binary, {schema}"
    merged_arrow_schema = arrow_schema(merged_schema)

    def build_columns(ids: pa.ListArray) -> Columns:
        return [
            ids.value_lengths(),
            _pack_token_ids(ids),
            *([codec.get().decode(ids)] if decode else []),
        ]

    def encode_short_texts(texts: pa.Array) -> Columns:
        return build_columns(codec.get().encode(texts))

    def merge_leaves(leaves: pa.Table) -> pa.Table:
        leaves = leaves.sort_by("leaf")
        leaf_ids = [
            np.frombuffer(packed, TOKEN_ID_DTYPE)
            for packed in leaves["token_ids"].to_pylist()
        ]
        _, ids = concatenate_encodings(
            codec.get(), leaves["text"].to_pylist(), leaf_ids
        )
        columns = build_columns(pa.ListArray.from_arrays([0, len(ids)], ids))
        return pa.table([leaves["digest"][:1], *columns], schema=merged_arrow_schema)

    valid_text = F.make_valid_utf8(null_to_empty())
    # Check the cheap byte length first to avoid counting code points for most texts.
    is_long = (F.octet_length(null_to_empty()) > leaf_chars) & (
        F.length(null_to_empty()) > leaf_chars
    )
    short_df = df.filter(~is_long)
    long_df = df.filter(is_long)
    encoded_df = with_computed_columns(
        short_df, valid_text, encode_short_texts, schema, ENCODING_SLICE_BYTES
    )

    join_key = unique_column_name(df, "digest")
    long_df = long_df.withColumn(join_key, content_digest(null_to_empty()))
    leaves_df = _encode_leaves(long_df.select(join_key, valid_text), codec, leaf_chars)
    merged_df = leaves_df.groupBy("digest").applyInArrow(merge_leaves, merged_schema)
    long_df = long_df.drop(*merged_arrow_schema.names[1:]).join(
        merged_df.withColumnRenamed("digest", join_key), join_key
    )
    return encoded_df.unionByName(long_df.drop(join_key))


def decode_documents(df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Decode packed ``token_ids`` into a ``decoded`` column. Nulls decode to an empty string."""
    codec = CachedBroadcast(df.sparkSession, load_codec(tokenizer_path))
    return with_computed_columns(
        df,
        "token_ids",
        lambda ids: [codec.get().decode(_unpack_token_ids(ids))],
        "decoded string",
    )


def concatenate_encodings(
    codec: Codec, texts: list[str], ids: list[np.ndarray]
) -> tuple[str, np.ndarray]:
    """Merge consecutive, independently encoded chunks into the full text and its token IDs."""
    if len(texts) == 1:
        return texts[0], ids[0]
    middle = len(texts) // 2
    left, left_ids = concatenate_encodings(codec, texts[:middle], ids[:middle])
    right, right_ids = concatenate_encodings(codec, texts[middle:], ids[middle:])
    window_chars = _INITIAL_WINDOW_CHARS
    while (
        merged_ids := _splice_encodings(
            codec, left, left_ids, right, right_ids, window_chars
        )
    ) is None:
        window_chars *= 2
    return left + right, merged_ids


def _splice_encodings(
    codec: Codec,
    left: str,
    left_ids: np.ndarray,
    right: str,
    right_ids: np.ndarray,
    reach: int,
) -> np.ndarray | None:
    """Merge two encodings by re-encoding ``reach`` characters on each side of their boundary.

    Return None if the window is too small. On each side, it must reproduce a run of that half's
    tokens beyond those changed by the merge. A half that fits in the window matches by definition.
    """
    tail, head = left[-reach:], right[:reach]
    tail_ids, head_ids, window_ids = (
        np.array(ids, TOKEN_ID_DTYPE)
        for ids in codec.encode_each([tail, head, tail + head])
    )
    prefix_len = _common_prefix_length(window_ids, tail_ids)
    suffix_len = _common_prefix_length(window_ids[prefix_len:][::-1], head_ids[::-1])
    trim_left = len(tail_ids) - prefix_len
    trim_right = len(head_ids) - suffix_len

    matched_left = _common_prefix_length(left_ids[::-1], tail_ids[::-1]) - trim_left
    matched_right = _common_prefix_length(right_ids, head_ids) - trim_right
    for half, context, matched in (
        (left, tail, matched_left),
        (right, head, matched_right),
    ):
        # Unicode normalisation reorders and composes across runs of combining marks of any length.
        if len(context) < len(half) and (
            matched < _MIN_MATCHING_TOKENS or all(map(combining, context))
        ):
            return None
    boundary_ids = window_ids[prefix_len : len(window_ids) - suffix_len]
    return np.concatenate(
        [left_ids[: len(left_ids) - trim_left], boundary_ids, right_ids[trim_right:]]
    )


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    size = min(len(first), len(second))
    return int(np.append(first[:size] != second[:size], True).argmax())


def _split_into_leaves(text: str, leaf_chars: int) -> list[str]:
    if len(text) <= leaf_chars:
        return [text]
    middle = len(text) // 2
    return _split_into_leaves(text[:middle], leaf_chars) + _split_into_leaves(
        text[middle:], leaf_chars
    )


def _encode_leaves(
    df: DataFrame, codec: CachedBroadcast[Codec], leaf_chars: int
) -> DataFrame:
    """Split each distinct text into indexed leaves and encode them."""

    def split_batch(batch: pa.RecordBatch) -> Columns:
        leaves = [
            (digest, index, leaf)
            for digest, text in zip(batch[0].to_pylist(), batch[1].to_pylist())
            for index, leaf in enumerate(_split_into_leaves(text, leaf_chars))
        ]
        return list(map(list, zip(*leaves)))

    def encode(leaves: pa.Array) -> Columns:
        return [_pack_token_ids(codec.get().encode(leaves))]

    leaves_df = map_slices(
        df.toDF("digest", "text"), split_batch, "digest binary, leaf int, text string"
    )
    # A single shuffle both deduplicates the leaves and distributes them across tasks.
    deduped_df = leaves_df.dropDuplicates(["digest", "leaf"])
    return with_computed_columns(
        deduped_df, "text", encode, "token_ids binary", ENCODING_SLICE_BYTES
    )


def _pack_token_ids(ids: pa.ListArray) -> pa.Array:
    offsets = ids.offsets.to_numpy().astype(np.int64) * TOKEN_ID_DTYPE.itemsize
    values = ids.values.to_numpy().astype(TOKEN_ID_DTYPE, copy=False)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(ids), buffers)


def _unpack_token_ids(packed: pa.Array) -> pa.ListArray:
    offsets = np.append(0, byte_lengths(packed).cumsum()) // TOKEN_ID_DTYPE.itemsize
    values = np.frombuffer(b"".join(packed.drop_null().to_pylist()), TOKEN_ID_DTYPE)
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
