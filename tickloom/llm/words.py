"""Vectorized word tokenization and 64-bit hashing of words and word n-grams."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickloom.llm.batches import group_into_lists

SPACE = 0x20

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_CHUNK_BYTES = 8
_CHUNK_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(_CHUNK_BYTES + 1)], np.uint64
)


def build_translation_table(separator_pattern: bytes, lower_case: bool) -> bytes:
    """Build a byte translation table mapping separators to spaces, optionally lowercasing A-Z."""
    table = re.sub(separator_pattern, b" ", bytes(range(256)))
    return table.lower() if lower_case else table


WHITESPACE_TABLE = build_translation_table(rb"[\x20\x09-\x0D]", lower_case=False)
WHITESPACE_LOWERCASE_TABLE = build_translation_table(
    rb"[\x20\x09-\x0D]", lower_case=True
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return mix64(left * _GOLDEN_GAMMA + right)


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every full sliding window of ``size`` consecutive hashes."""
    width = 1
    while width < size:
        step = min(width, size - width)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        width += step
    return hashes


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values of the ranges and the range index of each value."""
    range_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        np.arange(len(range_ids)) + (starts - (sizes.cumsum() - sizes))[range_ids],
        range_ids,
    )


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions in any ``[start, end)`` range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return deltas.cumsum()[:size] > 0


class TokenizedTexts:
    """A batch of texts split into words, indexed across the batch. A null text has no words.

    Text ``t`` has ``counts[t]`` words, starting at index ``first[t]``. Word ``w`` is
    ``data[starts[w]:ends[w]]``, where ``data`` holds the texts mapped by the translation table.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes):
        empty, space = (pa.scalar(text, pa.large_binary()) for text in (b"", b" "))
        padded = pc.binary_join_element_wise(
            empty, texts.cast(empty.type).fill_null(empty), space
        )
        offsets = np.append(0, pc.binary_length(padded).to_numpy().cumsum())
        raw = padded.buffers()[2][: offsets[-1]].to_pybytes() if len(texts) else b""
        self.data = np.frombuffer(
            raw.translate(translation_table) + b" " * _CHUNK_BYTES, np.uint8
        )

        in_word = self.data != SPACE
        self._edges = np.append(
            np.flatnonzero(in_word[1:] != in_word[:-1]) + 1, len(self.data)
        )
        self.starts, self.ends = self._edges[:-1:2], self._edges[1::2]
        bounds = self.starts.searchsorted(offsets)
        self.first = bounds[:-1]
        self.counts = np.diff(bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def take(self, indices: np.ndarray) -> pa.Array:
        """Return the words at the given indices."""
        buffers = pa.py_buffer(self._edges), pa.py_buffer(self.data)
        words_and_separators = pa.LargeStringArray.from_buffers(
            len(self._edges) - 1, *buffers
        )
        return words_and_separators.take(2 * indices)

    def joined(self, indices: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Join the words at ``indices`` into space-separated texts of ``sizes`` words each."""
        groups = pa.LargeListArray.from_arrays(
            np.append(0, sizes.cumsum()), self.take(indices)
        )
        return pc.binary_join(groups, pa.scalar(" ", pa.large_string()))

    def text_of(self, indices: np.ndarray) -> np.ndarray:
        """Return the text index for each word index."""
        return (self.first + self.counts).searchsorted(indices, "right")

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and text index of each ``size``-word n-gram within a text."""
        return expand_ranges(self.first, np.maximum(self.counts - size + 1, 0))

    def spans(self, mask: np.ndarray) -> pa.ListArray:
        """Return each text's runs of marked words as text-relative ``start``/``end`` offsets."""
        indices = np.flatnonzero(mask)
        text_ids = self.text_of(indices)
        # Adding the text index creates a gap wherever a run would cross into the next text.
        run_starts = np.flatnonzero(np.diff(indices + text_ids, prepend=-2) != 1)
        starts = (indices - self.first[text_ids])[run_starts]
        ends = starts + np.diff(run_starts, append=len(indices))
        spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        return group_into_lists(spans, text_ids[run_starts], len(self.counts))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading it in 8-byte chunks."""
        chunk_view = np.ndarray(
            len(self.data) - _CHUNK_BYTES + 1, "<u8", self.data, strides=1
        )
        lengths = self.ends - self.starts
        hashes = mix64(
            chunk_view[self.starts] & _CHUNK_MASKS[np.minimum(lengths, _CHUNK_BYTES)]
        )

        long_ids = np.flatnonzero(lengths > _CHUNK_BYTES)
        chunk_ids, range_ids = expand_ranges(
            np.ones_like(long_ids), (lengths[long_ids] - 1) // _CHUNK_BYTES
        )
        word_ids = long_ids[range_ids]
        byte_offsets = chunk_ids * _CHUNK_BYTES
        chunks = chunk_view[self.starts[word_ids] + byte_offsets]
        chunks &= _CHUNK_MASKS[
            np.minimum(lengths[word_ids] - byte_offsets, _CHUNK_BYTES)
        ]
        np.add.at(
            hashes, word_ids, combine_hashes(mix64(chunks), chunk_ids.view(np.uint64))
        )
        return combine_hashes(hashes, lengths.view(np.uint64))
