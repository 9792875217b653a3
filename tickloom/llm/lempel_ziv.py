"""Relative Lempel-Ziv parsing of word sequences against an indexed reference block."""

import numpy as np
import pyarrow as pa

from tickloom.llm.words import (
    WHITESPACE_TABLE,
    TokenizedTexts,
    mix64,
    expand_ranges,
    ngram_hashes,
)


class ReferenceBlock:
    """Tokenized texts with an index mapping each word window to another occurrence of it."""

    def __init__(self, texts: pa.Array, window: int):
        self._words = words = TokenizedTexts(texts, WHITESPACE_TABLE)
        self._window = window
        self._symbols = (
            words.take(np.arange(len(words))).dictionary_encode().indices.to_numpy()
        )
        self._text_ends = np.repeat(words.first + words.counts, words.counts)

        starts, _ = words.runs(window)
        hashes = ngram_hashes(mix64(self._symbols.astype(np.uint64) + 1), window)[
            starts
        ]
        order = hashes.argsort(kind="stable")
        duplicate_idx = np.flatnonzero(np.diff(hashes[order]) == 0)
        prev_starts = starts[order[duplicate_idx]]
        next_starts = starts[order[duplicate_idx + 1]]
        self._sources = np.full(len(words), -1)
        self._sources[prev_starts], self._sources[next_starts] = (
            next_starts,
            prev_starts,
        )

    def long_factors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, start and end of each factor that is at least one window long.

        Each text is parsed against the rest of the block, vectorised across texts. A cursor skips
        positions where no such factor starts, then extends the match with its source as far as
        possible. A greedy factor can overlap the start of the next one, so parsing resumes at the
        first window that crosses the factor's end.
        """
        words, window = self._words, self._window
        match_starts = np.append(np.flatnonzero(self._sources >= 0), len(words))
        text_idx = np.arange(len(words.first))
        cursors = words.first
        factors = [np.zeros((3, 0), np.int64)]
        while True:
            cursors = match_starts[match_starts.searchsorted(cursors)]
            is_active = cursors < (words.first + words.counts)[text_idx]
            if not is_active.any():
                return tuple(np.concatenate(factors, axis=1))
            text_idx = text_idx[is_active]
            cursors = cursors[is_active]
            lengths = self._match_lengths(cursors, self._sources[cursors])
            starts = cursors - words.first[text_idx]
            factors.append(
                np.stack([text_idx, starts, starts + lengths])[:, lengths >= window]
            )
            cursors = cursors + np.maximum(lengths - window + 1, 1)

    def _match_lengths(self, targets: np.ndarray, sources: np.ndarray) -> np.ndarray:
        """Return each target/source pair's common prefix length in words, within text bounds."""
        lengths = np.minimum(
            self._text_ends[targets] - targets, self._text_ends[sources] - sources
        )
        offsets, pair_idx = expand_ranges(np.zeros_like(lengths), lengths)
        is_mismatch = (
            self._symbols[targets[pair_idx] + offsets]
            != self._symbols[sources[pair_idx] + offsets]
        )
        np.minimum.at(lengths, pair_idx[is_mismatch], offsets[is_mismatch])
        return lengths
