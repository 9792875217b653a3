"""Shingle sets and MinHash sketches using one-permutation hashing with optimal densification.

A single hash function assigns a set's shingles to bins, and each bin keeps its minimum (Li, Owen
and Zhang, 2012). Each empty bin probes the others in its own random order and copies the first
non-empty one (Shrivastava, 2017). Two sets then collide in a bin with probability equal to their
Jaccard similarity, at a cost of one hash per shingle.
"""

import hashlib
import math
from dataclasses import dataclass
from fractions import Fraction
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tickloom.llm.batches import (
    DEFAULT_SLICE_BYTES,
    Columns,
    bounded_slices,
    byte_lengths,
)
from tickloom.llm.words import (
    WHITESPACE_LOWERCASE_TABLE,
    TokenizedTexts,
    combine_hashes,
    mix64,
    ngram_hashes,
)

SKETCH_SCHEMA = "n_shingles bigint, set_digest binary, buckets array<bigint>"

Sizes = TypeVar("Sizes", np.ndarray, Column)


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    A text's shingle set contains its distinct n-grams of ``shingle_words`` words. Shorter texts form
    a single shingle. Words are split on ASCII whitespace, and A-Z are lowercased. Two texts are
    linked if the Jaccard similarity of their sets is at least ``similarity``.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    band_rows: int = 6
    miss_probability: float = 1e-6

    def __post_init__(self):
        if min(self.shingle_words, self.band_rows) < 1 or not 0 < self.similarity <= 1:
            raise ValueError(
                "sizes must be positive, and the similarity above 0 and at most 1"
            )

    @property
    def bands(self) -> int:
        """Number of bands needed to meet ``miss_probability`` for a pair exactly at the threshold."""
        if self.similarity == 1:
            return 1
        collision_probability = self.similarity**self.band_rows
        return math.ceil(
            math.log(self.miss_probability) / math.log1p(-collision_probability)
        )

    def linked(self, intersection_size: Sizes, total_size: Sizes) -> Sizes:
        """Check the Jaccard threshold, given two sets' intersection size and summed sizes."""
        threshold = Fraction(self.similarity).limit_denominator(1_000_000)
        return (
            intersection_size * threshold.denominator
            >= (total_size - intersection_size) * threshold.numerator
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle fingerprints of each full text."""
        sets = []
        for batch_slice in bounded_slices(byte_lengths(texts), DEFAULT_SLICE_BYTES):
            words = TokenizedTexts(texts[batch_slice], WHITESPACE_LOWERCASE_TABLE)
            hashes = words.hashes()
            shingles = ngram_hashes(hashes, self.shingle_words)
            for start, count in zip(words.first.tolist(), words.counts.tolist()):
                if count <= self.shingle_words:
                    sets.append(ngram_hashes(hashes[start : start + count], count))
                else:
                    sorted_shingles = np.sort(
                        shingles[start : start + count - self.shingle_words + 1]
                    )
                    sets.append(sorted_shingles[_is_run_start(sorted_shingles)])
        return sets


class Sketcher:
    """Computes ``SKETCH_SCHEMA`` columns: shingle count, set digest and one bucket per band."""

    def __init__(self, config: MinHashConfig):
        self._resemblance = config
        self._bins = config.bands * config.band_rows
        self._salts = mix64(np.arange(1, self._bins + 1, dtype=np.uint64))
        # _attempts[i, j] is the rank of bin i in bin j's probe order. Each bin probes itself first.
        probe_hashes = combine_hashes(self._salts[:, None], self._salts) | 1
        np.fill_diagonal(probe_hashes, 0)
        self._attempts = probe_hashes.argsort(axis=0).argsort(axis=0).astype(np.uint16)

    def sketch(self, texts: pa.Array) -> Columns:
        sets = self._resemblance.shingle_sets(texts)
        salted = combine_hashes(
            np.stack([self.signature(shingles) for shingles in sets]), self._salts
        )
        buckets = salted.reshape(len(sets), -1, self._resemblance.band_rows).sum(axis=2)
        digests = [hashlib.sha256(shingles).digest()[:16] for shingles in sets]
        return list(map(len, sets)), digests, list(buckets.view(np.int64))

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the densified minimum of each bin. A fingerprint's high bits determine its bin."""
        if not len(shingles):
            return np.zeros(self._bins, np.uint64)
        bins = (shingles >> 32) * self._bins >> 32
        is_bin_min = _is_run_start(bins)
        return shingles[is_bin_min][self._attempts[bins[is_bin_min]].argmin(axis=0)]


def _is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element in each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask
