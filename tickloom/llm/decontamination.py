"""Detect benchmark contamination in a corpus with a prefix-filtered set similarity join.

Each window of a benchmark item is a set of shingles at known offsets. A document span that matches
``t`` of its ``n`` shingles must match at least one of any ``n - t + 1`` of them. Shingles are
therefore ranked by corpus frequency, and only the ``n - t + 1`` rarest are joined to the documents.
Each matching shingle determines a candidate position for the window. Candidates that exceed the
document bounds are dropped, and the rest are verified by comparing the actual words.

A benchmark within the size threshold is indexed and broadcast, which avoids shuffling the text. A
larger one stays distributed: its windows, shingle frequencies and prefixes are computed with joins,
so the number of passes over the documents does not depend on its size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.batches import (
    DEFAULT_SLICE_BYTES,
    Columns,
    CachedBroadcast,
    bounded_slices,
    byte_lengths,
    group_into_lists,
    with_computed_columns,
)
from tickloom.llm.sieve import join_known_keys
from tickloom.llm.spans import SPANS_TYPE, merge_spans
from tickloom.llm.tables import checkpoint, document_key, unique_column_name
from tickloom.llm.words import (
    TokenizedTexts,
    covered,
    expand_ranges,
    ngram_hashes,
    build_translation_table,
)

# Words are runs of ASCII letters, digits and non-ASCII characters.
_ALPHANUMERIC = build_translation_table(rb"[^A-Za-z0-9\x80-\xFF]", lower_case=True)
_CANDIDATE_BATCH_SIZE = 100_000
_PASSAGE_WORDS = 256


@dataclass(frozen=True)
class OverlapConfig:
    """Criteria for matching a benchmark item against a document.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    It matches a document span of equal length that has at least the fraction ``containment`` of its
    shingles at the same offsets. 1 requires an exact match; lower values allow word substitutions.
    """

    window_words: int = 10
    shingle_words: int = 3
    containment: float = 1.0

    def __post_init__(self):
        if (
            min(self.window_words, self.shingle_words) < 1
            or not 0 < self.containment <= 1
        ):
            raise ValueError(
                "sizes must be positive, and the containment above 0 and at most 1"
            )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapConfig = OverlapConfig(),
    block_bytes: int = 1 << 24,
) -> DataFrame:
    """Annotate documents (``doc_id``, ``text``) with their overlap with ``benchmark``.

    Adds ``n_words``, ``hit_spans`` (merged spans of matched word positions), ``n_hit`` (their total
    length) and ``item_ids`` (distinct matched ids, as sorted strings). ASCII case and punctuation
    are ignored. ``benchmark`` must have ``item_id`` and ``text`` columns. If its text fits in
    ``block_bytes``, it is broadcast and matching takes two passes over the documents; otherwise it
    is joined, which takes four.

    All rows are returned, regardless of id or duplicates. Null and empty texts in either input have
    no words. Items with a null id count toward the spans but are omitted from ``item_ids``. Other
    columns pass through, except that those named like an output column are overwritten.
    """
    items_df = benchmark.select(F.col("item_id").cast("string"), "text").toDF(
        "item_id", "text"
    )
    items_df = items_df.filter("text != ''").distinct()
    if (items_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0) <= block_bytes:
        result_df = _match_by_index(
            documents, _shared_index(documents, items_df, overlap)
        )
    else:
        result_df = _match_by_join(documents, items_df, overlap)
    n_hit = F.aggregate(
        "hit_spans", F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    sorted_ids = F.sort_array(F.array_distinct(F.array_compact("item_ids")))
    return result_df.withColumns(
        {"n_hit": n_hit.cast("bigint"), "item_ids": sorted_ids}
    )


class _FingerprintLookup:
    """Sorted fingerprint index that allows duplicates. A bitmap prefilter rejects most misses."""

    def __init__(self, hashes: np.ndarray):
        self._order = hashes.argsort()
        self._sorted = hashes[self._order]
        bits = max(len(hashes).bit_length() + 2, 18)
        self._shift = 64 - bits
        self._present = np.zeros(1 << bits, bool)
        self._present[hashes >> self._shift] = True

    def pairs(self, probes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the probe indices and entry indices of all matches, in bounded batches."""
        candidates = np.flatnonzero(
            self._present[(probes >> self._shift).view(np.int64)]
        )
        starts = self._sorted.searchsorted(probes[candidates])
        match_counts = self._sorted.searchsorted(probes[candidates], "right") - starts
        for chunk in bounded_slices(match_counts, _CANDIDATE_BATCH_SIZE):
            entry_idx, candidate_idx = expand_ranges(starts[chunk], match_counts[chunk])
            yield candidates[chunk][candidate_idx], self._order[entry_idx]


class _WindowIndex:
    """Index of the distinct windows of one size in a block of benchmark items."""

    def __init__(
        self,
        words: TokenizedTexts,
        hashes: np.ndarray,
        size: int,
        overlap: OverlapConfig,
    ):
        self.size = size
        self.shingle_words = min(size, overlap.shingle_words)
        self._words = words
        self._shingles = size - self.shingle_words + 1
        self._needed = math.ceil(Fraction(str(overlap.containment)) * self._shingles)

        starts, item_idx = words.runs(size)
        size_mask = np.minimum(words.counts[item_idx], overlap.window_words) == size
        starts = starts[size_mask]
        item_idx = item_idx[size_mask]
        window_hashes = ngram_hashes(hashes, size)[starts]
        order = window_hashes.argsort()
        _, self._first_item, self._item_counts = np.unique(
            window_hashes[order], return_index=True, return_counts=True
        )
        self._items, self._starts = item_idx[order], starts[order][self._first_item]

    def shingles(self, hashes: np.ndarray) -> np.ndarray:
        """Return the shingle fingerprints, indexed by window and offset."""
        positions = self._starts[:, None] + np.arange(self._shingles)
        return ngram_hashes(hashes, self.shingle_words)[positions]

    def index_prefixes(self, shingles: np.ndarray, frequencies: np.ndarray) -> None:
        """Index just enough of each window's rarest shingles that any match must contain one."""
        prefix_length = self._shingles - self._needed + 1
        self._offsets = frequencies.argsort(axis=1, kind="stable")[
            :, :prefix_length
        ].astype(np.int32)
        self._prefixes = _FingerprintLookup(
            np.take_along_axis(shingles, self._offsets, axis=1).ravel()
        )

    def occurrences(
        self, words: TokenizedTexts, shingles: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start positions in ``words`` and the window indices of all verified matches."""
        for positions, entry_idx in self._prefixes.pairs(shingles):
            window_idx, ranks = np.divmod(entry_idx, self._offsets.shape[1])
            text_idx = words.text_of(positions)
            starts = positions - self._offsets[window_idx, ranks]
            text_offsets = starts - words.first[text_idx]
            in_bounds = (text_offsets >= 0) & (
                text_offsets + self.size <= words.counts[text_idx]
            )
            starts = starts[in_bounds]
            window_idx = window_idx[in_bounds]
            is_match = self._shared_shingles(words, starts, window_idx) >= self._needed
            yield starts[is_match], window_idx[is_match]

    def items(
        self, text_idx: np.ndarray, window_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand each distinct (text, window) pair to one (text, item) per item with that window."""
        text_idx, window_idx = np.unique(np.stack([text_idx, window_idx]), axis=1)
        positions, pair_idx = expand_ranges(
            self._first_item[window_idx], self._item_counts[window_idx]
        )
        return text_idx[pair_idx], self._items[positions]

    def _shared_shingles(
        self, words: TokenizedTexts, starts: np.ndarray, window_idx: np.ndarray
    ) -> np.ndarray:
        offsets = np.arange(self.size)
        document_words = words.take((starts[:, None] + offsets).ravel())
        item_words = self._words.take(
            (self._starts[window_idx][:, None] + offsets).ravel()
        )
        is_equal = (
            pc.equal(document_words, item_words)
            .to_numpy(zero_copy_only=False)
            .reshape(-1, self.size)
        )
        by_shingle = np.lib.stride_tricks.sliding_window_view(
            is_equal, self.shingle_words, axis=1
        )
        return by_shingle.all(axis=2).sum(axis=1)


@dataclass(frozen=True)
class _BenchmarkIndex:
    """In-memory index of a block of benchmark items."""

    item_ids: pa.Array
    windows: list[_WindowIndex]

    def probe(self, texts: pa.Array) -> Columns:
        words = TokenizedTexts(texts, _ALPHANUMERIC)
        hashes = words.hashes()
        stride = len(self.item_ids) + 1
        shingles = {
            n: ngram_hashes(hashes, n) for n in {w.shingle_words for w in self.windows}
        }
        hit_mask = np.zeros(len(words), bool)
        pair_keys = np.zeros(0, np.int64)
        for index in self.windows:
            for starts, window_idx in index.occurrences(
                words, shingles[index.shingle_words]
            ):
                hit_mask |= covered(starts, starts + index.size, len(words))
                text_idx, item_idx = index.items(words.text_of(starts), window_idx)
                pair_keys = np.union1d(pair_keys, text_idx * stride + item_idx)
        text_idx, item_idx = np.divmod(pair_keys, stride)
        item_ids = group_into_lists(self.item_ids.take(item_idx), text_idx, len(texts))
        return words.counts, words.spans(hit_mask), item_ids


def _shared_index(
    documents: DataFrame, items_df: DataFrame, overlap: OverlapConfig
) -> CachedBroadcast[_BenchmarkIndex]:
    item_ids, texts = (column.combine_chunks() for column in items_df.toArrow().columns)
    words = TokenizedTexts(texts, _ALPHANUMERIC)
    hashes = words.hashes()
    sizes = np.unique(np.minimum(words.counts[words.counts > 0], overlap.window_words))
    indexes = [_WindowIndex(words, hashes, int(size), overlap) for size in sizes]
    if indexes:
        widths = {index.shingle_words for index in indexes}
        vocabulary = np.unique(
            np.concatenate([ngram_hashes(hashes, width) for width in widths])
        )
        frequencies = _count_corpus_shingles(documents, vocabulary, widths)
        for index in indexes:
            shingles = index.shingles(hashes)
            index.index_prefixes(
                shingles, frequencies[vocabulary.searchsorted(shingles)]
            )
    return CachedBroadcast(documents.sparkSession, _BenchmarkIndex(item_ids, indexes))


def _count_corpus_shingles(
    documents: DataFrame, vocabulary: np.ndarray, widths: set[int]
) -> np.ndarray:
    """Return the corpus frequency of each shingle in ``vocabulary``."""
    lookup = CachedBroadcast(documents.sparkSession, _FingerprintLookup(vocabulary))
    vocab_size = len(vocabulary)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            for chunk in bounded_slices(byte_lengths(batch[0]), DEFAULT_SLICE_BYTES):
                hashes = TokenizedTexts(batch[0][chunk], _ALPHANUMERIC).hashes()
                for width in widths:
                    for _, entry_idx in lookup.get().pairs(ngram_hashes(hashes, width)):
                        np.add.at(counts, entry_idx, 1)
        nonzero_idx = np.flatnonzero(counts)
        yield pa.record_batch({"shingle": nonzero_idx, "uses": counts[nonzero_idx]})

    partial_counts_df = documents.select("text").mapInArrow(
        count_partition, "shingle bigint, uses bigint"
    )
    totals = partial_counts_df.groupBy("shingle").sum("uses").toArrow()
    lookup.release()
    frequencies = np.zeros(vocab_size, np.int64)
    frequencies[totals[0].to_numpy()] = totals[1].to_numpy()
    return frequencies


def _match_by_index(
    documents: DataFrame, index: CachedBroadcast[_BenchmarkIndex]
) -> DataFrame:
    schema = f"n_words bigint, hit_spans {SPANS_TYPE}, item_ids array<string>"
    return with_computed_columns(
        documents, "text", lambda texts: index.get().probe(texts), schema
    )


def _match_by_join(
    documents: DataFrame, items_df: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Add the same columns as ``_match_by_index`` using joins, keeping both sides distributed."""
    item_windows_df = checkpoint(_build_item_windows(items_df, overlap))
    passages_df = _split_into_passages(documents, overlap)
    hits_df = checkpoint(
        _find_occurrences(
            passages_df, item_windows_df.select("window").distinct(), overlap
        )
    )

    span = F.struct("start", (F.col("start") + F.size("window")).alias("end"))
    spans_df = hits_df.groupBy("document").agg(
        merge_spans(F.collect_set(span)).alias("hit_spans")
    )
    item_hits_df = (
        hits_df.select("document", "window").distinct().join(item_windows_df, "window")
    )
    item_ids_df = item_hits_df.groupBy("document").agg(
        F.collect_set("item_id").alias("item_ids")
    )

    join_key = unique_column_name(documents, "document")
    match_col = unique_column_name(documents, "found")
    output_cols = "hit_spans", "item_ids"
    matches_df = (
        spans_df.join(item_ids_df, "document")
        .select("document", F.struct(*output_cols))
        .toDF(join_key, match_col)
    )
    counted_df = with_computed_columns(
        documents,
        "text",
        lambda texts: [TokenizedTexts(texts, _ALPHANUMERIC).counts],
        "n_words bigint",
    )
    joined_df = counted_df.withColumn(join_key, document_key()).join(
        matches_df, join_key, "left"
    )
    output_exprs = {
        name: F.coalesce(F.col(match_col)[name], F.array()) for name in output_cols
    }
    return joined_df.withColumns(output_exprs).drop(join_key, match_col)


def _tokenize_rows(df: DataFrame) -> DataFrame:
    """Replace ``text`` with a ``words`` array and drop rows that have no words."""

    def tokenize(texts: pa.Array) -> Columns:
        words = TokenizedTexts(texts, _ALPHANUMERIC)
        word_idx = np.arange(len(words))
        return [
            group_into_lists(words.take(word_idx), words.text_of(word_idx), len(texts))
        ]

    tokenized_df = with_computed_columns(df, "text", tokenize, "words array<string>")
    return tokenized_df.drop("text").filter(F.size("words") > 0)


def _build_item_windows(items_df: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Return one (``item_id``, ``window``) row per sliding window of words in each item."""
    last_start = F.greatest(F.size("words") - overlap.window_words + 1, F.lit(1))
    starts_df = _tokenize_rows(items_df).withColumn(
        "start", F.explode(F.sequence(F.lit(1), last_start))
    )
    return starts_df.select(
        "item_id", F.slice("words", "start", overlap.window_words).alias("window")
    )


def _split_into_passages(documents: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Split documents into passages of ``words`` at offset ``first``, overlapping by one window."""
    tokenized_df = _tokenize_rows(
        documents.select(document_key().alias("document"), "text")
    )
    starts = F.sequence(F.lit(0), F.size("words") - 1, F.lit(_PASSAGE_WORDS))
    passage = F.slice(
        "words", F.col("first") + 1, _PASSAGE_WORDS + overlap.window_words
    )
    return tokenized_df.withColumn("first", F.explode(starts)).withColumn(
        "words", passage
    )


def _find_occurrences(
    passages_df: DataFrame, windows_df: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    """Return the ``document``, ``start`` and ``window`` of every verified match."""
    window_size = F.size("window")
    width = F.col("width")
    offset = F.col("offset")
    containment = Fraction(str(overlap.containment))
    num_shingles = window_size - width + 1
    min_matches = F.lit(
        [math.ceil(containment * n) for n in range(overlap.window_words + 1)]
    )[num_shingles]
    offsets = F.sequence(F.lit(0), num_shingles - 1)
    windows_df = checkpoint(
        windows_df.withColumn(
            "width", F.least(window_size, F.lit(overlap.shingle_words))
        )
    )
    window_shingles_df = windows_df.withColumn("offset", F.explode(offsets))
    window_shingles_df = window_shingles_df.withColumn(
        "key", F.xxhash64(F.slice("window", offset + 1, width))
    )

    widths = F.lit(windows_df.agg(F.collect_set("width")).first()[0]).cast("array<int>")
    positions = F.sequence(
        F.lit(0), F.least(F.size("words") - width, F.lit(_PASSAGE_WORDS - 1))
    )
    doc_shingles_df = passages_df.withColumn("width", F.explode(widths)).filter(
        F.size("words") >= width
    )
    doc_shingles_df = doc_shingles_df.withColumn("place", F.explode(positions)).select(
        "document",
        (F.col("first") + F.col("place")).alias("position"),
        F.xxhash64(F.slice("words", F.col("place") + 1, width)).alias("key"),
    )

    matched_keys_df = join_known_keys(
        doc_shingles_df.select("key"), window_shingles_df.select("key").distinct()
    )
    frequencies_df = window_shingles_df.join(
        checkpoint(matched_keys_df.groupBy("key").count()), "key", "left"
    )
    rank = F.row_number().over(Window.partitionBy("window").orderBy("count", "offset"))
    prefixes_df = frequencies_df.withColumn("rank", rank).filter(
        F.col("rank") <= num_shingles - min_matches + 1
    )

    start = F.col("start")
    passage_offset = F.col("start") - F.col("first")
    candidates_df = (
        join_known_keys(doc_shingles_df, prefixes_df.drop("count", "rank"))
        .select(
            "document", "window", "width", (F.col("position") - offset).alias("start")
        )
        .filter(start >= 0)
        .withColumn("first", start - start % _PASSAGE_WORDS)
        .join(passages_df.dropDuplicates(["document", "first"]), ["document", "first"])
        .filter(passage_offset + window_size <= F.size("words"))
    )

    def shingle_matches(pos: Column) -> Column:
        return F.slice("words", passage_offset + pos + 1, width) == F.slice(
            "window", pos + 1, width
        )

    verified_df = candidates_df.filter(
        F.size(F.filter(offsets, shingle_matches)) >= min_matches
    )
    return verified_df.select("document", "start", "window")
