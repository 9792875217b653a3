"""Exact substring deduplication using relative Lempel-Ziv parsing.

The corpus serves as its own reference. Factorizing each document against every block would take
quadratic time, so it is partitioned such that only one block can hold a match for a given window.
A window's *seed* is its minimizer: the short word n-gram with the smallest hash. Identical windows
have the same seed, and consecutive windows usually share one, splitting a document into *segments*.
A reference block holds the segments for a set of seeds. Each is factorized greedily against the
rest of its block (see :mod:`.lempel_ziv`); factors at least one window long become duplicate spans.

Segment text is shuffled only for seeds that occur more than once, and once per distinct segment.
A skewed seed is split into one block per distinct window, where a count determines whether the
window is repeated. Block size therefore stays bounded no matter how common a passage is.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import Columns, arrow_schema, group_into_lists, map_slices
from tickloom.llm.lempel_ziv import ReferenceBlock
from tickloom.llm.spans import SPANS_TYPE, merge_spans
from tickloom.llm.tables import DOCUMENT_KEY, checkpoint, document_key
from tickloom.llm.words import (
    WHITESPACE_TABLE,
    TokenizedTexts,
    combine_hashes,
    covered,
    expand_ranges,
    ngram_hashes,
)
from tickloom.operators.arrays import rebatch_by_key

_SEGMENT_KEYS = ["seed", "content"]
_POSITION_BITS = 32


def remove_repeated_passages(
    documents: DataFrame, window: int = 50, block_segments: int = 2_000
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once in the corpus.

    Occurrences may be in the same document and may overlap. They are detected on the original input
    and all are removed, including the first. Words are split on ASCII whitespace and match exactly.

    Returns each row's ``doc_id``, ``n_words``, ``removed_spans`` (word offsets), ``n_removed``, and
    ``text`` (the remaining words joined by single spaces). A seed with more than ``block_segments``
    distinct segments is treated as skewed; this does not affect the result.

    All rows are returned, regardless of id. Duplicate rows count as repeats of each other. Null and
    empty texts have no words and produce an empty string. Other columns are ignored.
    """
    if window < 1:
        raise ValueError("a window holds at least one word")
    texts = documents.select("doc_id", "text", document_key()).toDF(
        "doc_id", "text", "document"
    )
    segments = _build_segments(texts, window)
    repeated_seeds = (
        segments.groupBy("seed").agg(F.sum("repeats").alias("uses")).filter("uses > 1")
    )
    segments = checkpoint(
        segments.join(checkpoint(repeated_seeds.select("seed")), "seed", "semi")
    )

    distinct_segments = checkpoint(_pieces(segments, texts, window, block_segments))
    # A segment that repeats consecutively is fully covered, so extend its span over all repeats.
    extension = (F.col("repeats") - 1) * (F.col("size") - window + 1)
    start = F.col("first") + F.col("start")
    end = F.col("first") + F.col("end") + extension
    span = F.struct(start.alias("start"), end.alias("end"))
    factors = _find_repeats_by_factorization(distinct_segments, window).union(
        _find_repeats_by_counting(distinct_segments, window)
    )
    matched = segments.join(factors, _SEGMENT_KEYS)
    spans = matched.groupBy("document").agg(
        merge_spans(F.collect_set(span)).alias("spans")
    )
    return _remove_spans(texts.join(checkpoint(spans), "document", "left"))


def _build_segments(texts: DataFrame, window: int) -> DataFrame:
    """Return the seed hash, content hash and location of each run of windows sharing a seed.

    Identical consecutive segments are run-length encoded in ``repeats``, since periodic text would
    otherwise produce one segment per period.
    """
    seed_length = -(-window // 3)

    def segment_batch(batch: pa.RecordBatch) -> Columns:
        words = TokenizedTexts(batch["text"], WHITESPACE_TABLE)
        hashes = words.hashes()
        seed_hashes = ngram_hashes(hashes, seed_length)
        window_hashes = ngram_hashes(hashes, window)
        starts, doc_idx = words.runs(window)
        seed_idx = _sliding_argmin(seed_hashes, window - seed_length + 1)[starts]
        boundaries = np.flatnonzero(np.diff(seed_idx, prepend=-1))
        extra_words = np.diff(boundaries, append=len(starts)) - 1
        offsets = starts[boundaries]
        doc_idx = doc_idx[boundaries]
        # Every window of a segment contains its seed, so the first and last windows cover it.
        content_hashes = combine_hashes(
            combine_hashes(
                window_hashes[offsets], window_hashes[offsets + extra_words]
            ),
            extra_words.view(np.uint64),
        )
        run_starts = np.flatnonzero(
            np.diff(doc_idx, prepend=-1)
            | (np.roll(content_hashes, 1) != content_hashes)
        )
        offsets = offsets[run_starts]
        doc_idx = doc_idx[run_starts]
        repeats = np.diff(run_starts, append=len(content_hashes))
        keys = seed_hashes[seed_idx[boundaries[run_starts]]].view(
            np.int64
        ), content_hashes[run_starts].view(np.int64)
        location = (
            batch["document"].take(doc_idx),
            offsets - words.first[doc_idx],
            window + extra_words[run_starts],
        )
        return *keys, *location, repeats

    location_schema = f"document {DOCUMENT_KEY}, first int, size int"
    schema = f"seed bigint, content bigint, {location_schema}, repeats int"
    return map_slices(texts.select("document", "text"), segment_batch, schema)


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each window of ``width`` hashes (leftmost on ties)."""
    keys = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        keys = np.minimum(keys[:-step], keys[step:])
        current_width += step
    return (keys & (1 << _POSITION_BITS) - 1).view(np.int64)


def _pieces(
    segments: DataFrame, texts: DataFrame, window: int, block_segments: int
) -> DataFrame:
    """Deduplicate segments and attach their ``words``, or hashed ``windows`` for skewed seeds."""
    first_occurrence = F.min(F.struct("document", "first", "size")).alias("home")
    distinct = checkpoint(
        segments.groupBy(*_SEGMENT_KEYS).agg(
            F.sum("repeats").alias("copies"), first_occurrence
        )
    )
    seeds = distinct.groupBy("seed").agg(
        (F.count("*") > block_segments).alias("crowded")
    )
    flagged = distinct.join(checkpoint(seeds.filter("crowded")), "seed", "left").fillna(
        False
    )
    segment_ref = F.struct(
        *_SEGMENT_KEYS, "copies", "crowded", "home.first", "home.size"
    )
    refs_by_document = flagged.groupBy("home.document").agg(F.collect_list(segment_ref))

    def extract_segments(batch: pa.RecordBatch) -> Columns:
        words = TokenizedTexts(batch["text"], WHITESPACE_TABLE)
        refs = pa.RecordBatch.from_struct_array(batch["orders"].flatten())
        doc_offsets = np.repeat(words.first, pc.list_value_length(batch["orders"]))
        offsets = doc_offsets + refs["first"].to_numpy()
        sizes = refs["size"].to_numpy()
        is_skewed = refs["crowded"].to_numpy(zero_copy_only=False)
        n_words = np.where(is_skewed, 0, sizes)
        starts, segment_idx = expand_ranges(
            offsets, np.where(is_skewed, sizes - window + 1, 0)
        )
        hashes = ngram_hashes(words.hashes(), window)[starts] if len(starts) else starts
        windows = group_into_lists(hashes.view(np.int64), segment_idx, len(refs))
        return (
            *refs.columns[:4],
            words.joined(expand_ranges(offsets, n_words)[0], n_words),
            windows,
        )

    schema = "seed bigint, content bigint, copies bigint, crowded boolean"
    distinct_texts = texts.select("document", "text").dropDuplicates(["document"])
    joined = distinct_texts.join(
        refs_by_document.toDF("document", "orders"), "document"
    )
    return map_slices(
        joined, extract_segments, f"{schema}, words string, windows array<bigint>"
    )


def _find_repeats_by_factorization(segments: DataFrame, window: int) -> DataFrame:
    """Return the long factors of non-skewed segments as segment-relative ``start`` and ``end``."""
    schema = "seed bigint, content bigint, start int, end int"
    batch_schema = arrow_schema(schema)

    def factorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_key(batches, rows=2_000):
            # One extra copy in the reference is enough for a duplicated segment to find a match.
            duplicates = block["words"].filter(pc.greater(block["copies"], 1))
            reference = pa.concat_arrays(block["words"].chunks + duplicates.chunks)
            text_idx, starts, ends = ReferenceBlock(reference, window).long_factors()
            is_original = text_idx < len(block)
            keys = (
                block[name].to_numpy()[text_idx[is_original]]
                for name in ("key_hash", "content")
            )
            yield pa.record_batch(
                [*keys, starts[is_original], ends[is_original]], schema=batch_schema
            )

    non_skewed = segments.filter("NOT crowded").select(
        *_SEGMENT_KEYS, "copies", "words"
    )
    blocks = non_skewed.repartition("seed").sortWithinPartitions("seed")
    return blocks.withColumnRenamed("seed", "key_hash").mapInArrow(factorize, schema)


def _find_repeats_by_counting(segments: DataFrame, window: int) -> DataFrame:
    """Find segment-relative duplicate spans in skewed segments by counting window occurrences."""
    exploded = F.posexplode("windows").alias("start", "window")
    windows = segments.filter("crowded").select(*_SEGMENT_KEYS, "copies", exploded)
    counts = windows.groupBy("seed", "window").agg(F.sum("copies").alias("uses"))
    repeated = windows.join(
        checkpoint(counts.filter("uses > 1")), ["seed", "window"], "semi"
    )
    spans = merge_spans(
        F.collect_list(F.struct("start", (F.col("start") + window).alias("end")))
    )
    return (
        repeated.groupBy(_SEGMENT_KEYS)
        .agg(spans.alias("spans"))
        .select(*_SEGMENT_KEYS, F.inline("spans"))
    )


def _remove_spans(texts: DataFrame) -> DataFrame:
    def remove_words(batch: pa.RecordBatch) -> Columns:
        words = TokenizedTexts(batch["text"], WHITESPACE_TABLE)
        spans = batch["spans"].flatten()
        doc_offsets = np.repeat(
            words.first, pc.list_value_length(batch["spans"]).fill_null(0)
        )
        starts, ends = (
            doc_offsets + spans.field(name).to_numpy() for name in ("start", "end")
        )
        is_removed = covered(starts, ends, len(words))
        kept_idx = np.flatnonzero(~is_removed)
        n_kept = np.diff(kept_idx.searchsorted(words.first), append=len(kept_idx))
        counts = words.counts, words.counts - n_kept
        return (
            batch["doc_id"],
            *counts,
            words.spans(is_removed),
            words.joined(kept_idx, n_kept),
        )

    id_type = texts.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_words bigint, n_removed bigint, removed_spans {SPANS_TYPE}"
    return map_slices(texts.drop("document"), remove_words, f"{schema}, text string")
