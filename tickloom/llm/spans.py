"""Column expressions for arrays of spans, which are structs with a ``start`` and an ``end``."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<start: int, end: int>>"


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda in ``func`` uses it."""
    return F.transform(F.array(value), func)[0]


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans into a sorted array of disjoint spans.

    Starts and ends are sorted independently; a gap occurs where a start exceeds the previous end.
    """

    def merge(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        new_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
        )
        new_ends = F.filter(
            ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
        )
        return F.zip_with(
            new_starts,
            new_ends,
            lambda s, e: F.struct(s.alias("start"), e.alias("end")),
        )

    starts = F.sort_array(spans["start"])
    ends = F.sort_array(spans["end"])
    return bind_once(F.struct(starts.alias("starts"), ends.alias("ends")), merge)


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each merged span of ``text`` with ``replacement``. Offsets are in code points."""

    def rebuild_text(parts: Column) -> Column:
        characters = parts["characters"]
        merged_spans = parts["cuts"]
        retained_slices = F.zip_with(
            F.array_prepend(merged_spans["end"], 0),
            F.array_append(merged_spans["start"], F.size(characters)),
            lambda start, end: F.array_join(
                F.slice(characters, start + 1, end - start), ""
            ),
        )
        return F.array_join(retained_slices, replacement)

    # An array slice is O(slice length), whereas each substring call rescans from the start.
    parts = F.struct(
        F.split(text, "").alias("characters"), merge_spans(spans).alias("cuts")
    )
    return F.when(F.size(spans) > 0, bind_once(parts, rebuild_text)).otherwise(text)
