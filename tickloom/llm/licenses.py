"""License notice detection using MinHash LSH over sliding windows and exact containment checks.

Templates are grouped into scales by length. For each scale, a document is split into windows that
are two strides long and overlap by one, so any notice of that scale fits entirely in some window.
Windows keep only the shingles that occur in a template, since no others contribute to containment.
As a result, ordinary prose costs one lookup per word and is never shuffled.

The Jaccard similarity between a template and a window containing it has a known lower bound. Each
scale uses enough bands to make a collision almost certain at that bound. Band collisions generate
candidate templates, and containment is then verified on the actual shingles. Multiple occurrences
of a notice in one window are split where the template text restarts.

Only native Spark expressions are used, so no Python runs on the executors. Template shingles are
broadcast up to ``spark.tickloom.maxBroadcastRows``. Above that limit, a prefilter of the same size
is broadcast instead, and only the shingles that pass it are shuffled (see :mod:`.sieve`).
"""

import json
from collections.abc import Iterable
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.llm.license_templates import TEMPLATES
from tickloom.llm.sieve import join_known_keys
from tickloom.llm.spans import bind_once
from tickloom.llm.tables import checkpoint, document_key, unique_column_name
from tickloom.operators.groups import broadcast_if_small

# A notice can be longer than its template by this factor and still fit in one stride.
_STRETCH_FACTOR = 1.25


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching license templates against document windows.

    A window matches if it has at least the ``containment`` fraction of a template's distinct
    shingles. A shingle is ``shingle_words`` consecutive words, and a word is a lowercased run of
    letters and digits. LSH misses a matching template with probability at most ``miss_probability``.
    """

    shingle_words: int = 3
    containment: float = 0.8
    band_rows: int = 2
    miss_probability: float = 1e-6

    def __post_init__(self):
        if min(self.shingle_words, self.band_rows) < 1 or not 0 < self.containment <= 1:
            raise ValueError(
                "sizes must be positive, and the containment above 0 and at most 1"
            )


def create_template_df(
    spark: SparkSession, templates: Iterable[tuple[str, str]]
) -> DataFrame:
    """Create a DataFrame from ``(license, text)`` pairs without requiring a Python worker."""
    templates_json = json.dumps(
        [{"license": name, "text": text} for name, text in templates]
    )
    rows = F.from_json(
        F.lit(templates_json), "array<struct<license: string, text: string>>"
    )
    return spark.range(0, 1, 1, 1).select(F.inline(rows))


def scan_licenses(
    documents: DataFrame,
    templates: DataFrame | None = None,
    config: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Add a ``notices`` array, sorted by start position, to rows with ``doc_id`` and ``text``.

    Each occurrence of a template is a separate notice with ``start`` and ``end`` word offsets, a
    ``license`` and a ``containment``. Licenses share a lot of text, so overlapping matches are
    ranked by shared shingle count, then containment, and only the best are reported. ``templates``
    has ``license`` and ``text`` columns and defaults to notices of common licenses. Templates with
    a null license or fewer words than a shingle never match.

    All rows are preserved, including duplicates, regardless of id. Null and empty texts have no
    notices. Other columns are passed through, and an existing ``notices`` column is replaced.
    """
    if templates is None:
        templates = create_template_df(documents.sparkSession, TEMPLATES)
    catalog = checkpoint(_build_template_catalog(templates, config))
    windows = _windows(documents, catalog, config)

    template_bands = _broadcast_if_small(
        catalog.select("template", _explode_band_keys(config))
    )
    window_bands = windows.select(
        "document", "window", "placed", _explode_band_keys(config)
    )
    template_shingles = _broadcast_if_small(
        catalog.select("template", "license", "needed", "shingles"), "shingles"
    )
    candidates = (
        window_bands.join(template_bands, "band")
        .drop("band")
        .distinct()
        .join(template_shingles, "template")
    )
    matches = _find_matches(_verify_candidates(candidates, catalog), config)

    key_col = unique_column_name(documents, "document")
    notices_col = unique_column_name(documents, "found")
    notices = _resolve_notices(matches).toDF(key_col, notices_col)
    joined = documents.withColumn(key_col, document_key()).join(
        notices, key_col, "left"
    )
    return joined.withColumn("notices", F.coalesce(notices_col, F.array())).drop(
        key_col, notices_col
    )


def _broadcast_if_small(df: DataFrame, array_col: str | None = None) -> DataFrame:
    """Checkpoint ``df`` and broadcast it if small, counting rows or ``array_col`` elements."""
    df = checkpoint(df)
    return broadcast_if_small(df, weight=F.size(array_col) if array_col else None)


def _explode_shingles(df: DataFrame, shingle_words: int) -> DataFrame:
    """Explode ``text`` into one row per ``position`` and ``shingle``, dropping the text."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), 0)
    tokenized = df.withColumn("text", words)
    shingle_count = F.greatest(F.size("text") - shingle_words + 1, F.lit(0))
    shifted = (
        F.slice("text", 1 + shift, shingle_count).alias(f"w{shift}")
        for shift in range(shingle_words)
    )
    shingles = F.posexplode(F.arrays_zip(*shifted)).alias("position", "shingle")
    return tokenized.select("*", shingles).drop("text")


def _build_template_catalog(templates: DataFrame, config: MatchConfig) -> DataFrame:
    """Compute each template's shingles, minimum overlap (``needed``) and scale parameters."""
    valid_templates = templates.select("license", "text").dropna().distinct()
    valid_templates = valid_templates.withColumn(
        "template", F.xxhash64("license", "text")
    )
    shingle_sets = _explode_shingles(valid_templates, config.shingle_words).groupBy(
        "template", "license"
    )
    stride = F.pow(F.lit(2), F.ceil(F.log2(F.count("*") * _STRETCH_FACTOR))).cast("int")
    shingle_sets = shingle_sets.agg(
        _collect_shingle_positions(), stride.alias("stride")
    )
    shingle_sets = shingle_sets.withColumn(
        "shingles", F.array_distinct("placed.shingle")
    )
    size = F.size("shingles")
    shingle_sets = shingle_sets.withColumn(
        "needed", F.ceil(size * Decimal(str(config.containment))).cast("int")
    )

    # Worst case: a window has only the minimum overlap and is otherwise filled by other templates.
    min_similarity = F.min(
        F.col("needed") / (2 * F.col("stride") + size - F.col("needed"))
    )
    num_bands = F.log(F.lit(config.miss_probability)) / F.log1p(
        -(min_similarity**config.band_rows)
    )
    scales = shingle_sets.groupBy("stride").agg(
        F.min("needed").alias("least_needed"),
        F.ceil(num_bands).cast("int").alias("bands"),
    )
    return shingle_sets.join(scales, "stride")


def _shingle_text() -> Column:
    return F.expr("concat_ws(' ', array(shingle.*))")


def _collect_shingle_positions() -> Column:
    return F.collect_set(F.struct("position", _shingle_text().alias("shingle"))).alias(
        "placed"
    )


def _windows(
    documents: DataFrame, catalog: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return windows with enough template ``shingles`` to match, with positions in ``placed``."""
    scale_cols = ["stride", "least_needed", "bands"]
    template_shingles = catalog.select(
        *scale_cols, F.explode("shingles").alias("spelled")
    )
    # Hash word by word so document shingles get the same join key without string concatenation.
    join_key = F.xxhash64(F.split("spelled", " ")).alias("key")
    template_shingles = template_shingles.select(*scale_cols, join_key).distinct()
    texts = documents.select(document_key().alias("document"), "text")
    shingles = _explode_shingles(texts, config.shingle_words).withColumn(
        "key", F.xxhash64("shingle")
    )

    last_window = F.expr("position div stride")
    return (
        join_known_keys(shingles, template_shingles)
        .withColumn("window", F.explode(F.array(last_window - 1, last_window)))
        .groupBy("document", "window", *scale_cols)
        .agg(_collect_shingle_positions())
        .withColumn("shingles", F.array_distinct("placed.shingle"))
        .filter(F.size("shingles") >= F.col("least_needed"))
    )


def _explode_band_keys(config: MatchConfig) -> Column:
    """Explode the MinHash signature of ``shingles`` into one row per LSH band."""

    def build_band_keys(hashes: Column) -> Column:
        def min_hash(band: Column, row: int) -> Column:
            return F.array_min(
                F.transform(hashes, lambda x: F.xxhash64(x, band, F.lit(row)))
            )

        def hash_band(band: Column) -> Column:
            return F.xxhash64(
                "stride", *(min_hash(band, row) for row in range(config.band_rows))
            )

        return F.transform(F.sequence(F.lit(1), "bands"), hash_band)

    hashes = F.transform("shingles", lambda shingle: F.xxhash64(shingle))
    return F.explode(bind_once(hashes, build_band_keys)).alias("band")


def _verify_candidates(candidates: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep candidates that meet the containment threshold and collect shared shingles as ``hits``.

    Hits are sorted by ``position`` in the document and include their ``offsets`` in the template.
    """
    template_shingles = catalog.select(
        "template", F.size("placed").alias("length"), F.inline("placed")
    )
    offsets = F.sort_array(F.collect_list("position")).alias("offsets")
    template_shingles = _broadcast_if_small(
        template_shingles.groupBy("template", "length", "shingle").agg(offsets),
        "offsets",
    )
    hits = F.sort_array(F.collect_set(F.struct("position", "shingle", "offsets")))
    group_cols = ["document", "window", "template", "license", "needed"]
    return (
        candidates.filter(
            F.size(F.array_intersect("placed.shingle", "shingles")) >= F.col("needed")
        )
        .select(*group_cols, F.size("shingles").alias("distinct"), F.inline("placed"))
        .join(template_shingles, ["template", "shingle"])
        .groupBy(*group_cols, "distinct", "length")
        .agg(hits.alias("hits"))
    )


def _split_hits_into_passages(config: MatchConfig) -> Column:
    """Split ``hits`` into passages at template restarts and large gaps.

    A gap is large if it skips half the template's length in either the document or the template.
    A passage is ``intact`` if it meets the containment threshold on its own.
    """
    hits = F.col("hits")
    max_gap = F.col("length") / 2 + config.shingle_words

    def make_state(offset: Column, split_points: Column) -> Column:
        return F.struct(offset.alias("offset"), split_points.alias("cuts"))

    def update_state(acc: Column, index: Column) -> Column:
        hit = hits[index]
        offset = F.get(
            F.filter(hit["offsets"], lambda offset: offset > acc["offset"]), 0
        )
        is_near = hit["position"] - hits[index - 1]["position"] <= max_gap
        continues_passage = is_near & (offset - acc["offset"] <= max_gap)
        restart_state = make_state(
            hit["offsets"][0], F.array_append(acc["cuts"], index)
        )
        return F.when(continues_passage, make_state(offset, acc["cuts"])).otherwise(
            restart_state
        )

    def build_passage(start: Column, stop: Column) -> Column:
        shingles = F.array_distinct(F.slice(hits, start + 1, stop - start)["shingle"])
        return F.struct(
            hits[start]["position"].alias("start"),
            (hits[stop - 1]["position"] + config.shingle_words).alias("end"),
            shingles.alias("shingles"),
            (F.size(shingles) >= F.col("needed")).alias("intact"),
        )

    def finalize(acc: Column) -> Column:
        return F.zip_with(
            acc["cuts"],
            F.array_append(_array_tail(acc["cuts"]), F.size(hits)),
            build_passage,
        )

    indices = _array_tail(F.sequence(F.lit(0), F.size(hits) - 1))
    return F.aggregate(
        indices,
        make_state(hits[0]["offsets"][0], F.array(F.lit(0))),
        update_state,
        finalize,
    )


def _array_tail(array: Column) -> Column:
    return F.slice(array, 2, F.size(array))


def _find_matches(verified: DataFrame, config: MatchConfig) -> DataFrame:
    """Find possible template occurrences in each verified window. Each window has at least one.

    A match is one intact passage or consecutive partial ones, e.g. when a notice's clauses are
    reordered. Any partial passage can start a match, which ends once it meets the containment
    threshold and shingles begin to repeat.
    """

    def extend_match(match: Column, passage: Column) -> Column:
        meets_threshold = F.size(match["shingles"]) >= F.col("needed")
        is_repeat = meets_threshold & F.arrays_overlap(
            match["shingles"], passage["shingles"]
        )
        shingles = F.array_union(match["shingles"], passage["shingles"])
        extended = match.withField("end", passage["end"]).withField(
            "shingles", shingles
        )
        closed = match.withField("closed", F.lit(True))
        return F.when(
            match["closed"] | passage["intact"] | is_repeat, closed
        ).otherwise(extended)

    def build_matches(passages: Column) -> Column:
        def build_match_from(first: Column, index: Column) -> Column:
            remaining = F.slice(passages, index + 2, F.size(passages))
            return F.aggregate(
                remaining, first.withField("closed", first["intact"]), extend_match
            )

        return F.transform(passages, build_match_from)

    matches = verified.select(
        "*", F.inline(bind_once(_split_hits_into_passages(config), build_matches))
    )
    shared_count = F.size("shingles")
    return matches.filter(shared_count >= F.col("needed")).select(
        "document",
        "template",
        "start",
        "end",
        "license",
        (shared_count / F.col("distinct")).alias("containment"),
        shared_count.alias("shared"),
        "intact",
    )


def _resolve_notices(matches: DataFrame) -> DataFrame:
    """Collect one notice per template occurrence per document, unless a better match overlaps it."""
    # Every step below is scoped to a document, so a single shuffle is enough.
    matches = matches.repartition("document").distinct()
    start = F.col("start")
    end = F.col("end")
    intact = F.col("intact")

    # A window can produce a spurious match from the end of one notice and the start of the next.
    template_window = Window.partitionBy("document", "template")
    overlaps_previous = (
        F.max(F.when(intact, end)).over(template_window.orderBy(start)) > start
    )
    overlaps_next = (
        F.min(F.when(intact, start)).over(template_window.orderBy(start.desc())) < end
    )
    is_spurious = ~intact & F.coalesce(overlaps_previous | overlaps_next, F.lit(False))
    matches = matches.withColumn("borrowed", is_spurious).filter("NOT borrowed")

    rank_cols = [F.col("shared"), start - end, -start]
    occurrences = _suppress_overlapping_matches(
        matches, ["document", "template"], rank_cols
    )
    best_matches = _suppress_overlapping_matches(
        occurrences, ["document"], [F.col("shared"), F.col("containment")]
    )
    notice = F.struct("start", "end", "license", "containment")
    return best_matches.groupBy("document").agg(F.sort_array(F.collect_set(notice)))


def _suppress_overlapping_matches(
    matches: DataFrame, keys: list[str], rank_cols: list[Column]
) -> DataFrame:
    """Apply greedy non-maximum suppression to overlapping matches with the same ``keys``.

    A suppressed match cannot suppress others. Matches are only compared within one ``place``, a
    contiguous span of overlapping matches.
    """
    position_window = Window.partitionBy(*keys).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        position_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    span_start = F.when(
        F.coalesce(previous_max_end, F.lit(0)) <= F.col("start"), F.col("start")
    )
    matches = matches.withColumn("place", span_start)
    matches = matches.withColumn("place", F.max("place").over(position_window))

    def append_unless_suppressed(acc: Column, match: Column) -> Column:
        def suppresses_match(other: Column) -> Column:
            overlaps = (other["start"] < match["end"]) & (match["start"] < other["end"])
            return overlaps & (other["strength"] > match["strength"])

        return F.when(F.exists(acc, suppresses_match), acc).otherwise(
            F.array_append(acc, match)
        )

    fields = "start", "end", "license", "containment", "shared"
    candidates = F.collect_list(
        F.struct(F.struct(*rank_cols).alias("strength"), *fields)
    )
    spans = matches.groupBy(*keys, "place").agg(
        F.sort_array(candidates, asc=False).alias("rivals")
    )
    selected = F.aggregate(
        _array_tail(F.col("rivals")), F.slice("rivals", 1, 1), append_unless_suppressed
    )
    return spans.select(*keys, F.inline(selected)).drop("strength")
