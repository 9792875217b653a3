"""Incremental secret scanning across all versions of all files, backed by a scan ledger.

A version history holds the same content under many paths and revisions. Content is keyed by its
SHA-256, and the ledger records which rule versions have scanned it and what they found. Each run
scans only the (content, rule version) pairs missing from the ledger, appends the results, and joins
the findings back to all input rows. The ledger stores offsets only, never the secrets themselves.

The scan uses only native Spark expressions, so no Python runs on the executors.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.content_store import ContentStore, content_digest, join_text_by_digest
from tickloom.llm.spans import replace_spans
from tickloom.llm.tables import checkpoint, unique_column_name, null_to_empty
from tickloom.sources.scratch import resolve_output_folder

LEDGER_SCHEMA = "digest binary, rules array<string>, hits array<struct<rule: string, start: int, end: int>>"
REDACTED = "[REDACTED]"


@dataclass(frozen=True)
class Rule:
    """A secret detection rule that finds leftmost, non-overlapping matches of a Java regex.

    ``pattern`` must not match the empty string. A match is reported only if its capture ``group``
    has at least ``min_length`` characters. ``keyword`` must be a substring of every match; it is
    used as a prefilter to skip the regex on texts that do not contain it.
    """

    kind: str
    pattern: str
    keyword: str = ""
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """Hash of the rule's fields. Changing any of them rescans all content with this rule."""
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}", "AKIA"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# A complete key is matched through its END line. A truncated key ends at its last header or Base64
# line; line breaks may be escaped. Possessive quantifiers avoid a stack overflow on long keys.
_KEY_LABEL = r"[A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
_COMPLETE_KEY = rf"(?:[^-]++|-(?!----))*+-----END {_KEY_LABEL}"
_TRUNCATED_KEY = (
    r"(?:(?:\s|\\[rn])++(?:(?:Proc-Type|DEK-Info): [\w,-]++|[A-Za-z0-9+/=]{16,}+))*+"
)
# The published formats of PEM and PGP keys, service tokens, JSON web tokens and passwords in URLs.
FORMAT_RULES = (
    Rule(
        "private_key",
        f"-----BEGIN {_KEY_LABEL}(?:{_COMPLETE_KEY}|{_TRUNCATED_KEY})",
        "PRIVATE KEY",
    ),
    Rule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}", "_"),
    Rule("slack_token", r"xox[abprs]-[0-9][A-Za-z0-9-]{10,}", "xox"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}", ".eyJ"),
    Rule("url_password", r"(?<=://)[^\s/:@]++:[^\s/@]{3,}+(?=@)", "://"),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def scan_secrets(
    df: DataFrame, ledger_dir: str | None = None, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Scan ``text`` and add a ``findings`` array of each secret's ``kind``, ``start`` and ``end``.

    Offsets are zero-based code points with an exclusive end. Findings are sorted by start, then by
    rule order, and findings from different rules may overlap. ``ledger_dir`` persists scan results
    across runs. If it is omitted, the run uses a new, empty ledger.

    All rows are returned, including duplicates. Null or empty texts have no findings. Other columns
    (such as path and revision) pass through unchanged; an existing ``findings`` is overwritten.
    """
    if not rules or len(set(rules)) < len(rules):
        raise ValueError("give at least one rule, and each only once")
    spark = df.sparkSession
    store = ContentStore(resolve_output_folder(spark, ledger_dir), LEDGER_SCHEMA)
    digest = content_digest(null_to_empty())
    contents = df.select(digest.alias("digest"), null_to_empty().alias("text"))
    pending = join_text_by_digest(
        _find_pending_rules(contents, store.read(spark), rules), contents
    )
    if pending is not None:
        store.append(_scan_pending_texts(pending, rules))

    join_key = unique_column_name(df, "digest")
    hits_col = unique_column_name(df, "found")
    findings = checkpoint(
        _aggregate_findings(store.read(spark), rules).toDF(join_key, hits_col)
    )
    joined = df.withColumn(join_key, digest).join(findings, join_key, "left")
    return joined.withColumn("findings", F.coalesce(hits_col, F.array())).drop(
        join_key, hits_col
    )


def redact_findings(text_col: str = "text", findings_col: str = "findings") -> Column:
    """Replace each secret with a placeholder, merging overlapping or adjacent findings."""
    return replace_spans(F.col(text_col), F.col(findings_col), REDACTED)


def _find_pending_rules(
    contents: DataFrame, ledger: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return the digests that still need scanning, with the pending rule versions as ``rules``."""
    scanned = ledger.groupBy("digest").agg(
        F.flatten(F.collect_set("rules")).alias("seen")
    )
    pending = F.array_except(
        F.lit([rule.version for rule in rules]), F.coalesce("seen", F.array())
    )
    digests = contents.select("digest").distinct().join(scanned, "digest", "left")
    return digests.select("digest", pending.alias("rules")).filter(F.size("rules") > 0)


def _match_rule(rule: Rule) -> Column:
    """Build an array of structs describing the rule's matches in ``text``.

    ``size`` is the match length, ``step`` is the distance from the end of the previous match to the
    end of this one, and ``counts`` is whether the captured value meets the rule's ``min_length``.
    """
    text, pattern = F.col("text"), F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, rule.pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("match"),
        F.regexp_extract_all(text, pattern, rule.group).alias("value"),
    )

    def to_match_struct(part: Column, index: Column) -> Column:
        return F.struct(
            F.lit(rule.version).alias("rule"),
            index.alias("number"),
            F.length(part["match"]).alias("size"),
            (F.length(part["gap"]) + F.length(part["match"])).alias("step"),
            (F.length(part["value"]) >= rule.min_length).alias("counts"),
        )

    should_scan = F.array_contains("rules", rule.version) & text.contains(rule.keyword)
    matches = F.when(
        should_scan & text.rlike(rule.pattern), F.transform(parts, to_match_struct)
    )
    return matches.otherwise(F.array())


def _scan_pending_texts(pending: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan pending texts into new ledger rows, deriving offsets from a running sum of ``step``."""
    matches = pending.select(
        "digest", "rules", F.inline_outer(F.concat(*map(_match_rule, rules)))
    )
    window = Window.partitionBy("digest", "rule").orderBy("number")
    end = (
        F.sum("step").over(window.rowsBetween(Window.unboundedPreceding, 0)).cast("int")
    )
    hit = F.struct("rule", (F.col("end") - F.col("size")).alias("start"), "end")
    hits = F.collect_list(F.when(F.col("counts"), hit)).alias("hits")
    return matches.withColumn("end", end).groupBy("digest", "rules").agg(hits)


def _aggregate_findings(ledger: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Collect the sorted findings of each digest that has hits for the current rule versions."""
    versions = F.lit([rule.version for rule in rules])
    kinds = F.lit([rule.kind for rule in rules])
    hits = ledger.select("digest", F.inline("hits"))
    hits = hits.withColumn(
        "place", F.array_position(versions, F.col("rule")).cast("int")
    )

    def to_finding(hit: Column) -> Column:
        kind = F.element_at(kinds, hit["place"]).alias("kind")
        return F.struct(kind, hit["start"].alias("start"), hit["end"].alias("end"))

    sorted_hits = F.sort_array(F.collect_set(F.struct("start", "place", "end")))
    return (
        hits.filter("place > 0")
        .groupBy("digest")
        .agg(F.transform(sorted_hits, to_finding))
    )
