"""Tests that license notices are detected at any position and that banding misses no match."""

import math
import random
import re

from tests.conftest import SMALL_TASK_SETTINGS, with_settings
from tests.llm.brute_force import runs
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_keeps_other_columns,
    collect_sorted_by_id,
    count_row_occurrences,
    documents,
    generate_text,
    table,
    with_clashing_columns,
    words,
)
from tickloom.llm.license_templates import TEMPLATES
from tickloom.llm.licenses import scan_licenses
from tickloom.llm.tables import SCHEMAS


def collect_notices(spark, texts, *options):
    return [
        row["notices"]
        for row in collect_sorted_by_id(
            scan_licenses(documents(spark, texts), *options)
        )
    ]


def test_distinguishes_similar_templates(spark):
    texts = [
        f"{generate_text(index, index)}\n# {text.upper().replace(' ', '  * ')}\n{generate_text(index, 300)}"
        for index, (_, text) in enumerate(TEMPLATES)
    ]
    expected = [
        [
            {
                "start": n,
                "end": n + len(re.findall(r"\w+", text)),
                "license": name,
                "containment": 1,
            }
        ]
        for n, (name, text) in enumerate(TEMPLATES)
    ]
    assert collect_notices(spark, texts) == expected


def test_handles_multiple_edited_and_missing_notices(spark):
    grant = next(
        text for _, text in TEMPLATES if text.startswith("Permission is hereby")
    )
    licenses_by_text = {
        f"{generate_text(1, 200_000)} Released under the MIT License.": ["MIT"],
        "Licensed under CC BY-NC 4.0. All rights reserved. "
        * 2_000: (["CC-BY-NC-4.0", "LicenseRef-All-Rights-Reserved"] * 2_000),
        grant.replace("any person", "any company"): ["MIT"],
        "The GNU General Public License, version 9, and all rights are reserved mit Lizenz.": [],
        **dict.fromkeys(EDGE_CASE_TEXTS, []),
    }
    actual = collect_notices(spark, list(licenses_by_text))
    assert [[notice["license"] for notice in row] for row in actual] == list(
        licenses_by_text.values()
    )
    assert actual[1][0]["start"] == 2
    assert 0.8 <= actual[2][0]["containment"] < 1


def longest(name):
    """Return the license name and the words of its longest template."""
    return name, max(
        (
            re.findall(r"\w+", text)
            for license_name, text in TEMPLATES
            if license_name == name
        ),
        key=len,
    )


def filler(size):
    return None, ["filler"] * size


def assert_notices_match_parts(spark, layouts):
    """Build a text from each layout and assert that exactly its license parts are detected."""
    texts, expected = [], []
    for parts in layouts:
        tokens, spans = [], []
        for name, part in parts:
            spans += [(name, len(tokens), len(tokens) + len(part))] if name else []
            tokens += part
        texts.append(" ".join(tokens))
        expected.append(spans)
    actual = collect_notices(spark, texts)
    assert [
        [(n["license"], n["start"], n["end"]) for n in row] for row in actual
    ] == expected


def test_detects_repeated_notices_at_any_spacing(spark):
    notices = [(name, re.findall(r"\w+", text)) for name, text in TEMPLATES]
    gaps = 0, 1, 3, 20, 90, 170, 600
    assert_notices_match_parts(
        spark, [[notice, filler(gap)] * 5 for notice in notices for gap in gaps]
    )


def test_detects_adjacent_licenses_with_shared_wording(spark):
    pairs = [("BSD-3-Clause", "BSD-2-Clause"), ("LGPL-2.1", "GPL-3.0")]
    layouts = [
        [filler(offset), longest(first), filler(gap), longest(second)]
        for first, second in pairs + [pair[::-1] for pair in pairs]
        for offset in (0, 50, 100)
        for gap in (0, 10, 100, 1_000)
    ]
    assert_notices_match_parts(spark, layouts)


def test_does_not_merge_edited_copies_or_intervening_notices(spark):
    # The modified license grants are synthetic test data.
    name, grant = longest("GPL-3.0")
    early_edit, late_edit = (
        (name, [*grant[:index], "changed", *grant[index + 1 :]]) for index in (4, 32)
    )
    name, grant = longest("MIT")
    reordered = name, grant[15:] + grant[:15]
    reserved = "LicenseRef-All-Rights-Reserved", ["All", "rights", "reserved"]
    layouts = (
        [early_edit, late_edit] * 3,
        [early_edit, reserved, late_edit],
        [reordered, filler(40)] * 4,
    )
    offsets = range(0, 64, 7)
    assert_notices_match_parts(
        spark, [[filler(offset), *parts] for parts in layouts for offset in offsets]
    )


def best_containment(tokens, template):
    """Return the maximum fraction of the template's shingles in any window sized for it."""
    shingles = runs(tokens, 3)
    template_shingles = runs(template, 3)
    stride = 2 ** math.ceil(math.log2(1.25 * len(template_shingles)))
    windows = (
        shingles[start : start + 2 * stride]
        for start in range(0, len(shingles), stride)
    )
    return max(len(set(template_shingles) & set(window)) for window in windows) / len(
        set(template_shingles)
    )


def test_banding_matches_exhaustive_window_search(spark):
    rng = random.Random(2)
    templates = {f"L{size}": words(size, size) for size in (3, 7, 12, 27, 60, 130)}
    texts = []
    for index in range(120):
        notice = list(rng.choice(list(templates.values())))
        for _ in range(rng.randint(0, 1 + len(notice) // 10)):
            notice[rng.randrange(len(notice))] = "changed"
        texts.append([*words(-index, rng.randint(3, 200), "xyz"), *notice, "end"])
    scores = [
        {name: best_containment(t, template) for name, template in templates.items()}
        for t in texts
    ]
    expected = [
        {name: score for name, score in row.items() if score >= 0.8} for row in scores
    ]
    assert 30 < sum(map(bool, expected)) < len(texts)

    rows = [(name, " ".join(template)) for name, template in templates.items()]
    rows += [rows[0], (None, "a b c"), ("short", "end"), ("none", None)]
    session = with_settings(spark, SMALL_TASK_SETTINGS)
    templates_df = table(session, "license string, text string", rows)
    actual = collect_notices(session, map(" ".join, texts), templates_df)
    assert [{n["license"]: n["containment"] for n in row} for row in actual] == expected


def test_handles_null_and_duplicate_ids_and_column_collisions(spark):
    notice = "All rights reserved."
    rows = [(1, notice), (1, notice), (1, "All rights"), (None, notice), (None, None)]
    scanned_df = scan_licenses(
        with_clashing_columns(table(spark, SCHEMAS["documents"], rows))
    )
    expected = {(1, 1): 2, (1, 0): 1, (None, 1): 1, (None, 0): 1}
    assert (
        count_row_occurrences(scanned_df.selectExpr("doc_id", "size(notices)"))
        == expected
    )
    assert_keeps_other_columns(scanned_df, "notices")
