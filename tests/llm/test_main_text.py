"""Tests for main text extraction across page layouts. All pages and user comments are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_keeps_other_columns,
    count_row_occurrences,
    generate_text,
    table,
    with_clashing_columns,
)
from tickloom.llm.main_text import extract_main_text, main_text
from tickloom.llm.tables import SCHEMAS


def generate_sentences(seed, count):
    return " ".join(
        f"{generate_text(f'{seed}{n}', 6)}, {generate_text(f'{n}{seed}', 5)}."
        for n in range(count)
    )


BLOCKS = [
    "The title",
    generate_sentences("a", 4),
    "Short.",
    "A heading",
    "An item",
    generate_sentences("b", 3),
]
TITLE = f"<h1>{BLOCKS[0]}</h1>"
BODY = "<p>{}</p><p><b>{}<br><h2>{}</h2><ul><li>{}</ul><p>{}".format(*BLOCKS[1:])
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(n, 2)}</a>' for n in range(12))
    + "</ul>"
)
LONG_PARAGRAPH = generate_sentences("c", 12)

LAYOUTS = {
    "semantic tags": (
        f"<header><h1>The site</h1></header><nav>{MENU}</nav><main><article><header>{TITLE}"
        f"<p>By nobody</header>{BODY}<aside>{LONG_PARAGRAPH}</aside><footer>Filed under x</footer></article>"
        f'<section id="comments"><article><p>{LONG_PARAGRAPH}</article></section></main><footer>{LONG_PARAGRAPH}'
    ),
    "telling names": (
        f'<div class="cookie-notice">{LONG_PARAGRAPH}</div><div class="page with-sidebar"><div id="content">'
        f'{TITLE}<div class="ad_slot">{LONG_PARAGRAPH[:200]}</div>{BODY}</div>'
        f'<div class="commentList"><p>{LONG_PARAGRAPH[:300]}</div></div><div id="footer">All ours.</div>'
    ),
    "no names at all": (
        f'<div class="a1">{MENU}</div><div class="b2">Buy it now</div><div class="c3">{TITLE}'
        f'<div class="d4">{BODY}</div><div class="e5">Share this</div></div><div>© The site</div>'
    ),
    "comments under a heading": (
        f'<div class="a">{TITLE}{BODY}<h3>Comments (9)</h3>{f"<div><p>{LONG_PARAGRAPH}</div>" * 9}</div>'
    ),
    "comments with authors": (
        f'<div class="a"><div class="b">{TITLE}{BODY}</div>'
        f'<div class="c">{f"<div><b>nobody</b><p>{LONG_PARAGRAPH}</div>" * 9}</div></div>'
    ),
    "a blog": (
        f'<div class="site-header"><h1>The site</h1>{MENU}</div><div class="post">'
        f'<header class="entry-header">{TITLE}<div>By nobody</div></header>'
        f'<div class="entry-content">{BODY}</div><div class="entry-footer">{LONG_PARAGRAPH}</div></div>'
    ),
    "a table": (
        f'<table><tr><td class="l">{MENU}<td class="m">{TITLE}{BODY}'
        '<tr><td class="f">© The site</table>'
    ),
    "one form around all": (
        f"<form><div>{MENU}</div><div>{TITLE}{BODY}</div><label>Name</label><input><button>Send"
    ),
    "unclosed furniture": f'<nav>{MENU}<div class="ad">Buy!<article>{TITLE}{BODY}',
    "links and forms in the article": (
        f'<article>{TITLE}{BODY}<ol><li><a href="/">{LONG_PARAGRAPH}</a></ol><form><p>{LONG_PARAGRAPH}</form>'
        f'<div style="display: none">{LONG_PARAGRAPH}</div><p hidden>{LONG_PARAGRAPH}</article><div>{LONG_PARAGRAPH}</div>'
    ),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = (
        "<title>No</title><style>p{a:b}</style><script>var p = '</p><p>No.';</script>"
    )
    page = f"<!DOCTYPE html><html><head>{head}<body><!-- <p>No. -->{LAYOUTS[layout]}"
    assert main_text(page).split("\n\n") == BLOCKS


def test_extracts_untitled_article_using_only_ratios():
    page = f'<div class="a">{MENU}</div><div class="b">{BODY}</div><div class="c">Top. Print.</div>'
    assert main_text(page).split("\n\n") == BLOCKS[1:]


def test_threshold_filters_tag_paths_within_article_element():
    page = f"<article>{TITLE}{BODY}</article>"
    assert main_text(page).split("\n\n") == BLOCKS
    assert main_text(page, 0.9).split("\n\n") == [
        text for text in BLOCKS if text != "An item"
    ]
    assert main_text(page, 2).split("\n\n") == [BLOCKS[0], "A heading"]


def test_keeps_short_blocks_alongside_long_blocks_in_article_element():
    page = f'<article>{TITLE}<p>Short.<div class="body">{f"<p>{LONG_PARAGRAPH}" * 200}</div><p>The end.'
    assert main_text(page).split("\n\n") == [
        BLOCKS[0],
        "Short.",
        *[LONG_PARAGRAPH] * 200,
        "The end.",
    ]
    page = f"<article>{TITLE}<p>{generate_sentences('f', 100)}<table>{'<tr><td>A cell' * 20_000}"
    assert main_text(page).split("\n\n") == [
        BLOCKS[0],
        generate_sentences("f", 100),
        *["A cell"] * 20_000,
    ]


def test_sections_after_introduction_are_not_treated_as_comments():
    section = f'<div class="part"><h2>A heading</h2><p>{LONG_PARAGRAPH}<ul><li>An item</ul></div>'
    page = f'<div class="story">{TITLE}<p>{LONG_PARAGRAPH}<p>{LONG_PARAGRAPH}{section * 3}</div>'
    sections = ["A heading", LONG_PARAGRAPH, "An item"] * 3
    assert main_text(page).split("\n\n") == [
        BLOCKS[0],
        LONG_PARAGRAPH,
        LONG_PARAGRAPH,
        *sections,
    ]


LONG_BODIES = {
    "two minor headings": ([("h4", "A heading")] + [("p", LONG_PARAGRAPH)] * 100) * 2,
    "a heading per paragraph": [("h5", "A heading"), ("p", LONG_PARAGRAPH)] * 200,
    "two bare labels": ([("b", "A label")] + [("p", LONG_PARAGRAPH)] * 100) * 2,
    "some open paragraphs": [("p", LONG_PARAGRAPH[:-1]), ("p", LONG_PARAGRAPH)] * 100,
    "only open paragraphs": [("p", LONG_PARAGRAPH[:-1])] * 200,
}


@pytest.mark.parametrize("wrapper", ["article", "div"])
@pytest.mark.parametrize("body", LONG_BODIES)
def test_keeps_lead_and_long_body(wrapper, body):
    lead = [generate_sentences("d", 1), generate_sentences("e", 2)]
    parts = LONG_BODIES[body]
    page = f'<{wrapper}>{TITLE}<div class="lead"><p>{lead[0]}<p>{lead[1]}</div><div class="body">'
    page += "".join(f"<{tag}>{text}</{tag}>" for tag, text in parts)
    page += f'</div><div class="c">{f"<div><b>nobody</b><p>{LONG_PARAGRAPH}</div>" * 90}</div>'
    assert main_text(page).split("\n\n") == [
        BLOCKS[0],
        *lead,
        *(text for _, text in parts),
    ]


@pytest.mark.parametrize(
    "part",
    [
        '<h2 id="related-work">{}</h2><p>{}',
        '<h2 class="section-header">{}</h2><p>{}',
        '<h2><span id="Social_impact">{}</span></h2><p>{}',
        '<h2><a class="header" href="#binary-search">{}</a></h2><p>{}',
        '<section id="binary-search"><h2>{}</h2><p>{}</section>',
        '<table><tr class="header"><th>{}<tr class="odd"><td>{}</table>',
    ],
)
def test_keeps_article_content_with_boilerplate_like_attributes(part):
    comments = f'<section id="reader-comments"><p>{LONG_PARAGRAPH}</section>'
    page = f"<article>{TITLE}{BODY}{part.format('A topic', LONG_PARAGRAPH)}{comments}</article>"
    assert main_text(page).split("\n\n") == [*BLOCKS, "A topic", LONG_PARAGRAPH]


def test_tag_and_category_classes_do_not_mark_post_as_boilerplate():
    page = f'<nav>{MENU}</nav><div class="post tag-social category-advertising">{BODY}</div>'
    assert main_text(page).split("\n\n") == BLOCKS[1:]


def test_prefers_short_article_over_long_boilerplate():
    page = f'<div class="ad">{LONG_PARAGRAPH}</div><article><h1>A</h1><p>B.</article><footer>{LONG_PARAGRAPH}</footer>'
    assert main_text(page) == "A\n\nB."


def test_normalizes_entities_whitespace_and_inline_markup():
    page = "<p> A&amp;B &lt;p&gt;\n\t<i>it</i>alic<br>&#x1F600;&nbsp;&eacute; &amp;amp; 1 < 2 </p>"
    assert main_text(page) == "A&B <p> italic \U0001f600 é &amp; 1 < 2"


def test_keeps_tied_tag_paths_and_duplicate_paragraphs():
    page = '<div class="a">{0}{0}</div><div class="b">{0}{0}'.format("<p>Same text.")
    assert main_text(page).split("\n\n") == ["Same text."] * 4


def test_does_not_truncate_long_or_deeply_nested_pages():
    assert main_text(f"<p>{LONG_PARAGRAPH}" * 3_000) == "\n\n".join(
        [LONG_PARAGRAPH] * 3_000
    )
    assert main_text("<div><span>" * 20_000 + "<h1>Deep.</h1>") == "Deep."


FRAGMENTS = "<p> </p> <h1> <article> </article> <main> <nav> <td> <tr> <li> <head> </body> <script>"
FRAGMENTS += ' <![ <!-- --> <? &# &#x110000; < > " <a/href> </a> <br/> <div/class> <p/hidden> text.'


@settings(deadline=None, database=None, derandomize=True, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS.split()), max_size=14).map("".join))
def test_handles_malformed_markup(page):
    text = main_text(page)
    assert text == text.strip() and "\n\n\n" not in text


def test_handles_null_and_duplicate_rows_and_column_collisions(spark):
    rows = [(1, "u", "<p>A.")] * 2 + [
        (None, None, None),
        (2, "u", ""),
        (3, "u", f"<nav>{MENU}"),
    ]
    pages_df = with_clashing_columns(table(spark, SCHEMAS["pages"], rows))
    extracted_df = extract_main_text(pages_df.withColumn("text", pages_df.url))
    expected = {(1, "A."): 2, (None, ""): 1, (2, ""): 1, (3, ""): 1}
    assert count_row_occurrences(extracted_df, "page_id", "text") == expected
    assert_keeps_other_columns(extracted_df)
