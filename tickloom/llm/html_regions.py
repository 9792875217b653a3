"""Markup heuristics for separating a page's main content from boilerplate."""

import re
from collections import Counter, defaultdict
from itertools import accumulate, takewhile

from tickloom.llm.html_blocks import HEADINGS, PUNCTUATION, Block, Element, Page

ARTICLE_TAGS = ("article", "main")

# Comment section headings in English, German, French and Spanish.
_COMMENTS_HEADING = re.compile(
    r"(\d+ |reader )?(comments?|replies|kommentare?|commentaires?|comentarios?)( ?\(\d+\)|:)?"
    r"|leave a (comment|reply)",
    re.IGNORECASE,
)
# Structural tags within an article whose text need not be a full sentence.
_SECTION_TAGS = frozenset("h2 h3 h4 h5 h6 li dt dd td th pre figcaption".split())
# Minimum fraction of the text an ancestor of the title needs to count as the article container.
_MIN_SCOPE_SHARE = 0.2


def find_candidate_blocks(page: Page) -> tuple[list[Block], Block | None]:
    """Return the candidate content blocks based on markup, and the title block if there is one."""
    headlines = [block for block in page.blocks if block.element.tag == "h1"]
    articles = _find_enclosing_articles(page)
    title = next((block for block in headlines if articles[block.element]), None)
    boilerplate = _find_boilerplate(
        page, _find_article_wrappers(page, title and articles[title.element], headlines)
    )
    title = title or next(
        (block for block in headlines if block.element not in boilerplate), None
    )

    candidate_mask = [
        block is title or block.element not in boilerplate for block in page.blocks
    ]
    _exclude_comments(
        page.blocks, candidate_mask, page.blocks.index(title) if title else 0
    )
    lengths = (
        len(block.text)
        * (1 - block.link_share)
        * (is_candidate and block.element.tag not in HEADINGS)
        for block, is_candidate in zip(page.blocks, candidate_mask)
    )
    prefix_sums = [0, *accumulate(lengths)]

    def has_enough_text(element: Element) -> bool:
        return (
            prefix_sums[element.end] - prefix_sums[element.first]
            >= _MIN_SCOPE_SHARE * prefix_sums[-1]
        )

    if title:
        scope = articles[title.element] or next(
            filter(has_enough_text, title.element.lineage())
        )
    else:
        containers = [
            e for e in page.elements if e.tag in ARTICLE_TAGS and e not in boilerplate
        ]
        non_empty = [
            element
            for element in containers
            if prefix_sums[element.end] > prefix_sums[element.first]
        ]
        has_single_article = non_empty and all(
            element.end <= non_empty[0].end for element in non_empty
        )
        scope = non_empty[0] if has_single_article else page.elements[0]
    block_idx = range(scope.first, scope.end)
    return [page.blocks[i] for i in block_idx if candidate_mask[i]], title


def find_opening_flow(blocks: list[Block]) -> int | None:
    """Return the first text flow to reach two paragraphs (the article body or lead), if any."""
    paragraph_counts = Counter()
    for block in blocks:
        paragraph_counts[block.element.flow] += _is_paragraph(block)
        if paragraph_counts[block.element.flow] > 1:
            return block.element.flow
    return None


def _exclude_comments(
    blocks: list[Block], candidate_mask: list[bool], start: int
) -> None:
    """Clear ``candidate_mask`` for reader comments that no tag or class identifies.

    Comments are only detected after the opening text flow ends. They either follow a comment
    section heading or form a list of similar entries that each have a byline.
    """
    candidate_idx = [i for i in range(start, len(blocks)) if candidate_mask[i]]
    article_flow = find_opening_flow([blocks[i] for i in candidate_idx])
    trailing_idx = list(
        takewhile(
            lambda i: blocks[i].element.flow != article_flow, reversed(candidate_idx)
        )
    )
    if article_flow is None or not trailing_idx:
        return

    byline_flows = _find_flows_with_bylines([blocks[i] for i in trailing_idx])
    last_article_idx = candidate_idx[-len(trailing_idx) - 1]
    heading_idx = (
        i
        for i in (*trailing_idx, last_article_idx)
        if _COMMENTS_HEADING.fullmatch(blocks[i].text)
    )
    comments_start = min(heading_idx, default=len(blocks))
    for i in (*trailing_idx, last_article_idx):
        candidate_mask[i] = (
            i < comments_start and blocks[i].element.flow not in byline_flows
        )


def _find_flows_with_bylines(blocks: list[Block]) -> set[int]:
    """Return the flows with roughly one label, such as an author name, per paragraph."""
    paragraph_counts = Counter()
    labels_by_flow = defaultdict(set)
    for block in blocks:
        element = block.element
        if _is_paragraph(block):
            paragraph_counts[element.flow] += 1
        elif element.tag not in _SECTION_TAGS:
            # Sibling paragraphs form one text, so count those without closing punctuation only once.
            labels_by_flow[element.flow].add(
                element.parent if element.tag == "p" else block
            )
    label_counts = {
        flow: len(labels) for flow, labels in labels_by_flow.items() if len(labels) > 1
    }
    return {
        flow
        for flow, count in label_counts.items()
        if count / 2 <= paragraph_counts[flow] <= 2 * count
    }


def _is_paragraph(block: Block) -> bool:
    is_prose = block.element.tag not in HEADINGS and block.link_share < 0.5
    return is_prose and bool(PUNCTUATION.search(block.text[-5:]))


def _find_enclosing_articles(page: Page) -> dict[Element | None, Element | None]:
    """Map each element to its closest ``article`` or ``main`` ancestor, including itself."""
    articles = {None: None}
    for element in page.elements:
        articles[element] = (
            element if element.tag in ARTICLE_TAGS else articles[element.parent]
        )
    return articles


def _find_article_wrappers(
    page: Page, article: Element | None, headlines: list[Block]
) -> set[Element]:
    """Return the elements that wrap the article, which are exempt from boilerplate detection.

    These are an ``article`` or ``main`` element and its ancestors or, as a fallback, the elements
    that contain the last headline and most of the text.
    """
    article = article or next(
        (element for element in page.elements if element.tag == "main"), None
    )
    if article:
        return set(article.lineage())
    prefix_sums = [
        0,
        *accumulate(len(b.text) * (b.element.tag not in HEADINGS) for b in page.blocks),
    ]
    ancestors = headlines[-1].element.lineage() if headlines else []
    return {
        e
        for e in ancestors
        if prefix_sums[e.end] - prefix_sums[e.first] > prefix_sums[-1] / 2
    }


def _find_boilerplate(page: Page, wrappers: set[Element]) -> set[Element]:
    """Return the elements marked as boilerplate and all their descendants."""
    boilerplate = set()
    for element in page.elements:
        is_exempt = element in wrappers or element.tag in ("html", "body")
        if element.parent in boilerplate or (element.is_furniture and not is_exempt):
            boilerplate.add(element)
    return boilerplate
