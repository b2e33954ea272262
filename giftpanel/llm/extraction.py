"""Extract the main text of web pages by scoring their element trees.

Each paragraph is scored by length and comma count, and the score propagates to its ancestors with decaying weight.
Container scores are penalised by link density, and the top candidate is selected along with qualifying siblings.
Pages are processed independently, so extraction is a single pass with no shuffle.
"""

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftpanel.llm.frames import map_slices
from giftpanel.llm.page_tree import (
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Block,
    Element,
    PageTree,
)

# Fraction of a paragraph's score added to its container and to each successive ancestor.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_CONTENT_FACTOR, _CONTENT_BONUS = 1.5, 5
_SIBLING_SCORE_RATIO = 0.2
_MIN_SENTENCE_CHARS = 80
_PROSE_LINK_DENSITY = 0.33
_MENU_LINK_DENSITY = 0.75
_PROSE_TAGS = PARAGRAPH_TAGS | {"blockquote", "dl", "figure", "ol", "table", "ul"}
_MENU_TAGS = {"div", "ol", "section", "ul"}


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the main text from each row's ``html``, returning ``page_id``, ``url``, ``text`` and ``n_blocks``.

    The text contains the article's blocks in document order, one per line, with character references decoded and
    whitespace collapsed. A single ``<br>`` becomes a space and two in a row end a block. Null or empty HTML and
    boilerplate-only pages yield an empty string. IDs and URLs pass through unchanged, including nulls and duplicates.
    Empty input yields an empty result.
    """

    def extract_batch(batch: pa.RecordBatch) -> dict:
        blocks = [extract_main_blocks(html or "") for html in batch["html"].to_pylist()]
        return {"page_id": batch["page_id"], "url": batch["url"], "blocks": blocks}

    schema = "page_id long, url string, blocks array<string>"
    blocks_df = map_slices(
        pages.select("page_id", "url", "html"), extract_batch, schema, text="html"
    )
    return blocks_df.withColumns(
        {"text": F.array_join("blocks", "\n"), "n_blocks": F.size("blocks")}
    ).drop("blocks")


def extract_main_blocks(html: str) -> list[str]:
    """Return the text blocks of a page's main article.

    If the first pass finds no body text, the article may be inside a container with a boilerplate-like name, so the
    page is parsed again with relaxed boilerplate detection.
    """
    blocks = _select_article_blocks(PageTree(html))
    if not any(map(_is_body_text, blocks)):
        blocks = _select_article_blocks(PageTree(html, trust_content=True)) or blocks
    return [block.text for block in blocks]


def _is_body_text(block: Block) -> bool:
    return block.element.tag not in HEADING_TAGS and (
        block.element.in_content or len(block.text) >= _MIN_SENTENCE_CHARS
    )


def _select_article_blocks(page: PageTree) -> list[Block]:
    link_densities = _compute_link_densities(page)
    scores = {
        element: (
            score * _CONTENT_FACTOR + _CONTENT_BONUS if element.is_content else score
        )
        * (1 - link_densities[element])
        for element, score in _score_elements(page.blocks).items()
    }
    if not any(scores.values()):
        return []
    children: dict[Element | None, list[Element]] = {}
    for element in link_densities:
        children.setdefault(element.parent, []).append(element)
    # A single-child wrapper inherits its child's content flag and, if higher, its score.
    for element in link_densities:
        if element.parent and len(children[element.parent]) == 1:
            scores[element.parent] = max(
                scores.get(element.parent, 0), scores.get(element, 0)
            )
            element.parent.is_content |= element.is_content

    best = _expand_to_article(
        max(reversed(link_densities), key=lambda element: scores.get(element, 0))
    )
    selected = {
        sibling
        for sibling in children[best.parent]
        if _should_include_sibling(sibling, best, scores, link_densities[sibling])
    }
    for element in reversed(link_densities):
        is_menu = (
            element.tag in _MENU_TAGS and link_densities[element] > _MENU_LINK_DENSITY
        )
        if element.parent in selected and not is_menu:
            selected.add(element)
    if selected and not any(element.tag == "h1" for element in selected):
        selected.update(
            title
            for title in children[best.parent]
            if title.tag == "h1" and not link_densities[title]
        )
    return [block for block in page.blocks if block.element in selected]


def _score_elements(blocks: list[Block]) -> Counter[Element]:
    scores: Counter[Element] = Counter()
    for block in blocks:
        n_commas = (
            block.text.count(",") + block.text.count("，") + block.text.count("،")
        )
        block_score = (
            min(len(block.text) / 25, 1) + min(len(block.text) / 100, 3) + n_commas
        )
        container = (
            block.element.parent
            if block.element.tag in PARAGRAPH_TAGS
            else block.element
        )
        for weight in _ANCESTOR_WEIGHTS:
            scores[container] += block_score * weight
            if not (container := container.parent):
                break
    return scores


def _compute_link_densities(page: PageTree) -> dict[Element, float]:
    """Return the fraction of text inside links for each element with text, ordered children before parents."""
    chars, link_chars = Counter(), Counter()
    for block in page.blocks:
        chars[block.element] += len(block.text)
        link_chars[block.element] += block.link_chars
    link_densities = {}
    for element in reversed(page.elements):
        if element in chars:
            link_densities[element] = link_chars[element] / chars[element]
            chars[element.parent] += chars[element]
            link_chars[element.parent] += link_chars[element]
    return link_densities


def _expand_to_article(candidate: Element) -> Element:
    """Return the enclosing ``<article>``, if any, since the candidate may be just one of its sections, lists or quotes."""
    ancestor = candidate
    while ancestor and ancestor.tag != "article":
        ancestor = ancestor.parent
    return ancestor or candidate


def _should_include_sibling(
    sibling: Element, best: Element, scores: dict[Element, float], link_density: float
) -> bool:
    """Return whether a sibling belongs to the article. To qualify by score, it must be marked as content if ``best`` is."""
    if sibling is best:
        return link_density <= _MENU_LINK_DENSITY or best.is_content
    if link_density > _PROSE_LINK_DENSITY:
        return False
    if sibling.tag in _PROSE_TAGS:
        return best.tag not in ("article", "main")
    if sibling.tag == best.tag and (
        best.tag == "section" or "" != best.attributes == sibling.attributes
    ):
        return True
    return sibling.is_content >= best.is_content and scores.get(
        sibling, 0
    ) >= _SIBLING_SCORE_RATIO * scores.get(best, 0)
