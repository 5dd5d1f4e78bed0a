"""Extract the main text of web pages using tag-path ratios.

See Wu et al., "Web News Extraction via Path Ratios" (2013). Text length and punctuation counts are summed
per root-to-leaf tag path and combined with their per-node ratios into one score. Headings, lists and
short paragraphs score low in isolation, so each score is smoothed with that of the article's path,
weighted by proximity in the DOM tree and in document order. Nodes that meet a threshold are extracted.
"""

import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from sprintloom.llm.batches import lengths_to_offsets, iter_text_chunks
from sprintloom.llm.frames import make_batch_udf, text_or_empty
from sprintloom.llm.html_blocks import HEADING_TAGS, TextBlock, Element, Page

DEFAULT_SCORE_THRESHOLD = 0.45

# A node's smoothed score is the mean of its own score, relative to the article's, and its proximity to the article.
# Nodes inside the article always pass, adjacent nodes pass if they score well, and distant nodes never pass.
_ADJACENT_SCORE = 0.55
_MAX_OWN_SCORE = 0.8
# Maximum distance, in blocks, from the main heading to the article.
_MAX_TITLE_DISTANCE = 3

# Tags, and tokens in class, id and role attributes, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_BOILERPLATE_NAMES = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs byline comment
    commentlist comments complementary consent contentinfo cookie cookies copyright discussion disqus footer gdpr
    header login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
    recommended related replies reply respond search share sharing sidebar signup social sponsor sponsored
    subscribe toolbar topbar widget""".split()
)
_CONTAINER_TAGS = frozenset("article body center div main section td".split())
_FIGURE_TAGS = frozenset("blockquote pre td th".split())
_PUNCTUATION_PATTERN = re.compile("[.,;:!?…。，、；：！？،؛؟।]")


def extract_main_text(
    pages: DataFrame,
    html_column: str = "html",
    threshold: float = DEFAULT_SCORE_THRESHOLD,
) -> DataFrame:
    """Add `text`, the article's blocks in document order separated by blank lines, and its length `n_chars`.

    Character references are decoded, and whitespace within a block is collapsed to single spaces. Pages
    are parsed in full regardless of length or nesting depth. A page that is null, empty or has no article
    yields an empty string. If two tag paths tie, the first is chosen as the article. Rows are processed
    independently, including duplicates, so no shuffle is required. Empty input produces no rows.
    """

    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_text_chunks(batches):
            yield pa.array(
                [extract_page_text(markup, threshold) for markup in chunk.to_pylist()],
                pa.string(),
            )

    extracted = pages.withColumn(
        "text", make_batch_udf(extract, "string")(text_or_empty(html_column))
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def extract_page_text(markup: str, threshold: float = DEFAULT_SCORE_THRESHOLD) -> str:
    """Extract the main text of a single HTML page."""
    page = Page(markup)
    blocks = page.blocks
    boilerplate = _find_boilerplate_elements(page)
    nodes_by_path = defaultdict(list)
    for position, block in enumerate(blocks):
        if block.element not in boilerplate:
            nodes_by_path[block.element.path].append(position)
    titles = sorted(
        position
        for nodes in nodes_by_path.values()
        for position in nodes
        if blocks[position].element.tag == "h1"
    )
    scores = {
        path: _score_tag_path([blocks[position] for position in nodes])
        for path, nodes in nodes_by_path.items()
    }
    if not any(scores.values()):
        return ""
    best_path = max(
        nodes_by_path,
        key=lambda path: scores[path]
        * _compute_title_bonus(nodes_by_path[path], titles, blocks),
    )
    article = _ArticleRegion(page, nodes_by_path[best_path], titles)

    content_nodes = {article.start}
    for path, nodes in nodes_by_path.items():
        groups = _group_by_container(blocks, nodes) if scores[path] else {}
        for group in groups.values():
            own_score = (
                _score_tag_path([blocks[position] for position in group])
                / scores[best_path]
                / len(groups) ** 0.5
            )
            smoothed = (
                (min(own_score, _MAX_OWN_SCORE) + article.nearness(position, group)) / 2
                for position in group
            )
            content_nodes.update(
                position
                for position, score in zip(group, smoothed)
                if score >= threshold
            )
    return "\n\n".join(blocks[position].text for position in sorted(content_nodes))


class _ArticleRegion:
    """The element enclosing the best path's high-scoring nodes, and the span from the title to the last of them."""

    def __init__(self, page: Page, nodes: list[int], titles: list[int]):
        self._blocks = page.blocks
        self._element, core_nodes = _find_article_element(
            page.blocks, nodes, page.elements[0]
        )
        self._paragraph = page.blocks[core_nodes[0]].element
        self._end = core_nodes[-1]
        self._inserts = _find_off_path_elements(page.elements, self._paragraph)
        min_title_position = (
            self._element.first if self._element.parent else core_nodes[0]
        ) - _MAX_TITLE_DISTANCE
        self.start = max(
            (title for title in titles if min_title_position <= title <= core_nodes[0]),
            default=core_nodes[0],
        )

    def nearness(self, position: int, group: list[int]) -> float:
        """Score a node's proximity to the article. `group` holds the nodes with the same tag path and container."""
        element = self._blocks[position].element
        article = self._element
        in_span = self.start <= position <= self._end
        if article.first <= position < article.stop if article.parent else in_span:
            is_figure = (
                element.tag in _FIGURE_TAGS
                or in_span
                and element.tag not in ("div", "p")
            )
            return (
                _ADJACENT_SCORE if element in self._inserts and not is_figure else 1.0
            )
        container = _get_container(element)
        is_sibling = (
            element.shape == self._paragraph.shape
            and container.parent is article.parent
        )
        is_continuation = (
            is_sibling
            and len(group) > 1
            and article.stop <= container.first == group[0]
        )
        return _ADJACENT_SCORE if in_span or is_continuation else 0.0


def _score_tag_path(blocks: list[TextBlock]) -> float:
    """Return the geometric mean of text length and punctuation, each per container and per node; 0 for link lists."""
    link_chars = sum(block.link_chars for block in blocks)
    text_chars = sum(len(block.text) for block in blocks) - link_chars
    if text_chars < link_chars:
        return 0.0
    n_punctuation = sum(
        len(_PUNCTUATION_PATTERN.findall(block.text)) for block in blocks
    )
    # Comments and teasers repeat one path across many containers, whereas article paragraphs share few parents.
    container_penalty = len({_get_container(block.element) for block in blocks}) ** 0.5
    return (
        text_chars
        / container_penalty
        * text_chars
        / len(blocks)
        * (1 + n_punctuation / container_penalty)
        * (1 + n_punctuation / len(blocks))
    ) ** 0.25


def _compute_title_bonus(
    nodes: list[int], titles: list[int], blocks: list[TextBlock]
) -> float:
    """Return a score multiplier favoring paths that start soon after the main heading, as articles do but comments don't."""
    follows_title = any(
        0 < nodes[0] - title <= _MAX_TITLE_DISTANCE for title in titles[:3]
    )
    return (
        2.0
        if follows_title and blocks[nodes[0]].element.tag not in HEADING_TAGS
        else 1.0
    )


def _get_container(element: Element) -> Element:
    return element if element.tag in _CONTAINER_TAGS else element.parent


def _group_by_container(
    blocks: list[TextBlock], nodes: list[int]
) -> dict[Element, list[int]]:
    groups = defaultdict(list)
    for position in nodes:
        groups[_get_container(blocks[position].element)].append(position)
    return groups


def _find_article_element(
    blocks: list[TextBlock], nodes: list[int], root: Element
) -> tuple[Element, list[int]]:
    """Return the element enclosing the best path's high-scoring nodes (or its `article` ancestor) and those nodes."""
    groups = _group_by_container(blocks, nodes)
    scores = {
        container: _score_tag_path([blocks[position] for position in group])
        for container, group in groups.items()
    }
    enclosing = max(scores, key=scores.get)
    core_nodes = sorted(
        position
        for container in groups
        if scores[container] >= scores[enclosing] / 2
        for position in groups[container]
    )
    while enclosing.first > core_nodes[0] or enclosing.stop <= core_nodes[-1]:
        enclosing = enclosing.parent
    ancestor = enclosing
    while ancestor is not root and ancestor.tag != "article":
        ancestor = ancestor.parent
    return enclosing if ancestor is root else ancestor, core_nodes


def _find_off_path_elements(
    elements: list[Element], paragraph: Element
) -> set[Element]:
    """Return the `div` and `article` elements off the tag path to the article's paragraphs, and their descendants."""
    ancestor_paths = set()
    while paragraph:
        ancestor_paths.add(paragraph.path)
        paragraph = paragraph.parent
    off_path = set()
    for element in elements:
        if (
            element.parent in off_path
            or element.tag in ("article", "div")
            and element.path not in ancestor_paths
        ):
            off_path.add(element)
    return off_path


def _find_boilerplate_elements(page: Page) -> set[Element]:
    """Return the elements marked as boilerplate by their tag or names, and their descendants.

    A boilerplate name alone does not exclude an element that wraps the main heading and most of the
    text. Headings in an article's header are preserved.
    """
    char_offsets = lengths_to_offsets(
        [len(block.text) - block.link_chars for block in page.blocks]
    ).tolist()
    title_offsets = lengths_to_offsets(
        [block.element.tag == "h1" for block in page.blocks]
    ).tolist()
    boilerplate = set()
    in_article = set()
    article_headers = set()
    for element in page.elements[1:]:
        has_boilerplate_hint = (
            element.tag == "form" or not _BOILERPLATE_NAMES.isdisjoint(element.names)
        )
        has_most_text = (
            2 * (char_offsets[element.stop] - char_offsets[element.first])
            > char_offsets[-1]
        )
        has_title = title_offsets[element.stop] > title_offsets[element.first]
        wraps_page = (
            element.tag == "main"
            or has_title
            and (has_most_text or element.tag == "article")
        )
        if element.tag in ("article", "main") or element.parent in in_article:
            in_article.add(element)
        if element.parent in boilerplate:
            if element.parent not in article_headers or element.tag not in HEADING_TAGS:
                boilerplate.add(element)
        elif (
            element.tag in _BOILERPLATE_TAGS or has_boilerplate_hint and not wraps_page
        ):
            boilerplate.add(element)
            if element in in_article and "header" in {element.tag, *element.names}:
                article_headers.add(element)
    return boilerplate
