"""Parse a batch of web pages into block-level DOM trees and compute node features. Runs on executors.

Nodes are the block elements, with the text runs between them as leaves. Inline markup is merged into its
run, unless it sits between blocks and is marked as boilerplate, such as an advert. Content that a browser doesn't
render as prose (scripts, styles, form controls, hidden elements) is skipped. One `<br>` becomes a space, and two
in a row end the run.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np

# Block-level tags grouped by structural role.
TAG_CATEGORIES = {
    "text": "",
    "container": "div section article main nav header footer aside form fieldset center details dialog menu address",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6 hgroup summary legend",
    "paragraph": "p blockquote pre",
    "list": "ul ol dl table thead tbody tfoot tr",
    "item": "li dt dd td th caption",
    "figure": "figure figcaption",
}
# Keywords that commonly identify each page region in tag names and in id, class and role attributes.
HINT_KEYWORDS = {
    "article": "article post entry story articlebody prose",
    "content": "main content",
    "header": "header masthead topbar",
    "navigation": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar toc skip",
    "footer": "footer foot contentinfo copyright colophon legal",
    "sidebar": "aside sidebar side widget complementary related recommended popular trending teaser",
    "notice": "cookie cookies consent gdpr notice alert modal popup dialog overlay paywall disclaimer",
    "advert": "ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo promotion banner",
    "form": "form search newsletter subscribe signup login",
    "comments": "comment comments reply replies respond discussion disqus",
    "sharing": "share sharing social tags byline meta",
}

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "script style title noscript template iframe object svg canvas video audio".split()
)
_FORM_CONTROL_TAGS = frozenset("input button select textarea".split())
_TAG_GROUP_INDEX = {
    tag: category
    for category, tags in enumerate(TAG_CATEGORIES.values())
    for tag in tags.split()
}
_REGION_BIT_BY_KEYWORD = {
    word: 1 << bit
    for bit, words in enumerate(HINT_KEYWORDS.values())
    for word in words.split()
}
_TEXT, _CONTAINER, _TITLE, _HEADING = range(4)
_BOILERPLATE_MASK = ~(
    _REGION_BIT_BY_KEYWORD["article"]
    | _REGION_BIT_BY_KEYWORD["content"]
    | _REGION_BIT_BY_KEYWORD["header"]
)

# The open elements that each start tag implicitly closes, in addition to `<p>`.
_CELLS, _DEFINITIONS = ("td", "th"), ("dt", "dd")
_IMPLICITLY_CLOSED_TAGS = {
    "li": ("li",),
    "dt": _DEFINITIONS,
    "dd": _DEFINITIONS,
    "td": _CELLS,
    "th": _CELLS,
    "tr": (*_CELLS, "tr"),
}
_ATTR_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as "has-sidebar" and "tag-legal" describe an element's contents or topic, not its region.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<![a-z])(?:has|with|no|tag|category)[-_A-Z]\S*"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Python's parser fails on unknown marked sections and oversized numeric character references, and takes
# quadratic time on unterminated tags and comments. Appending an empty comment to the page terminates those.
_OVERSIZED_CHARREF_PATTERN = re.compile("&#[0-9]{100,};?")
_PAGE_END_SENTINEL = "<!---->"


@dataclass(frozen=True)
class Forest:
    """The nodes of a batch of pages in document order. The subtree of node `i` is the range `[i, ends[i])`.

    Each page has one root, which is its own parent. Only leaves have `texts`.
    """

    texts: list[str]
    parents: np.ndarray
    ends: np.ndarray
    shapes: np.ndarray
    cues: np.ndarray
    link_chars: np.ndarray
    controls: np.ndarray

    def roots(self) -> np.ndarray:
        """Return the index of each page's root node."""
        return np.flatnonzero(self.parents == np.arange(len(self.parents)))

    def wrappers(self) -> np.ndarray:
        """Return a mask of single-child containers without region hints. These add neither depth nor evidence."""
        has_one_child = np.append(self.ends[1:], -1) == self.ends
        return has_one_child & (self.shapes == _CONTAINER) & (self.cues == 0)

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node and its descendants."""
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.ends, values, len(values) + 1)[:-1])


def parse_pages(pages: Iterable[str | None]) -> Forest:
    """Parse HTML pages, tolerating missing and stray tags as a browser would. Null pages are treated as empty."""
    builder = _ForestBuilder()
    for html in pages:
        builder.add_page(html or "")
    return Forest(builder.texts, *np.array(builder.nodes, np.int64).reshape(-1, 6).T)


def node_features(forest: Forest) -> np.ndarray:
    """Return a matrix with one row per feature and one column per node. Features never depend on other pages."""
    num_nodes = len(forest.texts)
    parents = forest.parents
    roots = forest.roots()
    node_ids = np.arange(num_nodes)
    page_root = np.repeat(roots, forest.ends[roots] - roots)
    region_flags = [forest.cues >> bit & 1 for bit in range(len(HINT_KEYWORDS))]
    is_article, is_content, is_header = region_flags[:3]
    is_boilerplate = forest.cues & _BOILERPLATE_MASK > 0
    is_title = forest.shapes == _TITLE

    own_chars = np.fromiter(map(len, forest.texts), np.int64, num_nodes)
    own_prose = np.maximum(own_chars - forest.link_chars, 0)
    chars = forest.below(own_chars)
    prose = forest.below(own_prose)
    link_density = (chars - prose) / (chars + 1)
    # Some sites wrap the whole page in one form, or give the headline's wrapper a boilerplate name for its other contents.
    is_boilerplate &= (forest.cues != _REGION_BIT_BY_KEYWORD["form"]) | (
        chars < chars[page_root]
    )
    in_boilerplate = forest.above(is_boilerplate & (forest.below(is_title) == 0)) > 0
    content_prose = forest.below(own_prose * ~in_boilerplate)

    # A page's main container is the one with the most non-boilerplate prose in its own paragraphs.
    container = np.where(
        forest.shapes[parents] == _CONTAINER, parents, parents[parents]
    )
    container = np.where(forest.wrappers()[container], parents[container], container)
    container_prose = np.bincount(container, own_prose * ~in_boilerplate, num_nodes)
    is_main_container = (container_prose > 0) & (
        container_prose
        == np.repeat(
            np.maximum.reduceat(container_prose, roots), forest.ends[roots] - roots
        )
    )

    num_siblings = np.bincount(parents, node_ids != parents, num_nodes)[parents]
    has_next = forest.ends < forest.ends[parents]
    next_sibling = np.where(has_next, forest.ends, node_ids)
    prev_sibling = node_ids.copy()
    prev_sibling[next_sibling[has_next]] = node_ids[has_next]
    titles_before = np.cumsum(is_title) - np.cumsum(is_title)[page_root]

    features = [
        forest.shapes == category for category in range(len(TAG_CATEGORIES))
    ] + region_flags
    features += [
        is_boilerplate,
        in_boilerplate,
        forest.above(is_header),
        forest.above(~forest.wrappers()),
        titles_before,
    ]
    for flag in (is_article, is_content, is_main_container, is_title):
        features += [
            forest.above(flag),
            forest.below(flag),
            forest.below(flag)[parents],
            forest.below(flag)[page_root],
        ]
    for metric in (
        chars,
        link_density,
        content_prose / (content_prose[page_root] + 1),
        forest.below(forest.controls),
    ):
        features += [metric, metric[parents]]
    features += [chars / (forest.ends - node_ids), prose / (prose[page_root] + 1)]
    features += [
        (node_ids - page_root) / (forest.ends[page_root] - page_root),
        num_siblings,
        chars * num_siblings / (chars[parents] + 1),
    ]
    for sibling in (prev_sibling, next_sibling):
        features += [
            np.where(sibling == node_ids, -1, metric[sibling])
            for metric in (chars, link_density)
        ]
    return np.array(features, np.float32)


def _region_mask(tag: str, attrs: list[tuple[str, str | None]]) -> int:
    """Return an element's region bitmask, ignoring heading ids and long ARIA labels, which only repeat page text."""
    mask = _REGION_BIT_BY_KEYWORD.get(tag, 0)
    for name, value in attrs:
        is_non_heading_id = name == "id" and _TAG_GROUP_INDEX.get(tag) not in (
            _TITLE,
            _HEADING,
        )
        if value and (
            name in ("class", "role")
            or is_non_heading_id
            or name == "aria-label"
            and value.count(" ") < 2
        ):
            for token in _ATTR_TOKEN_PATTERN.findall(
                _MODIFIER_CLASS_PATTERN.sub("", value)
            ):
                mask |= _REGION_BIT_BY_KEYWORD.get(token.lower(), 0)
    return mask


class _ForestBuilder(HTMLParser):
    """HTML parser that collects `nodes` as lists of values in `Forest` field order."""

    def __init__(self) -> None:
        super().__init__()
        self.texts: list[str] = []
        self.nodes: list[list[int]] = []

    def add_page(self, html: str) -> None:
        self.reset()
        self.run, self.run_links, self.after_break = [], 0, False
        # Stack of open elements: (tag, nearest node's tag, nearest node's index, in_link, is_hidden).
        self.open = [
            ("", "", self._add_node(len(self.nodes), _CONTAINER), False, False)
        ]
        self.open_tags = Counter()
        html = _OVERSIZED_CHARREF_PATTERN.sub("\ufffd", html.removeprefix("\ufeff"))
        self.feed(html.replace("<![", "<!") + _PAGE_END_SENTINEL)
        self.close()
        self._end_run()
        for _, _, node, _, _ in self.open:
            self.nodes[node][1] = len(self.nodes)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _TAG_GROUP_INDEX or "-" in tag
        while (
            is_block
            and not self.open_tags["noscript"]
            and self.open[-1][1] in ("p", *_IMPLICITLY_CLOSED_TAGS.get(tag, ()))
        ):
            self.handle_endtag(self.open[-1][1])
        _, block_tag, node, in_link, is_hidden = self.open[-1]
        self.nodes[node][5] += tag in _FORM_CONTROL_TAGS
        if tag in _VOID_TAGS:
            if tag == "hr" or tag == "br" and self.after_break:
                self._end_run()
            elif tag == "br":
                self.run.append(" ")
                self.after_break = True
            return
        is_hidden = is_hidden or tag in _NON_TEXT_TAGS or tag in _FORM_CONTROL_TAGS
        for name, value in attrs:
            in_link = in_link or name == "href"
            is_hidden = (
                is_hidden
                or name == "hidden"
                or name == "style"
                and bool(_HIDDEN_STYLE_PATTERN.search(value or ""))
            )
        between_blocks = (
            self.nodes[node][2] == _CONTAINER
            and not self.run
            and tag not in ("html", "body")
        )
        region_mask = _region_mask(tag, attrs) if is_block or between_blocks else 0
        if is_block or region_mask & _BOILERPLATE_MASK:
            self._end_run()
            block_tag = tag
            node = self._add_node(
                node, _TAG_GROUP_INDEX.get(tag, _CONTAINER), region_mask
            )
        self.open.append((tag, block_tag, node, in_link, is_hidden))
        self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag and self.open_tags[tag]:
            closed_tag, _, node, _, _ = self.open[-1]
            if node != self.open[-2][2]:
                self._end_run()
                self.nodes[node][1] = len(self.nodes)
            self.open.pop()
            self.open_tags[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        *_, in_link, is_hidden = self.open[-1]
        if not is_hidden and (self.run or not data.isspace()):
            self.run.append(data.removesuffix(_PAGE_END_SENTINEL))
            self.run_links += len(data.strip()) * in_link
            self.after_break = self.after_break and data.isspace()

    def _end_run(self) -> None:
        if self.run:
            if text := " ".join("".join(self.run).split()):
                self._add_node(self.open[-1][2], _TEXT, text=text)
            self.run, self.run_links, self.after_break = [], 0, False

    def _add_node(
        self, parent: int, category: int, region_mask: int = 0, text: str = ""
    ) -> int:
        self.texts.append(text)
        self.nodes.append(
            [parent, len(self.texts), category, region_mask, self.run_links, 0]
        )
        return len(self.nodes) - 1
