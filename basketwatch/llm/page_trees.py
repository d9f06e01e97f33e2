"""Parse HTML pages into trees of block elements with text leaves, and compute per-node features."""

import html
import re
from collections import Counter
from collections.abc import Iterable
from functools import cache
from typing import NamedTuple

import numpy as np

from basketwatch.extraction.markup import ATTRIBUTE_PATTERN, MARKUP_PATTERN, VOID_TAGS
from basketwatch.operators.tasks import pickle_module_by_value

pickle_module_by_value(__name__)

# Standard HTML elements, grouped by their role in text extraction.
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
PARAGRAPHS = HEADINGS | {"p", "pre", "blockquote"}
BLOCKS = PARAGRAPHS | set(
    """address article aside body caption center dd details dialog div dl dt fieldset figcaption figure footer form
    header hgroup hr html legend li main menu nav ol section summary table tbody td tfoot th thead tr ul""".split()
)
BOILERPLATE_TAGS = {
    "aside",
    "button",
    "dialog",
    "footer",
    "form",
    "header",
    "label",
    "menu",
    "nav",
}
NON_TEXT_TAGS = {
    "audio",
    "canvas",
    "datalist",
    "object",
    "select",
    "svg",
    "template",
    "video",
}
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.ASCII | re.IGNORECASE)
    for tag in (
        "iframe",
        "noembed",
        "noframes",
        "noscript",
        "script",
        "style",
        "textarea",
        "title",
    )
}
# Open elements that each start tag implicitly closes, provided only paragraphs are nested in between.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in class, id or role attributes that commonly indicate boilerplate or main content.
BOILERPLATE_KEYWORDS = set(
    """ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog discussion disqus foot footer gdpr header login
    masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended related
    replies reply respond search share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar
    widget""".split()
)
CONTENT_KEYWORDS = {"article", "content", "entry", "main", "post", "story"}
NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
OVERLONG_CHAR_REF_PATTERN = re.compile("&#[0-9]{100,};?")

PLAIN, TEXT, PARAGRAPH, TITLE, FURNITURE, NAMED_CONTENT, MAIN, ARTICLE = range(8)

FEATURES = (
    "constant",
    "in_furniture",
    "in_article",
    "beside_article",
    "in_named_content",
    "in_densest",
    "is_headline",
    "is_paragraph",
    "length",
    "link_share",
)


class _Tag(NamedTuple):
    kind: int
    is_node: bool
    hidden: bool


class _OpenElement(NamedTuple):
    name: str
    node: int
    hidden: bool
    block: int


class DomForest:
    """DOM trees of multiple pages, stored in flat arrays. Parents precede their children, and roots have parent -1."""

    def __init__(self, pages: Iterable[str]):
        self._nodes = []
        self.texts = []
        self._read_tag = cache(_read_tag)
        roots = []
        for page in pages:
            roots.append(len(self._nodes))
            self._read_page(OVERLONG_CHAR_REF_PATTERN.sub("�", page))
        self.parent, depth, self.kind, self._chars, self._link_chars = (
            np.array(self._nodes).reshape(-1, 5).T
        )
        self.roots = np.array(roots)
        self.page = np.cumsum(self.parent < 0) - 1
        by_depth = np.argsort(depth, kind="stable")
        self.levels = np.split(by_depth, np.flatnonzero(np.diff(depth[by_depth])) + 1)[
            1:
        ]

    def page_texts(self, mask: np.ndarray) -> list[str]:
        """Concatenate the text nodes selected by ``mask`` for each page, collapsing whitespace to single spaces."""
        fragments = [[] for _ in self.roots]
        leaves = np.flatnonzero(mask & (self.kind == TEXT))
        for leaf, page in zip(leaves.tolist(), self.page[leaves].tolist()):
            fragments[page].append(self.texts[leaf])
        return [" ".join("".join(page).split()) for page in fragments]

    def features(self, blind: bool = False) -> np.ndarray:
        """Return a matrix with one column per ``FEATURES`` entry. ``blind`` ignores role hints in tags and classes."""
        kind = (
            np.where(self.kind >= FURNITURE, PLAIN, self.kind) if blind else self.kind
        )
        non_link_chars = self._chars - self._link_chars
        total_chars = self._below(self._chars)
        prose_chars = self._below(non_link_chars)
        has_title = self._below(kind == TITLE) > 0
        in_boilerplate = self._furniture(kind, has_title, prose_chars)
        content_chars = self._below(non_link_chars * ~in_boilerplate)
        in_article = self._article(
            np.where(in_boilerplate, PLAIN, kind), has_title, content_chars
        )
        no_article = self._page_maximum(in_article) == 0

        in_densest = self._within(self._densest(kind, non_link_chars * ~in_boilerplate))
        heuristics = (
            self._within(
                (kind == NAMED_CONTENT)
                & (2 * content_chars >= content_chars[self.roots][self.page])
            ),
            in_densest,
            self._within(kind == TITLE)
            & (self._below(self._leading_into(in_densest, in_boilerplate)) > 0),
            self._within(kind == PARAGRAPH),
            np.log1p(np.minimum(total_chars, 1_000)) / 4 - 1,
            1 - prose_chars / total_chars.clip(1),
        )
        base_features = (
            np.ones(len(kind)),
            in_boilerplate,
            in_article,
            ~in_article & ~no_article,
        )
        return (
            np.column_stack([*base_features, *(col * no_article for col in heuristics)])
            * (total_chars > 0)[:, None]
        )

    def _furniture(
        self, kind: np.ndarray, has_title: np.ndarray, prose_chars: np.ndarray
    ) -> np.ndarray:
        """Flag nodes inside boilerplate elements.

        An element that wraps the title and most of the text, or the only article, is exempt whatever its tag or class.
        """
        candidates = (kind == FURNITURE) & ~(
            has_title & (2 * prose_chars > prose_chars[self.roots][self.page])
        )
        titled_article = (kind >= MAIN) & has_title
        has_other_article = self._page_maximum(
            titled_article & ~self._within(candidates)
        )
        return self._within(
            candidates & (has_other_article | (self._below(titled_article) == 0))
        )

    def _article(
        self, kind: np.ndarray, has_title: np.ndarray, prose_chars: np.ndarray
    ) -> np.ndarray:
        """Flag nodes inside an ``article``, falling back to ``main``. Teaser articles are filtered out by size."""
        candidates = kind >= MAIN
        candidates &= has_title | (
            4 * prose_chars >= self._page_maximum(prose_chars * candidates)
        )
        candidates &= kind == self._page_maximum(kind * candidates)
        is_primary = has_title & (
            prose_chars == self._page_maximum(prose_chars * (candidates & has_title))
        )
        return self._within(
            candidates
            & (
                is_primary
                | (4 * prose_chars >= self._page_maximum(prose_chars * candidates))
            )
        )

    def _leading_into(
        self, in_body: np.ndarray, in_boilerplate: np.ndarray
    ) -> np.ndarray:
        """Flag text nodes that precede body text, with at most one other (such as a byline) in between."""
        leaves = np.flatnonzero((self.kind == TEXT) & ~in_boilerplate)
        precedes_body = np.zeros(len(in_body), dtype=bool)
        for gap in (1, 2):
            precedes_body[leaves[:-gap]] |= in_body[leaves[gap:]] & (
                self.page[leaves[gap:]] == self.page[leaves[:-gap]]
            )
        return precedes_body

    def _densest(self, kind: np.ndarray, prose_chars: np.ndarray) -> np.ndarray:
        """Score containers by the prose they directly contain, and flag those with at least half the page maximum."""
        leaves = np.flatnonzero(kind == TEXT)
        parents = self.parent[leaves]
        is_only_leaf = self._below(kind == TEXT)[parents] == 1
        in_paragraph = np.isin(kind[parents], (PARAGRAPH, TITLE))
        containers = np.where(
            (is_only_leaf | in_paragraph) & (self.parent[parents] >= 0),
            self.parent[parents],
            parents,
        )
        scores = np.bincount(
            containers, prose_chars[leaves] * np.where(in_paragraph, 1, 0.25), len(kind)
        )
        # Scattered notices inflate the score of the page wrapper, which must not displace the real content container.
        candidates = (scores > 0) & (2 * scores >= self._page_maximum(scores))
        return candidates & (
            (self._below(candidates) == 1) | (scores == self._page_maximum(scores))
        )

    def _below(self, values: np.ndarray) -> np.ndarray:
        totals = values.astype(np.int64)
        for level in reversed(self.levels):
            np.add.at(totals, self.parent[level], totals[level])
        return totals

    def _within(self, mask: np.ndarray) -> np.ndarray:
        mask = mask.copy()
        for level in self.levels:
            mask[level] |= mask[self.parent[level]]
        return mask

    def _page_maximum(self, values: np.ndarray) -> np.ndarray:
        return np.maximum.reduceat(values, self.roots)[self.page]

    def _add(self, parent: int, kind: int, text: str = "", link_chars: int = 0) -> int:
        chars = len(text.strip())
        depth = self._nodes[parent][1] + 1 if parent >= 0 else 0
        self._nodes.append((parent, depth, kind, chars, min(link_chars, chars)))
        self.texts.append(text)
        return len(self._nodes) - 1

    def _read_page(self, source: str) -> None:
        """Parse HTML leniently: ignore unmatched end tags, and let blocks implicitly close paragraphs or list items."""
        stack, open_tag_counts = [
            _OpenElement("", self._add(-1, PLAIN), False, 0)
        ], Counter()
        text_buffer, link_chars, position = [], 0, 0

        def flush_text(separator: str) -> None:
            nonlocal text_buffer, link_chars
            text = "".join(text_buffer)
            if text and not text.isspace():
                self._add(stack[-1].node, TEXT, text + separator, link_chars)
                text = ""
            text_buffer, link_chars = [separator or text[:1]], 0

        def pop_to_depth(depth: int) -> None:
            while len(stack) > depth:
                open_tag_counts[stack.pop().name] -= 1

        while position < len(source):
            markup = MARKUP_PATTERN.search(source, position)
            start, end = markup.span() if markup else (len(source), len(source))
            if start > position and not stack[-1].hidden:
                text_buffer.append(html.unescape(source[position:start]))
                link_chars += len(text_buffer[-1]) if open_tag_counts["a"] else 0
            position = end
            if not markup or not markup["tag"]:
                continue

            name = markup["tag"].lower()
            if name in BLOCKS:
                flush_text(" ")
            elif name == "br":
                text_buffer.append(" ")
            if markup["slash"]:
                if open_tag_counts[name]:
                    depth = next(
                        depth
                        for depth in reversed(range(len(stack)))
                        if stack[depth].name == name
                    )
                    if stack[-1].node != stack[depth - 1].node:
                        flush_text(" " if stack[-1].block >= depth else "")
                    pop_to_depth(depth)
                continue

            is_self_closing = markup["end"].endswith("/>") and name not in BLOCKS
            if name in RAW_TEXT_END_PATTERNS and not is_self_closing:
                position = RAW_TEXT_END_PATTERNS[name].search(source, position).end()
                continue
            if name in BLOCKS:
                while (
                    block := stack[stack[-1].block]
                ).name == "p" or block.name in IMPLIED_END_TAGS.get(name, ()):
                    pop_to_depth(block.block)
            if name not in VOID_TAGS and not is_self_closing:
                tag, parent = (
                    self._read_tag(
                        name, markup["attrs"], open_tag_counts["article"] > 0
                    ),
                    stack[-1],
                )
                if tag.is_node and name not in BLOCKS:
                    flush_text("")
                node = self._add(parent.node, tag.kind) if tag.is_node else parent.node
                nearest_block = len(stack) if name in BLOCKS else parent.block
                stack.append(
                    _OpenElement(name, node, tag.hidden or parent.hidden, nearest_block)
                )
                open_tag_counts[name] += 1
        flush_text(" ")


def _read_tag(name: str, written_attrs: str, in_article: bool) -> _Tag:
    attrs = {
        key.lower(): "".join(value)
        for key, *value in ATTRIBUTE_PATTERN.findall(written_attrs)
    }
    words = {
        word.lower()
        for key in ("class", "id", "role")
        for word in NAME_TOKEN_PATTERN.findall(attrs.get(key, ""))
    }
    boilerplate_hints = (words & BOILERPLATE_KEYWORDS) | ({name} & BOILERPLATE_TAGS)
    if name == "main" or attrs.get("role") == "main":
        kind = MAIN
    elif (
        boilerplate_hints
        and name not in ("html", "body")
        and not (in_article and boilerplate_hints == {"header"})
    ):
        kind = FURNITURE
    elif name == "article":
        kind = ARTICLE
    elif name in PARAGRAPHS:
        kind = TITLE if name == "h1" else PARAGRAPH
    else:
        kind = NAMED_CONTENT if words & CONTENT_KEYWORDS and name in BLOCKS else PLAIN
    hidden = (
        name in NON_TEXT_TAGS
        or "hidden" in attrs
        or bool(HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")))
    )
    return _Tag(kind, name in BLOCKS or kind != PLAIN, hidden)
