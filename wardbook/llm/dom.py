"""Parse HTML pages into trees of block elements and text nodes, and extract per-node features."""

import re
from collections import Counter
from collections.abc import Iterable
from html.parser import HTMLParser

import numpy as np

from wardbook.llm import arrays

# HTML block elements, grouped by node kind. All other elements are merged into text nodes.
_TAGS_BY_KIND = {
    "text": "",
    "page": "",
    "box": "div section center details hgroup address fieldset",
    "paragraph": "p pre blockquote summary",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl li dt dd",
    "table": "table thead tbody tfoot tr td th caption figure figcaption",
    "article": "article",
    "main": "main",
    "menu": "nav menu",
    "header": "header",
    "footer": "footer",
    "aside": "aside dialog",
    "form": "form",
}
# Keywords in a class, id or role attribute that indicate an element's purpose.
_CUE_KEYWORDS = {
    "article": "article content main post entry story text body prose",
    "menu": "nav navbar navigation menu breadcrumb crumb pagination pager toolbar skip",
    "header": "header masthead topbar logo brand",
    "footer": "footer foot copyright contentinfo legal colophon",
    "aside": "aside sidebar side widget related complementary rail recommended popular trending teaser",
    "notice": "notice cookie consent gdpr banner alert popup modal dialog disclaimer",
    "advert": "ad advert advertisement advertising adsbygoogle sponsor sponsored promo",
    "comment": "comment reply replies discussion disqus respond response reaction feedback",
    "extra": "share sharing social byline meta tags",
    "form": "form newsletter subscribe signup search login",
}
_CUE_NAMES = list(_CUE_KEYWORDS)
_KIND_BY_TAG = {
    tag: kind_id
    for kind_id, tags in enumerate(_TAGS_BY_KIND.values())
    for tag in tags.split()
}
_CUE_MASK_BY_WORD = {
    word: 1 << bit
    for bit, words in enumerate(_CUE_KEYWORDS.values())
    for word in words.split()
}
_CUE_MASK_BY_TAG = {
    tag: 1 << _CUE_NAMES.index(kind)
    for kind in _TAGS_BY_KIND
    if kind in _CUE_KEYWORDS
    for tag in _TAGS_BY_KIND[kind].split()
}
_TEXT, _PAGE, _BOX, _PARAGRAPH, _TITLE, _HEADING = range(6)
# Only the first cue (the lowest bit) indicates content; the rest indicate boilerplate.
_ARTICLE_CUE = _CUE_MASK_BY_WORD["article"]
_HEADER_CUE = _CUE_MASK_BY_WORD["header"]

_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr html head body".split()
)
_SKIPPED_TAGS = set(
    "script style template noscript title svg iframe object select textarea button".split()
)
_INLINE_TAGS = set(
    "a abbr b cite code del dfn em font i ins kbd label mark q s small span strong sub sup time u".split()
)
_FORM_CONTROL_TAGS = {"input", "select", "textarea", "button"}
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Open elements that each start tag implicitly closes.
_CELLS, _TERMS = {"td", "th"}, {"dt", "dd"}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": _TERMS,
    "dd": _TERMS,
    "td": _CELLS,
    "th": _CELLS,
    "tr": {"tr", *_CELLS},
}
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_SENTENCE_ENDS = tuple(".!?。！？")
_CUE_FIELD = 4


def _split_identifier(name: str | None) -> list[str]:
    return [word.lower() for word in _NAME_PART.findall(name or "")]


def _cue_mask(words: list[str]) -> int:
    mask = 0
    for word in words:
        mask |= _CUE_MASK_BY_WORD.get(word) or _CUE_MASK_BY_WORD.get(
            word.removesuffix("s"), 0
        )
    return mask


class _PageParser(HTMLParser):
    """Collect a page's nodes in document order as ``[parent, end, depth, kind, cues, chars, linked, controls]``."""

    def __init__(self, nodes: list[list[int]], texts: list[str]):
        super().__init__()
        self.nodes = nodes
        self.texts = texts
        self.title = ""
        # Stack of open elements: (tag, is_block, is_hidden, inline cue mask).
        self.open: list[tuple[str, bool, bool, int]] = []
        self.counts = Counter()
        self.unseen = 0
        self.pieces = []
        self.piece_cues = set()
        self.linked = 0
        # Blocks with id-derived cues and no text yet: (node index, id words, cues from other sources).
        self.anchors: list[tuple[int, list[str], int]] = []
        self.blocks = [(len(nodes), "")]
        self._add(_PAGE, depth=0)

    def _add(self, kind: int, depth: int, cues: int = 0, text: str = "") -> int:
        node = len(self.nodes)
        link_chars = min(self.linked, len(text))
        self.nodes.append(
            [self.blocks[-1][0], node + 1, depth, kind, cues, len(text), link_chars, 0]
        )
        self.texts.append(text)
        return node

    def _end_run(self) -> None:
        """Flush buffered text to a node. Inline elements never split it; their cues apply only if they cover it all."""
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                self._add(_TEXT, len(self.blocks), min(self.piece_cues), text)
                # An id that matches the heading below it names the section's topic, not its purpose, so drop its cues.
                for node, id_words, other_cues in self.anchors:
                    if id_words == _split_identifier(text):
                        self.nodes[node][_CUE_FIELD] = other_cues
                self.anchors.clear()
            self.pieces, self.piece_cues, self.linked = [], set(), 0

    def _pop(self) -> str:
        tag, is_block, is_hidden, _ = self.open.pop()
        self.counts[tag] -= 1
        self.unseen -= is_hidden
        if is_block:
            self._end_run()
            self.nodes[self.blocks.pop()[0]][1] = len(self.nodes)
        return tag

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.nodes[self.blocks[-1][0]][-1] += tag in _FORM_CONTROL_TAGS
        if tag in _VOID_TAGS:
            self.handle_data(" " if tag in ("br", "hr") else "")
            return
        cues = _CUE_MASK_BY_TAG.get(tag, 0)
        id_words = []
        is_hidden = tag in _SKIPPED_TAGS
        for name, value in attrs:
            if name in ("class", "role"):
                cues |= _cue_mask(_split_identifier(value))
            elif (
                name == "id"
                and tag not in _HEADING_TAGS
                and self.blocks[-1][1] not in _HEADING_TAGS
            ):
                id_words = _split_identifier(value)
            is_hidden = (
                is_hidden
                or name == "hidden"
                or name == "style"
                and bool(_HIDDEN_STYLE_PATTERN.search(value or ""))
            )
        if tag in _KIND_BY_TAG and not self.unseen:
            while (
                (open_tag := self.blocks[-1][1]) == "p"
                or open_tag in _HEADING_TAGS
                or open_tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self.handle_endtag(open_tag)
        elif tag == "a":
            self.handle_endtag(tag)
        self.unseen += is_hidden
        all_cues = cues | _cue_mask(id_words)
        is_block = not self.unseen and (
            tag in _KIND_BY_TAG or tag not in _INLINE_TAGS and all_cues > _ARTICLE_CUE
        )
        if is_block:
            self._end_run()
            node = self._add(
                _KIND_BY_TAG.get(tag, _BOX),
                len(self.blocks),
                all_cues | self._inline_cues(),
            )
            self.blocks.append((node, tag))
            # The last word of an id gives the element's type, so "reader-comments" always keeps its comment cue.
            if all_cues != cues and not _cue_mask(id_words[-1:]):
                self.anchors.append((node, id_words, cues))
        self.open.append(
            (
                tag,
                is_block,
                is_hidden,
                0 if is_block else all_cues & ~_ARTICLE_CUE | self._inline_cues(),
            )
        )
        self.counts[tag] += 1

    def _inline_cues(self) -> int:
        return self.open[-1][-1] if self.open else 0

    def handle_endtag(self, tag: str) -> None:
        if self.counts[tag]:
            while self._pop() != tag:
                pass
        elif tag in ("p", "br"):
            self.handle_data(" ")

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.pieces.append(data)
            if data.strip():
                self.piece_cues.add(self._inline_cues())
            self.linked += len(data) if self.counts["a"] else 0
        elif self.counts["title"] and not self.title:
            self.title = " ".join(data.split())

    def read(self, html: str) -> str:
        """Parse the page, append its nodes and return its title."""
        # Marked sections are comments outside SVG and MathML. Rewrite them, as the parser rejects unknown ones.
        self.feed(html.replace("<![", "<!-["))
        self.close()
        while self.open:
            self._pop()
        self._end_run()
        self.nodes[self.blocks[0][0]][1] = len(self.nodes)
        return self.title


class DomForest:
    """DOM nodes of a batch of pages in document order. Subtree ``i`` is ``i:end[i]``; a root is its own ``parent``."""

    def __init__(self, pages: Iterable[str]):
        nodes: list[list[int]] = []
        self.texts: list[str] = []
        self.titles = [_PageParser(nodes, self.texts).read(html) for html in pages]
        columns = np.array(nodes).T.copy()
        (
            self.parent,
            self.end,
            depth,
            self.kind,
            self.cues,
            self.chars,
            self.linked,
            self.controls,
        ) = columns
        self.offsets = np.append(np.flatnonzero(depth == 0), len(nodes))
        self.page = arrays.offsets_to_row_indices(self.offsets)
        self.number = np.arange(len(nodes))
        self.is_text = self.kind == _TEXT
        self.in_heading = self.is_text & np.isin(
            self.kind[self.parent], (_TITLE, _HEADING)
        )
        order = np.argsort(depth, kind="stable")
        self.levels = np.split(order, arrays.run_starts(depth[order])[1:])

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree, including the node itself."""
        prefix_sums = arrays.lengths_to_offsets(values)
        return prefix_sums[self.end] - prefix_sums[:-1]

    def within(self, mask: np.ndarray) -> np.ndarray:
        """Return whether ``mask`` is set for each node or any of its ancestors."""
        return np.maximum.accumulate(self.end * mask) > self.number

    def _best(self, *sort_keys: np.ndarray) -> np.ndarray:
        """For each node, return its page's lexicographic argmax of ``sort_keys``, breaking ties by document order."""
        return np.lexsort((-self.number, *sort_keys[::-1], self.page))[
            self.offsets[1:] - 1
        ][self.page]

    def _holds(self, ancestor: np.ndarray, node: np.ndarray) -> np.ndarray:
        return (ancestor <= node) & (node < self.end[ancestor])

    def _headline_and_cues(
        self, text_fraction: np.ndarray, num_text_nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each node, return its page's headline (or the page root if there is none) and its reliable cues.

        A form or a class like "has-sidebar" that wraps the headline or the whole page says nothing about descendants.
        """
        title_match_chars = np.zeros(len(self.number))
        for node in np.flatnonzero(self.in_heading):
            title_match_chars[node] = self.chars[node] * (
                self.texts[node] in self.titles[self.page[node]]
            )
        is_article = np.isin(self.kind, (_KIND_BY_TAG["article"], _KIND_BY_TAG["main"]))
        is_wrapper = is_article | np.isin(self.kind, (_BOX, _KIND_BY_TAG["form"])) & (
            num_text_nodes > 2
        )
        cues = np.where(
            is_wrapper & (text_fraction > 0.999), self.cues & _ARTICLE_CUE, self.cues
        )

        in_article = self.within((cues == _ARTICLE_CUE) | is_article)
        outside_boilerplate = ~self.within(cues & ~_HEADER_CUE > _ARTICLE_CUE)
        outside_site_header = ~self.within((cues & _HEADER_CUE > 0) & ~in_article)
        in_h1 = self.kind[self.parent] == _TITLE
        is_candidate = self.in_heading & (
            outside_site_header & (outside_boilerplate | in_h1)
            | (title_match_chars > 0)
        )
        score = np.sum([outside_boilerplate, in_h1, title_match_chars > 0], axis=0)
        headline = self._best(
            is_candidate,
            outside_site_header,
            score,
            self.linked < self.chars,
            title_match_chars,
            in_h1,
        )
        headline = np.where(is_candidate[headline], headline, self.offsets[self.page])
        contains_headline = (
            self._holds(self.number, headline) & outside_site_header[headline]
        )
        return headline, np.where(
            contains_headline & (is_wrapper | in_article), cues & _ARTICLE_CUE, cues
        )

    def features(self) -> np.ndarray:
        """Build one feature row per node: kind, own and inherited cues, text statistics and position by landmark.

        The landmarks are the headline, the first prose after it, and the element with the most prose.
        All features are language-independent.
        """
        root = self.offsets[self.page]
        non_link_chars = self.chars - self.linked
        subtree_chars = self.below(self.chars)
        prose_chars = self.below(non_link_chars)
        num_text_nodes = self.below(self.is_text)
        text_fraction = subtree_chars / (subtree_chars[root] + 1e-9)
        link_density = 1 - (prose_chars + 1e-9) / (subtree_chars + 1e-9)
        headline, cues = self._headline_and_cues(text_fraction, num_text_nodes)
        outside_boilerplate = ~self.within(cues > _ARTICLE_CUE)

        is_prose = self.is_text & ~self.in_heading & (link_density < 0.5)
        in_paragraph = (self.kind[self.parent] == _PARAGRAPH) | self.in_heading
        container = np.where(in_paragraph, self.parent[self.parent], self.parent)
        first_prose = self._best(is_prose, outside_boilerplate, self.number > headline)
        main_container = self._best(
            np.bincount(
                container,
                non_link_chars * is_prose * np.where(outside_boilerplate, 1, 0.01),
                len(root),
            )
        )
        position_features = []
        for landmark in (
            container[headline],
            container[first_prose],
            self.parent[container[first_prose]],
            main_container,
        ):
            in_subtree = self._holds(landmark, self.number)
            is_ancestor = self._holds(self.number, landmark)
            in_container = (container == landmark) & outside_boilerplate
            in_nested_box = in_subtree & self.within(
                in_subtree & ~is_ancestor & (self.kind == _BOX)
            )
            position_features += [
                in_subtree & (landmark != root),
                is_ancestor,
                ~in_subtree & ~is_ancestor,
                in_container,
                in_container & self.is_text,
                in_nested_box,
            ]
        for tag in ("article", "main"):
            in_subtree = self.within(
                (self.kind == _KIND_BY_TAG[tag]) & outside_boilerplate
            )
            position_features += [
                in_subtree & outside_boilerplate,
                (self.below(in_subtree) == 0) & (self.below(in_subtree)[root] > 0),
            ]

        contains_first_prose = self._holds(self.number, first_prose)
        columns = [
            *(self.kind == kind for kind in range(len(_TAGS_BY_KIND))),
            *(
                self.is_text & (self.kind[self.parent] == kind)
                for kind in range(len(_TAGS_BY_KIND))
            ),
            *(self.within(cues >> bit & 1) for bit in range(len(_CUE_NAMES))),
            *position_features,
            outside_boilerplate,
            self._holds(self.number, headline),
            self.end <= headline,
            contains_first_prose,
            self.within((self.below(self.controls) > 0) & ~contains_first_prose),
            self.within(
                (link_density > 0.5) & (num_text_nodes > 1) & ~contains_first_prose
            ),
            subtree_chars == 0,
            link_density,
            link_density > 0.9,
            self.below([text.endswith(_SENTENCE_ENDS) for text in self.texts])
            / (num_text_nodes + 1e-9),
            np.log1p(prose_chars) / 5,
            np.log1p(prose_chars / (num_text_nodes + 1e-9)) / 5,
            text_fraction,
        ]
        return np.array(columns, np.float32).T
