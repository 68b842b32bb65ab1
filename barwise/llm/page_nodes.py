"""HTML pages as trees of elements and text runs, with features for each node."""

from __future__ import annotations

import html
import re

import numpy as np

# A comment, a declaration, a tag with its attributes, or text.
_PART = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|([^<]+|<)""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_WORD = re.compile(r"[a-z]+")

#: Elements whose content is no page text.
HIDDEN = frozenset("script style title noscript template textarea select iframe svg math object".split())
#: Elements inside a line of text.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img input ins kbd label mark meta link q s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An open element of these ends where one of its own kind begins.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}, "p": {"p"}}
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre figcaption".split())

#: Words in element names, classes, ids and roles, by what they tell of a part.
PART_WORDS = {
    "menu": "nav navigation navbar menu breadcrumb breadcrumbs toc pagination pager skip tabs",
    "frame": "header masthead footer foot colophon copyright legal",
    "side": "aside sidebar complementary related recommended widget popular trending tags more",
    "notice": "notice cookie cookies consent banner alert popup modal gdpr message warning",
    "advert": "ad ads advert adverts advertisement sponsor sponsored promo promotion commercial",
    "form": "form search subscribe signup login newsletter contact share social button",
    "comments": "comment comments commentlist reply replies respond discussion disqus reviews",
    "text": "article main content post entry story body text prose",
}
_BIT = {word: 1 << k for k, names in enumerate(PART_WORDS.values()) for word in names.split()}


class PageTrees:
    """The nodes of several pages, parents before children, as growing lists."""

    def __init__(self) -> None:
        self.first = [0]
        self.parent: list[int] = []
        self.depth: list[int] = []
        self.own: list[int] = []      # what the node's names tell, as bits
        self.around: list[int] = []   # the same with all its ancestors
        self.kind: list[int] = []     # 0 element, 1 prose element, 2 text run
        self.chars: list[int] = []
        self.linked: list[int] = []   # characters in links
        self.text: list[str] = []
        self.main: list[bool] = []    # only in pages with a marked answer

    def _node(self, parent: int, bits: int, kind: int, main: bool) -> int:
        root = parent < 0
        self.parent.append(parent)
        self.depth.append(0 if root else self.depth[parent] + 1)
        self.own.append(bits)
        self.around.append(bits if root else bits | self.around[parent])
        self.kind.append(kind)
        self.chars.append(0)
        self.linked.append(0)
        self.text.append("")
        self.main.append(main)
        return len(self.parent) - 1

    def add(self, page: str) -> None:
        """Parse one page. Unclosed, crossed and cut-off tags are put up with."""
        stack = [("", self._node(-1, 0, 0, False))]
        open_tags: dict[str, int] = {}
        pieces: list[str] = []
        link, linked, at, size = False, 0, 0, len(page)
        match = _PART.match

        def end_run() -> None:
            nonlocal linked
            text = "".join(pieces)
            text = " ".join((html.unescape(text) if "&" in text else text).split())
            if text:
                node = self._node(stack[-1][1], 0, 2, self.main[stack[-1][1]])
                self.text[node], self.chars[node], self.linked[node] = text, len(text), min(linked, len(text))
            pieces.clear()
            linked = 0

        def close() -> None:
            open_tags[stack.pop()[0]] -= 1

        while at < size:
            found = match(page, at)
            if found is None:
                # A tag without an end: its '<' is text.
                pieces.append("<")
                at += 1
                continue
            at = found.end()
            closing, tag, attributes, text = found.groups()
            if text is not None:
                pieces.append(text)
                if link:
                    linked += len(text)
                continue
            if tag is None:
                continue
            tag = tag.lower()
            if tag in HIDDEN:
                if not closing and not attributes.endswith("/"):
                    end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(page, at)
                    at = end.end() if end else size
                continue
            if tag in INLINE:
                if tag == "a":
                    link = not closing
                continue
            end_run()
            link = False
            if closing:
                if open_tags.get(tag):
                    while stack[-1][0] != tag:
                        close()
                    close()
                continue
            if tag in EMPTY:
                continue
            if stack[-1][0] == "p":
                close()
            while stack[-1][0] in SIBLINGS.get(tag, ()):
                close()
            bits = _BIT.get(tag, 0)
            main = self.main[stack[-1][1]]
            if attributes:
                for names in _NAMES.findall(attributes):
                    for word in _WORD.findall(names.lower()):
                        bits |= _BIT.get(word, 0)
                main = (main or "data-main" in attributes) and "data-other" not in attributes
            stack.append((tag, self._node(stack[-1][1], bits, 1 if tag in PROSE else 0, main)))
            open_tags[tag] = open_tags.get(tag, 0) + 1
        end_run()
        self.first.append(len(self.parent))


class NodeTable:
    """The trees as arrays, with sums over subtrees."""

    def __init__(self, trees: PageTrees):
        self.trees = trees
        self.parent = np.array(trees.parent, np.int64)
        self.depth = np.array(trees.depth, np.int64)
        order = np.argsort(self.depth, kind="stable")
        cuts = np.flatnonzero(np.diff(self.depth[order])) + 1
        #: The nodes of each depth, from the roots down.
        self.levels = np.split(order, cuts)

    def summed(self, values: np.ndarray) -> np.ndarray:
        """Each node's value plus those of all nodes below it."""
        total = values.astype(np.float64)
        for level in self.levels[:0:-1]:
            np.add.at(total, self.parent[level], total[level])
        return total

    def features(self) -> np.ndarray:
        """One row of numbers per node: names, place, density, siblings."""
        trees, parent = self.trees, self.parent
        up = np.maximum(parent, 0)
        root = np.repeat(np.array(trees.first[:-1]), np.diff(trees.first))
        nodes = np.arange(len(parent))
        kind = np.array(trees.kind)
        own_chars = np.array(trees.chars)
        chars, size = self.summed(own_chars), self.summed(np.ones(len(parent)))
        linked, prose = self.summed(np.array(trees.linked)), self.summed(own_chars * (kind[up] == 1))
        whole = np.maximum(chars[root], 1)
        before = np.cumsum(own_chars) - own_chars
        siblings = np.bincount(up[parent >= 0], minlength=len(parent))[up]
        # Siblings stand next to each other once nodes are ordered by parent.
        order = np.lexsort((nodes, parent))
        near = np.zeros((2, len(parent)))
        same = parent[order][1:] == parent[order][:-1]
        near[0, order[1:][same]] = chars[order[:-1][same]]
        near[1, order[:-1][same]] = chars[order[1:][same]]
        bits = [np.array(b)[:, None] >> np.arange(len(PART_WORDS)) & 1 for b in (trees.own, trees.around)]
        columns = [self.depth, kind, kind[up], np.log1p(chars), chars / whole, chars / size, linked / np.maximum(chars, 1),
                   prose / np.maximum(chars, 1), (before - before[root]) / whole, np.log1p(size), siblings,
                   chars[up] / np.maximum(siblings, 1), np.log1p(near[0]), np.log1p(near[1]), chars / np.maximum(chars[up], 1)]
        return np.column_stack([*bits, *columns]).astype(np.float64)

    def decode(self, odds: np.ndarray) -> np.ndarray:
        """The most likely choice of main nodes, given each node's log-odds,
        under the rule that nothing below a rejected node is main."""
        gain = odds.astype(np.float64)
        for level in self.levels[:0:-1]:
            np.add.at(gain, self.parent[level], np.maximum(gain[level], 0))
        chosen = gain > 0
        for level in self.levels[1:]:
            chosen[level] &= chosen[self.parent[level]]
        return chosen
