"""Elements of an HTML page as ranges of its source, and the text of what is kept.

A small tolerant reader: unclosed and misplaced tags are closed where browsers close
them, a page may end anywhere, and quoted attributes may hold any sign.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

import xxhash

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|iframe|svg|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<[!?][^>]*>"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*)>",
    re.DOTALL | re.IGNORECASE)
# Names that tell what is around or allowed, such as has-sidebar or comments-open, not what the element is.
_STATES = re.compile(r"(?<!\S)(?:(?:has|no|with|without)(?:[-_]|(?=[A-Z]))\S+|\S+[-_](?:open|closed|enabled|disabled|free))(?!\S)")
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
# Opening one of these closes an open one of the same group within the same parent.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
            "th": {"td", "th"}, "option": {"option"}, "body": {"head"}}
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre table".split())


def hash_text(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text) - (1 << 63)


@dataclass
class Element:
    tag: str
    names: frozenset[str]
    begin: int
    parent: int
    end: int = -1


@dataclass
class Page:
    """The elements of ``source`` in order of their beginning; the first stands for the whole page."""
    source: str
    elements: list[Element] = field(default_factory=list)
    marks: list[tuple[int, int, bool]] = field(default_factory=list)  # begin and end of markup, whether it parts blocks

    def __post_init__(self):
        self.elements.append(Element("", frozenset(), 0, -1))
        open_elements = [0]
        for m in _TOKEN.finditer(self.source):
            tag = (m["tag"] or "").lower()
            self.marks.append((m.start(), m.end(), bool(tag or m["raw"]) and tag not in INLINE))
            if not tag or (tag in VOID and not m["end"]):
                continue
            if m["end"]:
                found = next((k for k in range(len(open_elements) - 1, 0, -1)
                              if self.elements[open_elements[k]].tag == tag), 0)
                if found:
                    self._close(open_elements, found, m.end(), m.start())
                continue
            closes = {"p"} if tag not in INLINE else set()
            closes |= SIBLINGS.get(tag, set())
            for k in range(len(open_elements) - 1, 0, -1):
                above = self.elements[open_elements[k]].tag
                if above in closes:
                    self._close(open_elements, k, m.start(), m.start())
                    break
                if above not in INLINE and above not in PROSE:
                    break
            words = " ".join(x.strip("\"'") for x in _NAMES.findall(m["attributes"])) if m["attributes"] else ""
            words = _STATES.sub(" ", words)
            names = frozenset(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", words).lower())) if words else frozenset()
            self.elements.append(Element(tag, names, m.start(), open_elements[-1]))
            if not m["attributes"].endswith("/"):
                open_elements.append(len(self.elements) - 1)
            else:
                self.elements[-1].end = m.end()
        self._close(open_elements, 0, len(self.source), len(self.source))

    def _close(self, open_elements: list[int], k: int, end: int, inner_end: int) -> None:
        for i in open_elements[k + 1:]:
            self.elements[i].end = inner_end
        self.elements[open_elements[k]].end = end
        del open_elements[k:]

    def digest(self, element: Element) -> int:
        """Hash of an element's subtree, white space apart."""
        return hash_text(" ".join(self.source[element.begin:element.end].split()))

    def text(self, begin: int, end: int, removed: list[tuple[int, int]]) -> str:
        """Text between two places but for what lies in ``removed``, with one space for white space and between blocks."""
        out, at, cuts = [], begin, iter(sorted(removed))
        cut = next(cuts, None)
        for a, b, parts in [*self.marks, (end, end, True)]:
            if b <= at and a < end:
                continue
            while cut and cut[1] <= at:
                cut = next(cuts, None)
            if cut and cut[0] <= at:  # inside a removed element: go on behind it
                at = min(cut[1], end)
                out.append(" ")
                if b <= at and a < end:
                    continue
            if a >= end:
                out.append(html.unescape(self.source[at:end]))
                break
            if a > at:
                out.append(html.unescape(self.source[at:a]))
            if parts:
                out.append(" ")
            at = max(at, b)
        return " ".join("".join(out).split())
