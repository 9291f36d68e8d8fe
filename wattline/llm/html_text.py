"""Main text of web pages from flat text blocks and a decision tree.

A page is cut into blocks of text. Each block is described by its length, its share
of linked words, the same for its neighbours, and the kind of region that it stands
in. A decision tree, grown from a small table of labelled blocks when a worker
starts, tells main text from the rest.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements whose content is never shown as text. A head holds no other text, and its end tag may be missing.
HIDDEN = "script style noscript template svg title iframe object textarea select".split()
#: Elements that stay inside a block of text.
INLINE = "a abbr b bdi bdo big cite code del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split()
#: Regions by element; the others inherit the region around them.
MAIN = "article main".split()
ASIDE = "nav aside footer header form menu button dialog".split()
#: Words in a class, id or role of a container that mark a region beside the main text.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertisements advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer form header login masthead menu modal nav navbar navigation newsletter notice pager popup promo promos promoted promotion "
    "related replies reply search share sharing sidebar signup social sponsor sponsored sponsors subscribe toolbar widget".split()
)
#: Words among them for regions that hold articles of their own, which are never the page's.
OTHERS_WORDS = frozenset("comment comments disqus related replies reply".split())
#: Words that may stand beside them in a name without changing what it says.
FRAME_WORDS = frozenset(
    "area article articles bar block blog body bottom box button buttons column container content entry fixed global group icons inner item "
    "items left links list main media mobile news outer page panel posts post primary respond right row secondary section site slot sticky "
    "stories story text thread title top unit wrap wrapper".split()
)
#: The region of everything in there, and in elements made for what stands beside.
BESIDE = -(1 << 30)
#: Elements whose names are about the text in them: site generators make them from the words of a heading.
HEADINGS = "h1 h2 h3 h4 h5 h6".split()
_HIDDEN = re.compile(rf"<!--.*?(?:-->|\Z)|<({'|'.join(HIDDEN)})\b[^>]*>.*?(?:</\1\s*>|\Z)", re.DOTALL | re.IGNORECASE)
_TAG = re.compile(r"<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[/!?a-zA-Z][^>]*(?:>|\Z)")
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_VOID = "area base br col embed hr img input link meta param source track wbr".split()

#: Labelled blocks of pages that do not mark their regions: words and linked share of the block, of the one
#: before and of the one after, and whether the block is main text.
LABELLED = [
    (80, 0.0, 60, 0.0, 70, 0.0, 1), (25, 0.1, 40, 0.0, 30, 0.0, 1), (8, 0.0, 60, 0.0, 70, 0.0, 1), (6, 0.0, 4, 0.9, 55, 0.0, 1),
    (30, 0.0, 0, 0.0, 0, 0.0, 1), (18, 0.1, 3, 1.0, 35, 0.0, 1), (45, 0.2, 30, 0.0, 2, 1.0, 1), (3, 0.0, 45, 0.0, 50, 0.0, 1),
    (1, 1.0, 1, 1.0, 1, 1.0, 0), (2, 1.0, 0, 0.0, 3, 1.0, 0), (4, 0.8, 60, 0.0, 3, 1.0, 0), (6, 0.9, 5, 1.0, 40, 0.0, 0),
    (3, 0.0, 2, 1.0, 2, 1.0, 0), (5, 0.0, 3, 0.0, 0, 0.0, 0), (30, 0.9, 20, 0.9, 20, 0.9, 0), (4, 0.0, 5, 0.0, 2, 1.0, 0),
    (1, 1.0, 1, 1.0, 60, 0.0, 0), (1, 1.0, 60, 0.0, 1, 1.0, 0), (2, 1.0, 2, 1.0, 5, 0.0, 0), (4, 0.0, 1, 1.0, 25, 0.0, 1),
    (7, 0.0, 2, 1.0, 30, 0.0, 1), (1, 1.0, 25, 0.0, 1, 1.0, 0), (1, 1.0, 1, 1.0, 25, 0.0, 0), (3, 1.0, 1, 1.0, 30, 0.0, 0),
]

#: The same for blocks inside an article that the page marks. Short links side by side are a menu there; a link
#: on its own, a linked heading and a list of linked titles belong to the text.
LABELLED_INSIDE = [
    (1, 1.0, 1, 1.0, 1, 1.0, 0), (1, 1.0, 60, 0.0, 1, 1.0, 0), (1, 1.0, 1, 1.0, 60, 0.0, 0), (2, 1.0, 2, 1.0, 2, 1.0, 0),
    (2, 1.0, 30, 0.0, 2, 1.0, 0), (2, 1.0, 1, 1.0, 40, 0.0, 0), (2, 1.0, 0, 0.0, 1, 1.0, 0), (1, 1.0, 2, 1.0, 0, 0.0, 0),
    (1, 1.0, 60, 0.0, 70, 0.0, 1), (2, 1.0, 40, 0.0, 45, 0.0, 1), (2, 1.0, 0, 0.0, 50, 0.0, 1), (2, 1.0, 50, 0.0, 0, 0.0, 1),
    (6, 1.0, 7, 1.0, 6, 1.0, 1), (7, 1.0, 50, 0.0, 6, 1.0, 1), (6, 1.0, 6, 1.0, 0, 0.0, 1), (30, 0.9, 20, 0.9, 20, 0.9, 1),
    (80, 0.0, 60, 0.0, 70, 0.0, 1), (1, 0.0, 50, 0.0, 60, 0.0, 1), (2, 0.0, 1, 1.0, 1, 1.0, 1), (1, 0.0, 2, 0.0, 1, 0.0, 1),
    (2, 0.5, 2, 0.5, 2, 0.5, 1), (25, 0.1, 1, 1.0, 30, 0.0, 1), (2, 0.0, 30, 0.0, 1, 1.0, 1), (1, 0.0, 1, 1.0, 40, 0.0, 1),
    (1, 1.0, 1, 0.0, 50, 0.0, 1), (2, 1.0, 2, 0.0, 0, 0.0, 1), (2, 1.0, 3, 0.0, 2, 0.0, 1), (2, 1.0, 50, 0.0, 2, 0.0, 1),
    (1, 1.0, 40, 0.0, 3, 0.0, 1), (1, 1.0, 0, 0.0, 2, 0.0, 1), (1, 1.0, 2, 0.0, 1, 1.0, 0), (1, 1.0, 1, 1.0, 2, 0.0, 0),
    (8, 1.0, 1, 1.0, 50, 0.0, 1), (6, 1.0, 2, 0.0, 7, 1.0, 1), (6, 1.0, 2, 1.0, 7, 1.0, 1), (7, 1.0, 6, 1.0, 2, 1.0, 1),
]


@dataclass
class Block:
    """One block of text, with its words inside links and its region (see :func:`_region`)."""

    text: str
    words: int
    linked: int
    region: int


def blocks(page: str) -> Iterator[Block]:
    """The page's blocks of text in order; white space is single, and references are decoded once."""
    page = _HIDDEN.sub(" ", page)
    stack: list[tuple[str, int]] = []
    parts, linked, region, links, at = [], 0, 0, 0, 0
    for tag in [*_TAG.finditer(page), None]:
        piece = html.unescape(page[at : tag.start() if tag else len(page)])
        if piece:
            parts.append(piece)
            linked += len(piece.split()) if links else 0
        if tag is None or (tag[2] or "").lower() not in INLINE:
            if text := " ".join("".join(parts).split()):
                yield Block(text, text.count(" ") + 1, linked, region)
            parts, linked = [], 0
        if tag is None:
            return
        at, name = tag.end(), (tag[2] or "").lower()
        if name == "a":
            links = 0 if tag[1] else 1
        elif not name or name in INLINE or name in _VOID:
            continue
        elif not tag[1]:
            stack.append((name, region))
            region = _region(name, tag[3], region)
        elif any(opened == name for opened, _ in stack):
            while stack:
                opened, region = stack.pop()
                if opened == name:
                    break
            links = 0


def _region(name: str, attributes: str, around: int) -> int:
    """1 in the main text, negative beside it, 0 where the page does not say.

    What stands beside keeps all that it holds. Only a form, or a wrapper with the name of
    a side region, may hold the whole page: an article in there is numbered 2, one in such
    a wrapper inside that article 3, and so on. The wrappers are numbered -1, -2.
    """
    named = attributes and name not in ("html", "body", *HEADINGS)
    marks = _marks(" ".join(a or b or c for a, b, c in _NAMES.findall(attributes))) if named else frozenset()
    if around == BESIDE or name in ASIDE and name != "form" or marks & OTHERS_WORDS:
        return BESIDE
    if name == "form" or marks:
        return -max(abs(around), 1)
    if name in MAIN:
        return 1 - around if around < 0 else max(around, 1)
    return around


@lru_cache(maxsize=4096)
def _marks(names: str) -> frozenset[str]:
    """The words for side regions in ``names``.

    A name counts as a whole: ``share-buttons`` is a side region, ``share-price`` is not,
    and neither is ``has-sidebar``. Numbers and prefixes of one or two letters say nothing.
    """
    found = set()
    for name in names.lower().split():
        parts = {part for part in re.split("[_-]+", name) if part}
        other = parts - ASIDE_WORDS - FRAME_WORDS
        if all(part[0].isdigit() or len(part) < 3 and part != "no" for part in other):
            found |= parts & ASIDE_WORDS
    return frozenset(found)


def features(found: list[Block]) -> np.ndarray:
    """One row per block, in the order of the labelled table."""
    own = np.array([(b.words, min(b.linked / b.words, 1)) for b in found]).reshape(-1, 2)
    edge = np.zeros((1, 2))
    return np.hstack([own, np.vstack([edge, own])[:-1], np.vstack([own, edge])[1:], np.array([[b.region] for b in found]).reshape(-1, 1)])


def grow(rows: np.ndarray, labels: np.ndarray, least: int = 1) -> tuple | int:
    """A decision tree: (feature, threshold, tree up to it, tree above it), or a label."""
    if len(set(labels.tolist())) < 2 or len(labels) <= least:
        return int(round(labels.mean()))
    options = []
    for f in range(rows.shape[1]):
        values = np.unique(rows[:, f])
        for cut in (values[:-1] + values[1:]) / 2:
            low = rows[:, f] <= cut
            impurity = sum(part.sum() * labels[part].mean() * (1 - labels[part].mean()) for part in (low, ~low))
            options.append((impurity, f, cut))
    _, f, cut = min(options)
    low = rows[:, f] <= cut
    return f, cut, grow(rows[low], labels[low], least), grow(rows[~low], labels[~low], least)


def classify(tree: tuple | int, rows: np.ndarray) -> np.ndarray:
    """The tree's label for each row."""
    if isinstance(tree, int):
        return np.full(len(rows), tree)
    f, cut, low, high = tree
    return np.where(rows[:, f] <= cut, classify(low, rows), classify(high, rows))


@lru_cache(maxsize=1)
def block_tree() -> tuple | int:
    """A tree that drops what stands beside the main text, with a branch grown from each table of labelled blocks."""
    free, inside = (np.array(table, dtype=float) for table in (LABELLED, LABELLED_INSIDE))
    region = free.shape[1] - 1
    return region, -0.5, 0, (region, 0.5, *(grow(table[:, :-1], table[:, -1]) for table in (free, inside)))


def main_text(page: str | None) -> str:
    """The main text of one page, blocks joined by a space; empty for a missing page or one without main text.

    Once a page marks an article, text outside the marked regions is not main text. An
    article inside a side region counts only if the page has none outside, and if it is
    longer than the main text that the page has without it.
    """
    found = list(blocks(page or ""))
    if not found:
        return ""
    outermost = min((b.region for b in found if b.region > 0), default=0)
    kept = _kept(found, 1 if outermost == 1 else 0)
    if outermost > 1:
        kept = max(kept, _kept(found, outermost), key=lambda part: sum(b.words for b in part))
    return " ".join(b.text for b in kept)


def _kept(found: list[Block], main: int) -> list[Block]:
    """The blocks of main text, if the regions numbered ``main`` hold it; with 0, if the page marks none."""
    if main:
        regions = [1 if b.region == main else -1 for b in found]
    else:
        regions = [-1 if b.region else 0 for b in found]
    placed = [Block(b.text, b.words, b.linked, region) for b, region in zip(found, regions)]
    return [b for b, k in zip(placed, classify(block_tree(), features(placed))) if k]


def extract(page: Column) -> Column:
    """The main text of each page."""

    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return extracted(page)
