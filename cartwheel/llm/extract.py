"""Main text of web pages: flat text blocks told apart by a small decision tree."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Comments, elements whose content is no text, and tags.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|title|textarea|template|noscript|svg|iframe|select)\b[^>]*>.*?(?:</\1\s*>|\Z)|"""
                    r"""<(/?)([a-z][a-z0-9:-]*)((?:[^>"']++|"[^"]*"|'[^']*'|["'])*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""", re.I | re.S)
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements, and words of class and id attributes, that enclose what isn't main text.
ASIDE_TAGS = frozenset("nav header footer aside form menu dialog button".split())
ASIDE_WORDS = frozenset("ad ads advert advertisement adverts banner breadcrumb breadcrumbs byline comment comments consent cookie "
                        "cookies disclaimer disqus footer form header login masthead menu modal nav navbar navigation newsletter "
                        "notice notification pagination popup promo related replies reply search share sharing sidebar signup "
                        "social sponsor sponsored subscribe toolbar widget".split())
#: Words that such a name may hold besides, as in ``site-header``; with any other word, as in ``article-header``, it says nothing.
PLAIN_WORDS = frozenset("area articles bar block box btn button buttons col column container content group has inner item items left "
                        "links list main media outer page panel posts right section site slot sticky stories text top unit with "
                        "wrap wrapper".split())
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

#: Labelled blocks: words and share of linked words of the block, of the one before and of the one after,
#: whether it is enclosed by a menu, header, advert or the like, and by an article; then 1 for main text.
LABELLED = np.array([
    (1, 1.0, 0, 0.0, 1, 1.0, 1, 0, 0), (2, 1.0, 1, 1.0, 2, 1.0, 0, 0, 0), (3, 1.0, 2, 1.0, 40, 0.0, 0, 0, 0),
    (9, 0.0, 1, 1.0, 12, 0.0, 1, 0, 0), (60, 0.0, 9, 0.0, 80, 0.0, 1, 0, 0), (45, 0.1, 70, 0.0, 30, 0.0, 1, 1, 0),
    (5, 0.0, 60, 0.0, 4, 0.5, 1, 1, 0), (12, 0.0, 9, 0.0, 50, 0.0, 0, 1, 1), (70, 0.0, 12, 0.0, 2, 0.0, 0, 1, 1),
    (1, 0.0, 60, 0.0, 40, 0.0, 0, 1, 1), (2, 0.0, 3, 0.0, 9, 0.0, 0, 1, 1), (4, 1.0, 50, 0.0, 40, 0.0, 0, 1, 1),
    (30, 0.3, 50, 0.0, 8, 0.0, 0, 1, 1), (90, 0.0, 5, 0.0, 60, 0.0, 0, 0, 1), (25, 0.1, 90, 0.0, 70, 0.0, 0, 0, 1),
    (18, 0.0, 2, 1.0, 35, 0.0, 0, 0, 1), (6, 0.0, 40, 0.0, 55, 0.0, 0, 0, 1), (5, 0.0, 3, 1.0, 65, 0.0, 0, 0, 1),
    (3, 0.0, 2, 1.0, 2, 1.0, 0, 1, 1), (50, 0.0, 1, 1.0, 4, 1.0, 0, 1, 1), (6, 0.0, 50, 0.0, 9, 1.0, 0, 1, 1),
    (8, 1.0, 3, 1.0, 2, 1.0, 0, 1, 1), (20, 0.0, 0, 0.0, 0, 0.0, 0, 1, 1), (1, 0.0, 0, 0.0, 2, 0.5, 0, 1, 1),
    (70, 0.0, 2, 1.0, 9, 0.0, 1, 0, 0), (15, 0.0, 60, 0.0, 0, 0.0, 1, 0, 0), (4, 0.0, 0, 0.0, 30, 0.0, 1, 0, 0),
    (33, 0.0, 45, 0.0, 52, 0.0, 1, 1, 0), (2, 0.0, 8, 0.0, 25, 0.0, 1, 1, 0), (17, 0.0, 0, 0.0, 0, 0.0, 0, 0, 1),
    (4, 0.0, 2, 1.0, 3, 1.0, 0, 0, 0), (7, 0.2, 60, 0.0, 2, 1.0, 0, 0, 0), (10, 0.8, 4, 1.0, 9, 0.9, 0, 0, 0),
    (25, 0.9, 30, 0.0, 20, 0.9, 0, 0, 0), (15, 0.7, 50, 0.0, 0, 0.0, 0, 0, 0), (8, 0.0, 3, 0.9, 0, 0.0, 0, 0, 0),
])


@dataclass
class Tree:
    """A binary decision tree that splits where Gini impurity falls most."""

    feature: int = -1
    limit: float = 0.0
    sides: list[Tree] = field(default_factory=list)
    label: int = 0

    @classmethod
    def fit(cls, rows: np.ndarray) -> Tree:
        wanted = rows[:, -1]
        best = (2 * len(rows) * wanted.mean() * (1 - wanted.mean()), -1, 0.0)
        for feature in reversed(range(rows.shape[1] - 1)):
            values = np.unique(rows[:, feature])
            for limit in (values[1:] + values[:-1]) / 2:
                sides = [wanted[rows[:, feature] <= limit], wanted[rows[:, feature] > limit]]
                best = min(best, (sum(2 * len(s) * s.mean() * (1 - s.mean()) for s in sides) + 1e-9, feature, limit),
                           key=lambda b: b[0])
        if best[1] < 0:
            return cls(label=int(wanted.mean() >= 0.5))
        below = rows[:, best[1]] <= best[2]
        return cls(best[1], float(best[2]), [cls.fit(rows[below]), cls.fit(rows[~below])])

    def predict(self, row: tuple[float, ...]) -> int:
        node = self
        while node.sides:
            node = node.sides[int(row[node.feature] > node.limit)]
        return node.label


def _names_aside(name: str) -> bool:
    words = set(re.findall("[a-z]+", name))
    return not words.isdisjoint(ASIDE_WORDS) and words <= ASIDE_WORDS | PLAIN_WORDS


def text_blocks(page: str) -> list[tuple[str, int, int, float, int]]:
    """``(text, words, linked words, aside, article)`` of the text between block-level tags, in page order.

    ``aside`` is 1 in elements such as menus.  In an element that only its
    class or id names so, it is four times the share of the page's plain text
    outside of it, and at most 1: an element around nearly everything frames
    the page.  An article lifts the names of the elements around it.
    """
    blocks, parts, linked, in_link = [], [], [], False
    # Open elements, with whether they are or lie in an aside, the place in ``named`` of the name that holds (0 for
    # none), and whether they are or lie in an article.
    stack: list[tuple[str, int, int, int]] = []
    plain, named = 0, [[0, 0]]  # words outside of links and asides so far, and at the start and end of named elements

    def close() -> None:
        nonlocal plain
        words = html.unescape("".join(parts)).split()
        if words:
            aside, name, article = stack[-1][1:] if stack else (0, 0, 0)
            blocks.append((" ".join(words), len(words), len(html.unescape(" ".join(linked)).split()), aside, name, article))
            if not aside:
                plain += max(0, blocks[-1][1] - blocks[-1][2])
        parts.clear()
        linked.clear()

    def text(part: str) -> None:
        parts.append(part)
        if in_link:
            linked.append(part)

    def leave(depth: int) -> None:
        for _, _, name, _ in stack[depth:]:
            named[name][1] = plain
        del stack[depth:]

    at = 0
    for m in MARKUP.finditer(page):
        text(page[at:m.start()])
        at = m.end()
        name = (m[3] or "").lower()
        if not name:
            continue
        if name == "a":
            in_link = not m[2]
        elif name == "br":
            parts.append(" ")
        if name in INLINE:
            continue
        close()
        in_link = False
        if m[2]:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == name:
                    leave(i)
                    break
        elif name not in VOID:
            if name in ("p", "li") and stack and stack[-1][0] == name:
                leave(len(stack) - 1)
            aside, holds, article = stack[-1][1:] if stack else (0, 0, 0)
            article |= name in ("article", "main")
            if name not in ("html", "body"):
                named_aside = any(_names_aside(n) for g in NAMES.findall(m[4]) for n in "".join(g).lower().split())
                if name in ("article", "main"):
                    holds *= named_aside  # a comment among comments can be an article too
                else:
                    aside |= name in ASIDE_TAGS and not (name == "header" and article)
                    if named_aside:
                        holds = len(named)
                        named.append([plain, -1])
            stack.append((name, int(aside), holds, int(article)))
    text(page[at:])
    close()
    leave(0)
    outside = [min(1.0, 4 * (1 - (end - start) / max(1, plain))) for start, end in named]
    return [(*block[:3], max(float(block[3]), outside[block[4]] if block[4] else 0.0), block[5]) for block in blocks]


def main_text(page: str, tree: Tree) -> str:
    """The blocks that the tree takes for main text, one per line."""
    blocks = text_blocks(page)
    shape = [(0, 0.0), *[(words, linked / words) for _, words, linked, _, _ in blocks], (0, 0.0)]
    return "\n".join(b[0] for i, b in enumerate(blocks)
                     if tree.predict((*shape[i + 1], *shape[i], *shape[i + 2], *b[3:])))


def extract(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """``id, url, text`` of each page; a null or empty page has an empty text.

    Repeated rows are returned as often as they occur.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = Tree.fit(LABELLED)
        for batch in batches:
            texts = [main_text(x.as_py() or "", tree) for x in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], ["id", "url", "text"])

    return pages.select(F.col(key).cast("long").alias("id"), F.col(url).alias("url"), F.col(page)).mapInArrow(
        run, "id long, url string, text string")
