"""Main text of web pages by a tree-structured probabilistic model of their elements.

Every block element is content or not.  A table of potentials ties an element's label to its
parent's; others tie it to what the element looks like.  Sum-product messages pass from the
leaves to the root and back, which gives each element's exact probability of being content
given the whole page.  The potentials are learned from labelled pages.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements inside a line of text; their text belongs to the block around them.
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s "
                    "samp small span strike strong sub sup time tt u var".split())
_NOT_TEXT = frozenset("script style template noscript".split())
_CLOSED_BY_ITSELF = {"li": ("ul", "ol"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",),
                     "td": ("tr", "table"), "th": ("tr", "table"), "option": ("select",)}
_HINTS = {"ad": "ad ads advert advertisement sponsored promo banner",
          "menu": "nav menu navigation breadcrumb breadcrumbs pagination share social",
          "side": "sidebar side aside related widget header footer",
          "notice": "cookie consent notice popup modal newsletter subscribe alert",
          "comment": "comment comments reply replies discussion",
          "main": "content article post entry main story text body"}
_HINT_OF = {word: hint for hint, words in _HINTS.items() for word in words.split()}


class PageTree(HTMLParser):
    """Block elements of a page with parents before children, and its text in order."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.hints = ["page"], [-1], [""]
        self.marks: list[str] = [""]
        self.pieces: list[tuple[int, list[str]]] = []
        self.open = [0]
        self.opened: Counter[str] = Counter()  # open elements of each tag, to search only for those there are
        self.links = 0
        self.lengths, self.linked = [0], [0]
        self.feed(html)
        self.close()

    def _leave(self, depth: int) -> None:
        self.opened.subtract(self.tags[node] for node in self.open[depth:])
        del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _INLINE:
            self.links += tag == "a"
            return
        if tag in _VOID:
            self.handle_data(" ")
            return
        scope = _CLOSED_BY_ITSELF.get(tag)
        ends = self.opened["p"] or (scope and self.opened[tag])
        for depth in range(len(self.open) - 1, 0, -1) if ends else ():
            name = self.tags[self.open[depth]]
            if name == "p" or (scope and name == tag):
                self._leave(depth)
                break
            if scope is None or name in scope:
                break
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        hint = next((h for w in re.findall("[a-z]+", names.lower()) if (h := _HINT_OF.get(w))), "")
        self.open.append(len(self.tags))
        self.opened[tag] += 1
        self.tags.append(tag)
        self.parents.append(self.open[-2])
        self.hints.append(hint)
        self.marks.append(next((v or "" for k, v in attrs if k == "data-label"), ""))
        self.lengths.append(0)
        self.linked.append(0)

    def handle_endtag(self, tag: str) -> None:
        if tag in _INLINE:
            self.links = max(0, self.links - (tag == "a"))
            return
        for depth in range(len(self.open) - 1, 0, -1) if self.opened[tag] else ():
            if self.tags[self.open[depth]] == tag:
                self._leave(depth)
                self.links = 0
                break

    def handle_data(self, data: str) -> None:
        node = self.open[-1]
        if self.tags[node] in _NOT_TEXT:
            return
        if self.pieces and self.pieces[-1][0] == node:
            self.pieces[-1][1].append(data)
        else:
            self.pieces.append((node, [data]))
        self.lengths[node] += len(data)
        self.linked[node] += len(data) if self.links else 0

    def looks(self, node: int) -> list[str]:
        """What an element looks like, as independent clues."""
        length = self.lengths[node]
        share = round(2 * self.linked[node] / length) if length else 0
        return [f"tag {self.tags[node]}", f"hint {self.hints[node]}", f"links {share}",
                f"length {min(5, int(2 * math.log10(length + 1)))}"]


class ContentModel:
    """Log potentials, counted from labelled pages."""

    def __init__(self) -> None:
        self.edges = [[0.0, 0.0], [0.0, 0.0]]
        self.clues: dict[str, tuple[float, float]] = {}

    def fit(self, pages: list[str]) -> ContentModel:
        """Learn from pages whose elements carry ``data-label="content"`` if they are."""
        edges, seen, totals = [[1.0, 1.0], [1.0, 1.0]], defaultdict(lambda: [0.5, 0.5]), [1.0, 1.0]
        for page in pages:
            tree = PageTree(page)
            labels = [int(m == "content") for m in tree.marks]
            for node in range(1, len(labels)):
                edges[labels[tree.parents[node]]][labels[node]] += 1
                totals[labels[node]] += 1
                for clue in tree.looks(node):
                    seen[clue][labels[node]] += 1
        self.edges = [[math.log(x / sum(row)) for x in row] for row in edges]
        self.clues = {c: (math.log(n[0] / totals[0]), math.log(n[1] / totals[1]))
                      for c, n in seen.items()}
        return self

    def marginals(self, tree: PageTree) -> list[float]:
        """Probability that each element is content."""
        n, edges = len(tree.tags), self.edges
        own = [[0.0, -30.0]]
        for node in range(1, n):
            found = [self.clues[c] for c in tree.looks(node) if c in self.clues]
            own.append([sum(f[0] for f in found), sum(f[1] for f in found)])
        belief, up = [list(o) for o in own], [(0.0, 0.0)] * n
        for node in range(n - 1, 0, -1):  # children come after their parents
            a, b = belief[node]
            up[node] = tuple(_log_add(edges[p][0] + a, edges[p][1] + b) for p in (0, 1))
            parent = belief[tree.parents[node]]
            parent[0] += up[node][0]
            parent[1] += up[node][1]
        out = [0.0]
        for node in range(1, n):
            whole = belief[tree.parents[node]]
            rest = [whole[p] - up[node][p] for p in (0, 1)]  # all that is not below this element
            for c in (0, 1):
                belief[node][c] += _log_add(rest[0] + edges[0][c], rest[1] + edges[1][c])
            top = _log_add(*belief[node])
            belief[node] = [x - top for x in belief[node]]
            out.append(math.exp(belief[node][1]))
        return out


def _log_add(a: float, b: float) -> float:
    high, low = (a, b) if a > b else (b, a)
    return high + math.log1p(math.exp(low - high))


def labelled_pages(count: int = 300, seed: int = 3) -> list[str]:
    """Made-up training pages in many layouts, labelled as they are built."""
    rng = random.Random(seed)

    def words(low: int, high: int) -> str:
        return " ".join("x" * rng.randint(2, 9) for _ in range(rng.randint(low, high)))

    def links(n: int) -> str:
        return "".join(f'<li><a href="#">{words(1, 2)}</a></li>' for _ in range(n))

    def box(tag: str, name: str, inner: str) -> str:
        return f'<{tag} class="{name}">{inner}</{tag}>' if name else f"<{tag}>{inner}</{tag}>"

    around = [
        lambda: box("nav", rng.choice(["", "menu"]), f"<ul>{links(rng.randint(3, 8))}</ul>"),
        lambda: box("header", "", f"<div>{words(1, 4)}</div>"),
        lambda: box("footer", "", words(3, 25)), lambda: box("footer", "", f"<p>{words(3, 25)}</p>"),
        lambda: box("aside", rng.choice(["", "sidebar"]), f"<h3>{words(1, 3)}</h3><p>{words(5, 30)}</p>"),
        lambda: box("div", rng.choice(["ad", "banner", "promo"]), words(3, 30)),
        lambda: box("div", "ad", f"<p>{words(3, 30)}</p>"),
        lambda: box("div", rng.choice(["cookie", "notice", "newsletter"]), f"<p>{words(5, 20)}</p>"),
        lambda: box("form", "", f"<div>{words(1, 5)}</div><button>{words(1, 1)}</button>"),
        lambda: box("section", "comments", "".join(
            f'<div class="comment"><p>{words(3, 40)}</p></div>' for _ in range(rng.randint(1, 6)))),
        lambda: box("div", "related", f"<ul>{links(4)}</ul>")]

    plain = [("div", ""), ("div", "wrap"), ("section", "")]

    def content() -> str:
        mark = 'data-label="content"'
        blocks = [f"<h1 {mark}>{words(2, 10)}</h1>"]
        for _ in range(rng.randint(1, 14)):
            kind = rng.random()
            if kind < 0.62:
                blocks.append(f"<p {mark}>{words(1, 120)}</p>")
            elif kind < 0.66:  # verses and transcripts
                blocks.extend(f"<p {mark}>{words(1, 3)}</p>" for _ in range(rng.randint(5, 40)))
            elif kind < 0.7:
                blocks.append(f'<p {mark}><a href="#">{words(2, 30)}</a> {words(1, 5)}</p>')
            elif kind < 0.82:
                tag = rng.choice(["h2", "h2", "h3", "h3", "h4", "h5", "h6"])
                blocks.append(f"<{tag} {mark}>{words(1, 6)}</{tag}>")
            elif kind < 0.87:  # references
                items = "".join(f'<li {mark}><a href="#">{words(1, 12)}</a></li>'
                                for _ in range(rng.randint(2, 12)))
                tag = rng.choice(["ul", "ol"])
                blocks.append(f"<{tag} {mark}>{items}</{tag}>")
            elif kind < 0.91:
                items = "".join(f"<li {mark}>{words(2, 20)}</li>" for _ in range(3))
                blocks.append(f"<ul {mark}>{items}</ul>")
            elif kind < 0.94:
                blocks.append(f"<blockquote {mark}><p {mark}>{words(5, 40)}</p></blockquote>")
            elif kind < 0.96:
                blocks.append(f"<pre {mark}>{words(5, 40)}</pre>")
            elif kind < 0.98:
                cells = "".join(f"<td {mark}>{words(1, 4)}</td>" for _ in range(4))
                blocks.append(f"<table {mark}><tr {mark}>{cells}</tr></table>")
            else:
                blocks.append(rng.choice(around)())
        # Articles come in parts: some in sections or divs, named for their place on the page or not at all.
        parts, at = [], 0
        while at < len(blocks):
            size = rng.choice([1, 2, 3, len(blocks)])
            part, at = "".join(blocks[at:at + size]), at + size
            tag, name = rng.choice(plain)
            parts.append(f'<{tag} class="{name}" {mark}>{part}</{tag}>' if rng.random() < 0.25 else part)
        tag, name = rng.choice([("article", ""), ("article", ""), ("article", "post"), ("main", ""),
                                ("div", "content"), ("div", "entry"), *plain])
        return f'<{tag} class="{name}" {mark}>{"".join(parts)}</{tag}>'

    pages = []
    for _ in range(count):
        before, after = ("".join(rng.choice(around)() for _ in range(rng.randint(1, 4))) for _ in "ab")
        body = f"{before}{content()}{after}"
        if rng.random() < 0.3:
            body = box(*rng.choice(plain), body)
        pages.append(f"<html><head><title>{words(1, 9)}</title><style>p</style></head>"
                     f"<body>{body}</body></html>")
    return pages


def extract_main_text(html: str | None, model: ContentModel) -> str:
    """Text of the content elements in page order; empty for null or a page without any.

    White space inside a block becomes one space, and one space joins the blocks.
    """
    if not html:
        return ""
    tree = PageTree(html)
    content = model.marginals(tree)
    return " ".join(w for node, parts in tree.pieces if content[node] > 0.5
                    for w in "".join(parts).split())


def main_text(html: Column, model: ContentModel) -> Column:
    """Column of the main text of each page."""

    @F.pandas_udf("string")
    def run(pages: pd.Series) -> pd.Series:
        return pages.map(lambda page: extract_main_text(page, model))

    return run(html)


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length ``n_chars`` for each page."""
    model = ContentModel().fit(labelled_pages())
    return (pages.select("page_id", "url", main_text(F.col("html"), model).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
