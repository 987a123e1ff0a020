"""The main text of web pages, by text and punctuation ratios of tag paths."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from switchboard.llm.words import blocks, with_id

# One markup token.  Every alternative ends at the end of the page if it is not closed,
# so a page is read once however broken it is.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|iframe|noscript|template|svg|select|button)\b.*?(?:</(?P=raw)\b[^>]*+(?:>|\Z)|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attrs>(?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)(?:>|\Z)"""
    r"|<[!?/][^>]*+(?:>|\Z)", re.I | re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements that run on within a line of text; all others begin a new block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q ruby rb rp rt s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
# Elements without content, which never stay open.
VOID = frozenset("area base col embed hr link meta param source track".split())
# An element that begins closes an open one of these on its own level.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th")}
SCOPES = frozenset("ul ol dl table article section div body".split())

# Parts that are not the article, by element and by words of their class, id or role.
SIDE_ELEMENTS = frozenset("nav footer aside menu dialog".split())
SIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo promoted promotion "
    "related replies search share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget".split())
ARTICLE_PARTS = frozenset("html body main article p h1 h2 h3".split())  # never set aside for a name

PUNCTUATION = re.compile(r"[.,;:!?、。，！？]")
SUPPORT = (1.0, 0.6, 0.14)  # what a path lends to all below itself, its parent and its parent's parent
THRESHOLD = 0.25            # of the best path's score
MOSTLY_LINKS = 0.5
DEEPEST = 500               # elements nested deeper count as if on this level, as in browsers


@dataclass(slots=True)
class Path:
    """A tag path of a page, and what the blocks of text on it add up to."""

    tag: str
    parent: Path | None
    depth: int = 0
    aside: bool = False
    in_form: bool = False
    listed: bool = False
    below: dict = field(default_factory=dict)
    n_blocks: int = 0
    n_chars: int = 0
    n_punctuation: int = 0
    n_linked: int = 0
    support: float = 0.0

    def child(self, tag: str, attrs: str) -> Path:
        if self.depth == DEEPEST:
            return self.parent.child(tag, attrs)
        names = " ".join("".join(m) for m in NAMES.findall(attrs)) if "=" in attrs else ""
        if (tag, names) not in self.below:
            aside = self.aside or tag in SIDE_ELEMENTS or tag == "header" and not self.inside("article")
            if names and tag not in ARTICLE_PARTS:
                aside = aside or not SIDE_NAMES.isdisjoint(w.lower() for w in NAME_WORD.findall(names))
            self.below[tag, names] = Path(tag, self, self.depth + 1, aside, self.in_form or tag == "form")
        return self.below[tag, names]

    def inside(self, tag: str) -> bool:
        path = self
        while path and path.tag != tag:
            path = path.parent
        return path is not None

    def score(self) -> float:
        """Characters and punctuation marks per block, fused into one ratio."""
        if not self.n_blocks or self.n_linked > MOSTLY_LINKS * self.n_chars:
            return 0.0
        return (self.n_chars / self.n_blocks * (1 + self.n_punctuation / self.n_blocks)) ** 0.5


def text_blocks(html: str) -> tuple[list[tuple[Path, str]], list[Path]]:
    """The blocks of text of a page with their tag paths, and all paths, parents first."""
    path = Path("", None)
    paths, found, pieces, linked, in_link = [path], [], [], 0, False

    def end_block() -> None:
        nonlocal linked, in_link
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            found.append((path, text))
            path.n_blocks += 1
            path.n_chars += len(text)
            path.n_punctuation += len(PUNCTUATION.findall(text))
            path.n_linked += min(linked, len(text))
        pieces.clear()
        linked, in_link = 0, False

    def close(tags: tuple[str, ...], scopes: frozenset[str] = frozenset()) -> None:
        nonlocal path
        at = path
        while at.parent and at.tag not in tags and at.tag not in scopes:
            at = at.parent
        if at.tag in tags:
            path = at.parent

    last = 0
    for token in MARKUP.finditer(html):
        if token.start() > last:
            pieces.append(html[last:token.start()])
            linked += in_link * (token.start() - last)
        last = token.end()
        if not token["tag"]:
            continue
        tag = token["tag"].lower()
        if tag in INLINE:
            if tag == "a":
                in_link = not token["end"]
            elif tag == "br":
                pieces.append(" ")
            continue
        end_block()
        if token["end"]:
            close((tag,))
        elif tag not in VOID:
            close(("p",), SCOPES)
            if tag in CLOSES:
                close(CLOSES[tag], SCOPES)
            path = path.child(tag, token["attrs"])
            if not path.listed:
                path.listed = True
                paths.append(path)
    pieces.append(html[last:])
    end_block()
    return found, paths


def main_text(html: str) -> str:
    """The article of a page, one line per block of text."""
    found, paths = text_blocks(html)
    kept = [path for path in paths if path.n_blocks and not path.aside]
    # Some sites put the whole page into a form; else forms are no part of the article.
    if sum(path.n_chars for path in kept if path.in_form) < sum(path.n_chars for path in kept) / 2:
        kept = [path for path in kept if not path.in_form]
    scores = {id(path): path.score() for path in kept}
    for path in kept:
        at = path
        for share in SUPPORT:
            at.support = max(at.support, share * scores[id(path)])
            at = at.parent
            if at is None or at.tag in ("body", "html", "") and path.parent is not at:
                break  # the parts of a page have nothing in common but its body
    for path in paths[1:]:
        path.support = max(path.support, path.parent.support)
    best = max(scores.values(), default=0.0)
    content = {id(path) for path in kept if scores[id(path)] and path.support >= THRESHOLD * best}
    return "\n".join(text for path, text in found if id(path) in content)


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "text"):
        texts = [main_text(html or "") for html in block.column("text").to_pylist()]
        yield pa.record_batch({"id": block.column("id"), "text": pa.array(texts, pa.string())})


def extract_main_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """The article of every page: ``(id, text)``, one row per input row.

    A page is cut into blocks of text, each on the path of elements that leads to it.
    Per path, the characters and the punctuation marks per block are fused into one
    ratio.  Paths then support those beside and below them, so that a headline or a
    short list counts with the paragraphs around it, and paths far below the best
    one are dropped.  So are links, and parts whose element or name marks them as a
    menu, header, footer, sidebar, notice, advert, form or reader comments.

    Within a block white space becomes one space; blocks are joined by line feeds in
    the order of the page.  Null and empty pages give an empty text, repeated rows
    equal ones.  Whole pages are read, however long or broken.  An empty table gives
    an empty result.  ``id_col`` may be a struct of columns to keep; other columns are
    ignored.
    """
    source = pages.select(F.col(id_col).alias("id"), F.col(html_col).cast("string").alias("text"))
    return source.mapInArrow(_extracted, with_id(source, "text string"))
