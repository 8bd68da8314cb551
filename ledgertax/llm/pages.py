"""Main text of web pages, by consensus on where a host keeps it.

A single page can mislead: a short article beside a long list of links, or an
unusual layout.  Pages of one host share a template, so every page scores its
containers (text in sentences counts for one, links against it), and the scores
of equal paths are added up per host.  A path is the tags and classes from the
root, without numbers.  Each page is then read again at the winning path of its
host; a page that lacks it uses its own best container.

Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
comments are left out wherever they stand.  A class or id only hints at them: an
element that it marks stays if it holds the page's article.  The text is one line per block, with
character references decoded and white space inside a block reduced to one space.

Reading a page takes time in proportion to its length, also where tags are never closed
or nested thousands deep.

Defined cases: a null, empty or textless page gives an empty text; pages without
a usable address form one group; repeated rows give repeated results; an empty
table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sizing import bounded_broadcast

WITHOUT_TEXT = r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title|textarea|svg|iframe|object)\b[^>]*+>.*?(?:</\1\s*+>|\Z)|<([!?])[^>]*+>"
#: Markup, or else the start of a tag that never ends; possessive, so that no part of a page is tried twice.
MARKUP = re.compile(WITHOUT_TEXT + r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|(<)(?=[/!?]?[a-zA-Z])""", re.S | re.I)
#: The same with quotes as plain characters.
UNQUOTED_MARKUP = re.compile(WITHOUT_TEXT + r"|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>|(<)(?=[/!?]?[a-zA-Z])", re.S | re.I)
ATTRIBUTE = re.compile(r"""([a-zA-Z-]+)\s*(?:=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")

#: Elements that end one block of text and begin another.
BLOCKS = frozenset("address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split())
#: Elements that may hold the main text.
CONTAINERS = frozenset("article body div main section td".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
LEFT_OUT = frozenset("aside audio button canvas dialog footer form head input map menu nav select video".split())
LEFT_OUT_ROLES = frozenset("alert banner complementary contentinfo dialog menu menubar navigation search".split())
#: Words in a class or id that mark what isn't part of the article.
LEFT_OUT_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer gdpr header masthead menu modal nav navbar navigation "
    "newsletter notice notices pager pagination popup promo promoted promotion related replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: What these mark may hold articles and much text of its own.
COMMENT_WORDS = frozenset("comment comments disqus promo promoted related replies reply sponsored".split())
#: Before "header", these mark the headline of an article.
ARTICLE_WORDS = frozenset("article content entry page post story".split())
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Element(NamedTuple):
    """An open element: its container (an index, or -1) and whether its text is left out.

    ``doubt`` is the place of the element whose name alone is the reason for that, or -1."""

    tag: str
    path: int
    depth: int
    container: int
    left_out: bool
    links: bool
    doubt: int = -1
    in_article: bool = False


def _markup(html: str) -> Iterator[re.Match[str]]:
    """Comments, scripts and the like as a whole, and tags.

    From a tag on whose quotes are never closed, all tags end at the next ">"; without one, the rest is text."""
    at = 0
    for pattern in (MARKUP, UNQUOTED_MARKUP):
        for m in pattern.finditer(html, at):
            if m[6]:
                at = m.start()
                break
            yield m
        else:
            return


@lru_cache(1 << 16)
def _deeper(path: int, step: str) -> int:
    """The number of the path that leads one step on; a digest, so that deep pages need no long paths."""
    return int.from_bytes(blake2b(f"{path} {step}".encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def _attributes(source: str) -> dict[str, str]:
    return {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(source)} if "=" in source or source.strip(" /\n\t") else {}


def _is_marked(name: str, in_article: bool) -> bool:
    """Whether the first or last part of a class or id is on the list; those between describe a layout."""
    parts = [part.lower() for part in NAME_PARTS.findall(name)]
    if not parts or name.startswith(("has-", "no-", "with-")):
        return False
    if "header" in (parts[0], parts[-1]) and (in_article or len(parts) > 1 and (parts[-1] != "header" or parts[-2] in ARTICLE_WORDS)):
        parts = [part for part in parts if part != "header"] or [""]
    return parts[0] in LEFT_OUT_WORDS or parts[-1] in LEFT_OUT_WORDS


def _left_out(tag: str, attributes: dict[str, str], in_article: bool) -> str:
    """Why an element is left out: for "certain", by its whole "name", by a "part" of it, or not at all."""
    if tag in LEFT_OUT or tag == "header" and not in_article:
        return "certain"
    if not attributes or tag in ("html", "body"):
        return ""
    if attributes.get("role", "").lower() in LEFT_OUT_ROLES or "hidden" in attributes or attributes.get("aria-hidden") == "true" or re.search(r"display\s*:\s*none", attributes.get("style", "")):
        return "certain"
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
    if any(name.lower() in LEFT_OUT_WORDS and not (in_article and name.lower() == "header") for name in names):
        return "name"
    # In the names of articles, words such as has-comments describe the page.
    return "part" if tag not in ("article", "main") and any(_is_marked(name, in_article) for name in names) else ""


class Page:
    """The blocks of a page and the containers they lie in."""

    def __init__(self, html: str, kept: frozenset[int] = frozenset()):
        """``kept``: places of elements that stay whatever their names say."""
        self._kept = kept
        self._doubted: dict[int, int] = {}  # characters outside links that only a name leaves out
        self._by_part: set[int] = set()
        self._comments: set[int] = set()
        self._around_articles: set[int] = set()
        self._has_article = False
        self.paths: list[int] = []
        self.depths: list[int] = []
        self.parents: list[int] = []
        self.blocks: list[tuple[int, str, int]] = []  # container, text, characters in links
        self._text: list[str] = []
        self._linked = 0
        stack = [Element("", 0, 0, -1, False, False)]
        self._open_tags: Counter[str] = Counter()
        at = 0
        for m in _markup(html):
            self._add(html[at : m.start()], stack[-1])
            at = m.end()
            if m[4] is None:
                continue
            tag = m[4].lower()
            if tag in BLOCKS:
                self._end_block(stack[-1].container)
            elif tag == "br":
                self._text.append(" ")
            if m[3]:
                while self._open_tags[tag]:
                    closed = stack.pop().tag
                    self._open_tags[closed] -= 1
                    if closed == tag:
                        break
            elif tag not in VOID and (tag in CONTAINERS or tag in ("a", "html") or not m[5].endswith("/")):
                self._open(tag, m[5], stack, m.start())
        self._add(html[at:], stack[-1])
        self._end_block(stack[-1].container)
        if again := self._wrongly_left_out():
            self.__init__(html, kept | again)

    def _wrongly_left_out(self) -> frozenset[int]:
        """Elements that hold the only article, or else most of the page's text, or all of it."""
        if self._has_article or not (self._doubted or self._around_articles):
            return frozenset()
        shown = sum(len(text) - linked for _, text, linked in self.blocks)
        total = shown + sum(self._doubted.values())
        return frozenset(self._around_articles or (p for p, n in self._doubted.items() if 2 * n > total and (p in self._by_part - self._comments or not shown)))

    def _open(self, tag: str, source: str, stack: list[Element], place: int) -> None:
        if tag in ("p", "li", "td", "th", "tr", "dd", "dt", "option") and stack[-1].tag == tag:
            self._open_tags[stack.pop().tag] -= 1  # their end tags may be missing
        above = stack[-1]
        attributes = _attributes(source)
        in_article = above.in_article or above.tag in ("article", "main")
        container, path, depth = above.container, above.path, above.depth
        if tag in BLOCKS and tag not in ("p", "li"):
            names = sorted({re.sub(r"\d+", "", name) for name in attributes.get("class", "").split()} - {""})
            path, depth = _deeper(path, ".".join([tag, *names])), depth + 1
        if tag in CONTAINERS and not in_article:
            container = len(self.paths)
            self.paths.append(path)
            self.depths.append(depth)
            self.parents.append(above.container)
        why = "" if place in self._kept else _left_out(tag, attributes, in_article)
        doubt = above.doubt if above.left_out and not why else place if why in ("name", "part") and not above.left_out else -1
        if why == "part":
            self._by_part.add(place)
        if doubt == place and any(part.lower() in COMMENT_WORDS for part in NAME_PARTS.findall(f"{attributes.get('class', '')} {attributes.get('id', '')}")):
            self._comments.add(place)
        if tag in ("article", "main"):
            if not (above.left_out or why):
                self._has_article = True
            elif doubt not in (-1, place) and (tag == "main" or doubt not in self._comments):
                self._around_articles.add(doubt)
        self._open_tags[tag] += 1
        stack.append(Element(tag, path, depth, container, above.left_out or bool(why), above.links or tag == "a", doubt, in_article))

    def _add(self, text: str, inside: Element) -> None:
        if text and not inside.left_out:
            self._text.append(text)
            if inside.links:
                self._linked += len(text)
        elif inside.doubt >= 0 and not inside.links:
            self._doubted[inside.doubt] = self._doubted.get(inside.doubt, 0) + len(text.strip())

    def _end_block(self, container: int) -> None:
        if self._text:
            text = " ".join(unescape("".join(self._text)).split())
            if text:
                self.blocks.append((container, text, self._linked))
            self._text, self._linked = [], 0

    def scores(self) -> dict[int, int]:
        """By container: characters of text outside links less those in links."""
        scores = [0] * (len(self.parents) + 1)  # the last one is the page's own, for text in no container
        for container, text, linked in self.blocks:
            scores[container] += len(text) - 3 * linked
        for container in range(len(self.parents) - 1, -1, -1):
            scores[self.parents[container]] += scores[container]
        return {c: s for c, s in enumerate(scores[:-1]) if s > 0}

    def text_at(self, path: int | None) -> str:
        """The text of all containers with this path, or else of the best one."""
        chosen = {i for i, p in enumerate(self.paths) if p == path}
        text = self._inside(chosen) if chosen else ""
        if not text:
            scores = self.scores()
            text = self._inside({max(scores, key=lambda c: (scores[c], self.depths[c]))} if scores else {-1})
        return text

    def _inside(self, chosen: set[int]) -> str:
        inside = {-1: -1 in chosen}
        for i, parent in enumerate(self.parents):
            inside[i] = i in chosen or inside[parent]
        return "\n".join(text for container, text, _ in self.blocks if inside[container])


def host_votes(pages: DataFrame) -> DataFrame:
    """The path with the highest total score of each host, the innermost of equals; ``pages`` has ``host`` and ``html``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes: Counter[tuple[str | None, int, int]] = Counter()
            for host, html in zip(batch.column("host").to_pylist(), batch.column("html")):
                page = Page(html.as_py())
                for container, score in page.scores().items():
                    votes[host, page.paths[container], page.depths[container]] += score
            hosts, paths, depths = zip(*votes) if votes else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(paths, pa.int64()), pa.array(depths, pa.int32()), pa.array(votes.values(), pa.int64())], names=["host", "path", "depth", "score"])

    votes = pages.select("host", "html").mapInArrow(run, "host string, path long, depth int, score long").groupBy("host", "path", "depth").agg(F.sum("score").alias("score"))
    return votes.groupBy(F.col("host").alias("of_host")).agg(F.max_by("path", F.struct("score", "depth", "path")).alias("path"))


def main_texts(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """The main text of every page and its length."""
    host = F.lower(F.regexp_extract(F.col(url), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), host.alias("host"), F.coalesce(F.col(html), F.lit("")).alias("html"))
    winners = bounded_broadcast(host_votes(rows).checkpoint())
    kind = rows.schema["page_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [Page(html.as_py()).text_at(path) for html, path in zip(batch.column("html"), batch.column("path").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    found = rows.join(winners, F.col("host").eqNullSafe(F.col("of_host")), "left").select("page_id", "url", "html", "path")
    return found.mapInArrow(run, f"page_id {kind}, url string, text string, n_chars long")
