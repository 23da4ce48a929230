"""Main text of web pages, by the template that the pages of a host share.

A page is a series of tokens: its elements, each known by its path, and its blocks of text. Tokens that occur equally often on each
page of a host share an occurrence vector and form a class; a class with elements on enough pages is
part of the host's template. Its innermost element that holds nearly all prose is a slot, and slots of rarer classes
nest in those of wider ones. The main text is what stands in the innermost slot of a page once template text, that is blocks in
a class with elements, and parts with another role, such as menus, are gone.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelwatch.llm.tables import save

#: Pages on which a class must occur, or all pages of a smaller host.
CLASS_PAGES = 3
#: Different pages on which a text must occur to be part of the template.
TEXT_PAGES = 10
#: Share of prose and of headings that a slot holds.
SLOT_SHARE = 0.9

_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike "
                    "strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_HEADINGS = frozenset("h1 h2".split())
_CONTAINERS = frozenset("body div section article main td center".split())
#: Elements that end an open one of the same group, up to the element that holds the group.
_ENDS = {tag: (group.split(), bounds.split()) for group, bounds in
         (("li", "ul ol menu"), ("dt dd", "dl"), ("tr", "table"), ("td th", "tr table"), ("option", "select")) for tag in group.split()}
_OTHER_TAGS = frozenset("aside audio button canvas datalist dialog footer form head iframe menu nav noscript object script select style svg template "
                        "textarea title video".split())
_OTHER_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog menu navigation search".split())
#: Words in the class or id of parts that are not the article.
_OTHER_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer discussion disqus footer gdpr "
    "header login masthead menu modal nav navbar navigation newsletter notice notices notification overlay pager pagination popup promo promoted related replies "
    "respond search share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget widgets".split())
#: Words that say that a name speaks of the page as a whole, as in "has-sidebar".
_LAYOUT_WORDS = frozenset("article body has layout no page with without".split())
_PIECES = re.compile(r"[a-z]+")


class Page(HTMLParser):
    """Elements (tag, path and parent) and blocks (element and text) of a page; inline elements and ``<br>`` break no block."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.paths, self.parents, self.other = [""], [""], [-1], [False]
        self.blocks: list[tuple[int, str]] = []
        self._open, self._text = [0], []
        self.feed(html)
        self.close()
        self._end_block()
        self._settle()

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.blocks.append((self._open[-1], text))
        self._text.clear()

    def _close_to(self, depth: int) -> None:
        self._end_block()
        del self._open[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _INLINE:
            return
        if tag == "br":
            self._text.append(" ")
            return
        self._end_block()
        if tag in _VOID:
            return
        ends, bounds = _ENDS.get(tag, ((), ()))
        for depth in range(len(self._open) - 1, 0, -1):
            name = self.tags[self._open[depth]]
            if name in ends or name == "p":
                del self._open[depth:]
            if name in bounds or not ends:
                break
        parent, given = self._open[-1], dict(attrs)
        names = f"{given.get('class') or ''} {given.get('id') or ''}".lower().split()
        other = tag in _OTHER_TAGS or (given.get("role") or "").lower() in _OTHER_ROLES or "hidden" in given
        if not other and tag not in ("html", "body", "main", "article"):
            words = (_PIECES.findall(name) for name in names)
            other = any(not _OTHER_WORDS.isdisjoint(w) and _LAYOUT_WORDS.isdisjoint(w) for w in words)
        elif tag == "article":
            other = any(not _OTHER_WORDS.isdisjoint(_PIECES.findall(name)) for name in names if "comment" in name)
        self.tags.append(tag)
        self.paths.append(f"{self.paths[parent]}>{'.'.join([tag, *(re.sub(r'[0-9]+', '', name) for name in names)])}")
        self.parents.append(parent)
        self.other.append(other)
        self._open.append(len(self.tags) - 1)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag == "svg":
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in _INLINE or tag in _VOID:
            return
        for depth in range(len(self._open) - 1, 0, -1):
            if self.tags[self._open[depth]] == tag:
                self._close_to(depth)
                return
        self._end_block()

    def handle_data(self, data: str) -> None:
        self._text.append(data)

    def _settle(self) -> None:
        """Pass roles down. A form around an article, and the header of an article, are part of the page's main text."""
        holds, inside = [False] * len(self.tags), [False] * len(self.tags)
        for k in range(len(self.tags) - 1, 0, -1):
            holds[self.parents[k]] |= holds[k] or self.tags[k] in ("article", "main", "h1")
        for k in range(1, len(self.tags)):
            parent, tag = self.parents[k], self.tags[k]
            inside[k] = inside[parent] or tag == "article"
            if tag == "form" and holds[k]:
                self.other[k] = False
            if tag == "header" and not inside[k]:
                self.other[k] = True
            self.other[k] = self.other[k] or self.other[parent]

    def prose(self) -> list[tuple[int, str]]:
        """The blocks outside parts with another role."""
        return [(k, text) for k, text in self.blocks if not self.other[k]]

    def above(self, k: int) -> Iterator[int]:
        """An element and those around it, innermost first."""
        while k >= 0:
            yield k
            k = self.parents[k]


def text_token(path: str, text: str) -> int:
    return int.from_bytes(hashlib.blake2b(f"{path}|{text}".encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def _tokens(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each different token of a page, with how often it occurs and how much of the page's prose and headings it holds."""
    for frame in frames:
        rows = []
        for host, key, html in frame.itertuples(index=False):
            page = Page(html)
            blocks = page.prose()
            held, heads = Counter(), Counter()
            for k, text in blocks:
                for up in page.above(k):
                    held[up] += len(text)
                    heads[up] += page.tags[k] in _HEADINGS
            kind = text_token("", max((text for _, text in blocks), key=len, default="")) & 63
            elements: dict[str, list] = {}
            for k, path in enumerate(page.paths):
                if not page.other[k]:
                    known = elements.setdefault(path, [0, 0, 0, page.tags[k] in _CONTAINERS])
                    known[0] += 1
                    known[1] += held[k]
                    known[2] += heads[k]
            rows += [(host, text_token(path, ""), key, n, path if slot else None, True, chars, held[0], h, heads[0], 0) for path, (n, chars, h, slot) in elements.items()]
            rows += [(host, token, key, n, None, False, 0, 0, 0, 0, 1 << kind if kind < 63 else -1 << 63)
                     for token, n in Counter(text_token(page.paths[k], text) for k, text in blocks).items()]
        yield pd.DataFrame(rows, columns=[c.split()[0] for c in _TOKENS.split(", ")])


_TOKENS = "host string, token long, page long, n int, path string, element boolean, chars long, all_chars long, heads long, all_heads long, kinds long"


def deduce_templates(pages: DataFrame) -> DataFrame:
    """The template of each host in ``pages`` (``host``, ``key`` and ``html``): ``slots`` (paths) and ``fixed`` (tokens of template text).

    Occurrence vectors are compared by two sums of hashes, so a host of any number of pages takes no more than one row for each
    of its tokens, and a class is never larger than a page.
    """
    seen = pages.where("html is not null").mapInPandas(_tokens, _TOKENS)
    hashed = F.xxhash64("page", "n")
    tokens = seen.groupBy("host", "token").agg(
        F.count("*").alias("pages"), F.sum(hashed.bitwiseAND(0xFFFFFFFF)).alias("low"), F.sum(F.shiftrightunsigned(hashed, 32)).alias("high"),
        F.max("path").alias("path"), F.max("element").alias("element"), F.bit_count(F.bit_or("kinds")).alias("kinds"),
        (F.sum("chars") >= SLOT_SHARE * F.sum("all_chars")).alias("most_prose"), (F.sum("heads") >= SLOT_SHARE * F.sum("all_heads")).alias("most_heads"))
    slot = F.when(F.col("most_prose") & F.col("most_heads"), F.col("path"))
    fixed = F.when(~F.col("element") & (F.col("kinds") >= TEXT_PAGES), F.col("token"))
    classes = tokens.where(F.col("element") | (F.col("kinds") >= TEXT_PAGES)).groupBy("host", "pages", "low", "high").agg(
        F.max_by(slot, F.length(slot)).alias("slot"), F.max("element").alias("has_element"), F.collect_list(fixed).alias("fixed"))
    everywhere = F.max(F.struct("pages")).getField("pages")  # the page itself is a token, so one class has all pages
    templates = classes.where("has_element").groupBy("host").agg(everywhere.alias("all"), F.collect_list(F.struct("pages", "slot", "fixed")).alias("classes"))
    valid = F.filter("classes", lambda c: c.pages >= F.least(F.col("all"), F.lit(CLASS_PAGES)))
    return templates.select("host", F.filter(F.transform(valid, lambda c: c.slot), lambda s: s.isNotNull()).alias("slots"),
                            F.flatten(F.transform(valid, lambda c: c.fixed)).alias("fixed"))


def main_text(html: str, slots: set[str], fixed: set[int]) -> str:
    """The blocks of a page's innermost slot, or of the articles in it, without template text."""
    page = Page(html)
    blocks = page.prose()
    inner = max((path for path in page.paths if path in slots), key=len, default="")
    ways = [(list(page.above(k)), text) for k, text in blocks]
    ways = [(way, text) for way, text in ways if any(page.paths[k] == inner for k in way)]
    for tag in ("article", "main"):
        chosen = [(way, text) for way, text in ways if any(page.tags[k] == tag for k in way)]
        if chosen:
            ways = chosen
            break
    return "\n\n".join(text for way, text in ways if not fixed or text_token(page.paths[way[0]], text) not in fixed)


def extract_pages(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars`` (its code points).

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored. White space in a block becomes one
    space, and blocks are joined by an empty line. A null page, or one without an article, gives an empty text; pages without an address share the
    template of those without a host. Repeated rows give equal texts, and count as one kind of page when template text is told from
    articles. Long pages are read whole. An empty table gives an empty result.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[A-Za-z][\w+.-]*://([^/?#]*)", 1), F.lit("")))
    hosted = pages.select("page_id", "url", host.alias("host"), "html")
    # Written first, so that its size decides how it reaches the pages.
    templates = save(deduce_templates(hosted.select("host", F.xxhash64("page_id", "url").alias("key"), "html")), "templates")

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = ["" if html is None else main_text(html, set(() if slots is None else slots), set(() if fixed is None else fixed))
                     for html, slots, fixed in zip(frame.html, frame.slots, frame.fixed)]
            yield frame[["page_id", "url"]].assign(text=texts, n_chars=[len(t) for t in texts])

    id_type = pages.schema["page_id"].dataType.simpleString()
    return hosted.join(templates, "host", "left").select("page_id", "url", "html", "slots", "fixed").mapInPandas(
        run, f"page_id {id_type}, url string, text string, n_chars long")
