"""Main text of web pages, by the paths that the pages of a host agree on.

The containers of each page are scored by the running text below them. Every page
votes for the path of its best container, written as tags and classes without
numbers, and each host settles on the path with most votes. The text is then read
from the containers on that path; a page that has none follows its own best one.
"""

from __future__ import annotations

import html as html_lib
import re
from collections import Counter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefold.llm.common import saved, table
from storefold.llm.url_rules import with_host_and_path

# Text up to the end tag, whatever it looks like.
_RAW = "script|style|textarea|title|iframe"
_TOKEN = re.compile(
    r"<!--(?:.*?-->|.*)"
    rf"|<(?P<raw>{_RAW})(?=[\s/>])[^>]*(?:>.*?</(?P=raw)\s*>|.*)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?>[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[/!?a-z][^>]*(?:>|$)", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data dfn em font i img input ins kbd
label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr del
math semantics mrow mi mo mn ms mtext mspace msup msub msubsup mmultiscripts mprescripts mfrac msqrt
mroot mover munder munderover mtable mstyle mpadded mphantom menclose merror mfenced maction""".split())
VOID = frozenset("area base col embed hr img input link meta param source track wbr br".split())
# Elements within a text that show none of their own.
SILENT_TAGS = frozenset("svg object select noscript template".split())
_SELF_CLOSED = re.compile(r"""(?:^|[\s"'])/$""")
# Within these tags, or names in class, id or role, lies no article text.
ASIDE_TAGS = frozenset("nav header footer aside button dialog menu head".split())
ASIDE_NAMES = frozenset("""ad ads adv advert adverts advertisement advertising banner sponsor sponsored
promo promotion nav navbar navigation menu breadcrumb breadcrumbs header masthead footer sidebar side
aside comment comments respond disqus reply replies cookie cookies consent notice notices alert popup
modal newsletter subscribe signup share sharing social related recommended form login search widget
toolbar complementary contentinfo""".split())
# Readers' comments can be longer than the article, so their length says nothing.
COMMENT_NAMES = frozenset("comment comments respond disqus reply replies".split())
MAIN_TAGS = frozenset(["article", "main"])
# What follows these in a name only says what else the page has: has-sidebar, no-menu.
_MENTION = re.compile(r"(?:^|[-_])(?:has|with|without|no)(?:[-_]|$)")
# An opened element of this kind closes an open one of the same group.
_CLOSES = {t: g for g in (("p",), ("li",), ("dt", "dd"), ("tr",), ("td", "th"), ("option",))
           for t in g}
# These only set words apart.
_CELLS = frozenset("td th mtr mtd annotation annotation-xml".split())


class Named(NamedTuple):
    """A form or an element whose names speak of surroundings; ``number`` tells those of a page apart."""
    number: int
    comments: bool = False
    form: bool = False


class Main(NamedTuple):
    """A main or article element and the named elements around it."""
    number: int
    is_main: bool
    named: tuple[Named, ...]


class Element(NamedTuple):
    """An open element; ``named`` and ``mains`` list what it lies in, itself included."""
    tag: str
    path: str
    aside: bool
    named: tuple[Named, ...] = ()
    mains: tuple[Main, ...] = ()


class Block(NamedTuple):
    """A block of running text, the path of its container and how much of it is links."""
    path: str
    text: str
    linked: int
    heading: bool = False


def _element(tag: str, rest: str, parent: Element, number: int) -> Element:
    names = " ".join(filter(None, (x for m in _NAMES.finditer(rest) for x in m.groups()))).lower()
    words = sorted({re.sub(r"\d+", "", n) for n in names.split()} - {""})
    parts = {w for n in words for w in re.split(r"[-_]+", _MENTION.split(n, maxsplit=1)[0])}
    named, mains = parent.named, parent.mains
    # The header of an article holds its title; only those of pages are surroundings.
    title = tag == "header" and any(not m.is_main for m in mains)
    parts -= {"header"} if title else set()
    if tag in MAIN_TAGS:
        # Single comments are often articles, too.
        mains += () if parts & COMMENT_NAMES else (Main(number, tag == "main", named),)
    # Names on the outermost elements describe the page, not a part of it.
    elif tag == "form" or tag not in ("html", "body") and parts & ASIDE_NAMES:
        named += (Named(number, bool(parts & COMMENT_NAMES), tag == "form"),)
    return Element(tag, "/".join([parent.path, ".".join([tag, *words])]),
                   parent.aside or tag in ASIDE_TAGS and not title, named, mains)


def _running(block: Block) -> int:
    return max(0, len(block.text) - 2 * block.linked)


def _without_surroundings(found: list[tuple[Element, Block]]) -> list[Block]:
    """Blocks outside elements whose names speak of surroundings.

    The main part of a page is its main element, or else its longest article, or else all.
    Names don't count on an element around the main part or around most of the running text
    in it: they describe a layout. An advert longer than a short article stays outside.
    A form is surroundings, too, unless it holds nearly the whole page.
    """
    if not any(e.named for e, _ in found):
        return [b for _, b in found]
    length = Counter()
    for element, block in found:
        for main in element.mains:
            length[main] += _running(block)
    part = max(length, key=lambda m: (m.is_main, length[m]), default=None)
    layout = set(part.named if part else ())
    inside = [(e, b) for e, b in found if not part or part in e.mains]
    own = [(e, b) for e, b in inside if not any(n.comments and n not in layout for n in e.named)]
    held = Counter()
    for element, block in own or inside:
        for named in (None, *element.named):
            held[named] += _running(block)
    layout.update(n for n in held if held[n] > held[None] * (0.9 if n and n.form else 0.5))
    return [b for e, b in found if layout.issuperset(e.named)]


def page_blocks(page: str) -> list[Block]:
    """Blocks of text outside menus, adverts and the like, in page order."""
    found: list[tuple[Element, Block]] = []
    stack = [Element("", "", False)]
    text: list[str] = []
    # Tags that are open within a silent element, from that element on.
    silent: list[str] = []
    linked, in_link, last = 0, False, 0

    def flush():
        nonlocal linked
        if text and not stack[-1].aside:
            words = " ".join(html_lib.unescape("".join(text)).split())
            if words:
                top = stack[-1]
                holder = stack[-2] if top.tag in TEXT_TAGS and len(stack) > 1 else top
                found.append((top, Block(holder.path, words, linked, top.tag in HEADINGS)))
        text.clear()
        linked = 0

    for token in _TOKEN.finditer(page):
        if token.start() > last and not silent:
            text.append(page[last:token.start()])
            linked += in_link * (token.start() - last)
        last = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if silent or tag in SILENT_TAGS:
            if not token["end"]:
                if tag not in VOID and not _SELF_CLOSED.search(token["rest"]):
                    silent.append(tag)
                continue
            if tag in silent:
                while silent.pop() != tag:
                    pass
                continue
            # The end of an element around the silent one ends both.
            if tag not in INLINE and all(e.tag != tag for e in stack):
                continue
            silent.clear()
        if tag in INLINE:
            in_link = not token["end"] if tag == "a" else in_link
        elif tag == "br" or tag in _CELLS:
            text.append(" ")
        elif token["end"]:
            at = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            flush()
            if at:
                del stack[at:]
        else:
            flush()
            if stack[-1].tag == "p" or tag in _CLOSES and _CLOSES[tag] == _CLOSES.get(stack[-1].tag):
                stack.pop()
            if tag not in VOID:
                stack.append(_element(tag, token["rest"], stack[-1], token.start()))
    if not silent:
        text.append(page[last:])
    flush()
    return _without_surroundings(found)


HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote tr caption figcaption address summary".split())


def _below(block: Block, path: str) -> bool:
    return f"{block.path}/".startswith(f"{path}/")


def _with_title_and_sources(blocks: list[Block], path: str) -> str:
    """The widest container around ``path`` whose further links belong to the article.

    These are a linked title before the text, and sources after it. Links of one or two
    words are a menu.
    """
    first = next(i for i, b in enumerate(blocks) if _below(b, path))
    wider = path
    while wider.count("/") > 1:
        wider = wider.rpartition("/")[0]
        added = [(i, b) for i, b in enumerate(blocks) if _below(b, wider) and not _below(b, path)]
        if not all(2 * b.linked <= len(b.text)
                   or (b.heading if i < first else not b.heading and b.text.count(" ") > 1)
                   for i, b in added):
            break
        path = wider if added else path
    return path


def best_path(blocks: list[Block]) -> tuple[str, float]:
    """The container with most running text below it, and its score; links count against it."""
    scores: dict[str, float] = {}
    for block in blocks:
        gain, parts = len(block.text) - 2 * block.linked, block.path.split("/")
        for depth in range(1, len(parts)):
            path = "/".join(parts[:depth + 1])
            main = parts[depth].split(".")[0] in MAIN_TAGS
            scores[path] = scores.get(path, 0) + gain * (1.5 if main else 1)
    if not scores:
        return "", 0.0
    path, score = max(scores.items(), key=lambda x: (x[1], len(x[0]), x[0]))
    return _with_title_and_sources(blocks, path), score


def text_below(blocks: list[Block], path: str | None) -> str:
    """Text of the blocks whose container lies on ``path``, with a blank line between them."""
    inside = [b.text for b in blocks if path and _below(b, path)]
    if not inside and blocks:
        own = best_path(blocks)[0]
        inside = [b.text for b in blocks if _below(b, own)]
    return "\n\n".join(inside)


def host_paths(pages: DataFrame) -> DataFrame:
    """(host, path): the container path that most pages of a host vote for.

    ``pages`` has (host, html). Equal votes go to the path with more text.
    """
    def run(batches):
        for batch in batches:
            votes = [best_path(page_blocks(p or "")) for p in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([v[0] for v in votes], pa.string()),
                 pa.array([v[1] for v in votes], pa.float64())], names=["host", "path", "score"])

    votes = pages.mapInArrow(run, "host string, path string, score double").where("path <> ''")
    counted = votes.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("score").alias("score"))
    return counted.groupBy("host").agg(F.max(F.struct("n", "score", "path"))["path"].alias("path"))


def main_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
               html_col: str = "html") -> DataFrame:
    """(id, url, text) for every row, from the whole page.

    Null and blank pages have empty text. Pages without a host in their url vote as
    one host. Repeated rows are each read; other columns are ignored.
    """
    keyed = with_host_and_path(pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"),
                                            F.col(html_col).alias("html"))).drop("path")
    chosen = saved(host_paths(keyed.select("host", "html")), "host-paths")

    def run(batches):
        for batch in batches:
            texts = [text_below(page_blocks(p or ""), path) for p, path in
                     zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())],
                                             names=[id_col, url_col, "text"])

    id_type = pages.schema[id_col].dataType.simpleString()
    return (keyed.join(chosen, "host", "left").select("id", "url", "html", "path")
            .mapInArrow(run, f"{id_col} {id_type}, {url_col} string, text string"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return main_texts(table(spark, folder, "pages")).withColumn(
        "n_chars", F.char_length("text").cast("long"))
