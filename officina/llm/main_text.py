"""Main text of web pages as the best contiguous run of their words and tags.

Words score positive and tags negative. The weights come from pages whose
markup names the article (``article``, ``main``): how often a word within, or
a tag of, each element lies inside it. One linear scan then finds the run
with the highest sum on any page. Menus, forms, adverts, comments and other
side matter within that run are left out.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Parts that hold no text of the page; without an end they reach to the end of the page.
HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|title|iframe)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
DECLARATION = re.compile(r"<![^>]*>")
# A quote counts only where it begins a value, as in HTML.
TAG = re.compile(r"""<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^>=]|=\s*(?:"[^"]*"|'[^']*'|(?!["'])))*+)>""")
ATTRIBUTE = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)|'([^']*)|([^\s"'>]+))""", re.I)
TAG_TO_BRACKET = re.compile(r"<(/?)([a-zA-Z][a-zA-Z0-9-]*)([^>]*)>")
INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = set("address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr html li main ol p pre section summary table tbody td tfoot th thead tr ul".split())
SIDE = set("nav footer aside form button select dialog menu head".split())
SIDE_WORDS = set("ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer login menu modal nav navbar "
                 "navigation newsletter notice pager pagination popup promo promoted recommended related replies reply search share sharing sidebar social sponsor sponsored subscribe widget".split())
# What may stand beside such a word in a name, as in "comment-list". Other names, such as "share-price", say something else.
LAYOUT_WORDS = set("area article articles bar block bottom box button buttons container form inner item items left link links list main page post posts primary "
                   "right secondary section site slot stories thread top unit user wrapper".split())
ARTICLE = ("article", "main")
# Elements whose closing tag may be left out, and the opening tags that end them then.
ENDED_BY = {
    "p": BLOCKS - set("body caption center dd dt html li summary tbody td tfoot th thead tr".split()) | set("aside center dd dt footer form header hgroup li menu nav search summary".split()),
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "head": {"body"}, "option": {"option", "optgroup"}, "optgroup": {"optgroup"},
    "td": set("td th tr tbody tfoot".split()), "th": set("td th tr tbody tfoot".split()), "tr": set("tr tbody tfoot".split()),
    "thead": {"tbody", "tfoot"}, "tbody": {"tbody", "tfoot"}, "tfoot": {"tbody"},
}
# Within these, such as a list in an item, the opening tags belong to elements further in.
NESTING = BLOCKS - {"address", "div", "p"} | {"button", "object"}
LEAST_WORD, LEAST_TAG = 0.01, 0.1


def ends(side: str, opened: list[str], name: str, closing: bool) -> bool:
    """Whether a tag ends the element ``side`` that has no closing tag of its
    own. ``opened`` holds the elements open within it and is kept up to date."""
    if name in INLINE or name in VOID and name != "hr" or side not in ENDED_BY:
        return False
    if closing:
        if name in opened:
            while opened.pop() != name:
                pass
            return False
        return name not in (side, "p")  # the closing tag of an element around it
    if name in ENDED_BY[side] and not NESTING.intersection(opened):
        return True
    if name not in VOID:
        opened.append(name)
    return False


def tokens(page: str) -> Iterator[tuple[str, bool, str]]:
    """Name, whether it is a closing tag, and attributes of each tag; for text
    an empty name and the text. Every part of the page is read once: after a
    quote without an end, tags end at their first bracket."""
    at, last_bracket, tag_pattern = 0, page.rfind(">"), TAG
    while at < len(page):
        start = page.find("<", at)
        if start != at:
            yield "", False, page[at:start] if start > 0 else page[at:]
        if start < 0:
            return
        if part := HIDDEN.match(page, start):
            at = part.end()
            continue
        if start > last_bracket:
            yield "", False, page[start:]
            return
        tag = tag_pattern.match(page, start)
        if not tag and TAG_TO_BRACKET.match(page, start):
            tag_pattern = TAG_TO_BRACKET
            tag = tag_pattern.match(page, start)
        if tag:
            yield tag[2].lower(), tag[1] == "/", tag[3]
            at = tag.end()
        elif part := DECLARATION.match(page, start):
            at = part.end()
        else:
            yield "", False, "<"
            at = start + 1


def is_side_name(name: str) -> bool:
    parts = {p for p in re.split("[^a-z]+", name.lower()) if p}
    return bool(parts & SIDE_WORDS) and parts <= SIDE_WORDS | LAYOUT_WORDS


def pieces(page: str) -> Iterator[tuple[str, bool, bool, str | None]]:
    """The page in order: element name, whether it is side matter, whether it
    is inside a marked article, and a text or (for a tag) None."""
    side, depth, inside, block = "", 0, 0, "body"
    opened: list[str] = []
    for name, closing, content in tokens(page):
        if not name:
            yield block, bool(side), inside > 0, content
            continue
        if name in ARTICLE:
            inside = max(0, inside + (-1 if closing else 1))
            if not (side and inside > 1):  # side matter that was never closed ends here
                side = ""
        nested = name in opened
        if side and ends(side, opened, name, closing):
            side = ""
        if side:
            if side in ENDED_BY:
                depth = int(not closing or name != side or nested)
            elif name == side:
                depth += -1 if closing else 1
            yield name, True, inside > 0, None
            if not depth:
                side = ""
            continue
        if not closing and name not in VOID:
            marks = {w for v in ATTRIBUTE.findall(content) for w in "".join(v).split()}
            if name in SIDE or any(map(is_side_name, marks)) or (not inside and (name == "header" or marks & {"header", "masthead"})):
                if name not in ("body", "html", *ARTICLE):
                    side, depth, opened = name, 1, []
        if name not in INLINE and name != "br":
            block = "body" if closing else name
        yield name, bool(side), inside > 0, None


def kind(name: str) -> str:
    return name if name in BLOCKS or name in INLINE or name in SIDE else "other"


def learn_weights(pages: DataFrame) -> dict[tuple[str, bool], float]:
    """Weights of words in, and tags of, each kind of element. There are as
    many as kinds of elements in HTML, whatever the number of pages. Side
    matter within an article says nothing about either side."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter = Counter()
            for page in batch.column(0):
                if re.search("<(?:article|main)[ >]", page.as_py() or "", re.I):
                    for name, side, inside, text in pieces(page.as_py()):
                        if not (side and inside):
                            found[kind(name), text is not None, inside] += len(text.split()) if text else text is None
            keys = list(found)
            yield pa.RecordBatch.from_arrays([pa.array([k[i] for k in keys], t) for i, t in enumerate((pa.string(), pa.bool_(), pa.bool_()))] + [pa.array(list(found.values()), pa.int64())], ["kind", "word", "inside", "n"])

    rows = pages.select("html").mapInArrow(run, "kind string, word boolean, inside boolean, n long").groupBy("kind", "word").agg(
        F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("within"), F.sum("n").alias("all")).collect()
    share = {(r["kind"], r["word"]): (r["within"] + 0.5) / (r["all"] + 0.5) for r in rows}
    return {k: max(LEAST_WORD, s) if k[1] else -max(LEAST_TAG, 10 * (1 - s)) for k, s in share.items()}


def best_region(items: list[tuple[str, bool, bool, str | None]], weights: dict[tuple[str, bool], float]) -> slice:
    """The run of pieces with the highest sum, up to the ends of its blocks. On
    pages that mark their article, words outside count nothing."""
    marked = any(inside for _, _, inside, _ in items)
    best, total, start, span = 0.0, 0.0, 0, (0, 0)
    for i, (name, side, inside, text) in enumerate(items):
        if total <= 0:
            total, start = 0.0, i
        if text is None:
            total += -LEAST_TAG if side or inside else weights.get((kind(name), False), -0.5)
        elif not side:
            total += len(text.split()) * (inside if marked else weights.get((kind(name), True), 1.0))
        if total > best:
            best, span = total, (start, i + 1)

    def in_block(i: int) -> bool:
        return items[i][3] is not None or items[i][0] in INLINE

    first, last = span
    while best and first > 0 and in_block(first) and in_block(first - 1):
        first -= 1
    while best and last < len(items) and in_block(last):
        last += 1
    return slice(first, last)


def main_text(page: str | None, weights: dict[tuple[str, bool], float]) -> str:
    items = list(pieces(page or ""))
    blocks, block = [], []
    for name, side, _, text in items[best_region(items, weights)]:
        if text is not None:
            block += [] if side else [text]
        elif name == "br":
            block.append(" ")
        elif name not in INLINE:
            blocks.append(block)
            block = []
    lines = (" ".join(html.unescape("".join(b)).split()) for b in [*blocks, block])
    return "\n".join(line for line in lines if line)


def extract(page: Column, weights: dict[tuple[str, bool], float]) -> Column:
    """The main text of each page, its blocks on lines of their own; empty for
    null and empty pages."""
    def run(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py(), weights) for p in pages], pa.string())

    return F.arrow_udf(run, "string")(page)
