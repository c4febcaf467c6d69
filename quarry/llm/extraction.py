"""Main text of web pages by two passes over their text blocks."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be by for from has have he in is it not of on or that the this to was were which will with
au aux avec ce dans de des du elle en est et il la le les leur ne ou par pas plus pour que qui sur un une
als auch auf aus bei das dem den der die ein eine er es für im ist mit nicht noch sich sie sind und von wie zu
al como con del el ella era esta lo los más no para pero por se ser si sin su sus también y
""".split())

#: Elements that hold no article text, wherever they stand.
FURNITURE = frozenset("nav footer aside button select dialog menu head iframe".split())
#: Elements that end the current block of text.
BLOCKS = FURNITURE | frozenset("""
address article blockquote body caption center dd details div dl dt fieldset figcaption figure form h1 h2 h3 h4 h5 h6 header
hr html legend li main ol p pre section summary table tbody td tfoot th thead title tr ul
""".split())
#: Elements that the start of another one of the same group closes.
SIBLINGS = {"li": "li", "dt": "item", "dd": "item", "td": "cell", "th": "cell", "tr": "tr", "option": "option"}
#: Words in a class, id or role that mark adverts, notices, comments and the like.
MARKED = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|comments?|cookies?|consent|disqus|modal"
                    r"|newsletter|notice|popup|promo\w*|related|replies|sponsor\w*|subscribe)(?:$|[\s_-])", re.I)
#: Words that mark page furniture, but also stand in the names of wrappers, such as ``no-sidebar``.
LAYOUT = re.compile(r"(?:^|[\s_-])(?:banner|breadcrumbs?|footer|menu|nav\w*|share|sidebar|social)(?:$|[\s_-])|(?:^|\s)widget(?:$|[\s_-])", re.I)
HEADER = re.compile(r"(?:^|[\s_-])(?:header|masthead)(?:$|[\s_-])", re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
TAG = re.compile(r"""<!--.*?(?:-->|\Z)
                   | <svg\b[^>]*+(?<=/)>
                   | <(?P<raw>script|style|template|noscript|textarea|svg)\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)
                   | <(?P<end>/?)(?P<name>[a-z][a-z0-9]*)(?P<rest>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>
                   | </?[a-z][^>]*+>
                   | <[!?][^>]*+>""", re.I | re.S | re.X)

WORD = re.compile(r"[^\W\d_]+")

SHORT = 70
#: Below this length, too few function words do not tell much on a page that sets its own standard.
MEDIUM = 250
LINK_DENSITY = 0.33
STOP_DENSITY = 0.2


@dataclass
class Block:
    text: str
    linked: int
    furniture: bool
    article: int
    marks: tuple[int, ...]
    loose: bool


def apply_marks(blocks: list[Block], layout: list[bool], around: list[tuple[int, ...]]) -> None:
    """Makes the contents of marked elements furniture, unless the element holds the article.

    ``layout`` tells of each marked element whether only its layout is marked; ``around`` has the marked
    elements around each outermost article element.  Where all of these lie in marked elements, the marks
    around the one with the most text do not count, if it has more than all unmarked text elsewhere.  Neither does a layout mark on an element
    with more text than the rest of the page."""
    sizes = [0 if b.furniture else len(b.text) - b.linked for b in blocks]
    held = [0] * len(around)
    for block, size in zip(blocks, sizes):
        if block.marks == around[block.article]:
            held[block.article] += size
    void: set[int] = set()
    if len(around) > 1 and not any(b.article and not b.marks and not b.furniture for b in blocks):
        best = max(range(1, len(around)), key=held.__getitem__)
        if held[best] > sum(size for b, size in zip(blocks, sizes) if not b.marks and b.article != best):
            void.update(around[best])
    inside, total = [0] * len(layout), 0
    for block, size in zip(blocks, sizes):
        if all(layout[m] or m in void for m in block.marks):
            total += size
            for m in block.marks:
                inside[m] += size
    void.update(m for m, size in enumerate(inside) if layout[m] and 2 * size > total)
    for block in blocks:
        block.furniture = block.furniture or not void.issuperset(block.marks)


def text_blocks(html: str) -> list[Block]:
    """The page's blocks of visible text in page order."""
    blocks: list[Block] = []
    open_elements: list[tuple[str, bool, int, tuple[int, ...]]] = [("", False, 0, ())]
    layout: list[bool] = []
    around: list[tuple[int, ...]] = [()]
    parts: list[str] = []
    linked = link_depth = 0

    def add(raw: str) -> None:
        nonlocal linked
        if raw:
            parts.append(unescape(raw))
            linked += len(parts[-1]) * (link_depth > 0)

    def close_block() -> None:
        nonlocal linked
        if text := " ".join("".join(parts).split()):
            blocks.append(Block(text, linked, *open_elements[-1][1:], loose=len(open_elements) == 1))
        parts.clear()
        linked = 0

    at = 0
    for tag in TAG.finditer(html):
        add(html[at:tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if name == "a":
            link_depth = 0 if tag["end"] else 1
        elif name == "br":
            parts.append(" ")
        elif name in BLOCKS:
            close_block()
            link_depth = 0
            if tag["end"]:
                for i in range(len(open_elements) - 1, 0, -1):
                    if open_elements[i][0] == name:
                        del open_elements[i:]
                        break
            elif name != "hr":
                group = SIBLINGS.get(name)
                if open_elements[-1][0] == "p" or group and SIBLINGS.get(open_elements[-1][0]) == group:
                    open_elements.pop()
                _, furniture, article, marks = open_elements[-1]
                names = " ".join(next(filter(None, m), "") for m in NAMES.findall(tag["rest"])) if name != "body" else ""
                opens = not article and name in ("article", "main")
                furniture = furniture or name in FURNITURE or not article and name in ("header", "title")
                marked = bool(MARKED.search(names))
                if marked or name == "form" or LAYOUT.search(names) or not article and not opens and HEADER.search(names):
                    marks = (*marks, len(layout))
                    layout.append(not marked)
                if opens:
                    article = len(around)
                    around.append(marks if not marked else marks[:-1])
                open_elements.append((name, furniture, article, marks))
    add(html[at:])
    close_block()
    if layout:
        apply_marks(blocks, layout, around)
    return blocks


def stop_density(text: str) -> float:
    """Share of function words among the words of ``text``."""
    words = WORD.findall(text.lower())
    return sum(w in STOP_WORDS for w in words) / max(1, len(words))


def least_density(blocks: list[Block]) -> float:
    """The share of function words that a long block needs to count as article text.

    A page without article elements sets its own standard: half the share of its median character.
    Where most text is in a language that the list does not cover, this is 0, and length and links decide."""
    if any(b.article for b in blocks):
        return STOP_DENSITY
    shares = sorted((stop_density(b.text), len(b.text)) for b in blocks
                    if not b.furniture and len(b.text) >= SHORT and b.linked <= LINK_DENSITY * len(b.text))
    left = sum(size for _, size in shares) / 2
    for share, size in shares:
        left -= size
        if left <= 0:
            return min(STOP_DENSITY, share / 2)
    return STOP_DENSITY


def first_pass(block: Block, least: float = STOP_DENSITY, sure: int = SHORT) -> bool | None:
    """True for article text, False for the rest, None where the block alone does not tell.

    ``least`` is the share of function words that text has; from ``sure`` characters on, a lower one settles it."""
    if block.furniture:
        return False
    if block.linked > LINK_DENSITY * len(block.text):
        return None if block.article else False
    if len(block.text) < SHORT:
        return None
    if stop_density(block.text) >= least:
        return True
    return None if block.article or len(block.text) < sure else False


def neighbours(labels: list[bool | None], group: list[int]) -> Iterator[tuple[int, list[int]]]:
    """Each undecided block of ``group`` with the nearest decided ones before and after it."""
    decided = [i for i in group if labels[i] is not None]
    at = 0
    for place in [i for i in group if labels[i] is None]:
        while at < len(decided) and decided[at] < place:
            at += 1
        yield place, decided[max(0, at - 1):at + 1]


def main_text(html: str) -> str:
    """The article's blocks, joined by newlines.  Menus, adverts and the like are no neighbours."""
    blocks = text_blocks(html)
    least = least_density(blocks)
    in_article = any(b.article for b in blocks)
    first = [first_pass(b, least, SHORT if in_article else MEDIUM) for b in blocks]
    labels = [b.article > 0 if label is None else label for b, label in zip(blocks, first)]
    outside = [i for i, b in enumerate(blocks) if not b.article and not b.furniture]
    if in_article:
        # Next to an article element, short blocks need text on every side that is decided.
        for place, near in neighbours(first, outside):
            labels[place] = bool(near) and all(first[i] for i in near)
    elif any(first):
        for place, near in neighbours(first, outside):
            labels[place] = bool(first[min(near, key=lambda i: (abs(i - place), -i))])
    else:  # a page of a few short lines: text is what stands in elements of its own
        for place in outside:
            labels[place] = first[place] is None and not blocks[place].loose
    return "\n".join(b.text for b, keep in zip(blocks, labels) if keep)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages``.

    Pass one labels each block by its place, link density, length and share of function
    words.  Pass two gives short and unclear blocks the label of their nearest decided
    neighbours; inside an ``<article>`` or ``<main>`` element they count as article text.  A page
    without these elements sets its own standard for function words, so its language may be any.
    White space and line breaks inside a block become one space.  Null or empty html, and
    pages without article text, give an empty text.  Broken markup is read as far as it
    goes; repeated rows and null ids are kept, and other columns are ignored."""
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(h.as_py() or "") for h in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1).cast(pa.string()), texts], schema=schema)

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return (rows.mapInArrow(extract, "page_id long, url string, text string")
            .withColumn("n_chars", F.length("text").cast("long")))
