"""Main text of web pages: block rules in two passes.

A page is cut into blocks at its block-level tags. The first pass decides blocks by where they
stand (article, navigation, advert, comments and so on), by the share of their text inside links,
by their length and by the density of stop words. Short blocks without enough evidence stay open;
the second pass gives each the label of the nearest decided blocks around it.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstar.llm.tables import map_batches, read_table
from shopstar.llm.words import small_batches, text_bytes

_HIDDEN = "script|style|noscript|template|title|textarea|select|option|button|iframe|object|svg|math"
_TAG = re.compile(
    # An element that closes itself hides nothing but itself.
    rf"""<!--.*?(?:-->|\Z)|<(?:svg|math)\b[^>]*/>|<(?:{_HIDDEN})(?:\s[^>]*[\s"'])?/>"""
    rf"|<({_HIDDEN})\b[^>]*>(?:.*?</\1\s*>|.*\Z)"
    r"""|<(/?)([a-z][a-z0-9-]*)((?:[^<>"']+|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*>""",
    re.S | re.I,
)
#: Elements that hold blocks; their place on the page tells what the blocks are.
CONTAINERS = {
    "article", "main", "nav", "header", "footer", "aside", "form", "dialog", "menu", "section", "div", "ul", "ol", "dl",
    "table", "figure", "body", "fieldset", "details",
}
BLOCKS = CONTAINERS | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "tr", "pre", "blockquote", "hr", "figcaption", "caption", "summary", "address", "head", "html"}
ASIDE = {"nav", "footer", "aside", "form", "dialog", "menu"}
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Names of what stands beside an article, alone or with a further part, as in ``ad-slot``.
_ASIDE_NAME = re.compile(
    r"(?:site-|page-)?(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notice|popup|modal|newsletter|subscribe|sidebar|side-bar|"
    r"nav\w*|menu|breadcrumbs?|footer|masthead|share|social|widget|contentinfo|complementary|search)(?:[-_].*)?",
    re.I,
)
#: Names of what often holds articles of its own, such as one for each comment.
_OTHERS_NAME = re.compile(r"(?:comments?|replies|disqus|related)(?:[-_].*)?", re.I)
#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be but by for from had has have he her his i in is it its not of on or that the their they this to was "
    "we were which with you der die das den dem des ein eine einer und oder ist sind war mit von zu im auf für nicht sich auch es "
    "als wie bei nach aus le la les un une du de et ou est sont dans en que qui pour pas sur au avec il elle ce par se el los las "
    "una unos y o es son con del al por para no su lo como más pero".split()
)
LONG_WORDS = 12
STOP_SHARE = 0.2
LINK_SHARE = 0.5


@dataclass
class Block:
    """Text of one block and what the rules look at."""

    pieces: list[str] = field(default_factory=list)
    linked: int = 0
    aside: bool = False
    main: bool = False

    def text(self) -> str:
        return " ".join("".join(self.pieces).split())


def _named(pattern: re.Pattern, attributes: str) -> bool:
    """Whether a whole class name, id or role matches, so ``has-sidebar`` is no sidebar."""
    return any(pattern.fullmatch(name) for found in _NAMES.findall(attributes) for name in "".join(found).split())


def page_blocks(page: str) -> list[tuple[Block, str]]:
    """Blocks of a page in order, each with its text; blank blocks are left out."""
    blocks, block, at, in_link = [], Block(), 0, False
    # Name, whether its tag or a name around it tells that it stands beside the article, and main: as inherited.
    open_tags: list[tuple[str, bool, bool, bool]] = []

    def add(text: str) -> None:
        if text:
            text = html.unescape(text)
            block.pieces.append(text)
            block.linked += len(text.strip()) if in_link else 0

    for tag in _TAG.finditer(page):
        add(page[at : tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if name == "a":
            in_link = not tag[2]
        elif name == "br" or name in ("td", "th"):
            block.pieces.append(" ")
        elif name in BLOCKS:
            blocks.append(block)
            if name in CONTAINERS and tag[2]:
                if any(name == x[0] for x in open_tags):
                    while open_tags.pop()[0] != name:
                        pass
            elif name in CONTAINERS and not tag[4].endswith("/"):
                _, beside, named, main = open_tags[-1] if open_tags else ("", False, False, False)
                beside |= name in ASIDE or name == "header" and not main or name != "body" and _named(_OTHERS_NAME, tag[4])
                if name == "main" or name == "article":  # the name of a wrapper does not overrule these
                    named, main = False, True
                elif name != "body":
                    named |= _named(_ASIDE_NAME, tag[4])
                open_tags.append((name, beside, named, main))
            _, beside, named, main = open_tags[-1] if open_tags else ("", False, False, False)
            own = name not in CONTAINERS and not tag[2] and (_named(_ASIDE_NAME, tag[4]) or _named(_OTHERS_NAME, tag[4]))
            block, in_link = Block(aside=beside or named or own, main=main), False
    add(page[at:])
    blocks.append(block)
    return [(b, text) for b in blocks if (text := b.text())]


def _decide(block: Block, text: str, has_main: bool) -> bool | None:
    """Whether a block is main text; None leaves it open."""
    if block.aside or has_main and not block.main or block.linked > LINK_SHARE * len(text):
        return False
    words = text.lower().split()
    stops = sum(w.strip(".,;:!?") in STOP_WORDS for w in words)
    if len(words) >= LONG_WORDS:
        return block.main or stops >= STOP_SHARE * len(words)
    return None


def main_text(page: str) -> str:
    """The main text of a page: its blocks joined by line feeds, or an empty text."""
    blocks = page_blocks(page)
    has_main = any(b.main for b, _ in blocks)
    first = [_decide(b, text, has_main) for b, text in blocks]
    kept = []
    for at, ((block, text), label) in enumerate(zip(blocks, first)):
        if label is None:
            # Only blocks of the same region count, so an article's last line does not follow the footer.
            near = [
                next((first[i] for i in side if first[i] is not None and blocks[i][0].main == block.main), None)
                for side in (range(at - 1, -1, -1), range(at + 1, len(blocks)))
            ]
            label = block.main if near == [None, None] else any(near) or block.main
        if label:
            kept.append(text)
    return "\n".join(kept)


def extract(pages: DataFrame, html_col: str = "html", name: str = "text") -> DataFrame:
    """Add the main text of every page as ``name``; null or empty pages have an empty text.

    Every row and every other column stays; a column already called ``name`` is replaced.
    """
    rows = pages.drop(name) if name != html_col else pages
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)

    def convert(batches):
        for batch in batches:
            for part in small_batches([batch], html_col):
                columns = {c: part[c] for c in part.schema.names}
                yield columns | {name: [main_text(x.decode()) for x in text_bytes(part[html_col])]}

    return map_batches(rows, fields if name == html_col else f"{fields}, `{name}` string", convert)


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Main text of every page with its length in code points."""
    pages = read_table(spark, source, "pages").select("page_id", "url", "html")
    return extract(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
