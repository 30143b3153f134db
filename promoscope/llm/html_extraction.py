"""The main text of web pages, found by how text is distributed over the lines of a page.

Markup is stripped to lines, one for each block of the page. Menus, notices and
other blocks that the markup names as such count as lines without text. The
lengths of the lines are summed over a sliding window: the article begins
where the sum surges and ends where it dives.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 3
# A surge takes this many characters, or a tenth of the page's fullest window if that is less.
SURGE = 80

# Comments, elements whose content is no markup, tags, and declarations or a tag cut off by the page's end.
_TOKEN = re.compile(
    r"<!--.*?(?:--!?>|\Z)"
    r"|<(script|style|title|textarea|xmp|iframe|noembed|noframes)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)>"
    r"|<[!?/a-z][^>]*(?:>|\Z)", re.S | re.I)
_NAMES = re.compile(r"(?:^|\s)(?:class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby
    s samp small span strike strong sub sup time tt u var wbr""".split())
# Never part of an article, and parts of a page that may wrap one.
ASIDE = frozenset("nav aside footer dialog menu noscript template svg select button object audio video canvas head".split())
WRAPPER = frozenset("form header".split())
ASIDE_NAMES = frozenset("""comment comments commentlist disqus respond replies nav navigation navbar menu breadcrumb
    breadcrumbs sidebar footer contentinfo complementary advert adverts advertisement ad ads adsense sponsored pagination
    cookie cookies consent gdpr popup modal dialog alertdialog""".split())
WRAPPER_NAMES = frozenset("""header masthead banner notice alert promo newsletter subscribe signup login search share
    sharing social related recommended widget toolbar""".split())
ARTICLE_NAMES = frozenset(("main", "articlebody"))
# A block of the first kind ends an open one of its own kind, up to the element that holds both.
_HOLDERS = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr", "table"), "th": ("tr", "table")}
_HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))


@dataclass
class Line:
    """One block's text, how much of it is no link, the element around it, and whether it is an article's or a heading.

    Blocks that are no part of an article have no text.
    """

    text: str
    unlinked: int
    parent: int
    in_article: bool
    heading: bool


@lru_cache(4096)
def _role(tag: str, attributes: str) -> int:
    """2 for a block beside the article, 1 for one that may wrap it, -1 for the article, 0 for others."""
    if tag in ("html", "body"):
        return 0
    names = " ".join(next(filter(None, found), "") for found in _NAMES.findall(attributes))
    if names.lower() in ARTICLE_NAMES:
        return -1
    words = set(re.findall(r"[A-Z]?[a-z]+", names)) if names else set()
    words = {word.lower() for word in words}
    # "with-sidebar" and "has-footer" say what stands inside.
    plain = not words & {"has", "with", "without", "no"}
    if tag in ASIDE or _HIDDEN.search(attributes) or (plain and words & ASIDE_NAMES):
        return 2
    if tag in WRAPPER or (plain and words & WRAPPER_NAMES):
        return 1
    return -1 if tag in ("article", "main") else 0


def page_lines(page: str) -> list[Line]:
    """The blocks of a page in order, as lines of text with white space joined."""
    lines: list[Line] = []
    parts: list[str] = []
    # Open elements: name; for the text in them its block, the block around that, its role and whether it is an article's.
    stack: list[tuple[str, int, int, int, bool]] = [("", 0, 0, 0, False)]
    opened: Counter[str] = Counter()
    unlinked, last = 0, 0

    def end_line() -> None:
        nonlocal unlinked
        text = " ".join("".join(parts).split())
        if text:
            _, _, around, role, in_article = stack[-1]
            heading = any(opened[tag] > 0 for tag in _HEADINGS)
            lines.append(Line(text, unlinked, around, in_article, heading) if role < 1 else Line("", 0, around, False, False))
        parts.clear()
        unlinked = 0

    def close(tag: str) -> None:
        while stack[-1][0] != tag:
            opened[stack.pop()[0]] -= 1
        opened[stack.pop()[0]] -= 1

    def add(text: str) -> None:
        nonlocal unlinked
        text = html.unescape(text)
        parts.append(text)
        unlinked += 0 if opened["a"] > 0 else len(text.strip())

    for token in _TOKEN.finditer(page):
        if token.start() > last:
            add(page[last:token.start()])
        last = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag in VOID:
            if tag == "br":
                parts.append("\n")
            elif tag == "hr":
                end_line()
        elif token[2]:
            if opened[tag] > 0:
                if tag not in INLINE or stack[-1][3] != stack[-2][3]:
                    end_line()
                close(tag)
        else:
            if tag not in INLINE:
                end_line()
                if opened["p"] > 0:
                    close("p")
                holders = _HOLDERS.get(tag)
                if holders and opened[tag] > 0:
                    inner = next(entry[0] for entry in reversed(stack) if entry[0] == tag or entry[0] in holders)
                    if inner == tag:
                        close(tag)
            _, block, around, role, in_article = stack[-1]
            own = _role(tag, token[4])
            if own > 0 and own >= role:
                if tag in INLINE:
                    end_line()  # an advert between words
                role = own
            elif role == 1 and (own < 0 or (in_article and tag in _HEADINGS)):
                role = 0
            if tag not in INLINE:
                block, around = token.end(), block
            stack.append((tag, block, around, role, in_article or own < 0))
            opened[tag] += 1
    if last < len(page):
        add(page[last:])
    end_line()
    return lines


def text_runs(lengths: list[int], least: int, window: int = WINDOW) -> list[tuple[int, int]]:
    """Ranges of lines from each surge of text to the dive after it.

    A surge is a line with text from which a window of lines holds more than
    ``least`` characters; a dive is where a window no longer does.
    """
    total = [0]
    for length in lengths:
        total.append(total[-1] + length)
    runs, begin = [], None
    for i, length in enumerate(lengths):
        full = total[min(i + window, len(lengths))] - total[i] > least
        if begin is None and full and length:
            begin = i
        elif begin is not None and not full:
            # The window before still held enough: its lines are the run's last ones.
            runs.append((begin, i))
            begin = None
    return runs + ([(begin, len(lengths))] if begin is not None else [])


def main_text(page: str | None) -> str:
    """The page's article as one line of text; empty if the page has none.

    On a page that marks its article, only the article's lines count, and all
    of them. On others a line counts with its text outside links. There a run
    grows over neighbouring blocks of the same element, so short last
    paragraphs stay, and loses short lines at its ends that belong elsewhere.
    """
    lines = page_lines(page or "")
    if any(line.in_article for line in lines):
        lengths = [len(line.text) if line.in_article else 0 for line in lines]
        return " ".join(lines[i].text for begin, end in text_runs(lengths, 0) for i in range(begin, end) if lengths[i])
    lengths = [0 if line.text[:1] == "©" else line.unlinked for line in lines]
    fullest = max((sum(lengths[i:i + WINDOW]) for i in range(len(lengths))), default=0)
    kept: set[int] = set()
    for begin, end in text_runs(lengths, min(SURGE, fullest // 10)):
        home = lines[max(range(begin, end), key=lengths.__getitem__)].parent
        stray = [lines[i].parent != home and lengths[i] < SURGE and not lines[i].heading for i in range(begin, end)]
        begin, end = begin + stray.index(False), end - stray[::-1].index(False)
        while begin > 0 and lengths[begin - 1] and lines[begin - 1].parent == lines[begin].parent:
            begin -= 1
        while end < len(lines) and lengths[end] and lines[end].parent == lines[end - 1].parent:
            end += 1
        kept.update(range(begin, end))
    return " ".join(lines[i].text for i in sorted(kept) if lines[i].text)


def _main_texts(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for column in columns:
        yield pa.array([main_text(page.as_py()) for page in column], pa.string())


def with_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Pages with the ``text`` of their article and its length ``n_chars`` in characters.

    A null or empty page, or one without an article, has an empty text. The
    new columns replace those of the same names; repeated rows stay.
    """
    return pages.withColumn("text", F.arrow_udf(_main_texts, "string")(F.col(html_col))).withColumn(
        "n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article text of every page."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    return with_main_text(pages).select("page_id", "url", "text", "n_chars")
