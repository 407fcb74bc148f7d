"""Main text of raw web pages by the distribution of text over lines.

Markup is stripped so that every block element gives one line, without menus,
adverts, forms and other page furniture.  An article element holds the main
text.  On pages without one, the lengths of lines are summed over a sliding
window, where lines that only link elsewhere count as empty.  Where the sums
first rise from zero the text surges; all before is a menu without a name, and
everything after is kept.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection
from functools import lru_cache
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from stationcast.tables import read_table

TOKEN = re.compile(r"""<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*"|'[^']*')*+)>""")
#: Comments, and elements whose content is not markup: it ends only at their own end tag.
RAW = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title|noscript|template|iframe)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
TAG_BEGINS = re.compile("</?[a-zA-Z]")
#: Only these end a line of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center colgroup dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol optgroup option p pre search "
    "section select summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta script source track wbr".split())
IN_HEAD = frozenset("base head link meta script".split())
FURNITURE = frozenset("aside button dialog footer form head header menu nav select svg".split())
#: Words in class, id or role that mark an element as page furniture.
FURNITURE_WORDS = (
    r"ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|footer|menu|modal|nav|navbar|"
    r"navigation|newsletter|notices?|popup|promo|related|share|social|sponsored"
)
NAMES = r"""\b(?:class|id|role)\s*=\s*["']?[^"'>]*"""
FURNITURE_NAME = re.compile(rf"{NAMES}(?:(?<![a-z])(?:{FURNITURE_WORDS}|sidebar)|(?<![\w-])widget)(?![a-z])", re.I)
#: Names of the furniture itself.  Others, like "right-sidebar", may also describe the layout of what they wrap.
OWN_NAME = re.compile(rf"{NAMES}(?<![\w-])(?:(?:{FURNITURE_WORDS}|widget)(?![a-z])|sidebar(?![\w-]))", re.I)
#: Names that are furniture inside an article too: one of the words, or a known pair of them.
WHOLE_NAME = re.compile(
    rf"{NAMES}(?<![\w-])(?:{FURNITURE_WORDS}|widget|sidebar|(?:cookie|ad|comment|share|social|related|newsletter|promo)s?-"
    r"(?:notices?|banner|bar|box|buttons?|links?|list|section|posts?|articles?|signup|form|popup|slot|unit))(?![\w-])", re.I
)
#: Furniture that may hold article elements of its own, such as readers' comments and teasers.
OTHER_ARTICLES = re.compile(rf"{NAMES}(?<![\w-])(?:comments?|related)(?![a-z])", re.I)
#: Elements that a start tag ends if their own end tag is left out, and those it does not look beyond.
CELLS = frozenset("caption table td th".split())
TABLE = frozenset(["table"])
TABLE_PARTS = frozenset("caption colgroup tbody td tfoot th thead tr".split())
ENDS = {
    **dict.fromkeys(
        "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form "
        "h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre search section table ul".split(),
        [(frozenset(["p"]), CELLS)],
    ),
    **dict.fromkeys(["td", "th"], [(frozenset(["td", "th", "caption"]), TABLE)]),
    "tr": [(frozenset(["tr", "caption", "colgroup"]), TABLE)],
    **dict.fromkeys(["tbody", "thead", "tfoot"], [(TABLE_PARTS, TABLE)]),
    **dict.fromkeys(["option", "optgroup"], [(frozenset(["option"]), frozenset(["select"]))]),
}
ENDS["li"] = [(frozenset(["li"]), frozenset(["ul", "ol", "menu", *CELLS])), *ENDS["li"]]
ENDS["dt"] = ENDS["dd"] = [(frozenset(["dt", "dd"]), frozenset(["dl", *CELLS])), *ENDS["dd"]]
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
HREF = re.compile(r"\bhref\s*=", re.I)
WORD = re.compile(r"\w")
WINDOW = 3


class OpenElements:
    """The elements around the current place, each with the region of the page that it belongs to."""

    def __init__(self) -> None:
        self.stack = [("", 0)]
        self.count: defaultdict[str, int] = defaultdict(int)

    def open(self, name: str, region: int) -> None:
        self.stack.append((name, region))
        self.count[name] += 1

    def end(self, names: Collection[str], within: Collection[str]) -> bool:
        """End the innermost element of these names with all in it, unless one of ``within`` lies between."""
        for name in names:
            if self.count[name]:
                break
        else:
            return False
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i][0] in names:
                for name, _ in self.stack[i:]:
                    self.count[name] -= 1
                del self.stack[i:]
                return True
            if self.stack[i][0] in within:
                return False
        return False


@lru_cache(maxsize=10_000)
def region_kind(name: str, attributes: str, in_article: bool = False) -> str:
    """What an element is to the page: an article, one of three kinds of furniture, or nothing special (empty).

    In an article only a whole name says that an element is furniture: a table
    of class ``share-price`` belongs to the text.
    """
    if name in ("article", "main"):
        return "article"
    if name in ("html", "body") or name in VOID:
        return ""
    named = attributes and (WHOLE_NAME if in_article else FURNITURE_NAME).search(attributes)
    if name in ("aside", "footer", "nav") or named and OTHER_ARTICLES.search(attributes):
        return "other"
    if name in FURNITURE and name != "form" or named and OWN_NAME.search(attributes):
        return "furniture"
    return "layout" if named or name == "form" else ""


def skipped_regions(parents: list[int], kinds: list[str], sizes: list[int]) -> list[bool]:
    """Which regions are page furniture or lie in it.

    An element around an article is no furniture, unless it holds comments or
    teasers beside an article elsewhere.  Nor is a form, or an element with a
    name that may describe a layout, if it holds most of the page's text.
    """
    sizes, holds_article = list(sizes), [kind == "article" for kind in kinds]
    in_other, article_elsewhere = [False] * len(kinds), False
    for i in range(1, len(kinds)):
        in_other[i] = in_other[parents[i]] or kinds[i] == "other"
    for i in range(len(kinds) - 1, 0, -1):
        article_elsewhere |= kinds[i] == "article" and sizes[i] > 0 and not in_other[i]
        holds_article[parents[i]] |= holds_article[i]
        if kinds[i] not in ("other", "furniture") or holds_article[i]:
            sizes[parents[i]] += sizes[i]
    skipped = [False] * len(kinds)
    for i in range(1, len(kinds)):
        wraps = holds_article[i] and not (kinds[i] == "other" and article_elsewhere)
        wraps |= kinds[i] == "layout" and 2 * sizes[i] > sizes[0]
        skipped[i] = skipped[parents[i]] or not wraps
    return skipped


def text_lines(html: str) -> tuple[list[str], list[bool], list[bool]]:
    """The text of each block element in page order, whether it lies in an article element, and whether it is more than links.

    Text of page furniture is left out, headings are always more than links.  Elements without an end tag end where HTML ends them.
    """
    lines, places, more_than_links = [], [], []
    parts: list[str] = []
    parents, kinds = [0], [""]
    elements = OpenElements()
    in_link = own_words = False

    def end_line() -> None:
        nonlocal in_link, own_words
        lines.append(" ".join(unescape("".join(parts)).split()))
        places.append(elements.stack[-1][1])
        more_than_links.append(own_words)
        parts.clear()
        in_link = own_words = False

    html = RAW.sub("", html)
    at = 0
    # Behind the last ">" no tag ends, so none is looked for.
    for tag in TOKEN.finditer(html, 0, html.rfind(">") + 1):
        text = html[at : tag.start()]
        if elements.stack[-1][0] == "head" and text.strip():
            end_line()
            elements.end(("head",), ())
        parts.append(text)
        own_words = own_words or not in_link and WORD.search(text) is not None
        at = tag.end()
        if not tag[2]:
            continue
        name, closing = tag[2].lower(), bool(tag[1])
        kind = "" if closing else region_kind(name, tag[3], elements.count["article"] + elements.count["main"] > 0)
        # Inline elements matter only if they are furniture or may end such an element.
        if name not in BLOCKS and not kind and not elements.count[name]:
            if name == "br":
                parts.append(" ")
            elif name == "a":
                in_link = not closing and HREF.search(tag[3]) is not None
            continue
        if name in BLOCKS or kind or closing:
            end_line()
        if closing:
            elements.end((name,), TABLE if name in TABLE_PARTS else () if name == "table" else CELLS)
            continue
        if elements.stack[-1][0] == "head" and name not in IN_HEAD:
            elements.end(("head",), ())
        for names, within in ENDS.get(name, ()):
            while elements.end(names, within):
                pass
        if name in VOID or name == "svg" and tag[3].endswith("/"):
            continue
        region = elements.stack[-1][1]
        if kind:
            parents.append(region)
            kinds.append(kind)
            region = len(kinds) - 1
        elements.open(name, region)
        own_words = own_words or name in HEADINGS
    unfinished = TAG_BEGINS.search(html, at)
    rest = html[at : unfinished.start() if unfinished else len(html)]
    parts.append(rest)
    own_words = own_words or not in_link and WORD.search(rest) is not None
    end_line()
    sizes = [0] * len(kinds)
    for line, place in zip(lines, places, strict=True):
        sizes[place] += len(line)
    skipped, in_article = skipped_regions(parents, kinds, sizes), [False]
    for parent, kind in zip(parents[1:], kinds[1:], strict=True):
        in_article.append(in_article[parent] or kind == "article")
    lines = ["" if skipped[place] else line for line, place in zip(lines, places, strict=True)]
    return lines, [in_article[place] for place in places], more_than_links


def main_text(html: str | None) -> str:
    """The article's blocks joined by blank lines; empty for a null, empty or textless page.

    References are decoded and white space inside a block becomes one space.
    A page with an article element is read inside it only.  Otherwise just the
    links ahead of the text are left out, if they fill a window; links after
    it may be its sources.  All other text is kept, however short.
    """
    if not html:
        return ""
    found = [row for row in zip(*text_lines(html), strict=True) if row[0]]
    article = [line for line, inside, _ in found if inside]
    if article:
        return "\n\n".join(article)
    sizes = [len(line) if own_words else 0 for line, _, own_words in found]
    sums = (sum(sizes[i : i + WINDOW]) for i in range(len(sizes)))
    surge = next((i for i, size in enumerate(sums) if size), 0)
    # The first window with text ends with the line where the text begins, unless it is the page's first.
    return "\n\n".join(line for line, _, _ in found[surge + WINDOW - 1 if surge else 0 :])


@F.pandas_udf(StringType())
def main_text_udf(html: pd.Series) -> pd.Series:
    return html.map(main_text)


def extract_main_text(pages: DataFrame, keep: tuple[str, ...] = ("page_id", "url"), html: str = "html") -> DataFrame:
    """One row per page: the ``keep`` columns, its main ``text`` and ``n_chars``, the text's code points.

    Null and empty pages give an empty text, repeated pages the same text, an
    empty table an empty result; other columns are ignored.
    """
    text = pages.select(*keep, main_text_udf(F.col(html)).alias("text"))
    return text.withColumn("n_chars", F.length("text").cast("long"))


def page_main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_table(spark, base_dir, "pages"))
