"""Main text of web pages by maximum-scoring subsequence.

A page is a row of words and tags.  Words score positive and tags negative, and
one linear scan finds the contiguous stretch with the highest sum.  The weights
come from pages that mark their main text with an article or main element:
how much likelier a word or a tag is outside that element than inside.  The stretch
is then widened to the element around it, so that lists and other parts with
many tags stay with the text they belong to.
Elements that are never main text (menus, forms, adverts and the like) are left
out wherever they stand, unless they hold the page's main text.
"""

from __future__ import annotations

import html
import math
import re
from bisect import bisect, bisect_left
from collections import Counter
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose content is never main text.
SKIPPED_TAGS = frozenset("""aside button canvas dialog footer form head header iframe menu nav noscript
object script select style svg template textarea title video audio""".split())
#: Words in a class, id or role that mark an element as no main text.
SKIPPED_NAMES = frozenset("""ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs
comment comments consent contentinfo cookie cookies disqus footer header masthead menu modal nav navbar navigation
newsletter notice notices pagination popup promo promoted promotion related respond search share sharing sidebar signup
social sponsor sponsored subscribe toolbar widget widgets""".split())
#: Elements that begin and end a block of text.
BLOCK_TAGS = frozenset("""address article blockquote body caption center dd details div dl dt fieldset figcaption figure
h1 h2 h3 h4 h5 h6 hr html li main ol p pre section summary table tbody tfoot thead tr ul""".split())
#: Elements that part words without ending a block.
SPACE_TAGS = frozenset(("br", "td", "th", "wbr", "img"))
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that hold the whole page or its main text, so their names don't condemn them.
MAIN_TAGS = frozenset(("html", "body", "main", "article"))
INLINE_TAGS = frozenset("a abbr b cite code del em font i ins label mark q s small span strong sub sup time u".split())
KNOWN_TAGS = BLOCK_TAGS | SPACE_TAGS | VOID_TAGS | INLINE_TAGS
#: Elements that lay out a page or its text, and so may enclose all of an unmarked main text.
CONTAINER_TAGS = frozenset("center div fieldset form section td".split())
#: Elements that hold text rather than lay out a page.  Their ids are often made from what they say, so
#: only a class or role that is one of SKIPPED_NAMES as a whole marks them.
TEXT_TAGS = frozenset("blockquote caption dd dt figcaption figure h1 h2 h3 h4 h5 h6 li p pre td th tr".split())
#: Skipped elements that can't hold an article, whatever stands in them.
CONTROL_TAGS = frozenset("button canvas iframe noscript object script select style svg template textarea title video audio".split())
#: Marked main text outside an element counts from this share of the element's words; less is a teaser.
MARKED_SHARE = 0.1

#: Pages with marked main text that the weights are learnt from, at most.
LABELLED_PAGES = 2000
#: Words that make up for the tag that tells most against main text, so that a link inside it doesn't cut it.
DEAREST_TAG = 2

# An unfinished tag ends at the next one, so that no part of a broken page is read again and again.
_PARTS = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^<>]*+>
    |<(?P<raw>script|style|textarea|title|noscript|template|iframe)\b[^<>]*+>.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<close>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9:-]*+)(?P<rest>(?:"[^"]*+"|'[^']*+'|[^'"<>]++)*+)>""", re.S | re.I | re.X)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none""", re.I)
_EMPTY = re.compile(r"""(?:^|[\s"'])/$""")
_NAME_WORDS = re.compile(r"[a-z]+")

WORD = "word"


def page_parts(page: str) -> list[tuple[str, str, str]]:
    """Tags and texts in order, as (kind, name, content): kind is open, close or text."""
    parts, at = [], 0
    for found in _PARTS.finditer(page):
        if found.start() > at:
            parts.append(("text", "", page[at:found.start()]))
        at = found.end()
        if found["tag"]:
            parts.append(("close" if found["close"] else "open", found["tag"].lower(), found["rest"]))
    if at < len(page):
        parts.append(("text", "", page[at:]))
    return parts


def _is_skipped(tag: str, attributes: str) -> bool:
    if tag in SKIPPED_TAGS:
        return True
    if not attributes or tag in MAIN_TAGS:
        return False
    if tag in TEXT_TAGS or tag in INLINE_TAGS:
        names = " ".join(value.strip("\"'") for name, value in _NAMES.findall(attributes) if name.lower() != "id").lower().split()
    else:
        names = _NAME_WORDS.findall(" ".join(value for _, value in _NAMES.findall(attributes)).lower())
    return not SKIPPED_NAMES.isdisjoint(names) or bool(_HIDDEN.search(attributes))


def element_ends(parts: list[tuple[str, str, str]]) -> dict[int, int]:
    """By the place of each opening tag, the place after its element.

    An element that is never closed ends where its parent does, and a closing
    tag of an inline element doesn't end the blocks around it.
    """
    ends: dict[int, int] = {}
    around: list[int] = []
    held: Counter = Counter()
    for i, (kind, tag, rest) in enumerate(parts):
        if kind == "open" and tag not in VOID_TAGS:
            if _EMPTY.search(rest):
                ends[i] = i + 1
            else:
                around.append(i)
                held[tag] += 1
        elif kind == "close" and held[tag]:
            if tag in INLINE_TAGS:
                inner = next(j for j in reversed(around) if parts[j][1] == tag or parts[j][1] not in INLINE_TAGS)
                if parts[inner][1] != tag:
                    continue
            while (inner := parts[around[-1]][1]) != tag:
                ends[around.pop()] = i
                held[inner] -= 1
            ends[around.pop()] = i + 1
            held[tag] -= 1
    return ends | dict.fromkeys(around, len(parts))


def content_places(parts: list[tuple[str, str, str]], ends: dict[int, int]) -> list[int]:
    """The places of a page's parts without the elements that are never main text.

    Of such an element only the opening tag's place is left.  An element isn't
    left out if it holds a main element or an outermost article, or most of the
    page's words: layouts and forms around the page bear the same names as
    boilerplate.  Most of the words don't count where marked main text stands
    outside, as with an article that has long comments.
    """
    words = [0, *accumulate(len(rest.split()) if kind == "text" else 0 for kind, _, rest in parts)]
    marked, article_end = [], 0  # main elements and outermost articles
    for i in sorted(ends):
        if parts[i][1] == "main" or parts[i][1] == "article" and i >= article_end:
            marked.append(i)
            article_end = ends[i] if parts[i][1] == "article" else article_end

    def stays(i: int) -> bool:
        if parts[i][1] in CONTROL_TAGS:
            return False
        at = bisect(marked, i)
        if at < len(marked) and marked[at] < ends[i]:
            return True
        inside = words[ends[i]] - words[i]
        return 2 * inside > words[-1] and not any(
            words[ends[m]] - words[m] - (inside if m < i < ends[m] else 0) >= MARKED_SHARE * inside for m in marked)

    places, i = [], 0
    while i < len(parts):
        places.append(i)
        kind, tag, rest = parts[i]
        i = ends[i] if kind == "open" and tag not in VOID_TAGS and _is_skipped(tag, rest) and not stays(i) else i + 1
    return places


def _feature(tag: str) -> str:
    return tag if tag in KNOWN_TAGS else "other"


def labelled_counts(page: str) -> list[tuple[str, int, int]]:
    """How often words and each tag stand inside and outside the page's marked main text."""
    inside, outside, depth = Counter(), Counter(), 0
    for kind, tag, rest in page_parts(page):
        if kind == "text":
            (inside if depth else outside)[WORD] += len(rest.split())
        elif tag in ("article", "main"):
            depth = max(0, depth + (1 if kind == "open" else -1))
        else:
            (inside if depth else outside)[_feature(tag)] += 1
    return [(name, inside[name], outside[name]) for name in sorted(inside | outside)]


def learn_weights(pages: DataFrame, column: str = "html", limit: int = LABELLED_PAGES) -> dict[str, float]:
    """Scores of a word and of each tag, from at most `limit` different pages with an article or main element.

    Without such pages every word scores alike and every tag costs next to nothing.
    """
    marked = pages.select(F.col(column).alias("page")).where(F.col("page").rlike("(?i)<(article|main)[ >]")).withColumn("place", F.xxhash64("page"))
    # Hashes are sorted, not pages, so only the chosen pages are moved.
    last = marked.select("place").distinct().orderBy("place").limit(limit).agg(F.max("place")).first()[0]
    sample = marked.where(F.col("place") <= F.lit(last)).groupBy("place").agg(F.any_value("page").alias("page"))

    def count(found: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("name", pa.string()), ("inside", pa.int64()), ("outside", pa.int64())]))
        return pa.array([[dict(zip(("name", "inside", "outside"), row)) for row in labelled_counts(p.as_py())] for p in found], kind)

    each = F.explode(F.arrow_udf(count, "array<struct<name:string,inside:bigint,outside:bigint>>")("page"))
    rows = (sample.select(each.alias("c")).groupBy("c.name")
            .agg(F.sum("c.inside").alias("inside"), F.sum("c.outside").alias("outside")).collect())
    all_inside = sum(r["inside"] for r in rows) + len(KNOWN_TAGS)
    all_outside = sum(r["outside"] for r in rows) + len(KNOWN_TAGS)
    favour = {r["name"]: math.log((r["inside"] + 1) / all_inside) - math.log((r["outside"] + 1) / all_outside) for r in rows}
    word = max(0.1, favour.get(WORD, 0.0))
    return {name: min(-word / 1000, max(-DEAREST_TAG * word, favour.get(name, 0.0))) for name in (*KNOWN_TAGS, "other")} | {WORD: word}


def _widened(parts: list[tuple[str, str, str]], ends: dict[int, int], places: list[int], begin: int, end: int) -> tuple[int, int]:
    """A stretch of `places`, widened to the element around it.

    That is the smallest article or main element with most of the stretch's
    words, or else the smallest container around all of it.  Without either it is
    the page, from the first to the last text that isn't a link.
    """
    words = [0, *accumulate(len(parts[i][2].split()) if parts[i][0] == "text" else 0 for i in places)]

    def span(i: int) -> tuple[int, int]:
        return bisect_left(places, i), bisect_left(places, ends[i])

    opened = [i for i in places if i in ends]
    marked = [(a, b) for a, b in (span(i) for i in opened if parts[i][1] in ("article", "main"))
              if 2 * (words[max(begin, min(b, end))] - words[min(end, max(a, begin))]) > words[end] - words[begin]]
    if marked:
        a, b = min(marked, key=lambda m: m[1] - m[0])
        return min(a, begin), max(b, end)
    for i in reversed(opened):
        if i <= places[begin] and ends[i] > places[end - 1] and parts[i][1] in CONTAINER_TAGS:
            # One that holds a single block of text is a paragraph by another name.
            if any(parts[j][0] == "open" and parts[j][1] in BLOCK_TAGS for j in range(i + 1, ends[i])):
                return span(i)
    link_end, plain = 0, [begin, end - 1]
    for at, i in enumerate(places):
        if parts[i][:2] == ("open", "a"):
            link_end = ends[i]
        elif parts[i][0] == "text" and i >= link_end and any(map(str.isalnum, parts[i][2])):
            plain.append(at)
    return min(plain), max(plain) + 1


def main_text(page: str, weights: dict[str, float]) -> str:
    """The text of the element around the highest-scoring stretch: one line per block, single spaces inside."""
    parts = page_parts(page)
    ends = element_ends(parts)
    places = content_places(parts, ends)
    # Text before and after an element that is left out isn't one block.
    content = [parts[i] if ends.get(i, i + 1) == i + 1 or after == i + 1 else ("close", "div", "")
               for i, after in zip(places, [*places[1:], len(parts)])]
    best, best_span, total, begin = 0.0, (0, 0), 0.0, 0
    for i, (kind, tag, rest) in enumerate(content):
        if total <= 0:
            total, begin = 0.0, i
        total += len(rest.split()) * weights[WORD] if kind == "text" else weights[_feature(tag)]
        if total > best:
            best, best_span = total, (begin, i + 1)
    if best:
        best_span = _widened(parts, ends, places, *best_span)
    blocks, block = [], []
    for kind, tag, rest in [*content[slice(*best_span)], ("close", "body", "")]:
        if kind == "text":
            block.append(html.unescape(rest))
        elif tag in SPACE_TAGS:
            block.append(" ")
        elif tag in BLOCK_TAGS:
            if line := " ".join("".join(block).split()):
                blocks.append(line)
            block = []
    return "\n".join(blocks)


def extract_main_text(pages: DataFrame, column: str = "html", output: str = "main_text",
                      limit: int = LABELLED_PAGES) -> DataFrame:
    """Add a column with each page's main text; a null or empty page gives an empty text.

    Rows, repeated ones included, and other columns are kept.
    """
    weights = learn_weights(pages, column, limit)

    def extract(found: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py() or "", weights) for p in found], pa.string())

    return pages.withColumn(output, F.arrow_udf(extract, "string")(F.col(column)))
