"""Extract the main text of web pages as the best contiguous stretch of their markup.

A page is read as words and tags.  Words score above zero and tags below, by
weights learned from pages that mark their main text themselves (``article``,
``main``), and one linear scan finds the stretch with the highest sum: the
article, between the menus before it and the links after it.  Where a page marks
its main text, that mark outweighs all other scores.

What is no part of an article is left out even within the stretch: menus,
sidebars, forms, scripts, hidden elements, and elements whose class or id names
an advert, a notice, reader comments and the like.  To the names below come those
that the marked pages use outside their main text only.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from widewright.llm.batches import map_texts, quoted, text_chunks
from widewright.session import table_path

SAMPLE_PAGES = 2000

_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""")
_TAG_WITH_OPEN_QUOTE = re.compile(r"<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>")
_ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# Elements whose content is no markup, or no text of the page.
_RAW = frozenset("script style title textarea noscript template iframe noembed noframes xmp svg math object canvas audio video select".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BLOCK = frozenset(
    "address article aside blockquote body br caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements that an opening tag ends when they are still open.
_ENDS = {
    "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "option": ("option",), "tr": ("td", "th", "tr"),
    "td": ("td", "th"), "th": ("td", "th"), "tbody": ("td", "th", "tr", "thead", "tbody"),
}
# A list or table inside an item keeps that item open.
_HOLDS = frozenset("ul ol dl menu table select".split())

_MARKS = frozenset(("article", "main"))
_DULL_ELEMENTS = frozenset("nav aside footer form button dialog menu".split())
# Words of a class or id that name something other than the article.
_DULL_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising adsense banner sponsor sponsored promo promotion sidebar nav navbar navigation "
    "menu breadcrumb breadcrumbs footer masthead cookie cookies consent gdpr notice notices popup modal overlay newsletter subscribe "
    "signup login share sharing social related recommended recommendations comment comments disqus respond replies pagination pager "
    "widget toolbar copyright alert".split()
)
_ARTICLE_NAMES = frozenset("article content entry post story main body text page".split())
# "has-sidebar" and "no-menu" describe an element that isn't one.
_ABOUT_OTHERS = frozenset("has have with no without is not".split())


@dataclass(frozen=True)
class Weights:
    """What a word adds to a stretch and what each tag takes from it, and learned names of other things than articles."""

    word: float = 1.0
    tags: dict[str, float] = field(default_factory=dict)
    dull_names: frozenset[str] = frozenset()

    def tag(self, name: str) -> float:
        return self.tags.get(name, -self.word)


@dataclass
class _Page:
    """Stretches of text in page order, with the tags before each."""

    texts: list[str] = field(default_factory=list)
    dull: list[bool] = field(default_factory=list)
    parted: list[bool] = field(default_factory=list)  # a block or line ends before this text
    tags: list[tuple[int, str, bool]] = field(default_factory=list)  # number of the next text, name, dull
    marks: list[tuple[int, int]] = field(default_factory=list)  # texts within elements that mark the main text
    named: list[tuple[str, int, int]] = field(default_factory=list)  # texts within elements of a name


def _name_words(attributes: dict[str, str]) -> set[str]:
    found: set[str] = set()
    for token in f"{attributes.get('class', '')} {attributes.get('id', '')} {attributes.get('role', '')}".split():
        words = {w.lower() for w in _NAME_WORD.findall(token)}
        if not words & _ABOUT_OTHERS:
            found |= words
            if "header" in words and not words & _ARTICLE_NAMES:
                found.add("masthead")
    return found


def _is_dull(name: str, attributes: dict[str, str], words: set[str], in_section: bool, learned: frozenset[str]) -> bool:
    if name in ("html", "body"):
        return False
    if name in _DULL_ELEMENTS or name == "header" and not in_section:
        return True
    if "hidden" in attributes or attributes.get("aria-hidden") == "true" or "display:none" in attributes.get("style", "").replace(" ", ""):
        return True
    return bool(words & _DULL_NAMES or words & learned)


def _read(source: str, learned: frozenset[str] = frozenset()) -> _Page:
    """Split a page into texts and tags, following the rules by which browsers close elements and skip broken markup."""
    page, parted = _Page(), False
    # Open elements: name, whether their text is dull, whether they are in a section, and what they mark from which text on.
    stack: list[tuple[str, bool, bool, bool, tuple[str, ...], int]] = []
    counts: Counter[str] = Counter()

    def close(depth: int) -> None:
        while len(stack) > depth:
            name, _, _, marks, names, first = stack.pop()
            counts[name] -= 1
            if marks:
                page.marks.append((first, len(page.texts)))
            page.named.extend((n, first, len(page.texts)) for n in names)

    def close_open(names: tuple[str, ...], through: frozenset[str] | None = None) -> None:
        """Close the innermost of ``names``, unless an element that holds its own items is in between."""
        if not any(counts[n] for n in names):
            return
        for depth in range(len(stack) - 1, -1, -1):
            name = stack[depth][0]
            if name in names:
                close(depth)
                return
            if name in _HOLDS if through is None else name in through:
                return

    at, end = 0, len(source)
    while at < end:
        start = source.find("<", at)
        while start >= 0 and start + 1 < end and not (source[start + 1].isascii() and source[start + 1].isalpha() or source[start + 1] in "!?/"):
            start = source.find("<", start + 1)  # a plain less-than sign
        if start < 0 or start + 1 >= end:
            start = end
        if start > at:
            text = html.unescape(source[at:start])
            if text.strip():
                page.texts.append(text)
                page.dull.append(bool(stack) and stack[-1][1])
                page.parted.append(parted or text[0].isspace())
                parted = text[-1].isspace()
            elif text:
                parted = True
        if start >= end:
            break
        if source.startswith("<!--", start):
            stop = source.find("-->", start + 4)
            at = end if stop < 0 else stop + 3
            continue
        found = _TAG.match(source, start) or _TAG_WITH_OPEN_QUOTE.match(source, start)
        if not found:  # a declaration, a broken comment or an unfinished tag
            stop = source.find(">", start)
            at = end if stop < 0 else stop + 1
            continue
        at, name = found.end(), found[2].lower()
        parted = parted or name in _BLOCK
        if found[1]:
            if counts[name]:
                depth = len(stack) - 1
                while stack[depth][0] != name:
                    depth -= 1
                close(depth)
            continue
        if name in _RAW:
            stop = re.compile(f"</{re.escape(name)}(?=[\\s/>])", re.IGNORECASE).search(source, at)
            at = stop.start() if stop else end
            continue
        if name in _BLOCK and name != "br":
            close_open(("p",), _BLOCK - {"p"})
        if name in _ENDS:
            close_open(_ENDS[name])
        dull, in_section = stack[-1][1:3] if stack else (False, False)
        page.tags.append((len(page.texts), name, dull))
        if name in _VOID:
            continue
        attributes = {k.lower(): a or b or c for k, a, b, c in _ATTRIBUTE.findall(found[3])} if found[3] else {}
        words = _name_words(attributes) if attributes else set()
        dull = dull or _is_dull(name, attributes, words, in_section, learned)
        marks = not dull and (name in _MARKS or attributes.get("role") == "main" or attributes.get("itemprop") == "articleBody")
        stack.append((name, dull, in_section or marks or name == "section", marks, tuple(words), len(page.texts)))
        counts[name] += 1
    close(0)
    return page


def _marked(page: _Page, words: list[int]) -> tuple[int, int] | None:
    """The texts that the page marks as its main text: the smallest mark with at least half the words of the largest."""
    before = [0]
    for n, dull in zip(words, page.dull):
        before.append(before[-1] + (0 if dull else n))
    sizes = [(before[stop] - before[start], start, stop) for start, stop in page.marks]
    largest = max(sizes, default=(0, 0, 0))[0]
    enough = [s for s in sizes if s[0] and 2 * s[0] >= largest]
    return min(enough)[1:] if enough else None


# Something dull in the middle of an article takes no more from it than this many words.
_DULL_COST = 10


def _best_stretch(scores: list[float], gaps: list[float]) -> tuple[int, int]:
    """The range of texts with the highest sum of their scores and of the gaps between them."""
    best, found, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total + gaps[i] <= 0:
            total, start = 0.0, i
        else:
            total += gaps[i]
        total += score
        if total > best:
            best, found = total, (start, i + 1)
    return found


def main_text(source: str, weights: Weights = Weights()) -> str:
    """The main text of a page: character references decoded, white space single, blocks joined by a space."""
    page = _read(source, weights.dull_names)
    words = [len(t.split()) for t in page.texts]
    stretch = _marked(page, words)
    if stretch is None:
        gaps, dull = [0.0] * (len(words) + 1), [0.0] * (len(words) + 1)
        for i, name, inside_dull in page.tags:
            (dull if inside_dull else gaps)[i] += weights.tag(name)
        cost = 0.0
        for i in range(len(words)):  # a dull stretch has its own limit
            spent = max(cost + dull[i], -_DULL_COST * weights.word)
            gaps[i] += spent - cost
            cost = spent if page.dull[i] else 0.0
        stretch = _best_stretch([0.0 if d else n * weights.word for n, d in zip(words, page.dull)], gaps)
    parts = []
    for i in range(*stretch):
        if page.parted[i]:
            parts.append(" ")
        parts.append(" " if page.dull[i] else page.texts[i])
    return " ".join("".join(parts).split())


def _count(source: str) -> Counter[tuple[str, str, bool]]:
    """Words and tags inside and outside the main text that a page marks, and the words within elements of each name."""
    page = _read(source)
    words = [len(t.split()) for t in page.texts]
    marked = _marked(page, words)
    found: Counter[tuple[str, str, bool]] = Counter()
    if marked is None:
        return found
    start, stop = marked
    inside = [0]
    for i, n in enumerate(words):
        inside.append(inside[-1] + (n if start <= i < stop else 0))
    total = [0]
    for n in words:
        total.append(total[-1] + n)
    found["word", "", True], found["word", "", False] = inside[-1], total[-1] - inside[-1]
    for i, name, _ in page.tags:
        found["tag", name, start < i < stop or i == start and name not in _MARKS] += 1
    for name, first, last in page.named:
        within = inside[last] - inside[first]
        found["name", name, True] += within
        found["name", name, False] += total[last] - total[first] - within
    return found


def train_weights(pages: DataFrame, text: str = "html", sample: int = SAMPLE_PAGES) -> Weights:
    """Learn weights from about ``sample`` pages that mark their main text; without any, the default ones.

    The pages are chosen by a hash of their markup, so the choice depends on
    nothing else; all of a page is read.  Only sums per tag and name reach the
    driver.
    """
    source = F.col(quoted(text)).cast("string")
    marked = pages.select(source.alias("page")).where(F.col("page").rlike("(?i)<(article|main)[ >]"))
    share = min(1.0, sample / max(1, pages.count()))
    chosen = marked.where(F.pmod(F.xxhash64("page"), F.lit(1_000_000)) < F.lit(int(share * 1_000_000)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: Counter[tuple[str, str, bool]] = Counter()
        seen: Counter[tuple[str, str, bool]] = Counter()
        for _, texts in text_chunks(batches):
            for page in texts.to_pylist():
                found = _count(page)
                sums.update(found)
                seen.update(found.keys())
        if sums:
            kinds, names, places = zip(*sums)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (kinds, names, places, sums.values(), [seen[k] for k in sums])],
                                             names=["kind", "name", "inside", "n", "pages"])

    rows = chosen.mapInArrow(count, "kind string, name string, inside boolean, n long, pages long")
    sums = rows.groupBy("kind", "name").agg(
        F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("inside"),
        F.sum(F.when(F.col("inside"), 0).otherwise(F.col("n"))).alias("outside"), F.max("pages").alias("pages"),
    ).collect()
    tokens = [r for r in sums if r.kind != "name"]
    totals = sum(r.inside for r in tokens), sum(r.outside for r in tokens)
    if not all(totals):
        return Weights()

    def odds(r) -> float:
        return math.log((r.inside + 1) / (totals[0] + 1)) - math.log((r.outside + 1) / (totals[1] + 1))

    word = max(0.1, next(odds(r) for r in tokens if r.kind == "word"))
    # A tag never counts for a stretch, and never takes more than two words do.
    tags = {r.name: min(0.0, max(-2 * word, odds(r))) for r in tokens if r.kind == "tag"}
    dull = {r.name for r in sums if r.kind == "name" and r.outside >= 20 and r.inside * 200 < r.outside and r.name not in _ARTICLE_NAMES}
    return Weights(word, tags, frozenset(dull))


def extract_main_text(pages: DataFrame, weights: Weights | None = None, *, text: str = "html", name: str = "text") -> DataFrame:
    """Add ``name``, the main text of the page in the column ``text``; empty for NULL, empty and wordless pages."""
    weights = weights or train_weights(pages, text)

    def extract(sources: pa.Array) -> list[pa.Array]:
        return [pa.array([main_text(s, weights) for s in sources.to_pylist()], pa.string())]

    return map_texts(pages, extract, [StructField(name, StringType())], text=text)


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    pages = spark.read.parquet(table_path(tables_dir, "pages")).select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
