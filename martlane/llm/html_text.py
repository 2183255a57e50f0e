"""Main text of web pages.

What a page shares with its nearest neighbour is furniture: every page is
paired with the page that follows it by URL path on the same host, the last
one with the page before it, their text lines are aligned by longest common
subsequence, and shared lines are deleted.

Pages that mark their content (``article`` or ``main``) are paired with each
other, and their markup corrects the comparison: only text inside the content
counts, without the menus, headers, footers, sidebars, forms, adverts, notices
and reader comments in it, and a shared line stays if it is a paragraph,
heading, list item or other element of running text. So what goes by
comparison is furniture in the content that nothing marks. Two pages that share
more than half of their content are versions of one article and keep all of it.

Text is one line per block with white space collapsed; blocks are joined by a
space. NULL and empty pages have empty text. Repeated pages on a host would
delete each other's lines, so pages with equal lines count as one when pages
are paired. An element left open ends where HTML ends it: at the next
paragraph or list item, or with the element around it.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlane.llm.storage import sent_if_small, stored
from martlane.operators.ranking import running_total

# Up to so many pages that lose lines are sent to all workers.
BROADCAST_ROWS = 10_000

RAW = "script style textarea title template noscript iframe svg math object select"
FURNITURE = frozenset("nav header footer aside form button dialog menu".split())
CONTENT = frozenset("article main".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
# Words of class, id and role values that mark furniture inside or outside the content.
MARKERS = (
    "ad|ads|advert|adverts|advertisement|banner|breadcrumb|breadcrumbs|comment|comments|consent|cookie|cookies|"
    "disqus|footer|header|menu|modal|nav|navbar|navigation|newsletter|notice|notices|popup|promo|related|replies|"
    "share|sharing|sidebar|social|sponsor|sponsored|subscribe|widget"
)

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>"
    rf"|<({'|'.join(RAW.split())})\b(?:\"[^\"]*\"|'[^']*'|[^>\"'])*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>",
    re.S | re.I,
)
_MARKED = re.compile(rf"\b(?:class|id|role)\s*=\s*(?:\"|')?(?:[^\"'>]*[\s_-])?(?:{MARKERS})(?=[\s\"'>_-]|$)", re.I)
# What the start of an element ends, where authors leave out end tags.
_ENDS = {
    name: frozenset({"p"})
    for name in (
        "address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
        "header hgroup hr main menu nav ol p pre search section summary table ul"
    ).split()
} | {
    "li": frozenset({"p", "li"}),
    "dt": frozenset({"p", "dt", "dd"}),
    "dd": frozenset({"p", "dt", "dd"}),
    "td": frozenset({"p", "td", "th"}),
    "th": frozenset({"p", "td", "th"}),
    "tr": frozenset({"p", "td", "th", "tr"}),
}
# Elements that hold running text; what a page says in them stays, even if its neighbour says it too.
_TEXT = CONTENT | frozenset("address blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre summary td th".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())


def _update_open(elements: list[str], name: str, closing: bool) -> None:
    """Remove from the open elements, innermost last, those that a start or end tag ends."""
    if closing:
        for at in range(len(elements) - 1, -1, -1) if name in elements else ():
            if elements[at] == name:
                del elements[at:]
                return
            if name in INLINE and elements[at] not in INLINE:
                return
    elif ends := _ENDS.get(name):
        while True:
            at = len(elements) - 1
            while at >= 0 and elements[at] in INLINE:
                at -= 1
            if at < 0 or elements[at] not in ends:
                return
            del elements[at:]


def page_lines(page: str) -> tuple[bool, list[str], list[bool]]:
    """Whether the page marks its content, the text lines of that content (else of the whole page), and which may be furniture."""
    inside: list[str] = []
    outside: list[str] = []
    loose: list[bool] = []  # for lines inside: whether they are in no element of running text
    around = None  # the element around the text in the buffer
    buffer: list[str] = []
    marked = False
    content = 0  # how many content elements are open
    elements: list[str] = []  # open elements; inline ones only within skipped furniture
    skipped = None  # place of the skipped furniture among the open elements

    def close_line() -> None:
        line = " ".join(html.unescape("".join(buffer)).split())
        buffer.clear()
        if line and content:
            inside.append(line)
            loose.append(around not in _TEXT)
        elif line:
            outside.append(line)

    at = 0
    for token in _TOKEN.finditer(page):
        if skipped is None:
            buffer.append(page[at : token.start()])
            around = elements[-1] if elements else None
        at = token.end()
        if not token[3]:
            continue
        name, closing = token[3].lower(), bool(token[2])
        if skipped is None and name in INLINE and not (token[4] and _MARKED.search(token[4])):
            continue
        _update_open(elements, name, closing)
        if skipped is not None:
            if len(elements) > skipped:
                if not closing and name not in _VOID:
                    elements.append(name)
                continue
            own_end = closing and len(elements) == skipped
            skipped = None
            if own_end:
                continue
        close_line()
        if closing:
            if name in CONTENT and content:
                content -= 1
        elif name not in _VOID:
            elements.append(name)
            if name in FURNITURE or token[4] and name not in ("html", "body") and _MARKED.search(token[4]):
                skipped = len(elements) - 1
            elif name in CONTENT:
                marked = True
                content += 1
    if skipped is None:
        buffer.append(page[at:])
    close_line()
    return (marked, inside, loose) if marked else (marked, outside, [True] * len(outside))


def shared_lines(a: list, b: list) -> set[int]:
    """Indexes in ``a`` of a longest common subsequence of the two lists of lines."""
    places = defaultdict(list)
    for j in range(len(b) - 1, -1, -1):
        places[b[j]].append(j)
    ends: list[int] = []  # ends[k]: least index in b at which a common subsequence of k + 1 lines ends
    links: list[tuple[int, tuple | None]] = []
    for i, line in enumerate(a):
        for j in places.get(line, ()):
            k = bisect_left(ends, j)
            link = (i, links[k - 1] if k else None)
            if k == len(ends):
                ends.append(j)
                links.append(link)
            else:
                ends[k], links[k] = j, link
    found, link = set(), links[-1] if links else None
    while link:
        found.add(link[0])
        link = link[1]
    return found


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, whole.num_rows, 1000):
            batch = whole.slice(at, 1000)
            parsed = [page_lines(page or "") for page in batch.column(2).to_pylist()]
            marked, lines, loose = zip(*parsed, strict=True)
            columns = [pa.array(marked), pa.array(lines, pa.list_(pa.string())), pa.array(loose, pa.list_(pa.bool_()))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), *columns], names=["page_id", "url", "marked", "lines", "loose"]
            )


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Which lines stay, for each page (marked, host, key, loose, hashes, other) that loses any to its neighbour."""
    for batch in batches:
        rows, stays = [], []
        marked, loose, hashes, others = (batch.column(c).to_pylist() for c in (0, 3, 4, 5))
        for row, other in enumerate(others):
            shared = shared_lines(hashes[row], other) if other else set()
            if marked[row] and 2 * len(shared) > len(hashes[row]):
                continue
            stay = [i not in shared or not may_go for i, may_go in enumerate(loose[row])]
            if not all(stay):
                rows.append(row)
                stays.append(stay)
        found = batch.take(pa.array(rows, pa.int64()))
        yield pa.RecordBatch.from_arrays([*found.columns[:3], pa.array(stays, pa.list_(pa.bool_()))], names=[*_PAGE, "stay"])


# What tells pages apart: those with equal lines on one host count as one.
_PAGE = ["marked", "host", "key"]


def _with_neighbours(pages: DataFrame) -> DataFrame:
    """Different pages with ``other``: the lines of the next page on the same host by URL path, or of the one before the last.

    Only keys are put in order, by ranges, so a host with very many pages is
    spread over tasks and no page's neighbour depends on how. Lines are given by their hashes.
    """
    site = ["marked", "host"]
    different = pages.groupBy(*_PAGE).agg(F.min(F.struct("path", "page_id")).alias("first"))
    placed = running_total(different, [F.col(c) for c in (*site, "first", "key")], F.lit(1), "place").select(*_PAGE, "place")
    after = placed.select(*site, F.col("key").alias("after"), (F.col("place") - 1).alias("place"))
    before = placed.select(*site, F.col("key").alias("before"), (F.col("place") + 1).alias("place"))
    pairs = placed.join(after, [*site, "place"], "left").join(before, [*site, "place"], "left")
    pairs = pairs.select(*_PAGE, F.coalesce("after", "before").alias("other_key"))
    # One of the pages with equal lines stands for all.
    lines = pages.select(*_PAGE, "loose", "hashes").dropDuplicates(_PAGE)
    others = lines.select(*site, F.col("key").alias("other_key"), F.col("hashes").alias("other"))
    return lines.join(pairs.join(others, [*site, "other_key"]), _PAGE).select(*_PAGE, "loose", "hashes", "other")


def main_text(pages: DataFrame) -> DataFrame:
    """Per row of ``pages`` (page_id, url, html): page_id, url and text."""
    kind = pages.schema["page_id"].dataType.simpleString()
    parsed = pages.select("page_id", "url", "html").mapInArrow(
        _parse, f"page_id {kind}, url string, marked boolean, lines array<string>, loose array<boolean>"
    )
    host, path = (F.coalesce(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://([^/?#]*)([^?#]*)", i), F.lit("")) for i in (1, 2))
    parsed = parsed.select(
        "*", F.lower(host).alias("host"), path.alias("path"),
        F.unhex(F.sha2(F.to_json(F.struct("lines", "loose")), 256)).alias("key"),
        F.transform("lines", lambda line: F.xxhash64(line)).alias("hashes"),
    )
    parsed = stored(parsed, "page-lines")
    found = _with_neighbours(parsed).mapInArrow(_compare, "marked boolean, host string, key binary, stay array<boolean>")
    found = sent_if_small(stored(found, "page-furniture"), BROADCAST_ROWS)
    stays = F.filter("lines", lambda _, i: F.col("stay").isNull() | F.get("stay", i))
    return parsed.join(found, _PAGE, "left").select("page_id", "url", F.array_join(stays, " ").alias("text"))
