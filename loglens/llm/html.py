"""The main text of web pages, without the parts that neighbouring pages share."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.columns import with_computed
from loglens.llm.urls import host_of, path_of

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][\w:-]*)((?:[^<>"']|"[^"]*"|'[^']*')*+)>|<[!?][^<>]*>""", re.S)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

# Elements whose text is no part of the page.
_UNREAD = {"script", "style", "noscript", "template", "svg", "head", "iframe", "textarea", "select", "button"}
# Elements that hold menus, headers, footers, sidebars and forms.
_AROUND = {"nav", "header", "footer", "aside", "form", "menu", "dialog"}
# Elements that hold the main text.
_MAIN = {"article", "main"}
# Elements that start and end a block of text.
_BLOCKS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "tr", "td", "th", "pre", "blockquote", "hr",
           "caption", "figcaption", "address", "body", "html", "title"}
# Elements whose extent matters.
_EXTENTS = _AROUND | _MAIN | {"div", "section", "ul", "ol", "dl", "table", "figure", "details"}
# The last part of a class, id or role that marks adverts, notices, menus or reader comments.
_MARKED = re.compile(
    r"(?!with|has|no)(?:.*[-_])?(?:ad|ads|advert|advertisement|sponsored|promo|banner|notice|cookies?|consent|popup|modal|"
    r"newsletter|subscribe|sidebar|complementary|menu|nav|navbar|navigation|breadcrumbs?|header|footer|contentinfo|"
    r"comments?|replies|share|social|related|search)", re.I)


def _is_marked(attributes: str) -> bool:
    return any(_MARKED.fullmatch(name) for found in _NAMED.findall(attributes) for name in "".join(found).split())


def text_blocks(html: str) -> tuple[list[str], bool]:
    """The page's blocks of text, and whether they come from its main element.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and reader comments are left out. If the page has an article or main
    element, only the blocks inside one are returned.
    """
    blocks: list[tuple[str, bool]] = []
    piece: list[str] = []
    open_tags: list[tuple[str, bool, bool]] = []  # name, is left out, is main
    # Open elements by name, and names without another closing tag: neither is searched for again and again.
    open_names: Counter[str] = Counter()
    never_closed: set[str] = set()
    position, left_out, main = 0, False, False

    def end_block() -> None:
        if text := " ".join("".join(piece).split()):
            blocks.append((text, main))
        piece.clear()

    while tag := _TAG.search(html, position):
        if not left_out:
            piece.append(unescape(html[position:tag.start()]))
        position, name = tag.end(), (tag[2] or "").lower()
        if name in _UNREAD and not tag[1] and not tag[3].endswith("/"):
            closing = None if name in never_closed else re.compile(rf"</{name}\b[^<>]*>", re.I).search(html, position)
            if not closing:
                never_closed.add(name)
            position = closing.end() if closing else len(html) if name != "head" else position
            piece.append(" ")
        elif name in _EXTENTS:
            end_block()
            if not tag[1]:
                out = name in _AROUND or _is_marked(tag[3])
                open_tags.append((name, left_out or out, main or name in _MAIN))
                open_names[name] += 1
            elif open_names[name]:
                closed = ""
                while closed != name:
                    closed = open_tags.pop()[0]
                    open_names[closed] -= 1
            _, left_out, main = open_tags[-1] if open_tags else ("", False, False)
        elif name in _BLOCKS:
            end_block()
        elif name == "br":
            piece.append(" ")
    if not left_out:
        piece.append(unescape(html[position:]))
    end_block()
    has_main = any(inside for _, inside in blocks)
    return [text for text, inside in blocks if inside or not has_main], has_main


def without_shared(lines: list[str], other: list[str]) -> list[str]:
    """``lines`` without a longest common subsequence with ``other``."""
    places: dict[str, list[int]] = defaultdict(list)
    for i, line in enumerate(other):
        places[line].append(i)
    ends: list[int] = []                 # smallest end in ``other`` of a common subsequence of each length
    links: list[tuple[int, tuple | None]] = []   # its last line in ``lines``, and the links before
    for i, line in enumerate(lines):
        for j in reversed(places.get(line, ())):
            k = bisect_left(ends, j)
            link = (i, links[k - 1] if k else None)
            if k == len(ends):
                ends.append(j)
                links.append(link)
            else:
                ends[k], links[k] = j, link
    shared, link = set(), links[-1] if links else None
    while link:
        shared.add(link[0])
        link = link[1]
    return [line for i, line in enumerate(lines) if i not in shared]


def extract_main_text(pages: DataFrame, url: str = "url", html: str = "html", key: str = "page_id") -> DataFrame:
    """``pages`` without ``html`` and with ``text``, its blocks joined by blank lines.

    Blocks inside a page's article or main element are its text as they stand.
    Other pages are compared with the nearest page by url on the same host:
    pages are sorted by host and path, lines are aligned by longest common
    subsequence, and shared lines are deleted as part of the site's frame. A
    page whose only neighbour is the same page again keeps its lines. Null and
    empty pages give an empty text, and null urls count as one host.
    """
    kept = [c for c in pages.columns if c not in (html, "text")]
    blocks = with_computed(
        pages.select(*[F.col(f"`{c}`") for c in kept], html), F.col(html), "__lines array<string>, __main boolean",
        lambda data: text_blocks((data or b"").decode("utf-8", "replace"))).drop(html)
    order = [host_of(F.col(url)), path_of(F.col(url)), F.col(key)]
    near = blocks.withColumn("__host", order[0]).repartitionByRange(*order).sortWithinPartitions(*order)
    out = near.select(*kept, F.lit("").alias("text")).schema

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None  # host and lines of the page before
        for batch in batches:
            texts = []
            hosts, all_lines = batch.column("__host").to_pylist(), batch.column("__lines").to_pylist()
            for i, (host, lines, main) in enumerate(zip(hosts, all_lines, batch.column("__main").to_pylist())):
                neighbour = before
                if (before is None or before[0] != host) and i + 1 < len(hosts):
                    neighbour = hosts[i + 1], all_lines[i + 1]
                before = host, lines
                if not main and neighbour and neighbour[0] == host and neighbour[1] != lines:
                    lines = without_shared(lines, neighbour[1])
                texts.append("\n\n".join(lines))
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in kept] + [pa.array(texts, pa.string())], names=out.names)

    return near.mapInArrow(compare, out)
