"""Main-text extraction with page wrappers inferred per host.

Pages of one host come from few templates. Aligning their tag streams gives a
union-free regular expression of the template, the wrapper: what only some pages
have becomes optional, what follows itself becomes a repeated group, and text
becomes a slot that is either the same on all pages or filled by each page. From
every page the article elements are then read, or the slots that it fills itself
if it has none.
"""

from __future__ import annotations

import difflib
import html
import json
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: What stands between an element's name and the end of its tag. Nothing is tried twice, so broken quotes cost no more than whole ones.
WITHIN_TAG = r"""(?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+"""
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<svg\b{WITHIN_TAG}(?<=/)>"
    rf"|<(?P<raw>script|style|noscript|template|textarea|title|iframe|svg|select)\b{WITHIN_TAG}>.*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<close>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<attributes>{WITHIN_TAG})>"
    r"|<[!?/][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
#: Elements that start and end a block of text.
BLOCKS = set(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header "
    "hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements without content.
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements, and words in class, id or role, that hold no main text.
ASIDE_TAGS = set("aside button dialog fieldset footer form head menu nav object".split())
ASIDE_WORDS = set(
    "ad ads adv advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer form login menu modal nav "
    "navbar navigation newsletter notice notices popup promo promotion related reply replies responses share sharing sidebar social sponsor sponsored subscribe widget".split()
)
#: First parts of class names that tell what a page has elsewhere, such as "has-sidebar".
STATES = set("has is no not with without".split())
#: Elements around the whole page, whose classes say nothing about their text.
WHOLE_PAGE = {"html", "body"}
#: Open elements that are told apart; what lies deeper counts as one element.
DEEPEST = 60
#: Elements and roles that hold the article.
MAIN = {"article", "main"}
#: Elements that end when a sibling of the same kind, or for a paragraph any block, begins.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "p": BLOCKS}
#: Pages whose wrappers are merged in one task.
PAGES_TOGETHER = 2000


def _symbol(name: str, attributes: str) -> tuple[str, bool]:
    """An element's name in the wrapper, with its marks, and whether it stands aside from the main text.

    An article element stands aside only if a whole class name says so: "comments-open" is no comment.
    """
    marks: set[str] = set()
    if "=" in attributes and name not in WHOLE_PAGE:
        for found in ATTRIBUTE.findall(attributes):
            for label in "".join(found).lower().split():
                parts = [label] if name in MAIN else re.split(r"[^a-z]+", label)
                if parts[0] not in STATES:
                    marks.update(parts)
    marks &= ASIDE_WORDS | MAIN
    return ".".join([name, *sorted(marks)]), name in ASIDE_TAGS or bool(marks & ASIDE_WORDS)


def blocks(page: str) -> Iterator[tuple[tuple[str, ...], int, str]]:
    """The texts of a page in order, each with the open elements around it and how many of them the last text was in.

    The names of elements that stand aside begin with "-".
    """
    path: list[str] = []
    names: list[str] = []
    opened: Counter[str] = Counter()
    text: list[str] = []
    at = shared = 0

    def leave(place: int) -> None:
        """Close the open elements from ``place`` on."""
        nonlocal shared
        opened.subtract(names[place:])
        del path[place:], names[place:]
        shared = min(shared, place)

    def flush() -> Iterator[tuple[tuple[str, ...], int, str]]:
        nonlocal shared
        line = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if line:
            deep = path[DEEPEST - 1:]
            last = next((s for s in deep if s.startswith("-")), next((s for s in deep if _in_article((s,))), deep[0])) if deep else None
            yield (*path[:DEEPEST - 1], *([last] if deep else [])), min(shared, DEEPEST - 1), line
            shared = len(path)

    for token in TOKEN.finditer(page):
        text.append(page[at:token.start()])
        at = token.end()
        name = (token["name"] or "").lower()
        if not name:
            continue
        if token["close"]:
            if opened[name]:
                yield from flush()
                leave(next(i for i in range(len(names) - 1, -1, -1) if names[i] == name))
            continue
        if name in VOID:
            text.append(" " if name == "br" else "")
            if name == "hr":
                yield from flush()
            continue
        symbol, aside = _symbol(name, token["attributes"])
        if name in BLOCKS or aside:
            yield from flush()
            while names and name in ENDED_BY.get(names[-1], ()):
                leave(len(names) - 1)
            path.append("-" * aside + symbol)
            names.append(name)
            opened[name] += 1
    text.append(page[at:])
    yield from flush()


#: A wrapper is a list of items: [symbol, "" or "?" or "+" or "*", items], or for a text slot ["#", mark, number].
#: The number is null if texts differ, else twice their checksum, plus one if several pages have that text.
Wrapper = list


def page_wrapper(page: str) -> Wrapper:
    """The wrapper of one page, with neighbours of the same kind folded into one repeated group."""
    root: Wrapper = []
    for path, shared, text in blocks(page):
        items = root
        for depth, symbol in enumerate(path):
            if depth >= shared:
                items.append([symbol, "", []])
            items = items[-1][2]
        items.append(["#", "", 2 * zlib.crc32(text.encode())])
    return _folded(root, False)


def _folded(items: Wrapper, pages: bool) -> Wrapper:
    out: Wrapper = []
    for symbol, mark, inner in items:
        item = [symbol, mark, inner if symbol == "#" else _folded(inner, pages)]
        if out and out[-1][0] == symbol:
            out[-1] = _joined(out[-1], item, pages)
            out[-1][1] = "*" if out[-1][1] in ("?", "*") else "+"
        else:
            out.append(item)
    return out


def _joined(a: list, b: list, pages: bool) -> list:
    marks = {a[1], b[1]}
    mark = "*" if "*" in marks or marks == {"?", "+"} else "+" if "+" in marks else "?" if "?" in marks else ""
    if a[0] != "#":
        return [a[0], mark, aligned(a[2], b[2], pages)]
    same = None not in (a[2], b[2]) and a[2] // 2 == b[2] // 2
    return ["#", mark, a[2] | b[2] | pages if same else None]


def aligned(a: Wrapper, b: Wrapper, pages: bool = True) -> Wrapper:
    """The wrapper of all pages of either wrapper: items in both are joined, the others become optional.

    ``pages`` is false for two parts of the same page.
    """
    out: Wrapper = []
    for kind, i, j, k, n in difflib.SequenceMatcher(None, [x[0] for x in a], [x[0] for x in b], autojunk=False).get_opcodes():
        if kind == "equal":
            out += [_joined(x, y, pages) for x, y in zip(a[i:j], b[k:n])]
        else:
            out += [[s, "*" if mark in ("+", "*") else "?", inner] for s, mark, inner in [*a[i:j], *b[k:n]]]
    return _folded(out, pages)


def expression(wrapper: Wrapper) -> str:
    """The wrapper as a regular expression over tags and text slots."""
    return "".join(f"{'text' if s == '#' else f'<{s}>({expression(inner)})'}{mark}" for s, mark, inner in wrapper)


def _in_article(path: tuple[str, ...]) -> bool:
    return any(set(symbol.split(".")) & MAIN for symbol in path)


def main_slots(wrapper: Wrapper) -> list[str]:
    """Paths of the slots that can hold main text.

    These are the slots inside article elements and those that pages fill
    themselves, without those that stand aside. Outside an article element, a text
    that is the same on several pages belongs to the template.
    """
    slots: set[str] = set()

    def visit(items: Wrapper, path: tuple[str, ...]) -> None:
        for symbol, _, inner in items:
            if symbol == "#":
                if inner is None or inner % 2 == 0 or _in_article(path):
                    slots.add("/" + "/".join(path))
            elif not symbol.startswith("-"):
                visit(inner, (*path, symbol))

    visit(wrapper, ())
    return sorted(slots)


def main_text(page: str, slots: set[str]) -> str:
    """The text of a page's article elements, else that in ``slots``, else all that does not stand aside."""
    found = [(path, line) for path, _, line in blocks(page) if not any(symbol.startswith("-") for symbol in path)]
    article = [line for path, line in found if _in_article(path)]
    own = article or [line for path, line in found if "/" + "/".join(path) in slots]
    return "\n".join(own or [line for _, line in found])


def _merged(wrappers: pd.DataFrame) -> pd.DataFrame:
    out: Wrapper | None = None
    for text in wrappers["wrapper"].drop_duplicates():
        out = json.loads(text) if out is None else aligned(out, json.loads(text))
    return pd.DataFrame({"host": [wrappers["host"].iloc[0]], "wrapper": [json.dumps(out)]})


def page_wrappers(pages: DataFrame, *, url: str = "url", page: str = "html") -> DataFrame:
    """The different wrappers of single pages: (``host``, ``wrapper``, ``part``), where ``part`` deals those of a host into groups.

    Pages that have the same wrapper count once, so copies of a page do not fill a group.
    """
    def run(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([json.dumps(page_wrapper(t)) for t in batch], dtype=object)

    rows = pages.where(F.length(page) > 0).select(_host(url).alias("host"), F.col(page).alias("html"))
    groups = rows.count() // PAGES_TOGETHER + 1
    single = rows.select("host", F.pandas_udf(run, "string")("html").alias("wrapper")).distinct()
    return single.withColumn("part", F.pmod(F.xxhash64("wrapper"), F.lit(groups)))


def infer_wrappers(pages: DataFrame, *, url: str = "url", page: str = "html") -> DataFrame:
    """One ``wrapper`` (JSON) per ``host`` from all its pages; pages without a host share the empty one.

    Pages are first merged in groups of bounded size. The few different results
    of a host are then merged into one, so a host with most of the pages is no
    burden to a single task.
    """
    partial = page_wrappers(pages, url=url, page=page).groupBy("host", "part").applyInPandas(_merged, "host string, wrapper string").distinct()
    return partial.groupBy("host").applyInPandas(_merged, "host string, wrapper string")


def _host(url: str):
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))


def extract(pages: DataFrame, *, url: str = "url", page: str = "html") -> DataFrame:
    """The main text of every page: (``page_id``, ``url``, ``text``), one row per row of ``pages``.

    Blocks are joined by line breaks; inside a block, white space is one space and
    character references are decoded. Null, empty and textless pages give an
    empty text.
    """
    def run(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        known: dict[str, set[str]] = {}
        for texts, wrappers in batches:
            out = []
            for text, wrapper in zip(texts, wrappers):
                if wrapper is not None and wrapper not in known:
                    known[wrapper] = set(main_slots(json.loads(wrapper)))
                slots = known.get(wrapper, ())
                out.append(main_text(text or "", slots))
            yield pd.Series(out, dtype=object)

    rows = pages.select("page_id", F.col(url).alias("url"), F.col(page).alias("html"), _host(url).alias("host"))
    return rows.join(infer_wrappers(pages, url=url, page=page), "host", "left").select("page_id", "url", F.pandas_udf(run, "string")("html", "wrapper").alias("text"))


def main_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page, with its length in characters."""
    return extract(spark.read.parquet(f"{folder}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
