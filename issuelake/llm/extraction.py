"""Main text of web pages by removal of site templates.

The text of a page is a list of blocks, and every block-level element covers a run of them.  The hash
of such a run says what the element contains.  Spark counts on how many different pages of its host
each hash occurs; elements on at least half of them are the site's template and go.  Elements whose
name, class or role says that they are no content go as well, which also serves hosts with few pages.

Within an article such words may belong to its subject, as in ``related-work``.  There, headings stay, and an
element goes only if one of its names is such a word as a whole, or if the host uses the same names again.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuelake.llm.common import written

#: A template element is on this share of a host's pages, and on this many at least.
SHARE, LEAST_PAGES = 0.5, 5
#: Names that hold a marking word mark an element of an article if they are on this share of the host's pages, and on this many.
MARK_SHARE, LEAST_MARKED = 0.05, 2
#: Elements that begin and end a block.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements without content of the article.
DROPPED = frozenset(
    "aside audio button canvas datalist dialog footer form head iframe menu nav noscript object select search svg template textarea video".split()
)
#: Words of a class, id or role that mark such elements.
MARKS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies "
    "complementary disqus footer masthead menu modal nav navbar navigation newsletter notice popup promo promoted recommended related search "
    "share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: An open element of the left kind ends where one of the right kinds begins.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}, "p": BLOCKS}
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*)>"
    r"|<[!?/][^>]*>",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)


def _names(rest: str) -> str:
    """The classes, id and role of an element."""
    return " ".join(a or b or c for a, b, c in ATTRIBUTE.findall(rest)).lower() if "=" in rest else ""


def _is_marked(names: str) -> bool:
    return not MARKS.isdisjoint(re.split(r"[^a-z]+", names))


def _is_dropped(name: str, names: str, in_main: bool, in_article: bool) -> bool:
    """Whether an element holds no content; a header within the main part does."""
    if name in DROPPED or name == "header" and not in_main:
        return True
    if name == "article":
        return "comment" in names
    if name in ("html", "body", "main") or in_article and name in HEADINGS:
        return False
    return not MARKS.isdisjoint(names.split()) if in_article else _is_marked(names)


def _digest(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text) - (1 << 63)


def parse_page(source: str) -> tuple[list[str], list[tuple[int, int, int]], list[tuple[int, int]], list[tuple[int, int, int]]]:
    """The blocks of a page outside dropped elements; the first block, end and hash of each element; the runs in an article.

    Last come the elements of articles whose names hold a marking word, with the hash of their names.
    Elements that were never closed end with the element around them.
    """
    blocks: list[str] = []
    elements: list[tuple[int, int, int]] = []
    articles: list[tuple[int, int]] = []
    marked: list[tuple[int, int, int]] = []
    stack: list[tuple[str, int, str]] = []
    text: list[str] = []
    hidden = depth = 0  # open elements up to and with the dropped one; open articles

    def flush() -> None:
        if text:
            if block := " ".join(html.unescape("".join(text)).split()):
                blocks.append(block)
            text.clear()

    def close(at: int) -> None:
        nonlocal hidden, depth
        while len(stack) > at:
            name, first, names = stack.pop()
            if name in BLOCKS:
                flush()
                if not hidden and len(blocks) > first and name not in ("html", "body"):
                    elements.append((first, len(blocks), _digest("\n".join([name, *blocks[first:]]))))
                    if name not in HEADINGS and _is_marked(names) and any(outer[0] == "article" for outer in stack):
                        marked.append((first, len(blocks), _digest(f"{name} {names}")))
            if name in ("article", "main"):
                depth -= 1
                if not hidden and not depth:
                    articles.append((first, len(blocks)))
            if hidden > len(stack):
                hidden = 0

    end = 0
    for token in TOKEN.finditer(source):
        if not hidden and token.start() > end:
            text.append(source[end : token.start()])
        end = token.end()
        name = token["name"]
        if name is None:
            continue
        name = name.lower()
        if token["end"]:
            for at in range(len(stack) - 1, -1, -1):
                if stack[at][0] == name:
                    close(at)
                    break
            continue
        if name in BLOCKS:
            for at in range(len(stack) - 1, -1, -1):
                if name in ENDED_BY.get(stack[at][0], ()):
                    close(at)
                    break
                if stack[at][0] in BLOCKS:
                    break
            if not hidden:
                flush()
        elif name == "br" and not hidden:
            text.append(" ")
        if name in VOID:
            continue
        depth += name in ("article", "main")
        names = "" if hidden else _names(token["rest"])
        in_article = any(outer[0] == "article" for outer in stack)
        stack.append((name, len(blocks), names))
        if not hidden and _is_dropped(name, names, depth > 0, in_article):
            flush()
            hidden = len(stack)
    if not hidden and end < len(source):
        text.append(source[end:])
    close(0)
    flush()
    return blocks, elements, articles, marked


PARSED = (
    "page_id long, url string, blocks array<string>, elements array<struct<first:int,end:int,hash:long>>, "
    "articles array<struct<first:int,end:int>>, marked array<struct<first:int,end:int,hash:long>>"
)


def parse_pages(pages: DataFrame) -> DataFrame:
    """``pages`` (``page_id``, ``url``, ``html``) as lists of blocks and elements; null pages have none."""

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parsed = [parse_page(x or "") for x in batch["html"]]
            yield pd.DataFrame({
                "page_id": batch["page_id"].astype("Int64"), "url": batch["url"], "blocks": [p[0] for p in parsed],
                "elements": [[{"first": a, "end": b, "hash": h} for a, b, h in p[1]] for p in parsed],
                "articles": [[{"first": a, "end": b} for a, b in p[2]] for p in parsed],
                "marked": [[{"first": a, "end": b, "hash": h} for a, b, h in p[3]] for p in parsed],
            })

    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").mapInPandas(parse, PARSED)


def _inside(ranges: str, i: Column) -> Column:
    return F.exists(ranges, lambda r: (r["first"] <= i) & (i < r["end"]))


def template_elements(parsed: DataFrame) -> DataFrame:
    """``host`` and ``template``, the hashes of the elements, and of the marking names, that recur on its pages.

    Pages with the same article, or the same text where none is marked, count once.
    """
    pages = parsed.select("host", F.xxhash64("content").alias("page"), F.array_distinct("elements.hash").alias("hashes"), F.array_distinct("marked.hash").alias("names"))
    sizes = pages.groupBy("host").agg(F.count_distinct("page").alias("pages"))
    # A name's hash differs from those of contents, so both are counted together.
    both = pages.select("host", "page", F.explode(F.concat(
        F.transform("hashes", lambda h: F.struct(h.alias("hash"), F.lit(False).alias("named"))),
        F.transform("names", lambda h: F.struct(h.alias("hash"), F.lit(True).alias("named"))),
    )).alias("e"))
    on, share = F.col("on"), F.col("on") / F.col("pages")
    recurs = F.when(F.col("named"), (on >= LEAST_MARKED) & (share >= MARK_SHARE)).otherwise((on >= LEAST_PAGES) & (share >= SHARE))
    return (
        both.select("host", "page", "e.*").distinct().groupBy("host", "hash", "named").agg(F.count("*").alias("on"))
        .where(on >= min(LEAST_MARKED, LEAST_PAGES)).join(sizes, "host").where(recurs)
        # A host has few of these: each is on a fixed share of its pages.
        .groupBy("host").agg(F.collect_list("hash").alias("template"))
    )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row of ``pages``.

    Blocks are joined by an empty line.  If a page marks its article, text outside goes, too.  Copies of a page
    don't make its text a template.  Null, empty and text-free pages have an empty text; repeated rows stay.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))
    content = F.filter("blocks", lambda b, i: (F.size("articles") == 0) | _inside("articles", i))
    parsed = written(parse_pages(pages)).withColumn("host", host).withColumn("content", content)
    known = F.coalesce("template", F.array().cast("array<long>"))
    return (
        parsed.join(written(template_elements(parsed)), "host", "left")
        .withColumn("gone", F.filter(F.concat("elements", "marked"), lambda e: F.array_contains(known, e["hash"])))
        .withColumn("own", F.filter("blocks", lambda b, i: ((F.size("articles") == 0) | _inside("articles", i)) & ~_inside("gone", i)))
        .withColumn("text", F.array_join("own", "\n\n"))
        .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
    )
