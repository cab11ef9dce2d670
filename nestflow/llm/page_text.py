"""Main text of web pages: page structure first, then differences between neighbouring pages.

A page is cut into lines of text at its block elements.  Menus, footers, forms and the like are left
out by their element or class, and lines inside an ``article`` or ``main`` element are the page's own.
What remains unclear is settled by comparison: within each host, pages are paired by URL path, their
lines are aligned by longest common subsequence, and lines that both pages share are template text.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nestflow.llm.tables import read_corpus
from nestflow.llm.url_rules import url_host, url_path
from nestflow.session import cut_lineage

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<rest>(?:\"[^\"]*\"|'[^']*'|[^\"'>])*+|[^>]*)>", re.S
)
RAW = {"script", "style", "textarea", "title", "noscript", "iframe"}
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta source track wbr".split())
DROPPED = set("head nav footer aside form select button template svg dialog object".split())
NAMES = re.compile(r"(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
#: Words in a class, id or role that mark something other than the page's own text.
ASIDES = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments cookie cookies disqus footer menu nav navbar navigation "
    "newsletter notice notices popup promo related share sidebar social sponsor sponsored subscribe toolbar widget contentinfo complementary search".split()
)
#: Pages of one host that are ordered by path together; larger hosts are dealt into several such sets.
PAGES_PER_SET = 2000


def page_lines(html: str) -> list[tuple[str, bool]]:
    """The page's lines of text in order, each with whether it stands in an article or main element.

    Character references are decoded and white space within a line becomes one space.
    """
    lines, parts = [], []
    dropped, depth, own, at = "", 0, 0, 0

    def close() -> None:
        line = " ".join(unescape("".join(parts)).split())
        if line:
            lines.append((line, own > 0))
        parts.clear()

    while tag := TAG.search(html, at):
        if not dropped:
            parts.append(html[at : tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        opens = not tag["end"] and not tag["rest"].endswith("/") or name in VOID
        if name in RAW and not tag["end"]:
            after = re.compile(f"</{name}[^>]*>", re.I).search(html, at)
            at = after.end() if after else len(html)
            continue
        if dropped:
            depth += (name == dropped) * (-1 if tag["end"] else int(opens))
            if not depth:
                dropped = ""
            continue
        if name not in INLINE:
            close()
        if tag["end"]:
            own -= name in ("article", "main") and own > 0
        elif opens and name not in VOID:
            labels = {w for value in NAMES.findall(tag["rest"]) for w in re.split(r"[^a-z]+", value.lower())} if tag["rest"] else set()
            if name in DROPPED or name == "header" and not own or labels & ASIDES and name not in ("html", "body", "article", "main"):
                close()
                dropped, depth = name, 1
            else:
                own += name in ("article", "main")
    if not dropped:
        parts.append(html[at:])
    close()
    return lines


def common_lines(mine: list[str], other: list[str]) -> set[int]:
    """The places in ``mine`` of a longest common subsequence with ``other``."""
    places = defaultdict(list)
    for j, line in enumerate(other):
        places[line].append(j)
    ends: list[int] = []
    chains: list[tuple] = []
    for i, line in enumerate(mine):
        for j in reversed(places.get(line, ())):
            k = bisect_left(ends, j)
            chain = (i, chains[k - 1] if k else None)
            ends[k : k + 1], chains[k : k + 1] = [j], [chain]
    found, chain = set(), chains[-1] if chains else None
    while chain:
        found.add(chain[0])
        chain = chain[1]
    return found


def delete_shared(lines: list[str], own: list[bool], neighbour: list[str]) -> str:
    """The page's text without lines outside its article that the neighbour shares.

    A page that shares all its lines is a copy of the neighbour, which says nothing about templates.
    """
    shared = common_lines(lines, neighbour)
    if len(shared) == len(lines):
        shared = set()
    return " ".join(line for i, line in enumerate(lines) if own[i] or i not in shared)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for each page; a null or empty page has an empty text.

    Only pages with lines of unclear standing are paired.  Each meets the page before it by path
    among those of its host (or of its part of a very large host), and the first one meets the second.
    """

    @F.arrow_udf("lines array<string>, own array<boolean>")
    def cut(column: pa.Array) -> pa.Array:
        cuts = [page_lines(html or "") for html in column.to_pylist()]
        return pa.StructArray.from_arrays([
            pa.array([[line for line, _ in c] for c in cuts], pa.list_(pa.string())),
            pa.array([[own for _, own in c] for c in cuts], pa.list_(pa.bool_())),
        ], ["lines", "own"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = [delete_shared(r["lines"], r["own"], r["neighbour"] or []) for r in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(text, pa.string())], ["page_id", "url", "text"])

    parsed = pages.select("page_id", "url", cut("html").alias("cut")).select("page_id", "url", "cut.*")
    clear = parsed.where("forall(own, o -> o)").select("page_id", "url", F.array_join("lines", " ").alias("text"))
    unclear = cut_lineage(parsed.where("exists(own, o -> not o)").withColumn("host", url_host(F.col("url"))))
    sets = unclear.groupBy("host").agg(F.ceil(F.count("*") / PAGES_PER_SET).alias("sets"))
    by_path = Window.partitionBy("host", "part").orderBy("path", "url", "page_id")
    paired = (
        unclear.join(sets, "host")
        .withColumn("path", url_path(F.col("url")))
        .withColumn("part", F.pmod(F.xxhash64("path"), "sets"))
        .withColumn("neighbour", F.coalesce(F.lag("lines").over(by_path), F.lead("lines").over(by_path)))
        .select("page_id", "url", "lines", "own", "neighbour")
        .mapInArrow(compare, pages.select("page_id", "url", F.lit("").alias("text")).schema)
    )
    return clear.unionByName(paired).withColumn("n_chars", F.char_length("text").cast("long"))


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every crawled page."""
    return extract_main_text(read_corpus(spark, tables_dir, "pages"))
