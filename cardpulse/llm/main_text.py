"""Main text of web pages, from mark-up and from what a host repeats.

Mark-up that names its role decides first: text inside an article counts, text
in menus, headers, footers, sidebars, notices, adverts, forms and comments does
not.  Pages without a marked article are judged by their host: long runs of
words and whole blocks that enough of all its pages share are the host's
boilerplate, and what they do not cover is the page's own text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardpulse.llm.text import Words, chunks, mix, run_hashes
from cardpulse.session import run_folder, ship_package
from cardpulse.sources.tables import read_table

BLOCKS = frozenset(
    "address article blockquote body dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header hr"
    " li main ol p pre section summary table tr ul".split()
)
MAIN = frozenset({"article", "main"})
#: Elements that never hold main text, and one that does only inside an article.
ASIDE = frozenset("aside button footer form iframe menu nav select svg".split())
HEADER = "header"
#: Whole class, id and role names, without case, digits and punctuation, that
#: mark text beside the article.
ASIDE_NAMES = frozenset(
    "ad ads adbanner adbox adcontainer adslot adunit adwrapper advert adverts advertisement alert banner bottomnav"
    " breadcrumb breadcrumbs comment commentbody commentlist comments commentsarea commentssection complementary"
    " consent consentbanner contentinfo cookie cookies cookiebanner cookiebar cookieconsent cookienotice"
    " cookiepopup footer footernav leftsidebar mainmenu mainnav menu nav navbar navigation navmenu newsletter"
    " newslettersignup notice notification pagefooter popup promo related relatedarticles relatedposts rightsidebar"
    " search searchbox searchform share sharebar sharebuttons sharing sidebar sidebarleft sidebarright sitefooter"
    " sitemenu sitenav social socialicons sociallinks socialmedia socialshare sponsor sponsored subscribe topnav"
    " widgetarea".split()
)
#: Elements whose id is the anchor of what they say, not their role.
ANCHORED = frozenset("h1 h2 h3 h4 h5 h6 section".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|noscript|template|textarea)\b[^>]*+>.*?(?:</(?P=raw)\s*+>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-z][^\s/>]*+)(?P<rest>(?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|</?[a-z!?][^>]*+(?:>|\Z)",
    re.I | re.S,
)
NAMES = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
#: Words of a run that a host must repeat to make it boilerplate.
RUN = 20
#: Pages of different text, and their share of the host's, that must repeat a
#: run or block.  The share also bounds what a host's pages are compared with.
LEAST_PAGES, SHARE = 5, 0.1
NOT_BREAK = np.arange(256) != 10


def beside(name: str, rest: str) -> bool:
    """Whether an element's class, id or role says that it is not main text."""
    return any(
        re.sub(r"[\W\d_]+", "", mark) in ASIDE_NAMES
        for kind, value in NAMES.findall(rest) if kind.lower() != "id" or name not in ANCHORED
        for mark in value.strip("\"'").lower().split()
    )


def page_blocks(page: str) -> tuple[list[str], bool]:
    """Text blocks of a page outside what mark-up sets aside, and whether they
    come from a marked article.

    White space inside a block is one space; a line break is white space.
    An article inside an element that only its name or a form sets aside is
    main text if no article stands elsewhere; where loose text outweighs it,
    both are returned as loose.
    """
    blocks: list[tuple[str, str]] = []
    words: list[str] = []
    inside = {"article": 0, "main": 0}  # open elements
    aside, depth = None, 0  # element that is set aside and how often its name is open
    wrapper = False  # whether an article may end the skipping
    around: tuple[str, int, dict] | None = None  # the skipping that an article has ended

    def end_block() -> None:
        text = " ".join("".join(words).split())
        if text:
            kind = "wrapped" if around else next((k for k, n in inside.items() if n), "loose")
            blocks.append((kind, text))
        words.clear()

    at = 0
    for tag in MARKUP.finditer(page):
        if aside is None:
            words.append(html.unescape(page[at:tag.start()]))
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        closes = bool(tag["close"])
        if aside is not None:
            if (
                wrapper and not closes and name in MAIN and not around and not inside["article"]
                and not beside(name, tag["rest"])
            ):
                around, aside = (aside, depth, dict(inside)), None
            else:
                if name == aside:
                    depth += -1 if closes else 1
                if depth == 0 or closes and name in MAIN | {"body"} and name != aside:
                    aside = None
                if aside is not None or name not in MAIN:
                    continue
        if name in BLOCKS:
            end_block()
        elif name in ("br", "td", "th"):
            words.append(" ")
        if name in MAIN:
            inside[name] = max(0, inside[name] + (-1 if closes else 1))
            if around and closes and inside[name] <= around[2][name]:
                (aside, depth, inside), around, wrapper = around, None, True
        elif not closes and name not in VOID and name != "body" and name != "html":
            if name in ASIDE or name == HEADER and not any(inside.values()) or beside(name, tag["rest"]):
                end_block()
                aside, depth, wrapper = name, 1, name not in ASIDE - {"form"}
    if aside is None:
        words.append(html.unescape(page[at:]))
    end_block()
    kinds = {kind for kind, _ in blocks}
    if "article" in kinds:
        return [text for kind, text in blocks if kind in MAIN], True
    main = [text for kind, text in blocks if kind != "loose"]
    if "main" in kinds or main and 2 * sum(map(len, main)) >= sum(len(text) for _, text in blocks):
        return main, True
    return [text for _, text in blocks], False


def page_units(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, row, first and last byte of each run of :data:`RUN` words and of
    each block; blocks are lines."""
    words, blocks = Words(texts), Words(texts, NOT_BREAK)
    runs = run_hashes(words.hash(), RUN)
    whole = np.flatnonzero(words.row[:len(runs)] == words.row[RUN - 1:]) if len(runs) else np.zeros(0, np.int64)
    return (
        np.concatenate([mix(runs[whole]), blocks.hash()]).view(np.int64),
        np.concatenate([words.row[whole], blocks.row]),
        np.concatenate([words.start[whole], blocks.start]),
        np.concatenate([words.end[whole + RUN - 1], blocks.end]),
    )


def own_texts(texts: pa.Array, boilerplate: np.ndarray) -> list[str]:
    """Words of each text outside the runs and blocks with the given hashes."""
    units, _, start, end = page_units(texts)
    known = np.isin(units, boilerplate)
    words = Words(texts)
    change = np.zeros(len(words.data) + 1, np.int64)
    np.add.at(change, start[known], 1)
    np.add.at(change, end[known], -1)
    stays = (np.cumsum(change)[words.start] == 0).tolist()
    out, at = [], 0
    for text in texts.to_pylist():
        lines = []
        for block in text.split("\n") if text else []:
            own = block.split(" ")
            left = [w for w, kept in zip(own, stays[at:at + len(own)]) if kept]
            at += len(own)
            if left:
                lines.append(" ".join(left))
        out.append("\n".join(lines))
    return out


def host_boilerplate(pages: DataFrame) -> DataFrame:
    """Hashes of what the pages of each host repeat: __host, __unit.

    Pages have __host and __loose, their text.  Pages of equal text count once,
    so a page under many addresses is not boilerplate.
    """
    distinct = pages.select("__host", "__loose").distinct()
    sizes = distinct.groupBy("__host").agg(F.count("*").alias("__pages")).filter(F.col("__pages") >= LEAST_PAGES)

    def units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "__loose"):
                unit, row, _, _ = page_units(part.column("__loose"))
                found = pa.table({"row": row, "unit": unit}).group_by(["row", "unit"]).aggregate([])
                yield pa.RecordBatch.from_arrays(
                    [part.column("__host").take(found["row"].combine_chunks()), found["unit"].combine_chunks()],
                    names=["__host", "__unit"],
                )

    counts = (
        distinct.join(sizes, "__host", "left_semi").select("__host", "__loose")
        .mapInArrow(units, "__host string, __unit long")
        .groupBy("__host", "__unit").agg(F.count("*").alias("__n")).filter(F.col("__n") >= LEAST_PAGES)
    )
    return counts.join(sizes, "__host").filter(F.col("__n") >= SHARE * F.col("__pages")).select("__host", "__unit")


def main_text(pages: DataFrame, slice_pages: int = 2000) -> DataFrame:
    """Add ``main_text`` to pages with page_id, url and html.

    Blocks are joined by a line break.  Null and empty html have empty text;
    repeated rows are pages of their own.  Pages without a marked article are
    compared with all pages of their host (by url; pages without url are one
    host) and rid of its boilerplate about ``slice_pages`` at a time: runs of 20
    words and whole blocks on a tenth of its pages, five at least.  An input
    column named main_text is replaced.
    """
    spark = pages.sparkSession
    ship_package(spark)
    pages = pages.drop("main_text")
    fields, names = list(pages.schema), [c for c in pages.columns if c != "html"]
    kept = [f for f in fields if f.name != "html"]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "html"):
                found = [page_blocks(page or "") for page in part.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(n) for n in names] + [
                        pa.array(["\n".join(b) if marked else None for b, marked in found], pa.string()),
                        pa.array([None if marked else "\n".join(b) for b, marked in found], pa.string()),
                    ], names=names + ["main_text", "__loose"],
                )

    parsed_schema = T.StructType([
        *kept, T.StructField("main_text", T.StringType()), T.StructField("__loose", T.StringType()),
    ])
    path = f"{run_folder(spark, 'main_text')}/parsed"
    pages.mapInArrow(parse, parsed_schema).write.parquet(path)
    parsed = spark.read.schema(parsed_schema).parquet(path)

    def own_text(table: pa.Table, boilerplate: pa.Table) -> pa.Table:
        known = boilerplate["__unit"].to_numpy()
        texts = [
            text for batch in table.select(["__loose"]).to_batches() for part in chunks(batch, "__loose")
            for text in own_texts(part.column(0), known)
        ]
        return table.select(names).append_column("main_text", pa.array(texts, pa.string()))

    host = F.coalesce(F.regexp_extract("url", r"^[a-zA-Z]+://([^/?#]*)", 1), F.lit(""))
    unmarked = parsed.filter("__loose IS NOT NULL").withColumn("__host", host)
    slices = unmarked.groupBy("__host").agg(F.ceil(F.count("*") / slice_pages).alias("__slices"))
    sliced = unmarked.join(slices, "__host").withColumn(
        "__slice", F.pmod(F.xxhash64("page_id", "url"), F.col("__slices"))
    )
    repeated = host_boilerplate(unmarked).join(slices, "__host").select(
        "__host", "__unit", F.explode(F.sequence(F.lit(0).cast("long"), F.col("__slices") - 1)).alias("__slice")
    )
    told = sliced.groupBy("__host", "__slice").cogroup(repeated.groupBy("__host", "__slice")).applyInArrow(
        own_text, T.StructType([*kept, T.StructField("main_text", T.StringType())])
    )
    return parsed.filter("__loose IS NULL").drop("__loose").unionByName(told)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page: page_id, url, text and its length."""
    pages = main_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    text = F.col("main_text")
    return pages.select("page_id", "url", text.alias("text"), F.char_length(text).cast("long").alias("n_chars"))
