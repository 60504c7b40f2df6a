"""Main text of web pages, by wrappers inferred from the pages of each host.

A page is a stream of tokens: opened blocks, and text slots named by the blocks
around them.  The streams of one host are aligned one after the other into a
union-free regular expression: runs that repeat become repeated groups, and what only
some pages have becomes optional.  Every page is then matched against its host's
wrapper.  A text that most pages show at the same position is template, wherever it stands.
"""

from __future__ import annotations

import html
import json
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from functools import lru_cache

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelscope.llm.common import stored, table

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe|object|select)\b.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)(?:>|\Z)|<[a-z/!?][^>]*(?:>|\Z)""", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rb rt rp s samp small span strike strong sub sup time tt u var wbr br".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
#: Blocks that end when one of the same kind starts.
CLOSES_ITSELF = {"li", "p", "td", "th", "tr", "dt", "dd", "option"}
#: Blocks that are never the article, and words in names of blocks that aren't either.
FURNITURE = set("head title nav footer aside form button menu dialog".split())
FURNITURE_NAMES = set(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header "
    "masthead menu nav navbar navigation newsletter notice notices pagination popup promo promoted recommended related replies reply share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar widget".split())
ARTICLE = {"article", "main"}
#: Longest run of tokens that is looked for as a repeated group.
RUN = 12
#: What stands between two blocks of an extracted text.
BETWEEN = "\n\n"
#: Streams that one task aligns at once.
FAN_IN = 64


@dataclass
class Page:
    """The tokens of a page and its text blocks, in page order."""

    tokens: list[str] = field(default_factory=list)
    blocks: list[tuple[str, str, int]] = field(default_factory=list)


def read_page(source: str | None) -> Page:
    """Splits a page into blocks.  Inline markup joins its text to the block, and a cut-off tag is dropped."""
    source, page = source or "", Page()
    stack: list[str] = []
    pieces: list[str] = []
    linked = at = in_link = 0

    def close_block() -> None:
        nonlocal linked
        if pieces:
            if text := " ".join(html.unescape("".join(pieces)).split()):
                slot = "#" + "/".join(stack)
                page.tokens.append(slot)
                page.blocks.append((slot, text, linked))
            pieces.clear()
        linked = 0

    for tag in MARKUP.finditer(source):
        if tag.start() > at:
            pieces.append(source[at:tag.start()])
            linked += in_link * (tag.start() - at)
        at = tag.end()
        if not (name := tag[3]):
            continue
        name = name.lower()
        if name in INLINE:
            if name == "a":
                in_link = int(not tag[2])
            elif name == "br":
                pieces.append(" ")
            continue
        close_block()
        if tag[2]:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth].partition(".")[0] == name:
                    del stack[depth:]
                    break
        elif name not in EMPTY:
            if stack and (stack[-1].partition(".")[0] == name and name in CLOSES_ITSELF or stack[-1] == "p"):
                stack.pop()
            named = re.findall(r"\w+", " ".join(NAMES.findall(tag[4]))) if tag[4] else []
            stack.append(".".join([name, *(word.lower() for word in named)]))
            page.tokens.append(stack[-1])
    pieces.append(source[at:])
    close_block()
    return page


@dataclass
class Group:
    """Tokens of a wrapper that stand together."""

    tokens: tuple[str, ...]
    repeats: bool = False
    optional: bool = False


def folded(tokens: Iterable[str]) -> list[Group]:
    """A stream as groups: runs that follow on themselves become one repeated group."""
    tokens = list(tokens)
    symbols = {token: chr(0x4E00 + i) for i, token in enumerate(dict.fromkeys(tokens))}
    names = {symbol: token for token, symbol in symbols.items()}
    stream, groups, at = "".join(symbols[token] for token in tokens), [], 0
    for run in re.finditer(rf"(.{{1,{RUN}}}?)\1+", stream, re.S):
        groups += [Group((names[c],)) for c in stream[at:run.start()]]
        groups.append(Group(tuple(names[c] for c in run[1]), repeats=True))
        at = run.end()
    return groups + [Group((names[c],)) for c in stream[at:]]


def regrouped(groups: list[Group], bodies: set[tuple[str, ...]]) -> list[Group]:
    """``groups`` with single runs that repeat elsewhere on the host put together."""
    found, at = [], 0
    while at < len(groups):
        body = next((b for b in bodies if tuple(t for g in groups[at:at + len(b)] for t in g.tokens) == b
                     and not any(g.repeats for g in groups[at:at + len(b)])), None)
        if body:
            found.append(Group(body, True, groups[at].optional))
            at += len(body)
        else:
            found.append(groups[at])
            at += 1
    return found


def aligned(first: list[Group], second: list[Group]) -> list[Group]:
    """The wrapper of two wrappers: common groups stay, all others become optional."""
    bodies = {g.tokens for g in [*first, *second] if g.repeats}
    first, second = regrouped(first, bodies), regrouped(second, bodies)
    merged = []
    matcher = SequenceMatcher(None, [g.tokens for g in first], [g.tokens for g in second], autojunk=False)
    for kind, a, b, c, d in matcher.get_opcodes():
        if kind == "equal":
            merged += [Group(x.tokens, x.repeats or y.repeats, x.optional or y.optional) for x, y in zip(first[a:b], second[c:d], strict=True)]
        else:
            merged += [Group(g.tokens, g.repeats, True) for g in [*first[a:b], *second[c:d]]]
    return merged


class Layout:
    """The positions of a wrapper, and where the tokens of a page stand among them."""

    def __init__(self, groups: list[Group]):
        self.tokens: list[str] = []
        self.again: dict[int, int] = {}
        self.spots: dict[str, list[int]] = {}
        for group in groups:
            if group.repeats:
                self.again[len(self.tokens) + len(group.tokens) - 1] = len(self.tokens)
            self.tokens += group.tokens
        for at, token in enumerate(self.tokens):
            self.spots.setdefault(token, []).append(at)

    def places(self, page: Page) -> list[int]:
        """The position of each text of a page: a repeated group starts again, and what the page lacks is passed over."""
        at, found = -1, []
        for token in page.tokens:
            start = self.again.get(at)
            if start is not None and self.tokens[start] == token:
                at = start
            elif spots := self.spots.get(token):
                at = spots[min(bisect_right(spots, at), len(spots) - 1)]
            if token.startswith("#"):
                found.append(at)
        return found


def dumped(groups: list[Group]) -> str:
    return json.dumps([[" ".join(g.tokens), int(g.repeats), int(g.optional)] for g in groups], ensure_ascii=False)


def loaded(wrapper: str) -> list[Group]:
    return [Group(tuple(tokens.split(" ")), bool(repeats), bool(optional)) for tokens, repeats, optional in json.loads(wrapper)]


@dataclass(frozen=True)
class Around:
    """What the blocks around a text say: whether one is never the article, which ones are named like
    page furniture, and whether the text is in an article or a main heading."""

    furniture: bool
    named: tuple[str, ...]
    inside: bool
    heading: bool


@lru_cache(maxsize=50_000)
def around(slot: str) -> Around:
    blocks, furniture, named, inside = slot[1:].split("/"), False, [], False
    for depth, block in enumerate(blocks, 1):
        name, *words = block.split(".")
        furniture = furniture or name in FURNITURE or name == "header" and not inside
        if not FURNITURE_NAMES.isdisjoint(words) and name not in ARTICLE | {"body", "html"}:
            named.append("/".join(blocks[:depth]))
        inside = inside or name in ARTICLE or block.endswith(".main")
    return Around(furniture, tuple(named), inside, blocks[-1].partition(".")[0] == "h1")


def own_blocks(page: Page) -> list[bool]:
    """Whether each text of a page is its own and not page furniture.

    A name such as ``sidebar`` rules a block out, unless the block is the page's main
    container: it holds most of the article text (of all text, without an article) and
    the first main heading.
    """
    places = [around(slot) for slot, _, _ in page.blocks]
    open_ = [(len(text), place) for (_, text, _), place in zip(page.blocks, places, strict=True) if not place.furniture]
    counted = [(size, place) for size, place in open_ if place.inside] or open_
    heading = next((place.named for _, place in open_ if place.heading), None)
    held: dict[str, int] = {}
    for size, place in counted:
        for block in place.named:
            held[block] = held.get(block, 0) + size
    total = sum(size for size, _ in counted)
    main = {block for block, size in held.items() if 2 * size > total and (heading is None or block in heading)}
    return [not place.furniture and main.issuperset(place.named) for place in places]


def text_code(text: str) -> int:
    """63 bits that stand for a text."""
    return xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass")) >> 1


@dataclass(frozen=True)
class Template:
    """What the pages of a host share: texts at their positions, and positions that hold mostly links."""

    texts: frozenset[tuple[int, int]]
    links: frozenset[int]


def article_blocks(page: Page, layout: Layout, template: Template) -> list[str]:
    """The texts of a page that are its article.

    Where the page has text inside an article block, only that counts.  Template texts
    before its first own text and after its last one are left out; between them they are
    headings that articles of the host share.  Elsewhere, template texts and positions with
    mostly links are left out.  If a page has nothing else, it is itself what the other
    pages repeat, and stays.
    """
    own = [(around(slot).inside, at, text) for (slot, text, _), at, is_own in zip(page.blocks, layout.places(page), own_blocks(page), strict=True) if is_own]
    inside = [(at, text) for in_article, at, text in own if in_article]
    blocks = inside or [(at, text) for _, at, text in own if at not in template.links]
    fresh = [i for i, (at, text) in enumerate(blocks) if (at, text_code(text)) not in template.texts]
    if fresh and inside:
        fresh = list(range(fresh[0], fresh[-1] + 1))
    return [blocks[i][1] for i in fresh or range(len(blocks))]


def host_of(url: Column) -> Column:
    """The host of a URL in lower case; without one, the empty host."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))


@lru_cache(maxsize=20_000)
def _stream(tokens: str) -> str:
    return dumped(folded(tokens.split(" ")))


def streams(pages: DataFrame, url_col: str = "url", body_col: str = "html") -> DataFrame:
    """The distinct token streams of each host's pages, and how many pages have each: ``host``, ``wrapper``, ``n``."""

    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[tuple[str, str], int] = {}
            for host, source in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if tokens := read_page(source.as_py()).tokens:
                    key = host, _stream(" ".join(tokens))
                    found[key] = found.get(key, 0) + 1
            yield pa.RecordBatch.from_arrays([pa.array([host for host, _ in found], pa.string()), pa.array([shown for _, shown in found], pa.string()),
                                              pa.array(found.values(), pa.int64())], ["host", "wrapper", "n"])

    rows = pages.select(host_of(F.col(url_col)).alias("host"), F.col(body_col)).mapInArrow(seen, "host string, wrapper string, n long")
    return rows.groupBy("host", "wrapper").agg(F.sum("n").alias("n"))


def infer_wrappers(seen: DataFrame) -> DataFrame:
    """One wrapper per host: ``host``, ``wrapper``.

    Streams are aligned in groups of a bounded size, then their wrappers, until each
    host has one; so a host with very many kinds of pages is no single task.
    """

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["n", "wrapper"], ascending=[False, True])
        merged = loaded(rows["wrapper"].iloc[0])
        for wrapper in rows["wrapper"].iloc[1:]:
            merged = aligned(merged, loaded(wrapper))
        return pd.DataFrame({"host": [rows["host"].iloc[0]], "wrapper": [dumped(merged)], "n": [int(rows["n"].sum())]})

    wrappers = seen
    most = wrappers.groupBy("host").count().agg(F.max("count")).first()[0] or 1
    while True:
        groups = -(-most // FAN_IN)
        wrappers = stored(wrappers.groupBy("host", F.pmod(F.xxhash64("wrapper"), F.lit(groups)).alias("part")).applyInPandas(
            lambda key, rows: merge(rows), "host string, wrapper string, n long"), "wrappers")
        if groups == 1:
            return wrappers.select("host", "wrapper")
        most = groups


@lru_cache(maxsize=2_000)
def _layout(wrapper: str) -> Layout:
    return Layout(loaded(wrapper))


@lru_cache(maxsize=2_000)
def _template(texts: str, links: str) -> Template:
    return Template(frozenset((t["at"], t["code"]) for t in json.loads(texts)), frozenset(json.loads(links)))


def shown_texts(pages: DataFrame, wrappers: DataFrame, url_col: str = "url", body_col: str = "html") -> DataFrame:
    """One row per page with text: ``host``, ``address`` and ``body`` (codes of its URL and of its own texts), and
    ``texts``, each distinct text at its position, with its characters, those in links, and whether it is the position's first."""

    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, address, source, wrapper in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
                page = read_page(source)
                if not page.blocks:
                    continue
                texts, met = {}, set()
                for at, (_, text, linked) in zip(_layout(wrapper).places(page), page.blocks, strict=True):
                    key = at, text_code(text)
                    if key not in texts:
                        texts[key] = {"at": at, "code": key[1], "chars": len(text), "linked": linked, "first": int(at not in met)}
                        met.add(at)
                own = "\n".join(text for (_, text, _), is_own in zip(page.blocks, own_blocks(page), strict=True) if is_own)
                body = text_code(own)
                rows.append({"host": host, "address": text_code(address) if address else body, "body": body, "texts": list(texts.values())})
            yield pa.RecordBatch.from_pylist(rows, schema=kinds)

    names = ["at", "code", "chars", "linked", "first"]
    kinds = pa.schema([("host", pa.string()), ("address", pa.int64()), ("body", pa.int64()),
                       ("texts", pa.list_(pa.struct([(name, pa.int64()) for name in names])))])
    joined = pages.withColumn("of_host", host_of(F.col(url_col))).join(wrappers.select("host", "wrapper"), F.col("of_host") == F.col("host"))
    return joined.select("host", url_col, body_col, "wrapper").mapInArrow(
        seen, f"host string, address long, body long, texts array<struct<{', '.join(f'{name}: long' for name in names)}>>")


def judged_wrappers(pages: DataFrame, url_col: str = "url", body_col: str = "html") -> DataFrame:
    """Per host its ``wrapper``, ``texts`` (those that three or more different pages, and most that have the position, show there)
    and ``links`` (the positions with mostly links)."""
    wrappers = infer_wrappers(stored(streams(pages, url_col, body_col), "page-streams"))
    shown = shown_texts(pages, wrappers, url_col, body_col)
    # Copies of a page, and later captures of its address, are no further evidence.
    for copies, other in (("body", "address"), ("address", "body")):
        shown = shown.groupBy("host", copies).agg(F.min(F.struct(other, "texts")).alias("page")).select("host", copies, "page.*")
    texts = shown.select("host", F.inline("texts"))
    counted = stored(texts.groupBy("host", "at", "code").agg(
        F.count(F.lit(1)).alias("n"), *(F.sum(name).alias(name) for name in ("chars", "linked", "first"))), "page-texts")
    positions = stored(counted.groupBy("host", "at").agg(*(F.sum(name).alias(name) for name in ("chars", "linked", "first"))), "page-positions")
    same = counted.where("n > 2").select("host", "at", "code", "n").join(positions, ["host", "at"]).where(2 * F.col("n") > F.col("first"))
    same = same.groupBy("host").agg(F.to_json(F.sort_array(F.collect_list(F.struct("at", "code")))).alias("texts"))
    links = positions.where("2 * linked > chars").groupBy("host").agg(F.to_json(F.sort_array(F.collect_list("at"))).alias("links"))
    return wrappers.join(same, "host", "left").join(links, "host", "left").select(
        F.col("host").alias("of_host"), "wrapper", F.coalesce("texts", F.lit("[]")).alias("texts"), F.coalesce("links", F.lit("[]")).alias("links"))


def extract(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", body_col: str = "html") -> DataFrame:
    """``id_col``, ``url_col``, ``text`` and ``n_chars`` of every page.

    The text is that of the page's article blocks, an empty line between blocks.
    A null or empty page has an empty text.  Rows may repeat.
    """
    wrappers = stored(judged_wrappers(pages, url_col, body_col), "judged-wrappers")
    host = host_of(F.col(url_col))
    joined = pages.select(id_col, url_col, body_col, host.alias("host")).join(wrappers, F.col("host") == F.col("of_host"), "left")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for source, wrapper, same, links in zip(batch.column(2), *(batch.column(i).to_pylist() for i in (3, 4, 5)), strict=True):
                texts.append(BETWEEN.join(article_blocks(read_page(source.as_py()), _layout(wrapper), _template(same, links)) if wrapper else []))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                             [id_col, url_col, "text", "n_chars"])

    kinds = dict(pages.dtypes)
    return joined.select(id_col, url_col, body_col, "wrapper", "texts", "links").mapInArrow(
        read, f"`{id_col}` {kinds[id_col]}, `{url_col}` {kinds[url_col]}, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of all ``pages``."""
    return extract(table(spark, data_dir, "pages"))
