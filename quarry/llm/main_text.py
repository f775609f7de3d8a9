"""Main text of web pages through wrappers learned per host.

A page is a stream of text blocks. Marked surroundings such as menus, footers
and forms are left out at once. What a host prints around its articles without
marking it is found by comparing the host's pages: a text that nearly all of
them have is a candidate, everything between candidates is a text slot. These
streams are aligned one after another into a wrapper: a regular expression
without alternatives, in which a text or a group may be repeated or optional.
A text with one place in the wrapper belongs to the template and is removed; a
text that stands now here, now there belongs to the articles and stays.

Site builders put every part of a page into widgets, the article too. Where
nearly all pages of a host have text in widgets only, the wrapper tells which of
it is the article; elsewhere widgets are surroundings.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from html import unescape
from typing import NamedTuple
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.staging import map_columns, stage, text_slices
from quarry.session import read_table

# A template's text is on at least so many different pages of its host, and on this share of them.
TEMPLATE_PAGES = 3
TEMPLATE_SHARE = 0.9
# Pages of a host that have this share of their text in common are copies of one page, not a template with articles.
COPIES_SHARE = 1 / 3
# A host's streams are aligned in so many groups first, then the groups' wrappers.
GROUPS_PER_HOST = 1000
# Longest group of texts that is recognised as repeated.
GROUP_TEXTS = 4
# Stands for text that differs from page to page.
SLOT = 0
# Ends the host of pages that have text in widgets only; no host has a slash.
WIDGETS = "/widgets"

# Elements that do not end a block of text, those of formulas included.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr "
    "math mfrac mi mn mo mover mpadded mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder "
    "munderover semantics".split()
)
# Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that a new one of the same kind ends.
SELF_ENDING = set("p li dt dd tr td th option".split())
# Elements whose content is no markup and not shown as text.
RAW = set("script style noscript title textarea iframe".split())
# Elements whose text no reader sees as text.
HIDDEN = set("template svg object select button annotation annotation-xml".split())
# Elements that hold what surrounds an article.
SURROUNDING = set("nav aside form footer menu dialog head".split())
# Words in class, id or role that mark surroundings.
SURROUNDING_WORDS = set(
    "ad ads advert adverts advertisement advertising alert alerts banner banners breadcrumb breadcrumbs comment comments consent "
    "cookie cookies disqus footer login masthead menu nav navbar navigation newsletter notice notices pagination "
    "popup promo promoted promotion related replies reply respond search share sharing sidebar signup social sponsor "
    "sponsored subscribe tags toolbar".split()
)
# Words that mark surroundings on most hosts, and any part of a page on those made with a site builder.
WIDGET_WORDS = set("widget widgets".split())
# Elements whose class tells about the page as a whole.
WHOLE_PAGE = set("html body".split())
# Classes such as with-sidebar tell what is beside an element, not what it is.
LAYOUT_PREFIXES = set("has no with without".split())
# Elements, and words in class, id or role, that mark the article itself.
ARTICLE = set("article main".split())
ARTICLE_WORDS = set("article content entry main post story".split())

_NAME = re.compile(r"[A-Za-z][^\s/>]*")
_TAG_STOP = re.compile(r"[>\"']")
_NAMING = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"']+))", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")
_RAW_END = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.IGNORECASE) for tag in RAW}


class Block(NamedTuple):
    """A block of text, a number for the elements around it, and whether it is in a widget."""

    place: int
    text: str
    widget: bool = False


class Element(NamedTuple):
    """An open element: its place, and whether it is in surroundings, in the article or in a widget."""

    place: int
    surrounds: bool
    article: bool
    widget: bool = False


def _part_of(tag: str, attributes: str) -> str:
    """What an element says about its part in the page: surroundings, article, header, widget or nothing.

    Of several names in class, id and role, the first that says something counts.
    After a widget's name, only one that tells of surroundings does.
    """
    if tag in SURROUNDING:
        return "surroundings"
    if tag in ARTICLE:
        return "article"
    widget = False
    if tag not in WHOLE_PAGE:
        for value in _NAMING.finditer(attributes):
            for name in "".join(filter(None, value.groups())).lower().split():
                words = _WORD.findall(name)
                if not words or words[0] in LAYOUT_PREFIXES:
                    continue
                if not SURROUNDING_WORDS.isdisjoint(words):
                    return "surroundings"
                widget = widget or not WIDGET_WORDS.isdisjoint(words)
                if widget:
                    continue
                if not ARTICLE_WORDS.isdisjoint(words):
                    return "article"
                if "header" in words:
                    return "header"
    if widget:
        return "surroundings" if tag == "header" else "widget"
    return "header" if tag == "header" else ""


def _tag_end(html: str, at: int) -> int:
    """Where a tag ends: at the next > outside quotes, or -1. A quote that nothing closes is an ordinary character."""
    while stop := _TAG_STOP.search(html, at):
        at = stop.end()
        if stop[0] == ">":
            return at
        at = html.find(stop[0], at) + 1 or at
    return -1


def tokens_of(html: str) -> Iterator[tuple[str, str, str]]:
    """Texts as ("", "", text), tags as (name, "/" or "", attributes), in one pass over the page.

    Comments and the content of scripts and the like are left out. A tag that
    the page's end cuts off is text.
    """
    at = text_from = 0
    while (start := html.find("<", at)) >= 0:
        at = start + 1
        closing = "/" if html.startswith("/", at) else ""
        name = _NAME.match(html, at + len(closing))
        if name:
            end = _tag_end(html, name.end())
            if end < 0:
                break
        elif html.startswith("!--", at):
            end = html.find("-->", at) + 3
            end = end if end > 2 else len(html)
        elif html.startswith(("/", "!", "?"), at):
            end = html.find(">", at) + 1
            if not end:
                break
        else:
            continue
        yield "", "", html[text_from:start]
        if name:
            tag, attributes = name[0].lower(), html[name.end() : end - 1]
            if tag not in RAW:
                yield tag, closing, attributes
            elif not closing:
                raw_end = _RAW_END[tag].search(html, end)
                end = raw_end.end() if raw_end else len(html)
        at = text_from = end
    yield "", "", html[text_from:]


def close(tag: str, tags: list[str], count: Counter[str]) -> bool:
    """End the innermost open element with a tag and all in it; false if there is none."""
    if not count[tag]:
        return False
    last = ""
    while last != tag:
        last = tags.pop()
        count[last] -= 1
    return True


def article_blocks(html: str | None) -> list[Block]:
    """The blocks of a page that may be article text, in order.

    These are the blocks in marked articles if there are any, else all outside
    marked surroundings that are not mostly links. Blocks in widgets are taken
    in the same way if there are no others.
    """
    marked: list[Block] = []
    others: list[Block] = []
    marked_widgets: list[Block] = []
    other_widgets: list[Block] = []
    stack = [Element(0, False, False)]
    tags: list[str] = []  # of the elements on the stack but the first
    opened: Counter[str] = Counter()  # how often each is open
    hidden: list[str] = []  # open elements from a hidden one on
    inside: Counter[str] = Counter()  # tags of these
    parts: list[str] = []
    linked = in_link = 0

    def end_block() -> None:
        nonlocal parts, linked
        text = " ".join(unescape("".join(parts)).split())
        around = stack[-1]
        if text and not around.surrounds:
            block = Block(around.place, text, around.widget)
            if around.article:
                (marked_widgets if around.widget else marked).append(block)
            elif 2 * linked <= len(text):
                (other_widgets if around.widget else others).append(block)
        parts, linked = [], 0

    for tag, closing, content in tokens_of(html or ""):
        if hidden:
            if closing:
                if close(tag, hidden, inside) or not opened[tag]:
                    continue
                # The end of an element around a hidden one ends it too.
                hidden.clear()
                inside.clear()
            else:
                if tag and tag not in VOID and not content.endswith("/"):
                    hidden.append(tag)
                    inside[tag] += 1
                continue
        if not tag:
            parts.append(content)
            linked += len(content) * in_link
        elif tag in HIDDEN:
            if not closing and not content.endswith("/"):
                hidden.append(tag)
                inside[tag] += 1
        elif tag in INLINE or "-" in tag:
            if tag == "a":
                in_link = int(not closing)
            elif tag == "br":
                parts.append(" ")
        else:
            end_block()
            in_link = 0
            if closing:
                close(tag, tags, opened)
                del stack[len(tags) + 1 :]
            elif tag not in VOID and not content.endswith("/"):
                if tag in SELF_ENDING and tags and tags[-1] == tag:
                    close(tag, tags, opened)
                    stack.pop()
                around, part = stack[-1], _part_of(tag, content)
                surrounds = around.surrounds or part == "surroundings" or (part == "header" and not around.article)
                place = crc32(f"{tag} {part}".encode(), around.place)
                stack.append(Element(place, surrounds, around.article or part == "article", around.widget or part == "widget"))
                tags.append(tag)
                opened[tag] += 1
    end_block()
    return marked or others or marked_widgets or other_widgets


class Part(NamedTuple):
    """A text, a slot, or a repeated group of them in a wrapper, and the number of pages that have it."""

    texts: tuple[int, ...]
    pages: int
    repeated: bool = False


def fold(parts: list[Part], pages: int) -> list[Part]:
    """Replace groups that follow themselves by one repeated group, on no more than the given pages."""
    for size in range(1, GROUP_TEXTS + 1):
        found: list[Part] = []
        for part in parts:
            found.append(part)
            for before, after in ((size, size), (1, size), (size, 1)):
                first, second = found[-after - before : -after], found[-after:]
                texts = tuple(text for p in second for text in p.texts)
                same = len(first) == before and texts == tuple(text for p in first for text in p.texts)
                if same and len(texts) == size:
                    seen = min(pages, max(p.pages for p in first) + max(p.pages for p in second))
                    found[-after - before :] = [Part(texts, seen, True)]
                    break
        parts = found
    return parts


def align(wrapper: list[Part], other: list[Part], pages: int) -> list[Part]:
    """The wrapper that matches the pages of both: what only one of them has becomes optional."""
    found: list[Part] = []
    matcher = SequenceMatcher(None, [p.texts for p in wrapper], [p.texts for p in other], autojunk=False)
    for kind, a, a_end, b, b_end in matcher.get_opcodes():
        if kind == "equal":
            pairs = zip(wrapper[a:a_end], other[b:b_end], strict=True)
            found += [Part(p.texts, p.pages + q.pages, p.repeated or q.repeated) for p, q in pairs]
        else:
            found += wrapper[a:a_end] + other[b:b_end]
    return fold(found, pages)


def learn_wrapper(wrappers: list[tuple[int, list[Part]]]) -> tuple[int, list[Part]]:
    """One wrapper from several, each with its number of pages; those of most pages are aligned first."""
    pages, wrapper = 0, []
    for more, other in sorted(wrappers, key=lambda one: (-one[0], one[1])):
        pages += more
        wrapper = align(wrapper, other, pages) if wrapper else fold(other, pages)
    return pages, wrapper


def template_of(pages: int, wrapper: list[Part]) -> list[int]:
    """The texts that have one place on nearly all pages."""
    return sorted({text for part in wrapper if part.pages >= TEMPLATE_SHARE * pages for text in part.texts} - {SLOT})


def _recurring_texts(outlines: DataFrame) -> DataFrame:
    """host and the texts that nearly all of its different pages have, unless these are most of what it has."""
    chars = F.aggregate("outline", F.lit(0).cast("long"), lambda total, block: total + block.size)
    hosts = outlines.groupBy("host").agg(F.count("*").alias("pages"), F.sum(chars).alias("chars"))
    blocks = outlines.select("host", F.explode(F.array_distinct("outline")).alias("block"))
    texts = blocks.groupBy("host", "block.text", "block.size").count().filter(F.col("count") >= TEMPLATE_PAGES)
    common = texts.join(hosts, "host").filter(F.col("count") >= TEMPLATE_SHARE * F.col("pages"))
    by_host = common.groupBy("host", "chars").agg(F.collect_set("text").alias("texts"), F.sum(F.col("count") * F.col("size")).alias("shared"))
    return by_host.filter(F.col("shared") < COPIES_SHARE * F.col("chars")).select("host", "texts")


def learn_templates(blocks: DataFrame) -> DataFrame:
    """host and template, the hashes of the texts that belong to its template, from host and blocks of pages.

    Pages with the same blocks count once. Hosts without such texts are left out.
    """
    outline = F.transform("blocks", lambda b: F.struct(text_hash(b).alias("text"), F.char_length(b.text).alias("size")))
    different = blocks.filter("substring_index(host, '/', 1) != '' and size(blocks) > 0").select("host", outline.alias("outline")).distinct()
    outlines = stage(different, "page-outlines")
    # Stored first, so that Spark knows its size and can split a host with many pages.
    with_texts = outlines.join(stage(_recurring_texts(outlines), "recurring-texts"), "host")
    marked = F.transform("outline", lambda b: F.when(F.array_contains("texts", b.text), b.text).otherwise(F.lit(SLOT).cast("long")))
    # Text that differs from page to page is one slot, however many blocks it has.
    stream = F.filter("marked", lambda text, i: (text != SLOT) | (i == 0) | (F.get("marked", i - 1) != SLOT))
    streams = with_texts.select("host", marked.alias("marked")).select("host", stream.alias("stream")).groupBy("host", "stream").count()
    group = F.pmod(F.xxhash64("stream"), F.lit(GROUPS_PER_HOST)).alias("group")
    grouped = streams.groupBy("host", group).agg(F.collect_list(F.struct("count", "stream")).alias("streams"))

    def align_streams(hosts: list[str], of_groups: list[list]) -> dict[str, list]:
        learned = [
            learn_wrapper([(one["count"], [Part((text,), one["count"]) for text in one["stream"]]) for one in streams])
            for streams in of_groups
        ]
        return {"host": hosts, "pages": [pages for pages, _ in learned], "wrapper": [[p._asdict() for p in w] for _, w in learned]}

    schema = "host string, pages long, wrapper array<struct<texts: array<long>, pages: long, repeated: boolean>>"
    wrappers = map_columns(grouped, ["host", "streams"], align_streams, schema)
    by_host = wrappers.groupBy("host").agg(F.collect_list(F.struct("pages", "wrapper")).alias("wrappers"))

    def align_wrappers(hosts: list[str], of_hosts: list[list]) -> dict[str, list]:
        templates = []
        for wrappers in of_hosts:
            parts = [(one["pages"], [Part(tuple(p["texts"]), p["pages"], p["repeated"]) for p in one["wrapper"]]) for one in wrappers]
            templates.append(template_of(*learn_wrapper(parts)))
        return {"host": hosts, "template": templates}

    return map_columns(by_host, ["host", "wrappers"], align_wrappers, "host string, template array<long>")


def text_hash(block):
    """Hash of a block's text and place."""
    return F.xxhash64(block.place, block.text)


def read_blocks(pages: DataFrame) -> DataFrame:
    """page_id, url and the blocks of every page that may be article text, and whether these are in widgets."""
    fields = [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("blocks", pa.list_(pa.struct([("place", pa.int64()), ("text", pa.string())]))),
        ("widgets", pa.bool_()),
    ]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "html"):
            blocks = [article_blocks(html) for html in part["html"].to_pylist()]
            columns = [
                part["page_id"].cast(pa.int64()),
                part["url"].cast(pa.string()),
                pa.array([[{"place": block.place, "text": block.text} for block in page] for page in blocks], fields[2][1]),
                pa.array([any(block.widget for block in page) for page in blocks], pa.bool_()),
            ]
            yield pa.RecordBatch.from_arrays(columns, schema=pa.schema(fields))

    schema = "page_id long, url string, blocks array<struct<place: long, text: string>>, widgets boolean"
    return pages.select("page_id", "url", "html").mapInArrow(read, schema)


def _widget_sites(blocks: DataFrame) -> DataFrame:
    """host, with WIDGETS, of the hosts of which nearly all pages with text have it in widgets only."""
    in_widgets = F.col("host").endswith(WIDGETS)
    different = F.count_distinct(F.when(in_widgets, F.xxhash64("blocks")))
    hosts = blocks.filter("size(blocks) > 0").groupBy(F.substring_index("host", "/", 1).alias("name")).agg(
        F.avg(in_widgets.cast("int")).alias("share"), different.alias("different")
    )
    found = hosts.filter((F.col("name") != "") & (F.col("share") >= TEMPLATE_SHARE) & (F.col("different") >= TEMPLATE_PAGES))
    return found.select(F.concat("name", F.lit(WIDGETS)).alias("host"), F.lit(True).alias("of_widgets"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text (one line per block) and n_chars (code points) of every page.

    A null or empty page has an empty text. Pages without a host, and those of
    hosts with fewer than TEMPLATE_PAGES different pages, are judged by
    themselves. Repeated pages are extracted one by one.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    # Pages with text in widgets only have a wrapper of their own.
    site = F.when(F.col("widgets"), F.concat(host, F.lit(WIDGETS))).otherwise(host)
    blocks = stage(read_blocks(pages).select("page_id", "url", "blocks", site.alias("host")), "page-blocks")
    templates = stage(learn_templates(blocks).join(_widget_sites(blocks), "host", "full"), "page-templates")
    own = F.filter("blocks", lambda b: ~F.coalesce(F.array_contains("template", text_hash(b)), F.lit(False)))
    surrounds = F.col("host").endswith(WIDGETS) & F.col("of_widgets").isNull()
    text = F.when(surrounds, "").otherwise(F.array_join(F.transform(own, lambda b: b.text), "\n"))
    found = blocks.join(templates, "host", "left").select("page_id", "url", text.alias("text"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of the pages of a data folder."""
    return extract_main_text(read_table(spark, data_dir, "pages"))
