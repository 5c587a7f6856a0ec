"""The main text of web pages, told from the template that pages of a host share.

Pages are read as tokens: their containers, and their pieces of text. Tokens
that occur equally often on each page of a host form a class. A container all
of whose texts are in its own class comes with the template, like a notice or
a sharing line, and is no content, also within an article. Containers whose
text varies are the template's slots; those with most text are main. An
article element is a hint: its slots are main too, however short. A heading that
every article repeats stays where text of the page follows it. What varies from
page to page without being the article, like comments or related posts, no
template can tell: there, elements and class names serve as hints.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, chain

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.frames import free_name, read_folder_table, stored

# Attribute values in quotes may hold a ">".
TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=(?:\s*(?:"[^"]*"|'[^']*'))?)*+)>|<!--|<[!?][^>]*>""")
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

# Elements whose content is no text of the page.
UNREAD = {"script", "style", "template", "noscript", "iframe", "object", "svg", "math", "canvas", "head", "title",
          "textarea", "select"}
# Elements that hold something else than the main text.
ASIDE = {"nav", "footer", "aside", "header", "form", "menu", "dialog", "button"}
# Words in class, id and role names that tell the same.
ASIDE_NAMES = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
               "consent", "cookie", "cookies", "footer", "gdpr", "header", "menu", "modal", "nav", "navbar",
               "navigation", "newsletter", "notice", "popup", "promo", "related", "share", "sidebar", "social",
               "sponsor", "sponsored", "subscribe", "widget"}
# In a name like "with-sidebar" or "comments-open" these tell that it describes the page, not the element.
MODIFIERS = {"with", "without", "has", "no", "is", "open", "closed", "enabled", "disabled", "left", "right"}
MAIN = {"article", "main"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
CONTAINERS = {"html", "body", "div", "section", "table", "ul", "ol", "dl", "center", "figure", *MAIN, *ASIDE}
BLOCKS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "tr", "dt", "dd", "blockquote", "pre", "hr", "address",
          "figcaption", "caption", "summary", "details", "fieldset", "option", *CONTAINERS} - {"button"}
FEWEST_PAGES = 3
MAIN_SHARE = 0.2  # of the text in the largest slot


@dataclass(frozen=True)
class Container:
    """An open element: its path, and whether it lies in an article or in something beside the text."""

    tag: str
    path: str
    main: bool
    aside: bool


def _named_aside(names: str, in_article: bool) -> bool:
    """Whether a class, id or role says that an element holds something else. An article has headers of its own."""
    words = [set(re.split(r"[^a-z]+", name)) for name in names.split()]
    told = set().union(*(own for own in words if own.isdisjoint(MODIFIERS)))
    return not (ASIDE_NAMES - {"header"} if in_article else ASIDE_NAMES).isdisjoint(told)


def _opened(outer: Container, tag: str, attributes: str) -> Container:
    names = " ".join(next(filter(None, groups), "") for groups in NAMES.findall(attributes)).lower() if "=" in attributes else ""
    beside = tag in ASIDE and not (tag == "header" and outer.main)
    beside = beside or (tag not in ("html", "body", *MAIN) and _named_aside(names, outer.main))
    path = f"{outer.path}/{tag}" + (f".{re.sub('[0-9]+', '0', names)}" if names else "")  # ids often number the page
    return Container(tag, path, outer.main or tag in MAIN, tag != "main" and (outer.aside or beside))


def page_blocks(page: str) -> Iterator[tuple[Container, str, bool]]:
    """The containers and texts of a page in order, and which are headings; a container comes with an empty text when it opens."""
    stack = [Container("", "", False, False)]
    named = None  # an open paragraph or the like with a class of its own
    place, pieces, lower, heading = 0, [], None, False

    def block() -> str:
        text = " ".join("".join(pieces).split())
        pieces.clear()
        return text

    while True:
        tag = TAG.search(page, place)
        pieces.append(html.unescape(page[place:tag.start() if tag else len(page)]))
        if not tag:
            break
        place, name = tag.end(), (tag[2] or "").lower()
        if tag[0] == "<!--":
            end = page.find("-->", place)
            place = len(page) if end < 0 else end + 3
        elif name in UNREAD and not tag[1]:
            if not tag[3].endswith("/"):
                lower = lower or page.lower()
                end = lower.find(f"</{name}", place)
                place = len(page) if end < 0 else page.find(">", end) + 1 or len(page)
        elif name in BLOCKS or name == "button":
            if text := block():
                yield named or stack[-1], text, heading
            named, heading = None, name in HEADINGS and not tag[1]
            if name in CONTAINERS and tag[1]:
                depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == name), 0)
                del stack[depth or len(stack):]
            elif name in CONTAINERS:
                stack.append(_opened(stack[-1], name, tag[3]))
                yield stack[-1], "", False
            elif not tag[1] and NAMES.search(tag[3]):
                named = _opened(stack[-1], name, tag[3])
                yield named, "", False
        elif name in ("br", "td", "th", "img"):
            pieces.append(" ")
    if text := block():
        yield named or stack[-1], text, heading


def _token(path: str, text: str = "") -> int:
    return xxhash.xxh64_intdigest(f"{path}\n{text}") - (1 << 63)


def page_tokens(page: str) -> list[tuple[int, int, int, str | None, int]]:
    """Token, how often, the token of its container, the path if it is a container, and the characters of text.

    What lies beside the text is never main, so it is left out.
    """
    found: Counter = Counter()
    for container, text, _ in page_blocks(page):
        if not container.aside:
            found[container.path, text] += 1
    within = {path: _token(path) for path, _ in found}
    return [(_token(path, text) if text else within[path], times, within[path], None if text else path, len(text) * times)
            for (path, text), times in found.items()]


def main_text(page: str, slots: list[str] | None, template: set[str]) -> str:
    """The text of the main slots and the article, without the containers that come with the template.

    Where there is neither, all that is not beside the text counts. Within a
    slot nothing is dropped: articles of a host may share passages.
    """
    blocks = [block for block in page_blocks(page) if block[1] and not block[0].aside]
    varying, pending = [], []
    for block in blocks:
        if block[0].path not in template:
            varying += [*pending, block]
        pending = [block] if block[2] and block[0].main and block[0].path in template else []
    under = tuple(f"{slot}/" for slot in slots or ())
    chosen = [text for container, text, _ in varying if container.main or f"{container.path}/".startswith(under)]
    return "\n".join(chosen or [text for _, text, _ in varying] or [text for container, text, _ in blocks if container.main])


def host_of(url: str) -> F.Column:
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1), F.lit("")))


def host_templates(pages: DataFrame, page: str = "html", url: str = "url") -> DataFrame:
    """For each ``host``: the paths of its main ``slots``, and of the ``template`` containers that are no content."""
    names = ("token", "times", "within", "path", "chars")
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.int64())

    @F.arrow_udf("array<struct<token:bigint,times:bigint,within:bigint,path:string,chars:bigint>>")
    def tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            found = [page_tokens(value.as_py() or "") for value in column]
            columns = list(zip(*chain.from_iterable(found))) or [()] * len(names)
            yield pa.ListArray.from_arrays(
                pa.array(accumulate(map(len, found), initial=0), pa.int32()),
                pa.StructArray.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds)], names))

    seen = pages.select(host_of(url).alias("host"), F.monotonically_increasing_id().alias("number"),
                        F.xxhash64(page).alias("copy"), tokens(F.col(page)).alias("tokens")).select(
        "host", "number", "copy", F.inline("tokens"))
    # Tokens with equal counts on every page have equal signatures.
    counted = seen.groupBy("host", "within", "token").agg(
        F.bit_xor(F.xxhash64("number", "times")).alias("signature"), F.sum("chars").alias("chars"),
        F.max("path").alias("path"), F.count(F.when(F.col("path").isNotNull(), 1)).alias("pages"),
        (F.min("copy") != F.max("copy")).alias("differ"))
    classes = counted.groupBy("host", "within", "signature").agg(
        F.sum("chars").alias("chars"), F.max("path").alias("path"), F.max("pages").alias("pages"),
        F.bool_or(F.col("path").isNotNull() & F.col("differ")).alias("differ"))
    enough = (F.col("pages") >= FEWEST_PAGES) & F.col("differ")  # copies of one page show no template
    containers = stored(classes.groupBy("host", "within").agg(
        F.max("path").alias("path"), F.max("pages").alias("pages"), F.bool_or("differ").alias("differ"),
        F.sum("chars").alias("chars"), F.sum(F.when(F.col("path").isNotNull(), F.col("chars"))).alias("fixed"))
        .filter("chars > 0").select("host", "path", enough.alias("enough"), F.when(
            enough, F.col("chars") - F.col("fixed")).otherwise(F.col("chars")).alias("chars")), "page-containers")
    largest = containers.groupBy("host").agg(F.max(F.struct("chars", "path")).alias("largest"))
    main = (F.col("chars") > 0) & ((F.col("path") == F.col("largest.path"))
                                   | (F.col("enough") & (F.col("chars") >= MAIN_SHARE * F.col("largest.chars"))))
    return containers.join(largest, "host").groupBy("host").agg(
        F.collect_list(F.when(main, F.col("path"))).alias("slots"),
        F.collect_list(F.when(F.col("chars") == 0, F.col("path"))).alias("template"))


def extract_main_text(pages: DataFrame, page: str = "html", url: str = "url", into: str = "text") -> DataFrame:
    """``pages`` with the main text of every page in column ``into``.

    Null and empty pages have an empty text. Pages without a host share one
    template. Repeated rows stay. A column with the name ``into`` is replaced.
    """
    host, template = free_name(pages, "template_host"), free_name(pages, "template")
    templates = stored(host_templates(pages, page, url), "page-templates").select(
        F.col("host").alias(host), F.struct("slots", "template").alias(template))

    @F.arrow_udf("string")
    def extract(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for column, found in batches:
            yield pa.array([main_text(value.as_py() or "", *_slots_and_template(of.as_py()))
                            for value, of in zip(column, found)], pa.string())

    joined = pages.join(templates, host_of(url) == F.col(host), "left")
    return joined.withColumn(into, extract(F.col(page), F.col(template))).drop(host, template)


def _slots_and_template(found: dict | None) -> tuple[list[str] | None, set[str]]:
    return (found["slots"], set(found["template"] or ())) if found else (None, set())


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return extract_main_text(read_folder_table(spark, folder, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
