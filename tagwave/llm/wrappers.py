"""Main text of web pages by wrappers inferred for each host.

Pages of one host come from one template. A page's tags, with text reduced
to slots and repeated groups folded, are its outline. The different outlines
of a host are aligned one after the other: where they disagree, the tokens
become optional, or repeated when they repeat what stands before. What
results is a regular expression without alternatives, the host's wrapper.

A slot of the wrapper is part of the template where most pages have the same
text in it, such as a slogan. A page's main text is what stands in its
article, or if it marks none, what its other slots hold outside side elements.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable
from dataclasses import dataclass
from difflib import SequenceMatcher
from hashlib import blake2b

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tagwave.llm import batches
from tagwave.session import run_folder
from tagwave.sources.tables import table_path

#: Comments, elements whose content is no text, and single tags.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|title|select|textarea|iframe|object)\b
                        .*?(?:</\1\s*>|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""",
                    re.DOTALL | re.IGNORECASE | re.VERBOSE)
#: Elements that run inside a line of text and don't end a block.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong",
          "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements that never hold others.
EMPTY = {"area", "base", "col", "embed", "hr", "input", "link", "meta", "param", "source", "track"}
#: Tags that may be left out around a page's content, and whose names say nothing about it.
FRAME = {"html", "head", "body"}
#: Elements that end where the next of their kind begins; a paragraph ends at any other block too.
UNCLOSED = {"li", "dt", "dd", "tr", "td", "th", "option"}
#: Elements and names of classes, ids and roles that hold what is no part of an article.
ASIDE = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button"}
ASIDE_NAMES = re.compile(r"""(?:^|[\s_-])(ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|footer|header|
                             menu|modal|nav\w*|newsletter|notices?|pager|popup|promo\w*|related|replies|reply|share|
                             sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])""",
                         re.IGNORECASE | re.VERBOSE)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
#: Names that tell what an element has or lacks, not what it is.
MODIFIERS = re.compile(r"(?<!\S)(?:has|no|with|without|is|show|hide)-\S+", re.IGNORECASE)
MAIN_NAMES = re.compile(r"(?<!\S)(main|article|content|post|entry|story)(?:[_-](body|content|main|text))?(?!\S)", re.IGNORECASE)
#: Pages that need to have the same text in a slot for it to be part of the template.
SAME_PAGES = 3
TOKEN = re.compile(r"<[^>]*>|#")
#: Neighbouring siblings that are folded when they follow themselves, at most.
SIBLINGS = 12


@dataclass
class Block:
    """A stretch of text without block elements, and the elements around it."""

    path: str
    text: str


def element(name: str, attributes: str) -> str:
    """How an element appears in outlines: its name, with ``!`` if it holds no
    article text, ``*`` if it is the element for an article, and ``+`` if it is
    named as the place of the main text."""
    names = " ".join(n.strip("\"'") for n in NAMES.findall(attributes)) if "=" in attributes else ""
    names = MODIFIERS.sub("", names)
    if name in ASIDE or name != "main" and ASIDE_NAMES.search(names):
        return name + "!"
    return name + ("*" if name in ("article", "main") else "+" if MAIN_NAMES.search(names) else "")


def parse(page: str) -> tuple[list[Block], str]:
    """(blocks, outline) of a page."""
    stack: list[tuple[str, str]] = []
    blocks, outline, pieces, at = [], [], [], 0

    def close_block() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            blocks.append(Block("/".join(e for _, e in stack), text))
            outline.append("#")

    def leave(depth: int) -> None:
        while len(stack) > depth:
            outline.append(f"</{stack.pop()[1]}>")

    for tag in MARKUP.finditer(page):
        pieces.append(page[at:tag.start()])
        at = tag.end()
        if not tag[3]:                                  # a comment or an element without text
            continue
        name = tag[3].lower()
        if name in INLINE:
            if name in ("br", "img"):
                pieces.append(" ")
            continue
        close_block()
        if name in FRAME:
            continue
        opened = [n for n, _ in stack]
        if tag[2]:
            if name in opened:
                leave(len(opened) - 1 - opened[::-1].index(name))
        else:
            if opened and (opened[-1] == "p" or name in UNCLOSED and opened[-1] == name):
                leave(len(stack) - 1)
            if name not in EMPTY and not tag[4].endswith("/"):
                stack.append((name, element(name, tag[4])))
                outline.append(f"<{stack[-1][1]}>")
    pieces.append(page[at:])
    close_block()
    leave(0)
    return blocks, "".join(outline)


def fold(outline: str) -> str:
    """The outline with each repeated group of siblings once. Only whole
    elements are folded, so every text keeps its path."""
    out, open_elements = [], [[]]       # of each open element, where its children start
    for token in TOKEN.findall(outline):
        if token.startswith("</"):
            open_elements.pop()
        else:
            open_elements[-1].append(len(out))
        out.append(token)
        if token != "#" and not token.startswith("</"):
            open_elements.append([])
            continue
        children = open_elements[-1]
        for k in range(1, min(SIBLINGS, len(children) // 2) + 1):
            first, again = children[-2 * k], children[-k]
            if again - first == len(out) - again and out[first:again] == out[again:]:
                del out[again:], children[-k:]
                break
    return "".join(out)


@dataclass
class Token:
    """A token of a wrapper: the path of an element, with ``#`` for a text slot
    in it or a leading ``/`` for its end."""

    text: str
    optional: bool = False
    repeated: bool = False


def tokens(outline: str) -> list[str]:
    """The outline's tokens with their whole paths, so that only the same element of the same place aligns."""
    path, out = [], []
    for token in TOKEN.findall(outline):
        if token == "#":
            out.append("/".join(path) + "#")
        elif token.startswith("</"):
            out.append("/" + "/".join(path))
            path.pop()
        else:
            path.append(token[1:-1])
            out.append("/".join(path))
    return out


def align(wrapper: list[Token], outline: list[str]) -> list[Token]:
    """The wrapper widened so that it matches the outline too."""
    merged: list[Token] = []
    own = [t.text for t in wrapper]
    for kind, a, b, c, d in SequenceMatcher(None, own, outline, autojunk=False).get_opcodes():
        if kind == "equal":
            merged += wrapper[a:b]
            continue
        merged += [Token(t.text, True, t.repeated) for t in wrapper[a:b]]
        extra = outline[c:d]
        before = merged[len(merged) - len(extra):] if extra else []
        if extra and [t.text for t in before] == extra:     # once more what stands before
            merged[len(merged) - len(extra):] = [Token(t.text, t.optional, True) for t in before]
        else:
            merged += [Token(t, True) for t in extra]
    return merged


def infer(outlines: list[str]) -> list[Token]:
    """The wrapper of a host's outlines, in the given order."""
    wrapper = [Token(t) for t in tokens(outlines[0])]
    for outline in outlines[1:]:
        wrapper = align(wrapper, tokens(outline))
    return wrapper


def text_slots(wrapper: list[Token]) -> list[str]:
    """Paths of the wrapper's text slots."""
    return sorted({t.text[:-1] for t in wrapper if t.text.endswith("#")})


def size(blocks: Iterable[Block]) -> int:
    return sum(len(b.text) for b in blocks)


def article(blocks: list[Block]) -> list[Block]:
    """What stands in the page's articles, but not in their side elements; and
    the page's headline if they have none."""
    # an article's header belongs to the text
    inside = [b for b in blocks if "*" in b.path and "!" not in b.path[b.path.index("*"):].replace("header!", "header")]
    return _with_headline(inside, blocks)


def _with_headline(chosen: list[Block], blocks: list[Block]) -> list[Block]:
    if not chosen or any(b.path.endswith("h1") for b in chosen):
        return chosen
    kept = set(map(id, chosen))
    return [b for b in blocks if id(b) in kept or b.path.endswith("h1") and "!" not in b.path]


def beside(blocks: list[Block]) -> list[Block]:
    """The text of a page without an article: all outside side elements, or
    only the element named as the place of the main text, if it holds most of it."""
    plain = [b for b in blocks if "!" not in b.path]
    named = [b for b in plain if "+" in b.path]
    return _with_headline(named, plain) if 2 * size(named) > size(plain) else plain


def digest(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def main_text(blocks: list[Block], slots: set[str], template: set[tuple[str, int]]) -> str:
    """The main text of a page by its host's wrapper: its text slots, and the
    slots and digests of texts that belong to the template. A page that would
    lose most of its text is itself the copy of others and stays whole."""
    chosen = article(blocks)
    if not chosen:
        plain = beside(blocks)
        own = [b for b in plain if b.path in slots and (b.path, digest(b.text)) not in template]
        chosen = own if 2 * size(own) > size(plain) else plain
    return "\n".join(b.text for b in chosen)


_SEEN = StructType([StructField("outline", StringType()), StructField("texts", ArrayType(StructType([
    StructField("path", StringType()), StructField("same", LongType())])))])
_SEEN_ARROW = pa.struct([("outline", pa.string()), ("texts", pa.list_(pa.struct([("path", pa.string()), ("same", pa.int64())])))])


def _seen(page: str) -> dict:
    """A page's outline, and what stands in its slots if they have to tell the
    main text: the digest of each text, and None once for each slot."""
    blocks, outline = parse(page)
    plain = [] if article(blocks) else beside(blocks)
    texts = {(b.path, digest(b.text)) for b in plain} | {(b.path, None) for b in plain}
    return {"outline": fold(outline), "texts": [{"path": p, "same": d} for p, d in texts]}


def host_wrappers(pages: DataFrame) -> DataFrame:
    """(host, slots, template) of pages (host, html): the paths of all text
    slots, and the slots and digests of the texts that most pages have there."""
    seen = batches.with_column(pages.select("host", "html"), StructField("seen", _SEEN), lambda: lambda batch: pa.array(
        [_seen(p) for p in batches.texts(batch, "html")], _SEEN_ARROW)).select("host", "seen.*")
    # a host of any size has few different outlines: they are counted where the pages lie
    outlines = seen.groupBy("host", "outline").agg(F.count(F.lit(1)).alias("pages"))

    def wrap(found: pd.DataFrame) -> pd.DataFrame:
        found = found.sort_values(["pages", "outline"], ascending=[False, True])
        return pd.DataFrame({"host": [found["host"].iloc[0]], "slots": [text_slots(infer(found["outline"].tolist()))]})

    texts = seen.select("host", F.inline("texts")).groupBy("host", "path", "same").agg(F.count(F.lit(1)).alias("pages"))
    slots = texts.where("same IS NULL").select("host", "path", F.col("pages").alias("all"))
    template = texts.where((F.col("pages") >= SAME_PAGES) & F.col("same").isNotNull()).join(slots, ["host", "path"]).where(
        2 * F.col("pages") > F.col("all")).groupBy("host").agg(F.collect_list(F.struct("path", "same")).alias("template"))
    return outlines.groupBy("host").applyInPandas(wrap, "host string, slots array<string>").join(template, "host", "left")


def extract(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """(page_id, url, text) of every page; blocks are joined by line feeds.

    A null page, or one without article text, gives the empty text. Pages
    without a url, or with one that names no host, share a wrapper. Repeated
    rows are pages of their own; other columns are ignored.
    """
    spark = pages.sparkSession
    rows = pages.select(F.col(key).alias("page_id"), F.col(url).alias("url"), F.col(page).alias("html"),
                        F.coalesce(F.regexp_extract(url, r"^\w+://([^/?#]*)", 1), F.lit("")).alias("host"))
    # stored first, so that Spark knows their size and moves them to the pages while they are small
    wrappers, folder = host_wrappers(rows), run_folder(spark, "wrappers")
    wrappers.write.parquet(folder)
    stored = spark.read.schema(wrappers.schema).parquet(folder).withColumnRenamed("host", "wrapped")

    def read(batch: pa.RecordBatch) -> pa.Array:
        columns = (batches.texts(batch, "html"), batch.column("slots").to_pylist(), batch.column("template").to_pylist())
        return pa.array([main_text(parse(source)[0], set(slots or ()), {(t["path"], t["same"]) for t in template or ()})
                         for source, slots, template in zip(*columns, strict=True)], pa.string())

    joined = rows.join(stored, F.col("host") == F.col("wrapped"), "left").select("page_id", "url", "html", "slots", "template")
    return batches.with_column(joined, StructField("text", StringType()), lambda: read).select("page_id", "url", "text")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = spark.read.parquet(table_path(tables, "pages"))
    return extract(pages).withColumn("n_chars", F.length("text").cast("long"))
