"""Main text of web pages as the maximum-scoring run of a page's words and tags.

Words score by the element that holds them and tags cost a little, with weights learned
from pages that label their main part with ``<article>`` or ``<main>``. One linear scan
finds the contiguous region of highest sum. Elements that never belong to an article, such
as menus, forms and adverts, are left out of the region's text. They score nothing, so an
article goes on behind an advert of any length.
"""

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from linkstats.llm.tables import read_corpus

#: Labelled pages that the weights are learned from.
LABELLED_PAGES = 2_000
#: Comments, elements with raw content, declarations and tags. Unclosed ones run to the end.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|iframe|svg)\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*)>", re.I | re.S)
MAIN = {"article", "main"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
          "wbr"}
#: Elements that are no part of an article.
ASIDE = {"nav", "header", "footer", "aside", "form", "button", "select", "menu", "head", "title", "dialog"}
#: Words that mark such parts in a class, id or role.
ASIDE_NAMES = set("""ad ads advert adverts advertisement sponsor sponsored promo banner nav navigation navbar menu
breadcrumb breadcrumbs sidebar footer header comment comments reply replies disqus cookie cookies consent notice newsletter
subscribe popup modal share social related search complementary contentinfo""".split())
#: Words that may stand beside them in a name, as in "site-footer". Any other word names a topic, as in "social-policy".
PLAIN_NAMES = set("""site page global top bottom left right main primary secondary area bar block box button buttons
container content desktop form group inner item items label left link links list mobile outer panel post posts row section
slot space text title unit widget widgets wrap wrapper""".split())
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements that end an open paragraph.
BLOCKS = {"address", "article", "aside", "blockquote", "center", "dd", "details", "dialog", "dir", "div", "dl", "dt",
          "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup",
          "hr", "li", "main", "menu", "nav", "ol", "p", "pre", "search", "section", "summary", "table", "ul"}
CELLS = {"td", "th", "caption", "button", "object"}
#: Elements that keep an open list item outside them open.
HOLDERS = BLOCKS - {"address", "div", "p", "li", "dt", "dd"} | CELLS
ROWS = {"tr", "td", "th", "caption", "colgroup"}
SECTIONS = {"thead", "tbody", "tfoot"}
#: By start tag: the open elements that it ends, and those that it can't reach beyond.
IMPLIED_ENDS = {
    "li": ({"li"}, HOLDERS), **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, HOLDERS)),
    **dict.fromkeys(("td", "th"), ({"td", "th", "caption"}, {"table"})), "tr": (ROWS, {"table"}),
    **dict.fromkeys(SECTIONS, (ROWS | SECTIONS, {"table"})),
    "option": ({"option"}, {"select", "datalist", "optgroup"}), "optgroup": ({"option", "optgroup"}, {"select"})}
#: What a head may hold; any other element ends it.
IN_HEAD = {"base", "link", "meta", "title"}
NAMED = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
SPACE = re.compile(r"\s+")


def names_aside(attributes: str) -> bool:
    """Whether a class, id or role says that an element is no part of an article.

    One of its names must hold a word of ``ASIDE_NAMES`` and otherwise only plain ones.
    """
    for found in NAMED.findall(attributes):
        for name in (found[0] or found[1] or found[2]).lower().split():
            words = {w for w in re.split(r"[_-]+|\d+", name) if w}
            if words & ASIDE_NAMES and words <= ASIDE_NAMES | PLAIN_NAMES:
                return True
    return False


class OpenElements:
    """The elements that are open at a place of the page, innermost last.

    Where each name was last opened is kept as well, so no step depends on the depth.
    """

    def __init__(self) -> None:
        self.stack: list[tuple[str, bool]] = []
        self._places: dict[str, list[int]] = {}

    @property
    def holder(self) -> tuple[str, bool]:
        return self.stack[-1] if self.stack else ("", False)

    def open(self, name: str, aside: bool) -> None:
        self._places.setdefault(name, []).append(len(self.stack))
        self.stack.append((name, aside))

    def last(self, names: set[str]) -> int:
        """Place of the innermost open element with one of the names; -1 without one."""
        return max((self._places[n][-1] for n in names if self._places.get(n)), default=-1)

    def close(self, place: int) -> None:
        """Close the element at a place and all within it."""
        while len(self.stack) > place:
            self._places[self.stack.pop()[0]].pop()

    def end_implied(self, name: str) -> None:
        """Close the elements that a ``name`` ends by its start, as their end tags may be omitted."""
        if self.holder[0] == "head" and name not in IN_HEAD:
            self.close(len(self.stack) - 1)
        rules = [IMPLIED_ENDS[name]] if name in IMPLIED_ENDS else []
        if name in BLOCKS:
            rules.append(({"p"}, CELLS))
        for ended, within in rules:
            while (place := self.last(ended)) > self.last(within):
                self.close(place)


def pieces(page: str) -> Iterator[tuple[str, str, str, bool]]:
    """The page as text and tags in order: kind, holder, value and whether inside a main element.

    The kind is "text", "tag" or "end". The holder is the tag itself, or for text the
    innermost open element; a leading "-" marks everything within an element that is no part
    of an article.
    """
    now = OpenElements()

    def text(value: str) -> tuple[str, str, str, bool]:
        holder, aside = now.holder
        return "text", "-" * aside + holder, value, now.last(MAIN) >= 0

    at = 0
    for m in MARKUP.finditer(page):
        if m.start() > at:
            yield text(page[at: m.start()])
        at = m.end()
        if not m[3]:
            continue
        name = m[3].lower()
        if not m[2]:
            now.end_implied(name)
            # The id of a heading names its topic, and the page's own frame is never aside.
            named = name not in HEADINGS | MAIN | {"html", "body"} and bool(m[4].strip()) and names_aside(m[4])
            aside = name in ASIDE or named or now.holder[1]
            yield "tag", "-" * aside + name, "", now.last(MAIN) >= 0
            if name not in VOID:
                now.open(name, aside)
        else:
            yield "end", name, "", now.last(MAIN) >= 0
            if (place := now.last({name})) >= 0:
                now.close(place)
    if at < len(page):
        yield text(page[at:])


def learn_weights(pages: DataFrame, limit: int = LABELLED_PAGES) -> dict[str, float]:
    """Weight of a word by holder ("text p") and of a tag ("tag p"), from labelled pages.

    At most ``limit`` pages with a main element are used, those of lowest URL and id hash.
    A weight is the log-odds of being inside the main element. Words count at least one
    point either way and tags always cost, at most as much as two words.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        inside, outside = Counter(), Counter()
        for batch in batches:
            for page in batch["html"]:
                for kind, holder, value, main in pieces(page):
                    if kind != "end":
                        (inside if main else outside)[f"{kind} {holder}"] += len(value.split()) if kind == "text" else 1
        yield pd.DataFrame([(k, inside[k], outside[k]) for k in inside.keys() | outside.keys()],
                           columns=["item", "inside", "outside"])

    # Only ids are sorted; the chosen pages stay where they are read.
    chosen = (pages.where(F.col("html").rlike("(?i)<(article|main)[\\s>]")).select("page_id").distinct()
              .orderBy(F.xxhash64("page_id"), "page_id").limit(limit))
    sample = pages.select("page_id", "html").join(F.broadcast(chosen), "page_id").select("html")
    rows = (sample.mapInPandas(count, "item string, inside long, outside long").groupBy("item")
            .agg(F.sum("inside").alias("i"), F.sum("outside").alias("o")).orderBy(F.desc(F.expr("i + o")), "item")
            .limit(1000).collect())
    weights = {}
    for row in rows:
        odds = math.log((row["i"] + 0.5) / (row["o"] + 0.5))
        if row["item"].startswith("text"):
            weights[row["item"]] = math.copysign(min(3.0, max(1.0, abs(odds))), odds)
        else:
            weights[row["item"]] = -0.05 if odds > 0 else max(-2.0, odds)
    return weights


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """The text of the best region: blocks in order, one line each; empty if there is none."""
    parts = list(pieces(page or ""))
    total, begin, best, region = 0.0, 0, 0.0, (0, 0)
    for i, (kind, holder, value, _) in enumerate(parts):
        if holder[:1] == "-":
            continue
        if kind == "text":
            total += len(value.split()) * weights.get(f"text {holder}", 1.0)
        elif kind == "tag":
            total += weights.get(f"tag {holder}", -0.05)
        if total <= 0:
            total, begin = 0.0, i + 1
        elif total > best:
            best, region = total, (begin, i + 1)
    blocks = [""]
    for kind, holder, value, _ in parts[slice(*region)]:
        if kind == "text":
            if holder[:1] != "-":
                blocks[-1] += value
        elif holder.lstrip("-") in ("br", "wbr", "img"):
            blocks[-1] += " " * (holder == "br")
        elif holder.lstrip("-") not in INLINE:
            blocks.append("")
    return "\n".join(filter(None, (SPACE.sub(" ", html.unescape(b)).strip() for b in blocks)))


def extract_text(pages: DataFrame, weights: dict[str, float]) -> DataFrame:
    """Per row of ``pages``: page_id, url and text.

    Null and empty pages, and pages without an article, have an empty text. Repeated rows
    get equal results. Other columns are left out.
    """

    @F.arrow_udf(StringType())
    def extract(htmls: pa.Array) -> pa.Array:
        return pa.array([main_text(h.as_py(), weights) for h in htmls], pa.string())

    return pages.select("page_id", "url", extract("html").alias("text"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    pages = read_corpus(spark, tables_dir, "pages")
    return extract_text(pages, learn_weights(pages)).withColumn("n_chars", F.length("text").cast("long"))
