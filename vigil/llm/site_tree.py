"""Main text of web pages, by a site style tree.

Pages of a host are merged into one tree: an element's place is its path of element names and
classes, in which all numbers are alike.  The importance of a place combines the entropy of its
presentation (the sequence of its children) and of its content over the host's distinct pages, so
menus, notices and other text that a site repeats count little.  Element names and classes say how
likely a place is to hold main text before any page is compared: much inside an article, less in
a container of unknown purpose, not at all in what is named as a menu, advert, comment or form.
Branches of low importance are cut from each page, and the text of what stays is its main text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from vigil.llm.staging import staged

CONTENT_SHARE = 0.9
PRIOR_PAGES = 3
ARTICLE, PART_OF_ARTICLE, UNKNOWN, LOOSE = 1.0, 0.75, 0.5, 0.25
_DIGITS = re.compile(r"\d+")
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby s samp small span strike strong sub sup time tt u var".split())
_IN_HEAD = frozenset("base link meta noscript script style template title".split())
_HIDDEN = frozenset("script style noscript template iframe object svg button select textarea dialog".split())
_NOISE = frozenset("head nav header footer aside menu".split())
_MAIN = frozenset(("article", "main"))
_PAGE_EDGES = frozenset(("header", "footer", "masthead"))
_NOISE_NAMES = _PAGE_EDGES | frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus gdpr menu nav navbar navigation newsletter notice popup promo promotion related share sharing sidebar social sponsored subscribe teaser teasers widget".split()
)
# Words beside which a noise name tells about the page or its subject: has-sidebar, comments-open, category-social.
_OTHER_MEANING = frozenset("has with no not without layout page open closed on off enabled disabled category tag topic type format".split())
# Words beside which a noise name keeps its meaning even on an article: comment-item.
_PLAIN_WORDS = frozenset("reader user post site item body list block box area card".split())
_CLOSES = {tag: frozenset((tag,)) for tag in ("li", "option", "tr")} | {tag: frozenset(("dt", "dd")) for tag in ("dt", "dd")} | {tag: frozenset(("td", "th")) for tag in ("td", "th")}
_CLOSES_P = frozenset("address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())


def _noise_words(name: str, tag: str) -> frozenset[str]:
    """The words for noise in a class or id that names noise; parts with digits don't count."""
    parts = frozenset(part for part in re.split("[-_]", name.lower()) if part.isalpha())
    meant = parts <= _NOISE_NAMES | _PLAIN_WORDS if tag in _MAIN else not parts & _OTHER_MEANING
    return parts & _NOISE_NAMES if meant else frozenset()


def _role(tag: str, names: list[str], parent: str) -> str:
    """What an element is, by its name and classes or else by its parent's role.

    That is 'hidden', 'noise', 'enclosed' (an article inside noise), 'form', 'main', 'article' or
    nothing ('').  Inside main text a header or footer belongs to the text, and a form is noise.
    """
    if parent == "hidden" or tag in _HIDDEN:
        return "hidden"
    stated = (_NOISE & {tag}).union(*(_noise_words(name, tag) for name in names))
    if stated - (_PAGE_EDGES if parent in (*_MAIN, "enclosed") else frozenset()) and tag not in ("html", "body"):
        return "noise"
    if parent in ("noise", "enclosed"):
        return "enclosed" if tag in _MAIN else parent
    if tag == "form":
        return "noise" if parent in _MAIN else "form"
    if "article" in (tag, parent):
        return "article"
    return "main" if tag == "main" or "main" in names else parent


class PageBlocks(HTMLParser):
    """Blocks of text of a page in order: (place, role, text).  Text of noise isn't kept, but that of articles in it is."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str, str]] = [("", "", "")]  # element, place, role
        self.blocks: list[tuple[str, str, str]] = []
        self.children: dict[str, list[str]] = {}
        self.held: list[str] = []
        self.articles = 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip sections such as <![if IE]>, known or not, as a browser does."""
        return self.parse_bogus_comment(i)

    def flush(self) -> None:
        text = " ".join("".join(self.held).split())
        if text:
            self.blocks.append((*self.open[-1][1:], text))
        self.held.clear()

    def shut(self, at: int) -> None:
        self.flush()
        del self.open[at:]

    def leave_head(self) -> None:
        """Close a head whose end tag was left out."""
        if self.open[-1][0] == "head":
            self.shut(len(self.open) - 1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in _IN_HEAD:
            self.leave_head()
        named = [(key, n) for key, value in attrs if key in ("class", "id", "role") and value for n in value.split()]
        names = [n for _, n in named]
        parent = self.open[-1]
        role = _role(tag, names, parent[2])
        if tag == "br" or tag in _INLINE and role == parent[2]:
            self.held.append(" " * (tag == "br"))
            return
        if tag in _VOID:
            self.flush()
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] in _CLOSES.get(tag, ()) or tag in _CLOSES_P and self.open[i][0] == "p":
                self.shut(i)
                break
            if self.open[i][0] in ("ul", "ol", "dl", "table", "div", "article", "section"):
                break
        self.flush()
        parent = self.open[-1]
        style = ".".join([tag, *sorted({_DIGITS.sub("0", n) for key, n in named if key == "class"})])
        self.articles += role == "article" != parent[2]
        if role not in ("hidden", "noise"):
            self.children.setdefault(parent[1], []).append(style)
        self.open.append((tag, f"{parent[1]}/{style}", role))

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                self.shut(i)
                return

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.leave_head()
        if self.open[-1][2] not in ("hidden", "noise"):
            self.held.append(data)


def _prior(place: str, role: str, page: PageBlocks, marked: bool) -> float:
    """How likely a place holds main text, by names alone.  Several articles on a page may be teasers for other pages."""
    if role == "main" or role == "article" and page.articles == 1:
        return PART_OF_ARTICLE if "." in re.split(r"/(?:article|main)\b[^/]*", place)[-1] else ARTICLE
    return LOOSE if marked and not role and "." not in place else UNKNOWN


def page_blocks(html: str | None) -> tuple[list[tuple[str, float, str]], dict[str, tuple[str, str]]]:
    """A page's blocks as (place, prior, text), and what each place shows: its children and its text.

    Articles inside noise and text in forms are read only if the page has no other text, as where a
    form or a container with the name of noise wraps the whole page.  Null and empty pages have none.
    """
    page = PageBlocks()
    page.feed(html or "")
    page.close()
    page.flush()
    inner = ("enclosed", "form")
    blocks = [b for b in page.blocks if b[1] not in inner] or page.blocks
    marked = any(role in _MAIN for _, role, _ in blocks)
    texts: dict[str, list[str]] = {}
    for place, _, text in blocks:
        texts.setdefault(place, []).append(text)
    shown = {place: (" ".join(page.children.get(place, [])), "\n".join(found)) for place, found in texts.items()}
    return [(place, _prior(place, role, page, marked), text) for place, role, text in blocks], shown


def host_of(url: str | Column) -> Column:
    """The host of a URL in lower case; null for a null URL, empty for one without a host."""
    return F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]*)", 1))


_PARSED = "struct<blocks: array<struct<place: string, prior: double, text: string>>, places: array<struct<place: string, prior: double, presentation: long, content: long>>>"
_BLOCKS = pa.list_(pa.struct({"place": pa.string(), "prior": pa.float64(), "text": pa.string()}))
_PLACES = pa.list_(pa.struct({"place": pa.string(), "prior": pa.float64(), "presentation": pa.int64(), "content": pa.int64()}))
_OUTPUT_ROWS = 200


def _parsed(html: str | None) -> tuple[list[dict], list[dict]]:
    def digest(x: str) -> int:
        return xxhash.xxh64_intdigest(x.encode("utf-8", "surrogatepass")) >> 1

    blocks, shown = page_blocks(html)
    priors = {place: prior for place, prior, _ in blocks}
    places = [{"place": place, "prior": priors[place], "presentation": digest(children), "content": digest(text)} for place, (children, text) in shown.items()]
    return [{"place": place, "prior": prior, "text": text} for place, prior, text in blocks], places


def _parse(html: str) -> Column:
    """A column of pages parsed into their blocks and places."""

    @F.arrow_udf(_PARSED)
    def parse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for at in range(0, len(batch), _OUTPUT_ROWS):  # few pages as Python objects at once
                found = [_parsed(page.as_py()) for page in batch.slice(at, _OUTPUT_ROWS)]
                columns = [pa.array([row[i] for row in found], kind) for i, kind in enumerate((_BLOCKS, _PLACES))]
                yield pa.StructArray.from_arrays(columns, ["blocks", "places"])

    return parse(html)


def style_tree(places: DataFrame) -> DataFrame:
    """(host, place, pages, entropy) from what each distinct page shows: (host, copy, place, presentation, content).

    Pages that are copies of each other have one value of `copy` and count once.  Entropies are
    relative to the most that so many pages allow: 1 means that no two are alike there, also where
    only one page has the place, and 0 that all are.
    """
    seen = places.dropDuplicates(["host", "copy", "place"])

    def entropy(view: str) -> DataFrame:
        total = F.sum("count")
        relative = (F.log(total) - F.sum(F.col("count") * F.log("count")) / total) / F.log(total)
        alike = seen.groupBy("host", "place", view).count()
        return alike.groupBy("host", "place").agg(total.alias("pages"), F.when(total > 1, relative).otherwise(1.0).alias(view))

    content, presentation = entropy("content"), entropy("presentation").select(F.col("host").alias("h"), F.col("place").alias("p"), "presentation")
    both = content.join(presentation, F.col("h").eqNullSafe(F.col("host")) & (F.col("p") == F.col("place")))
    return both.select("host", "place", "pages", (CONTENT_SHARE * F.col("content") + (1 - CONTENT_SHARE) * F.col("presentation")).alias("entropy"))


def main_text(pages: DataFrame) -> DataFrame:
    """Every row of `pages` (url, html) with `main_text` instead of `html`: its important blocks, one space between.

    The importance of a place is its entropy over the host's pages, and counts as much as its names
    do when PRIOR_PAGES pages have it.  The less its names promise, the more it takes to stay.
    Character references are decoded and white space inside a block becomes one space.  A null or
    empty page has an empty text.  A column named main_text is replaced.
    """
    parsed = staged(
        pages.withColumns({"_page": F.monotonically_increasing_id(), "_host": host_of("url"), "_copy": F.xxhash64("html"), "_parsed": _parse("html")}).drop("html", "main_text"),
        "parsed-pages",
    )
    places = parsed.select("_page", F.col("_host").alias("host"), F.col("_copy").alias("copy"), F.inline("_parsed.places"))
    tree = style_tree(places).select(F.col("host").alias("_h"), F.col("place").alias("_place"), "pages", "entropy")
    importance = (PRIOR_PAGES * F.col("prior") + F.col("pages") * F.col("entropy")) / (PRIOR_PAGES + F.col("pages"))
    judged = places.join(tree, F.col("_h").eqNullSafe(F.col("host")) & (F.col("_place") == F.col("place")))
    # Each page meets its own places only.  Few pages lose any, and Spark sees that in a written table.
    cut = judged.where(importance < 0.7 - 0.6 * F.col("prior")).groupBy(F.col("_page").alias("_of")).agg(F.collect_set("place").alias("_cut"))
    cut = staged(cut, "cut-places")
    kept = F.filter("_parsed.blocks", lambda b: ~F.coalesce(F.array_contains("_cut", b["place"]), F.lit(False)))
    joined = parsed.join(cut, F.col("_page") == F.col("_of"), "left")
    return joined.withColumn("main_text", F.array_join(F.transform(kept, lambda b: b["text"]), " ")).drop("_page", "_host", "_copy", "_parsed", "_of", "_cut")
