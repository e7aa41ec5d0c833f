"""Main text of web pages: the article's own blocks, without the page around it.

Markup decides where it can: an ``article`` or ``main`` element holds the text, and menus, forms,
notices, adverts and comments are left out by tag, role or class name. On a page without such an
element, or with nothing in it, the blocks that also stand on an otherwise different page of the same host are boilerplate,
and the rest is the text.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rushhour.sources.tables import materialize

SKIPPED_TAGS = frozenset(
    "nav footer aside form script style noscript template head title menu dialog button select textarea iframe object svg canvas".split()
)
SKIPPED_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu menubar".split())
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rb rt rp s samp small span"
    " strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEAD_TAGS = frozenset("title base link meta script style noscript template".split())
# Elements whose end tag may be left out: a start tag of the first ends open ones of the second, up to one of the third.
IMPLIED_ENDS = {
    tag: (frozenset(ended.split()), frozenset(within.split()))
    for tags, ended, within in [
        ("li", "li", "ul ol menu"),
        ("dt dd", "dt dd", "dl"),
        ("td th", "td th", "table tr"),
        ("tr", "tr td th", "table"),
        ("thead tbody tfoot", "thead tbody tfoot tr td th", "table"),
        ("option optgroup", "option", "select datalist"),
        (
            "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p"
            " pre section table ul",
            "p",
            "td th table caption button object template li dd dt div section article",
        ),
    ]
    for tag in tags.split()
}
# Class names and ids that mark what surrounds an article. A name counts as a whole, with words of
# place or form around it: "site-footer" and "newsletter-box", but not "has-sidebar".
_PLACES = r"(?:(?:site|page|global|main|top|bottom|left|right|primary|secondary|mobile|desktop|post|entry|article)[_-]+)*"
_FORM = (
    r"[_-]+(?:[^\s_-]*box|block|bar|area|section|wrap|wrapper|container|inner|content|list|links?|items?|buttons?|icons?|form|panel|posts?"
    r"|articles?|stories|text|title|top|bottom|left|right|primary|secondary|main|media|slot|unit|\d+)"
)
_NAMES = (
    r"(?:ads?|advert[^\s_-]*|sponsor[^\s_-]*|promo[^\s_-]*|banner|cookies?|consent|gdpr|notice|popup|modal|overlay|newsletter|subscri[^\s_-]+|signup|login"
    r"|nav[^\s_-]*|menu[^\s_-]*|breadcrumbs?|footer|sidebar|aside|widget[^\s_-]*|related|recommend[^\s_-]*|share|sharing|social"
    r"|comments?|disqus|repl(?:y|ies)|respond|pagination|pager|toolbar|search)"
)
SKIPPED_NAMES = re.compile(rf"(?<!\S){_PLACES}{_NAMES}(?:[_-]+{_NAMES}|{_FORM})*(?!\S)", re.IGNORECASE)
# Like the header element, these belong to the text inside an article.
HEADER_NAMES = re.compile(rf"(?<!\S)(?:(?:site|page|global|main|top)[_-]+)*(?:header|masthead)(?:{_FORM})*(?!\S)", re.IGNORECASE)


class _Blocks(HTMLParser):
    """Collects text blocks; ``main`` holds those inside an article, ``other`` those outside.

    ``boxed`` holds those of articles inside an element that is skipped for its name only.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str, list[str]]] = []  # tag, why it is skipped, where its blocks go
        self.main: list[str] = []
        self.boxed: list[str] = []
        self.other: list[str] = []
        self.text: list[str] = []

    def end_block(self) -> None:
        block = " ".join("".join(self.text).split())
        self.text = []
        if block:
            (self.open[-1][2] if self.open else self.other).append(block)

    def end_head(self, tag: str) -> None:
        """The head ends where the body begins, with or without an end tag."""
        tags = [t for t, _, _ in self.open]
        if "head" in tags and (tag == "body" or tags[-1] == "head" and tag not in HEAD_TAGS):
            del self.open[tags.index("head") :]

    def end_implied(self, tag: str) -> None:
        """End elements that a new one of this ``tag`` cannot stand in, such as an open paragraph."""
        ended, within = IMPLIED_ENDS.get(tag, ((), ()))
        last = None
        for at in range(len(self.open) - 1, -1, -1) if ended else ():
            if self.open[at][0] in ended:
                last = at
            elif self.open[at][0] in within:
                break
        if last is not None:
            del self.open[last:]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "body" or self.open and self.open[-1][0] == "head":
            self.end_head(tag)
        if tag in INLINE_TAGS:
            if tag in ("br", "img", "wbr"):
                self.text.append(" " if tag == "br" else "")
                return
        else:
            self.end_block()
            self.end_implied(tag)
        if tag in VOID_TAGS:
            return
        _, skipped, place = self.open[-1] if self.open else ("", "", self.other)
        holds_text = tag in ("article", "main")
        named = dict(attrs)
        names = f"{named.get('class') or ''} {named.get('id') or ''}"
        if skipped == "name" and holds_text and place is self.other:
            skipped, place = "", self.boxed
        if not skipped:
            inside = place is not self.other
            if tag in SKIPPED_TAGS or (tag == "header" and not inside) or named.get("role") in SKIPPED_ROLES or "hidden" in named:
                skipped = "markup"
            elif tag == "article" and re.search("comment|repl(y|ies)", names, re.IGNORECASE):
                skipped = "markup"
            elif tag not in ("html", "body", "article", "main") and (SKIPPED_NAMES.search(names) or not inside and HEADER_NAMES.search(names)):
                skipped = "name"
            if holds_text and not inside:
                place = self.main
        self.open.append((tag, skipped, place))

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)  # a slash closes void elements only

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE_TAGS:
            self.end_block()
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                return
            if tag in INLINE_TAGS and self.open[at][0] not in INLINE_TAGS:
                return

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][0] == "head" and data.strip():
            self.end_head("")
        if not (self.open and self.open[-1][1]):
            self.text.append(data)


def page_blocks(html: str | None) -> tuple[list[str], list[str]]:
    """Text blocks of a page inside its article and outside, both in page order; white space is single.

    An article in a box such as a sidebar counts only if the page has no other.
    """
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.main or parser.boxed, parser.other


def _parse(pages: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([page_blocks(html) for html in pages], columns=["main", "other"])


def _boilerplate(plain: DataFrame) -> DataFrame:
    """``(view, repeated)``: hashes of the blocks of each view that stand on otherwise different ones.

    Views differ if their most telling block does, the one in question aside: a long one that few
    views hold. So a print view or a second crawl of an article does not make its text boilerplate.
    """
    blocks = plain.select("host", "view", F.explode("blocks").alias("block")).select("host", "view", F.xxhash64("block").alias("code"), F.length("block").alias("size"))
    blocks = blocks.groupBy("host", "view", "code").agg(F.max("size").alias("size"))
    spread = blocks.groupBy("host", "code").agg(F.count("*").alias("views")).where("views > 1")
    telling = F.struct((F.col("size") / F.coalesce("views", F.lit(1))).alias("weight"), "code", F.col("views").isNotNull().alias("shared"))
    ranked = blocks.join(spread, ["host", "code"], "left").groupBy("host", "view").agg(F.sort_array(F.collect_list(telling), False).alias("ranked"))
    shared = ranked.select("host", "view", F.slice("ranked", 1, 2)["code"].alias("top"), F.explode(F.filter("ranked", lambda b: b["shared"])["code"]).alias("code"))
    other = F.when(F.get("top", F.lit(0)) == F.col("code"), F.get("top", F.lit(1))).otherwise(F.get("top", F.lit(0)))
    shared = shared.select("host", "view", "code", other.alias("other"))
    repeated = shared.groupBy("host", "code").agg(F.min("other").alias("a"), F.max("other").alias("b")).where("a != b").select("host", "code")
    return shared.join(repeated, ["host", "code"]).groupBy("view").agg(F.collect_set("code").alias("repeated"))


def extract_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` for each row of ``pages`` (``page_id``, ``url``, ``html``).

    Blocks are joined by a line feed; a page without text gives an empty string, and so does a null
    ``html``. Rows that repeat in all three columns give as many rows.
    """
    parse = F.pandas_udf(_parse, "main array<string>, other array<string>")
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^\w+://([^/:?#]+)", 1)), F.lit(""))
    parsed = pages.select("page_id", "url", host.alias("host"), parse("html").alias("blocks"))
    text = F.array_join("blocks.main", "\n")
    rest = F.when(F.size("blocks.main") == 0, F.col("blocks.other"))  # other blocks matter only without an article
    parsed = materialize(pages.sparkSession, parsed.select("page_id", "url", "host", text.alias("text"), rest.alias("blocks")), "page_blocks")
    clear = parsed.where("blocks is null").select("page_id", "url", "text")
    plain = parsed.where("blocks is not null").drop("text")
    # Pages of a host with the same blocks are one view.
    plain = plain.withColumn("view", F.xxhash64("host", F.array_sort(F.array_distinct("blocks"))))
    rest = plain.join(_boilerplate(plain), "view", "left")
    left = F.filter("blocks", lambda b: ~F.coalesce(F.array_contains("repeated", F.xxhash64(b)), F.lit(False)))
    rest = rest.select("page_id", "url", F.array_join(left, "\n").alias("text"))
    return clear.unionByName(rest)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page, and its length."""
    texts = extract_text(spark.read.parquet(f"{tables_dir}/pages.parquet"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
