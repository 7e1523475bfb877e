"""The main text of web pages, found where most pages of their host have it.

A page alone may mislead: a long comment or advert can outweigh a short article. So each page only
votes for the container that looks best to it, written as a path of tags and classes without the
parts that change from page to page. The path that wins on a host is where all its pages are read.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulark.sources.tables import read_table

#: Elements whose content is no text of the page.
_UNSEEN = "script|style|noscript|template|textarea|select|button|svg|math|iframe|object|canvas|title|audio|video"
#: Attributes up to the end of a tag, of any number and length. A ``>`` or ``<`` in a quoted value belongs to the value.
_ATTRIBUTES = r"""(?:[^<>=]++|=\s*+(?:"[^"]*+"|'[^']*+')|=)*+"""
#: A tag that never ends is taken up to the next one, so every character is looked at once however broken a page is.
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<unseen>{_UNSEEN})(?=[\s/>]){_ATTRIBUTES}>(?:(?<=/>)|.*?(?:</(?P=unseen)\s*>|\Z))"
    rf"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*+)(?P<rest>{_ATTRIBUTES})(?P<end>>?)|<[!?/][^<>]*>",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

#: Elements that hold other blocks, and those whose start and end only separate blocks.
CONTAINERS = frozenset("html body main article section div td aside nav header footer form center fieldset dialog menu".split())
BLOCKS = CONTAINERS | frozenset(
    "p br hr h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr th caption pre blockquote figure figcaption address "
    "details summary head".split()
)
#: Elements beside the article.
ASIDE_TAGS = frozenset("nav aside footer menu dialog".split())


def _words(words: str) -> re.Pattern:
    return re.compile(rf"(?:^|[_-])(?:{words})(?=$|[_-]|\d)", re.IGNORECASE)


#: Words in the class, id or role of elements beside the article: what readers wrote, what never is an article,
#: and what may also name the layout or the topic of one.
COMMENT_NAMES = _words("comments?|disqus|replies|respond")
NOTICE_NAMES = _words("ads?|adverts?|advertisements?|advertising|sponsor(?:ed)?|promo|banners?|cookies?|consent|gdpr|notices?|popup|modal")
LAYOUT_NAMES = _words(
    "nav|navbar|navigation|menus?|breadcrumbs?|sidebars?|side|footer|masthead|site-?header|page-?header|shar(?:e|ing)|social|related|"
    "recommended|newsletter|subscri(?:be|ption)|signup|login|search|pagination|pager|widgets?|complementary|contentinfo"
)
#: Names that begin so tell what a page has or is about, not what the element is.
_MODIFIER = re.compile(r"(?:has|no|with|without|is|category|tag|topic)[_-]", re.IGNORECASE)
_VARIABLE = re.compile(r"[\w-]*\d[\w-]*")
HOST = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"


class Page:
    """The text blocks of a page, each with its container; containers know their parent and path."""

    def __init__(self, html: str):
        self.parent, self.path, self.tag = [-1], [""], [""]
        self.doubt = [""]  # why a container may lie beside the article: "always", "notice", "layout" or not at all
        self.blocks: list[tuple[int, str, int]] = []  # container, text, characters of it that are links
        self.headed: set[int] = set()  # containers with the page's headline
        self._read(html)
        self.aside = self._find_asides()

    def _open(self, tag: str, rest: str, above: int) -> int:
        names = {found[0].lower(): "".join(found[1:]) for found in _NAMES.findall(rest)} if "=" in rest else {}
        classes = ".".join(sorted(_VARIABLE.sub("", names.get("class", "").lower()).split()))
        self.parent.append(above)
        self.path.append(f"{self.path[above]}>{tag}" + ("." + classes if classes else ""))
        self.tag.append(tag)
        self.doubt.append(self._doubt(tag, [name for value in names.values() for name in value.split() if not _MODIFIER.match(name)], above))
        return len(self.parent) - 1

    def _doubt(self, tag: str, names: list[str], above: int) -> str:
        # An article may have a header of its own, with its headline; right below the body it is the site's.
        if tag in ASIDE_TAGS or (tag == "header" and self.tag[above] in ("", "html", "body")):
            return "always"
        if tag in ("html", "body", "main"):
            return ""
        if any(map(COMMENT_NAMES.search, names)) or (tag != "article" and any(map(NOTICE_NAMES.search, names))):
            return "notice"
        return "layout" if tag == "form" or (tag != "article" and any(map(LAYOUT_NAMES.search, names))) else ""

    def _find_asides(self) -> list[bool]:
        """Which containers lie beside the article.

        A name alone can't discard the article: a container named like a notice or comment stays if the
        headline or the page's ``main`` is in it, and one named after a part of the layout, or a form, if it
        holds most of the running text and the ``article`` or ``main`` of the page, where there is one.
        """
        numbers = range(len(self.parent))
        if not any(self.doubt):
            return [False] * len(self.parent)
        running, core = [0] * len(self.parent), [tag in ("article", "main") for tag in self.tag]
        main = [tag == "main" or at in self.headed for at, tag in enumerate(self.tag)]
        for at, text, linked in self.blocks:
            running[at] += max(0, len(text) - linked)
        for at in reversed(numbers[1:]):
            above = self.parent[at]
            main[above] |= main[at]
            if self.doubt[at] == "layout" or not self.doubt[at] or (self.doubt[at] == "notice" and main[at]):
                running[above] += running[at]
                core[above] |= core[at]
        aside = [False] * len(self.parent)
        for at in numbers[1:]:
            match self.doubt[at]:
                case "always":
                    own = True
                case "notice":
                    own = not main[at]
                case "layout":
                    own = 2 * running[at] <= running[0] or core[0] > core[at]
                case _:
                    own = False
            aside[at] = own or aside[self.parent[at]]
        return aside

    def _read(self, html: str) -> None:
        stack: list[tuple[str, int]] = [("", 0)]
        text: list[str] = []
        linked, in_link, at = 0, False, 0

        def close_block() -> None:
            nonlocal linked
            if words := "".join(text).split():
                self.blocks.append((stack[-1][1], " ".join(words), linked))
            text.clear()
            linked = 0

        def add(part: str) -> None:
            nonlocal linked
            part = unescape(part) if "&" in part else part
            text.append(part)
            linked += len(part) * in_link

        for found in _TOKEN.finditer(html):
            if found.start() > at:
                add(html[at : found.start()])
            at = found.end()
            tag = (found["tag"] or "").lower()
            if tag and not found["end"] and "=" not in found["rest"]:
                add(found[0])  # a "less than" in front of a word
                continue
            if tag == "a":
                in_link = not found["close"]
            elif tag in BLOCKS:
                close_block()
                if tag == "h1" and not found["close"]:
                    self.headed.add(stack[-1][1])
                if tag in CONTAINERS:
                    if not found["close"]:
                        stack.append((tag, self._open(tag, found["rest"], stack[-1][1])))
                    elif any(tag == open_tag for open_tag, _ in stack):
                        while stack.pop()[0] != tag:
                            pass
        add(html[at:])
        close_block()

    def best_path(self) -> str | None:
        """The path of the container with most running text: a block counts fully for its own container
        and half as much for the one above, links and what lies beside the article not at all."""
        scores: dict[int, float] = defaultdict(float)
        for at, text, linked in self.blocks:
            if not self.aside[at]:
                scores[at] += len(text) - min(linked, len(text))
                if self.parent[at] > 0:
                    scores[self.parent[at]] += (len(text) - min(linked, len(text))) / 2
        if not scores:
            return None
        best = max(scores, key=lambda at: (scores[at], -at))
        above = [best]
        while self.parent[above[-1]] > 0:
            above.append(self.parent[above[-1]])
        # An article in several sections is read as a whole.
        whole = next((at for tag in ("article", "main") for at in above if self.tag[at] == tag), best)
        while self.tag[whole] == "section" and self.tag[self.parent[whole]] not in ("", "html", "body"):
            whole = self.parent[whole]
        return self.path[whole]

    def text(self, path: str | None) -> str:
        """The blocks within all containers of this path, a line each, without those beside the article."""
        inside = [False] * len(self.parent)
        for at in range(len(self.parent)):
            inside[at] = self.path[at] == path or (at > 0 and inside[self.parent[at]])
        return "\n".join(text for at, text, _ in self.blocks if inside[at] and not self.aside[at])


def main_texts(pages: DataFrame) -> DataFrame:
    """The main text of each page (page_id, url, html): ``text``, empty if there is none, and ``n_chars``.

    Every page is read in full, twice: to vote for its host's path, and to take the text there. Pages
    that lack the host's path, and those without a host, are read at their own best path. A null html
    is empty. Rows that repeat a page_id are read each on its own.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("host", F.nullif(F.lower(F.regexp_extract("url", HOST, 1)), F.lit("")))

    @F.pandas_udf("string")
    def vote(html: pd.Series) -> pd.Series:
        return html.map(lambda page: Page(page).best_path())

    votes = pages.where("host IS NOT NULL").select("host", vote("html").alias("path")).where("path IS NOT NULL")
    # Counted before they are shuffled, so a host with a third of all pages is a few rows; ties go to the first path.
    counted = votes.groupBy("host", "path").agg(F.count("*").alias("n"))
    winners = counted.groupBy("host").agg(F.min(F.struct(-F.col("n"), "path")).alias("won")).select("host", "won.path")
    # Dealt out once more, or the join would use the grouping as it is and could not split a busy host's pages.
    winners = winners.repartition("host", "path")

    schema = "page_id string, url string, text string, n_chars long"

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = []
            for html, path in zip(batch["html"], batch["path"], strict=True):
                page = Page(html)
                texts.append((path and page.text(path)) or page.text(page.best_path()))
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts, "n_chars": list(map(len, texts))})

    chosen = pages.join(winners.hint("shuffle_hash"), "host", "left").select(F.col("page_id").cast("string").alias("page_id"), "url", "html", "path")
    return chosen.mapInPandas(extract, schema).withColumn("page_id", F.col("page_id").cast("long"))


def page_texts(spark: SparkSession, location: str) -> DataFrame:
    """The article of every web page as plain text."""
    return main_texts(read_table(spark, location, "pages"))
