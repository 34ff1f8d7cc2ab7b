"""Main text of web pages by consensus paths per host.

Each page votes for the smallest container that holds nearly all of its running
text, by the container's path of tags and classes, with numbers left out so that
pages of one template agree.  Elements are furniture by their tag or by words in
their class, unless they hold most of the page's text: then they only wrap it.  Every path with enough of its host's votes wins, as
a host can have several templates, and each page is extracted again along the
winning path that holds most of its running text.  A page of which all of them
hold much less than its own best container is extracted by that one.

A null page has an empty text, as has a page without running text.  Pages
without a host vote together.  Repeated rows vote and are extracted as rows of
their own.  Columns other than url and html are passed through.
"""

from __future__ import annotations

import html
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseframe.llm.subwords import limit_batches
from pulseframe.storage import new_run_dir, write_and_reload

# Winning paths that are broadcast (about 100 bytes each); more are joined by shuffle.
BROADCAST_PATHS = 200_000
# Share of its host's votes that a path needs, so that at most 20 win.
WINNING = 0.05

# Elements that end a block of text.
BLOCKS = set("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer "
             "form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td "
             "tfoot th thead tr ul".split())
# Elements that can hold an article; the others do not appear in paths.
CONTAINERS = set("article aside body center details dialog div dl fieldset figure footer form header html main menu nav "
                 "ol section table tbody td tfoot thead tr ul".split())
# Elements without running text, and those read over as a whole.
FURNITURE = set("aside button dialog fieldset footer form header menu nav select".split())
SKIPPED = "script|style|noscript|template|iframe|svg|title|textarea|button|select|object|canvas"
# Words in classes and ids that mark furniture.
FURNITURE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|overlay|navigation|"
    r"nav(?:bar)?|menu|breadcrumbs?|sidebar|widget|footer|masthead|comments?|comment-\w+|replies|disqus|share|sharing|"
    r"social|related|recommended|newsletter|subscribe|signup|login|pagination|pager|skip)(?:$|[\s_-])", re.I)
# Reader comments, which stay out however long they are.
COMMENT_NAMES = re.compile(r"(?:^|[\s_-])(?:comments?|comment-\w+|replies|disqus)(?:$|[\s_-])", re.I)
# Share of the running text from which an element is a wrapper and no furniture.
WRAPPER = 0.75
LINK_COST = 3
# Share of a page's running text that its container holds at least.
NEARLY_ALL = 0.95
# A winning path that holds less than this share of what the page's own container holds is not used.
MUCH_LESS = 0.8

_markup = re.compile(
    rf"<!--.*?(?:-->|$)|<(?P<skip>{SKIPPED})\b[^>]*>.*?(?:</(?P=skip)\s*>|$)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^\"'>]|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>"
    r"|</?[a-zA-Z][^<>]*>", re.S | re.I)  # the last for tags with an unclosed quote
_naming = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


def blocks_of(page: str | None) -> list[tuple[str, bool, int, str]]:
    """Text blocks in page order: container path, whether furniture, characters in links, text."""
    found: list[tuple[str, tuple[int, ...], int, str]] = []
    # Tag, path, and the numbers of the elements around it that look like furniture; 0 stands for comments.
    open_elements: list[tuple[str, str, tuple[int, ...]]] = [("", "", ())]
    suspects = 0
    parts: list[str] = []
    linked = in_link = at = 0
    page = page or ""

    def close_block() -> None:
        nonlocal linked
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                found.append((open_elements[-1][1], open_elements[-1][2], linked, text))
            parts.clear()
        linked = 0

    for mark in _markup.finditer(page):
        if mark.start() > at:
            parts.append(page[at:mark.start()])
            linked += (mark.start() - at) * bool(in_link)
        at = mark.end()
        tag = (mark["tag"] or "").lower()
        if tag == "a":
            in_link = not mark["end"]
        elif tag == "br":
            parts.append(" ")
        elif tag in BLOCKS:
            close_block()
            if tag not in CONTAINERS:
                continue
            if mark["end"]:
                for i in range(len(open_elements) - 1, 0, -1):
                    if open_elements[i][0] == tag:
                        del open_elements[i:]
                        break
            else:
                names = " ".join(a or b or c for a, b, c in _naming.findall(mark["rest"])) if mark["rest"] else ""
                _, path, outer = open_elements[-1]
                # The header of an article holds its title, and classes of the body describe the layout.
                suspect = tag in FURNITURE and not (tag == "header" and ("/article" in path or "/main" in path))
                if names and tag not in ("html", "body"):
                    suspect = suspect or bool(FURNITURE_NAMES.search(names))
                    if COMMENT_NAMES.search(names):
                        outer += (0,)
                if suspect:
                    suspects += 1
                    outer += (suspects,)
                name = re.sub(r"\d+", "", tag + "." + ".".join(sorted(names.split()))) if names else tag
                open_elements.append((tag, f"{path}/{name}", outer))
    parts.append(page[at:])
    close_block()
    held = [0] * (suspects + 1)
    total = 0
    for _, around, linked, text in found:
        value = max(0, len(text) - LINK_COST * linked)
        total += value * (0 not in around)
        for suspect in around:
            held[suspect] += value
    wrappers = {i for i in range(1, suspects + 1) if held[i] >= WRAPPER * total > 0}
    return [(path, not wrappers.issuperset(around), linked, text) for path, around, linked, text in found]


def best_container(blocks: list[tuple[str, bool, int, str]]) -> tuple[str, float]:
    """Path of the smallest container with nearly all running text, and how much it holds.

    An article or main element that holds at least half of it is the container,
    whatever stands beside it.
    """
    direct: dict[str, float] = {}
    marked: dict[str, float] = {}
    for path, furniture, linked, text in blocks:
        value = len(text) - LINK_COST * linked
        if furniture or value <= 0:
            continue
        if inner := re.match(r".*?/(?:article|main)(?:\.[^/]*)?(?=/|$)", path):
            path = inner[0]
            marked[path] = marked.get(path, 0) + value
        direct[path] = direct.get(path, 0) + value
    total = float(sum(direct.values()))
    best = max(marked.items(), key=lambda x: (x[1], x[0]), default=("", 0.0))
    if marked and 2 * best[1] >= total:
        return best
    held = {"": total}
    for path, value in direct.items():
        while path:
            held[path] = held.get(path, 0) + value
            path = path.rpartition("/")[0]
    # Only containers within each other can hold nearly all, so the longest path is the smallest.
    return max(((p, v) for p, v in held.items() if v >= NEARLY_ALL * total), key=lambda x: len(x[0]))


def article_text(page: str | None, paths: list[str] | None) -> str:
    """Blocks below one of the container paths, one per line; of the page's own best container if none holds its text."""
    blocks = blocks_of(page)

    def below(root: str) -> list[tuple[str, int]]:
        return [(t, linked) for p, furniture, linked, t in blocks if not furniture and (p == root or p.startswith(root + "/"))]

    def held(root: str) -> float:
        return sum(max(0, len(text) - LINK_COST * linked) for text, linked in below(root))

    root, own = best_container(blocks)
    found = {path: held(path) for path in (paths if paths is not None else [])}
    most = max(found.values(), default=0)
    if most > 0 and most >= MUCH_LESS * own:
        # Of containers that hold about as much, the smallest.
        root = max((p for p, v in found.items() if v >= NEARLY_ALL * most), key=lambda p: (p.count("/"), found[p], p))
    return "\n".join(text for text, _ in below(root))


def host_of(url: Column) -> Column:
    """Host of a URL in lower case; empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))


def extract_articles(pages: DataFrame) -> DataFrame:
    """The pages with their main text in column text (replacing one of that name), without html."""
    limit_batches(pages.sparkSession)

    @F.pandas_udf("struct<path string, score double>")
    def vote(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([best_container(blocks_of(t)) for t in texts], columns=["path", "score"])

    @F.pandas_udf("string")
    def extract(texts: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series([article_text(t, p) for t, p in zip(texts, paths)], dtype=object)

    votes = (pages.select(host_of(F.col("url")).alias("_host"), vote("html").alias("v")).where("v.score > 0")
             .groupBy("_host", "v.path").agg(F.count("*").alias("pages")))
    votes = write_and_reload(votes, new_run_dir(pages.sparkSession, "path-votes"))
    enough = votes.groupBy("_host").agg((WINNING * F.sum("pages")).alias("enough"))
    winners = (votes.join(enough, "_host").where(F.col("pages") >= F.col("enough"))
               .groupBy("_host").agg(F.collect_list("path").alias("_paths")))
    winners = write_and_reload(winners, new_run_dir(pages.sparkSession, "host-paths"))
    small = (winners.agg(F.sum(F.size("_paths"))).first()[0] or 0) <= BROADCAST_PATHS
    return (pages.withColumn("_host", host_of(F.col("url")))
            .join(F.broadcast(winners) if small else winners, "_host", "left")
            .withColumn("text", extract("html", "_paths")).drop("html", "_host", "_paths"))
