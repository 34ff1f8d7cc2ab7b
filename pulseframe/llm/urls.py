"""URL filter: given rules first, then path templates learnt from what is known.

Rules name a host and a path and hold for the host's subdomains.  URLs without a
rule are judged by a tree of path templates that grows for every host, level by
level below the host itself:

1. Digits and long hexadecimal ids in a segment become '#'.  A segment keeps a
   branch of its own if it stands in at least one in BRANCHES of the host's pages;
   all others share the wildcard branch '*'.
2. Branches of a node that look alike are merged.  They do when neither the share
   of their pages that go deeper, nor the share whose verdict is known, nor the
   share of these that is blocked differs beyond Hoeffding's bound.
3. Purity is the share of blocked pages in a branch.  It is smoothed towards the
   purity of the node above, up to that of all pages, and pages of unknown verdict
   count a little in favour.  URLs in a branch of at least MAX_PURITY are blocked,
   unless none of its own pages is known to be bad.

Everything works on counts per distinct masked path.  Nodes with a large share of
the pages, of which there can only be few, are joined by broadcast, so a host that
owns a third of all pages does not burden one task.

Null URLs, and those without '://', have an empty host and path, and count as
pages of that host.  Segments below DEPTH are not told apart.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseframe.llm.quality import with_value
from pulseframe.storage import new_run_dir, write_and_reload

ALLOW, BLOCK = "allow", "block"

DEPTH = 4
BRANCHES = 100
# Chance of keeping two branches apart that are alike, and the largest difference of shares in any case.
SIGNIFICANCE = 0.05
MAX_DIFFERENCE = 0.25
# Pages that the purity of the node above counts for, and what a page of unknown verdict counts for.
PRIOR_PAGES = 2.0
UNKNOWN_WEIGHT = 0.05
MAX_PURITY = 0.6
# A node with one in this many pages is broadcast, so at most this many are.
FREQUENT = 1_000

VARIABLE = r"[0-9a-fA-F-]{16,}|[0-9]+"
# Pages, those of known verdict, and the blocked ones among these.
COUNTS = ("pages", "known", "blocked")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """Verdict for a host with its subdomains, below a path that starts with '/'."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        own = (host == self.host) | host.endswith("." + self.host)
        return own & path.startswith(self.path)


def url_host(url: Column) -> Column:
    """Host of a URL, as written but for A-Z in lower case; empty without '://'."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """Path of a URL without query and fragment; empty without '://'."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def path_segments(path: Column) -> Column:
    """The first DEPTH segments of a path, masked; a slash at the end adds none."""
    masked = F.regexp_replace(path, VARIABLE, "#")
    return F.slice(F.filter(F.split(masked, "/"), lambda s: s != ""), 1, DEPTH)


def matching_rule(host: Column, path: Column, rules: list[UrlRule], field: str) -> Column:
    """The name or verdict of the longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        found = F.when(rule.fits(host, path), getattr(rule, field)).otherwise(found)
    return found


def _alike(a: Column, b: Column) -> Column:
    """Whether two branches differ in no share by more than chance explains."""
    factor = math.sqrt(0.5 * math.log(2 / SIGNIFICANCE))

    def close(part: str, whole: str) -> Column:
        bound = factor * (1 / F.sqrt(a[whole]) + 1 / F.sqrt(b[whole]))
        difference = F.abs(a[part] / F.greatest(a[whole], F.lit(1)) - b[part] / F.greatest(b[whole], F.lit(1)))
        return (a[whole] == 0) | (b[whole] == 0) | (difference <= F.least(F.coalesce(bound, F.lit(1.0)), F.lit(MAX_DIFFERENCE)))

    return close("deeper", "pages") & close("known", "pages") & close("blocked", "known")


def _merged(branches: Column) -> Column:
    """Branches (most pages first), each with the name and the counts of all that it is merged with."""
    named = F.transform(branches, lambda b: F.struct(
        b["segment"].alias("segment"), F.filter(branches, lambda other: _alike(b, other))[0]["segment"].alias("name"),
        *[b[c].alias(c) for c in COUNTS]))

    def total(all_of_them: Column, name: Column, count: str) -> Column:
        return F.aggregate(all_of_them, F.lit(0).cast("long"), lambda n, b: n + F.when(b["name"] == name, b[count]).otherwise(0))

    return with_value(named, lambda bs: F.transform(bs, lambda b: F.struct(
        b["segment"].alias("segment"), b["name"].alias("name"), *[total(bs, b["name"], c).alias(c) for c in COUNTS])))


def _join(rows: DataFrame, table: DataFrame, keys: list[str], pages: int) -> DataFrame:
    """Left join with a table that has a row per key and its pages as `_pages`; frequent keys are broadcast."""
    frequent = F.col("_pages") * FREQUENT >= pages
    few = F.broadcast(table.where(frequent))
    others = rows.join(few.select(*keys), keys, "left_anti").join(table.where(~frequent), keys, "left")
    return rows.join(few, keys).unionByName(others).drop("_pages")


def _purity(node: str, above: Column) -> Column:
    """Smoothed share of blocked pages in a node."""
    pages, known, blocked = (F.col(f"{node}.{c}") for c in COUNTS)
    return (blocked + PRIOR_PAGES * above) / (known + UNKNOWN_WEIGHT * (pages - known) + PRIOR_PAGES)


def path_templates(pages: DataFrame) -> DataFrame:
    """The template of every masked path: host, segments, _pages, template, purity.

    `pages` has host, segments and blocked (null if unknown).
    """
    spark = pages.sparkSession
    counts = [F.count("*").alias("pages"), F.count("blocked").alias("known"), F.count_if("blocked").alias("blocked")]
    paths = write_and_reload(pages.groupBy("host", "segments").agg(*counts), new_run_dir(spark, "url-paths"))
    sums = [F.sum(c).alias(c) for c in COUNTS]
    every = paths.agg(*sums, F.max(F.size("segments")).alias("depth")).collect()[0]
    if not every["pages"]:
        return paths.select("host", "segments", F.col("pages").alias("_pages"), F.lit("").alias("template"), F.lit(0.0).alias("purity"))
    overall = every["blocked"] / (every["known"] + UNKNOWN_WEIGHT * (every["pages"] - every["known"]) + PRIOR_PAGES)
    # Each path walks down the tree: `node` holds the counts of the node that it has reached.
    hosts = (paths.groupBy("host").agg(*sums)
             .select("host", F.col("pages").alias("_pages"), F.struct(*COUNTS).alias("node")))
    walk = (_join(paths, hosts, ["host"], every["pages"])
            .withColumns({"host_pages": F.col("node.pages"), "template": F.lit(""), "purity": _purity("node", F.lit(overall))}))
    for level in range(every["depth"]):
        walk = write_and_reload(walk, new_run_dir(spark, "url-tree")).withColumn("segment", F.coalesce(F.get("segments", F.lit(level)), F.lit("")))
        deeper = F.sum(F.when(F.size("segments") > level + 1, F.col("pages")).otherwise(0)).alias("deeper")
        own = (walk.groupBy("host", "template", "segment")
               .agg(*sums, deeper, F.first("host_pages").alias("host_pages"), F.first("node.pages").alias("_pages"))
               .where(F.col("pages") * BRANCHES >= F.col("host_pages")))
        branch = F.struct(-F.col("pages"), "segment", "pages", "known", "blocked", "deeper")
        nodes = (own.groupBy("host", "template")
                 .agg(F.first("_pages").alias("_pages"), F.sort_array(F.collect_list(branch)).alias("b"), *sums)
                 .select("host", "template", "_pages", F.struct(*COUNTS).alias("apart"), _merged(F.col("b")).alias("branches")))
        walk = _join(walk, nodes, ["host", "template"], every["pages"])
        rest = F.struct(F.lit("").alias("segment"), F.lit("*").alias("name"), *[
            (F.col(f"node.{c}") - F.coalesce(f"apart.{c}", F.lit(0))).alias(c) for c in COUNTS])
        taken = F.coalesce(F.get(F.filter("branches", lambda b: b["segment"] == F.col("segment")), F.lit(0)), rest)
        walk = (walk.withColumn("taken", taken)
                .withColumn("purity", _purity("taken", F.col("purity")))
                .withColumn("template", F.concat_ws("/", "template", "taken.name"))
                .withColumn("node", F.struct("taken.pages", "taken.known", "taken.blocked"))
                .drop("taken", "apart", "branches", "segment"))
    purity = F.when(F.col("node.blocked") > 0, F.col("purity")).otherwise(0.0)
    found = walk.select("host", "segments", F.col("pages").alias("_pages"), F.rtrim("template", F.lit("/")).alias("template"),
                        purity.alias("purity"))
    return write_and_reload(found, new_run_dir(spark, "url-templates"))


def judge_urls(pages: DataFrame, rules: list[UrlRule], known: Column | None = None, url: str = "url") -> DataFrame:
    """The pages with host, path, rule, verdict, template and purity; input columns of these names are replaced.

    `known` tells which pages are known to be blocked (true) or fine (false); null
    means unknown.  By default that is what the rules say.  The verdict is that of
    the longest fitting rule, else that of the page's template.
    """
    host, path = url_host(F.col(url)), url_path(F.col(url))
    said = matching_rule(F.col("_host"), F.col("_path"), rules, "verdict")
    judged = (pages.withColumns({"_host": host, "_path": path})
              .withColumns({"_rule": matching_rule(F.col("_host"), F.col("_path"), rules, "name"), "_said": said})
              .withColumn("_blocked", F.col("_said") == BLOCK if known is None else known))
    templates = path_templates(judged.select(F.col("_host").alias("host"), path_segments(F.col("_path")).alias("segments"),
                                             F.col("_blocked").alias("blocked")))
    total = templates.agg(F.sum("_pages")).collect()[0][0] or 0
    names = {"host": "_host", "segments": "_segments", "template": "_template", "purity": "_purity"}
    found = _join(judged.withColumn("_segments", path_segments(F.col("_path"))), templates.withColumnsRenamed(names),
                  ["_host", "_segments"], total)
    own = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict", "template", "purity")]
    verdict = F.coalesce("_said", F.when(F.col("_purity") >= MAX_PURITY, BLOCK).otherwise(ALLOW))
    return found.select(*own, F.col("_host").alias("host"), F.col("_path").alias("path"), F.col("_rule").alias("rule"),
                        verdict.alias("verdict"), F.col("_template").alias("template"), F.col("_purity").alias("purity"))
