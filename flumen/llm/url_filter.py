"""Host and path rules for urls, and the decisions that aliases inherit.

Pages name other addresses of the same content: the canonical link in their
head, and redirects. All addresses connected that way are aliases. A page with
no rule of its own shares its aliases' fate: allowed if a rule allows one of
them, else blocked if a rule blocks one, else allowed.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flumen.llm.common import read_table
from flumen.llm.components import connected_components


@dataclass(frozen=True)
class Rule:
    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)

_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, query or fragment, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, _ADDRESS, 1), string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """Struct of name and verdict of the longest rule for a host, its parent domains and the path; else null."""
    fits = [
        F.when(((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path), F.struct(F.lit(r.name).alias("name"), F.lit(r.verdict).alias("verdict")))
        for r in sorted(rules, key=lambda r: -len(r.name))
    ]
    return F.coalesce(*fits)


def _address(url: Column) -> Column:
    """An url without what doesn't change the page it leads to: scheme, letter case of the host, fragment."""
    return F.concat(url_host(url), F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1))


def _without_dots(path: Column) -> Column:
    """A path that begins with a slash, with ``.`` and ``..`` followed."""
    parts = F.split(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), "/")
    parts = F.aggregate(
        F.slice(parts, 2, F.size(parts)),
        F.array().cast("array<string>"),
        lambda kept, part: F.when(part == ".", kept).when(part == "..", F.slice(kept, 1, F.greatest(F.size(kept) - 1, F.lit(0)))).otherwise(F.concat(kept, F.array(part))),
    )
    return F.concat(F.lit("/"), F.array_join(parts, "/"))


def _absolute(link: Column, page: Column) -> Column:
    """A link as an absolute url; null if it is missing, leads to the page itself or to no page."""
    link = F.replace(link, F.lit("&amp;"), F.lit("&"))
    site = F.regexp_extract(page, r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.regexp_extract(url_path(page), r"(?s)^(.*/)", 1)
    path, rest = (F.regexp_extract(link, r"(?s)^([^?#]*)(.*)$", i) for i in (1, 2))
    return (
        F.when(link.isNull() | (link == "") | link.startswith("#"), None)
        .when(link.rlike("^[^/?#]*://"), link)
        .when(link.startswith("//"), F.concat(F.lit("http:"), link))
        .when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), None)
        .when(link.startswith("?"), F.concat(site, url_path(page), link))
        .when(link.startswith("/"), F.concat(site, _without_dots(path), rest))
        .otherwise(F.concat(site, _without_dots(F.concat(F.when(folder == "", "/").otherwise(folder), path)), rest))
    )


def alias_links(pages: DataFrame) -> DataFrame:
    """Canonical links and redirects found in ``pages`` (url, html), as urls source and target."""
    links = F.array(*(F.regexp_extract("html", p, 1) for p in (_CANONICAL, _REFRESH)))
    found = pages.where("url like '%://%'").select(F.col("url").alias("source"), F.explode(links).alias("link"))
    return found.select("source", _absolute(F.col("link"), F.col("source")).alias("target")).where("target is not null")


def judge_urls(pages: DataFrame, links: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """A verdict for every row of ``pages`` (page_id, url; other columns are ignored).

    ``links`` has urls source and target. Returns page_id, host, path, rule (the
    name of the url's own rule, or null), verdict, and inherited, whether it
    comes from aliases. Null urls and those without ``://`` have no host, no
    path and no rule, and are allowed. Repeated pages are judged alike.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    judged = pages.select("page_id", "url", host.alias("host"), path.alias("path")).withColumn("own", matching_rule(F.col("host"), F.col("path"), rules))
    judged = judged.withColumn("node", F.when(F.col("host") != "", F.xxhash64(_address(F.col("url")))))
    ends = links.select(F.explode(F.array("source", "target")).alias("url")).select(F.xxhash64(_address(F.col("url"))).alias("node"), matching_rule(url_host(F.col("url")), url_path(F.col("url")), rules)["verdict"].alias("verdict"))
    groups = connected_components(links.select(F.xxhash64(_address(F.col("source"))).alias("a"), F.xxhash64(_address(F.col("target"))).alias("b")), "a", "b")
    decided = ends.where("verdict is not null").distinct().join(groups, "node").groupBy("component").agg(F.min("verdict").alias("inherited"))  # allow sorts before block
    aliases = groups.join(decided, "component").select("node", "inherited")
    judged = judged.join(aliases, "node", "left")
    own = F.col("own.verdict")
    return judged.select(
        "page_id", "host", "path", F.col("own.name").alias("rule"), F.coalesce(own, "inherited", F.lit("allow")).alias("verdict"),
        (own.isNull() & F.col("inherited").isNotNull()).alias("inherited"),
    )


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judges the urls of all stored pages."""
    pages = read_table(spark, base_dir, "pages")
    return judge_urls(pages, alias_links(pages))
