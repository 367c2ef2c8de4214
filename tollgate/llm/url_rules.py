"""Allow and block rules for URLs, carried over redirects and canonical links.

In Spark expressions only.  A page that a rule fits gets that rule's verdict.  Every other
page is judged by its aliases: URLs that redirect to one another, name one another as
canonical, or differ only in scheme, fragment and tracking parameters are one component.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.llm.components import connected_components

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
TRACKING = r"(?<=[?&])(?:utm_[^&]*|ref=[^&]*|fbclid=[^&]*|gclid=[^&]*)(?:&|$)"
LINKS = (r"(?is)<link\b[^>]*\brel=[\"']?canonical[\"']?[^>]*\bhref=[\"']?([^\"'\s>]+)",
         r"(?is)<link\b[^>]*\bhref=[\"']?([^\"'\s>]+)[\"']?[^>]*\brel=[\"']?canonical\b",
         r"(?is)<meta\b[^>]*\bhttp-equiv=[\"']?refresh\b[^>]*\burl=[\"']?([^\"'\s>]+)")


def host(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, URL, 1), F.lit("")), UPPER, LOWER)


def path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def canonical(url: Column) -> Column:
    """The URL without scheme, fragment and tracking parameters; null for what is no URL."""
    bare = F.regexp_replace(F.regexp_replace(url, r"(?s)^.*?://|#.*$", ""), TRACKING, "")
    return F.when(host(url) != "", F.regexp_replace(bare, r"[?&]$", ""))


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """(url, target) of each page's canonical links and immediate redirects to full URLs."""
    found = F.flatten(F.array(*[F.regexp_extract_all(F.col(html), F.lit(p), F.lit(1)) for p in LINKS]))
    return (pages.filter(F.col(html).rlike(r"(?i)canonical|http-equiv=[\"']?refresh"))
            .select(F.col(url).alias("url"), F.explode(found).alias("target")).filter(F.col("target").contains("://")))


def fitting_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``urls`` with rule and action of the longest rule that fits host and path, else null.

    ``urls`` has host and path; ``rules`` has host, path and action (allow or block).  Of
    rules of one length, allow wins.  Rules are looked up once for each distinct host.
    """
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)),
                        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    named = rules.select(F.col("host").alias("domain"), F.struct(
        F.length(F.concat("host", "path")).alias("length"), (F.col("action") == "allow").alias("allows"),
        F.concat("host", "path").alias("rule"), "path", "action").alias("fits"))
    by_host = (urls.select("host").distinct().filter("host != ''").select("host", F.explode(above).alias("domain"))
               .join(named, "domain").groupBy("host").agg(F.collect_list("fits").alias("fits")))
    best = F.array_max(F.filter("fits", lambda r: F.startswith(F.col("path"), r["path"])))
    return (urls.join(by_host, "host", "left").withColumn("best", best)
            .withColumn("rule", F.col("best")["rule"]).withColumn("action", F.col("best")["action"])
            .drop("fits", "best"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] | DataFrame,
               redirects: DataFrame | None = None) -> DataFrame:
    """One row per page: page_id, url, host, path, rule, verdict.

    ``pages`` has page_id, url and html, ``rules`` (action, host, path), and ``redirects``
    further (url, target) pairs, such as those of a crawl log.  A page that no rule fits is
    allowed if a rule allows one of its aliases, else blocked if a rule blocks one, else
    allowed.  Null URLs and those without ``://`` have an empty host and path and are
    allowed.  Further columns are ignored, and an empty table gives an empty result.
    """
    if not isinstance(rules, DataFrame):
        rules = pages.sparkSession.createDataFrame(list(rules), "action string, host string, path string")
    place = lambda df: df.withColumn("host", host(F.col("url"))).withColumn("path", path(F.col("url")))
    judged = fitting_rules(place(pages.select("page_id", "url")), rules)
    links = page_links(pages)
    links = links if redirects is None else links.union(redirects.select("url", "target"))
    edges = (pages.select("url", canonical(F.col("url")).alias("target")).union(links)
             .union(links.select("target", canonical(F.col("target")))))
    aliases = connected_components(edges, "url", "target")
    full = F.when(F.col("node").contains("://"), F.col("node")).otherwise(F.concat(F.lit("http://"), "node"))
    decided = (fitting_rules(place(aliases.select("root", full.alias("url"))), rules).filter("action is not null")
               .groupBy("root").agg(F.min("action").alias("passed_on")))
    passed = aliases.join(decided, "root").select(F.col("node").alias("url"), "passed_on")
    return (judged.join(passed, "url", "left").select(
        "page_id", "url", "host", "path", "rule", F.coalesce("action", "passed_on", F.lit("allow")).alias("verdict")))
