"""Allow and block rules for URLs, carried over to the addresses that lead to the same page."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnstate.llm.columns import let
from vulnstate.llm.staging import stage
from vulnstate.operators.components import connected_components

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host and all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[UrlRule] = RULES) -> Column:
    """``struct(rule, verdict)`` of the longest rule that fits, NULL if none does."""
    best = F.lit(None).cast("struct<rule string, verdict string>")
    for rule in sorted(rules, key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        best = F.when(fits, F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(best)
    return best


def address(url: Column) -> Column:
    """One form for URLs that a server answers alike.

    The scheme, the fragment, a default port, campaign parameters (``utm_...``) and a slash
    at the end go, and the host is lower-cased. Text without ``://`` has no address (NULL).
    """
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.array_join(F.filter(F.split(query, "&"), lambda p: ~p.startswith("utm_") & (p != "")), "&")
    path = F.regexp_replace(path_of(url), r"/+$", "")
    tail = F.when(kept == "", F.lit("")).otherwise(F.concat(F.lit("?"), kept))
    return F.when(url.contains("://"), F.concat(F.regexp_replace(host_of(url), r":(80|443)$", ""), path, tail))


def declared_targets(html: Column) -> Column:
    """Where a page says that it really lives: canonical links and immediate redirects, as written."""

    def of(tags: Column, value: str) -> Column:
        found = F.transform(tags, lambda tag: F.regexp_extract(tag, value, 1))
        return F.filter(F.transform(found, lambda t: F.replace(F.btrim(t, F.lit(" \t\n\r\"'")), F.lit("&amp;"), F.lit("&"))), lambda t: t != "")

    def read(shown: Column) -> Column:
        links = F.regexp_extract_all(shown, F.lit(r"""(?i)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>"""), F.lit(0))
        redirects = F.regexp_extract_all(shown, F.lit(r"""(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>"""), F.lit(0))
        return F.concat(
            of(links, r"""(?i)\bhref\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)"""),
            of(redirects, r"""(?i)\burl\s*=\s*('[^']*'|[^"'>]+)"""),
        )

    none = F.array().cast("array<string>")
    hidden = r"(?is)<!--.*?-->|<script\b.*?</script>"
    return F.when(html.rlike(r"(?i)canonical|refresh"), let(F.regexp_replace(html, hidden, ""), read)).otherwise(none)


def resolved(target: Column, url: Column) -> Column:
    """An absolute URL for a link target on the page at ``url``."""
    scheme = F.regexp_extract(url, r"^(.*?://)", 1)
    root = F.concat(scheme, host_of(url))
    folder = F.regexp_replace(path_of(url), r"[^/]*$", "")
    return (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
        .when(target.startswith("//"), F.concat(F.regexp_replace(scheme, "//$", ""), target))
        .when(target.startswith("/"), F.concat(root, target))
        .otherwise(F.concat(root, F.when(folder == "", F.lit("/")).otherwise(folder), target))
    )


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule] = RULES, redirects: DataFrame | None = None) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every page.

    The longest fitting rule decides, so an explicit allow always holds for the URLs it
    names. Pages that no rule fits are blocked if any address that leads to the same page is
    blocked, and allowed otherwise. Addresses are joined by the pages' canonical links and
    redirects, and by ``redirects``, a table of ``(source, target)`` URLs such as a crawler
    logs, where there is one: blocked sites don't pass by way of an alias.

    Rows with a NULL url have no host and no address, and are allowed; repeated pages are
    judged alike. Decisions are gathered per address before the graph is joined, so a URL
    that many rows share costs one node.
    """
    url = F.col("url")
    verdict = matching_rule(F.col("host"), F.col("path"), rules)
    judged = pages.select("page_id", url, host_of(url).alias("host"), path_of(url).alias("path"), address(url).alias("address"))
    judged = judged.withColumn("own", verdict)
    links = pages.select(url, F.explode(declared_targets(F.col("html"))).alias("target")).select(
        address(url).alias("src"), resolved(F.col("target"), url).alias("target")
    )
    if redirects is not None:
        links = links.unionByName(redirects.select(address(F.col("source")).alias("src"), "target"))
    links = stage(links.where(F.col("src").isNotNull() & F.col("target").contains("://")), "page-links")
    groups = connected_components(links.select("src", address(F.col("target")).alias("dst"))).select(F.col("node").alias("address"), "component")
    target = F.col("target")
    of_targets = matching_rule(host_of(target), path_of(target), rules)["verdict"]
    blocked = (
        judged.select("address", F.col("own.verdict").alias("verdict"))
        .unionByName(links.select(address(target).alias("address"), of_targets.alias("verdict")))
        .where(F.col("verdict") == BLOCK)
        .select("address")
        .distinct()
    )
    reached = blocked.join(groups, "address", "left").select(F.coalesce("component", "address").alias("component")).distinct()
    inherited = groups.join(reached, "component", "left_semi").select("address").unionByName(blocked).distinct()
    marked = judged.join(inherited.withColumn("inherited", F.lit(BLOCK)), "address", "left")
    return marked.select(
        "page_id", "host", "path", F.col("own.rule").alias("rule"), F.coalesce("own.verdict", "inherited", F.lit(ALLOW)).alias("verdict")
    )
