"""Allow and block rules for URLs, carried over to their aliases.

A rule is a host and a path prefix, written together as in ``example.com/en/``.
It fits its host and all subdomains. The longest rule that fits a URL decides.
URLs that no rule fits follow their aliases: addresses joined by redirects,
canonical links and plain respellings form a component, and if a rule blocks one
of its addresses the others are blocked too, unless a rule explicitly allows one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doclayers.llm.components import connected_components
from doclayers.llm.words import fold, unused_name
from doclayers.staging import stage


def url_host(url: Column) -> Column:
    """The host, A to Z lower-cased; empty for NULL or a URL without ``://``."""
    return F.coalesce(fold(F.regexp_extract(url, r"://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, without query and fragment; empty as in ``url_host``."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def plain_address(url: Column) -> Column:
    """The URL without scheme, fragment, tracking parameters and closing slash."""
    query = F.regexp_replace(F.regexp_extract(url, r"://[^?#]*\?([^#]*)", 1), r"(^|&)(utm_[^&=]*|gclid|fbclid)=[^&]*", "")
    path = F.regexp_replace(url_path(url), r"/$", "")
    query = F.when(query != "", F.concat(F.lit("?"), F.regexp_replace(query, "^&", ""))).otherwise("")
    return F.when(url.contains("://"), F.concat(F.lit("https://"), url_host(url), path, query))


def match_rules(urls: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """``(url, rule, verdict)`` for the distinct URLs that a rule of ``(rule, verdict)`` fits.

    Hosts are looked up by suffix and paths by prefix, so each URL meets only
    rules of its own hosts that fit it. A rule listed with both verdicts allows.
    """
    parts = rules.groupBy("rule").agg(F.min("verdict").alias("verdict")).select(
        "rule",
        "verdict",
        fold(F.substring_index("rule", "/", 1)).alias("_host"),
        F.regexp_extract("rule", r"^[^/]*(.*)$", 1).alias("_start"),
    )
    lengths = parts.groupBy("_host").agg(F.collect_set(F.length("_start")).alias("_lengths"))
    labels = parts.agg(F.max(F.size(F.split("_host", r"\.")))).first()[0] or 0
    split = urls.select(F.col(url).alias("url")).distinct().select(
        "url", url_path(F.col("url")).alias("_path"), F.split(url_host(F.col("url")), r"\.").alias("_labels")
    )
    suffix = F.transform(
        F.sequence(F.lit(1), F.least(F.size("_labels"), F.lit(max(labels, 1)))),
        lambda k: F.array_join(F.slice("_labels", -k, k), "."),
    )
    return (
        split.select("url", "_path", F.explode(suffix).alias("_host"))
        .join(lengths, "_host")
        .select("url", "_path", "_host", F.explode("_lengths").alias("_n"))
        .where(F.col("_n") <= F.length("_path"))
        .select("url", "_host", F.expr("substr(_path, 1, _n)").alias("_start"))
        .join(parts, ["_host", "_start"])
        .groupBy("url")
        .agg(F.max(F.struct(F.length("rule").alias("n"), "rule", "verdict")).alias("best"))
        .select("url", "best.rule", "best.verdict")
    )


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``(from_url, to_url)``: each page's plain address, canonical link and refresh target."""
    canonical = F.regexp_extract(html, r"""(?i)<link\b([^<>]*\brel\s*=\s*["']?canonical\b[^<>]*)>""", 1)
    refresh = F.regexp_extract(html, r"""(?i)<meta\b([^<>]*\bhttp-equiv\s*=\s*["']?refresh\b[^<>]*)>""", 1)
    found = F.array(
        plain_address(F.col(url)),
        F.regexp_extract(canonical, r"""(?i)\bhref\s*=\s*["']?([^"'\s]+)""", 1),
        F.regexp_extract(refresh, r"""(?i)\burl\s*=\s*["']?([^"'\s]+)""", 1),
    )
    site = F.regexp_extract(url, r"^([^/?#]*://[^/?#]*)", 1)
    to = F.when(F.col("_to").startswith("/"), F.concat(site, "_to")).otherwise(F.col("_to"))
    return (
        pages.select(url, F.explode(found).alias("_to"))
        .select(F.col(url).alias("from_url"), to.alias("to_url"))
        .where(F.col("to_url").contains("://") & (F.col("to_url") != F.col("from_url")))
    )


def judge_urls(urls: DataFrame, rules: DataFrame, links: DataFrame, url: str = "url") -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``urls``.

    ``links`` holds aliases as ``(from_url, to_url)``; redirects from a crawl log
    can be added to those of ``page_links``. A URL without rule and without a
    judged alias is allowed, a NULL URL too. ``urls`` columns named like the
    added ones are replaced, all others stay. Rows that repeat a URL each get its verdict.
    """
    links = stage(links.select("from_url", "to_url").distinct(), "aliases")
    ends = links.select(F.col("from_url").alias("url")).unionByName(links.select(F.col("to_url").alias("url")))
    ruled = stage(match_rules(urls.select(F.col(url).alias("url")).unionByName(ends), rules), "ruled")
    groups = stage(connected_components(links, "from_url", "to_url"), "groups")
    members = groups.unionByName(groups.select(F.col("component").alias("node"), "component").distinct())
    verdicts = (
        members.join(ruled, F.col("node") == F.col("url"))
        .groupBy("component")
        .agg(F.min("verdict").alias("_group_verdict"))  # 'allow' sorts before 'block'
    )
    kept = urls.drop(*{"host", "path", "rule", "verdict"} - {url})
    own_key, own, group_key, group = (unused_name(kept, name) for name in ("_url", "_own", "_node", "_group"))
    by_rule = ruled.select(F.col("url").alias(own_key), F.struct("rule", "verdict").alias(own))
    by_alias = members.join(verdicts, "component").select(F.col("node").alias(group_key), F.col("_group_verdict").alias(group))
    return (
        kept.join(by_rule, F.col(url) == F.col(own_key), "left")
        .join(by_alias, F.col(url) == F.col(group_key), "left")
        .withColumns(
            {
                "host": url_host(F.col(url)),
                "path": url_path(F.col(url)),
                "rule": F.col(own)["rule"],
                "verdict": F.coalesce(F.col(own)["verdict"], F.col(group), F.lit("allow")),
            }
        )
        .drop(own_key, own, group_key, group)
    )
