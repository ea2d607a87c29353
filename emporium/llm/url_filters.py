"""Allow and block decisions for pages, passed on to their aliases.

A page answers for every address that leads to it. Redirects, canonical links
and the plain form of an address link aliases; the connected components of
those links share a block, unless a rule allows a page explicitly.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.components import connected_components

CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REDIRECT = r"""(?is)<meta\b(?=[^>]*http-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return _lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def plain_address(url: Column) -> Column:
    """The address without scheme, leading ``www.`` and fragment, under which its variants meet."""
    rest = F.regexp_replace(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1), r"^$", "/")
    return F.concat(F.regexp_replace(host_of(url), r"^www\.", ""), rest)


def resolved(target: Column, page: Column) -> Column:
    """The whole address that a link on ``page`` leads to; null if it leads to no host, as ``mailto:`` does."""
    origin = F.regexp_extract(page, r"(?s)^(.*?://[^/?#]*)", 1)
    path = F.regexp_replace(path_of(page), r"^$", "/")
    query = F.regexp_extract(page, r"(?s)^[^?#]*(\?[^#]*)", 1)
    own_path = F.regexp_extract(target, r"(?s)^([^?#]*)", 1)
    joined = F.when(own_path.startswith("/"), own_path).otherwise(F.concat(F.regexp_replace(path, r"[^/]*$", ""), own_path))
    parts = F.split(joined, "/")
    kept = F.aggregate(
        F.slice(parts, 2, F.size(parts)),
        F.array().cast("array<string>"),
        lambda done, part: F.when(part == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0)))).when(part == ".", done).otherwise(F.concat(done, F.array(part))),
    )
    # A path that ends in a dot part names a folder.
    whole = F.concat(F.lit("/"), F.array_join(kept, "/"), F.when(joined.rlike(r"/\.\.?$") & (F.size(kept) > 0), "/").otherwise(""))
    rest = F.regexp_extract(target, r"(?s)^[^?#]*(.*)", 1)
    relative = F.when(own_path != "", F.concat(origin, whole, rest)).when(rest.startswith("?"), F.concat(origin, path, rest)).otherwise(F.concat(origin, path, query, rest))
    address = (
        F.when(target.startswith("//"), F.concat(F.lit("http:"), target))
        .when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(origin != "", relative)
    )
    return F.when(address.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]"), address)


def rule_of(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest of ``rules`` (verdict, host, path) that fits, as ``struct(rule, verdict)``; null if none does.

    A rule fits its host and all subdomains when the path starts with its own.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, own_host, own_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == own_host) | host.endswith(f".{own_host}")) & path.startswith(own_path)
        found = F.when(fits, F.struct(F.lit(own_host + own_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def alias_links(pages: DataFrame) -> DataFrame:
    """Pairs of plain addresses that lead to one page, from canonical links and redirects in ``html``."""
    targets = F.array(*(F.regexp_extract("html", pattern, 1) for pattern in (CANONICAL, REDIRECT)))
    links = pages.where("url is not null and html is not null").select("url", F.explode(F.array_distinct(targets)).alias("target"))
    links = links.where("target != ''").select("url", resolved(F.col("target"), F.col("url")).alias("target")).where("target is not null")
    return links.select(plain_address(F.col("url")).alias("a"), plain_address(F.col("target")).alias("b")).where("a != b")


def judged_pages(pages: DataFrame, rules: Sequence[tuple[str, str, str]], links: DataFrame | None = None) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row.

    A rule decides for the pages that it fits. Any other page is blocked when
    a page of its component is, unless one there is allowed by a rule, and
    allowed otherwise. ``links`` are pairs of plain addresses; by default those
    found in the pages. A null url, or one without ``://``, has an empty host
    and path, no rule and no aliases.
    """
    url = F.col("url")
    rows = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"), F.when(url.contains("://"), plain_address(url)).alias("address"))
    rows = rows.withColumn("fits", rule_of(F.col("host"), F.col("path"), rules))
    groups = connected_components(alias_links(pages) if links is None else links).withColumnRenamed("node", "address")

    # One row per address, so that a hot group reaches the next step counted.
    judged = rows.where("address is not null").groupBy("address").agg(
        F.bool_or(F.col("fits.verdict") == "block").alias("blocked"), F.bool_or(F.col("fits.verdict") == "allow").alias("allowed")
    )
    judged = judged.join(groups, "address", "left").withColumn("component", F.coalesce("component", "address"))
    shared = judged.groupBy("component").agg(F.bool_or("blocked").alias("blocked"), F.bool_or("allowed").alias("allowed"))
    blocked = shared.where("blocked and not coalesce(allowed, false)").select("component")
    aliases = judged.select("address", "component").join(blocked, "component").select("address", F.lit("block").alias("passed_on"))
    return rows.join(aliases, "address", "left").select("page_id", "host", "path", F.col("fits.rule").alias("rule"), F.coalesce("fits.verdict", "passed_on", F.lit("allow")).alias("verdict"))
