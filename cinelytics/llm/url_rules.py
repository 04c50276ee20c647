"""Allow and block decisions for web pages that follow redirects and canonical links.

A rule names a host and the start of a path; it fits the host and its
subdomains, and the longest fitting rule decides.  Pages without a fitting rule
take part in redirect equivalence: a page, the page its canonical link names
and the page it redirects to are one resource under several addresses, over any
chain of such links.  A block of one address blocks all its aliases, except
those that a rule explicitly allows.

Addresses are compared without scheme, fragment, tracking parameters, a
``www.`` or ``m.`` before a host of two or more names and a slash at the end, since sites redirect
between these forms without a link in the page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelytics.llm.components import components
from cinelytics.llm.scratch import stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_TRACKING = r"(?i)(?<=[?&])(?:utm_[a-z]+|gclid|fbclid|ref)=[^&]*&?"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, A-Z lower-cased, and path of an address; both empty for null or without ``://``."""
    url = F.coalesce(url, F.lit(""))
    return (F.translate(F.regexp_extract(url, _ADDRESS, 1), _UPPER, _LOWER), F.regexp_extract(url, _ADDRESS, 2))


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule (host, path, verdict) that fits, as a struct of ``rule`` and ``verdict``.

    Of two verdicts for the same host and path, allow wins.  Null when none fits.
    """
    found = [F.when(F.startswith(path, F.lit(p)) & ((host == h) | F.endswith(host, F.lit(f".{h}"))),
                    F.struct(F.lit(len(h + p)).alias("size"), F.lit(v == "allow").alias("allowed"),
                             F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
             for h, p, v in rules]
    return F.array_max(F.array(*found)) if found else F.lit(None).cast("struct<rule:string,verdict:string>")


def _resource(url: Column) -> Column:
    """The form in which addresses are compared; null without ``://``."""
    host, path = host_and_path(url)
    query = F.regexp_replace(F.regexp_extract(url, r"^[^#?]*(\?[^#]*)", 1), _TRACKING, "")
    return F.when(host != "", F.concat(F.regexp_replace(host, r"^(?:www|m)\.(?=[^.]+\.)", ""), F.regexp_replace(path, "/+$", ""),
                                       F.regexp_replace(query, "[?&]$", "")))


def _link_targets(url: Column, html: Column) -> Column:
    """Absolute addresses of the page's canonical links and its refresh redirects."""
    tags = F.regexp_extract_all(F.coalesce(html, F.lit("")), F.lit(r"(?i)<(?:link|meta)\b[^<>]*>"), F.lit(0))
    href = r"""(?i)\bhref\s*=\s*["']?\s*([^"'\s>]+)"""
    goes_to = r"""(?i)\bcontent\s*=\s*["']?[^"'>]*?url\s*=\s*["']?\s*([^"'\s>]+)"""
    named = F.transform(tags, lambda t: F.when(t.rlike(r"""(?i)\brel\s*=\s*["']?canonical\b"""), F.regexp_extract(t, href, 1))
                        .when(t.rlike(r"""(?i)\bhttp-equiv\s*=\s*["']?refresh\b"""), F.regexp_extract(t, goes_to, 1)))
    site = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*", 0)
    folder = F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*(?:/[^?#]*/|/)?)", 1)

    def absolute(target: Column) -> Column:
        target = F.replace(target, F.lit("&amp;"), F.lit("&"))
        return (F.when(target.rlike(r"(?i)^https?://"), target)
                .when(target.startswith("//"), F.concat(F.lit("http:"), target))
                .when(target.startswith("/"), F.concat(site, target))
                .when(~target.rlike(r"^(?:$|#|[A-Za-z][A-Za-z0-9+.-]*:)"),
                      F.concat(F.regexp_replace(folder, "/?$", "/"), target)))

    return F.filter(F.transform(named, absolute), lambda t: t.isNotNull())


def judge(pages: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """The verdict on every page.

    ``rules`` are (host, path, ``allow`` or ``block``).  Returns one row per row
    of ``pages``: ``page_id, host, path, rule, verdict``.  ``rule`` is the longest
    fitting rule or null.  A page without one is blocked when an alias is
    blocked, else allowed.  A null url has no host, no rule and no aliases; a
    null html has no links.
    """
    host, path = host_and_path(F.col("url"))
    read = pages.select("page_id", host.alias("host"), path.alias("path"), _resource(F.col("url")).alias("resource"),
                        _link_targets(F.col("url"), F.col("html")).alias("targets"))
    own = stored(read.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules))
                 .select("page_id", "host", "path", "resource", "targets",
                         F.col("found.rule").alias("rule"), F.col("found.verdict").alias("verdict")), "judged-pages")

    targets = own.select("resource", F.explode("targets").alias("target"))
    links = targets.select(F.col("resource").alias("a"), _resource(F.col("target")).alias("b"))
    groups = components(links).toDF("resource", "root")
    # Link targets are judged too: a page can name a blocked address that was never fetched.
    target_host, target_path = host_and_path(F.col("target"))
    blocked = (own.filter("verdict = 'block'").select("resource")
               .union(targets.filter(longest_rule(target_host, target_path, rules)["verdict"] == "block")
                      .select(_resource(F.col("target")))).distinct()
               .join(groups, "resource", "left").select(F.coalesce("root", "resource").alias("root")).distinct()
               .withColumn("spread", F.lit("block")))
    return (own.join(groups, "resource", "left").withColumn("root", F.coalesce("root", "resource"))
            .join(blocked, "root", "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce("verdict", "spread", F.lit("allow")).alias("verdict")))
