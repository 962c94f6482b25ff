"""URL block and allow rules, extended to aliases of the ruled pages.

Redirects and canonical links say that two addresses are the same page.  Connected components over
these links gather the aliases, and a page without a rule of its own takes over a block from them.
An explicit allow always comes first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealscope.llm.components import connected_components

#: A canonical link's or an instant redirect's tag, and the address in it.
_CANONICAL = r"""(?is)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>"""
_REDIRECT = r"""(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>"""
_HREF = r"""(?is)\bhref\s*=\s*["']?([^"'\s>]+)"""
_TARGET = r"""(?is)\burl\s*=\s*["']?([^"'\s>]+)"""
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between the first `://` and the next `/`, `?` or `#`, lower-cased in A-Z; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to `?` or `#`; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def address_of(url: Column) -> Column:
    """One spelling for addresses that sites serve as the same page.

    Scheme, fragment, a final slash and `.html` don't count; the query does.  Null where there is no host.
    """
    host, query = host_of(url), F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]+)", 1)
    return F.when(host != "", F.concat(host, F.regexp_replace(path_of(url), r"(/|\.html?)$", ""), query))


def resolved(link: Column, url: Column) -> Column:
    """The full address that a link on the page `url` leads to; a page's own <base> isn't looked at."""
    link = F.replace(link, F.lit("&amp;"), F.lit("&"))
    site = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*", 0)
    folder = F.when(link.startswith("/"), "").otherwise(F.regexp_extract(path_of(url), r"(?s)^.*/", 0))
    path = F.concat(folder, F.regexp_extract(link, r"(?s)^[^?#]*", 0))
    # Steps up (..) take the folder before them away; a step to the same folder (.) is nothing.
    steps = F.aggregate(F.split(path, "/"), F.array().cast("array<string>"), lambda done, step: F.when(
        step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0)))).when(step.isin("", "."), done).otherwise(
        F.concat(done, F.array(step))))
    end = F.when(path.rlike(r"(^|/)\.{0,2}$") & (F.size(steps) > 0), "/").otherwise("")
    whole = F.concat(site, F.lit("/"), F.array_join(steps, "/"), end, F.regexp_extract(link, r"(?s)[?#].*$", 0))
    return (F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link)
            .when(link.startswith("//"), F.concat(F.lit("http:"), link))
            .when(link.startswith("?"), F.concat(site, path_of(url), link))
            .when(link.startswith("#"), url).otherwise(whole))


def page_links(pages: DataFrame) -> DataFrame:
    """from_url, to_url: the canonical link and the instant redirect that each page's HTML declares."""
    html = pages["html"]
    tags = F.array(F.regexp_extract(F.regexp_extract(html, _CANONICAL, 0), _HREF, 1),
                   F.regexp_extract(F.regexp_extract(html, _REDIRECT, 0), _TARGET, 1))
    marked = F.lower(html).rlike(r"canonical|refresh")  # spares most pages the longer patterns
    found = pages.where(marked).select(pages["url"].alias("from_url"), F.explode(tags).alias("link"))
    return found.where("from_url is not null and link != ''").select("from_url", resolved(F.col("link"), F.col("from_url")).alias("to_url"))


def judged_urls(pages: DataFrame, links: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict (allow or block), aliases.

    `rules` are (verdict, host and path) such as ("block", "example.com/en/").  A rule fits its host and
    all subdomains where the page's path begins with the rule's; the longest fitting rule wins, and
    allow wins among equals.  `links` (from_url, to_url) hold redirects and canonical links.  A page
    without a rule is blocked if an alias is blocked by rule and none is allowed by rule; otherwise it is
    allowed.  `aliases` counts the other addresses in its group.  A null url, or one without `://`, has
    an empty host and path, no rule and no aliases, and is allowed.  Rules are compared one by one, so
    this suits lists of up to a few hundred.
    """
    judged = pages.select(pages["page_id"], host_of(pages["url"]).alias("host"), path_of(pages["url"]).alias("path"),
                          address_of(pages["url"]).alias("address"))
    rule = _rule(F.col("host"), F.col("path"), rules)
    judged = judged.withColumn("rule", rule["rule"]).withColumn("own", rule["verdict"])

    ends = links.select(links["from_url"].alias("f"), links["to_url"].alias("t"))
    edges = ends.select(address_of(F.col("f")).alias("a"), address_of(F.col("t")).alias("b"))
    groups = connected_components(edges).select(F.col("node").alias("address"), "component")
    # Aliases that are no pages here count by their rules too.
    targets = ends.select(F.explode(F.array("f", "t")).alias("url")).select(
        address_of(F.col("url")).alias("address"), _rule(host_of(F.col("url")), path_of(F.col("url")), rules)["verdict"].alias("own"))
    told = (targets.union(judged.select("address", "own")).where("address is not null")
            .groupBy("address").agg(F.bool_or(F.col("own") == "allow").alias("allowed"),
                                    F.bool_or(F.col("own") == "block").alias("blocked"))
            .join(groups, "address").groupBy("component").agg(
                F.coalesce(F.bool_or("blocked"), F.lit(False)).alias("blocked"),
                F.coalesce(F.bool_or("allowed"), F.lit(False)).alias("allowed"), (F.count("*") - 1).alias("aliases")))
    inherited = groups.join(told, "component").select(
        "address", "aliases", F.when(F.col("blocked") & ~F.col("allowed"), "block").alias("inherited"))
    return judged.join(inherited, "address", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("own", "inherited", F.lit("allow")).alias("verdict"),
        F.coalesce("aliases", F.lit(0)).cast("long").alias("aliases"))


def _rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as struct (rule, verdict) of nulls where none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda x: (len(x[1]), x[0] == "allow")):
        name, slash, rest = rule.partition("/")
        fits = F.concat(F.lit("."), host).endswith("." + name) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found
