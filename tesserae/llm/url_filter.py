"""URL filter: rules on hosts and paths, carried over to aliases of a page.

A page's redirect and canonical links say that two addresses show the same page.  The connected
components of those links are aliases; where no rule fits an address itself, a decision about one
of its aliases holds for it too, and an explicit allow rule wins over a block rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tesserae.llm.components import connected_components
from tesserae.llm.tables import cut_lineage

Rule = tuple[str, str, str]


def host(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """``{rule, verdict}`` of the longest rule that fits, or null.

    A rule ``(verdict, host, path)`` fits its host and all its subdomains where the address's path
    starts with the rule's.  Of two equally long rules an allow rule wins.
    """
    picked = F.lit(None)
    for verdict, name, start in sorted(rules, key=lambda r: (len(r[1] + r[2]), r[0] == "allow")):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        rule = F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))
        picked = F.when(fits, rule).otherwise(picked)
    return picked


def _absolute(link: Column, base: Column) -> Column:
    """A link as an address: absolute, without scheme, or from the root of the page's host."""
    scheme = F.regexp_extract(base, r"(?s)^(.*?:)//", 1)
    root = F.regexp_extract(base, r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.regexp_extract(base, r"(?s)^(.*?://[^?#]*/)", 1)
    folder = F.when(folder == F.concat(scheme, F.lit("//")), F.concat(root, F.lit("/"))).otherwise(folder)
    return (F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), link)
            .when(link.startswith("//"), F.concat(scheme, link))
            .when(link.startswith("/"), F.concat(root, link)).otherwise(F.concat(folder, link)))


def address(url: Column) -> Column:
    """An address as a key for aliases: without fragment, scheme, closing slash and tracking parameters."""
    plain = F.regexp_replace(url, r"(?s)#.*$", "")
    plain = F.regexp_replace(plain, r"(?<=[?&])(utm_[a-z]+|fbclid|gclid|ref)=[^&]*&?", "")
    query = F.regexp_replace(F.regexp_extract(plain, r"(?s)(\?.*)$", 1), r"[?&]$", "")
    return F.concat(host(url), F.regexp_replace(path(url), "/$", ""), query)


def alias_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``(a, b)``: whole addresses that a page's canonical link or immediate redirect calls the same.

    Links in comments and scripts do not count.
    """
    shown = F.regexp_replace(html, r"(?is)<!--.*?(?:-->|\z)|<(script|style|template|noscript)\b.*?(?:</\1\s*>|\z)", "")
    tag = F.regexp_extract_all(shown, F.lit(r"(?is)(<(?:link|meta)\b[^>]*>)"), F.lit(1))
    tags = pages.where(F.col(url).contains("://") & F.lower(html).rlike("canonical|http-equiv")).select(
        F.col(url).alias("url"), F.explode(tag).alias("tag"))
    canonical = F.when(F.col("tag").rlike(r"""(?i)\brel\s*=\s*["']?canonical\b"""),
                       F.regexp_extract("tag", r"""(?i)\bhref\s*=\s*["']?([^"'\s>]+)""", 1))
    moved = F.when(F.col("tag").rlike(r"""(?i)\bhttp-equiv\s*=\s*["']?refresh\b"""),
                   F.regexp_extract("tag", r"""(?i)\burl\s*=\s*["']?([^"'\s>]+)""", 1))
    to = F.regexp_replace(F.coalesce(canonical, moved), r"&(?i:amp|#0*38|#x0*26);", "&")
    links = tags.select("url", to.alias("to")).where("to <> ''")
    return links.select(F.col("url").alias("a"), _absolute(F.col("to"), F.col("url")).alias("b"))


def judge(pages: DataFrame, rules: list[Rule], redirects: DataFrame | None = None, key: str = "page_id",
          url: str = "url", html: str = "html") -> DataFrame:
    """``(key, host, path, rule, verdict)`` per page.

    ``redirects`` may add observed redirects as ``(from_url, to_url)``.  A page's own rule decides;
    else any allowed alias allows it, any blocked alias blocks it, and without either it is
    allowed.  Aliases count whether or not they are pages themselves, and rules see their whole
    address.  Null addresses and those without ``://`` have an empty host and path and no aliases;
    repeated rows are judged alike.
    """
    links = alias_links(pages, url, html)
    if redirects is not None:
        links = links.unionByName(redirects.select(F.col("from_url").alias("a"), F.col("to_url").alias("b")))
    links = cut_lineage(links.where("a <> b"))
    keys = links.select(address(F.col("a")).alias("a"), address(F.col("b")).alias("b"))
    alias = cut_lineage(connected_components(keys.where("a <> '' and b <> ''")))
    # the key of an alias lacks its closing slash, which rules may ask for
    ends = links.select(F.explode(F.array("a", "b")).alias("url"))
    fits = matching_rule(host(F.col("url")), path(F.col("url")), rules)["verdict"]
    ends = ends.select(address(F.col("url")).alias("node"), fits.alias("verdict")).distinct()
    ruled = alias.join(ends, "node")
    decided = ruled.groupBy("component").agg(F.min("verdict").alias("carried"))  # "allow" sorts first
    carried = alias.join(decided, "component").where("carried is not null").select("node", "carried")

    own = pages.select(F.col(key), host(F.col(url)).alias("host"), path(F.col(url)).alias("path"),
                       address(F.col(url)).alias("node"))
    own = own.withColumn("own", matching_rule(F.col("host"), F.col("path"), rules))
    return own.join(cut_lineage(carried), "node", "left").select(
        key, "host", "path", F.col("own.rule").alias("rule"),
        F.coalesce("own.verdict", "carried", F.lit("allow")).alias("verdict"))
