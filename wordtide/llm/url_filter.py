"""URL rules that reach every alias of an address.

Rules allow or block a host with all its subdomains below a path; the longest
fitting rule decides. Redirects and canonical links make addresses aliases of one
another. An address without a rule takes the decision of its aliases: allowed if
a rule allows any of them, else blocked if a rule blocks one, else allowed.
"""

from __future__ import annotations

import html
from urllib.parse import urldefrag, urljoin

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from wordtide.llm.components import connected_components
from wordtide.llm.order import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
# Query parameters that name the visitor's way to a page, not the page.
_TRACKING = r"(?:(?<=[?&])(?:utm_\w+|ref|fbclid|gclid)=[^&]*(?:&|$))"


def host(url: Column) -> Column:
    """The host with A-Z lower-cased; empty without ``://``."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 1), UPPER, LOWER)


def path(url: Column) -> Column:
    """The path without query and fragment; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 2)


def canonical_address(url: Column) -> Column:
    """Where sites send the variants of an address: no scheme, www. or m., tracking, fragment, final slash or .html."""
    query = F.regexp_replace(F.regexp_extract(url, r"(?s)://[^?#]*(\?[^#]*)", 1), _TRACKING, "")
    return F.concat(F.regexp_replace(host(url), r"^(?:www|m)\.(?=.*\.)", ""),
                    F.regexp_replace(path(url), r"(?:/|\.html?)$", ""), F.regexp_replace(query, r"[?&]$", ""))


@F.pandas_udf(StringType())
def resolve(base: pd.Series, target: pd.Series) -> pd.Series:
    """The full URL that ``target``, as written in the markup of page ``base``, leads to; empty if it is no valid URL."""
    def full(page: str, link: str) -> str:
        try:
            return urldefrag(urljoin(page, html.unescape(link).strip())).url
        except ValueError:
            return ""
    return pd.Series([full(*pair) for pair in zip(base, target, strict=True)], dtype=object)


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``source``, ``target``: each page's canonical link and redirect as declared in its head, and the canonical address of all of them.

    Declared targets may be relative to their page and hold character references.
    """
    url, markup = F.col(url_col), F.coalesce(F.col(html_col), F.lit(""))
    link = F.regexp_extract(markup, r"""(?is)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>""", 0)
    refresh = F.regexp_extract(markup, r"""(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>""", 0)
    written = F.array(F.regexp_extract(link, r"""(?is)\bhref\s*=\s*["']?([^"'\s>]+)""", 1),
                      F.regexp_extract(refresh, r"""(?is)\burl\s*=\s*["']?([^"'\s>]+)""", 1))
    known = pages.where(url.contains("://"))
    declared = (known.select(url.alias("source"), F.explode(written).alias("written")).where("written != ''")
                .select("source", resolve("source", "written").alias("target")).where("target LIKE '%://%'"))
    named = known.select(url.alias("source")).unionByName(declared.select(F.col("target").alias("source")))
    return declared.unionByName(named.withColumn("target", canonical_address(F.col("source")))).where("target != ''").distinct()


def _ruled(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest fitting rule of each distinct ``host`` and ``path``."""
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, -k, k), "."))
    listed = rules.select(F.col("host").alias("rule_host"), F.coalesce("path", F.lit("")).alias("rule_path"), "verdict")
    spelled = F.concat("rule_host", "rule_path")
    return (addresses.select("host", "path").distinct().withColumn("rule_host", F.explode(suffixes))
            .join(listed, "rule_host").where(F.col("path").startswith(F.col("rule_path")))
            .groupBy("host", "path").agg(F.max(F.struct(F.length(spelled).alias("length"), F.col("verdict") == "allow",
                                                        spelled.alias("rule"), F.col("verdict"))).alias("r"))
            .select("host", "path", "r.rule", F.col("r.verdict").alias("ruled")))


def judge_urls(pages: DataFrame, rules: DataFrame, links: DataFrame, url_col: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, the deciding ``rule`` (else null) and the ``verdict``, allow or block.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block; of equally
    long rules an allowing one wins), ``links`` has ``source`` and ``target``, URLs
    or addresses that lead to the same page. A URL that is null or has no ``://``
    has an empty host and no aliases and is allowed. Columns of ``pages`` with
    the names of the new ones are replaced.
    """
    parts = pages.withColumns({"host": host(F.col(url_col)), "path": path(F.col(url_col))}).drop("rule", "verdict")
    links = stored(links.select("source", "target"), "url-links")  # used several times, and often taken from whole pages
    edges = links.select(F.xxhash64("source").alias("u"), F.xxhash64("target").alias("v"))
    groups = connected_components(edges)
    # Aliases count whether or not they are pages of the table.
    addresses = (links.select(F.explode(F.array("source", "target")).alias("url")).distinct()
                 .select(F.xxhash64("url").alias("node"), host(F.col("url")).alias("host"), path(F.col("url")).alias("path")))
    ruled = _ruled(parts.select("host", "path").unionByName(addresses.select("host", "path")), rules).checkpoint()
    decided = (addresses.join(ruled, ["host", "path"]).join(groups, "node").groupBy("component")
               .agg(F.when(F.bool_or(F.col("ruled") == "allow"), "allow").otherwise("block").alias("inherited")))
    aliases = groups.join(decided, "component").select("node", "inherited")
    return (parts.join(ruled, ["host", "path"], "left")
            .join(aliases, F.xxhash64(F.col(url_col)) == F.col("node"), "left")
            .withColumn("verdict", F.coalesce("ruled", "inherited", F.lit("allow")))
            .select(*[c for c in pages.columns if c not in ("host", "path", "rule", "verdict")],
                    "host", "path", "rule", "verdict"))
