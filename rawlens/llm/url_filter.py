"""Filter web pages by prefix rules and by a list of blocked addresses.

The list may hold far more addresses than can be sent to every task. A blocked
Bloom filter of bounded size goes instead. Only pages that pass it, the listed ones
and a few per cent more, enter the exact join that settles the verdict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from rawlens.llm.bloom import flag_possible

#: (host and path prefix, verdict). The longest rule that fits a page decides.
Rules = tuple[tuple[str, str], ...]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """Host in lower case; empty without ``://`` or for NULL."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """Path up to the query or fragment; empty without ``://`` or for NULL."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """One spelling for the addresses of a page.

    Scheme, ``www.``, port, closing slash, query and fragment go; an address
    without ``://`` has none (NULL).
    """
    host = F.regexp_replace(url_host(url), r"^www\.|:[0-9]*$", "")
    return F.when(F.contains(url, F.lit("://")), F.concat(host, F.regexp_replace(url_path(url), "/+$", "")))


def matching_rule(host: Column, path: Column, rules: Rules) -> Column:
    """The longest rule whose host or parent domain and path prefix fit; else NULL."""
    fits = []
    for rule, _ in sorted(rules, key=lambda r: -len(r[0])):
        domain, slash, rest = rule.partition("/")
        here = (host == domain) | F.endswith(host, F.lit("." + domain))
        fits.append(F.when(here & F.startswith(path, F.lit(slash + rest)), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def filter_urls(pages: DataFrame, listed: DataFrame, rules: Rules, url_col: str = "url",
                listed_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to ``page``.

    ``page`` holds the whole input row, whatever its columns are called. Rules
    come first; pages without one are blocked if their canonical address is
    listed. Repeated and NULL list entries change nothing, and an empty list
    blocks nothing. Every input row comes back once.
    """
    url = F.col(url_col)
    judged = (pages.select(F.struct("*").alias("page"), url_host(url).alias("host"), url_path(url).alias("path"),
                           canonical_url(url).alias("address"))
              .withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules)))
    blocked = listed.select(canonical_url(F.col(listed_col)).alias("address")).where("address IS NOT NULL").distinct()
    tested = (flag_possible(judged, "address", blocked)
              .withColumn("possible", F.col("possible") & F.col("rule").isNull()))
    hits = blocked.withColumn("hit", F.lit(True)).withColumnRenamed("address", "found")
    clear = tested.where(~F.col("possible")).withColumn("hit", F.lit(False))
    certain = (tested.where("possible").join(hits, F.col("address") == F.col("found"), "left")
               .withColumn("hit", F.coalesce("hit", F.lit(False))).drop("found"))
    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules:
        by_rule = F.when(F.col("rule") == rule, verdict).otherwise(by_rule)
    by_list = F.when(F.col("hit"), "block").otherwise("allow")
    return clear.unionByName(certain).select("page", "host", "path", "rule", F.coalesce(by_rule, by_list).alias("verdict"))
