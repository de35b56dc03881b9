"""URL filtering by fixed rules and by the reputation of hosts.

A host's share of bad pages is shrunk towards that of its registered domain,
and the domain's towards that of its suffix, through beta-binomial priors
whose strength is estimated from how much the members of each level differ.
A host is blocked when even the lower bound of its posterior is too high.
Everything is built-in DataFrame functions.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from otiflake.llm.shared import pin

URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
# Strength that an estimated prior may have, in pages.
LEAST_PAGES, MOST_PAGES = 2.0, 1000.0


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://`` or for null."""
    host = F.translate(F.regexp_extract(url, URL, 1), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest of the (verdict, host, path) rules that fits, as a struct ``rule, verdict``, or null.

    A rule covers its host with all subdomains, and the paths that start with its path.
    """
    fits = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        here = (host == rule_host) | host.endswith("." + rule_host)
        fits = F.when(here & path.startswith(rule_path), F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fits)
    return fits


def junk_page(html: Column, max_symbols: float = 0.02, min_chars: int = 200) -> Column:
    """A page's outcome from its own content: too little visible text, or too many symbols in it."""
    text = F.regexp_replace(F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1>", " "), r"<[^>]*>|\s+", " ")
    symbols = F.length(text) - F.length(F.translate(text, "#*$%|", ""))
    return (F.length(text) < min_chars) | (symbols > F.length(text) * max_symbols)


def with_domain(hosts: DataFrame, suffixes: DataFrame | None) -> DataFrame:
    """Add each host's ``suffix``, the longest listed one or its last label, and the registered ``domain`` one label longer."""
    last = lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n)
    labels = F.lit(1)
    if suffixes is not None:
        listed = suffixes.select(F.col("suffix").alias("ending")).distinct()
        longest = listed.agg(F.max(F.size(F.split("ending", r"\.")))).first()[0] or 1
        endings = F.transform(F.sequence(F.lit(1), F.lit(longest)), lambda n: F.struct(n.alias("labels"), last(n).alias("ending")))
        found = hosts.select("host", F.inline(endings)).join(listed, "ending").groupBy("host").agg(F.max("labels").alias("labels"))
        hosts, labels = hosts.join(found, "host", "left"), F.coalesce("labels", F.lit(1))
    return hosts.withColumns({"domain": last(labels + 1), "suffix": last(labels)}).drop("labels")


def _priors(members: DataFrame, *level: str) -> DataFrame:
    """Mean and strength of the beta prior for the members of each ``level``, from their ``n`` and ``bad``."""
    found = members.groupBy(*level).agg(
        F.sum("n").alias("n"), F.sum("bad").alias("bad"), F.count(F.when(F.col("n") > 0, 1)).alias("members"), F.sum(F.col("bad") * F.col("bad") / F.nullif("n", F.lit(0))).alias("squares")
    )
    mean = (F.col("bad") + 0.5) / (F.col("n") + 1)
    noise = mean * (1 - mean)
    # Variance between members beyond what their page counts explain; unknown where no page has an outcome.
    n = F.nullif("n", F.lit(0))
    between = F.coalesce(F.col("squares") / n - (F.col("bad") / n) ** 2, F.lit(0.0)) - noise * F.coalesce(F.col("members") / n, F.lit(1.0))
    strength = F.least(F.greatest(noise / F.greatest(between, F.lit(1e-6)) - 1, F.lit(LEAST_PAGES)), F.lit(MOST_PAGES))
    return found.select(*level, "n", "bad", mean.alias("mean"), strength.alias("strength"))


def host_reputation(pages: DataFrame, suffixes: DataFrame | None = None, z: float = 2.0) -> DataFrame:
    """Posterior of the share of bad pages of each ``host``: ``mean`` and ``lower`` bound.

    ``pages`` has ``host`` and the outcome ``bad`` (null where unknown).
    ``suffixes`` lists, as ``suffix``, those under which anyone can register a
    domain and that have several labels, like ``co.uk``; the last label of
    every host is one anyway.
    ``z`` is the number of standard deviations of the bound.
    """
    hosts = pages.groupBy("host").agg(F.count("bad").alias("n"), F.coalesce(F.sum(F.col("bad").cast("long")), F.lit(0)).alias("bad"))
    hosts = with_domain(pin(hosts, "url-hosts"), suffixes)
    domains = _priors(hosts, "domain", "suffix")
    suffixes = _priors(domains.select("suffix", "n", "bad"), "suffix").select("suffix", F.col("mean").alias("top"), F.col("strength").alias("pull"))
    shrunk = (F.col("top") * F.col("pull") + F.col("bad")) / (F.col("pull") + F.col("n"))
    domains = domains.join(suffixes, "suffix").select("domain", shrunk.alias("prior"), "strength")
    weight = F.col("strength") + F.col("n")
    mean = (F.col("prior") * F.col("strength") + F.col("bad")) / weight
    spread = F.sqrt(mean * (1 - mean) / (weight + 1))
    return pin(hosts.join(domains, "domain").select("host", mean.alias("mean"), (mean - z * spread).alias("lower")), "url-reputation")


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], bad: Column, max_bad: float = 0.25, suffixes: DataFrame | None = None) -> DataFrame:
    """Judge every row of ``pages``: ``host``, ``path``, the ``rule`` that fits, and ``verdict``.

    ``bad`` is the known outcome of a page, null where there is none.  Without
    a rule, a page is blocked if the lower bound of its host's share of bad
    pages exceeds ``max_bad``; ``suffixes`` is as in :func:`host_reputation`.  URLs
    that are null or have no host are judged together, as one host.  Repeated rows are all returned; columns that clash
    with the results are replaced.
    """
    results = ["host", "path", "rule", "verdict"]
    host, path = url_parts(F.col("url"))
    reputation = host_reputation(pages.select(host.alias("host"), bad.alias("bad")), suffixes)
    kept = [F.col(c).alias(f"in_{c}") for c in pages.columns if c not in results]
    judged = pages.select(*kept, host.alias("host"), path.alias("path")).withColumn("fits", longest_rule(F.col("host"), F.col("path"), rules))
    verdict = F.coalesce("fits.verdict", F.when(F.col("lower") > max_bad, "block").otherwise("allow"))
    back = [F.col(f"in_{c}").alias(c) for c in pages.columns if c not in results]
    return judged.join(reputation, "host", "left").select(*back, "host", "path", F.col("fits.rule").alias("rule"), verdict.alias("verdict"))
