"""Judge page addresses by rules, and elsewhere by the reputation of their host."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Endings of two labels under which domains are registered.
TWO_LABEL_SUFFIXES = ["ac.uk", "co.jp", "co.kr", "co.nz", "co.uk", "co.za", "com.au", "com.br", "com.cn", "com.mx", "gov.uk", "org.uk"]
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def address(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty if it is null or has no ``://``."""
    part = lambda n: F.coalesce(F.regexp_extract(url, ADDRESS, n), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def levels(host: Column) -> tuple[Column, Column]:
    """Registered domain and suffix of a host, without its port."""
    name = F.regexp_replace(host, r":\d*$", "")
    suffix = F.when(F.substring_index(name, ".", -2).isin(TWO_LABEL_SUFFIXES), F.substring_index(name, ".", -2))
    suffix = F.coalesce(suffix, F.substring_index(name, ".", -1))
    domain = F.when(F.substring_index(name, ".", -2).isin(TWO_LABEL_SUFFIXES), F.substring_index(name, ".", -3))
    return F.coalesce(domain, F.substring_index(name, ".", -2)), suffix


def reputations(outcomes: DataFrame, z: float = 1.645) -> tuple[DataFrame, DataFrame, DataFrame, float]:
    """Bounds of the rates of good pages by labelled outcomes (host, good 0 or 1).

    Returns tables of hosts, of registered domains and of suffixes, each with its rate,
    lower and upper bound, and the upper bound for all pages, which holds elsewhere.

    Each level is shrunk to the one above: hosts to their registered domain, domains to
    their suffix, suffixes to all pages.  Without outcomes there is no evidence against a
    page, and the bound for all pages is 1.  The weight of a prior is fitted to how far the
    hosts' rates spread beyond chance (moments of the beta-binomial).  The bounds lie
    ``z`` standard deviations about the posterior mean.
    """
    domain, suffix = levels(F.col("host"))
    hosts = (
        outcomes.where("host != '' and good is not null")
        .groupBy("host")
        .agg(F.count("*").alias("n"), F.sum(F.col("good").cast("double")).alias("k"))
        .select("host", domain.alias("domain"), suffix.alias("suffix"), "n", "k")
    )
    # One row: totals and the weighted spread of the hosts' rates.
    n, k, squares, kk, m = hosts.agg(F.sum("n"), F.sum("k"), F.sum(F.col("n") * F.col("n")), F.sum(F.col("k") * F.col("k") / F.col("n")), F.count("*")).first()
    mean = (k + 1) / (n + 2) if n else 0.5
    spread = (kk or 0) - (n or 0) * (k / n) ** 2 if n else 0
    within = mean * (1 - mean)
    between = (spread - (m - 1) * within) / max(n - squares / n, 1e-9) if n and m > 1 else 0
    weight = min(max(within / between - 1, 2.0), 1000.0) if between > 0 else 1000.0

    def bounds(level: DataFrame, name: str, prior: Column) -> DataFrame:
        a, b = F.col("k") + weight * prior, F.col("n") - F.col("k") + weight * (1 - prior)
        rate, deviation = a / (a + b), F.sqrt(a * b / ((a + b) * (a + b) * (a + b + 1)))
        return level.select(name, rate.alias("rate"), (rate - z * deviation).alias("lower"), (rate + z * deviation).alias("upper"))

    def totals(*names: str) -> DataFrame:
        return hosts.groupBy(*names).agg(F.sum("n").alias("n"), F.sum("k").alias("k"))

    def above(level: DataFrame, name: str) -> DataFrame:
        return level.select(name, F.col("rate").alias("prior"))

    suffixes = bounds(totals("suffix"), "suffix", F.lit(mean))
    domains = bounds(totals("domain", "suffix").join(above(suffixes, "suffix"), "suffix"), "domain", F.col("prior"))
    by_host = bounds(hosts.join(above(domains, "domain"), "domain"), "host", F.col("prior"))
    everywhere = mean + z * (within / (n + 3)) ** 0.5 if n else 1.0
    return by_host, domains, suffixes, everywhere


def judge(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str]], least_rate: float = 0.5) -> DataFrame:
    """A verdict for every page: page_id, host, path, rule, verdict, and the bound it rests on.

    ``rules`` are pairs of a verdict and a host with a path, such as ``("block", "net/")``.
    A rule fits its host and all subdomains if the page's path starts with the rule's; the
    longest wins.  Elsewhere a page is blocked if even the upper bound of its host's
    reputation is below ``least_rate``.  A host without labelled pages has the reputation of
    its registered domain, else of its suffix, else of all pages; a page without a host has
    none and is allowed.
    """
    host, path = address(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, said = F.lit(None).cast("string"), F.lit(None).cast("string")
    for verdict, text in sorted(rules, key=lambda r: len(r[1])):
        name, slash, rest = text.partition("/")
        fits = ((F.col("host") == name) | F.col("host").endswith("." + name)) & F.col("path").startswith(slash + rest)
        rule, said = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(verdict)).otherwise(said)
    domain, suffix = levels(F.col("host"))
    pages = pages.withColumns({"domain": domain, "suffix": suffix})
    *known, everywhere = reputations(outcomes)
    for name, level in zip(("host", "domain", "suffix"), known):
        pages = pages.join(level.select(name, F.col("upper").alias(f"{name}_bound")), name, "left")
    bound = F.coalesce("host_bound", "domain_bound", "suffix_bound", F.lit(everywhere))
    pages = pages.withColumn("reputation_bound", F.when(F.col("host") != "", bound))
    by_host = F.when(F.col("reputation_bound") < least_rate, "block").otherwise("allow")
    return pages.select(
        "page_id", "host", "path", rule.alias("rule"), F.coalesce(said, by_host).alias("verdict"), "reputation_bound"
    )
