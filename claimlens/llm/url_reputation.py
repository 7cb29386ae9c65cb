"""URL filter by host reputation.

Each host's share of bad pages is estimated from labelled page outcomes.  A
host with few pages tells little about itself, so its counts are shrunk
towards its registered domain, the domain's towards its suffix, and the
suffix's towards all pages, each through a beta-binomial prior whose strength
is estimated from the data.  A host is blocked when the lower posterior bound
of its bad share is above a limit.  Explicit rules override the estimate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.llm.storage import fresh, saved

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Public suffixes of two labels; all others are taken to have one.
SUFFIXES = ("co.uk", "org.uk", "ac.uk", "gov.uk", "com.au", "net.au", "org.au", "co.nz", "co.jp", "co.kr", "co.in",
            "co.za", "com.br", "com.cn", "com.mx", "com.tr")

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """The text between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of ``rules`` (``host/path`` strings) that covers a URL, else null.

    A rule covers its host and all subdomains, for paths that start with the
    rule's.  Of equally long rules the one with the longer host wins.  The
    rules become part of the plan, so the list should stay in the hundreds.
    """
    found = []
    for rule in sorted(rules, key=lambda r: (-len(r), r.find("/"), r)):
        name, slash, rest = rule.partition("/")
        covers = (host == name) | host.endswith("." + name)
        found.append(F.when(covers & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def registered_domain(host: Column, suffixes: Sequence[str] = SUFFIXES) -> tuple[Column, Column]:
    """A host's registered domain and its public suffix."""
    last_two = F.substring_index(host, ".", -2)
    long = last_two.isin(*suffixes)
    return (F.when(long, F.substring_index(host, ".", -3)).otherwise(last_two),
            F.when(long, last_two).otherwise(F.substring_index(host, ".", -1)))


def prior_strength(counts: DataFrame, parent: str | None, otherwise: float = 1.0) -> float:
    """How many pages of evidence the parent's share is worth for a child, by the method of moments.

    ``counts`` has a row per child with its ``pages`` and ``bad`` pages.  The
    spread of the children's shares beyond binomial noise gives the
    intra-class correlation r; the prior then counts as (1 - r) / r pages.
    Where no parent has several children to compare, it is ``otherwise``.
    """
    seen = counts.where(F.col("pages") > 0)
    by_parent = (seen.groupBy(parent) if parent else seen.groupBy()).agg(
        F.count("*").alias("children"),
        F.sum("pages").cast("double").alias("n"),
        F.sum("bad").cast("double").alias("k"),
        F.sum(F.pow("pages", F.lit(2))).alias("squares"),
        F.sum(F.pow("bad", F.lit(2)) / F.col("pages")).alias("spread"),
    )
    noise = F.col("k") / F.col("n") * (1 - F.col("k") / F.col("n"))
    spread, alone, together = by_parent.agg(
        F.sum(F.col("spread") - F.pow("k", F.lit(2)) / F.col("n")),
        F.sum(noise * (F.col("children") - 1)),
        F.sum(noise * (F.col("n") - F.col("squares") / F.col("n"))),
    ).head()
    if not together or together <= alone:
        return otherwise
    correlation = min(0.99, max(1e-4, (spread - alone) / (together - alone)))
    return (1 - correlation) / correlation


def host_reputation(outcomes: DataFrame, suffixes: Sequence[str] = SUFFIXES, z: float = 1.645) -> DataFrame:
    """Posterior share of bad pages of each host.

    ``outcomes`` has ``host`` and ``bad`` (boolean, or null for a page without
    a label; a host with null labels only gets its domain's share).  Returns
    ``host, pages, bad_pages, bad_share, bad_share_low``, where the last is the
    lower bound at ``z`` standard deviations of the posterior.
    """
    domain, suffix = registered_domain(F.col("host"), suffixes)
    hosts = saved(
        outcomes.groupBy("host")
        .agg(F.count("bad").alias("pages"), F.sum(F.coalesce(F.col("bad").cast("long"), F.lit(0))).alias("bad"))
        .select("host", domain.alias("domain"), suffix.alias("suffix"), "pages", "bad"),
        "host-outcomes",
    )
    sums = (F.sum("pages").alias("pages"), F.sum("bad").alias("bad"))
    domains = hosts.groupBy("domain", "suffix").agg(*sums)
    suffix_counts = domains.groupBy("suffix").agg(*sums)
    n, k = suffix_counts.agg(F.sum("pages"), F.sum("bad")).head()
    overall = F.lit(((k or 0) + 1) / ((n or 0) + 2))

    of_suffixes = prior_strength(suffix_counts, None)
    of_domains = prior_strength(domains, "suffix", of_suffixes)
    strength = prior_strength(hosts, "domain", of_domains)

    def shrunk(bad: Column, pages: Column, weight: float, prior: Column) -> Column:
        return (bad + weight * prior) / (pages + weight)

    # What is expected of a host comes from the others of its domain, and of a domain from the others of its suffix
    levels = hosts.join(domains.select("domain", F.col("pages").alias("d_pages"), F.col("bad").alias("d_bad")), "domain").join(
        suffix_counts.select("suffix", F.col("pages").alias("s_pages"), F.col("bad").alias("s_bad")), "suffix")
    of_suffix = shrunk(F.col("s_bad") - F.col("d_bad"), F.col("s_pages") - F.col("d_pages"), of_suffixes, overall)
    of_domain = shrunk(F.col("d_bad") - F.col("bad"), F.col("d_pages") - F.col("pages"), of_domains, of_suffix)
    share, total = F.col("bad_share"), F.col("pages") + strength
    return (
        levels.withColumn("bad_share", shrunk(F.col("bad"), F.col("pages"), strength, of_domain))
        .select("host", "pages", F.col("bad").alias("bad_pages"), "bad_share",
                F.greatest(F.lit(0.0), share - z * F.sqrt(share * (1 - share) / (total + 1))).alias("bad_share_low"))
    )


def page_is_bad(html: Column, symbol_share: float = 0.05, shout_share: float = 0.5) -> Column:
    """Label a page by its visible text: bad if symbols or capitals make up too much of it.  Null for a page without text."""
    visible = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1>|<[^>]*>|&\w+;|\s+", "")
    size = F.length(visible)
    marks = size - F.length(F.translate(visible, "#*$%&|<>!", ""))
    shouts = size - F.length(F.translate(visible, UPPER, ""))
    return F.when(size > 0, (marks > symbol_share * size) | (shouts > shout_share * size))


def judge_urls(pages: DataFrame, outcomes: DataFrame, allow: Sequence[str] = (), block: Sequence[str] = (),
               url: str = "url", max_bad_share: float = 0.2) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``bad_share`` and ``verdict`` (``allow`` or ``block``).

    ``outcomes`` has a ``url`` and a ``bad`` label per page.  The longest
    matching rule decides; elsewhere a host is blocked when the lower bound of
    its bad share is above ``max_bad_share``.  A null URL, or one without
    ``://``, has an empty host and path and is judged with its like.  Columns
    of ``pages`` that have the name of a result column are replaced.
    """
    evidence = outcomes.select(url_host(F.col("url")).alias("host"), F.col("bad").cast("boolean").alias("bad"))
    unlabelled = pages.select(url_host(F.col(url)).alias("host"), F.lit(None).cast("boolean").alias("bad"))
    reputation = saved(host_reputation(evidence.unionByName(unlabelled)), "host-reputation")
    host, path = url_host(F.col(url)), url_path(F.col(url))
    names = {"host", "path", "rule", "bad_share", "verdict"}
    key, low = fresh(pages, "reputation_host"), fresh(pages, "reputation_low")
    share = fresh(pages, "reputation_share")
    known = reputation.select(F.col("host").alias(key), F.col("bad_share_low").alias(low), F.col("bad_share").alias(share))
    rule = matching_rule(host, path, [*allow, *block])
    verdict = (F.when(rule.isin(*allow), "allow").when(rule.isin(*block), "block")
               .when(F.col(low) > max_bad_share, "block").otherwise("allow"))
    return pages.join(known, host == F.col(key), "left").select(
        *[F.col(f"`{c}`") for c in pages.columns if c.lower() not in names],
        host.alias("host"), path.alias("path"), rule.alias("rule"), F.col(share).alias("bad_share"), verdict.alias("verdict"))
