"""URL filtering by listed rules and, where none fits, by the host's reputation.

The reputation of a host comes from labelled pages.  Few pages of a host are
labelled, so its share of good pages is shrunk towards its registered domain,
the domain's towards its public suffix, and the suffix's towards the whole
corpus.  Each level is a beta-binomial model whose prior strength is estimated
from the spread between the groups of that level (empirical Bayes).  A host is
blocked when even the upper bound of its posterior lies below the accepted share.

Counts are summed before they are shuffled, so a host with a third of all pages
arrives as one row per task.  Only one row of estimates per level reaches the
driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxaudit.sources.storage import saved

# (verdict, host, path): a rule covers the host, its subdomains, and paths that start so.
Rule = tuple[str, str, str]
RULES: tuple[Rule, ...] = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
# Second-level labels under which countries register domains.
SHARED_SECOND_LEVELS = ("ac", "co", "com", "edu", "gov", "net", "ne", "or", "org")

LEAST_GOOD_SHARE = 0.5
BOUND_DEVIATIONS = 1.64  # one-sided 95 %
LEVELS = ("suffix", "domain", "host")

_ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_host(url: Column) -> Column:
    """Text between ``://`` and the next ``/``, ``?``, ``#`` or end, A-Z lowered; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _ASCII_UPPER, _ASCII_UPPER.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def public_suffix(host: Column) -> Column:
    """``org`` of ``a.b.org``, ``co.uk`` of ``a.co.uk``; the whole host if it is an address."""
    labels = F.split(host, r"\.")
    second = F.get(labels, F.size(labels) - 2)
    shared = (F.length(F.element_at(labels, -1)) == 2) & second.isin(*SHARED_SECOND_LEVELS) & (F.size(labels) > 2)
    return (
        F.when(host.rlike(r"^[0-9.]+$|^\[|:[0-9a-f:]*:"), host)
        .when(shared, F.substring_index(host, ".", -2))
        .otherwise(F.substring_index(host, ".", -1))
    )


def registered_domain(host: Column, suffix: Column) -> Column:
    """The suffix and one label more."""
    depth = F.size(F.split(suffix, r"\."))
    return F.when(host == suffix, host).when(
        depth == 2, F.substring_index(host, ".", -3)
    ).otherwise(F.substring_index(host, ".", -2))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """(rule, verdict) of the longest rule that covers the URL, or null.

    Length counts the host's characters, then the path's; of equal rules the
    first listed holds.
    """
    ordered = sorted(rules, key=lambda r: -(len(r[1]) + len(r[2])))
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule_host, rule_path in reversed(ordered):
        covers = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        named = F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))
        found = F.when(covers, named).otherwise(found)
    return found


def prior_strength(groups: DataFrame) -> float:
    """Pseudo-counts of the beta prior, from how far the groups' shares spread.

    ``groups`` has n, good and the parent's share ``prior``.  The spread beyond
    what sampling explains is the prior's variance; without any the groups are
    alike and the prior gets the weight of all their counts.
    """
    expected = F.col("prior") * (1 - F.col("prior"))
    row = groups.filter(F.col("n") > 0).agg(
        F.sum("n"),
        F.sum(F.pow("n", F.lit(2))),
        F.sum(F.pow(F.col("good") - F.col("n") * F.col("prior"), F.lit(2))),
        F.sum(F.col("n") * expected),
        F.sum(F.col("n") * (F.col("n") - 1) * expected),
    ).first()
    total, _, squares, sampling, pairs = (float(x or 0) for x in row)
    if not total or not pairs:
        return 2.0
    correlation = min(max((squares - sampling) / pairs, 1 / (total + 1)), 0.99)
    return 1 / correlation - 1


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """Posterior share of good pages per host.

    ``outcomes`` has ``host`` and ``good``: 1 or 0, or null for a page without a
    label.  Returns host, n (labelled pages), share (posterior mean) and bound
    (its upper bound).  Hosts without a label get their domain's estimate.
    """
    # One row per host and task leaves the map side, however many pages a host has.
    hosts = outcomes.groupBy("host").agg(
        F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).cast("double").alias("good")
    )
    hosts = hosts.withColumn("suffix", public_suffix(F.col("host")))
    # Every level below reads this table, so it is stored once.
    hosts = saved(hosts.withColumn("domain", registered_domain(F.col("host"), F.col("suffix"))), "hosts")
    known = hosts.agg(F.sum("n"), F.sum("good")).first()
    overall = (float(known[1] or 0) + 1) / (float(known[0] or 0) + 2)
    above = None
    for level, parent in zip(LEVELS, (None, *LEVELS)):
        keys = [k for k in (parent, level) if k]
        groups = hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
        if above is None:
            groups = groups.withColumn("prior", F.lit(overall))
        else:
            groups = groups.join(above, parent)
        strength = prior_strength(groups)
        weight = F.col("n") + strength
        share = (F.col("good") + strength * F.col("prior")) / weight
        posterior = groups.select(level, "n", share.alias("share"), weight.alias("weight"))
        above = posterior.select(level, F.col("share").alias("prior"))
    deviation = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("weight") + 1))
    return posterior.select(
        "host", "n", "share", F.least(F.lit(1.0), F.col("share") + BOUND_DEVIATIONS * deviation).alias("bound")
    )


def filter_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[Rule] = RULES,
    url: str = "url",
    least_good_share: float = LEAST_GOOD_SHARE,
) -> DataFrame:
    """Add host, path, rule and verdict (``allow`` or ``block``) to every page.

    ``outcomes`` is as for :func:`host_reputation`.  A null URL, or one without
    ``://``, has an empty host and path and no rule; an unknown host is allowed.
    Columns of ``pages`` with the four names are replaced.
    """
    judged = (
        pages.drop("host", "path", "rule", "verdict")
        .withColumn("host", url_host(F.col(url)))
        .withColumn("path", url_path(F.col(url)))
        .withColumn("_ruled", matching_rule(F.col("host"), F.col("path"), rules))
    )
    blocked = (
        host_reputation(outcomes)
        .filter(F.col("bound") < least_good_share)
        .select("host", F.lit("block").alias("_reputation"))
    )
    verdict = F.coalesce("_ruled.verdict", "_reputation", F.lit("allow"))
    return (
        judged.join(blocked, "host", "left")
        .withColumn("rule", F.col("_ruled.rule"))
        .withColumn("verdict", verdict)
        .select(*[c for c in pages.columns if c not in ("host", "path", "rule", "verdict")],
                "host", "path", "rule", "verdict")
    )


def page_verdicts(spark, data_dir: str) -> DataFrame:
    """Every page's host, path, rule and verdict.

    A page shows the document whose number its path ends in; the document's
    labels are the page's outcome: good if of quality and not toxic.
    """
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    good = ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).cast("int")
    shown = pages.select(
        url_host(F.col("url")).alias("host"),
        F.regexp_extract(url_path(F.col("url")), r"/([0-9]{1,18})(?:\.[a-z]+)?/?$", 1).alias("number"),
    ).withColumn("doc_id", F.expr("try_cast(number AS bigint)"))
    outcomes = shown.join(labels.select("doc_id", good.alias("good")), "doc_id", "left").select("host", "good")
    return filter_urls(pages, outcomes).select("page_id", "host", "path", "rule", "verdict")
