"""URL verdicts from path rules, and from trust and distrust spread over host links.

A rule names a host and the start of a path, and decides the URLs it fits. Every host is a
trusted seed by the share of its pages that a rule allows, and a blocked seed by the share
that one blocks. Trust follows the links from host to host, as a random surfer who starts
over at trusted seeds; distrust follows them backwards from blocked seeds, since a
host answers for what it links to, and is shared among all that link there. A host is blocked if
distrust outweighs its trust and a neutral amount by more than a limit. That limit is the one that best
repeats what the rules decided about hosts that were no seeds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostersync.session import cut_lineage

RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
# Share of a host's score that it passes on; the rest returns to the seeds.
DAMPING = 0.85
# Scores are done when they change by less than this in total; each round shrinks the change by DAMPING.
SETTLED = 1e-3
# What every host has beside its trust: as much as a seed with a tenth of its pages decided starts with.
NEUTRAL = (1 - DAMPING) / 10
# One host of so many is no seed while the limit is chosen.
FOLDS = 5
# Limits tried for the part that distrust makes up.
STEPS = 1000


def url_host(url: Column) -> Column:
    """What stands after the first ``://``, up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty without it."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null if none does."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, text in sorted(rules, key=lambda r: len(r[1])):
        of, _, start = text.partition("/")
        fits = ((host == of) | F.endswith(host, F.lit("." + of))) & F.startswith(path, F.lit("/" + start))
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def host_links(pages: DataFrame) -> DataFrame:
    """(source, target, share): the host links of ``pages`` (host, html), shares of a source adding up to 1.

    A host links to the hosts that its pages name in ``href`` and to its own parent domain,
    which answers for it. Links inside a host don't count.
    """
    named = pages.select("host", F.explode(F.array_distinct(F.regexp_extract_all(
        "html", F.lit(r"""(?i)\bhref\s*=\s*["']?\s*((?:[a-z][a-z0-9+.-]*:)?//[^"'\s>]+)"""), F.lit(1)))).alias("link"))
    links = named.select(F.col("host").alias("source"),
                         url_host(F.regexp_replace("link", "^//", "http://")).alias("target"))
    parents = pages.select(F.col("host").alias("source"), F.regexp_replace("host", r"^[^.]*\.?", "").alias("target")).distinct()
    counted = (links.unionAll(parents).where("source != target and source != '' and target != ''")
               .groupBy("source", "target").agg(F.count(F.lit(1)).alias("n")))
    return counted


def shares(links: DataFrame) -> DataFrame:
    """(source, target, share): each link's part of all that leave its source."""
    total = links.groupBy("source").agg(F.sum("n").alias("all"))
    return links.join(total, "source").select("source", "target", (F.col("n") / F.col("all")).alias("share"))


def spread(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """(host, score): personalised PageRank from ``seeds`` (host, weight) over (source, target, share).

    A seed's score starts over at the seeds; what a host without links would pass on is lost. Scores add up to
    all weights at most, so a host's score tells how much reaches it, however many others there are.
    """
    total = seeds.agg(F.sum("weight")).first()[0]
    if not total:
        return seeds.select("host", F.lit(0.0).alias("score")).limit(0)
    start = cut_lineage(seeds.select("host", (F.col("weight") * (1 - DAMPING)).alias("score")))
    scores, added = start, start
    left = total
    while left > SETTLED * total:
        # Only what arrived in the last round goes on.
        added = cut_lineage(added.join(links, added.host == links.source)
                            .groupBy(F.col("target").alias("host"))
                            .agg(F.sum(F.col("score") * F.col("share") * DAMPING).alias("score")))
        scores = cut_lineage(scores.unionAll(added).groupBy("host").agg(F.sum("score").alias("score")))
        left = added.agg(F.coalesce(F.sum("score"), F.lit(0.0))).first()[0]
    return scores


def best_limit(hosts: DataFrame) -> int:
    """The limit that misjudges the fewest decided pages, of equals the one nearest to half.

    ``hosts`` has ``part`` (of distrust, in ``STEPS``) and how many pages rules ``allowed`` and ``blocked``.
    """
    pages = {r.part: (r.allowed, r.blocked) for r in hosts.groupBy("part").agg(
        F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked")).collect()}
    wrong, best = sum(allowed for allowed, _ in pages.values()), []
    for limit in range(STEPS):
        allowed, blocked = pages.get(limit, (0, 0))
        wrong += blocked - allowed
        best.append((wrong, abs(limit - STEPS // 2), limit))
    return min(best)[2]


def scored(hosts: DataFrame, links: DataFrame, seeds: Column) -> DataFrame:
    """``hosts`` with ``trust``, ``distrust`` and ``part``, from the decided pages of those that are ``seeds``."""
    found = hosts
    swapped = links.select(F.col("target").alias("source"), F.col("source").alias("target"), "n")
    for name, decided, ways in (("trust", "allowed", links), ("distrust", "blocked", swapped)):
        weights = hosts.where(seeds & (F.col(decided) > 0)).select("host", (F.col(decided) / F.col("n")).alias("weight"))
        found = found.join(spread(weights, cut_lineage(shares(ways))).withColumnRenamed("score", name), "host", "left")
    found = found.withColumns({c: F.coalesce(c, F.lit(0.0)) for c in ("trust", "distrust")})
    return cut_lineage(found.withColumn(
        "part", F.ceil(STEPS * F.col("distrust") / (F.col("trust") + F.col("distrust") + NEUTRAL))))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """Every row of ``pages`` (page_id, url, html): host, path, rule, verdict, and the host's trust and distrust.

    A rule's verdict counts where one fits. Otherwise a host is blocked if the part of distrust in
    its scores is above :func:`best_limit`, and allowed if not. A null URL or one without ``://`` has an empty host
    and path and is allowed; a null html has no links. Repeated rows stay; other columns are ignored.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    read = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, decided = fitting_rule(F.col("host"), F.col("path"), rules)
    ruled = read.withColumns({"rule": rule, "decided": decided})
    hosts = cut_lineage(ruled.where("host != ''").groupBy("host").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("decided") == "allow", 1)).alias("allowed"),
        F.count(F.when(F.col("decided") == "block", 1)).alias("blocked")))
    links = cut_lineage(host_links(pages.select(host.alias("host"), "html")))
    left_out = F.pmod(F.xxhash64("host"), F.lit(FOLDS)) == 0
    limit = best_limit(scored(hosts, links, ~left_out).where(left_out))
    # Kept, so that the join below may split a host with very many pages.
    scores = scored(hosts, links, F.lit(True)).select("host", "trust", "distrust", "part")
    return ruled.join(scores, "host", "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("decided", F.when(F.col("part") > limit, "block").otherwise("allow")).alias("verdict"),
        "trust", "distrust")
