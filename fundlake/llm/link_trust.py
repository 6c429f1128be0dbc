"""Judging URLs by rules and, where no rule fits, by the company that their hosts keep.

Hosts form a graph: one links to another if its pages name that host in a link or a mail address,
and a host and the domain above it link to each other. Trust starts at the hosts of pages that a rule
allows and follows the links; distrust starts at those of blocked pages and follows them backwards, as
linking to a bad host is a bad sign and being linked from one is none. Both are personalised PageRank,
run as joins and sums over the host edges. A host is blocked if it has more distrust than trust and
more than an average host would have."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.session import checkpoint_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A host after ``://``, after the ``//`` that begins a quoted link, or after the at sign of a mail address.
NAMED_HOST = r"""(?:://|["'=]//|@)([A-Za-z0-9-][A-Za-z0-9.-]{0,250}\.[A-Za-z0-9-]{1,63})"""
#: A longer name is no host of the domain name system and has no domain above it.
LONGEST_HOST = 253
#: Steps between two checkpoints, which keep plans short.
STEPS_AT_ONCE = 5


class Rule(NamedTuple):
    """Judges the URLs of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """(rule, verdict) of the longest rule that fits, else null. Rules are few: each is one condition."""
    found = [F.lit(None).cast("struct<rule:string,verdict:string>")]
    for r in sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host), r)):
        fits = ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path)
        found.insert(0, F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))))
    return F.coalesce(*found)


def host_links(pages: DataFrame) -> DataFrame:
    """(source, target, weight): how many pages of a host name another, and how many a host has for
    the links to and from the domain above it. ``pages`` has host and html."""
    hosts = pages.where("host != ''").groupBy("host").agg(F.count("*").alias("weight"))
    named = pages.where("host != ''").select("host", F.explode(F.array_distinct(F.transform(
        F.regexp_extract_all("html", F.lit(NAMED_HOST)), lambda h: F.translate(h, UPPER, LOWER)))).alias("target"))
    links = named.groupBy(F.col("host").alias("source"), "target").agg(F.count("*").alias("weight"))
    known = hosts.unionByName(links.groupBy(F.col("target").alias("host")).agg(F.sum("weight").alias("weight")))
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels) - 2), lambda i: F.struct(
        F.array_join(F.slice(labels, i, F.size(labels)), ".").alias("low"), F.array_join(F.slice(labels, i + 1, F.size(labels)), ".").alias("high")))
    domains = known.where((F.size(labels) > 2) & (F.length("host") <= LONGEST_HOST)).select("weight", F.explode(above).alias("d"))
    both = F.explode(F.array(F.struct(F.col("d.low").alias("source"), F.col("d.high").alias("target")), F.struct(F.col("d.high").alias("source"), F.col("d.low").alias("target"))))
    return links.unionByName(domains.select("weight", both.alias("l")).select("l.source", "l.target", "weight")).where(
        "source != target").groupBy("source", "target").agg(F.sum("weight").alias("weight"))


def spread(links: DataFrame, seeds: DataFrame, damping: float, steps: int) -> DataFrame:
    """(kind, host, score): personalised PageRank for each kind of ``seeds`` (kind, host, pages) over
    ``links`` (kind, source, target, weight). Scores of a kind sum to one.

    What reaches a host without links would start again at the seeds; that only scales all scores,
    so it is left out and made up for at the end."""
    out = links.groupBy("kind", "source").agg(F.sum("weight").alias("all"))
    shares = links.join(out, ["kind", "source"]).select("kind", F.col("source").alias("host"), "target", (F.col("weight") / F.col("all") * damping).alias("share")).checkpoint()
    start = seeds.join(F.broadcast(seeds.groupBy("kind").agg(F.sum("pages").alias("all"))), "kind").select("kind", "host", (F.col("pages") / F.col("all")).alias("score")).checkpoint()
    scores = start
    for step in range(1, steps + 1):
        moved = shares.join(scores, ["kind", "host"]).select("kind", F.col("target").alias("host"), (F.col("score") * F.col("share")).alias("score"))
        scores = moved.unionByName(start).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        if step % STEPS_AT_ONCE == 0 or step == steps:
            scores = scores.checkpoint()
    total = scores.groupBy("kind").agg(F.sum("score").alias("all"))
    return scores.join(F.broadcast(total), "kind").select("kind", "host", (F.col("score") / F.col("all")).alias("score"))


def judge_hosts(pages: DataFrame, damping: float = 0.85, steps: int = 20) -> DataFrame:
    """(host, trust, distrust, blocked) of every host that is judged or reached from one that is.
    ``pages`` has host, html and verdict (null without a rule)."""
    links = host_links(pages).checkpoint()
    ways = links.withColumn("kind", F.lit("allow")).unionByName(
        links.select(F.lit("block").alias("kind"), F.col("target").alias("source"), F.col("source").alias("target"), "weight"))
    seeds = pages.where("verdict is not null and host != ''").groupBy(F.col("verdict").alias("kind"), "host").agg(F.count("*").alias("pages"))
    scores = spread(ways, seeds, damping, steps)
    of = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("score")).otherwise(0.0))
    hosts = scores.groupBy("host").agg(of("allow").alias("trust"), of("block").alias("distrust"))
    average = hosts.agg((1 / F.greatest(F.count("*"), F.lit(1))).alias("average"))
    # Rounded, so that a sum taken in another order can't turn a tie.
    over = F.round(F.col("distrust") - F.greatest("trust", "average"), 12) > 0
    return hosts.join(F.broadcast(average)).select("host", "trust", "distrust", over.alias("blocked"))


def judge_pages(pages: DataFrame, rules: Sequence[Rule], damping: float = 0.85, steps: int = 20) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages`` (page_id, url, html).

    The longest rule that fits decides; else the page is blocked with its host. A null URL and one
    without ``://`` have no host and are allowed, as are pages of hosts that no judged host reaches.
    Null html names no hosts. Repeated rows count each; an empty table gives an empty one."""
    checkpoint_dir(pages.sparkSession)
    split = pages.select("page_id", "html", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    ruled = split.withColumn("fit", fitting_rule(rules, F.col("host"), F.col("path"))).select("page_id", "host", "path", "html", "fit.rule", "fit.verdict")
    blocked = judge_hosts(ruled, damping, steps).where("blocked").select("host", "blocked")
    return ruled.drop("html").join(blocked, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", F.when(F.col("blocked"), "block").otherwise("allow")).alias("verdict"))
