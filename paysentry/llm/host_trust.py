"""Judges web pages by address rules and, beyond them, by how their hosts link.

Trust spreads from hosts with allowed pages along links; distrust spreads from hosts
with blocked pages against them, since a host that links to bad ones is suspect. Both
are personalised PageRanks over the graph of hosts. A page that no rule covers is
blocked if its host is distrusted more than trusted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysentry.llm.storage import stored

#: Host, path prefix and verdict of a rule.
Rule = tuple[str, str, str]
ADDRESS = r"://([^/?#]*)([^?#]*)"
LINK = r"""(?i)\b(?:href|src)\s*=\s*["']?([^"'\s>]+)"""


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """The host in ``url`` with A-Z in lower case; empty if there is none."""
    return F.coalesce(_lower(F.regexp_extract(url, ADDRESS, 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """The path in ``url`` without query and fragment; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def fitting_rule(rules: Sequence[Rule]) -> Column:
    """The longest of ``rules`` (a short list) that fits the columns ``host`` and
    ``path``, as a struct of ``rule`` and ``verdict``; NULL if none fits."""
    chosen = F.lit(None)
    for host, path, verdict in sorted(rules, key=lambda r: (len(r[0] + r[1]), len(r[0]))):
        fits = ((F.col("host") == host) | F.endswith("host", F.lit("." + host))) & F.startswith("path", F.lit(path))
        chosen = F.when(fits, F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def host_links(pages: DataFrame) -> DataFrame:
    """``source``, ``target`` and ``links`` between hosts. ``pages`` has ``host`` and
    ``html``. A relative link leads to the page's own host, and a host also leads to
    the domain above it, which answers for it, if that has pages or three parts: two
    parts without pages may be a public ending such as co.uk."""
    written = pages.select(F.col("host").alias("source"), F.explode_outer(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("link")).where("link IS NOT NULL")
    target = F.when(F.startswith("link", F.lit("//")), host_of(F.concat(F.lit(":"), F.col("link")))) \
        .when(F.col("link").rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), host_of(F.col("link"))).otherwise(F.col("source"))
    hosts = pages.groupBy("host").agg(F.count("*").alias("links"))
    above = hosts.select(F.col("host").alias("source"), F.regexp_extract("host", r"^[^.]+\.(.+)$", 1).alias("target"), "links")
    above = above.join(hosts.select(F.col("host").alias("target"), F.lit(True).alias("has_pages")), "target", "left") \
        .where(F.col("has_pages") | F.col("target").rlike(r"^.+\..+\..+$"))
    return (written.select("source", target.alias("target"), F.lit(1).alias("links")).union(above.select("source", "target", "links"))
            .where("source != '' AND target != ''").groupBy("source", "target").agg(F.sum("links").alias("links")))


def spread(links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerated: float = 1.0) -> DataFrame:
    """``host``, ``trust`` and ``distrust`` of all hosts that either reaches.

    ``seeds`` has ``kind`` ('trust' or 'distrust'), ``host`` and ``weight``; all weights
    together are brought to a sum of 1, so one seed counts as much in either kind. Trust
    goes from source to target, distrust back. Every few rounds ranks are written to the
    shared folder; the last time is when no further host was reached and on none the
    answer to whether distrust is over ``tolerated`` times trust has changed since the
    time before. What reaches a host without links ends there.
    """
    edges = links.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("to"), "links").union(
        links.select(F.lit("distrust"), "target", "source", "links"))
    out = edges.groupBy("kind", "host").agg(F.sum("links").alias("total"))
    edges = stored(edges.join(out, ["kind", "host"]).select("kind", "host", "to", (F.col("links") / F.col("total")).alias("share")), "host_edges")
    total = float(seeds.agg(F.sum("weight")).first()[0] or 1)
    seeds = stored(seeds.select("kind", "host", (F.col("weight") / total).alias("rank")), "host_seeds")
    ranks, base = seeds, seeds.withColumn("rank", F.col("rank") * (1 - damping))
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("rank"))), F.lit(0.0)).alias(kind)
    before, now = None, ()
    while now != before:
        for _ in range(5):
            moved = ranks.join(edges, ["kind", "host"]).select("kind", F.col("to").alias("host"), (F.col("rank") * F.col("share") * damping).alias("rank"))
            ranks = moved.union(base).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        ranks = stored(ranks, "host_ranks")
        hosts = ranks.groupBy("host").agg(of("trust"), of("distrust"))
        answer = F.xxhash64("host", F.col("distrust") > tolerated * F.col("trust")).cast("decimal(38,0)")
        before, now = now, tuple(hosts.agg(F.count("*"), F.sum(answer)).first())
    return hosts


def judged(pages: DataFrame, rules: Sequence[Rule], tolerated: float = 1.0) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust``.

    ``pages`` has ``url`` and ``html``; columns of the new names are replaced. A page
    without a fitting rule is blocked if its host's distrust is over ``tolerated``
    times its trust. A host that neither reaches, and a page whose url is NULL or has
    no host, is allowed: nothing speaks against it.
    """
    others = F.struct(*[F.col(f"`{c}`") for c in pages.columns if c not in ("host", "path", "rule", "verdict", "trust", "distrust")])
    pages = pages.select(others.alias("page"), "html", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    pages = pages.withColumn("fits", fitting_rule(rules))
    kind = F.when(F.col("fits.verdict") == "allow", "trust").otherwise("distrust")
    seeds = pages.where("fits IS NOT NULL AND host != ''").groupBy(kind.alias("kind"), "host").agg(F.count("*").alias("weight"))
    ranks = spread(host_links(pages), seeds, tolerated=tolerated)
    own = F.when(F.coalesce("distrust", F.lit(0.0)) > tolerated * F.coalesce("trust", F.lit(0.0)), "block").otherwise("allow")
    return pages.join(ranks, "host", "left").select("page.*", "host", "path", F.col("fits.rule").alias("rule"),
                                                    F.coalesce("fits.verdict", own).alias("verdict"), "trust", "distrust")
