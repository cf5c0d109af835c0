"""URL filter: rules first, then trust and distrust that spread over links between hosts.

Pages that a rule allows or blocks make their hosts trusted or distrusted seeds.
Trust follows links: a host that trusted hosts link to earns trust.  Distrust
goes against them: a host that links to distrusted hosts earns distrust.  Both
are personalised PageRank over the host graph, started from each host's share of
such pages: trust and distrust weigh the same, however many pages either has.  A host is blocked when its distrust exceeds its trust by the threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workpulse.llm.storage import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINK = r"""(?i)\shref\s*=\s*["']?(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""


def host_of(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def first_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, null if none does.  A rule is a host, its subdomains included, and the start of a path."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """Distinct links (source, target) between different hosts, from the addresses in ``html`` that name a host."""
    targets = F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1)))
    return (pages.where(F.col("html").contains("//")).select(host_of(F.col("url")).alias("source"), targets.alias("target"))
            .select("source", F.translate("target", UPPER, LOWER).alias("target"))
            .where((F.col("source") != F.col("target")) & (F.col("source") != "")).distinct())


def spread(seeds: DataFrame, links: DataFrame, damping: float, rounds: int) -> DataFrame:
    """Mass (kind, host, mass) after ``rounds`` steps along ``links`` (kind, source, target, share).

    In each step a host passes the part ``damping`` of its mass on, in equal
    shares, and the seeds get the rest anew.  Links are joined by their source
    alone, so Spark can split a host with very many of them.
    """
    start = seeds.select("kind", "host", (F.col("mass") * (1 - damping)).alias("mass"))
    mass = seeds
    for _ in range(rounds):
        passed = (links.join(mass, (links.source == mass.host) & (links.kind == mass.kind))
                  .select(links.kind, F.col("target").alias("host"), (F.col("mass") * F.col("share") * damping).alias("mass")))
        mass = stored(start.unionByName(passed).groupBy("kind", "host").agg(F.sum("mass").alias("mass")), "link-trust")
    return mass


def host_verdicts(judged: DataFrame, pages: DataFrame, damping: float = 0.85, rounds: int = 8, threshold: float = 0.0) -> DataFrame:
    """(host, blocked) for every host that trust or distrust has reached.

    ``judged`` holds host and the verdict of a rule for each page, null without one.
    """
    counts = stored(judged.where("verdict is not null").groupBy(F.col("verdict").alias("kind"), "host").count(), "link-seeds")
    totals = F.broadcast(counts.groupBy("kind").agg(F.sum("count").alias("total")))  # two rows at most
    seeds = counts.join(totals, "kind").select("kind", "host", (F.col("count") / F.col("total")).alias("mass"))
    found = stored(host_links(pages), "host-links")
    both = (found.select(F.lit("allow").alias("kind"), "source", "target")
            .unionByName(found.select(F.lit("block").alias("kind"), F.col("target").alias("source"), F.col("source").alias("target"))))
    degrees = both.groupBy("kind", "source").agg((1 / F.count("*")).alias("share"))
    links = stored(both.join(degrees, ["kind", "source"]), "weighted-links")
    mass = seeds if links.isEmpty() else spread(seeds, links, damping, rounds)
    sign = F.when(F.col("kind") == "block", F.col("mass")).otherwise(-F.col("mass"))
    return mass.groupBy("host").agg((F.sum(sign) > threshold).alias("blocked"))


def judge(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Per page: page_id, host, path, rule (null if none fits) and verdict, allow or block.

    ``rules`` maps a rule such as ``net/`` to allow or block.  Pages without a
    rule get the verdict of their host; hosts that neither trust nor distrust
    reaches are allowed, and so are urls without a host.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    rule = first_rule(F.col("host"), F.col("path"), rules)
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])
    judged = (pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("rule", rule)
              .withColumn("verdict", F.element_at(verdicts, F.col("rule"))))
    hosts = stored(host_verdicts(judged, pages).withColumnRenamed("host", "_host"), "host-verdicts")
    other = F.when(F.coalesce("blocked", F.lit(False)), "block").otherwise("allow")
    return judged.join(hosts, F.col("host") == F.col("_host"), "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", other).alias("verdict"))
