"""URL filters: host rules, and trust propagated over the link graph for all other hosts.

Pages that a rule allows or blocks are seeds.  Trust walks along links (a trusted host
vouches for the hosts it links to) as personalised PageRank over the host graph.  Distrust
goes against them: it is the chance that a damped random walk along a host's links comes to a
blocked host, so it depends neither on the host's size nor on how many others link there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velocast.llm.storage import stored
from velocast.operators.broadcast import bounded_broadcast


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to the path, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to a query or fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest rule (``domain/path``) that fits the host or a parent domain, else null."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, _, rest = rule.partition("/")
        inside = (host == domain) | host.endswith(f".{domain}")
        fits.append(F.when(inside & path.startswith(f"/{rest}"), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def judge_urls(
    pages: DataFrame,
    rules: dict[str, str],
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    threshold: float = 0.5,
    rounds: int = 8,
) -> DataFrame:
    """Allow or block every page: ``(page_id, host, path, rule, verdict, risk)``.

    ``rules`` map ``domain/path`` to ``allow`` or ``block``; the longest that fits decides.
    They become part of the plan, so keep them to some hundreds.  A page that no rule fits
    is blocked if its host's risk reaches ``threshold``.  The risk is the host's distrust (0 to
    1), halved by as much trust as hosts have on average, and lowered further by more.  Hosts
    that nothing is known of, and urls that are null or have no ``://``, have risk 0.
    """
    rule = matching_rule(F.col("host"), F.col("path"), list(rules))
    decided = reduce(lambda c, r: F.when(F.col("rule") == r, rules[r]).otherwise(c), rules, F.lit(None))
    judged = (
        pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"))
        .select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
        .withColumn("rule", rule)
        .withColumn("decided", decided)
    )
    hosts = stored(
        judged.where("host <> ''")
        .groupBy("host")
        .agg(
            F.count(F.when(F.col("decided") == "allow", 1)).alias("allowed"),
            F.count(F.when(F.col("decided") == "block", 1)).alias("blocked"),
            F.count(F.when(F.col("decided").isNull(), 1)).alias("open"),
        ),
        "hosts",
    )
    links = host_links(pages.select(F.col(url_col).alias("url"), F.col(html_col).alias("html")), hosts)
    risks = host_risks(hosts, links, rounds)
    risk = F.coalesce("risk", F.lit(0.0))
    return judged.join(bounded_broadcast(risks), "host", "left").select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("decided", F.when(risk >= threshold, "block").otherwise("allow")).alias("verdict"),
        risk.alias("risk"),
    )


def host_links(pages: DataFrame, hosts: DataFrame) -> DataFrame:
    """``(src, dst, n, walks)``: absolute links between hosts, and each host tied to its parent domain.

    Trust passes both ways between them.  Distrust passes from a parent to its hosts alone, never
    between siblings, which may share no more than a public suffix.
    """
    targets = F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(r"(?i)https?://[^\s\"'<>]+"), 0)
    linked = (
        pages.select(host_of(F.col("url")).alias("src"), F.explode(targets).alias("target"))
        .select("src", host_of(F.col("target")).alias("dst"))
        .where("src <> '' and dst <> '' and src <> dst")
        .groupBy("src", "dst")
        .agg(F.count("*").alias("n"))
    )
    parent = F.regexp_extract("host", r"^[^.]+\.(.+\..+)$", 1)
    up = hosts.select("host", parent.alias("parent")).where("parent <> ''")
    tree = up.select(F.col("host").alias("src"), F.col("parent").alias("dst"), F.lit(1).cast("long").alias("n"))
    down = tree.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "n")
    trust, distrust = F.lit("trust"), F.lit("distrust")
    upward = linked.unionByName(tree).withColumn("walks", F.array(trust, distrust))
    return upward.unionByName(down.withColumn("walks", F.array(trust)))


def host_risks(hosts: DataFrame, links: DataFrame, rounds: int = 8, damping: float = 0.85) -> DataFrame:
    """``(host, risk)`` from a walk of trust and one of distrust that run side by side.

    Hosts most of whose pages are blocked have distrust 1; a rule for a small part of a host
    says nothing about the rest.
    """
    links = links.select(F.explode("walks").alias("walk"), "src", "dst", "n")
    weights = links.groupBy("walk", "src").agg(F.sum("n").alias("total"))
    shares = links.groupBy("walk", "src", "dst").agg(F.sum("n").alias("n")).join(weights, ["walk", "src"])
    # Both walks weigh a link by its share of the links of the host that made it.
    ahead = F.col("walk") == "trust"
    shares = shares.select(
        "walk",
        F.when(ahead, F.col("src")).otherwise(F.col("dst")).alias("host"),
        F.when(ahead, F.col("dst")).otherwise(F.col("src")).alias("dst"),
        (F.col("n") / F.col("total")).alias("share"),
    )
    edges = stored(shares, "edges")
    mostly_blocked = F.expr("if(blocked > allowed + open, 1, 0)")
    seeds = hosts.withColumn("bad", mostly_blocked).select(
        "host", F.expr("stack(2, 'trust', double(allowed), 'distrust', double(bad)) as (walk, mass)")
    )
    seeds = seeds.where("mass > 0").select("walk", "host", "mass")
    start = seeds.withColumn("mass", F.when(F.col("walk") == "trust", F.col("mass") * (1 - damping)).otherwise(1.0))
    mass = seeds
    for i in range(rounds):
        passed = mass.join(edges, ["walk", "host"]).select(
            "walk", F.col("dst").alias("host"), (F.col("mass") * F.col("share") * damping).alias("mass")
        )
        mass = start.unionByName(passed).groupBy("walk", "host").agg(F.sum("mass").alias("mass"))
        mass = mass.withColumn(
            "mass", F.when(F.col("walk") == "trust", F.col("mass")).otherwise(F.least("mass", F.lit(1.0)))
        )
        if i % 4 == 3 or i == rounds - 1:
            mass = stored(mass, "mass")
    ranks = mass.groupBy("host").agg(
        F.sum(F.when(F.col("walk") == "trust", F.col("mass")).otherwise(0.0)).alias("trust"),
        F.sum(F.when(F.col("walk") == "distrust", F.col("mass")).otherwise(0.0)).alias("distrust"),
    )
    mean = (ranks.agg(F.sum("trust")).first()[0] or 0.0) / max(1, hosts.count())
    vouched = F.col("trust") / mean if mean else F.lit(0.0)
    return ranks.select("host", (F.col("distrust") / (1 + vouched)).alias("risk"))
