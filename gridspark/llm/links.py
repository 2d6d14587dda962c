"""Filtering URLs by rules and by the links between hosts.

Rules decide the urls that they fit.  For all others the host decides: trust flows
along links from hosts whose pages the rules allow (personalised PageRank), distrust
flows against them from hosts whose pages they block, since linking to a bad host
speaks against the one that links.  Distrust is shared out by the links of the host that
receives it, so a bad host speaks against each that links to it, however many these are.

Of the pages that no rule judges, as many count as bad as distrust makes up of what the
links would bring if every host were bad.  A host is blocked when its bad pages outweigh
its trust and the other pages that no rule judges.

Pages are reduced to one row for each host, and links to one row for each pair of
hosts, before anything is joined.  Only built-in column functions are used.

A url that is null or has no ``://`` has an empty host, which no rule fits and no
link reaches; it is allowed.  An empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridspark.session import cut_lineage

#: (verdict, host and start of the path).  A rule holds for all subdomains; the longest that fits wins.
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
#: Share of its score that a host passes on along its links.
DAMPING = 0.85
#: The spread stops when no more than this share of all scores still moves.
STILL = 1e-4
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules=RULES) -> Column:
    """``verdict`` and ``rule`` of the longest rule that fits, or null."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """Number of links from each host to each other one, from the pages' whole html."""
    targets = F.regexp_extract_all("html", F.lit(r"""(?i)\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""), F.lit(1))
    return (
        pages.select(F.col("host").alias("source"), F.explode(targets).alias("target"))
        .select("source", F.translate("target", UPPER, LOWER).alias("target"))
        .where("source != '' and source != target")
        .groupBy("source", "target").agg(F.count("*").alias("links"))
    )


def spread(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Personalised PageRank of ``seeds`` (host, seed) along ``edges`` (source, target, weight).

    The weights add up to one for each source, or for each target.  So what still moves
    shrinks by DAMPING each time, in all or at most for each host, and the loop ends by itself.
    """
    scores = cut_lineage(seeds.select("host", (F.col("seed") * (1 - DAMPING)).alias("score")))
    moving = scores.where("score > 0")
    total = moving.agg(F.sum("score")).first()[0] or 0.0
    while True:
        moving = cut_lineage(
            moving.join(edges, F.col("host") == F.col("source"))
            .groupBy(F.col("target").alias("host")).agg(F.sum(F.col("score") * F.col("weight") * DAMPING).alias("score")))
        left = moving.agg(F.sum("score")).first()[0] or 0.0
        if left:
            scores = cut_lineage(scores.unionByName(moving).groupBy("host").agg(F.sum("score").alias("score")))
        if left <= STILL * total:
            return scores


def host_verdicts(pages: DataFrame) -> DataFrame:
    """``host``, ``trust``, ``distrust`` and ``blocked`` from pages with host, html and rule."""
    hosts = cut_lineage(pages.where("host != ''").groupBy("host").agg(
        F.avg(F.coalesce((F.col("found.verdict") == "allow").cast("double"), F.lit(0.0))).alias("allowed"),
        F.avg(F.coalesce((F.col("found.verdict") == "block").cast("double"), F.lit(0.0))).alias("denied")))
    links = cut_lineage(host_links(pages))

    total = links.groupBy("source").agg(F.sum("links").alias("total"))
    edges = cut_lineage(links.join(total, "source").select("source", "target", (F.col("links") / F.col("total")).alias("weight")))
    against = edges.select(F.col("target").alias("source"), F.col("source").alias("target"), "weight")
    trust = spread(hosts.select("host", F.col("allowed").alias("seed")), edges)
    distrust = spread(hosts.select("host", F.col("denied").alias("seed")), against)
    every = hosts.select("host").union(edges.select("target")).distinct()
    most = spread(every.withColumn("seed", F.lit(1.0)), against)

    own, unjudged = 1 - DAMPING, 1 - F.col("allowed") - F.col("denied")
    # Nothing but rounding is left of a host without links.
    bad = F.when(F.col("most") - own > 1e-9, (F.col("distrust") - own * F.col("denied")) / (F.col("most") - own)).otherwise(0.0)
    return (
        hosts.join(trust.withColumnRenamed("score", "trust"), "host", "left")
        .join(distrust.withColumnRenamed("score", "distrust"), "host", "left")
        .join(most.withColumnRenamed("score", "most"), "host", "left")
        .select("host", "trust", "distrust", (
            own * (F.col("denied") + unjudged * bad) > F.col("trust") + own * unjudged * (1 - bad)).alias("blocked"))
    )


def filter_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Host, path, rule and verdict for the url of every page."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select(
        "page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "html")
    pages = pages.withColumn("found", fitting_rule(F.col("host"), F.col("path")))
    return pages.drop("html").join(host_verdicts(pages), "host", "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(F.col("blocked"), "block").otherwise("allow")).alias("verdict"),
        "trust", "distrust")
