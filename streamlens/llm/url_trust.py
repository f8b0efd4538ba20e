"""Allow or block pages by URL rules, and other pages by trust spread over the link graph.

The shares of a host's pages that rules allow or block are evidence about it.  Trust walks from allowed
hosts along links (personalised PageRank), and counts as a share of the rank that the same walk
gives the host when it starts everywhere.  Distrust walks from blocked hosts against the links, to the
hosts that link to them.  A host whose distrust prevails is blocked where no rule decides.
Evidence and links count as shares of their host's, so verdicts don't depend on how many of a
host's pages were crawled.

A null URL, or one without ``://``, has an empty host and path.  Hosts without evidence are
allowed.  Null pages have no links.  Repeated rows are each judged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.session import checkpoint_root
from streamlens.tables import read_table

#: (verdict, host and path); the longest rule that fits a page decides.
RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)
DAMPING, STEPS = 0.85, 12
#: A host is blocked from this share of distrust on.  Less evidence than LEAST, where a host with
#: only blocked pages has 1, is filled up with doubt, so that a few bad pages or links block no host.
BLOCK_FROM, LEAST = 0.8, 0.5
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LINK = r"""href\s*=\s*["']?(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#"'\s>]+)"""


def url_host(url: str) -> F.Column:
    host = F.regexp_extract(F.col(url), "://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def url_path(url: str) -> F.Column:
    return F.coalesce(F.regexp_extract(F.col(url), "://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: F.Column, path: F.Column, rules: Sequence[tuple[str, str]]) -> F.Column:
    """The verdict and text of the longest rule that fits, or null.

    Rules are a short list kept in the plan; each fits its host and all subdomains.
    """
    chosen = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        rule_host, _, rest = rule.partition("/")
        fits = ((host == rule_host) | F.endswith(host, F.lit("." + rule_host))) \
            & F.startswith(path, F.lit("/" + rest))
        chosen = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(chosen)
    return chosen


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts: ``src``, ``dst`` and their number ``links``."""
    targets = F.regexp_extract_all(F.col("html"), F.lit(_LINK), F.lit(1))
    return (
        pages.where(F.contains("html", F.lit("//")))
        .select(F.col("host").alias("src"), F.explode(targets).alias("dst"))
        .select("src", F.translate("dst", _UPPER, _LOWER).alias("dst"))
        .where("src <> dst AND src <> '' AND dst <> ''")
        .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("links"))
    )


def spread_trust(links: DataFrame, seeds: DataFrame, *, damping: float = DAMPING, steps: int = STEPS) -> DataFrame:
    """Walk ``trust`` along links and ``distrust`` against them from the seed hosts.

    ``seeds`` has ``host``, ``trust`` and ``distrust``, from 0 to 1, for every host with pages; the result
    has them for every linked host, too, with its ``walked`` trust and its ``rank``, whose ratio ``trust`` is.
    A host hands on its trust by the shares of its links, and one without links keeps it, so no step
    adds or loses any.  By the same shares it averages the distrust of the hosts it links to.  Each
    step is one join and one sum per host, written to the shared checkpoint folder.
    """
    checkpoint_root(links.sparkSession)
    links, seeds = links.checkpoint(), seeds.checkpoint()
    if links.isEmpty():
        return seeds.withColumns({"walked": F.col("trust"), "rank": F.lit(1.0)})
    linked = links.select(F.col("dst").alias("host"), F.lit(0.0).alias("walked"), F.lit(0.0).alias("distrust"))
    start = seeds.select("host", F.col("trust").alias("walked"), "distrust").unionByName(linked.distinct()) \
        .groupBy("host").agg(F.sum("walked").alias("walked"), F.sum("distrust").alias("distrust")) \
        .withColumn("rank", F.lit(1.0)).checkpoint()
    out = links.groupBy("src").agg(F.sum("links").alias("all_out"))
    ends = start.join(out, start["host"] == out["src"], "left_anti").select(
        F.col("host").alias("src"), F.col("host").alias("dst"), F.lit(1.0).alias("share"))
    shares = links.join(out, "src").select("src", "dst", (F.col("links") / F.col("all_out")).alias("share")).unionByName(ends)
    onward = shares.select(F.col("src").alias("host"), F.col("dst").alias("next"),
                           F.col("share").alias("onward"), F.lit(0.0).alias("back"))
    back = shares.select(F.col("dst").alias("host"), F.col("src").alias("next"),
                         F.lit(0.0).alias("onward"), F.col("share").alias("back"))
    edges = onward.unionByName(back).checkpoint()
    ways = {"walked": "onward", "rank": "onward", "distrust": "back"}
    again = start.select("host", *((F.col(c) * (1 - damping)).alias(c) for c in ways))
    state = start
    for _ in range(steps):
        moved = edges.join(state, "host").select(
            F.col("next").alias("host"), *((F.col(way) * F.col(c) * damping).alias(c) for c, way in ways.items()))
        state = moved.unionByName(again).groupBy("host").agg(*(F.sum(c).alias(c) for c in ways)).checkpoint()
    return state.withColumn("trust", F.col("walked") / F.col("rank"))


def judge_pages(pages: DataFrame, *, rules: Sequence[tuple[str, str]] = RULES,
                block_from: float = BLOCK_FROM, least: float = LEAST) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page, with its host's ``distrust``."""
    placed = pages.select("page_id", "html", url_host("url").alias("host"), url_path("url").alias("path"))
    ruled = placed.withColumn("ruling", longest_rule(F.col("host"), F.col("path"), rules))
    seeds = ruled.groupBy("host").agg(
        *(F.avg(F.when(F.col("ruling.verdict") == verdict, 1.0).otherwise(0.0)).alias(name)
          for verdict, name in (("allow", "trust"), ("block", "distrust"))))
    hosts = spread_trust(host_links(placed), seeds).select(
        "host", (F.col("distrust") / F.greatest(F.col("trust") + F.col("distrust"), F.lit(least))).alias("distrust"))
    by_host = F.when(F.col("distrust") >= block_from, "block").otherwise("allow")
    return ruled.drop("html").join(hosts, "host", "left").select(
        "page_id", "host", "path", F.col("ruling.rule").alias("rule"),
        F.coalesce(F.col("ruling.verdict"), by_host).alias("verdict"),
        F.coalesce("distrust", F.lit(0.0)).alias("distrust"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the URL of every crawled page."""
    return judge_pages(read_table(spark, data_dir, "pages"))
