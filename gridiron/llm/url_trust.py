"""URL verdicts from rules, and from link-graph trust where no rule applies.

Hosts with allowed pages pass trust on along their links. Distrust goes the
other way: who links to a host with blocked pages is suspect. Both are
personalised PageRanks over the host graph, whose edges are added up per pair
of hosts before anything is shuffled by host.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridiron.llm.storage import store
from gridiron.sources.tables import read_table

#: (verdict, host, start of the path)
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
#: Share of a host's score that its neighbours give.
DAMPING = 0.85
#: A host is blocked when its distrust exceeds its trust by this much.
MARGIN = 0.5
#: Distrust of the hosts that a host links to counts from here on, on average; 1 is a host with blocked pages only.
FLOOR = 0.01
MAX_PASSES = 30
#: Passes end when all scores together change by less than this share.
TOLERANCE = 1e-3

_LINK = r"""(?i)href\s*=\s*["']?(?:https?:)?//([^/?#"'>\s]+)"""


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty if it has no ``://``."""
    part = lambda n: F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", n), F.lit(""))
    return _lower(part(1)), part(2)


def first_rule(rules: Sequence[tuple[str, str, str]], of) -> Column:
    """``of(verdict, host, path)`` of the longest rule that fits a row's ``host`` and ``path``, else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r[1] + r[2])):
        _, host, path = rule
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        found = F.when(fits, F.lit(of(*rule))).otherwise(found)
    return found


def host_scores(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Trust and distrust of every host.

    ``seeds`` has ``host``, ``trusted`` and ``distrusted``, each host once;
    ``edges`` has ``source``, ``target`` and ``share`` of the source's links,
    ``back`` of the target's incoming ones.
    """
    scores = seeds.select("host", F.col("trusted").alias("trust"), F.col("distrusted").alias("distrust"))
    for _ in range(MAX_PASSES):
        forward = edges.join(scores, edges.source == scores.host).select(
            F.col("target").alias("host"), (F.col("trust") * F.col("share")).alias("trust"), F.lit(0.0).alias("distrust")
        )
        backward = edges.join(scores, edges.target == scores.host).select(
            F.col("source").alias("host"), F.lit(0.0).alias("trust"), (F.col("distrust") * F.col("back")).alias("distrust")
        )
        given = forward.union(backward).groupBy("host").agg(F.sum("trust").alias("t"), F.sum("distrust").alias("d"))
        mixed = lambda seed, got: (1 - DAMPING) * F.col(seed) + DAMPING * F.coalesce(got, F.lit(0.0))
        before = scores.select("host", F.col("trust").alias("t0"), F.col("distrust").alias("d0"))
        scores = store(
            seeds.join(given, "host", "left").join(before, "host")
            .select("host", mixed("trusted", "t").alias("trust"), mixed("distrusted", "d").alias("distrust"), "t0", "d0"),
            "host-scores",
        )
        change, total = scores.agg(F.sum(F.abs(F.col("trust") - F.col("t0")) + F.abs(F.col("distrust") - F.col("d0"))), F.sum(F.col("trust") + F.col("distrust"))).first()
        scores = scores.drop("t0", "d0")
        if (change or 0) <= TOLERANCE * (total or 0):
            break
    # Without links only the restart share is left, so scores are put back on the scale of the seeds.
    return scores.select("host", (F.col("trust") / (1 - DAMPING)).alias("trust"), (F.col("distrust") / (1 - DAMPING)).alias("distrust"))


def judged_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """Verdict on every row of ``pages`` (``page_id``, ``url``, ``html``); other columns are ignored.

    A page that a rule fits gets the longest such rule's verdict, of equally long
    ones that of the last. Any other is
    blocked when its host's distrust exceeds its trust by MARGIN, as they are or
    weighed against each other: the mean distrust of the hosts that it links to
    against the mean trust of those that link to it, however many these are.
    That balance speaks for the share of pages that no rule fits. Seeds are the
    shares of a host's pages that rules allow and block. Rows without a host,
    and hosts that nothing is known of, are allowed. Links inside a host don't count.
    Repeated rows are judged alike; an empty table gives no rows.
    """
    host, path = host_and_path(F.col("url"))
    sites = F.transform(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1)), _lower)
    parsed = store(
        pages.select("page_id", host.alias("host"), path.alias("path"), F.coalesce(sites, F.array().cast("array<string>")).alias("sites"))
        .withColumn("rule", first_rule(rules, lambda _, h, p: h + p))
        .withColumn("ruled", first_rule(rules, lambda v, *_: v)),
        "pages",
    )
    links = parsed.select(F.col("host").alias("source"), F.explode("sites").alias("target")).where("source != target and source != ''")
    links = store(links.groupBy("source", "target").agg(F.count("*").alias("n")), "host-links")
    out, back = links.groupBy("source").agg(F.sum("n").alias("out")), links.groupBy("target").agg(F.sum("n").alias("in"))
    edges = links.join(out, "source").join(back, "target").select("source", "target", (F.col("n") / F.col("out")).alias("share"), (F.col("n") / F.col("in")).alias("back"))
    share = lambda verdict: F.avg(F.when(F.col("ruled") == verdict, 1.0).otherwise(0.0))
    known = parsed.groupBy("host").agg(share("allow").alias("trusted"), share("block").alias("distrusted"))
    linked = links.select(F.col("target").alias("host"), F.lit(0.0).alias("trusted"), F.lit(0.0).alias("distrusted"))
    seeds = store(known.union(linked).groupBy("host").agg(F.max("trusted").alias("trusted"), F.max("distrusted").alias("distrusted")), "host-seeds")
    edges = store(edges, "host-edges")
    scores = host_scores(seeds, edges).join(seeds, "host")
    # Divided by the shares it came with, what links pass on is the mean of the linked hosts, however many share in it.
    out_of = edges.groupBy(F.col("source").alias("host")).agg(F.sum("back").alias("backs"))
    into = edges.groupBy(F.col("target").alias("host")).agg(F.sum("share").alias("shares"))
    scores = scores.join(out_of, "host", "left").join(into, "host", "left")
    passed = lambda score, seed, by: F.coalesce(F.greatest(F.col(score) - F.col(seed), F.lit(0.0)) / F.col(by), F.lit(0.0))
    good, bad = passed("trust", "trusted", "shares"), passed("distrust", "distrusted", "backs")
    balance = F.when(bad > FLOOR, (bad - good) / (bad + good)).otherwise(0.0)
    weighed = F.col("distrusted") - F.col("trusted") + (1 - F.col("distrusted") - F.col("trusted")) * balance
    suspect = F.greatest(F.col("distrust") - F.col("trust"), weighed) > MARGIN
    blocked = scores.where(suspect & (F.col("host") != "")).select("host", F.lit("block").alias("by_links"))
    return parsed.join(blocked, "host", "left").select("page_id", "host", "path", "rule", F.coalesce("ruled", "by_links", F.lit("allow")).alias("verdict"))


def run_judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page."""
    return judged_urls(read_table(spark, tables_dir, "pages"))
