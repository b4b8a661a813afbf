"""Allow or block pages by url rules and, where no rule fits, by trust in the host.

Trust starts at hosts with pages that rules allow and follows links; distrust starts at
hosts with pages that rules block and runs against the links, to the hosts that send
readers there. Both are personalised PageRank over edges between hosts. A host is blocked
if more than half of what reaches it is distrust, and that is no faint trace. Edges come from absolute links in the
pages, and join each host with its parent domains, which need no pages of their own, so
that hosts of one site share what is known of it. Only SQL functions are used.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.storage import stored

# Host, path prefix and verdict.
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
FOLLOW = 0.7      # share of a host's score that moves on along its edges
SETTLED = 0.001   # stop when all scores together move by less than this
STEPS = 4         # steps between two looks at the change
DISTRUSTED = 0.5  # a host is blocked above this share of distrust
FAINT = 0.05      # less distrust than this part of what an average seed starts with blocks no host
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*((?:[a-z][a-z0-9+.-]*:)?//[^"'\s>]*)"""


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host after the first ``://`` with A-Z lower-cased, and the path; both empty for a null url or one without ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def best_rule(host: Column, path: Column, rules: tuple = RULES) -> Column:
    """The longest rule that fits, as a struct of ``size, rule, verdict``; null if none fits.

    A rule fits its host and all subdomains if the path starts with the rule's path.
    """
    fitting = [F.when(((host == h) | host.endswith("." + h)) & path.startswith(p),
                      F.struct(F.lit(len(h) + len(p)).alias("size"), F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
               for h, p, v in rules]
    return F.array_max(F.array(*fitting))


def parent_edges(hosts: DataFrame) -> DataFrame:
    """``src, dst`` from each host to its parent domain, from there to the next one, and so on.

    Top-level domains join nothing, as a suffix without a dot is no site; neither do IP addresses.
    """
    labels = F.split("host", r"\.")
    suffix = lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    named = hosts.filter(~F.col("host").startswith("[") & ~F.col("host").rlike(r"(^|\.)[0-9]+(:[0-9]*)?$") & (F.size(labels) > 1))
    steps = F.transform(F.sequence(F.lit(1), F.size(labels) - 1), lambda i: F.struct(suffix(i).alias("src"), suffix(i + 1).alias("dst")))
    return named.select(F.explode(steps).alias("step")).select("step.*").filter(F.col("dst").rlike(r"[^.]\.[^.]")).distinct()


def host_edges(pages: DataFrame, hosts: DataFrame) -> DataFrame:
    """``src, dst, n`` between different hosts, from ``host, html`` and the hosts that have pages."""
    found = F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1)))
    linked = pages.select(F.col("host").alias("src"), found.alias("to"))
    to = F.when(F.col("to").startswith("//"), F.concat(F.lit("http:"), "to")).otherwise(F.col("to"))
    linked = linked.select("src", host_and_path(to)[0].alias("dst"))
    site = parent_edges(hosts)
    both = linked.unionByName(site).unionByName(site.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.filter("src != '' and dst != '' and src != dst").groupBy("src", "dst").agg(F.count("*").alias("n"))


def spread(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """``host, side, score``: personalised PageRank from the seeds ``host, side, seed`` of each side.

    Trust (side 0) follows the edges, distrust (side 1) runs against them. A score that
    reaches a host without further edges stays there.
    """
    way = lambda side, a, b: edges.select(F.lit(side).alias("side"), F.col(a).alias("host"), F.col(b).alias("to"), "n")
    ways = way(0, "src", "dst").unionByName(way(1, "dst", "src"))
    out = ways.groupBy("side", "host").agg(F.sum("n").alias("all"))
    ways = stored(ways.join(out, ["side", "host"]).select("side", "host", "to", (F.col("n") / F.col("all")).alias("share")), "host_ways")
    start = seeds.select("host", "side", (F.col("seed") * (1 - FOLLOW)).alias("score"))
    if seeds.isEmpty():
        return start
    scores = seeds.select("host", "side", F.col("seed").alias("score"))
    while True:
        before = scores
        for _ in range(STEPS):
            moved = scores.join(ways, ["side", "host"]).select(F.col("to").alias("host"), "side", (F.col("score") * F.col("share") * FOLLOW).alias("score"))
            scores = moved.unionByName(start).groupBy("host", "side").agg(F.sum("score").alias("score"))
        scores = scores.checkpoint()
        change = (scores.unionByName(before.withColumn("score", -F.col("score"))).groupBy("host", "side").agg(F.abs(F.sum("score")).alias("d"))
                  .agg(F.sum("d")).first()[0])
        if (change or 0) < SETTLED:
            return scores


def judge_pages(pages: DataFrame, rules: tuple = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, trust, distrust`` for each row of ``page_id, url, html``.

    Each host is a seed of trust by the number of its pages that rules allow, and of distrust
    by the number that they block. A page without a fitting rule gets its host's verdict:
    ``block`` if distrust outweighs trust and is more than ``FAINT`` of an average seed, else
    ``allow``, also for a host that nothing reaches and for a page without a host.
    Repeated rows are judged each; a null html has no links.
    """
    host, path = host_and_path(F.col("url"))
    judged = stored(pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("best", best_rule(F.col("host"), F.col("path"), rules))
                    .select("page_id", "host", "path", "best.rule", F.col("best.verdict").alias("ruled")), "ruled_pages")
    hosts = judged.filter("host != ''").groupBy("host").agg(
        F.count_if(F.col("ruled") == "allow").alias("allowed"), F.count_if(F.col("ruled") == "block").alias("blocked"))
    weights = stored(hosts.select("host", F.posexplode(F.array("allowed", "blocked")).alias("side", "pages")).filter("pages > 0"), "host_seeds")
    sides = weights.groupBy("side").agg(F.sum("pages").alias("pages"), F.count("*").alias("hosts")).collect()
    total, seeded = {r.side: r.pages for r in sides}, {r.side: r.hosts for r in sides}
    seeds = weights.select("host", "side", (F.col("pages") / F.when(F.col("side") == 0, total.get(0, 1)).otherwise(total.get(1, 1))).alias("seed"))
    edges = host_edges(pages.select(host.alias("host"), "html"), hosts.select("host"))
    # Each side spreads a sum of 1; by its share of the ruled pages, a page weighs the same on both.
    part = lambda k: total.get(k, 0) / max(sum(total.values()), 1)
    score = lambda k: F.coalesce(F.sum(F.when(F.col("side") == k, F.col("score"))), F.lit(0.0)) * part(k)
    scores = spread(edges, seeds).groupBy("host").agg(score(0).alias("trust"), score(1).alias("distrust"))
    least = FAINT * part(1) / seeded.get(1, 1)
    bad = (F.col("distrust") > DISTRUSTED * (F.col("trust") + F.col("distrust"))) & (F.col("distrust") > least)
    return (judged.join(scores, "host", "left")
            .select("page_id", "host", "path", "rule", F.coalesce("ruled", F.when(bad, "block").otherwise("allow")).alias("verdict"),
                    F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust")))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts on the table ``pages`` in folder ``root``."""
    return judge_pages(spark.read.parquet(f"{root}/pages.parquet"))
