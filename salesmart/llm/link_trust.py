"""Which pages to keep by their address: stated rules first, then trust spread over links.

Pages that no rule covers are judged by their host. Hosts whose pages mostly
fall under an allow rule are trusted, those whose pages mostly fall under a
block rule are not. Trust follows links as a personalised PageRank; distrust
follows them backwards, from a blocked host to those that link to it, in
proportion to how much of the linking host leads there. So it matters neither
how many others link to a blocked host, nor that a large host has a few bad
links. A host with more distrust than trust, above a threshold, is blocked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.storage import stored

#: Verdict, host and start of the path. The longest fitting rule decides.
RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]
DAMPING = 0.85  # share of a score that links pass on
SETTLED = 1e-6  # scores are final once none grows by more between two writes
STORE_EVERY = 4  # turns between writes of the scores, which keep plans short
DISTRUST = 0.06  # least distrust of a blocked host; one with links to untrusted hosts only has 0.1275
LINK = r"""(?i)(?:href|src)\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


def address(url) -> tuple[F.Column, F.Column]:
    """Host and path of a url; both empty if it is null or has no '://'."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(url, r"(?s)^.*?://", ""))
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def by_rule(rules: list[tuple[str, str, str]], host, path) -> tuple[F.Column, F.Column]:
    """The longest rule that fits host and path, as text, and its verdict; null without one."""
    rule = verdict = F.lit(None).cast("string")
    for kind, domain, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(start)
        rule = F.when(fits, F.lit(domain + start)).otherwise(rule)
        verdict = F.when(fits, F.lit(kind)).otherwise(verdict)
    return rule, verdict


def host_scores(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """trust and distrust of every host that either reaches.

    seeds has host and kind ('trust' or 'distrust'), links has source, target,
    n and part (the share of the source's pages that leads to the target). A
    host's own seed counts 1 - DAMPING, and each turn adds what links bring:
    trust is split among the targets in proportion to n, and distrust is the
    mean over the source's pages. Untrusted hosts get no more from each other.
    Turns go on until the scores settle; every turn damps what is under way, so
    they do on any links.
    """
    total = links.groupBy("source").agg(F.sum("n").alias("total"))
    forward = links.join(total, "source").select(
        F.lit("trust").alias("kind"),
        F.col("source").alias("host"),
        F.col("target").alias("to"),
        (F.col("n") / F.col("total")).alias("share"),
    )
    untrusted = seeds.where("kind = 'distrust'").select(F.col("host").alias("source"))
    back = links.join(untrusted, "source", "left_anti").select(
        F.lit("distrust").alias("kind"), F.col("target").alias("host"), F.col("source").alias("to"), F.col("part").alias("share")
    )
    steps = stored(forward.union(back), "host-links")
    start = stored(seeds.select("kind", "host", F.lit(1 - DAMPING).alias("score")), "seed-hosts")
    scores, growth = start, 0.0 if steps.isEmpty() else 1.0
    while growth > SETTLED:
        before = scores.withColumnRenamed("score", "before")
        for _ in range(STORE_EVERY):
            moved = scores.join(steps, ["kind", "host"])
            moved = moved.select("kind", F.col("to").alias("host"), (DAMPING * F.col("score") * F.col("share")).alias("score"))
            scores = start.union(moved).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        scores = stored(scores, "host-scores")
        grown = F.max(F.col("score") - F.coalesce("before", F.lit(0.0)))
        growth = scores.join(before, ["kind", "host"], "left").agg(grown).first()[0] or 0.0
    of = {k: F.sum(F.when(F.col("kind") == k, F.col("score")).otherwise(0.0)).alias(k) for k in ("trust", "distrust")}
    return scores.groupBy("host").agg(*of.values())


def judge_pages(pages: DataFrame, rules: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """host, path, rule and verdict of every row of pages (page_id, url, html).

    Pages without a host are allowed unless a rule fits; null html has no
    links; links within a host don't count. Repeated rows are judged each.
    """
    host, path = address(F.col("url"))
    links = F.transform(F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(LINK), F.lit(1)), F.lower)
    links = F.array_remove(F.array_distinct(links), host)
    rows = pages.select("page_id", host.alias("host"), path.alias("path"), links.alias("links"))
    rule, verdict = by_rule(RULES if rules is None else rules, F.col("host"), F.col("path"))
    rows = stored(rows.withColumns({"rule": rule, "ruled": verdict}), "addresses")
    named = rows.where("host <> ''")
    ends = named.select("host", F.explode("links").alias("target"), (1 / F.size("links")).alias("part"))
    ends = ends.groupBy("host", "target").agg(F.count("*").alias("n"), F.sum("part").alias("part"))
    share = {k: F.avg(F.when(F.col("ruled") == k, 1.0).otherwise(0.0)) for k in ("allow", "block")}
    kind = F.when(share["allow"] > 0.5, "trust").when(share["block"] > 0.5, "distrust")
    hosts = stored(named.groupBy("host").agg(kind.alias("kind"), F.count("*").alias("pages")), "hosts")
    links = stored(
        ends.join(hosts, "host").select(F.col("host").alias("source"), "target", "n", (F.col("part") / F.col("pages")).alias("part")),
        "links",
    )
    # Hosts without pages here, as blocked ones often are, follow the rules for whole hosts.
    unseen = links.select(F.col("target").alias("host")).distinct().join(hosts, "host", "left_anti")
    whole = by_rule(RULES if rules is None else rules, F.col("host"), F.lit("/"))[1]
    unseen = unseen.select("host", F.when(whole == "allow", "trust").when(whole == "block", "distrust").alias("kind"))
    seeds = hosts.select("host", "kind").union(unseen).where("kind IS NOT NULL")
    scores = host_scores(seeds, links)
    blocked = scores.where((F.col("distrust") >= DISTRUST) & (F.col("distrust") > F.col("trust")))
    judged = rows.join(blocked, "host", "left")
    by_host = F.when(F.col("distrust").isNotNull(), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("ruled", by_host).alias("verdict"))


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdict on every page's address."""
    return judge_pages(spark.read.parquet(f"{source_dir}/pages.parquet"))
