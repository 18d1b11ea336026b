"""URL filters: hand-made rules first, then trust and distrust spread over links between hosts.

Hosts whose pages the rules mostly allow are trusted seeds, those mostly blocked are distrusted
ones. Trust follows links forward, distrust follows them backward (who links to a blocked host is
suspect), each as a PageRank that keeps returning to its seeds. That divides the distrust of a
blocked host among all that link to it, so a host also has the distrust of the company it keeps:
the mean over its own links, however many others link to the same hosts. The larger counts. Pages
without a rule get the verdict of their host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelwise.session import checkpoint_root, join_path

#: Rules (host and path prefix) with their verdicts. The longest rule that fits decides.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block",
         "org/fr/": "allow"}

#: Share of a host's score that it passes on.
DAMPING = 0.85

#: Scores are settled when no host can expect more than this on top of its score.
SETTLED = 0.01

#: Steps planned together before their result is written out. An even number, as scores may swing
#: between a host and its domain.
STEPS_AT_ONCE = 2

#: Distrust in excess of trust, as a share of what a wholly blocked host has, that blocks a host.
BLOCKED_FROM = 0.5

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: The host in an HTML attribute that holds an absolute address.
LINK = r"""(?i)(?:href|src|action)\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, in lower case; else empty."""
    host = F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, CAPITALS, CAPITALS.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """The path of a URL without query and fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: dict[str, str]) -> Column:
    """The longest rule that fits ``host`` (or a domain above it) and ``path``; else null."""
    fits = []
    for rule in sorted(rules, key=lambda rule: (-len(rule), rule)):
        host, _, path = rule.partition("/")
        fits.append(F.when(((F.col("host") == host) | F.col("host").endswith(f".{host}"))
                           & F.col("path").startswith(f"/{path}"), rule))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def host_links(pages: DataFrame) -> DataFrame:
    """Distinct links (source, target) between hosts.

    A host links to those that its pages' HTML names in absolute addresses. Hosts and the domain
    right above them belong to one site and count as linked both ways.
    """
    named = F.when(F.col("html").contains("//"), F.regexp_extract_all("html", F.lit(LINK), 1))
    linked = pages.select("host", F.explode(F.array_distinct(named)).alias("target")).select(
        F.col("host").alias("source"),
        F.translate("target", CAPITALS, CAPITALS.lower()).alias("target")).distinct()
    above = F.regexp_extract("host", r"^[^.]+\.(.+\..+)$", 1)
    site = pages.select("host").distinct().select("host", above.alias("above"))
    return (linked.union(site).union(site.select("above", "host"))
            .filter("source != '' and target != '' and source != target").distinct())


def host_scores(pages: DataFrame, links: DataFrame) -> DataFrame:
    """``trust`` and ``distrust`` of every host, 1 for one that keeps all it starts with.

    ``pages`` has host and verdict (of its rule, or null). A host starts with the share of its
    pages that are allowed less the share that is blocked. ``distrust`` is the larger of what
    blocked hosts divide among those that link to them and the mean over a host's own links.
    """
    checkpoint_root(pages.sparkSession)
    balance = F.avg(F.when(F.col("verdict") == "allow", 1.0).when(
        F.col("verdict") == "block", -1.0).otherwise(0.0))
    seeds = pages.groupBy("host").agg(balance.alias("balance")).select("host", F.explode(
        F.create_map(F.lit("trust"), F.greatest("balance", F.lit(0.0)),
                     F.lit("distrust"), F.greatest(-F.col("balance"), F.lit(0.0)),
                     F.lit("company"), F.greatest(-F.col("balance"), F.lit(0.0))))
        .alias("kind", "seed")).filter("seed > 0").checkpoint()
    # distrusted hosts keep their own score as company, so it never exceeds 1
    judged = seeds.filter("kind = 'company'").select(F.col("host").alias("source"))
    company = links.join(judged, "source", "left_anti")
    links = (links.select(F.lit("trust").alias("kind"), "source", "target",
                          F.col("source").alias("shared_by"))
             .union(links.select(F.lit("distrust"), "target", "source", "target"))
             .union(company.select(F.lit("company"), "target", "source", "source")))
    degree = links.groupBy("kind", "shared_by").agg(F.count("*").alias("links"))
    links = links.join(degree, ["kind", "shared_by"]).drop("shared_by").checkpoint()
    start = seeds.select("kind", "host", F.col("seed").alias("score"))
    scores, change, rounds = start, 1.0, 0
    # each step passes DAMPING of the last change on, so this much of it is still to come
    to_come = DAMPING ** STEPS_AT_ONCE / (1 - DAMPING ** STEPS_AT_ONCE)
    while change and change * to_come > SETTLED:
        before = scores
        for _ in range(STEPS_AT_ONCE):
            # broadcast tables would pile up on the driver, one a step
            passed = (links.join(scores.withColumnRenamed("host", "source").hint("merge"),
                                 ["kind", "source"])
                      .select("kind", F.col("target").alias("host"),
                              (F.col("score") / F.col("links") * DAMPING).alias("score")))
            scores = passed.union(start).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        scores = scores.checkpoint()
        moved = (scores.union(before.withColumn("score", -F.col("score")))
                 .groupBy("kind", "host").agg(F.sum("score").alias("change")))
        change = moved.agg(F.max(F.abs("change"))).first()[0]
        rounds += 1
        if rounds == 2 and change * to_come > SETTLED:
            # Within a site the change only dwindles by the damping from here on, so all that is
            # to come can be added at once. The steps after it put right what differs elsewhere;
            # adding it again and again could keep them from settling.
            ahead = moved.select("kind", "host", F.col("change") * to_come)
            scores = (scores.union(ahead).groupBy("kind", "host")
                      .agg(F.sum("score").alias("score")).checkpoint())
    return scores.groupBy("host").agg(*[
        F.sum(F.when(F.col("kind") == kind, F.col("score")).otherwise(0.0)).alias(kind)
        for kind in ("trust", "distrust", "company")]).select(
        "host", "trust", F.greatest("distrust", "company").alias("distrust"))


def judge_urls(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """page_id, host, path, rule, verdict and the host's trust and distrust for every page.

    ``pages`` has page_id, url and html. A null URL, or one without ``://``, has an empty host and
    path, fits no rule and is allowed. Repeated rows each give a row.
    """
    verdicts = F.create_map(*[F.lit(x) for item in rules.items() for x in item])
    parsed = (pages.select("page_id", "html", host_of(F.col("url")).alias("host"),
                           path_of(F.col("url")).alias("path"))
              .withColumn("rule", matching_rule(rules)))
    judged = parsed.drop("html").withColumn("verdict", F.try_element_at(verdicts, F.col("rule")))
    scores = host_scores(judged.filter("host != ''"), host_links(parsed.select("host", "html")))
    blocked = F.col("distrust") - F.col("trust") >= BLOCKED_FROM
    return judged.join(scores, "host", "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("verdict", F.when(blocked, "block").otherwise("allow")).alias("verdict"),
        *[F.coalesce(name, F.lit(0.0)).alias(name) for name in ("trust", "distrust")])


def run_url_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A verdict for the URL of every page."""
    return judge_urls(spark.read.parquet(join_path(tables_dir, "pages.parquet")))
