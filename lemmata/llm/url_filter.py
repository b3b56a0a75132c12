"""Judge URLs by explicit rules and, where none fits, by what is known of their path template.

The paths of each host form a tree. Segments that vary become wildcards, branches that fare alike are
merged, and a template is rejected when most of its labelled URLs are, smoothed by its host and by all URLs.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lemmata.llm.tables import materialize


class Rule(NamedTuple):
    """Judges URLs of ``host`` and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str  # allow or block


#: Top-level domains and sections whose quality is known.
RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)
# A segment is kept as it is if it has at least this share of the URLs beside it.
LITERAL_SHARE = 0.05
# A branch is merged with those beside it unless its labels differ by more standard errors.
MERGE_ERRORS = 2.0
# Labelled URLs that the parent's purity counts for.
PRIOR_WEIGHT = 5.0


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """``name`` and ``verdict`` of the longest rule that fits, or null. At most some hundred rules are meant."""
    found = F.lit(None).cast("struct<name:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def path_templates(paths: DataFrame) -> DataFrame:
    """Add ``template`` to distinct rows of ``host``, ``path`` and ``n``, how many URLs have them.

    A segment stays if it has LITERAL_SHARE of the URLs beside it, and two at least; else it becomes ``*``.
    Segments lie beside each other if host, depth and the kind of segment before them agree.
    """
    # Digits count as one, so that numbered parents have their children in common.
    kind = F.transform(F.split("path", "/"), lambda s, i: F.struct(F.regexp_replace(s, "[0-9]+", "0").alias("kind"), s.alias("segment")))
    segments = (
        paths.select("host", "path", "n", F.explode(F.array(kind)).alias("all"))
        .select("host", "path", "n", "all", F.posexplode("all").alias("depth", "own"))
        .select("host", "path", "n", "depth", "own.segment", F.coalesce(F.get("all", F.col("depth") - 1)["kind"], F.lit("")).alias("parent"))
    )
    node = ["host", "depth", "parent"]
    children = segments.groupBy(*node, "segment").agg(F.sum("n").alias("own"))
    totals = children.groupBy(*node).agg(F.sum("own").alias("all"))
    literal = children.join(totals, node).where((F.col("own") >= LITERAL_SHARE * F.col("all")) & (F.col("own") > 1))
    named = segments.join(literal.select(*node, "segment", F.lit(True).alias("literal")), [*node, "segment"], "left")
    part = F.struct("depth", F.when(F.col("literal"), F.col("segment")).otherwise("*").alias("part"))
    template = F.array_join(F.array_sort(F.collect_list(part))["part"], "/")
    return paths.join(named.groupBy("host", "path").agg(template.alias("template")), ["host", "path"])


def template_purity(templates: DataFrame) -> DataFrame:
    """``purity`` of each ``host`` and ``template``: the smoothed share of its labelled URLs that are allowed.

    ``templates`` has rows with ``allowed`` and ``blocked`` counts. Branches beside each other have the same
    template but for the words in it; one that fares like all of them is judged by their labels together.
    """
    counts = [F.sum(c).alias(c) for c in ("allowed", "blocked")]
    own = templates.groupBy("host", "template").agg(*counts)
    own = materialize(own.withColumn("shape", F.regexp_replace("template", "[^/]+", "*")), "templates")
    labelled = F.col("allowed") + F.col("blocked")

    def smoothed(prior) -> Column:
        return (F.col("allowed") + PRIOR_WEIGHT * prior) / (labelled + PRIOR_WEIGHT)

    overall = own.agg(*counts).select(smoothed(F.lit(0.5))).first()[0]
    hosts = own.groupBy("host").agg(*counts).select("host", smoothed(F.lit(0.5 if overall is None else overall)).alias("of_host"))
    merged = own.groupBy("host", "shape").agg(F.sum("allowed").alias("a"), F.sum("blocked").alias("b"))
    p = (F.col("a") + 1) / (F.col("a") + F.col("b") + 2)
    error = F.sqrt(p * (1 - p) * F.greatest(labelled, F.lit(1)))
    alike = F.abs(F.col("allowed") - p * labelled) <= MERGE_ERRORS * error
    joined = own.join(merged, ["host", "shape"]).join(hosts, "host")
    of_merged = (F.col("a") + PRIOR_WEIGHT * F.col("of_host")) / (F.col("a") + F.col("b") + PRIOR_WEIGHT)
    return joined.select("host", "template", F.when(alike, of_merged).otherwise(smoothed(F.col("of_host"))).alias("purity"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES, least_purity: float = 0.5) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``template``, ``purity`` and ``verdict`` to rows with a ``url``.

    The longest fitting rule decides. Without one, a URL is blocked if its template's purity is below
    ``least_purity``; the URLs that rules judge are the labels. Null and malformed URLs have an empty host and
    path and are judged together. Columns with the added names are replaced.
    """
    added = ["host", "path", "rule", "template", "purity", "verdict"]
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    placed = pages.drop(*added).withColumns({"host": host, "path": path})
    rule = fitting_rule(F.col("host"), F.col("path"), rules)
    labels = [F.count_if(rule["verdict"] == v).alias(name) for name, v in (("allowed", "allow"), ("blocked", "block"))]
    paths = materialize(
        pages.select(host.alias("host"), path.alias("path")).groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"), *labels), "paths"
    )
    templates = materialize(path_templates(paths), "path-templates")
    judged = templates.join(template_purity(templates), ["host", "template"]).select("host", "path", "template", "purity")
    learned = F.when(F.col("purity") < least_purity, "block").otherwise("allow")
    return (
        placed.join(judged, ["host", "path"], "left")
        .withColumn("__rule", F.explode(F.array(rule)))
        .withColumns({"rule": F.col("__rule")["name"], "verdict": F.coalesce(F.col("__rule")["verdict"], learned)})
        .select(*[c for c in pages.columns if c not in added], *added)
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule or template."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "template", "purity")
