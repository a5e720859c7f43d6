"""URL filter: explicit rules first, then what the labelled URLs of a host say about its path templates.

The paths of a host form a tree. Numbers, and segments that few URLs share, become wildcards. A branch whose
share of blocked URLs does not differ from that of the branch above by more than chance is merged with it.
A template is rejected when it has labelled URLs of its own and the smoothed share of blocked ones is high.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: (verdict, host with subdomains, beginning of the path).
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

#: A segment is kept as it is if so many URLs of the host have it at that depth, or so many labelled ones, or on a small
#: host this share of them. A name too many does no harm, since branches that do not differ are judged as one.
COMMON, COMMON_LABELLED, COMMON_SHARE = 20, 5, 0.02
#: Expected share of blocked URLs without evidence, and how many labelled URLs that expectation counts for.
PRIOR, PRIOR_WEIGHT = 0.1, 4.0
#: Standard deviations by which a branch must differ to be judged by itself.
DIFFERS = 2.0
#: Templates with at least this smoothed share of blocked URLs are rejected.
REJECT = 0.8

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path; both are empty for NULL and for text without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _UPPER.lower())
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """A struct (rule, verdict) of the longest rule that fits, or NULL."""
    found = F.lit(None)
    for verdict, name, start in sorted(rules, key=lambda rule: len(rule[1] + rule[2])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _shape(path: Column) -> Column:
    return F.regexp_replace(path, "[0-9]+", "0")


def host_templates(urls: DataFrame) -> DataFrame:
    """(host, shape, template) for each distinct path shape; ``urls`` has (host, shape, n, blocked, allowed)."""
    segments = F.filter(F.split("shape", "/"), lambda s: s != "")
    labelled = (F.col("blocked") + F.col("allowed")).alias("labelled")
    rows = urls.select("host", "shape", "n", labelled, F.posexplode(segments).alias("depth", "segment"))
    here = rows.groupBy("host", "depth", "segment").agg(F.sum("n").alias("here"), F.sum("labelled").alias("labelled"))
    every = here.groupBy("host", "depth").agg(F.sum("here").alias("every"))
    common = (F.col("here") >= COMMON) | (F.col("labelled") >= COMMON_LABELLED) | (F.col("here") >= COMMON_SHARE * F.col("every"))
    kept = here.join(every, ["host", "depth"]).where(common)
    kept = kept.where(~F.col("segment").rlike("^0")).select("host", "depth", "segment", F.lit(True).alias("kept"))
    named = rows.join(kept, ["host", "depth", "segment"], "left")
    name = F.struct("depth", F.when(F.col("kept"), F.col("segment")).otherwise("*").alias("name"))
    template = F.transform(F.array_sort(F.collect_list(name)), lambda part: part["name"])
    return named.groupBy("host", "shape").agg(template.alias("template"))


def judge_templates(urls: DataFrame) -> DataFrame:
    """(host, shape, template, blocked_share): the smoothed share of blocked URLs on the template of each path shape.

    It is ``PRIOR`` for a template without labelled URLs, whatever the branches above it have.
    """
    empty = F.array().cast("array<string>")
    shapes = urls.join(host_templates(urls), ["host", "shape"], "left")
    shapes = shapes.withColumn("template", F.coalesce("template", empty))
    prefixes = F.transform(F.sequence(F.lit(0), F.size("template")), lambda i: F.slice("template", F.lit(1), i))
    tree = shapes.groupBy("host", "template").agg(F.sum("blocked").alias("blocked"), F.sum("allowed").alias("allowed"))
    branches = tree.withColumn("branch", F.explode(prefixes))
    sums = branches.groupBy("host", "branch").agg(
        F.sum("blocked").cast("double").alias("blocked"),
        F.sum(F.col("blocked") + F.col("allowed")).cast("double").alias("known"),
    )
    own = (F.col("blocked") + F.col("allowed")).alias("own")
    above = branches.select("host", "template", "branch", own).join(sums, ["host", "branch"])
    way = F.array_sort(F.collect_list(F.struct(F.size("branch").alias("depth"), "blocked", "known")))

    def step(share: Column, branch: Column) -> Column:
        expected = branch["known"] * share
        spread = F.sqrt(expected * (1 - share))
        own = (branch["blocked"] + PRIOR_WEIGHT * share) / (branch["known"] + PRIOR_WEIGHT)
        return F.when(F.abs(branch["blocked"] - expected) > DIFFERS * spread, own).otherwise(share)

    judged = above.groupBy("host", "template").agg(way.alias("way"), F.max("own").alias("own"))
    share = F.when(F.col("own") > 0, F.aggregate("way", F.lit(PRIOR), step)).otherwise(PRIOR)
    judged = judged.select("host", "template", share.alias("blocked_share"))
    return shapes.select("host", "shape", "template").join(judged, ["host", "template"])


def _labelled_shapes(labelled: DataFrame) -> DataFrame:
    """The counts that ``judge_templates`` takes, of URLs that are labelled one by one."""
    host, path = split_url(F.col("url"))
    known = labelled.where("blocked is not null").select(host.alias("host"), _shape(path).alias("shape"), "blocked")
    return known.groupBy("host", "shape").agg(
        F.count("*").alias("n"), F.count_if("blocked").alias("blocked"), F.count_if(~F.col("blocked")).alias("allowed")
    )


def filter_urls(
    pages: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    rules=RULES,
    labelled: DataFrame | None = None,
) -> DataFrame:
    """(id, host, path, rule, verdict, template, blocked_share) for every row of ``pages``.

    The verdict is that of the longest fitting rule; URLs that a rule decides are the labelled ones, and the others get the verdict
    of their template, which without evidence is ``allow``. Missing and malformed URLs have an empty host and path and are one
    template. Repeated rows count as often as they occur; other columns are ignored.

    ``labelled`` adds evidence that no rule states, such as URLs judged by hand: rows of (url, blocked), without effect
    where ``blocked`` is NULL. It weighs as much as the URLs that rules decide, and never overrules a rule.
    """
    host, path = split_url(F.col(url_column))
    rows = pages.select(F.col(id_column), host.alias("host"), path.alias("path"))
    rows = rows.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules)).withColumn("shape", _shape(F.col("path")))
    blocked, allowed = (F.count_if(F.col("found.verdict") == verdict) for verdict in ("block", "allow"))
    counted = rows.groupBy("host", "shape").agg(F.count("*").alias("n"), blocked.alias("blocked"), allowed.alias("allowed"))
    if labelled is not None:
        both = counted.union(_labelled_shapes(labelled))
        counted = both.groupBy("host", "shape").agg(*[F.sum(name).alias(name) for name in ("n", "blocked", "allowed")])
    judged = rows.join(judge_templates(counted), ["host", "shape"], "left")
    verdict = F.when(F.col("blocked_share") >= REJECT, "block").otherwise("allow")
    return judged.select(
        id_column,
        "host",
        "path",
        "found.rule",
        F.coalesce("found.verdict", verdict).alias("verdict"),
        F.concat(F.lit("/"), F.array_join("template", "/")).alias("template"),
        "blocked_share",
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on the URL of every page."""
    return filter_urls(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url"))
