"""Filter web addresses by the path templates of each host.

The paths of a host form a tree of segments. Segments that carry too few of a branch's addresses
(page numbers, titles) are generalised to a wildcard, and branches whose share of blocked
addresses doesn't differ significantly from their siblings' are merged with them. Addresses that a
given rule decides are the labelled ones; a template's share of blocked addresses, smoothed
towards that of the same template on all hosts, decides the rest.

All counts are aggregated before they are joined back, so a host with a large share of all
addresses is no single task.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.session import materialize

WILDCARD = "*"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty if there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, else null. A rule is a host with a path, like ``net/es/``; it
    fits the host and its subdomains if the path starts with the rule's."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, slash, start = rule.partition("/")
        fits.append(F.when(((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _block_share(blocked: Column, labelled: Column, prior: Column, weight: float) -> Column:
    return (blocked + weight * prior) / (labelled + weight)


def judge_urls(
    pages: DataFrame, rules: dict[str, str], depth: int = 2, least_share: float = 0.02, least_pages: int = 5, smoothing: float = 10.0, block_from: float = 0.8
) -> DataFrame:
    """Allow or block every address of ``pages`` (page_id, url).

    ``rules`` maps rules to ``allow`` or ``block``. Returns page_id, host, path, rule (null if
    none fits), template, block_share and verdict; other columns are dropped. Paths are
    generalised down to ``depth`` segments and share the template below. A segment stays literal
    if it holds at least ``least_pages`` addresses and ``least_share`` of its branch. Rows are
    judged one by one, repeated ones alike; a null address has an empty host and path. Without
    any labelled address everything undecided is allowed.
    """
    url = F.col("url")
    parsed = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"))
    parsed = parsed.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    decided = reduce(lambda out, r: F.when(F.col("rule") == r, F.lit(rules[r])).otherwise(out), rules, F.lit(None).cast("string"))
    parsed = materialize(parsed.withColumn("decided", decided))
    segment = F.filter(F.split("path", "/"), lambda s: s != "")
    rows = parsed.withColumn("segments", segment).withColumn("template", F.lit(""))
    for level in range(depth):
        rows = _descend(rows.withColumn("segment", F.get("segments", F.lit(level))), least_share, least_pages)
    counts = rows.groupBy("host", "template").agg(F.count("decided").alias("labelled"), F.count_if(F.col("decided") == "block").alias("blocked"))
    everywhere = counts.groupBy("template").agg(F.sum("labelled").alias("all_labelled"), F.sum("blocked").alias("all_blocked"))
    total = counts.agg(F.coalesce(F.sum("blocked") / F.greatest(F.sum("labelled"), F.lit(1)), F.lit(0.0)).alias("overall"))
    shared = everywhere.crossJoin(F.broadcast(total)).select(
        "template", _block_share(F.col("all_blocked"), F.col("all_labelled"), F.col("overall"), smoothing).alias("prior")
    )
    shares = counts.join(shared, "template").select(
        "host", "template", _block_share(F.col("blocked"), F.col("labelled"), F.col("prior"), smoothing).alias("block_share")
    )
    own = F.when(F.col("block_share") >= block_from, "block").otherwise("allow")
    return rows.join(shares, ["host", "template"]).select(
        "page_id", "host", "path", "rule", "template", "block_share", F.coalesce("decided", own).alias("verdict")
    )


def _descend(rows: DataFrame, least_share: float, least_pages: int) -> DataFrame:
    """Append to each template the next segment, literal or as a wildcard."""
    blocked = F.count_if(F.col("decided") == "block")
    branches = rows.where("segment IS NOT NULL").groupBy("host", "template", "segment").agg(
        F.count("*").alias("pages"), F.count("decided").alias("labelled"), blocked.alias("blocked")
    )
    parents = branches.groupBy("host", "template").agg(
        F.sum("pages").alias("all_pages"), F.sum("labelled").alias("all_labelled"), F.sum("blocked").alias("all_blocked")
    )
    rest = F.greatest(F.col("all_labelled") - F.col("labelled"), F.lit(1))
    rate, other = F.col("blocked") / F.greatest("labelled", F.lit(1)), (F.col("all_blocked") - F.col("blocked")) / rest
    pooled = F.col("all_blocked") / F.greatest("all_labelled", F.lit(1))
    spread = F.sqrt(pooled * (1 - pooled) * (1 / F.greatest("labelled", F.lit(1)) + 1 / rest))
    literal = (
        branches.join(parents, ["host", "template"])
        .where((F.col("pages") >= least_pages) & (F.col("pages") >= least_share * F.col("all_pages")))
        .where((F.col("all_labelled") == 0) | (F.abs(rate - other) > 2 * spread))
        .select("host", "template", "segment", F.lit(True).alias("literal"))
    )
    step = F.when(F.col("segment").isNull(), "").when(F.col("literal"), F.concat(F.lit("/"), "segment")).otherwise("/" + WILDCARD)
    return rows.join(literal, ["host", "template", "segment"], "left").withColumn("template", F.concat("template", step)).drop("segment", "literal")
