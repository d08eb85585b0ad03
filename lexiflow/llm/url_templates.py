"""URL screening by rules, and by path templates learned from what the rules decide.

A path becomes a shape: segments that hold a digit turn into wildcards. The shapes of a host form a
tree, which is generalised from the top, a level at a time. The segments below a node turn into one
wildcard where they are variable, that is nearly as many as the pages below it. They also merge
where at least ``LEAST_BRANCHES`` of them hold pages that rules decide: then those whose blocked share
does not differ from the common share by more than chance become a wildcard, together with segments
that no rule has touched. A single blocked section says nothing about its neighbours. A template is
rejected when the blocked share of its ruled pages, smoothed towards ``PRIOR``, is high.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiflow.llm.tables import Scratch

URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
MANY_BRANCHES = 10
BRANCH_SHARE = 0.3
LEAST_BRANCHES = 2
LEVELS = 8
PRIOR = 0.1
PRIOR_WEIGHT = 5
LEAST_PURITY = 0.8


def _rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null where none does."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, rule in sorted(rules, key=lambda r: len(r[1])):
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rest)
        name = F.when(fits, F.lit(rule)).otherwise(name)
        verdict = F.when(fits, F.lit(decision)).otherwise(verdict)
    return name, verdict


def _templates(shapes: DataFrame) -> DataFrame:
    """``host, shape, template, ruled, blocked`` from ``host, shape, n, ruled, blocked``."""
    scratch = Scratch(shapes.sparkSession)
    parts = F.filter(F.split("shape", "/"), lambda part: part != "")
    deep = F.concat(F.slice(parts, 1, LEVELS - 1), F.array(F.lit("**")))
    tree = scratch.keep(shapes.withColumns({"parts": F.when(F.size(parts) > LEVELS, deep).otherwise(parts), "template": F.lit("")}), "shapes")
    node, counts = ["host", "template"], ["n", "ruled", "blocked"]
    for level in range(tree.agg(F.max(F.size("parts"))).first()[0] or 0):
        tree = tree.withColumn("part", F.get("parts", F.lit(level)))
        # Both are written, so that the joins read plain shuffles and a host with many pages can be split.
        branches = scratch.keep(tree.where("part is not null").groupBy(*node, "part").agg(*(F.sum(c).alias(c) for c in counts)), "branches")
        nodes = scratch.keep(branches.groupBy(*node).agg(
            F.count("*").alias("branches"), F.count_if(F.col("ruled") > 0).alias("voters"), F.sum("n").alias("pages"),
            (F.sum("blocked") / F.greatest(F.sum("ruled"), F.lit(1))).alias("share")), "nodes")
        variable = (F.col("branches") >= MANY_BRANCHES) & (F.col("branches") >= BRANCH_SHARE * F.col("pages"))
        size = F.greatest("ruled", F.lit(1))
        chance = 2 * F.sqrt(F.col("share") * (1 - F.col("share")) / size)
        alike = (F.col("ruled") == 0) | (F.abs(F.col("blocked") / size - F.col("share")) <= chance)
        merged = variable | ((F.col("voters") >= LEAST_BRANCHES) & alike)
        steps = branches.join(nodes, node).select(*node, "part", F.when(merged, "*").otherwise(F.col("part")).alias("step"))
        following = tree.join(steps, [*node, "part"], "left").withColumn("template", F.concat_ws("/", "template", "step"))
        tree = scratch.keep(following.drop("part", "step"), "shapes")
    return tree.select("host", "shape", "template", "ruled", "blocked")


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], page_id: str = "page_id", url: str = "url") -> DataFrame:
    """A verdict for every URL: ``page_id, host, path, rule, verdict, template, purity``.

    ``rules`` are pairs of ``allow`` or ``block`` and a host with a path, such as ``org/fr/``; a rule
    fits its host and all subdomains, and the longest fitting rule decides. Other URLs follow their
    template: ``block`` when rules block at least ``LEAST_PURITY`` of its ruled pages, smoothed, else
    ``allow``. Segments from the ``LEVELS``-th on count as one in paths that have more. A null URL or one without ``://`` has an empty host and path
    and is allowed. One row comes out for each row, repeated rows included.
    """
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    address = F.coalesce(F.col(url), F.lit(""))
    rows = pages.select(F.col(page_id).alias("page_id"),
                        F.translate(F.regexp_extract(address, URL, 1), upper, upper.lower()).alias("host"),
                        F.regexp_extract(address, URL, 2).alias("path"))
    rule, verdict = _rule(F.col("host"), F.col("path"), rules)
    shape = F.regexp_replace("path", r"(?<=/)[^/.]*[0-9][^/.]*", "*")
    rows = rows.withColumns({"rule": rule, "by_rule": verdict, "shape": F.regexp_replace(shape, "/+$", "")})
    shapes = rows.groupBy("host", "shape").agg(F.count("*").alias("n"), F.count("by_rule").alias("ruled"),
                                               F.count_if(F.col("by_rule") == "block").alias("blocked"))
    learned = _templates(shapes)
    purity = (F.sum("blocked") + PRIOR * PRIOR_WEIGHT) / (F.sum("ruled") + PRIOR_WEIGHT)
    purities = learned.groupBy("host", "template").agg(purity.alias("purity"))
    known = Scratch(pages.sparkSession).keep(
        learned.join(purities, ["host", "template"]).select("host", "shape", "template", "purity"), "templates")
    by_template = F.when(F.col("purity") >= LEAST_PURITY, "block").otherwise("allow")
    return rows.join(known, ["host", "shape"]).select(
        "page_id", "host", "path", "rule", F.coalesce("by_rule", by_template).alias("verdict"), "template", "purity")
