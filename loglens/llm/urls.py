"""Judging urls by host and path rules, and by templates learned from them."""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Levels of the template tree; what lies deeper is one wildcard.
DEPTH = 4


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to the path, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to the query or fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest of ``rules`` (``host/path``) that fits, or null.

    A rule fits its host and all subdomains of it, where the path starts with
    the rule's path.
    """
    fitting = F.when(F.lit(False), F.lit(""))
    for rule in sorted(rules, key=len, reverse=True):
        domain, slash, rest = rule.partition("/")
        fitting = fitting.when(((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest), rule)
    return fitting


def _segments(path: Column) -> list[Column]:
    """The path's first levels; segments with a digit are variable, hence ``*``."""
    parts = F.split(F.regexp_replace(path, r"^/|/$", ""), "/")
    levels = [F.coalesce(F.try_element_at(parts, F.lit(i + 1)), F.lit("")) for i in range(DEPTH)]
    levels = [F.when(level.rlike("[0-9]"), "*").otherwise(level) for level in levels]
    return levels[:-1] + [F.when(F.size(parts) > DEPTH, "**").otherwise(levels[-1])]


def judge_templates(urls: DataFrame, blocked: Column, min_support: int = 10, prior: float = 0.2,
                    strength: float = 2.0, sigmas: float = 2.0) -> DataFrame:
    """``urls`` (with ``host`` and ``path``) with ``impurity``, from 0 to 1.

    ``blocked`` labels some urls (true or false) and is null for the others.
    Each host's paths form a tree of templates. Segments with digits, and
    segments that fewer than ``min_support`` urls of the host have at that
    level, become wildcards. Down the tree a branch keeps its own share of blocked
    urls, smoothed towards its parent's, only if that differs from the
    parent's by more than ``sigmas`` standard errors; otherwise it is merged
    with its siblings and takes the parent's. Urls without labelled relatives
    get ``prior``. Null and repeated urls are judged like any others.
    """
    raw, made = [f"raw{i}" for i in range(DEPTH)], [f"seg{i}" for i in range(DEPTH)]
    row = F.struct(*[F.col(f"`{c}`") for c in urls.columns if c != "impurity"])
    rows = urls.select(row.alias("row"), "host", blocked.alias("blocked"),
                       *[s.alias(name) for s, name in zip(_segments(F.col("path")), raw)])
    seen = rows.groupBy("host", *raw).agg(
        F.count(F.lit(1)).alias("n"), F.count("blocked").alias("labelled"),
        F.coalesce(F.sum(F.col("blocked").cast("long")), F.lit(0)).alias("bad"))
    tree = seen
    for own, general in zip(raw, made):
        support = seen.groupBy("host", own).agg(F.sum("n").alias("support"))
        tree = tree.join(support, ["host", own]).withColumn(general, F.when(
            (F.col("support") >= min_support) | F.col(own).isin("", "**"), F.col(own)).otherwise("*")).drop("support")
    # Templates are few per host: all but the wildcard have min_support urls.
    branches = tree.groupBy("host", *made).agg(F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad"))
    purity = F.lit(prior)
    for i in range(DEPTH + 1):
        branch = Window.partitionBy("host", *made[:i])
        branches = branches.withColumn("parent", purity).withColumns({
            "all_here": F.sum("labelled").over(branch), "bad_here": F.sum("bad").over(branch)})
        share = F.col("bad_here") / F.greatest("all_here", F.lit(1))
        error = F.sqrt(F.col("parent") * (1 - F.col("parent")) / F.greatest("all_here", F.lit(1)))
        differs = (F.col("all_here") > 0) & (F.abs(share - F.col("parent")) > sigmas * error)
        branches = branches.withColumn("impurity", F.when(
            differs, (F.col("bad_here") + strength * F.col("parent")) / (F.col("all_here") + strength)
        ).otherwise(F.col("parent")))
        purity = F.col("impurity")
    tree = tree.join(branches.select("host", *made, "impurity"), ["host", *made])
    judged = rows.join(tree.select("host", *raw, "impurity"), ["host", *raw])
    return judged.select("row.*", "impurity")


def filter_urls(pages: DataFrame, allow: list[str], block: list[str], url: str = "url",
                max_impurity: float = 0.8, poor: Column | None = None) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``impurity`` and ``verdict``.

    The longest fitting rule decides. Urls that no rule fits are judged by the
    templates and blocked above ``max_impurity``. Templates are learned from the
    urls that a rule decides and, for the others, from ``poor``: whether the
    page itself is poor, or null if that is not known. A null url, or one
    without ``://``, has an empty host and path.
    """
    pages = pages.withColumn("__poor", F.lit(None).cast("boolean") if poor is None else poor)
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "impurity", "verdict")]
    parsed = pages.select(*[F.col(f"`{c}`") for c in kept], host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    ruled = parsed.withColumn("rule", longest_rule(F.col("host"), F.col("path"), allow + block))
    by_rule = F.when(F.col("rule").isNotNull(), F.col("rule").isin(block))
    judged = judge_templates(ruled, F.coalesce(by_rule, "__poor")).drop("__poor")
    return judged.withColumn("verdict", F.when(F.coalesce(by_rule, F.col("impurity") > max_impurity), "block").otherwise("allow"))
