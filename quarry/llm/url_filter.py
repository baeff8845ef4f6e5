"""Judges urls by host and path rules, and the rest by what rules say of urls like them.

The paths of each host form a tree of templates. Segments that vary, such as numbers, become
wildcards, and branches that look alike are merged. A branch without known verdicts is merged with none. A template is rejected when, of its urls
with a known verdict, a large enough share is blocked; the share is smoothed towards one half,
so a few urls decide nothing and a template without any is allowed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry import session

# Below this depth a path is one branch.
DEPTH = 4
# A parent with so many different segments, each with few urls, has a variable segment there.
VARIED_SEGMENTS, FEW_URLS = 20, 3
# Shares of two groups differ by more than chance if the square of their gap, in standard errors, is
# over this (19 times in 20).
_CHANCE = 3.84


@dataclass(frozen=True)
class Rule:
    """Applies to ``host`` and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    allow: bool


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), ascii_uppercase, ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as ``struct(rule, verdict)``; null if none does."""
    fitting = []
    for rule in sorted(rules, key=lambda r: (-len(r.host + r.path), r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        said = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit("allow" if rule.allow else "block").alias("verdict"))
        fitting.append(F.when(fits, said))
    return F.coalesce(*fitting) if fitting else F.lit(None).cast("struct<rule:string,verdict:string>")


def _shape(path: Column) -> Column:
    """The path with each run of digits, and each long run of hexadecimal digits, as a wildcard."""
    return F.regexp_replace(F.regexp_replace(path, r"\b(?=[0-9a-fA-F-]*[0-9])[0-9a-fA-F-]{16,}\b", "*"), r"[0-9]+", "*")


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = session.fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _blocked_share(weight: float) -> Column:
    return (F.col("blocked") + 0.5 * weight) / (F.col("judged") + weight)


def _descend(shapes: DataFrame, depth: int) -> DataFrame:
    """Adds one level to every template: its segment there, a wildcard, or the name of the group
    of like branches that the segment belongs to."""
    last = F.array_join(F.slice("segments", depth + 1, F.greatest(F.size("segments"), F.lit(1))), "/")
    segment = last if depth == DEPTH - 1 else F.coalesce(F.get("segments", F.lit(depth)), F.lit(""))
    here = shapes.withColumn("segment", segment).withColumn("next", F.coalesce(F.get("segments", F.lit(depth + 1)), F.lit("")))
    branches = here.groupBy("host", "template", "segment").agg(
        F.sum("urls").alias("urls"), F.sum("judged").alias("judged"), F.sum("blocked").alias("blocked"),
        F.max_by("next", F.struct("urls", "next")).alias("next"))
    parents = branches.groupBy("host", "template").agg((
        (F.count("*") >= VARIED_SEGMENTS) & (F.sum("urls") < FEW_URLS * F.count("*"))).alias("varied"))
    # Branches with urls of known verdict are alike if most of their urls go on in the same way, most
    # verdicts agree, and the blocked share differs from that of the others no more than chance allows.
    judged = branches.where("judged > 0").join(parents.where("not varied"), ["host", "template"]).withColumn("side", 2 * F.col("blocked") > F.col("judged"))
    alike = ["host", "template", "next", "side"]
    pools = judged.groupBy(*alike).agg(F.sum("judged").alias("all_judged"), F.sum("blocked").alias("all_blocked"))
    others, share = F.col("all_judged") - F.col("judged"), F.col("all_blocked") / F.col("all_judged")
    gap = F.col("blocked") / F.col("judged") - (F.col("all_blocked") - F.col("blocked")) / F.greatest(others, F.lit(1))
    chance = share * (1 - share) * (1 / F.col("judged") + 1 / F.greatest(others, F.lit(1)))
    like = judged.join(pools, alike).where((others > 0) & (gap * gap <= _CHANCE * chance + 1e-12))
    groups = like.groupBy(*alike).agg(F.min("segment").alias("first"), F.count("*").alias("members"))
    merged = like.join(groups.where("members > 1"), alike).select("host", "template", "segment", "first")
    named = branches.join(parents, ["host", "template"]).join(merged, ["host", "template", "segment"], "left").select(
        "host", "template", "segment", F.when(F.col("varied"), "*").when(F.col("first").isNotNull(), F.concat("first", F.lit("|...")))
        .otherwise(F.col("segment")).alias("branch"))
    return here.join(named, ["host", "template", "segment"]).select(
        "host", "shape", "segments", "urls", "judged", "blocked", F.concat_ws("/", "template", "branch").alias("template"))


def template_verdicts(urls: DataFrame, least_purity: float = 0.7, weight: float = 4.0) -> DataFrame:
    """``(host, shape, template, purity, template_verdict)`` from ``urls(host, path, verdict)``.

    ``purity`` is the blocked share of a template's judged urls, with ``weight`` more urls of
    which half are blocked; templates from ``least_purity`` on are blocked. Urls are first counted
    per host and path shape, so a host with many urls is a few rows from there on.
    """
    shapes = urls.groupBy("host", _shape(F.col("path")).alias("shape")).agg(
        F.count("*").alias("urls"), F.count("verdict").alias("judged"), F.count_if(F.col("verdict") == "block").alias("blocked"))
    shapes = _stored(shapes.select("*", F.split(F.regexp_replace("shape", "^/", ""), "/").alias("segments"), F.lit("").alias("template")), "url-shapes")
    for depth in range(DEPTH):
        shapes = _stored(_descend(shapes, depth), "url-templates")
    totals = shapes.groupBy("host", "template").agg(F.sum("judged").alias("judged"), F.sum("blocked").alias("blocked"))
    purity = totals.select("host", "template", _blocked_share(weight).alias("purity"))
    return shapes.select("host", "shape", "template").join(purity, ["host", "template"]).withColumn(
        "template_verdict", F.when(F.col("purity") >= least_purity, "block").otherwise("allow"))


def judge(pages: DataFrame, rules: Sequence[Rule], url: str = "url", id_col: str = "page_id") -> DataFrame:
    """``(page_id, host, path, rule, verdict, template, purity)`` per row of ``pages``.

    The longest fitting rule decides; where none fits, ``rule`` is null and the url's template
    decides. A null url, or one without ``://``, has an empty host and path, which form a template
    too. Repeated rows are judged alike.
    """
    parsed = pages.select(F.col(id_col).alias("page_id"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    ruled = parsed.withColumn("said", _fitting_rule(F.col("host"), F.col("path"), rules))
    ruled = ruled.select("page_id", "host", "path", "said.rule", "said.verdict", _shape(F.col("path")).alias("shape"))
    learned = template_verdicts(ruled)
    return ruled.join(learned, ["host", "shape"]).select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", "template_verdict").alias("verdict"),
        F.regexp_replace("template", "/+$", "").alias("template"), "purity")
