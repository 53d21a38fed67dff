"""Allow or block web addresses by rules and, where none fits, by what rules say of similar paths.

The paths of each host form a tree of templates.  Segments that vary, such as
numbers, become wildcards; a branch that the rules block about as often as its
siblings is merged with them.  A template's purity is the share of its
addresses that the rules block, smoothed towards the same template on all
hosts, which alone decides where no rule fits the branch.  Everything is a
DataFrame expression.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .saved import saved

#: Segments under one parent vary if each value occurs fewer times than this on average; then one stays only if it occurs this many times the average.
REPEATS = 2
#: A branch stands alone if its share of blocked addresses is this many standard errors from its siblings'.
APART = 2.0
#: A more general level of the tree counts as this many addresses.
SMOOTHING = 5.0


class Rule(NamedTuple):
    """Fits addresses on ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z lower-cased) and the path; both empty for a null address or one without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _longest_rule(rules: list[Rule]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as struct of ``rule`` and ``verdict``, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        on_host = (F.col("host") == rule.host) | F.endswith("host", F.lit(f".{rule.host}"))
        value = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(on_host & F.startswith("path", F.lit(rule.path)), value).otherwise(found)
    return found


def _generalised(paths: DataFrame) -> DataFrame:
    """Set ``template`` to the path's segments, ``*`` for those that vary under the parent that the earlier template names."""
    parent = lambda i: F.xxhash64(i, F.concat_ws("/", F.slice("template", F.lit(1), i)))
    steps = paths.select("host", "path", "weight", "segments", F.posexplode(F.transform("segments", lambda s, i: F.struct(parent(i).alias("parent"), s.alias("segment")))).alias("depth", "step"))
    steps = steps.select("host", "path", "weight", "segments", "depth", "step.*")
    counted = steps.groupBy("host", "parent", "segment").agg(F.sum("weight").alias("times"))
    nodes = counted.groupBy("host", "parent").agg((F.sum("times") / F.count("*")).alias("mean"))
    stays = (F.col("mean") >= REPEATS) | (F.col("times") >= REPEATS * F.col("mean"))
    constant = counted.where(F.col("times") >= REPEATS).join(nodes, ["host", "parent"]).where(stays).select("host", "parent", "segment", F.lit(True).alias("constant"))
    named = F.struct("depth", F.when(F.col("constant"), F.col("segment")).otherwise("*").alias("name"))
    return (steps.join(constant, ["host", "parent", "segment"], "left").groupBy("host", "path")
            .agg(F.first("weight").alias("weight"), F.first("segments").alias("segments"), F.sort_array(F.collect_list(named))["name"].alias("template")))


def _with_templates(pages: DataFrame) -> DataFrame:
    """Add ``template``: the path's segments, those that vary under their parent replaced by ``*``.

    The first pass counts segments under the exact path before them, the second
    under its template, so names below a varying segment are found too.
    """
    segments = F.array_remove(F.split("path", "/"), "")
    paths = pages.groupBy("host", "path").agg(F.count("*").alias("weight")).withColumn("segments", segments).withColumn("template", segments)
    for _ in range(2):  # each pass reads its paths several times, so they are saved
        paths = _generalised(saved(paths, "url-paths"))
    templates = saved(paths, "url-templates").select("host", "path", F.concat_ws("/", "template").alias("template"))
    return pages.join(templates, ["host", "path"], "left").withColumn("template", F.coalesce("template", F.lit("")))  # no segments


def _purities(pages: DataFrame) -> DataFrame:
    """For each host and template the smoothed share of addresses that rules block."""
    blocked = F.sum(F.when(F.col("judged.verdict") == "block", 1).otherwise(0))
    leaves = pages.groupBy("host", "template").agg(F.count("judged.verdict").alias("n"), blocked.alias("b"))
    leaves = saved(leaves, "url-leaves").withColumn("parent", F.regexp_replace("template", r"[^/*]+(?=(/\*)*$)", "*"))  # the last constant segment generalised
    sums = lambda by, name: leaves.groupBy(*by).agg(F.sum("n").alias(f"{name}_n"), F.sum("b").alias(f"{name}_b"))
    everywhere = sums(["template"], "everywhere")
    above = everywhere.toDF("parent", "above_n", "above_b")
    levels = (leaves.join(sums(["host", "parent"], "siblings"), ["host", "parent"]).join(everywhere, "template").join(above, "parent", "left")
              .join(F.broadcast(sums([], "all"))))  # one row
    others_n, others_b = F.col("siblings_n") - F.col("n"), F.col("siblings_b") - F.col("b")
    share = F.col("siblings_b") / F.greatest("siblings_n", F.lit(1))
    own_n, others = F.greatest("n", F.lit(1)), F.greatest(others_n, F.lit(1))
    error = F.sqrt(F.greatest(share * (1 - share), F.lit(0.01)) * (1 / own_n + 1 / others))
    alike = (F.col("n") > 0) & (others_n > 0) & (F.abs(F.col("b") / own_n - others_b / others) <= APART * error)
    n, b = (F.when(alike, F.col(f"siblings_{x}")).otherwise(F.col(x)) for x in "nb")
    smooth = lambda b, n, towards: (b + SMOOTHING * towards) / (n + SMOOTHING)
    general = smooth(F.col("all_b"), F.col("all_n"), F.lit(0.5))
    general = smooth(F.coalesce("above_b", F.lit(0)), F.coalesce("above_n", F.lit(0)), general)
    everywhere = smooth(F.col("everywhere_b"), F.col("everywhere_n"), general)
    return levels.select("host", "template", smooth(b, n, everywhere).alias("blocked_share"))


def filter_urls(pages: DataFrame, rules: list[Rule], id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """Judge every address, one row for each input row.

    Columns: the id, ``host``, ``path``, the longest fitting ``rule`` (or null),
    ``verdict`` (``allow`` or ``block``), ``template`` and ``blocked_share``,
    its smoothed purity; without a fitting rule, half or more means block.
    Null addresses and those without ``://`` have an empty host and path and
    are judged as such.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url")).select("id", host.alias("host"), path.alias("path"))
    judged = _with_templates(parts).withColumn("judged", _longest_rule(rules))
    verdict = F.coalesce("judged.verdict", F.when(F.col("blocked_share") >= 0.5, "block").otherwise("allow"))
    return (judged.join(_purities(judged), ["host", "template"], "left")
            .select(F.col("id").alias(id_column), "host", "path", F.col("judged.rule").alias("rule"), verdict.alias("verdict"), "template", "blocked_share"))
