"""What each browser rule does on real traffic, and which agents no rule knows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from loglens.config import NOT_DEFINED
from loglens.functions.agents import Rule, rule_matches


def matched_agents(requests: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Each distinct user agent with its ``requests`` and the priorities of all rules that match it, the deciding one first."""
    agents = requests.where(F.col("userAgent") != NOT_DEFINED).groupBy(F.col("userAgent").alias("user_agent")).agg(F.count("*").alias("requests"))
    matches = [F.when(rule_matches(F.col("user_agent"), pattern), F.lit(priority)) for priority, pattern, _ in sorted(rules)]
    found = F.array_compact(F.array(*matches)) if matches else F.array().cast("array<int>")
    return agents.withColumn("matches", found)


def rule_coverage(agents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Per rule, the agents that it decides and those that an earlier rule takes from it, with their requests.

    ``agents`` comes from ``matched_agents``.  Rules without a match have zeros.
    """
    places = agents.select("requests", F.posexplode("matches").alias("place", "priority"))
    decides = F.col("place") == 0
    counts = places.groupBy("priority").agg(
        F.count_if(decides).alias("agents"), F.sum(F.when(decides, F.col("requests"))).alias("requests"),
        F.count_if(~decides).alias("shadowed_agents"), F.sum(F.when(~decides, F.col("requests"))).alias("shadowed_requests"))
    table = agents.sparkSession.createDataFrame(list(rules), "priority int, pattern string, family string")
    return table.join(counts, "priority", "left").fillna(0, ["agents", "requests", "shadowed_agents", "shadowed_requests"])


def unknown_agents(agents: DataFrame) -> DataFrame:
    """The agents that no rule matches, with their requests."""
    return agents.where(F.size("matches") == 0).select("user_agent", "requests")
