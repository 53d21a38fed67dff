"""Browser families from an ordered table of user-agent rules.

A rule is (priority, pattern, family): the pattern is a case-sensitive
regular expression matched anywhere in the agent text, and the rule with the
smallest priority that matches decides the family.  The rule table is
configuration, not data: it is read once and
compiled into a single CASE expression, so classification runs inside
whole-stage code generation with no join and no Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from loglens.config import NOT_DEFINED

# Family reported when no rule matches.
OTHER = "Other"

Rule = tuple[int, str, str]


def load_rules(rules: DataFrame) -> list[Rule]:
    """Read a whole (priority, pattern, family) table in priority order."""
    rows = rules.select("priority", "pattern", "family").orderBy("priority").collect()
    return [(r["priority"], r["pattern"], r["family"]) for r in rows]


_REGEX_META = set("\\^$.|?*+()[]{}")


def rule_matches(agent: Column, pattern: str) -> Column:
    """True when ``pattern`` matches anywhere in ``agent``.

    A pattern without regex syntax is a substring test and ``^text`` a
    prefix test; both run as plain byte comparisons, much faster than the
    regex engine on agents several kilobytes long.  Anything else is a
    regular expression (``rlike``).
    """
    if pattern and not (_REGEX_META & set(pattern)):
        return agent.contains(pattern)
    if pattern.startswith("^") and len(pattern) > 1 and not (_REGEX_META & set(pattern[1:])):
        return agent.startswith(pattern[1:])
    return agent.rlike(pattern)


def browser_family(agent: Column, rules: Sequence[Rule]) -> Column:
    """The browser family of a user-agent string.

    Null stays null and the literal 'Not Defined' stays as it is; any other
    text, the empty string included, gets the family of the first matching
    rule, or 'Other' when none matches.
    """
    expr = F.when(agent.isNull(), F.lit(None).cast("string")).when(agent == NOT_DEFINED, F.lit(NOT_DEFINED))
    for _, pattern, family in sorted(rules, key=lambda r: r[0]):
        expr = expr.when(rule_matches(agent, pattern), F.lit(family))
    return expr.otherwise(F.lit(OTHER))
