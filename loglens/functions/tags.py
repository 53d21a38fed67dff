"""Metric tags: build '<field>-<stat>-window-<horizon>' and split it back."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from loglens.config import HORIZONS, TAG_PATTERN, known_tags, metric_tag


def make_tag(field: Column, stat: Column, horizon: Column) -> Column:
    """'<field>-<stat>-window-<horizon>', the data_type of a metric message."""
    return F.concat_ws("-", field, stat, F.lit("window"), horizon)


def split_tag(tag: Column) -> tuple[Column, Column, Column]:
    """(field, stat, horizon) of a tag; all null when it is not a tag.

    The split is anchored on the '-window-' suffix, so a field name that
    itself holds hyphens stays whole.
    """
    ok = tag.rlike(TAG_PATTERN)
    return tuple(F.when(ok, F.regexp_extract(tag, TAG_PATTERN, i)) for i in (1, 2, 3))


def known_tag_names(horizons=HORIZONS) -> list[str]:
    """The data_type tags of the statistics the product computes."""
    return [metric_tag(f, s, h) for f, s, h in known_tags(horizons)]


def is_known(tag: Column, horizons=HORIZONS) -> Column:
    """True for the tags of the statistics the product computes.

    A tag splits into exactly one (field, stat, horizon), so comparing the
    whole tag with the known ones is the same test as comparing its parts,
    and it is a single hash lookup.
    """
    return F.coalesce(tag.isin(*known_tag_names(horizons)), F.lit(False))
