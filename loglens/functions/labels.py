"""Chart labels and titles for dashboard rows."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from loglens.config import LABEL_LIMIT
from loglens.functions.times import format_utc

TITLE_TIME = "yyyy-MM-dd HH:mm:ss"


def short_label(key: Column, limit: int = LABEL_LIMIT) -> Column:
    """The key, cut to ``limit`` characters plus '...' when it is longer."""
    return F.when(F.length(key) > limit, F.concat(F.substring(key, 1, limit), F.lit("..."))).otherwise(key)


def count_title(field: Column, horizon: Column, start: Column, end: Column) -> Column:
    """'<field> count <horizon>', plus ' (<start> - <end>)' for a window."""
    base = F.concat_ws(" ", field, F.lit("count"), horizon)
    bounds = F.concat(F.lit(" ("), format_utc(start, TITLE_TIME), F.lit(" - "), format_utc(end, TITLE_TIME), F.lit(")"))
    return F.when(start.isNull() & end.isNull(), base).otherwise(F.concat(base, bounds))


def average_label(field: Column, horizon: Column) -> Column:
    """'<field> <horizon>', the bar label of a mean."""
    return F.concat_ws(" ", field, horizon)
