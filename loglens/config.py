"""Names, defaults and horizons shared by every job."""

from __future__ import annotations

import re

# Value a missing text field is replaced by before counting.
NOT_DEFINED = "Not Defined"

# Request fields that are counted per value, and the one that is averaged.
COUNTED_FIELDS = ("userAgent", "httpVersion", "sourceIp", "contentType")
AVERAGED_FIELDS = ("contentLength",)
REQUEST_FIELDS = ("httpVersion", "userAgent", "sourceIp", "contentLength", "contentType")

# Statistic horizons: all-time ("running") and tumbling windows.
RUNNING = "running"
WINDOW_HORIZONS = ("30m", "8h", "24h")
HORIZONS = (RUNNING,) + WINDOW_HORIZONS

# Dashboard labels longer than this many characters are cut and end in "...".
LABEL_LIMIT = 13

# Metric tags look like "<field>-<stat>-window-<horizon>".
TAG_PATTERN = r"^(.*)-([a-z]+)-window-([^-]+)$"

# Where the web server drops one JSON file per request.
SPOOL_DIR = "/srv/reqlog/spool"

_UNITS = {"s": 1, "m": 60, "h": 3600, "d": 86400}


def horizon_seconds(horizon: str) -> int:
    """Length in seconds of a window horizon such as '30m', '8h' or '24h'."""
    m = re.fullmatch(r"(\d+)([smhd])", horizon)
    if not m:
        raise ValueError(f"not a window horizon: {horizon!r}")
    return int(m.group(1)) * _UNITS[m.group(2)]


def metric_tag(field: str, stat: str, horizon: str) -> str:
    """The data_type tag of one statistic, e.g. 'userAgent-count-window-30m'."""
    return f"{field}-{stat}-window-{horizon}"


def known_tags(horizons=HORIZONS) -> list[tuple[str, str, str]]:
    """(field, stat, horizon) of the statistics the product computes."""
    out = []
    for h in horizons:
        out += [(f, "count", h) for f in COUNTED_FIELDS]
        out += [(f, "average", h) for f in AVERAGED_FIELDS]
    return out
