"""Request header lookup and Content-Length parsing."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def header_value(headers: Column, name: str) -> Column:
    """Value of the first header, in the map's stored order, named ``name``.

    Header names compare without regard to case, so HTTP/1 ``User-Agent`` and
    HTTP/2 ``user-agent`` are the same header.  The entries are filtered
    rather than re-keyed because two names that differ only in case would
    collide when lower-casing the keys.  Null when there is no such header.
    """
    hits = F.filter(F.map_entries(headers), lambda e: F.lower(e["key"]) == name.lower())
    return F.get(hits, 0)["value"]


# White space as JavaScript's trim and parseInt skip it.
SPACE = r"[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]"


def parse_content_length(value: Column) -> Column:
    """Leading decimal integer of a header value, as a long.

    Leading white space (as JavaScript trims it: ASCII white space, no-break
    and other Unicode spaces, line separators and the byte-order mark) is
    skipped and an optional sign is read; then the longest run of ASCII
    digits counts.  '12abc' gives 12, '1.9' gives 1,
    '0x1A' gives 0 (decimal only), and text without a leading digit gives
    null.  Numbers beyond 64 bits give null.
    """
    digits = F.regexp_extract(value, f"^{SPACE}*([+-]?[0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("long"))
