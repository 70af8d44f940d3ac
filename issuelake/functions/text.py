"""Text normalization of stored strings.

Stored text is stripped of Unicode white space at both ends, then cut to a
UTF-8 byte limit without splitting a character; an empty result is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space plus the four information separators U+001C..U+001F, which Python's str.strip also removes.
_WS = "".join(map(chr, [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Strip Unicode white space (spaces, tabs, line breaks, U+3000, ...) at both ends."""
    return F.btrim(_col(c), F.lit(_WS))


def cut_bytes(c, limit: int) -> Column:
    """Longest prefix of at most ``limit`` UTF-8 bytes that ends on a character boundary.

    A UTF-8 character is at most four bytes, so the boundary lies within the
    last four candidate prefix lengths; the first valid one wins.
    """
    c = _col(c)
    raw = F.encode(c, "UTF-8")
    candidates = [
        F.try_validate_utf8(F.substring(raw, 1, limit - k).cast("string"))
        for k in range(4)
        if limit - k >= 0
    ]
    return F.when(F.octet_length(c) <= limit, c).otherwise(F.coalesce(*candidates))


def normalize_text(c, limit: int | None) -> Column:
    """Strip, cut to ``limit`` bytes (no cut when None) and turn empty into NULL."""
    s = strip_ws(c)
    if limit is not None:
        s = cut_bytes(s, limit)
    return F.nullif(s, F.lit(""))
