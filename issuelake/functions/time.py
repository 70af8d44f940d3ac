"""Time texts to storage-zone wall-clock timestamps.

Trackers send ISO-8601 texts with any UTC offset.  Stored times are
``TIMESTAMP_NTZ`` wall-clock times at a fixed storage offset (+09:00 by
default).  The conversion is pure arithmetic on the parsed local time and the
parsed offset, so it never depends on the session time zone.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO = (
    r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?)"
    r"(Z|[+-]\d{2}:?\d{2})?$"
)
_DATE = r"^\d{4}-\d{2}-\d{2}$"


def parse_zone_minutes(zone: str) -> int:
    """Minutes east of UTC of a fixed offset such as ``+09:00``, ``-0500`` or ``Z``."""
    if zone in ("Z", "UTC", "+00:00"):
        return 0
    m = re.fullmatch(r"([+-])(\d{2}):?(\d{2})", zone)
    if not m:
        raise ValueError(f"not a fixed UTC offset: {zone!r}")
    sign = 1 if m.group(1) == "+" else -1
    return sign * (int(m.group(2)) * 60 + int(m.group(3)))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _local_time(s: Column) -> Column:
    """The local time in an ISO-8601 text, without its offset."""
    # The cast skips an offset by itself, but not right after the minutes.
    parts = F.concat_ws(" ", F.regexp_extract(s, _ISO, 1), F.regexp_extract(s, _ISO, 2))
    return F.coalesce(s.try_cast("timestamp_ntz"), parts.try_cast("timestamp_ntz"))


def is_storage_time(c) -> Column:
    """Whether ``to_storage_time`` gives a time for the text; costs far less than the time itself."""
    s = _col(c)
    return F.coalesce(s.rlike(_ISO) & _local_time(s).isNotNull(), F.lit(False))


def to_storage_time(c, zone: str = "+09:00") -> Column:
    """ISO-8601 text with an offset -> the same instant as wall-clock time in ``zone``.

    Empty, NULL and unparseable texts (including impossible dates) give NULL.
    Text without an offset is taken as wall-clock time of ``zone`` already.
    """
    s = _col(c)
    target = parse_zone_minutes(zone)
    off = F.regexp_extract(s, _ISO, 3)
    off_digits = F.regexp_replace(off, ":", "")
    off_minutes = (
        F.when(off == "Z", F.lit(0))
        .when(off == "", F.lit(target))
        .otherwise(
            F.when(off.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
            * (
                F.substring(off_digits, 2, 2).cast("int") * 60
                + F.substring(off_digits, 4, 2).cast("int")
            )
        )
    )
    shifted = F.timestamp_add("MINUTE", F.lit(target) - off_minutes, _local_time(s))
    return F.when(s.rlike(_ISO), shifted)


def bare_date(c) -> Column:
    """A bare ``yyyy-MM-dd`` text as a DATE; anything else gives NULL."""
    s = _col(c)
    return F.when(s.rlike(_DATE), s.try_cast("date"))


def bare_date_midnight(c) -> Column:
    """A bare date as its midnight, with no zone shift."""
    return bare_date(c).try_cast("timestamp_ntz")


def ntz_text(c) -> Column:
    """Timestamp as ``yyyy-MM-dd HH:mm:ss`` plus a fraction only when non-zero."""
    return _col(c).cast("string")
