"""Column expressions shared by the operators: text, time and JSON access."""

from issuelake.functions.text import cut_bytes, normalize_text, strip_ws
from issuelake.functions.time import (
    bare_date,
    bare_date_midnight,
    is_storage_time,
    ntz_text,
    parse_zone_minutes,
    to_storage_time,
)
from issuelake.functions.variant import vget, vhas, vstr

__all__ = [
    "bare_date",
    "bare_date_midnight",
    "cut_bytes",
    "normalize_text",
    "is_storage_time",
    "ntz_text",
    "parse_zone_minutes",
    "strip_ws",
    "to_storage_time",
    "vget",
    "vhas",
    "vstr",
]
