"""Access to issue JSON held as Spark ``VARIANT`` values.

A present JSON null is a variant null, not a SQL NULL, so presence and
null-ness are tested separately.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def vget(v, path: str, type_: str = "variant") -> Column:
    """The value at ``path`` cast to ``type_``; NULL when absent or not castable."""
    return F.try_variant_get(_col(v), path, type_)


def vstr(v, path: str) -> Column:
    """The value at ``path`` as text (JSON text for objects and arrays)."""
    return F.try_variant_get(_col(v), path, "string")


def vhas(v, path: str) -> Column:
    """True when the key at ``path`` is present, even with a JSON null value."""
    return F.try_variant_get(_col(v), path, "variant").isNotNull()


def vnull(v) -> Column:
    """True for a JSON null (or a SQL NULL)."""
    c = _col(v)
    return c.isNull() | F.is_variant_null(c)


def vtext(v) -> Column:
    """String form of a scalar variant; JSON text for objects and arrays."""
    return F.try_variant_get(_col(v), "$", "string")


def landed_text(v) -> Column:
    """As ``vtext``, but a number that landed with a fraction of zero keeps it: 5.0 is not 5.

    Whole numbers are decimals without a fraction only beyond 64 bits, and those stay as they are.
    """
    text = vtext(v)
    had_fraction = F.schema_of_variant(_col(v)).rlike(r"^DECIMAL\(\d+,0\)$") & text.try_cast("bigint").isNotNull()
    return F.when(had_fraction, F.concat(text, F.lit(".0"))).otherwise(text)


def text_number(text: Column) -> Column:
    """The number in ``text``, else NULL.  A cast alone also reads the type suffixes of ``1d`` and ``1f``."""
    return F.when(~text.rlike(r"[dDfF]\s*$"), text.try_cast("double"))


def is_object(v) -> Column:
    return F.try_variant_get(_col(v), "$", "map<string,variant>").isNotNull()


def is_array(v) -> Column:
    return F.try_variant_get(_col(v), "$", "array<variant>").isNotNull()
