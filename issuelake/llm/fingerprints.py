"""Document fingerprints by winnowing.

A text is a row of word pieces.  Every run of ``k`` pieces is hashed, and of each ``window`` of
successive hashes the smallest is kept, the rightmost if several are equal.  So two texts that share
``k + window - 1`` pieces in a row share at least one kept hash, and the kept positions tell where.
All of it is built-in array functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: White space parts the pieces of a text.
CUT = r"[\x20\x09-\x0D]+"
#: In texts with a longer word, each character beyond this many of a word is a piece, so that texts without white space have many, too.
LONG_WORD = 32
#: Low bits of a comparison key, which hold the position.
_PLACE = (1 << 31) - 1


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _grams(text: Column, k: int) -> Column:
    """The hash of each run of ``k`` pieces; a shorter text has one hash of all its pieces."""
    trimmed = F.nullif(F.btrim(text, F.lit("\t\n\x0b\x0c\r ")), F.lit(""))
    within = CUT + r"|(?<=[^\x20\x09-\x0D]{%d})" % LONG_WORD
    pieces = _let(
        F.coalesce(F.split(trimmed, CUT), F.array().cast("array<string>")),
        lambda words: F.when(F.exists(words, lambda w: F.length(w) > LONG_WORD), F.split(trimmed, within)).otherwise(words),
    )
    return _let(
        F.transform(pieces, lambda p: F.xxhash64(p)),
        lambda h: F.transform(
            F.slice(h, 1, F.greatest(F.size(h) - (k - 1), F.lit(1))),
            lambda x, i: F.xxhash64(x, *[F.get(h, i + j) for j in range(1, k)]),
        ),
    )


def _minima(keys: Column, window: int, covered: int = 1) -> Column:
    """The minimum of the ``window`` keys from each place on: each step doubles the stretch that a minimum covers."""
    if covered == window:
        return keys
    step = min(covered, window - covered)
    return _let(
        keys, lambda m: _minima(F.transform(m, lambda x, i: F.least(x, F.get(m, i + step))), window, covered + step)
    )


def winnow(text: Column, k: int = 4, window: int = 8) -> Column:
    """The fingerprint of ``text``: an array of (``hash``, ``position``) by ascending position.

    Positions count pieces from 0.  Equal texts have equal fingerprints.  Null, empty and blank texts
    have an empty one; a text too short for a whole window has one hash.
    """

    def chosen(grams: Column) -> Column:
        # The leading bits of the hash, then the position counted down: of equal hashes the rightmost is smallest.
        keys = F.transform(grams, lambda g, i: g.bitwiseAND(F.lit(~_PLACE)).bitwiseOR(F.lit(_PLACE) - i.cast("long")))
        whole = F.slice(_minima(keys, window), 1, F.greatest(F.size(grams) - (window - 1), F.lit(1)))
        return F.transform(
            F.array_distinct(whole),
            lambda key: _let(
                (F.lit(_PLACE) - key.bitwiseAND(F.lit(_PLACE))).cast("int"),
                lambda at: F.struct(F.get(grams, at).alias("hash"), at.alias("position")),
            ),
        )

    return _let(_grams(text, k), chosen)


def likeness(a: Column, b: Column) -> Column:
    """Shared hashes of two fingerprints over all their hashes, from 0 to 1; two empty ones are alike."""
    both, all_ = F.size(F.array_intersect(a["hash"], b["hash"])), F.size(F.array_union(a["hash"], b["hash"]))
    return F.coalesce(F.try_divide(both, all_), F.lit(1.0))


def fingerprint_text(fingerprint: Column) -> Column:
    """The hashes in hexadecimal, joined by spaces."""
    return F.array_join(F.transform(fingerprint["hash"], lambda h: F.hex(h)), " ")
