"""Token counts of a byte-level vocabulary by finite-state transducers.

The split pattern of the vocabulary is compiled into a transducer of eight states that reads one
character at a time and marks where a piece begins.  What a chunk of text does is then a map from the
state before it to the state after it.  The chunks of a batch run side by side, their maps compose by
a parallel prefix scan, and with the true entry states the chunks run once more to mark the pieces.
The transition that closes a piece emits its number of tokens; these annotations are compiled when a
piece is first met and kept in a table.
"""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuelake.llm.common import spans
from issuelake.llm.tokens import REMEMBERED, BytePairs, byte_pairs

# Input symbols.  White space is told apart by what follows: SPACE and BREAK stand before a visible character.
LETTER, NUMBER, OTHER, QUOTE_1, QUOTE_2, SPACE, BREAK, BLANK, END = range(9)
# States: what the open piece consists of.  CLOSED: the next character begins a piece.
CLOSED, LETTERS, NUMBERS, OTHERS, SPACED, BLANKS, TAIL_1, TAIL_2 = range(8)
#: Characters that a chunk has.
CHUNK = 64


def _transitions() -> tuple[np.ndarray, np.ndarray]:
    """By symbol and state: the next state, and 1 where a piece begins."""
    to, begins = np.zeros((9, 8), np.uint8), np.ones((9, 8), np.uint8)
    # symbol: (state after it begins a piece, {state that it continues: next state})
    rules = {
        LETTER: (LETTERS, {LETTERS: LETTERS, SPACED: LETTERS, TAIL_1: CLOSED, TAIL_2: TAIL_1}),
        NUMBER: (NUMBERS, {NUMBERS: NUMBERS, SPACED: NUMBERS}),
        OTHER: (OTHERS, {OTHERS: OTHERS, SPACED: OTHERS}),
        QUOTE_1: (TAIL_1, {OTHERS: OTHERS, SPACED: OTHERS}),  # an apostrophe before s, t, m or d
        QUOTE_2: (TAIL_2, {OTHERS: OTHERS, SPACED: OTHERS}),  # an apostrophe before re, ve or ll
        SPACE: (SPACED, {}),
        BREAK: (CLOSED, {}),
        BLANK: (BLANKS, {BLANKS: BLANKS}),
    }
    for symbol, (new, continued) in rules.items():
        to[symbol] = new
        for state, then in continued.items():
            to[symbol, state], begins[symbol, state] = then, 0
    to[END] = CLOSED
    return to, begins


@functools.lru_cache(maxsize=1)
def _symbols() -> np.ndarray:
    """The symbol of each code point by its Unicode category; BLANK for white space."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    table[[*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = BLANK
    return table


def _read(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Input symbols of joined texts; ``ends`` are the places of the separators between them."""
    symbols = _symbols()[codes]
    symbols[ends] = END
    visible = np.append(symbols[1:] < SPACE, False)
    blank = symbols == BLANK
    symbols[blank & visible] = BREAK
    symbols[blank & visible & (codes == 0x20)] = SPACE
    quotes = np.flatnonzero(codes == 0x27)
    one, two = (np.append(codes, [0, 0])[quotes + i] for i in (1, 2))
    symbols[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = QUOTE_1
    for pair in ("re", "ve", "ll"):
        symbols[quotes[(one == ord(pair[0])) & (two == ord(pair[1]))]] = QUOTE_2
    symbols[ends] = END
    return symbols


def piece_starts(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Places where the split pattern begins a piece, for the code points of joined texts."""
    to, begins = _transitions()
    symbols = np.full(-(-len(codes) // CHUNK) * CHUNK, END, np.uint8)
    symbols[: len(codes)] = _read(codes, ends)
    steps = np.ascontiguousarray(symbols.reshape(-1, CHUNK).T)
    maps = np.tile(np.arange(8, dtype=np.uint8), (steps.shape[1], 1))
    for step in steps:
        maps = to[step[:, None], maps]
    reach = 1
    while reach < len(maps):  # each round doubles the chunks that a map covers
        maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach], axis=1)
        reach *= 2
    state = np.concatenate([[CLOSED], maps[:-1, CLOSED]]) if len(maps) else maps[:0, 0]
    marks = np.empty_like(steps)
    for i, step in enumerate(steps):
        marks[i], state = begins[step, state], to[step, state]
    return np.flatnonzero(marks.T.reshape(-1)[: len(codes)])


class TokenCounter:
    """Counts the tokens of texts; the annotations of pieces last as long as the Python worker."""

    def __init__(self, pairs: BytePairs):
        self.pairs, self.emits = pairs, {}

    def counts(self, texts: list[str]) -> np.ndarray:
        special = list(self.pairs.special)
        extra = np.array([sum(map(t.count, special)) if "<|" in t else 0 for t in texts], np.int64)
        parts = [self.pairs.cut.split(t)[::2] if n else [t] for t, n in zip(texts, extra)]
        flat = [p for ps in parts for p in ps]
        joined = "\n".join(flat) + "\n"
        ends = np.cumsum([len(p) + 1 for p in flat], dtype=np.int64) - 1
        starts = piece_starts(np.frombuffer(joined.encode("utf-32-le"), np.uint32), ends)
        starts = starts[~np.isin(starts, ends, assume_unique=True)]
        stops = np.minimum(np.append(starts[1:], len(joined)), ends[np.searchsorted(ends, starts)])
        pieces = [joined[a:b] for a, b in zip(starts.tolist(), stops.tolist())]
        emitted = list(map(self.emits.get, pieces))
        if None in emitted:
            if len(self.emits) >= REMEMBERED:
                self.emits.clear()
            for i, n in enumerate(emitted):
                if n is None:
                    n = self.emits.get(pieces[i])
                    if n is None:
                        n = self.emits[pieces[i]] = len(self.pairs.piece(pieces[i])) // 4
                    emitted[i] = n
        upto = np.concatenate([[0], np.cumsum(np.array(emitted, np.int64))])
        text_ends = ends[np.cumsum([len(ps) for ps in parts]) - 1]
        return np.diff(upto[np.searchsorted(starts, text_ends)], prepend=0) + extra


@functools.lru_cache(maxsize=2)
def token_counter(path: str) -> TokenCounter:
    return TokenCounter(byte_pairs(path))


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of each row of ``docs`` (``doc_id``, ``text``).

    ``vocabulary`` is the JSON file of a byte-level vocabulary; special tokens in a text count as one.
    Null and empty texts have none.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = token_counter(vocabulary)
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            n = np.concatenate([counter.counts(texts[a:b]) for a, b in spans([len(t) for t in texts])] or [np.zeros(0, np.int64)])
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "n_bytes": batch["n_bytes"], "n_tokens": n})

    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    ).mapInPandas(count, "doc_id long, n_bytes long, n_tokens long")
