"""Packing tokenized documents into sequences of fixed length.

Which lengths go together depends only on how many pieces have each length, and there are at most
as many lengths as a sequence has tokens.  So the plan is made on that small table: for the longest
piece left, find one, two or three other lengths that fill its gap exactly, and use the combination
as often as the counts allow.  What no combination completes is packed best fit.  Spark then numbers
the pieces of each length and looks up the place of each number in the plan.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from issuelake.llm.common import written
from issuelake.llm.tokens import byte_pairs

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACED = PIECES + ", sequence_id long, offset long"
#: The pieces of one length are numbered in this many groups side by side, so a frequent length is no hot key.
GROUPS = 64


def cut_pieces(docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Token ids of each document, cut into pieces of at most ``capacity``.

    ``docs`` has ``doc_id`` and ``text``.  A document is its ids and ``end_id``; null and empty texts
    are the end id alone.  Of a longer document the first piece takes the remainder, the others are full.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end = byte_pairs(vocabulary).encode, int(end_id).to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encode(text) + end
                total, start, piece = len(ids) // 4, 0, 0
                while start < total:
                    length = (total - start) % capacity or capacity if start == 0 else capacity
                    rows.append((doc_id, piece, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)])))
                    start, piece = start + length, piece + 1
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(cut, PIECES)


class _Lengths:
    """Available counts by length, with an index of the sums that one and two of them make."""

    def __init__(self, counts: np.ndarray):
        self.n = counts
        self.singles = sum(1 << int(i) for i in np.flatnonzero(counts))
        self.pairs: int | None = None

    def take(self, lengths: tuple[int, ...], times: int) -> None:
        for x in lengths:
            self.n[x] -= times
            if self.n[x] == 0:
                self.singles &= ~(1 << x)
                self.pairs = None

    def times(self, lengths: tuple[int, ...]) -> int:
        """How often the combination can be taken."""
        return min(int(self.n[x]) // lengths.count(x) for x in lengths)

    def pair(self, total: int) -> tuple[int, ...] | None:
        """Two lengths with this sum, the larger as large as possible."""
        flipped = int(bin(self.singles | 1 << (total + 1))[:1:-1][: total + 1], 2)  # bit i: length total - i is there
        both = self.singles & flipped & ((1 << total) - 1)
        while both:
            a = both.bit_length() - 1
            if 2 * a < total:
                return None
            if self.times((a, total - a)):
                return a, total - a
            both &= ~(1 << a)
        return None

    def filling(self, gap: int) -> tuple[int, ...] | None:
        """One, two or three available lengths that fill the gap exactly."""
        if self.singles >> gap & 1:
            return (gap,)
        if two := self.pair(gap):
            return two
        if self.pairs is None:
            self.pairs, left = 0, self.singles
            while left:
                low = left & -left
                self.pairs |= self.singles * low  # the sums with this length
                left ^= low
        for a in range(gap - 2, 0, -1):
            if self.singles >> a & 1 and self.pairs >> (gap - a) & 1 and (two := self.pair(gap - a)) and self.times((a, *two)):
                return a, *two
        return None


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of piece lengths and how many sequences each fills; every piece is in exactly one.

    ``counts`` maps lengths from 1 to ``capacity`` to numbers of pieces.  The work depends on the
    capacity, not on the number of pieces.
    """
    n = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in counts.items():
        n[length] = count
    all_ = n.copy()
    lengths, plan, rest = _Lengths(n), [], np.zeros(capacity + 1, dtype=np.int64)
    for longest in range(capacity, 0, -1):
        while n[longest]:
            if longest == capacity:
                combination: tuple[int, ...] | None = (capacity,)
            else:
                lengths.take((longest,), 1)  # it can't fill its own gap
                more = lengths.filling(capacity - longest)
                n[longest] += 1
                lengths.singles |= 1 << longest
                combination = (longest, *more) if more else None
            if combination is None:
                rest[longest] = n[longest]
                lengths.take((longest,), int(n[longest]))
                break
            times = lengths.times(combination)
            lengths.take(combination, times)
            plan.append((combination, times))
    # With few pieces, exact combinations can use up the short ones that others need.
    return min(plan + _best_fit(rest, capacity), _best_fit(all_, capacity), key=lambda p: sum(times for _, times in p))


def _best_fit(n: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Longest pieces first, each into the fullest open sequence that has room; equal sequences move together."""
    open_: dict[int, list[list]] = {}  # by room: [lengths, sequences]
    for length in range(capacity, 0, -1):
        left = int(n[length])
        while left:
            room = min((r for r in open_ if r >= length), default=None)
            lengths, sequences = open_[room].pop() if room is not None else [(), left]
            room = capacity if room is None else room
            if room in open_ and not open_[room]:
                del open_[room]
            each = min(room // length, left)  # as many in one sequence as fit
            filled = min(sequences, left // each)
            open_.setdefault(room - each * length, []).append([lengths + (length,) * each, filled])
            if lengths and sequences > filled:
                open_.setdefault(room, []).append([lengths, sequences - filled])
            left -= each * filled
    return [(tuple(lengths), sequences) for groups in open_.values() for lengths, sequences in groups]


def _places(plan: list[tuple[tuple[int, ...], int]]) -> dict[int, tuple[np.ndarray, ...]]:
    """By length: the first number, sequence and offset of each run of places, by ascending number."""
    runs: dict[int, list[tuple[int, int, int]]] = {}
    given: dict[int, int] = {}
    first = 0
    for lengths, sequences in plan:
        offset = 0
        for x in lengths:
            runs.setdefault(x, []).append((given.get(x, 0), first, offset))
            given[x] = given.get(x, 0) + sequences
            offset += x
        first += sequences
    return {x: tuple(np.array(v, dtype=np.int64).T) for x, v in runs.items()}


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """The pieces with ``sequence_id`` and ``offset``, packed into few sequences without gaps.

    ``pieces`` is a table that reads the same every time (``written``), with the columns of ``PIECES``.
    """
    grouped = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "start", "ids_crc32"), F.lit(GROUPS)))
    # At most capacity * GROUPS rows, whatever the number of pieces.
    table = grouped.groupBy("length", "part").count().orderBy("length", "part").toArrow().to_pandas()
    table["before"] = table.groupby("length")["count"].cumsum() - table["count"]
    counts = table.groupby("length")["count"].sum()
    places = _places(plan_sequences({int(k): int(v) for k, v in counts.items()}, capacity))
    before = np.zeros((capacity + 1, GROUPS), dtype=np.int64)
    before[table["length"], table["part"]] = table["before"]
    shared = pieces.sparkSession.sparkContext.broadcast((places, before))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places, before = shared.value
        for batch in batches:
            number = before[batch["length"], batch["part"]] + batch["number"].to_numpy() - 1
            sequence, offset = np.empty_like(number), np.empty_like(number)
            for length, rows in batch.groupby("length").indices.items():
                starts, firsts, offsets = places[length]
                run = np.searchsorted(starts, number[rows], side="right") - 1
                sequence[rows] = firsts[run] + number[rows] - starts[run]
                offset[rows] = offsets[run]
            yield batch.drop(columns=["part", "number"]).assign(sequence_id=sequence, offset=offset).astype({"doc_id": "Int64"})

    in_group = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "start", "ids_crc32")
    return grouped.withColumn("number", F.row_number().over(in_group)).mapInPandas(place, PLACED)


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``) and pack every document; columns as in ``PLACED``.

    Repeated rows are packed as often as they occur.  An empty table gives an empty table.
    """
    return pack_pieces(written(cut_pieces(docs, vocabulary, capacity, end_id)), capacity)
