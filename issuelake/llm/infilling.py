"""Fill-in-the-middle examples from texts stored in seekable compressed frames.

A text is stored as a row of zstandard frames, each compressed on its own and cut between units (a word
with the white space before it), with the numbers of units and characters up to the end of each frame.
To take a text apart at a unit, only the frame that holds the cut is opened; all others move as they
are.  The result is again a row of frames: one after the other, they are a valid zstandard stream.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text in a frame; a single longer unit makes a longer frame.
FRAME = 1 << 16
FRAMED = "doc_id long, data binary, frame_bytes array<int>, units array<long>, chars array<long>, marked boolean"
INFILLED = "doc_id long, n long, form string, prefix_chars long, middle_chars long, data binary, frame_bytes array<int>"
#: What the three parts of a text start with.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def unit_ends(text: bytes) -> np.ndarray:
    """Where each unit of a UTF-8 text ends: after each word, and at the end if white space is left."""
    if not text:
        return np.zeros(0, np.int64)
    space = _SPACE[np.frombuffer(text, np.uint8)]
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    return np.append(ends, len(text))


def _chars(text: bytes) -> int:
    return int(np.count_nonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80))


def frame_texts(docs: DataFrame, frame: int = FRAME) -> DataFrame:
    """The texts of ``docs`` (``doc_id``, ``text``) as frames; columns as in ``FRAMED``.

    ``data`` holds the frames in order, ``frame_bytes`` the compressed size of each, ``units`` and
    ``chars`` what there is up to the end of each.  ``marked`` tells that the text itself contains one of
    the part marks.  Null and empty texts have no frames; repeated rows stay.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        compress = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            rows = []
            for text in batch["text"]:
                raw = (text or "").encode()
                ends = unit_ends(raw)
                # Each frame ends with the last unit that fits; one that is too long for a frame has its own.
                cuts = [0]
                while cuts[-1] < len(raw):
                    fits = int(np.searchsorted(ends, cuts[-1] + frame, "right")) - 1
                    cuts.append(int(ends[max(fits, int(np.searchsorted(ends, cuts[-1], "right")))]))
                parts = [raw[a:b] for a, b in zip(cuts, cuts[1:])]
                frames = [compress(p) for p in parts]
                rows.append((
                    b"".join(frames), [len(f) for f in frames], np.searchsorted(ends, cuts[1:], "right"),
                    np.cumsum([_chars(p) for p in parts], dtype=np.int64), any(m in raw for m in (PREFIX, SUFFIX, MIDDLE)),
                ))
            out = pd.DataFrame(rows, columns=["data", "frame_bytes", "units", "chars", "marked"])
            out.insert(0, "doc_id", batch["doc_id"].astype("Int64"))
            yield out

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(pack, FRAMED)


def draws(doc_id: int | None, seed: int) -> tuple[int, int, int, int]:
    """Four random numbers below 2**32 that depend on the seed and the document's id alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return tuple(int.from_bytes(digest[i : i + 4]) for i in (0, 4, 8, 12))


def _frames(data: bytes, sizes: list[int]) -> list[bytes]:
    ends = np.cumsum(sizes, dtype=np.int64).tolist()
    return [data[end - size : end] for end, size in zip(ends, sizes)]


class _Parts:
    """The frames of one text, taken apart at units."""

    def __init__(self, frames: list[bytes], units: np.ndarray, chars: np.ndarray):
        self.frames, self.units, self.chars = frames, units, chars
        self.opened: dict[int, bytes] = {}
        self.open, self.close = zstandard.ZstdDecompressor().decompress, zstandard.ZstdCompressor(level=3).compress

    def cut(self, unit: int) -> tuple[int, int, int]:
        """The frame that holds the end of the first ``unit`` units, the byte in it, and the characters before."""
        at = int(np.searchsorted(self.units, unit, "left")) if unit else 0
        before_units, before_chars = (int(self.units[at - 1]), int(self.chars[at - 1])) if at else (0, 0)
        if unit == before_units:
            return at, 0, before_chars
        if unit == self.units[at]:
            return at + 1, 0, int(self.chars[at])
        text = self.text(at)
        byte = int(unit_ends(text)[unit - before_units - 1])
        return at, byte, before_chars + _chars(text[:byte])

    def text(self, at: int) -> bytes:
        if at not in self.opened:
            self.opened[at] = self.open(self.frames[at])
        return self.opened[at]

    def between(self, start: tuple[int, int, int], end: tuple[int, int, int], mark: bytes) -> list[bytes]:
        """Frames of ``mark`` and the text between two cuts; whole frames stay as they are."""
        (a, from_, _), (b, to, _) = start, end
        if a == b:
            return [self.close(mark + (self.text(a)[from_:to] if to > from_ else b""))]
        head = [self.close(mark + self.text(a)[from_:])] if from_ else [self.close(mark), self.frames[a]]
        return head + self.frames[a + 1 : b] + ([self.close(self.text(b)[:to])] if to else [])


def infill(framed: DataFrame, seed: int = 42, percent: int = 50, suffix_first: int = 80) -> DataFrame:
    """Fill-in-the-middle forms of framed texts; columns as in ``INFILLED``.

    Of the texts, ``percent`` in a hundred are cut at two random units into prefix, middle and suffix, of
    which the model sees the middle last.  ``form`` is ``psm`` (prefix first), ``spm`` (suffix first, as in
    ``suffix_first`` of a hundred cut texts) or ``plain`` for a text left as it is, as every one is that
    is empty or contains a part mark.  ``data`` holds the frames of the result.
    """

    def turn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for row in batch.itertuples(index=False):
                doc_id = None if pd.isna(row.doc_id) else int(row.doc_id)
                n = int(row.units[-1]) if len(row.units) else 0
                h = draws(doc_id, seed)
                if not n or row.marked or h[2] % 100 >= percent:
                    rows.append((doc_id, n, "plain", None, None, row.data, row.frame_bytes))
                    continue
                parts = _Parts(_frames(row.data, row.frame_bytes), row.units, row.chars)
                first, second = sorted((h[0] % (n + 1), h[1] % (n + 1)))
                start, one, two, end = (0, 0, 0), parts.cut(first), parts.cut(second), (len(parts.frames), 0, 0)
                prefix, middle, suffix = parts.between(start, one, PREFIX), parts.between(one, two, MIDDLE), parts.between(two, end, SUFFIX)
                form, frames = ("spm", suffix + prefix + middle) if h[3] % 100 < suffix_first else ("psm", prefix + suffix + middle)
                rows.append((doc_id, n, form, one[2], two[2] - one[2], b"".join(frames), [len(f) for f in frames]))
            names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "data", "frame_bytes"]
            yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64", "prefix_chars": "Int64", "middle_chars": "Int64"})

    return framed.mapInPandas(turn, INFILLED)


def original_order(frames: list[bytes], form: str) -> Iterator[bytes]:
    """The text that an example was made of, frame by frame, without its marks."""
    read = zstandard.ZstdDecompressor().decompress
    if form == "plain":
        yield from map(read, frames)
        return
    parts: dict[bytes, list[int]] = {}
    for i, frame in enumerate(frames):  # a part starts with its mark, which no text in such a form contains
        mark = read(frame)[: len(PREFIX)]
        if mark in (PREFIX, SUFFIX, MIDDLE):
            parts[mark] = own = []
        own.append(i)
    for mark in (PREFIX, MIDDLE, SUFFIX):
        yield read(frames[parts[mark][0]])[len(mark) :]
        yield from (read(frames[i]) for i in parts[mark][1:])


def with_digests(examples: DataFrame) -> DataFrame:
    """``examples`` without their data, with the SHA-256 of each result and of the text restored from it.

    One frame at a time is open, however long the text is.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        read = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            found = []
            for data, sizes, form in zip(batch["data"], batch["frame_bytes"], batch["form"]):
                frames, output, restored = _frames(data, sizes), hashlib.sha256(), hashlib.sha256()
                for frame in frames:
                    output.update(read(frame))
                for text in original_order(frames, form):
                    restored.update(text)
                found.append((output.hexdigest(), restored.hexdigest()))
            digests = pd.DataFrame(found, columns=["output_sha256", "restored_sha256"], index=batch.index)
            yield pd.concat([batch.drop(columns=["data", "frame_bytes"]), digests], axis=1).astype(
                {"doc_id": "Int64", "prefix_chars": "Int64", "middle_chars": "Int64"}
            )

    kept = INFILLED.split(", data")[0]
    return examples.mapInPandas(digest, f"{kept}, output_sha256 string, restored_sha256 string")
