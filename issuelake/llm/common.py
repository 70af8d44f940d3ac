"""Helpers that several operators share: the word pattern, written tables and batches of rows."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuelake.session import work_dir

#: A word is a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def written(df: DataFrame) -> DataFrame:
    """The rows of ``df``, written as Parquet to the shared work folder and read back.

    This cuts the lineage, survives lost executors, and tells the planner the true size, so that it
    broadcasts the table only where it is small.
    """
    path = f"{work_dir(df.sparkSession)}/llm/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Words in ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def spans(sizes: list[int], most: int = 1 << 21) -> Iterator[tuple[int, int]]:
    """Runs of rows with about ``most`` characters together, so that memory doesn't depend on how long texts are."""
    group = np.cumsum(np.asarray(sizes, np.int64)) // most
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(sizes)]
    return ((a, b) for a, b in zip(cuts, cuts[1:]) if b > a)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit numbers over their whole range (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def split_words(texts: list[str | None]) -> list[list[bytes]]:
    """The words of each text, parted by ASCII white space; none for null."""
    return [t.encode().split() if t else [] for t in texts]


def shingles(split: list[list[bytes]], words: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of ``words`` words, and the number of runs of each text, given its words.

    A shorter text has one run of all its words; one without words has none.
    """
    n = np.array([len(w) for w in split], np.int64)
    codes = np.fromiter((zlib.crc32(w) for ws in split for w in ws), np.uint64, int(n.sum()))
    per_text = np.where(n > 0, np.maximum(n - words + 1, 1), 0)
    first = np.repeat(np.cumsum(n) - n, per_text) + np.arange(int(per_text.sum())) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    end = np.repeat(np.cumsum(n), per_text)
    padded, total = np.append(codes, np.zeros(words, np.uint64)), np.zeros(len(first), np.uint64)
    for i in range(words):
        total = mixed(total + np.where(first + i < end, padded[first + i] + np.uint64(1), np.uint64(0)))
    return total, per_text
