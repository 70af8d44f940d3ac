"""Token ids in compact files: one canonical Huffman code for the whole corpus.

A store is a folder with two Parquet tables.  ``codebook`` has the code length of each id, which is
all that a canonical code needs.  ``documents`` has folders ``shard=0, 1, ...`` in ascending order of
document id, each sorted within; a row is one document, coded on its own, with the bit offset of every
``BLOCK``-th id.  So any document, or any block of a long one, decodes without what comes before it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from issuelake.llm.common import spans, written
from issuelake.llm.tokens import byte_pairs

#: Longest code in bits: the decoding table has 2**LONGEST entries.
LONGEST = 18
#: Ids between two recorded bit offsets.
BLOCK = 256


def token_table(docs: DataFrame, vocabulary: str, end_id: int = 1) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned 32-bit numbers) of each document, ``end_id`` last.

    Null and empty texts are the end id alone.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, end = byte_pairs(vocabulary).encode, int(end_id).to_bytes(4, "little")
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "ids": [ids(x) + end for x in batch["text"]]})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(encode, "doc_id long, ids binary")


def token_counts(tokens: DataFrame) -> DataFrame:
    """``id`` and ``count`` over all documents."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1, dtype=np.int64)
        for batch in batches:
            new = np.bincount(np.frombuffer(b"".join(batch["ids"]), "<u4"), minlength=len(total))
            new[: len(total)] += total
            total = new
        found = np.flatnonzero(total)
        yield pd.DataFrame({"id": found, "count": total[found]})

    return tokens.select("ids").mapInPandas(count, "id long, count long").groupBy("id").agg(F.sum("count").alias("count"))


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Lengths of an optimal prefix code with no code over ``longest`` bits, by the package-merge method.

    ``counts`` are positive.  A single symbol gets one bit.
    """
    if len(counts) < 2:
        return np.ones(len(counts), dtype=np.int64)
    if len(counts) > 1 << longest:
        raise ValueError(f"{len(counts)} ids don't fit codes of {longest} bits")
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.int64)
    levels, packages = [], np.zeros(0, dtype=np.int64)
    for _ in range(longest):
        both = np.concatenate([leaves, packages])
        by_weight = np.argsort(both, kind="stable")
        levels.append(by_weight < len(leaves))
        both = both[by_weight]
        packages = both[: len(both) // 2 * 2].reshape(-1, 2).sum(axis=1)
    lengths, chosen = np.zeros(len(leaves), dtype=np.int64), 2 * len(leaves) - 2
    for is_leaf in reversed(levels):
        own = int(is_leaf[:chosen].sum())
        lengths[:own] += 1
        chosen = 2 * (chosen - own)
    out = np.empty_like(lengths)
    out[order] = lengths
    return out


class CanonicalCode:
    """Encodes and decodes ids, given the code length of each."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        ids, lengths = np.asarray(ids)[order], np.asarray(lengths)[order]
        self.longest = int(lengths[-1]) if len(ids) else 1
        entries = np.int64(1) << (self.longest - lengths)  # table entries that start with the code
        starts = np.cumsum(entries) - entries
        self.bits, self.code = np.zeros(int(ids.max(initial=0)) + 1, np.int64), np.zeros(int(ids.max(initial=0)) + 1, np.uint64)
        self.bits[ids], self.code[ids] = lengths, (starts >> (self.longest - lengths)).astype(np.uint64)
        self.table_id = np.zeros(1 << self.longest, np.uint32)
        self.table_id[: int(entries.sum())] = np.repeat(ids, entries)
        self.table_bits = np.ones(1 << self.longest, np.int64)
        self.table_bits[: int(entries.sum())] = np.repeat(lengths, entries)

    def encode(self, ids: np.ndarray, per_doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bytes of all documents, each starting at a byte; where each starts, with the end; the bit at which each id starts."""
        bits = self.bits[ids]
        upto = np.concatenate([[0], np.cumsum(bits)])
        edges = np.concatenate([[0], np.cumsum(per_doc)])
        sizes = (np.diff(upto[edges]) + 7) // 8
        at = np.concatenate([[0], np.cumsum(sizes)])
        place = upto[:-1] + np.repeat(8 * at[:-1] - upto[edges[:-1]], per_doc)
        words = np.zeros(int(at[-1]) // 8 + 2, np.uint64)
        shift = 64 - (place & 63) - bits  # negative where a code runs into the next word
        code, word = self.code[ids], place >> 6
        head = np.where(shift >= 0, code << np.maximum(shift, 0).astype(np.uint64), code >> np.maximum(-shift, 0).astype(np.uint64))
        if len(ids):  # codes don't overlap, so the sum of those in a word is their union
            first = np.flatnonzero(np.diff(word, prepend=-1))
            words[word[first]] = np.add.reduceat(head, first)
        over = np.flatnonzero(shift < 0)
        words[word[over] + 1] |= code[over] << (64 + shift[over]).astype(np.uint64)
        return words.astype(">u8").view(np.uint8)[: int(at[-1])], at, place

    def decode(self, data: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Ids of the blocks that start at the bits ``starts``, in order; all blocks advance together."""
        padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint32)
        window = padded[:-3] << 24 | padded[1:-2] << 16 | padded[2:-1] << 8 | padded[3:]  # 32 bits from each byte on
        order = np.argsort(-counts, kind="stable")
        at, left = starts[order].copy(), counts[order]
        to = (np.cumsum(counts) - counts)[order]
        out = np.empty(int(counts.sum()), np.uint32)
        live = len(left) - np.searchsorted(left[::-1], np.arange(1, int(left.max(initial=0)) + 1))  # blocks with a k-th id
        mask = (1 << self.longest) - 1
        for k, n in enumerate(live):
            p = at[:n]
            entry = window[p >> 3] >> (32 - self.longest - (p & 7)).astype(np.uint32) & mask
            out[to[:n] + k] = self.table_id[entry]
            at[:n] += self.table_bits[entry]
        return out


def write_store(docs: DataFrame, path: str, vocabulary: str, end_id: int = 1, shards: int | None = None) -> None:
    """Tokenize ``docs`` (``doc_id``, ``text``) and write them as a store at ``path``."""
    spark = docs.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tokens = written(token_table(docs, vocabulary, end_id))
    counts = token_counts(tokens).toPandas()
    lengths = code_lengths(counts["count"].to_numpy())
    spark.createDataFrame(
        pd.DataFrame({"id": counts["id"].astype("int64"), "bits": lengths.astype("int64")}), "id long, bits long"
    ).coalesce(1).write.parquet(f"{path}/codebook")
    code = spark.sparkContext.broadcast((counts["id"].to_numpy(np.int64), lengths))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = CanonicalCode(*code.value)
        for whole in batches:
            for a, b in spans([len(x) for x in whole["ids"]]):
                batch = whole.iloc[a:b]
                per_doc = np.array([len(x) // 4 for x in batch["ids"]], np.int64)
                data, at, place = coder.encode(np.frombuffer(b"".join(batch["ids"]), "<u4"), per_doc)
                data, first = data.tobytes(), np.cumsum(per_doc) - per_doc
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].astype("Int64").array, "n_tokens": per_doc,
                    "blocks": [place[f : f + n : BLOCK] - 8 * a for f, n, a in zip(first, per_doc, at)],
                    "data": [data[a:b] for a, b in zip(at, at[1:])],
                })

    # Quantiles of the ids bound the shards: one number per shard.
    bounds = sorted(set(tokens.agg(F.percentile_approx("doc_id", [i / shards for i in range(1, shards)] or [0.5], 10_000)).first()[0] or []))
    shard = F.size(F.filter(F.array(*[F.lit(b) for b in bounds]), lambda b: b <= F.col("doc_id"))) if bounds else F.lit(0)
    (
        tokens.mapInPandas(encode, "doc_id long, n_tokens long, blocks array<long>, data binary")
        .withColumn("shard", F.when(F.col("doc_id").isNull(), 0).otherwise(shard))
        .repartition(shards, "shard")
        .sortWithinPartitions("shard", "doc_id")
        .write.partitionBy("shard")
        .parquet(f"{path}/documents")
    )


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """``shard``, ``doc_id`` and ``ids`` (as in ``token_table``) of every document of a store."""
    stored = spark.read.schema("doc_id long, n_tokens long, blocks array<long>, data binary, shard int").parquet(f"{path}/documents")
    codebook = spark.read.parquet(f"{path}/codebook").toPandas()
    code = spark.sparkContext.broadcast((codebook["id"].to_numpy(np.int64), codebook["bits"].to_numpy(np.int64)))

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = CanonicalCode(*code.value)
        for whole in batches:
            for a, b in spans((4 * whole["n_tokens"]).tolist()):
                batch = whole.iloc[a:b]
                n = batch["n_tokens"].to_numpy(np.int64)
                n_blocks = -(-n // BLOCK)
                size = np.array([len(x) for x in batch["data"]], np.int64)
                starts = np.concatenate([*batch["blocks"], np.zeros(0, np.int64)]) + np.repeat(8 * (np.cumsum(size) - size), n_blocks)
                counts = np.full(int(n_blocks.sum()), BLOCK, np.int64)
                counts[np.cumsum(n_blocks) - 1] = n - (n_blocks - 1) * BLOCK
                ids = coder.decode(np.frombuffer(b"".join(batch["data"]), np.uint8), starts.astype(np.int64), counts).astype("<u4").tobytes()
                ends = np.cumsum(n)
                yield pd.DataFrame({
                    "shard": batch["shard"].array, "doc_id": batch["doc_id"].astype("Int64").array,
                    "ids": [ids[4 * (e - k) : 4 * e] for e, k in zip(ends, n)],
                })

    return stored.mapInPandas(decode, "shard int, doc_id long, ids binary")


def store_digest(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a store: ``doc_id``, ``start`` (ids of all before it), ``n_tokens``, ``ids_crc32``."""
    read = written(
        read_store(spark, path).select(
            "shard", "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
        )
    )
    # One row per shard is numbered in a single task; the documents are added up within their shard.
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    shards = read.groupBy("shard").agg(F.sum("n_tokens").alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(before.orderBy("shard")), F.lit(0)).alias("first")
    )
    own = F.sum("n_tokens").over(before.partitionBy("shard").orderBy("doc_id", "ids_crc32"))
    return read.join(shards, "shard").select("doc_id", (F.col("first") + F.coalesce(own, F.lit(0))).alias("start"), "n_tokens", "ids_crc32")
