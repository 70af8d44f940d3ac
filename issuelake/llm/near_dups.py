"""Near-duplicate documents by ProbMinHash.

Each distinct run of five words is an element whose weight grows with its count.  It arrives at the
times of a Poisson process with that rate, each time at one of ``SIZE`` registers; a register keeps
whichever element came first.  Two texts agree in a register with the probability of their weighted
likeness.  An element is followed only until its next arrival is later than all that the registers
hold, so nearly all elements are looked at once.

Texts that agree in a band of registers are candidates; those whose sets of runs have a Jaccard
likeness of at least ``SIMILAR`` are linked, and linked texts form a class.  Texts with too many runs
that no other candidate has can't be alike to any and are left out before pairs are formed, which spares
the comparison of texts that share only a passage.  Within a band's group
texts are compared with a few leaders at first and later only with texts of other classes, so a large
group of copies takes about one comparison for each copy, yet no link between classes is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from issuelake.llm.common import mixed, shingles, spans, split_words, written

#: Registers of a signature, and how many make a band: at a likeness of 0.8, 2 pairs in 10,000 share no band.
SIZE, BAND = 64, 4
WORDS, SIMILAR = 5, 0.8
#: Pairs that agree in fewer registers are five standard deviations below ``SIMILAR``.
LEAST_AGREEING = 35
#: Texts of a band that are numbered in one task.
PART = 4096


def signatures(elements: np.ndarray, per_text: np.ndarray, size: int = SIZE) -> np.ndarray:
    """A row of ``size`` registers for each text; ``elements`` are the texts' element hashes, repeats included.

    At most 65,536 texts at once.  Texts without elements have zeros.
    """
    text = np.repeat(np.arange(len(per_text), dtype=np.uint64), per_text)
    keys = np.sort(text << np.uint64(48) | elements >> np.uint64(16))
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    weight = 1 + np.log(np.diff(np.append(first, len(keys))))
    keys = keys[first]
    text, element = (keys >> np.uint64(48)).astype(np.int64), keys & np.uint64((1 << 48) - 1)
    # A register holds the arrival time in its high half, as the bits of a positive float, and the element in its low half.
    held = np.full(len(per_text) * size, np.uint64(0x7F800000) << np.uint64(32), np.uint64)
    low = element & np.uint64(0xFFFFFFFF)
    time, turn = np.zeros(len(keys)), 0
    while len(text):
        turn = (turn + 0x9E3779B97F4A7C15) % (1 << 64)
        dice = mixed(element + np.uint64(turn))
        time = time - np.log(((dice >> np.uint64(12)) + np.uint64(1)) / 2.0**52) / weight
        at = text * size + (mixed(dice) % np.uint64(size)).astype(np.int64)
        np.minimum.at(held, at, time.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32) | low)
        last = (held.reshape(-1, size).max(axis=1) >> np.uint64(32)).astype(np.uint32).view(np.float32)
        more = time < last[text]
        text, element, weight, low, time = text[more], element[more], weight[more], low[more], time[more]
    return (held & np.uint64(0xFFFFFFFF)).astype(np.uint32).reshape(-1, size)


def _signed(docs: DataFrame) -> DataFrame:
    """``node`` (hash of the text), ``doc_id``, ``signature`` and ``bands`` of each document."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for a, b in spans([len(t or "") for t in texts]):
                elements, n = shingles(split_words(texts[a:b]), WORDS)
                held = signatures(elements, n)
                bands = np.zeros((b - a, SIZE // BAND), np.uint64) + np.arange(SIZE // BAND, dtype=np.uint64)
                for i in range(BAND):
                    bands = mixed(bands + held[:, i::BAND].astype(np.uint64) + np.uint64(1))
                yield pd.DataFrame({
                    "node": batch["node"].iloc[a:b].to_numpy(), "doc_id": batch["doc_id"].iloc[a:b].astype("Int64").array,
                    "signature": list(held.view(np.int32)), "bands": [x if k else x[:0] for x, k in zip(bands.view(np.int64), n)],
                })

    text = F.coalesce("text", F.lit(""))
    return docs.select(F.xxhash64(text).alias("node"), F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).mapInPandas(
        sign, "node long, doc_id long, signature array<int>, bands array<long>"
    )


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected with, for all nodes of ``links`` (``a``, ``b``).

    Each round hangs the neighbours of a node on the smallest of them, which halves distances, until
    every node hangs on a root that hangs on none.
    """
    edges = written(links.select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")).where("low < high").distinct())
    ends = F.explode(F.array(F.struct(F.col("high").alias("node"), F.lit(1).alias("hangs")), F.struct(F.col("low").alias("node"), F.lit(0).alias("hangs"))))
    while True:
        nodes = edges.select(ends.alias("end")).groupBy("end.node").agg(F.sum("end.hangs").alias("hangs"), F.count("*").alias("all"))
        if nodes.where("hangs > 0 AND all > 1").isEmpty():
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
        both = edges.union(edges.select("high", "low")).toDF("node", "next")
        least = both.groupBy("node").agg(F.min("next").alias("least")).select("node", F.least("node", "least").alias("least"))
        large = both.join(least, "node").where("next > node").select(F.col("least").alias("low"), F.col("next").alias("high")).distinct()
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high").select(F.col("least").alias("to"), F.explode(F.array("low", "high")).alias("from"))
        edges = written(small.where("to < from").select(F.col("to").alias("low"), F.col("from").alias("high")).distinct())


def _run_sets(nodes: DataFrame, docs: DataFrame, texts: DataFrame) -> DataFrame:
    """``node`` and ``runs``, the distinct hashed runs of words, of the texts in ``nodes``."""

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for a, b in spans([len(t or "") for t in texts]):
                elements, n = shingles(split_words(texts[a:b]), WORDS)
                parts = np.split((elements >> np.uint64(32)).astype(np.uint32).view(np.int32), np.cumsum(n)[:-1])
                yield pd.DataFrame({"node": batch["node"].iloc[a:b].to_numpy(), "runs": [np.unique(x) for x in parts]})

    wanted = written(texts.select("node", "doc_id").join(nodes, "node", "left_semi"))
    whole = docs.select(F.xxhash64(F.coalesce("text", F.lit(""))).alias("node"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    chosen = whole.join(wanted, (whole["node"] == wanted["node"]) & whole["doc_id"].eqNullSafe(wanted["doc_id"]), "left_semi")
    return written(chosen.mapInPandas(runs, "node long, runs array<int>").dropDuplicates(["node"]))


def _promising(groups: DataFrame, sets: DataFrame) -> DataFrame:
    """``node``, ``band``, ``size`` and ``reach`` of the texts in ``groups`` (``node``, ``band``) that can be alike to another.

    Runs that occur in no other text of all groups can't be shared.  The rest bounds the likeness from
    above: a text is alike only to texts of at most ``reach`` runs.  No pair that is alike gets lost.
    """
    present = sets.join(groups.select("node").distinct(), "node", "left_semi")
    own = (
        present.select("node", F.explode("runs").alias("run")).groupBy("run").agg(F.count("*").alias("texts"), F.min("node").alias("node"))
        .where("texts = 1").groupBy("node").agg(F.count("*").alias("own"))
    )
    size = F.size("runs")
    shared = size - F.coalesce("own", F.lit(0))
    reach = F.floor(shared * ((1 + SIMILAR) / SIMILAR) + 1e-6) - size
    measured = written(present.join(own, "node", "left").select("node", size.alias("size"), reach.alias("reach")))
    near = groups.select("node", "band").join(measured.where(F.col("reach") >= F.floor(SIMILAR * F.col("size"))), "node")
    least = near.groupBy("band").agg(F.min("size").alias("least"), F.count("*").alias("texts")).where("texts > 1")
    return written(near.join(least, "band").where("reach >= least").select("node", "band", "size", "reach"))


def _verified(pairs: DataFrame, texts: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) of texts whose sets of word runs are alike."""
    agreeing = F.size(F.filter(F.zip_with("left", "right", lambda x, y: x == y), lambda same: same))
    likely = written(
        pairs.join(texts.select(F.col("node").alias("a"), F.col("signature").alias("left")), "a")
        .join(texts.select(F.col("node").alias("b"), F.col("signature").alias("right")), "b")
        .where(agreeing >= LEAST_AGREEING)
        .select("a", "b")
    )
    both = F.size(F.array_intersect("left", "right"))
    return (
        likely.join(sets.select(F.col("node").alias("a"), F.col("runs").alias("left")), "a")
        .join(sets.select(F.col("node").alias("b"), F.col("runs").alias("right")), "b")
        .where(both >= SIMILAR * (F.size("left") + F.size("right") - both))
        .select("a", "b")
    )


def _numbered(grouped: DataFrame) -> DataFrame:
    """``grouped`` without lone texts, with ``n``, the texts of the band, and ``rank`` from 1 among them.

    Texts with the fewest runs of their own come first, as they are alike to most others.  Large groups
    are numbered in parts side by side.
    """
    sizes = grouped.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    parted = grouped.join(sizes, "band").withColumn("part", F.expr(f"pmod(xxhash64(node), n div {PART} + 1)"))
    upto = Window.partitionBy("band").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parted.where(F.col("n") >= PART).groupBy("band", "part").count().select("band", "part", F.sum("count").over(upto).alias("before"))
    own = F.row_number().over(Window.partitionBy("band", "part").orderBy(F.desc(F.col("reach") / F.col("size")), "node"))
    return (
        parted.withColumn("own", own).join(before, ["band", "part"], "left")
        .select("node", "band", "size", "reach", "n", (F.col("own") + F.coalesce("before", F.lit(0))).alias("rank"))
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``node`` (hash of the text), ``root``, ``class_id`` and ``class_size`` of every row of ``docs`` (``doc_id``, ``text``).

    The root, a node of the class, tells classes apart.  The class id is the smallest document id of the
    class; classes without ids have none, and repeated ids can give several classes the same.  Equal texts are always in one class, null
    and empty ones included.  Texts of fewer than five words are alike only if all words are equal.
    """
    signed = written(_signed(docs))
    texts = written(signed.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature"), F.first("bands").alias("bands")))
    banded = texts.select("node", F.explode("bands").alias("band"))
    groups = written(banded.join(banded.groupBy("band").count().where("count > 1"), "band", "left_semi"))
    sets = _run_sets(groups.select("node").distinct(), docs, texts)
    # Texts that the first look rules out no longer share runs with the others.
    groups = written(_numbered(_promising(_promising(groups, sets), sets)).withColumn("root", F.col("node")))
    roots = None
    first, last = 1, 1
    while not groups.isEmpty():
        leaders = groups.where(F.col("rank").between(first, last)).select(
            "band", F.col("node").alias("a"), F.col("root").alias("of"), F.col("rank").alias("before"),
            F.col("size").alias("least"), F.col("reach").alias("most"),
        )
        alike = "rank > before AND root != of AND size <= most AND least <= reach"
        pairs = written(groups.join(leaders, "band").where(alike).select("a", F.col("node").alias("b")).distinct())
        if not pairs.isEmpty():
            links = _verified(pairs, texts, sets)
            if roots is not None:
                links = links.union(roots.select("node", "root"))
            roots = connected(links)
            groups = groups.drop("root").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        first, last = last + 1, 64 * last
        # A group whose texts are all in one class, or all compared, is done.
        several = groups.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
        groups = written(groups.where(F.col("n") > first).join(several.select("band"), "band", "left_semi"))
    members = signed.select("doc_id", "node")
    if roots is not None:
        members = members.join(roots, "node", "left")
    else:
        members = members.withColumn("root", F.lit(None).cast("long"))
    members = written(members.withColumn("root", F.coalesce("root", "node")))
    classes = members.groupBy("root").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return members.join(classes, "root").select("doc_id", "node", "root", "class_id", "class_size")


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class of near duplicates, that with the smallest id; all columns stay."""
    found = near_duplicates(docs.select("doc_id", "text"))
    rows = found.groupBy("root", "node", "doc_id").agg(F.count("*").alias("rows"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "node", "rows")).alias("first")
    kept = written(rows.groupBy("root").agg(first).select(F.col("first.node").alias("kept_node"), F.col("first.doc_id").alias("kept_id"), "first.rows"))
    whole = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("node"))
    one = whole.join(kept, (F.col("node") == F.col("kept_node")) & F.col("doc_id").eqNullSafe(F.col("kept_id")))
    # Only rows whose id and text occur again have to be brought together.
    again = one.where("rows > 1").dropDuplicates(["doc_id", "node"])
    return one.where("rows = 1").union(again).select("row.*")
