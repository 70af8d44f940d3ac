"""Mixing sources to target weights by hash thresholds.

Every document gets a hash.  A source that must shrink keeps the documents whose hash lies below a
threshold; one that must grow keeps all of them once or more, and those below a threshold once again.
Thresholds are found on histograms: sum the sizes by source and leading hash bits, find the bucket in
which the source's budget runs out, and look closer at that bucket alone.  Nothing is sorted, and the
choice of each document depends only on its own hash, so reruns agree and a larger budget keeps all
that a smaller one kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from issuelake.llm.common import word_count, written

#: Bits of the hash that each look at the histogram adds, and the number of looks.
LEVEL_BITS, LEVELS = 12, 4
HASH_BITS = LEVEL_BITS * LEVELS


def mixing_hash(*columns: Column) -> Column:
    """A number below 2**48 that decides whether a document is in the mix; equal rows share it."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - HASH_BITS)


def source_targets(
    sized: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most_repeats: float = 2.0
) -> DataFrame:
    """How much to take of each source: ``source``, ``source_size``, ``target``.

    ``sized`` has the columns ``source`` and ``size``.  The sources in code-point order, null last, get
    ``weights`` in turn and together ``share`` of all sizes.  No target exceeds ``most_repeats`` times
    its source's size; what is cut off goes to the other sources by weight.

    The windows see one row per source, never documents.
    """
    every = Window.partitionBy()
    by_name = every.orderBy(F.col("source").asc_nulls_last())
    by_room = every.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    listed = F.array(*[F.lit(float(w)) for w in weights])
    # In order of room per weight, a source is full if its room is below its share of what the ones before leave.
    return (
        sized.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(listed, (F.row_number().over(by_name) - 1) % len(weights) + 1))
        .withColumn("room", F.col("source_size") * F.lit(float(most_repeats)))
        .withColumn("total", F.sum("source_size").over(every) * F.lit(float(share)))
        .withColumn("left", F.col("total") - F.coalesce(F.sum("room").over(before), F.lit(0.0)))
        .withColumn("to_serve", F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("full", F.col("room") * F.col("to_serve") <= F.col("left") * F.col("weight"))
        .withColumn("spare", F.col("total") - F.sum(F.when(F.col("full"), F.col("room")).otherwise(0.0)).over(every))
        .withColumn("open", F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(every))
        .withColumn("target", F.when(F.col("full"), F.col("room")).otherwise(F.col("spare") * F.col("weight") / F.col("open")))
        .select("source", "source_size", "target")
    )


def mixing_thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """For each source of ``targets``: ``copies`` of every document, and ``below``, the hash under which there is one more.

    ``sized`` has ``source``, ``size`` and ``mix_hash``.  One row per source comes back, as a written table.
    """
    size = F.greatest(F.col("source_size"), F.lit(1))
    found = written(
        targets.withColumn("copies", F.floor(F.col("target") / size).cast("int"))
        .withColumn("budget", F.col("target") - F.col("copies") * F.col("source_size"))
        .withColumn("below", F.lit(0).cast("long"))
    )
    by_bucket = Window.partitionBy("source").orderBy("bucket")
    for level in range(1, LEVELS + 1):
        rest = HASH_BITS - level * LEVEL_BITS
        # ``below`` holds the bits found so far; only documents that share them are looked at again.
        here = sized.join(
            found.select(F.col("source").alias("of"), "below", "budget").where("budget > 0"),
            F.col("source").eqNullSafe(F.col("of"))
            & (F.shiftright("mix_hash", rest + LEVEL_BITS) == F.shiftright("below", rest + LEVEL_BITS)),
        )
        edge = (
            here.groupBy("source", "budget", F.shiftright("mix_hash", rest).alias("bucket"))
            .agg(F.sum("size").alias("size"))
            .withColumn("upto", F.sum("size").over(by_bucket))
            .where("upto > budget")
            .groupBy("source")
            .agg(F.min(F.struct("bucket", "upto", "size")).alias("edge"))
            .select(
                F.col("source").alias("of"),
                F.shiftleft("edge.bucket", rest).alias("edge_below"),
                (F.col("edge.upto") - F.col("edge.size")).alias("taken"),
                F.col("edge.size").alias("edge_size"),
            )
        )
        left = F.col("budget") - F.col("taken")
        joined = found.join(edge, F.col("source").eqNullSafe(F.col("of")), "left")
        if level == LEVELS:  # the last bucket is one document or a few: take it if that comes nearer to the target
            below = F.col("edge_below") + F.when(left * 2 >= F.col("edge_size"), 1).otherwise(0)
        else:
            below = F.col("edge_below")
        # A budget that no bucket exceeds takes all that shares the bits, which only rounding can cause.
        all_of_it = F.when(F.col("budget") > 0, F.col("below") + F.lit(1 << (rest + LEVEL_BITS))).otherwise(F.col("below"))
        found = written(
            joined.select(
                "source", "source_size", "target", "copies",
                F.when(F.col("of").isNull() & F.col("edge_below").isNull(), F.lit(0.0)).otherwise(left).alias("budget"),
                F.coalesce(below, all_of_it).alias("below"),
            )
        )
    return found.drop("budget")


def mix_sources(docs: DataFrame, thresholds: DataFrame) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` and ``copies``: how often each document is in the mix.

    ``docs`` has ``source`` and ``mix_hash``; columns of it named as the added ones are replaced.
    Documents without a source (null) form a source of their own.
    """
    added = thresholds.select(F.col("source").alias("mix_source"), "source_size", "target", F.col("copies").alias("whole"), "below")
    return (
        docs.drop("source_size", "target", "copies", "mix_source", "whole", "below")
        .join(added, F.col("source").eqNullSafe(F.col("mix_source")))
        .withColumn("copies", F.col("whole") + (F.col("mix_hash") < F.col("below")).cast("int"))
        .drop("mix_source", "whole", "below")
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (``doc_id``, ``text``, ``source``), each as often as the mix takes it; all columns stay."""
    key = mixing_hash("doc_id", "text")
    sized = written(docs.select("source", word_count(F.col("text")).alias("size"), key.alias("mix_hash")))
    whole = docs.select(F.struct("*").alias("row"), "source", key.alias("mix_hash"))
    taken = mix_sources(whole, mixing_thresholds(sized, source_targets(sized)))
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("copy")).select("row.*")
