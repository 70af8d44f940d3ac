"""Scores of texts under a class-based bigram model with Brown classes.

The probability of a word is that of its class after the class before it, times that of the word
within its class.  The exchange method finds the classes: each word moves to the class under which
the classes beside it in the corpus are likeliest, all words at once, half of them in each step so
that they don't chase each other.  The most frequent words begin, with all others in one class.
Then each of the others chooses its class in the same way, first by the classes of frequent words
beside it and then by those of all words.

Words are counted over all training documents, and each has a class.  Tables that are sent to every
worker have a fixed bound: the most frequent words with their counts and classes.  Counts and classes
of the rest are joined to the documents in Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from issuelake.llm.common import spans, written

#: Words that every worker holds; words that begin the exchange; classes; steps of the exchange; choices of the other words.
HELD, CLUSTERED, CLASSES, STEPS, CHOICES = 1 << 20, 1 << 14, 64, 8, 2
#: The class of words that have yet to choose, that of the end of a document, and that of words that training never met.
RARE, ENDING, UNMET = 0, 1, CLASSES
#: Taken from the count of each word, for words that training never met.
DISCOUNT = 0.75
#: Distinct words that a worker counts before it passes them on.
FLUSH = 1 << 21


def _tokens(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of the texts, ASCII letters in lower case, with the hash of b"" for each end; tokens per text."""
    split = [t.encode().lower().split() + [b""] for t in texts]
    n = np.array([len(w) for w in split], np.int64)
    return np.fromiter((xxhash.xxh3_64_intdigest(w) for ws in split for w in ws), np.uint64, int(n.sum())), n


_END = np.uint64(xxhash.xxh3_64_intdigest(b""))


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` (a hash) and ``n`` over the texts of ``docs``, the ends of documents included."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            for a, b in spans([len(t) for t in texts], 1 << 23):
                new = np.sort(_tokens(texts[a:b])[0])
                first = np.flatnonzero(np.append(True, new[1:] != new[:-1]))
                both, place = np.unique(np.concatenate([words, new[first]]), return_inverse=True)
                counts = np.bincount(place, np.concatenate([counts, np.diff(np.append(first, len(new)))]), len(both)).astype(np.int64)
                words = both
                if len(words) > FLUSH:
                    yield pd.DataFrame({"word": words.view(np.int64), "n": counts})
                    words, counts = words[:0], counts[:0]
        yield pd.DataFrame({"word": words.view(np.int64), "n": counts})

    return docs.select("text").mapInPandas(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _most_frequent(counts: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and counts of the words above a frequency that at most ``most`` words exceed, by ascending hash."""
    levels = counts.groupBy("n").agg(F.count("*").alias("words")).toPandas().sort_values("n", ascending=False)
    fits = levels["n"][levels["words"].cumsum() <= most]
    rows = counts.where(F.col("n") >= int(fits.min() if len(fits) else 1 << 62)).toArrow()  # as Row objects they would take ten times the memory
    words, n = rows["word"].to_numpy().astype(np.int64).view(np.uint64), rows["n"].to_numpy().astype(np.int64)
    order = np.argsort(words)
    return words[order], n[order]


def _neighbours(sequences: DataFrame, classes: np.ndarray) -> np.ndarray:
    """How often each clustered word stands after and before each class: (word, 2, class)."""
    shared = sequences.sparkSession.sparkContext.broadcast(classes)
    rows, wide = 512, 2 * CLASSES  # words in a block of the table

    def total(blocks: Iterator[tuple[int, np.ndarray]]) -> pd.DataFrame:
        sums: dict[int, np.ndarray] = {}
        for k, x in blocks:
            sums[k] = sums[k] + x if k in sums else x
        return pd.DataFrame({"block": list(sums), "counts": [x.astype("<i8").tobytes() for x in sums.values()]})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        of, table = shared.value, np.zeros(len(shared.value) * wide, np.int64)
        for batch in batches:
            for a, b in spans([len(x) for x in batch["ids"]], 1 << 24):
                ids = np.frombuffer(b"".join(batch["ids"].iloc[a:b]), "<u4").astype(np.int64)
                ids[ids >= len(of)] = 0
                before = np.append(1, ids[:-1])  # a document begins after the end of another
                table += np.bincount(ids * wide + of[before], minlength=len(table))
                table += np.bincount(before * wide + CLASSES + of[ids], minlength=len(table))
        yield total((k, x) for k, x in enumerate(np.split(table, range(rows * wide, len(table), rows * wide))))

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield total((k, np.frombuffer(x, "<i8")) for batch in batches for k, x in zip(batch["block"], batch["counts"]))

    kind = "block long, counts binary"
    parts = sequences.select("ids").mapInPandas(count, kind).repartition("block").mapInPandas(add, kind).toPandas().sort_values("block")
    return np.frombuffer(b"".join(parts["counts"]), "<i8").reshape(-1, 2, CLASSES)


def _gains(after: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log likelihoods (neighbour's class, own class) of the class before a word and of that after it, the word's own emission included."""
    chance = np.log((after + 0.1) / (after.sum(axis=0) + 0.1 * CLASSES))
    back = np.log((after + 0.1) / (after.sum(axis=1, keepdims=True) + 0.1 * CLASSES))
    return chance, back.T


def exchange_classes(sequences: DataFrame, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The class of each of the first ``n_words`` word ids, and how often each class follows each (before, after).

    ``sequences`` has ``ids``: 1 for an end, others by descending frequency, 0 for words without an id.
    """
    classes = 2 + np.arange(n_words) % (CLASSES - 2)
    classes[:2] = RARE, ENDING
    for step in range(STEPS + 1):
        beside = _neighbours(sequences, classes)
        after = np.zeros((CLASSES, CLASSES))
        np.add.at(after.T, classes, beside[:, 0])
        if step == STEPS:
            return classes, after
        chance, back = _gains(after)
        gain = beside[:, 0] @ chance + beside[:, 1] @ back
        best = 2 + gain[:, 2:].argmax(axis=1)
        moving = (np.arange(n_words) % 2 == step % 2) & (np.arange(n_words) > 1) if step else np.arange(n_words) > 1
        classes = np.where(moving, best, classes)


def _sequences(batch: pd.DataFrame, classes: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First and last row, word ids and classes of parts of ``batch``; ``found`` has the classes of words without an id."""
    for a, b in spans([len(x) for x in batch["ids"]], 1 << 24):
        ids = np.frombuffer(b"".join(batch["ids"].iloc[a:b]), "<u4").astype(np.int64)
        own = classes[ids]
        found = [x for x in batch["found"].iloc[a:b] if x is not None and len(x)]
        if found:
            own[ids == 0] = np.concatenate(found)
        yield a, b, ids, own


def _following(sequences: DataFrame, classes: np.ndarray) -> np.ndarray:
    """How often each class follows each (before, after)."""
    shared = sequences.sparkSession.sparkContext.broadcast(classes)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = np.zeros(CLASSES * CLASSES, np.int64)
        for batch in batches:
            for _, _, _, own in _sequences(batch, shared.value):
                table += np.bincount(np.append(ENDING, own[:-1]) * CLASSES + own, minlength=len(table))
        at = np.flatnonzero(table)
        yield pd.DataFrame({"pair": at, "n": table[at]})

    pairs = sequences.select("ids", "found").mapInPandas(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    return np.bincount(pairs["pair"].astype(np.int64), pairs["n"].astype(float), CLASSES * CLASSES).reshape(CLASSES, CLASSES)


def choose_classes(sequences: DataFrame, classes: np.ndarray, hashes: np.ndarray, first: int, after: np.ndarray) -> DataFrame:
    """``word``, ``n`` and ``class``, the likeliest by the classes beside it, of all words but those with an id from 1 to ``first`` - 1."""
    shared, wide = sequences.sparkSession.sparkContext.broadcast((classes, hashes)), 2 * CLASSES
    gains = np.concatenate(_gains(after))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, hashes = shared.value
        for batch in batches:
            batch = batch.to_pandas()
            for a, b, ids, own in _sequences(batch, classes):
                others, place = np.unique(np.concatenate([np.zeros(0, np.int64), *batch["others"].iloc[a:b]]), return_inverse=True)
                ids[ids == 0] = len(hashes) + place
                before = np.append(ENDING, own[:-1])
                beyond = np.append(own[1:], ENDING)  # after an end, which chooses no class
                free = ids >= first
                keys = np.sort(np.concatenate([ids[free] * wide + before[free], ids[free] * wide + CLASSES + beyond[free]]))
                start = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
                times, keys = np.diff(np.append(start, len(keys))), keys[start]
                word = keys // wide
                start = np.flatnonzero(np.append(True, word[1:] != word[:-1])) if len(keys) else start
                names = np.concatenate([hashes, others])[word[start]]
                beside = pa.ListArray.from_arrays(pa.array(np.append(start, len(keys)), pa.int32()), pa.array(times * wide + keys % wide))
                yield pa.RecordBatch.from_arrays([pa.array(names), beside], ["word", "beside"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = pc.list_value_length(batch["beside"]).to_numpy(zero_copy_only=False)
            x = pc.list_flatten(batch["beside"]).to_numpy(zero_copy_only=False)
            table = np.bincount(np.repeat(np.arange(len(size)), size) * wide + x % wide, x // wide, len(size) * wide).reshape(-1, wide)
            best = 2 + (table @ gains)[:, 2:].argmax(axis=1)
            n = table[:, :CLASSES].sum(axis=1).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch["word"], pa.array(n), pa.array(best.astype(np.int32))], ["word", "n", "class"])

    beside = sequences.select("ids", "others", "found").mapInArrow(count, "word long, beside array<long>")
    return written(beside.groupBy("word").agg(F.flatten(F.collect_list("beside")).alias("beside")).mapInArrow(choose, "word long, n long, class int"))


def _found(encoded: DataFrame, chosen: DataFrame) -> DataFrame:
    """``row``, and of its words without an id in their order: ``found`` (classes), and sums over their counts."""
    words = encoded.select("row", F.posexplode("others").alias("at", "word")).join(chosen, "word", "left")
    entry = F.struct("at", F.coalesce("class", F.lit(UNMET)).alias("class"))
    return words.groupBy("row").agg(
        F.transform(F.sort_array(F.collect_list(entry)), lambda x: x["class"]).alias("found"), F.count("n").alias("known"),
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("other_base"), F.sum(F.log10(F.col("n") - DISCOUNT)).alias("other_own"),
    )


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Scores of all ``docs`` (``doc_id``, ``text``) by a model of those that are not ``held_out``.

    Columns: ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (tokens that training
    has), ``train_tokens``, ``base_score`` (add-one unigrams) and ``score``, both log10 probabilities of the
    text.  Null and empty texts are an end alone.  Both models treat all unmet words as one.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    counts = written(count_words(docs.where("NOT held_out")))
    total, distinct = (x or 0 for x in counts.agg(F.sum("n"), F.count("*")).first())
    words, n = _most_frequent(counts, HELD)
    ranked = np.argsort(-n, kind="stable")
    ranked = ranked[words[ranked] != _END]
    ids = np.zeros(len(words) + 1, np.uint32)  # the last entry stands for words that are not held
    ids[ranked], ids[:-1][words == _END] = np.arange(2, len(ranked) + 2), 1
    base = float(np.log10(total + distinct + 1))
    table = spark.sparkContext.broadcast((words, np.append(n, 0), ids))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, n, ids = table.value
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            for a, b in spans([len(t) for t in texts]):
                tokens, size = _tokens(texts[a:b])
                at = np.minimum(np.searchsorted(words, tokens), max(len(words) - 1, 0))
                at = np.where(words[at] == tokens, at, len(words)) if len(words) else at
                held, ends = at < len(words), np.cumsum(size)
                code = np.where(tokens == _END, np.uint32(1), ids[at])
                parts = lambda x: np.split(x, ends[:-1])
                sums = lambda x: np.add.reduceat(x, ends - size)
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"].iloc[a:b].astype("Int64").array, "held_out": batch["held_out"].iloc[a:b].to_numpy(),
                    "ids": [x.astype("<u4").tobytes() for x in parts(code)], "n_tokens": size, "n_held": sums(held.astype(np.int64)),
                    "base": sums(np.log10(n[at] + 1.0) - base), "own": sums(np.where(code > 1, np.log10(np.maximum(n[at] - DISCOUNT, 0.1)), 0.0)),
                    "others": [t[c == 0].view(np.int64) for t, c in zip(parts(tokens), parts(code))],
                })

    kind = "doc_id long, held_out boolean, ids binary, n_tokens long, n_held long, base double, own double, others array<long>"
    encoded = written(docs.mapInPandas(encode, kind).withColumn("row", F.monotonically_increasing_id()))
    training = encoded.where("NOT held_out")
    first = min(len(ranked) + 2, CLUSTERED)
    frequent, after = exchange_classes(training, first)

    classes = np.zeros(len(ranked) + 2, np.int64)
    classes[:first] = frequent
    hashes = np.append(np.zeros(2, np.uint64), words[ranked]).view(np.int64)
    sequences = training.withColumn("found", F.lit(None).cast("array<int>"))
    for choice in range(CHOICES):
        if choice:
            sequences = written(training.select("row", "ids", "others").join(_found(training, chosen).select("row", "found"), "row", "left"))
            after = _following(sequences, classes)
        chosen = choose_classes(sequences, classes, hashes, first, after)
        held = chosen.where(F.col("n") >= int(n.min() if len(n) else 1 << 62)).toArrow()
        at = ids[np.searchsorted(words, held["word"].to_numpy().astype(np.int64).view(np.uint64))]
        classes[at] = held["class"].to_numpy()
    sequences = written(encoded.drop("others").join(_found(encoded, chosen), "row", "left"))
    after = _following(sequences.where("NOT held_out"), classes)

    # Tokens and words of each class; what is taken from the counts is left to unmet words.
    sizes = chosen.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas().astype(np.int64)
    size = np.bincount(frequent[2:], n[ranked[: first - 2]], CLASSES) + np.bincount(sizes["class"], sizes["n"], CLASSES)
    kinds = np.bincount(frequent[2:], minlength=CLASSES) + np.bincount(sizes["class"], sizes["words"], CLASSES)
    left = np.where(size > 0, DISCOUNT * kinds / np.maximum(size, 1), 1.0)
    left[ENDING] = 0
    follow = after + 5.0 * (after.sum(axis=0) + 1) / (after.sum() + CLASSES)
    follow /= follow.sum(axis=1, keepdims=True)
    unmet = DISCOUNT * kinds + (np.arange(CLASSES) == RARE)  # the classes that an unmet word may have
    follow = np.vstack([follow, unmet / unmet.sum() @ follow])
    model = spark.sparkContext.broadcast((classes, np.log10(np.column_stack([follow / np.maximum(size, 1), follow @ left]))))

    @F.pandas_udf("double")
    def sequence_score(ids: pd.Series, found: pd.Series) -> pd.Series:
        classes, follow = model.value
        batch, scores = pd.DataFrame({"ids": ids, "found": found}), [np.zeros(0)]
        for a, b, _, own in _sequences(batch, classes):
            size = np.array([len(x) // 4 for x in ids.iloc[a:b]], np.int64)
            scores.append(np.add.reduceat(follow[np.append(ENDING, own[:-1]), own], np.cumsum(size) - size))
        return pd.Series(np.concatenate(scores))

    zero = F.lit(0)
    return sequences.select(
        "doc_id", "held_out", "n_tokens", (F.col("n_held") + F.coalesce("known", zero)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (F.col("base") + F.coalesce("other_base", zero)).alias("base_score"),
        (sequence_score("ids", "found") + F.col("own") + F.coalesce("other_own", zero)).alias("score"),
    )
