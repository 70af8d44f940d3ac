"""Corpus operators on small made-up rows, held against plain Python and exact round trips."""

import collections
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from issuelake.llm import class_model, coding, extraction, fingerprints, licenses, mixing, near_dups, packing, transducer
from issuelake.llm.tokens import BytePairs

SCHEMA = "doc_id long, text string, lang string, source string, copies string"
WORDS = "the of and river stone cloud garden window silver morning quiet letter winter harbor candle forest bridge paper".split()
# Texts invented for these tests: white space of all kinds, quotes, special tokens, other scripts.
ODD = [
    None, "", " \t\n", "one", "a  b\n\n c ", "'s 're it's ''s", "x<|endoftext|> y", "ΟΔΟΣ Σ", "\x1c a \x85 b　c", "12345 6a",
    "İstanbul", "日本語のテキスト 😀", "a" * 3000, "\r\n\v\f", "don't''ll we'd've",
]


def prose(seed, n=120):
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + r.choice(["", "", str(r.randrange(50))]) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def vocabularies():
    return {kind: os.path.join(os.environ["TOKENIZER_DIR"], f"{kind}.json") for kind in ("byte_bpe_50k", "word_bpe_49k")}


@pytest.fixture(scope="module")
def docs(spark):
    texts = ODD + [prose(i, 60 + i) for i in range(40)] + [prose(1, 61)] * 3
    rows = [(i, t, "en", [None, "b", "a"][i % 3], "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [(None, prose(99), None, None, None)], SCHEMA)


@pytest.mark.parametrize("kind", ["byte_bpe_50k", "word_bpe_49k"])
def test_ids_equal_the_library(vocabularies, kind):
    texts = [t or "" for t in ODD] + [prose(i) for i in range(20)]
    pairs = BytePairs(vocabularies[kind])
    expected = [e.ids for e in Tokenizer.from_file(vocabularies[kind]).encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(pairs.encode(t), "<u4").tolist() for t in texts] == expected


def test_long_white_space_and_repeated_words(vocabularies):
    blank = " " * 1_000_000 + "a\n b"
    for path in vocabularies.values():
        ids = Tokenizer.from_file(path).encode(blank, add_special_tokens=False).ids
        assert np.frombuffer(BytePairs(path).encode(blank), "<u4").tolist() == ids
    words = BytePairs(vocabularies["word_bpe_49k"])
    words.encode("River river RIVER")
    assert len(words.parts) == 1  # encoded once, whatever the case
    texts = BytePairs(vocabularies["byte_bpe_50k"])
    texts.encode("River river RIVER")
    assert not texts.known  # encoded as a whole


def test_token_counts(docs, vocabularies):
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in transducer.count_tokens(docs, vocabularies["byte_bpe_50k"]).collect()}
    library = Tokenizer.from_file(vocabularies["byte_bpe_50k"])
    for r in docs.collect():
        text = r.text or ""
        assert got[r.doc_id] == (len(text.encode()), len(library.encode(text, add_special_tokens=False).ids))


def test_winnowing_equals_windows_of_minima(spark):
    # With hashes of few values there are many ties, which must go to the right.
    texts = ["a b a b a b a b a b a b a b", prose(3), "one two", "x" * 50, "", None, prose(3)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    k, window = 4, 8
    got = df.select("doc_id", fingerprints._grams(F.col("text"), k).alias("g"), fingerprints.winnow(F.col("text"), k, window).alias("f")).orderBy("doc_id").collect()
    for r in got:
        g, chosen = [x >> 31 for x in r.g], []
        for i in range(max(len(g) - window + 1, min(len(g), 1))):
            part = g[i : i + window]
            at = i + max(j for j, x in enumerate(part) if x == min(part))
            if at not in chosen:
                chosen.append(at)
        assert [e.position for e in r.f] == chosen and [e.hash for e in r.f] == [r.g[i] for i in chosen]
    assert got[1].f == got[6].f and got[4].f == got[5].f == []


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (i % 7 + 1), ["a", "b", "c", None][min(i % 6, 3)]) for i in range(3000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").select(
        "doc_id", "source", F.expr("cast(doc_id % 7 + 1 as long)").alias("size"), mixing.mixing_hash("doc_id").alias("mix_hash")
    )
    targets = mixing.source_targets(df)
    mixed = mixing.mix_sources(df, mixing.mixing_thresholds(df, targets)).collect()
    size, target, taken = collections.Counter(), {}, collections.Counter()
    for r in mixed:
        size[r.source] += r.size
        target[r.source] = r.target
        taken[r.source] += r.size * r.copies
        assert 0 <= r.copies <= 2
    weights, left = {"a": 3, "b": 1, "c": 2, None: 3}, 1.5 * sum(size.values())
    expected, open_ = {}, set(weights)
    while full := [s for s in open_ if left * weights[s] / sum(weights[x] for x in open_) > 2 * size[s]]:
        for s in full:  # fill these and share what is left again
            expected[s] = 2 * size[s]
            open_.remove(s)
        left = 1.5 * sum(size.values()) - sum(expected.values())
    expected |= {s: left * weights[s] / sum(weights[x] for x in open_) for s in open_}
    for s in weights:
        assert target[s] == pytest.approx(expected[s])
        assert abs(taken[s] - target[s]) <= 7


def test_whole_rows_survive_mixing(docs):
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert set(mixed.collect()) <= set(docs.collect())


def best_fit(lengths, capacity):
    """Sequences that plain best fit needs, longest pieces first."""
    rooms = []
    for x in sorted(lengths, reverse=True):
        fitting = [r for r in rooms if r >= x]
        if fitting:
            rooms.remove(min(fitting))
        rooms.append((min(fitting) if fitting else capacity) - x)
    return len(rooms)


def test_sequences_are_full_and_whole(docs, vocabularies):
    packed = packing.pack_documents(docs, vocabularies["byte_bpe_50k"], capacity=256).toPandas()
    library = Tokenizer.from_file(vocabularies["byte_bpe_50k"])
    for r in docs.where("doc_id IS NOT NULL").collect():
        ids = np.array([*library.encode(r.text or "", add_special_tokens=False).ids, 0], "<u4")
        own = packed[packed.doc_id == r.doc_id].sort_values("piece")
        assert own.length.sum() == len(ids) and (own.length.iloc[1:] == 256).all()
        for p in own.itertuples():
            assert zlib.crc32(ids[p.start : p.start + p.length].tobytes()) == p.ids_crc32
    for _, s in packed.sort_values("offset").groupby("sequence_id"):
        assert s.length.sum() <= 256 and (s.offset == s.length.cumsum() - s.length).all()
    assert packed.sequence_id.nunique() <= best_fit(packed.length, 256)


def test_plan_uses_exact_combinations():
    assert sorted(packing.plan_sequences({6: 2, 4: 1, 3: 1, 1: 1}, 10)) == [((6, 3, 1), 1), ((6, 4), 1)]
    assert packing.plan_sequences({5: 4}, 10) == [((5, 5), 2)]
    assert packing.plan_sequences({}, 10) == []


def test_main_text_without_templates(spark):
    def page(i, extra=""):
        return (f"<html><body><div><p>Welcome to this site</p></div><nav>Menu {i}</nav><div><h1>Title {i}</h1><p>Body&nbsp;of   {i}"
                f"<br>and &amp; more text that fills the page<p>Second {i}{extra}</div><div class='comments'>Nice {i}</div></body></html>")

    pages = [(i, "http://h.example/" + str(i), page(i)) for i in range(8)]
    pages += [(20, "http://h.example/copy", page(0)), (21, None, None), (22, "x", ""), (23, "http://other.example/", "<p>a<script>var b='</p>'</script>")]
    got = {r.page_id: r.text for r in extraction.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    for i in range(8):
        assert got[i] == f"Title {i}\n\nBody of {i} and & more text that fills the page\n\nSecond {i}"
    assert got[20] == got[0] and got[21] == got[22] == "" and got[23] == "a"


def test_store_round_trip(spark, docs, vocabularies, tmp_path):
    path = f"file://{tmp_path}/store"
    coding.write_store(docs.where("doc_id IS NOT NULL"), path, vocabularies["word_bpe_49k"], shards=3)
    library, at = Tokenizer.from_file(vocabularies["word_bpe_49k"]), 0
    got = {r.doc_id: r for r in coding.store_digest(spark, path).collect()}
    for r in docs.where("doc_id IS NOT NULL").orderBy("doc_id").collect():
        ids = np.array([*library.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4")
        assert tuple(got[r.doc_id])[1:] == (at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)


def test_code_lengths_are_limited_and_complete():
    counts = np.array([2**i for i in range(20)])
    for longest in (5, 8, 18, 25):
        lengths = coding.code_lengths(counts, longest)
        assert lengths.max() <= longest and (0.5**lengths).sum() == 1


def test_notices_are_found(spark):
    mit = licenses.NOTICES["MIT (text)"]
    rows = [(0, prose(1) + " " + mit.upper().replace(",", " ") + " " + prose(2)), (1, "Released under the MIT license"), (2, prose(3)), (3, None)]
    got = {(r.doc_id, r.license) for r in licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {(0, "MIT (text)"), (1, "MIT")}


@pytest.mark.parametrize("statement, license", [
    ("Licensed under the MIT License", "MIT"), ("SPDX-License-Identifier: MIT", "MIT"), ("available under an MIT licence", "MIT"),
    ("Licensed under the Apache License 2.0", "Apache-2.0"), ("licensed under Apache-2.0", "Apache-2.0"),
    ("subject to the terms of the Mozilla Public License, v. 2.0", "MPL-2.0"), ("released under the 2-clause BSD license", "BSD-2-Clause"),
    ("under the ISC license", "ISC"), ("distributed under the GNU LGPL v2.1 or later", "LGPL-2.1-or-later"),
    ("under the GNU Affero General Public License version 3", "AGPL-3.0-only"), ("under the GPLv3", "GPL-3.0-only"),
    ("licensed under CC BY 4.0", "CC-BY-4.0"), ("under a Creative Commons Attribution-ShareAlike 4.0 International License", "CC-BY-SA-4.0"),
    ("licensed under CC BY-NC 4.0", "CC-BY-NC-4.0"), ("working under MIT supervision", None), ("under the bridge", None),
])
def test_statements_in_many_wordings(statement, license):
    words = licenses._plain_words([f"{prose(1)} {statement}. {prose(2)}"])[0]
    assert {name for name, _ in licenses.stated_licenses(words)} == ({license} if license else set())


def test_passages_tell_licenses_apart():
    index = licenses.NoticeIndex(licenses.NOTICES)
    for i, name in enumerate(index.names):
        text = licenses._plain_words([f"{prose(1)} {licenses.NOTICES[name]} {prose(2)}"])
        assert {x[1] for x in index.find(text)} == {i}


def test_class_model(spark):
    # Two made-up languages whose words never mix: the word before tells the language.
    def text(seed):
        r = random.Random(seed)
        return " ".join(r.choice("KA BE CI DO FU".split() if seed % 2 else "ma ne pi ro tu".split()) for _ in range(80))

    rows = [(i, text(i)) for i in range(120)] + [(500, None), (502, "unmet words")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in class_model.score_documents(df, F.col("doc_id") % 5 == 2).collect()}
    assert got[500].n_tokens == 1 and (got[502].n_tokens, got[502].n_known) == (3, 1)
    assert got[0].train_tokens == sum(r.n_tokens for r in got.values() if not r.held_out)
    held = [r for r in got.values() if r.held_out and r.doc_id < 120]
    assert sum(r.score for r in held) > 0.85 * sum(r.base_score for r in held)


def test_rare_words_have_classes_of_their_context(spark, monkeypatch):
    # Two made-up languages with many words each; few words begin the exchange, and workers hold few.
    monkeypatch.setattr(class_model, "CLUSTERED", 12)
    monkeypatch.setattr(class_model, "HELD", 60)

    def text(seed):
        r = random.Random(seed)
        return " ".join("ab"[seed % 2] + str(int(100 * r.random() ** 2)) for _ in range(100))

    df = spark.createDataFrame([(i, text(i)) for i in range(200)], "doc_id long, text string")
    held = [r for r in class_model.score_documents(df, F.col("doc_id") % 5 == 2).collect() if r.held_out]
    # Knowing the language halves the choice of words, which is worth log10(2) a word.
    assert sum(r.score - r.base_score for r in held) > 0.8 * 0.301 * sum(r.n_tokens for r in held)


def test_near_duplicate_classes(spark):
    r = random.Random(4)
    texts = []
    for group in range(6):
        base = prose(1000 + group, 300).split()
        for _ in range(4 * group + 1):  # copies with one or two words changed
            copy = list(base)
            for _ in range(r.randrange(3)):
                copy[r.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    passage = prose(2000, 60)
    texts += [f"{prose(2100 + i, 20 + 5 * i)} {passage}" for i in range(12)]  # one passage in otherwise different texts
    texts += [f"{passage} {' '.join(f'new{i}x{k}' for k in range(i))}" for i in range(0, 24, 3)]  # on both sides of the limit
    texts += ["", None, "two words", "two words", "two other"]
    got = {x.doc_id: x.class_id for x in near_dups.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    sets = [{tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if (w := (t or "").split()) else set() for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if (texts[a] or "") == (texts[b] or "") or sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    assert got == dict(enumerate(root))


def test_one_of_each_class_stays(docs):
    kept = near_dups.without_copies(docs.union(docs))
    assert kept.columns == docs.columns
    texts = [r.text or "" for r in kept.collect()]
    assert len(texts) == len(set(texts)) == len({r.text or "" for r in docs.collect()})


def test_missing_and_repeated_ids_lose_no_text(spark):
    rows = [(None, prose(i)) for i in range(5)] + [(7, prose(i)) for i in range(10, 14)] + [(None, prose(2)), (7, prose(11)), (3, prose(12))]
    kept = near_dups.without_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text for r in kept) == sorted({text for _, text in rows})
    assert (3, prose(12)) in kept


def test_near_copies_without_ids_are_linked(spark):
    base = prose(50, 200)
    rows = [(None, base), (None, base + " more"), (4, base + " other end")]
    got = near_dups.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.class_id, r.class_size) for r in got} == {(4, 3)}
