import hashlib
import re

import pytest
import zstandard

from issuelake.llm.infilling import draws, frame_texts, infill, original_order, with_digests, _frames

UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    """Texts invented for the test: long and short ones, white space at both ends, marks, none at all."""
    rows = [(i, f"{'  ' * (i % 3)}word{i} é　ß {'x y\n' * (i * 11 % 37)}{' ' * (i % 2)}") for i in range(60)]
    rows += [(100 + i, f"Größe {i} " * 900 + "\t") for i in range(12)]
    rows += [(200, None), (201, ""), (202, " \n "), (203, "a <P> b"), (204, "z" * 5000), (204, "z" * 5000), (None, "no id here")]
    return rows


def expected(doc_id, text):
    text = text or ""
    units = UNITS.findall(text)
    h = draws(doc_id, 42)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", text, None, None
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 80:
        return len(units), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle)
    return len(units), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle)


@pytest.mark.parametrize("frame", [1 << 16, 700])
def test_examples_equal_a_plain_version(spark, texts, frame):
    framed = frame_texts(spark.createDataFrame(texts, "doc_id long, text string"), frame)
    got = infill(framed).collect()
    assert len(got) == len(texts)
    found = sorted(
        (str(r.doc_id), r.n, r.form, zstandard.ZstdDecompressor().stream_reader(bytes(r.data), read_across_frames=True).read().decode(), r.prefix_chars, r.middle_chars)
        for r in got
    )
    assert found == sorted((str(i), *expected(i, t)) for i, t in texts)
    assert {r.form for r in got} == {"plain", "spm", "psm"}
    by_id = {i: t or "" for i, t in texts}
    for r in got:
        assert b"".join(original_order(_frames(r.data, r.frame_bytes), r.form)).decode() == by_id[r.doc_id]


def test_only_cut_frames_are_packed_anew(spark, texts):
    framed = frame_texts(spark.createDataFrame(texts, "doc_id long, text string"), 700)
    before = {r.doc_id: _frames(r.data, r.frame_bytes) for r in framed.collect()}
    long = [r for r in infill(framed).collect() if r.form != "plain" and len(before[r.doc_id]) > 5]
    assert long
    for r in long:
        assert len(set(before[r.doc_id]) - set(_frames(r.data, r.frame_bytes))) <= 2


def test_digests_are_those_of_the_texts(spark, texts):
    rows = with_digests(infill(frame_texts(spark.createDataFrame(texts, "doc_id long, text string"), 700))).collect()
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    by_id = dict(texts)
    for r in rows:
        assert (r.output_sha256, r.restored_sha256) == (sha(expected(r.doc_id, by_id[r.doc_id])[2]), sha(by_id[r.doc_id] or ""))


def test_no_documents_give_no_examples(spark):
    assert with_digests(infill(frame_texts(spark.createDataFrame([], "doc_id long, text string")))).count() == 0
