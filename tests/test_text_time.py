import datetime as dt

from pyspark.sql import functions as F

from issuelake.functions import bare_date, cut_bytes, is_storage_time, normalize_text, to_storage_time


def test_normalize_strips_unicode_space_then_cuts_on_char_boundary(spark):
    rows = [
        ("  \tabc　",),
        ("　　",),
        ("",),
        (None,),
        ("가나다",),  # 9 UTF-8 bytes
        ("ab😀",),  # 2 + 4 bytes
    ]
    df = spark.createDataFrame(rows, "s string")
    got = [r[0] for r in df.select(normalize_text("s", 5)).collect()]
    assert got == ["abc", None, None, None, "가", "ab"]


def test_cut_bytes_keeps_short_text(spark):
    df = spark.createDataFrame([("héllo",)], "s string")
    assert df.select(cut_bytes("s", 100)).first()[0] == "héllo"
    assert df.select(cut_bytes("s", 2)).first()[0] == "h"


def test_storage_time_converts_any_offset_to_plus_nine(spark):
    rows = [
        ("2026-01-01T00:00:00.000+0900",),
        ("2026-01-01T00:00:00.000+0000",),
        ("2026-01-01T00:00:00.000-0500",),
        ("2026-01-01T00:00:00.000+0530",),
        ("2026-02-30T00:00:00.000+0900",),  # impossible date
        ("",),
        ("not a time",),
    ]
    df = spark.createDataFrame(rows, "s string")
    got = [r[0] for r in df.select(to_storage_time("s")).collect()]
    assert got[:4] == [
        dt.datetime(2026, 1, 1, 0, 0),
        dt.datetime(2026, 1, 1, 9, 0),
        dt.datetime(2026, 1, 1, 14, 0),
        dt.datetime(2026, 1, 1, 3, 30),
    ]
    assert got[4:] == [None, None, None]


def test_bare_date(spark):
    df = spark.createDataFrame([("2026-03-04",), ("2026-13-01",), ("2026-03-04T00:00:00",)], "s string")
    assert [r[0] for r in df.select(bare_date("s")).collect()] == [dt.date(2026, 3, 4), None, None]


def test_results_do_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([("2026-01-01T00:00:00.000-0500",)], "s string")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        a = df.select(to_storage_time("s").cast("string")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    b = df.select(to_storage_time("s").cast("string")).first()[0]
    assert a == b == "2026-01-01 14:00:00"


def test_texts_that_are_times(spark):
    texts = [None, "", "2026-01-02", "2026-02-30T10:00:00Z", "2026-01-02T25:00Z", "2026-01-02T10:00", "2026-01-02 10:00:00.123+0900", "x"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    for r in rows.select("t", is_storage_time("t").alias("is_time"), to_storage_time("t").alias("time")).collect():
        assert r.is_time == (r.time is not None), r.t
