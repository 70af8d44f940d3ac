"""Pseudonymous documents and the texts of landed numbers.  All people and issues here are made up."""

import glob

from pyspark.sql import functions as F

from issuelake.functions.variant import landed_text, text_number
from issuelake.operators.issues import pseudonymize_documents

DOCUMENT = """{"id": "7", "key": "CORE-7", "fields": {"summary": "Secret plan", "creator": {"key": "jdoe", "displayName": "Jo Doe"},
 "assignee": null, "reporter": {"name": "rroe", "displayName": "Ro Roe", "active": true}, "customfield_1": 5.0},
 "changelog": {"total": 1, "histories": [{"id": "1", "author": {"key": "jdoe", "name": "jdoe", "displayName": "Jo Doe"}, "items": []}]}}"""


def test_no_name_key_or_summary_is_written(spark, tmp_path):
    df = spark.createDataFrame([(DOCUMENT, "CORE-7")], "payload string, issue_key string").withColumn("doc", F.parse_json("payload"))
    pseudonymize_documents(df).select(F.to_json("doc")).write.text(f"{tmp_path}/out")
    text = "".join(open(f).read() for f in glob.glob(f"{tmp_path}/out/part-*"))
    for original in ("Secret", "jdoe", "Jo Doe", "rroe", "Ro Roe"):
        assert original not in text
    got = spark.read.json(f"{tmp_path}/out").first()
    assert got.fields.creator.key == got.changelog.histories[0].author.key == got.changelog.histories[0].author.name
    assert got.fields.reporter.active is True and got.fields.summary.startswith("issue-") and got.key == "CORE-7"


def test_number_texts_stay_as_landed(spark):
    texts = ["5", "5.0", "0.5", "true", '"5.0"', '"x"', "12345678901234567890", "-9223372036854775808"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", landed_text(F.parse_json("t")).alias("text"))
    assert [r.text for r in df.collect()] == ["5", "5.0", "0.5", "true", "5.0", "x", *texts[-2:]]


def test_only_numbers_are_numbers(spark):
    texts = ["5", " -0.5 ", "1e3", "1d", "2F", "x", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(text_number(F.col("t")).alias("number"))
    assert [r.number for r in df.collect()] == [5.0, -0.5, 1000.0, None, None, None, None, None]
