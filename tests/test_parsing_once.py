"""Landed lines are parsed once, however many results come from them."""

import datetime as dt
import os
import re

from pyspark.sql import functions as F

from issuelake.plans import store
from issuelake.plans.store import Landing
from issuelake.sources.payloads import explode_documents


def test_each_line_is_parsed_once(spark, data_dir):
    documents = explode_documents(Landing(spark, os.path.join(data_dir, "sf0.001")).payloads)
    plan = documents._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"parse_?json", plan, re.IGNORECASE)) == 1


def test_parts_of_a_landing_share_its_documents(spark, data_dir, monkeypatch):
    checked = []
    monkeypatch.setattr(store, "with_validation", lambda docs, *rest, check=store.with_validation: checked.append(1) or check(docs, *rest))
    land, cutoff = Landing(spark, os.path.join(data_dir, "sf0.001")), dt.datetime(2026, 9, 1)
    parts = [land.restricted(landed_before=cutoff), land.restricted(landed_from=cutoff)]
    counts = [p.validated.count() for p in parts]
    assert len(checked) == 1
    assert all(counts) and counts == [p.docs.count() for p in parts]


def test_one_landed_file_is_parsed_by_several_tasks(spark, data_dir):
    option = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    before = spark.conf.get(option)
    spark.conf.set(option, "1b")
    try:
        documents = Landing(spark, os.path.join(data_dir, "sf0.001")).validated
        assert documents.select(F.spark_partition_id()).distinct().count() > 1
    finally:
        spark.conf.set(option, before)


def test_newest_versions_need_no_stored_documents(spark, data_dir, monkeypatch):
    stored = []
    monkeypatch.setattr(store, "materialize", lambda table, keep=store.materialize: stored.append(table.columns) or keep(table))
    assert not Landing(spark, os.path.join(data_dir, "sf0.001")).versions.isEmpty()
    assert len(stored) == 1
