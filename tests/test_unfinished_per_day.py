"""Unfinished issues per project and day equal a plain range join over the same history."""

import os

import duckdb
from pyspark.sql import functions as F

from issuelake.plans import reports as R
from issuelake.plans.store import Landing

KEY = ["instance_id", "issue_id"]

RANGE_JOIN_SQL = """
WITH days AS (
  SELECT CAST(d AS DATE) AS x, CAST(d AS TIMESTAMP) + INTERVAL 1 DAY AS t
  FROM range(DATE '2024-10-01', DATE '2026-10-01', INTERVAL 1 DAY) r(d)
)
SELECT i.instance_id, i.project_id, days.x, count(DISTINCT h.issue_id) AS y
FROM days
JOIN hist h ON h.valid_from <= days.t AND days.t < CAST(h.valid_to AS TIMESTAMP)
JOIN iss i ON i.instance_id = h.instance_id AND i.issue_id = h.issue_id
WHERE h.val_str IN ('new', 'indeterminate', 'undefined')
GROUP BY 1, 2, 3
"""


def test_unfinished_per_day_equals_range_join(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    land = Landing(spark, root)
    iss = R._chart_issues(land).select(*KEY, "project_id").toPandas()
    hist = (
        land.backfill.history.filter(F.col("field_id") == "status_category")
        .select(*KEY, "valid_from", F.col("valid_to").cast("string").alias("valid_to"), "val_str")
        .toPandas()
    )
    con = duckdb.connect()
    con.register("iss", iss)
    con.register("hist", hist)
    expected = sorted((int(a), b, c, int(d)) for a, b, c, d in con.execute(RANGE_JOIN_SQL).fetchall())
    got = sorted(
        (r.instance_id, r.project_id, r.x, r.y) for r in R.unfinished_issues_per_day(spark, root).collect()
    )
    assert len(got) > 1000
    assert got == expected
