"""Past assignees and lost issues, on rows made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from issuelake.operators.charts import Filter, chart_asof, filter_asof
from issuelake.operators.reconcile import find_lost_issues
from issuelake.plans.daily import held_times

HISTORY = "instance_id int, issue_id string, field_id string, valid_from timestamp_ntz, valid_to timestamp_ntz, val_str string, val_id string"
END = dt.datetime(9999, 12, 31)
D = lambda month, day, hour=0: dt.datetime(2026, month, day, hour)
ROWS = [
    # Two people are called Kim; the first changes their name.
    (1, "a", "assignee", D(1, 10), D(1, 30), "Kim", "k1"), (1, "a", "assignee", D(1, 30), END, "Kim Lee", "k1"),
    (1, "a", "status_category", D(1, 10), D(2, 3), "new", None), (1, "a", "status_category", D(2, 3), END, "done", None),
    (1, "b", "assignee", D(1, 20), D(1, 21), None, None), (1, "b", "assignee", D(1, 21), END, "Kim", "k2"),
    (1, "b", "status_category", D(1, 20), END, "indeterminate", None),
    (2, "gone", "assignee", D(1, 1), END, "Kim", "k1"), (2, "gone", "status_category", D(1, 1), END, "new", None),
]


def test_workload_is_counted_by_key_and_split_at_months(spark):
    history = spark.createDataFrame(ROWS, HISTORY)
    issues = spark.createDataFrame([(1, "a"), (1, "b")], "instance_id int, issue_id string")
    got = {(r.assignee_key, r.month.month): (r.label, r.issues, r.held_sec / 86400) for r in held_times(issues, history, D(2, 11, 12)).collect()}
    assert got == {
        ("k1", 1): ("Kim Lee", 1, 22.0), ("k1", 2): ("Kim Lee", 1, 2.0), ("__NULL__", 1): ("__NULL__", 1, 1.0),
        ("k2", 1): ("Kim", 1, 11.0), ("k2", 2): ("Kim", 1, 10.5),
    }


def test_past_people_are_charted_and_filtered_by_key(spark):
    history = spark.createDataFrame(ROWS, HISTORY)
    issues = history.select("instance_id", "issue_id").where("instance_id = 1").distinct().withColumn("assignee_user_key", F.lit("today"))
    day = dt.date(2026, 1, 25)
    series = chart_asof(history, issues, day, day, series_field="assignee", by_id=True).collect()
    assert sorted((r.series, r.y) for r in series) == [("k1", 1), ("k2", 1)]
    mine = [Filter("assignee_user_key", "in", ("k2",))]
    counts, as_current = filter_asof(history, issues, None, mine, ["assignee", "status"], day, day)
    assert [r.y for r in counts.collect()] == [1] and as_current == []


def test_every_listed_issue_is_stored_or_has_a_cause(spark):
    key = "instance_id int, project_id string, issue_id string"
    listed = spark.createDataFrame([(1, "p", i) for i in "abcdea"], key)
    stored = spark.createDataFrame([(1, "p", "a"), (1, "q", "b"), (2, "p", "c")], key)
    documents = spark.createDataFrame(
        [(1, "a", D(1, 1), True), (1, "b", D(1, 2), True), (1, "d", D(1, 3), False), (1, "d", D(1, 1), False), (1, "e", D(1, 4), False), (1, "e", D(1, 2), True)],
        "instance_id int, issue_id string, landed_at timestamp_ntz, sound boolean",
    )
    got = {r.issue_id: (r.cause, r.stored_project_id, r.last_landed_at) for r in find_lost_issues(listed, stored, documents).collect()}
    assert got == {
        "b": ("other_project", "q", D(1, 2)), "c": ("never_landed", None, None), "d": ("rejected", None, D(1, 3)), "e": ("passed_over", None, D(1, 4)),
    }
