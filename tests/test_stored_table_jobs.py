"""Jobs on stored tables: flow times, past values, archive comparison and measure charts. All rows are made up for the tests."""

import datetime as dt
import os

import pytest

from issuelake.plans import daily, dashboards
from issuelake.plans.reports import shred_field_values

T0 = dt.datetime(2026, 6, 1)
END = dt.datetime(9999, 12, 31)
HISTORY = "instance_id int, issue_id string, field_id string, valid_from timestamp_ntz, valid_to timestamp_ntz, val_str string, val_id string"


def _at(hours):
    return T0 + dt.timedelta(hours=hours)


def test_flow_times(spark):
    issues = spark.createDataFrame(
        [(1, "a", "p", T0, _at(10)), (1, "b", "p", T0, _at(2.5)), (1, "c", "p", T0, None)],
        "instance_id int, issue_id string, project_id string, created_at timestamp_ntz, first_done_at timestamp_ntz",
    )
    spans = [("a", 0, 4, "new"), ("a", 4, 10, "indeterminate"), ("a", 10, 12, "done"), ("a", 12, None, "new"), ("b", 0, 2.5, "undefined"), ("c", 0, None, "new")]
    history = spark.createDataFrame(
        [(1, i, "status_category", _at(a), END if b is None else _at(b), s, None) for i, a, b, s in spans], HISTORY
    )
    (row,) = daily.flow_times(issues, history).collect()
    assert tuple(row) == (1, "p", dt.date(2026, 6, 1), 2, 9000.0, 36000.0, 4 * 3600.0, 6 * 3600.0)


def test_values_at_an_instant(spark):
    history = spark.createDataFrame(
        [(1, "a", "status", T0, _at(1), "old", None), (1, "a", "status", _at(1), END, "new", None), (1, "b", "status", _at(2), END, None, None)], HISTORY
    )
    issues = spark.createDataFrame([(1, "a", "p", "P-1"), (1, "b", "p", "P-2")], "instance_id int, issue_id string, project_id string, issue_key string")
    assert [r.val_str for r in daily.values_as_of(history, issues, _at(1)).collect()] == ["new"]  # a change at the instant shows
    assert sorted(r.issue_id for r in daily.values_as_of(history, issues, _at(2)).collect()) == ["a", "b"]
    assert daily.values_as_of(history, issues, _at(2), issue=(1, "b")).count() == 1


def test_changed_values(spark):
    schema = "instance_id int, issue_id string, field_id string, val_seq int, val_str string, val_num double, val_date timestamp_ntz, val_id string"
    old = spark.createDataFrame([(1, "a", "f", 0, "5", None, None, None), (1, "b", "f", 0, "x", None, None, None), (1, "b", "g", 0, None, 1.0, None, None)], schema)
    new = spark.createDataFrame([(1, "a", "f", 0, None, 5.0, None, None), (1, "b", "f", 0, "x", None, None, None)], schema)
    assert sorted(map(tuple, daily.compare_values(old, new).collect())) == [(1, "f", 2, 2, 1), (1, "g", 1, 0, 1)]


def test_archive_gives_the_same_values(spark):
    root = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    rebuilt = daily.reparse_archive(spark, root)
    values = shred_field_values(spark, root).groupBy("instance_id", "field_id").count()
    assert {(r[0], r[1]): r[2] for r in values.collect()} == {(r.instance_id, r.field_id): r.rows_after for r in rebuilt.collect() if r.rows_after}


@pytest.fixture
def measured(spark):
    rows = [("a", "u", 1), ("b", "u", 2), ("c", "v", 9), ("d", None, 4), ("e", "w", None)]
    issues = spark.createDataFrame([(1, i, "p", u, n) for i, u, n in rows], "instance_id int, issue_id string, project_id string, user string, spent long")
    schema = "instance_id int, issue_id string, field_id string, val_str string, val_num double"
    # Issue a has two values of the axis field, both beyond the limit of the test.
    values = spark.createDataFrame([(1, i, "f", x, None) for i, x in [("a", "k"), ("a", "l"), ("b", "l"), ("c", "m")]], schema)
    return issues, values


def test_measures_with_remainder(measured):
    top = dashboards.MeasureChart("c", "user", "spent", "avg", limit=1)
    assert sorted((r.x, r.y) for r in dashboards.measure_chart(top, *measured).collect()) == [("__OTHER__", 7 / 3), ("v", 9.0)]
    folded = dashboards.MeasureChart("c", "f", "spent", "sum", limit=1)
    assert sorted((r.x, r.y) for r in dashboards.measure_chart(folded, *measured).collect()) == [("__OTHER__", 7.0), ("m", 9.0)]


def test_refused_charts(spark, measured):
    catalog = spark.createDataFrame([(1, "f", "STR")], "instance_id int, field_id string, value_kind string")
    for chart in (
        dashboards.MeasureChart("c", "user", "spent", "sum", projects=()),
        dashboards.MeasureChart("c", "user", "f", "sum"),
        dashboards.MeasureChart("c", "user", "user", "avg"),
    ):
        with pytest.raises(ValueError):
            dashboards.check_chart(chart, measured[0], catalog)
