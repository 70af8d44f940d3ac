import datetime as dt

from issuelake.operators.charts import (
    Filter,
    chart_asof,
    chart_by_custom_field,
    chart_top_n,
    drill_down_issues,
    filter_issues,
    review_unified_values,
)
from pyspark.sql import functions as F

T = dt.datetime
SENT = T(9999, 12, 31)
ISSUES = "instance_id int, issue_id string, priority_name string, summary string, created_at timestamp_ntz"
VALUES = (
    "instance_id int, issue_id string, field_id string, val_seq int, val_str string, val_num double, "
    "val_date timestamp_ntz, val_id string"
)
HISTORY = (
    "instance_id int, issue_id string, field_id string, valid_from timestamp_ntz, valid_to timestamp_ntz, "
    "val_str string, val_id string"
)


def _issues(spark):
    # Made-up issues and values for the test.
    return spark.createDataFrame(
        [
            (1, "1", "High", "login fails", T(2025, 3, 1)),
            (1, "2", "High", "Login fails", T(2025, 3, 1)),  # case differs
            (1, "3", None, "login slow", T(2025, 12, 31, 23, 59)),
            (1, "4", "Highest", "login ok", T(2026, 1, 1)),  # outside the year
            (2, "1", "High", "login", T(2025, 6, 1)),  # same id, other instance
        ],
        ISSUES,
    )


def _values(spark):
    return spark.createDataFrame(
        [
            (1, "1", "cf_platform", 0, "Web", None, None, None),
            (1, "1", "cf_platform", 1, "iOS", None, None, None),
            (1, "3", "cf_platform", 0, "Android", None, None, None),
            (2, "1", "cf_platform", 0, "Web", None, None, None),
        ],
        VALUES,
    )


def test_filters_are_anded_and_never_repeat_rows(spark):
    filters = [
        Filter("priority_name", "in", ("High", "Highest")),
        Filter("cf_platform", "not_in", ("Web",), kind="field"),
        Filter("summary", "contains", ("login",)),
        Filter("created_at", "between", (dt.date(2025, 1, 1), dt.date(2025, 12, 31))),
    ]
    got = sorted((r.instance_id, r.issue_id) for r in filter_issues(_issues(spark), _values(spark), filters).collect())
    # 1/1 has Web; 1/2 is "Login"; 1/3 has NULL priority; 1/4 is 2026; 2/1 has Web
    assert got == []
    pos = filter_issues(_issues(spark), _values(spark), [Filter("cf_platform", "in", ("Web", "iOS"), kind="field")])
    assert sorted((r.instance_id, r.issue_id) for r in pos.collect()) == [(1, "1"), (2, "1")]
    none = filter_issues(_issues(spark), _values(spark), [Filter("cf_platform", "is_null", kind="field")])
    assert sorted((r.instance_id, r.issue_id) for r in none.collect()) == [(1, "2"), (1, "4")]


def test_custom_axis_keeps_issues_without_value_and_counts_multi_values_per_group(spark):
    chart = chart_by_custom_field(_issues(spark), _values(spark), "cf_platform")
    got = {r.x: r.y for r in chart.collect()}
    assert got == {"Web": 2, "iOS": 1, "Android": 1, "__NULL__": 2}


def test_top_n_folds_the_rest_and_keeps_totals(spark):
    chart = spark.createDataFrame(
        [("a", "s1", 5), ("a", "s2", 1), ("b", "s1", 4), ("c", "s1", 4), ("d", "__NULL__", 1)],
        "x string, series string, y long",
    )
    top = chart_top_n(chart, "count", 2)
    got = sorted((r.x, r.series, r.y) for r in top.collect())
    # totals a=6, b=4, c=4 (tie broken on x), d=1
    assert got == [("__OTHER__", "__NULL__", 1), ("__OTHER__", "s1", 4), ("a", "s1", 5), ("a", "s2", 1), ("b", "s1", 4)]
    assert top.agg(F.sum("y")).first()[0] == chart.agg(F.sum("y")).first()[0]


def test_drill_down_pages_a_total_order(spark):
    iss = spark.createDataFrame([(1, str(i), T(2026, 1, 1 + i % 3)) for i in range(10)], "instance_id int, issue_id string, updated_at timestamp_ntz")
    order = [F.col("updated_at").desc(), F.col("instance_id").asc(), F.col("issue_id").asc()]
    page = drill_down_issues(iss, order, 3, 4).orderBy("row_no").collect()
    full = iss.orderBy(*order).collect()
    assert [r.row_no for r in page] == [5, 6, 7]
    assert [r.issue_id for r in page] == [r.issue_id for r in full[4:7]]


def test_deep_pages_equal_near_ones(spark):
    iss = spark.range(0, 500, 1, 7).select(F.lit(1).alias("instance_id"), F.col("id").cast("string").alias("issue_id"), (F.col("id") % 9).alias("age"))
    order = [F.col("age").desc(), F.col("issue_id").asc()]
    full = [r.issue_id for r in iss.orderBy(*order).collect()]
    for offset, limit in ((0, 5), (123, 200), (490, 50), (499, 1), (500, 10)):
        page = drill_down_issues(iss, order, limit, offset, near=0).orderBy("row_no").collect()
        assert [(r.row_no, r.issue_id) for r in page] == [(i + 1, x) for i, x in enumerate(full)][offset:offset + limit]
    assert drill_down_issues(iss.limit(0), order, 5, near=0).isEmpty()


def test_unified_values_show_what_is_unmapped_or_shared(spark):
    # Made-up team names; the last value belongs to an issue that isn't charted, the one before to another field.
    rows = [
        (1, "1", "f1", 0, "Web"), (1, "1", "f1", 1, "web"), (1, "2", "f1", 0, "Web"), (2, "1", "g1", 0, "Frontend"),
        (2, "1", "g1", 1, None), (2, "1", "g1", 2, "Web "), (1, "1", "f2", 0, "Web"), (1, "3", "f1", 0, "Gone"),
    ]
    values = spark.createDataFrame(rows, "instance_id int, issue_id string, field_id string, val_seq int, val_str string")
    issues = spark.createDataFrame([(1, "1"), (1, "2"), (2, "1")], "instance_id int, issue_id string")
    members = spark.createDataFrame([(7, "Team", 1, "f1"), (7, "Team", 2, "g1")], "unified_id int, unified_name string, instance_id int, field_id string")
    aliases = spark.createDataFrame(
        [(7, 2, "g1", "Frontend", "Web"), (7, 1, "f1", "Web", "Web"), (7, 1, "f1", "unused", "Web"), (8, 1, "f1", "web", "Web")],
        "unified_id int, instance_id int, field_id string, raw_value string, canonical_value string",
    )
    got = {tuple(r) for r in review_unified_values(issues, values, members, aliases).collect()}
    assert got == {
        (1, "f1", "Web", 7, "Team", "Web", True, 2, 2), (1, "f1", "web", 7, "Team", "web", False, 1, 1),
        (2, "g1", "Frontend", 7, "Team", "Web", True, 1, 2), (2, "g1", "Web ", 7, "Team", "Web ", False, 1, 1),
    }


def _brute_asof(rows, start, end):
    out = {}
    d = start
    while d <= end:
        t = T(d.year, d.month, d.day) + dt.timedelta(days=1)
        for inst, iid, vf, vt, s in rows:
            if vf <= t < vt:
                out[(d, s)] = out.get((d, s), 0) + 1
        d += dt.timedelta(days=1)
    return out


def test_asof_counts_equal_a_range_test_per_day(spark):
    rows = [
        (1, "1", T(2026, 1, 1, 10), T(2026, 1, 3, 0), "new"),
        (1, "1", T(2026, 1, 3, 0), T(2026, 1, 5, 12), "indeterminate"),
        (1, "1", T(2026, 1, 5, 12), SENT, "done"),
        (1, "2", T(2025, 12, 1), T(2026, 1, 2, 0), "new"),  # ends exactly at a snapshot
        (1, "2", T(2026, 1, 2, 0), SENT, "done"),
        (1, "3", T(2026, 1, 4), SENT, "new"),
    ]
    hist = spark.createDataFrame([(i, k, "status_category", a, b, s, None) for i, k, a, b, s in rows], HISTORY)
    issues = hist.select("instance_id", "issue_id").distinct()
    got = {
        (r.x, r.series): r.y
        for r in chart_asof(hist, issues, dt.date(2026, 1, 1), dt.date(2026, 1, 7), "day", "+09:00").collect()
    }
    assert got == _brute_asof(rows, dt.date(2026, 1, 1), dt.date(2026, 1, 7))
