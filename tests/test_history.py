import datetime as dt

from issuelake.operators.history import (
    build_field_intervals,
    merge_category_intervals,
    reconcile_interval_endpoints,
)

T = dt.datetime
SENT = T(9999, 12, 31)
ISSUES = "instance_id int, issue_id string, created_at timestamp_ntz"
CHANGES = (
    "instance_id int, issue_id string, field_id string, history_id string, item_seq int, "
    "changed_at timestamp_ntz, from_str string, from_id string, to_str string, to_id string"
)
CURRENT = "instance_id int, issue_id string, field_id string, val_str string, val_id string"


def _intervals(spark, created, changes, current):
    iss = spark.createDataFrame([(1, "10", created)], ISSUES)
    ch = spark.createDataFrame([(1, "10", "status", *c) for c in changes], CHANGES)
    cur = spark.createDataFrame([(1, "10", "status", *c) for c in current], CURRENT)
    h = build_field_intervals(iss, ch, cur)
    return sorted((r.valid_from, r.valid_to, r.val_str) for r in h.collect())


def test_no_change_gives_one_interval_with_current_value(spark):
    got = _intervals(spark, T(2026, 1, 1), [], [("Open", None)])
    assert got == [(T(2026, 1, 1), SENT, "Open")]


def test_changes_tile_from_creation_to_open_end(spark):
    ch = [
        ("2", 0, T(2026, 1, 3), "In Progress", None, "Done", None),
        ("1", 0, T(2026, 1, 2), "Open", None, "In Progress", None),
    ]
    got = _intervals(spark, T(2026, 1, 1), ch, [("Done", None)])
    assert got == [
        (T(2026, 1, 1), T(2026, 1, 2), "Open"),
        (T(2026, 1, 2), T(2026, 1, 3), "In Progress"),
        (T(2026, 1, 3), SENT, "Done"),
    ]


def test_change_before_creation_replaces_first_value(spark):
    ch = [("1", 0, T(2025, 12, 31), "Draft", None, "Open", None)]
    got = _intervals(spark, T(2026, 1, 1), ch, [("Open", None)])
    assert got == [(T(2026, 1, 1), SENT, "Open")]


def test_equal_times_order_by_item_then_history_id_numerically(spark):
    same = T(2026, 1, 2)
    ch = [
        ("10", 0, same, "B", None, "C", None),
        ("9", 0, same, "A", None, "B", None),
    ]
    got = _intervals(spark, T(2026, 1, 1), ch, [("C", None)])
    # history 9 sorts before 10 numerically; the last of equal starts wins
    assert got == [(T(2026, 1, 1), same, "A"), (same, SENT, "C")]


def test_reconcile_replaces_open_value_with_known_current(spark):
    iss = spark.createDataFrame([(1, "10", T(2026, 1, 1))], ISSUES)
    ch = spark.createDataFrame([(1, "10", "status", "1", 0, T(2026, 1, 2), "Open", None, "Doing", None)], CHANGES)
    cur = spark.createDataFrame([(1, "10", "status", "Done", None)], CURRENT)
    raw = build_field_intervals(iss, ch, cur)
    rec = reconcile_interval_endpoints(raw, cur, ch).collect()
    open_rows = [r for r in rec if r.valid_to == SENT]
    assert len(open_rows) == 1 and open_rows[0].val_str == "Done" and open_rows[0].mismatch


def test_category_intervals_merge_equal_neighbours(spark):
    hist = spark.createDataFrame(
        [
            (1, "10", "status", T(2026, 1, 1), T(2026, 1, 2), "Open", None),
            (1, "10", "status", T(2026, 1, 2), T(2026, 1, 3), "Reopened", None),
            (1, "10", "status", T(2026, 1, 3), T(2026, 1, 4), "Done", None),
            (1, "10", "status", T(2026, 1, 4), SENT, "Mystery", None),
        ],
        "instance_id int, issue_id string, field_id string, valid_from timestamp_ntz, valid_to timestamp_ntz, "
        "val_str string, val_id string",
    )
    statuses = spark.createDataFrame(
        [(1, "Open", "new"), (1, "Reopened", "new"), (1, "Done", "done")],
        "instance_id int, status_name string, status_category string",
    )
    got = sorted((r.valid_from, r.valid_to, r.val_str) for r in merge_category_intervals(hist, statuses).collect())
    assert got == [
        (T(2026, 1, 1), T(2026, 1, 3), "new"),
        (T(2026, 1, 3), T(2026, 1, 4), "done"),
        (T(2026, 1, 4), SENT, "undefined"),
    ]
