"""Planted faults are counted under their rule, and rejected payloads keep their landed text."""

import datetime as dt

from issuelake.operators.audit import audit_constraints
from issuelake.operators.documents import quarantine_payloads, with_validation
from issuelake.sources.landed import LANDED_SCHEMAS
from issuelake.sources.payloads import explode_documents

T = dt.datetime
SCHEMAS = {
    "issues": "instance_id int, issue_id string, project_id string, issue_key string, created_at timestamp_ntz, "
    "updated_at timestamp_ntz, summary string, status_category string",
    "values": "instance_id int, issue_id string, field_id string, val_seq int, val_str string, val_id string",
    "changes": "instance_id int, issue_id string, history_id string, item_seq int, from_str string, to_str string",
    "history": "instance_id int, issue_id string, field_id string, valid_from timestamp_ntz, valid_to timestamp_ntz, val_str string, val_id string",
}
RULES = {
    "issues": ("pk", "unique_key", "not_null", "category", "width"), "values": ("pk", "fk", "not_null", "width"),
    "changes": ("pk", "fk", "not_null", "width"), "history": ("pk", "fk", "not_null", "width", "interval"),
}


def _violations(spark, **rows):
    tables = [spark.createDataFrame(rows.get(name, []), schema) for name, schema in SCHEMAS.items()]
    found = audit_constraints(*tables).collect()
    assert sorted((r.table_name, r.rule) for r in found) == sorted((t, rule) for t, rules in RULES.items() for rule in rules)
    return {(r.table_name, r.rule): r.violations for r in found if r.violations}


def test_audit_counts_planted_faults(spark):
    day = T(2026, 1, 1)
    good = (1, "1", "p", "X-1", day, day, "made up", "new")
    issues = [
        good, good, good, (1, "2", None, "X-2", day, None, "\uac00" * 342, "done"), (2, "1", "p", "X-1", day, day, None, None),
        (1, None, "p", None, day, day, "", "undefined"), (1, "3", "p", "X-2", day, day, "x" * 1024, "waiting"),
    ]
    values = [(1, "1", "f", 0, "x" * 1001, "y" * 101), (1, "1", "f", 0, None, None), (1, "9", "f", 0, "a", "b"), (1, None, "f", 0, "a", "b")]
    changes = [(1, "1", "h", 0, "x" * 4001, None), (2, "2", "h", 0, None, "a"), (2, "2", "h", 0, None, "a"), (1, "1", None, 0, None, None)]
    history = [(1, "1", "f", day, day, None, None), (1, "2", "f", day, T(2026, 1, 2), None, "y" * 101), (1, "2", "f", None, day, None, None)]
    assert _violations(spark, issues=issues, values=values, changes=changes, history=history) == {
        ("issues", "pk"): 2, ("issues", "unique_key"): 3, ("issues", "not_null"): 2, ("issues", "category"): 2, ("issues", "width"): 1,
        ("values", "pk"): 1, ("values", "fk"): 2, ("values", "not_null"): 1, ("values", "width"): 1,
        ("changes", "pk"): 1, ("changes", "fk"): 2, ("changes", "not_null"): 1, ("changes", "width"): 1,
        ("history", "not_null"): 1, ("history", "width"): 1, ("history", "interval"): 2,
    }
    assert _violations(spark) == {}


def test_rejected_payloads_keep_their_landed_text(spark):
    # Made-up payloads: a missing key, a page of which one issue is bad, and text that isn't JSON.
    texts = ['{ "id" : "1",  "n": 5.0, "big": 12345678901234567890 }', '{"issues": [ {"key":"X-2"} ]}', "{oops"]
    rows = [(1, "X", "f", i, T(2026, 1, 1), text) for i, text in enumerate(texts)]
    catalog = spark.createDataFrame([], "instance_id int, field_id string, storage_kind string, schema_type string, schema_items string")
    docs = with_validation(explode_documents(spark.createDataFrame(rows + rows[:1], LANDED_SCHEMAS["issue_payloads"])), catalog)
    assert [r.raw_text for r in quarantine_payloads(docs).orderBy("line_no").collect()] == texts
