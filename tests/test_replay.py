"""The set-based replay of hourly batches equals a batch-by-batch simulation."""

import datetime as dt
import os

from pyspark.sql import functions as F

from issuelake.plans import sync
from issuelake.plans.store import Landing
from issuelake.plans.sync import candidate_versions, load_summary, replay_outcomes
from issuelake.session import materialize

EPOCH = dt.datetime(1970, 1, 1)


def _floor_minute(t):
    return t.replace(second=0, microsecond=0)


def simulate(rows):
    """Process batches one by one, exactly as an hourly load would."""
    watermark, stored, out = {}, {}, {}
    for batch in sorted({r["batch"] for r in rows}):
        eligible = [
            r for r in rows
            if r["batch"] == batch
            and r["updated_at"] >= _floor_minute(watermark.get((r["instance_id"], r["project_id"]), EPOCH))
        ]
        newest = {}
        for r in eligible:
            k = (r["instance_id"], r["issue_id"])
            order = (r["updated_at"], r["landed_at"], r["source_file"], r["line_no"], r["doc_pos"])
            if k not in newest or order > newest[k][0]:
                newest[k] = (order, r)
        wrote = {}
        for k, (_, r) in newest.items():
            prior = stored.get(k)
            if prior is not None and r["updated_at"] < prior[0]:
                status = "stale"
            elif not r["ok"]:
                status = "failed"
            elif prior is None:
                status = "new"
            elif r["payload_hash"] == prior[1]:
                status = "unchanged"
            else:
                status = "changed"
            if status in ("new", "changed"):
                stored[k] = (r["updated_at"], r["payload_hash"])
                p = (r["instance_id"], r["project_id"])
                wrote[p] = max(wrote.get(p, r["updated_at"]), r["updated_at"])
            out[(k, batch)] = status
        for p, newest_written in wrote.items():
            watermark[p] = newest_written - dt.timedelta(minutes=5)
    return out


def test_replay_equals_batch_by_batch(spark, data_dir):
    land = Landing(spark, os.path.join(data_dir, "sf0.01"))
    cands = candidate_versions(land)
    rows = [r.asDict() for r in cands.collect()]
    expected = simulate(rows)
    got = {
        ((r.instance_id, r.issue_id), r.batch): r.status
        for r in replay_outcomes(cands).collect()
    }
    assert got == expected
    assert set(expected.values()) >= {"new", "changed", "failed"}


def test_replay_summary_adds_up(spark, data_dir):
    land = Landing(spark, os.path.join(data_dir, "sf0.01"))
    cands = candidate_versions(land)
    s = load_summary(cands, replay_outcomes(cands))
    bad = s.filter(F.col("fetched") != F.col("upserted") + F.col("skipped") + F.col("parse_failures"))
    assert bad.count() == 0
    assert s.count() == cands.select("instance_id", "project_id").distinct().count()


def test_long_replay_takes_few_rounds(spark, monkeypatch):
    """Hours whose watermarks depend on each other, some late and some slightly earlier than before."""
    first, rows = dt.datetime(2026, 1, 1), []
    for hour in range(60):
        batch = first + dt.timedelta(hours=hour)
        for n, back in enumerate((0, 3, 50, 4000)):  # minutes before the newest update of the hour
            issue = hour * 7 % 11 + n
            project = "P" if (issue + hour // 20) % 3 else "Q"  # issues move between projects
            updated = first + dt.timedelta(minutes=hour * (20 if hour % 5 else -1) - back)
            if (hour, n) == (2, 0):  # holds back all later hours of its project, though each is newer than the one before
                updated += dt.timedelta(days=2)
            rows.append((1, str(issue), project, batch, updated, batch, f"f{hour}", n, 0, hour % 13 != 5, f"h{updated}", False))
    cands = spark.createDataFrame(
        rows, "instance_id int, issue_id string, project_id string, batch timestamp_ntz, updated_at timestamp_ntz, "
        "landed_at timestamp_ntz, source_file string, line_no int, doc_pos int, ok boolean, payload_hash string, truncated boolean",
    )
    written = []
    monkeypatch.setattr(sync, "materialize", lambda df: written.append(df) or materialize(df))
    got = {((r.instance_id, r.issue_id), r.batch): r.status for r in replay_outcomes(cands).collect()}
    assert got == simulate([r.asDict() for r in cands.collect()])
    assert len(written) < 12
