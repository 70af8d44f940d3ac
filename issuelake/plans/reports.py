"""Named report queries over a folder of landed tables.

Each function takes ``(spark, root)``, where ``root`` holds the landed
tables, runs one job end to end and returns its DataFrame.  Parameters that
a dashboard or an operator would pass (instances, projects, fields, ranges,
the run time of the daily steps, the cutoff that splits stored data from a
new batch) are the documented defaults of each report.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuelake.constants import NULL_GROUP, SUMMARY_BYTES
from issuelake.functions import bare_date_midnight, normalize_text, to_storage_time, vhas, vstr
from issuelake.operators import catalog as cat
from issuelake.operators.audit import audit_constraints, audit_source_payloads, doctor_failed, source_doctor
from issuelake.operators.changelog import CHANGE_COLUMNS, unresolved_field_names
from issuelake.operators.charts import (
    Filter,
    chart_asof,
    chart_by_column,
    chart_by_custom_field,
    chart_by_date_bucket,
    chart_by_person,
    chart_by_unified_field,
    chart_measure,
    chart_top_n,
    drill_down_issues,
    filter_asof,
    filter_issues,
    review_unified_values,
)
from issuelake.operators.documents import latest_payload_per_issue, quarantine_payloads
from issuelake.operators.export import export_issue_sample, issue_sample
from issuelake.operators.history import (
    audit_history,
    build_field_intervals,
    current_field_values,
    dimension_changes,
    history_as_text,
    observed_status_categories,
    reconcile_interval_endpoints,
)
from issuelake.operators.issues import ISSUE_COLUMNS, pseudonymize_issues
from issuelake.operators.load import (
    detect_changed_payloads,
    filter_incremental,
    payload_hash,
    summarize_load,
)
from issuelake.operators.merge import merge_changelog, refresh_history, replace_field_values
from issuelake.operators.profile import daily_profile, find_unused_measures, merge_profile, rank_axis_candidates
from issuelake.operators.profile import profile_custom_fields as _profile_custom
from issuelake.operators.profile import profile_fixed_columns as _profile_fixed
from issuelake.operators.values import VALUE_COLUMNS
from issuelake.plans.store import Landing
from issuelake.session import materialize, work_dir
from issuelake.sources.payloads import latest_per_issue
from issuelake.sources.payloads import scan_issue_payloads as _scan
from issuelake.sources.sinks import archive_raw_payloads as _archive
from issuelake.sources.sinks import read_tables, write_tables, written_row_counts

KEY = ["instance_id", "issue_id"]

# Time of the daily reconcile and profile run that the reports assume.
DAILY_RUN_AT = _dt.datetime(2026, 10, 1, 6, 0, 0)
# Cutoff that splits the stored state (landed before) from a new batch (landed at or after).
BATCH_CUTOFF = _dt.datetime(2026, 9, 1, 0, 0, 0)


# Expected-result SQL (DuckDB dialect, tables as views under their landed names) for the
# lookups whose results plain SQL can state; tests compare the jobs with them.

# Unicode white space at either end of a text (RE2 classes).
_EDGE_WS_SQL = r"'^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+$'"

SCAN_STATUS_LOOKUP_SQL = """
SELECT DISTINCT instance_id, name AS status_name, "statusCategory".key AS status_category
FROM status_list
"""

SCAN_FIELD_CATALOG_SQL = """
SELECT instance_id, fetched_at, id AS field_id, coalesce(nullif(name, ''), id) AS field_name,
       coalesce(custom, false) AS is_custom, schema.type AS schema_type, schema.items AS schema_items,
       schema.custom AS custom_type
FROM field_defs
"""

SCAN_PROJECT_LOOKUP_SQL = f"""
SELECT DISTINCT p.instance_id, p.id AS project_id, p.key AS project_key,
       regexp_replace(p.name, {_EDGE_WS_SQL}, '', 'g') AS name, p.is_enabled
FROM project_list p
JOIN (SELECT instance_id, max(listed_at) AS listed_at FROM project_list GROUP BY instance_id) l
  ON p.instance_id = l.instance_id AND p.listed_at = l.listed_at
"""

MERGE_PROJECTS_SQL = f"""
WITH f AS (
  SELECT instance_id, min(listed_at) AS t0, max(listed_at) AS t1 FROM project_list GROUP BY instance_id
), old AS (
  SELECT DISTINCT p.instance_id, p.id AS project_id, p.key AS project_key,
         regexp_replace(p.name, {_EDGE_WS_SQL}, '', 'g') AS name, p.is_enabled,
         p.listed_at AS created_at, p.listed_at AS updated_at
  FROM project_list p JOIN f ON p.instance_id = f.instance_id AND p.listed_at = f.t0
), new AS (
  SELECT DISTINCT p.instance_id, p.id AS project_id, p.key AS project_key,
         regexp_replace(p.name, {_EDGE_WS_SQL}, '', 'g') AS name, p.listed_at AS now
  FROM project_list p JOIN f ON p.instance_id = f.instance_id AND p.listed_at = f.t1
)
SELECT coalesce(o.instance_id, n.instance_id) AS instance_id,
       coalesce(o.project_id, n.project_id) AS project_id,
       CASE WHEN n.project_id IS NOT NULL THEN n.project_key ELSE o.project_key END AS project_key,
       CASE WHEN n.project_id IS NOT NULL THEN n.name ELSE o.name END AS name,
       CASE WHEN o.project_id IS NOT NULL THEN o.is_enabled ELSE false END AS is_enabled,
       CASE WHEN o.project_id IS NOT NULL THEN o.created_at ELSE n.now END AS created_at,
       CASE WHEN n.project_id IS NOT NULL THEN n.now ELSE o.updated_at END AS updated_at
FROM old o FULL OUTER JOIN new n ON o.instance_id = n.instance_id AND o.project_id = n.project_id
"""


# ---- scans ---------------------------------------------------------------------------------

def scan_issue_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Landed JSON lines as one row per issue document."""
    return _scan(Landing(spark, root).payloads)


def scan_field_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every fetched field definition as a typed catalog row."""
    return cat.scan_field_catalog(Landing(spark, root).field_defs)


def scan_project_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The latest project list of each instance."""
    return Landing(spark, root).projects


def scan_status_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each instance's map from status name to category key."""
    return Landing(spark, root).statuses


def latest_payload_per_issue_report(spark: SparkSession, root: str) -> DataFrame:
    """One version per issue among all landed documents."""
    return latest_payload_per_issue(Landing(spark, root).docs)


def quarantine_payloads_report(spark: SparkSession, root: str) -> DataFrame:
    """Landed documents the load rejects whole, with their reasons."""
    return quarantine_payloads(Landing(spark, root).validated).drop("raw_text")


# ---- parsing of current documents ----------------------------------------------------------

def _current(spark, root):
    land = Landing(spark, root)
    return land, land.load(land.current_valid)


def project_issue_columns(spark: SparkSession, root: str) -> DataFrame:
    """Fixed issue columns of each issue's latest valid document."""
    _, t = _current(spark, root)
    return t.issue_columns.select(*ISSUE_COLUMNS)


def shred_field_values(spark: SparkSession, root: str) -> DataFrame:
    """Typed value rows of every catalogued EAV field of current documents."""
    _, t = _current(spark, root)
    return t.values.select(*VALUE_COLUMNS)


def flatten_changelog(spark: SparkSession, root: str) -> DataFrame:
    """One row per change item of current documents, supplementary pages included."""
    _, t = _current(spark, root)
    return t.changes.select(*[c for c in CHANGE_COLUMNS if c != "field_id"])


def classify_fields(spark: SparkSession, root: str) -> DataFrame:
    """Classification of each instance's latest catalog fetch."""
    return Landing(spark, root).catalog.select(
        "instance_id", "field_id", "value_kind", "storage_kind", "column_name", "label_column_name",
        "is_dimension", "is_measure",
    )


def resolve_status_category(spark: SparkSession, root: str) -> DataFrame:
    """Status category of each current issue."""
    _, t = _current(spark, root)
    return t.issue_columns.select(*KEY, "status_name", "status_category")


def resolve_changelog_fields(spark: SparkSession, root: str) -> DataFrame:
    """Resolved field id of each change item."""
    _, t = _current(spark, root)
    return t.changes.select(*KEY, "history_id", "item_seq", "field_name", "field_id")


def unresolved_field_names_report(spark: SparkSession, root: str) -> DataFrame:
    """Change-log field names no catalogued field matches."""
    _, t = _current(spark, root)
    return unresolved_field_names(t.changes)


def stitch_changelog(spark: SparkSession, root: str) -> DataFrame:
    """Completeness of each current issue's change log after adding supplementary pages."""
    _, t = _current(spark, root)
    return t.completeness


def current_field_values_report(spark: SparkSession, root: str) -> DataFrame:
    """Current text and id of every tracked dimension field per current issue."""
    land, t = _current(spark, root)
    return current_field_values(t.issue_columns, t.values, land.catalog)


def _parseable_docs(land: Landing) -> DataFrame:
    return land.docs.filter(F.col("doc").isNotNull()).dropDuplicates(["source_file", "line_no", "doc_pos"])


def normalize_text_columns(spark: SparkSession, root: str) -> DataFrame:
    """Normalized summaries of every parseable document carrying a summary key."""
    land = Landing(spark, root)
    d = _parseable_docs(land).filter(vhas("doc", "$.fields.summary"))
    s = normalize_text(vstr("doc", "$.fields.summary"), SUMMARY_BYTES)
    return d.select("source_file", "line_no", "doc_pos", s.alias("summary")).withColumn(
        "summary_bytes", F.octet_length("summary").cast("int")
    )


def normalize_time_columns(spark: SparkSession, root: str) -> DataFrame:
    """Issue times of every parseable document as +09:00 wall clock."""
    land = Landing(spark, root)
    d = _parseable_docs(land)
    return d.select(
        "source_file", "line_no", "doc_pos",
        to_storage_time(vstr("doc", "$.fields.created")).alias("created_at"),
        to_storage_time(vstr("doc", "$.fields.updated")).alias("updated_at"),
        to_storage_time(vstr("doc", "$.fields.resolutiondate")).alias("resolved_at"),
        bare_date_midnight(vstr("doc", "$.fields.duedate")).alias("due_at"),
    )


def pseudonymize_issues_report(spark: SparkSession, root: str) -> DataFrame:
    """Current issues with summaries and people replaced by stable digests."""
    _, t = _current(spark, root)
    return pseudonymize_issues(t.issue_columns).select(
        *KEY, "summary", "assignee_user_key", "assignee_display_name", "reporter_user_key", "reporter_display_name"
    )


def archive_raw_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Latest accepted issue JSON and change-log JSON per issue, with hashes."""
    _, t = _current(spark, root)
    return _archive(t.current, t.histories)


# ---- the full load and field history -------------------------------------------------------

def full_backfill_load(spark: SparkSession, root: str) -> DataFrame:
    """The issues table of an initial load of every landed payload."""
    t = Landing(spark, root).backfill
    return t.issues.select(
        "instance_id", "issue_id", "project_id", "issue_key", "issue_type_name", "status_name", "status_category",
        "priority_name", "resolution_name", "assignee_user_key", "reporter_user_key", "parent_key", "summary",
        "created_at", "updated_at", "resolved_at", "due_date", "first_done_at", "time_spent_sec",
    )


def build_field_intervals_report(spark: SparkSession, root: str) -> DataFrame:
    """Raw intervals from change events alone (no reconciliation, texts uncut)."""
    land = Landing(spark, root)
    t = land.backfill
    current = current_field_values(t.issue_columns, t.values, land.catalog)
    raw = build_field_intervals(t.issue_columns, dimension_changes(t.changes, land.catalog), current)
    return history_as_text(raw)


def reconcile_interval_endpoints_report(spark: SparkSession, root: str) -> DataFrame:
    """Open intervals of changed fields, reconciled with current values."""
    land = Landing(spark, root)
    t = land.backfill
    current = current_field_values(t.issue_columns, t.values, land.catalog)
    dim = dimension_changes(t.changes, land.catalog)
    raw = build_field_intervals(t.issue_columns, dim, current)
    rec = reconcile_interval_endpoints(raw, current, dim)
    return rec.filter("_open_changed").select(*KEY, "field_id", "valid_from", "val_str", "val_id", "mismatch")


def rebuild_field_history(spark: SparkSession, root: str) -> DataFrame:
    """Every issue's field and status-category intervals."""
    return history_as_text(Landing(spark, root).backfill.history)


def merge_category_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Status-category intervals with equal neighbours merged."""
    h = Landing(spark, root).backfill.history.filter(F.col("field_id") == "status_category")
    return history_as_text(h)


def first_done_at(spark: SparkSession, root: str) -> DataFrame:
    """Earliest entry into a done-category status per issue."""
    return Landing(spark, root).backfill.issues.select(*KEY, "first_done_at")


def audit_history_report(spark: SparkSession, root: str) -> DataFrame:
    """Tracked fields whose history breaks the one-open-interval or current-value rule."""
    land = Landing(spark, root)
    t = land.backfill
    current = current_field_values(t.issue_columns, t.values, land.catalog)
    return audit_history(t.history, current)


def observed_status_categories_report(spark: SparkSession, root: str) -> DataFrame:
    """Fallback status map from stored issues."""
    return observed_status_categories(Landing(spark, root).backfill.issue_columns)


def _store_split(spark, root, cutoff=BATCH_CUTOFF):
    land = Landing(spark, root)
    return land, land.restricted(landed_before=cutoff), land.restricted(landed_from=cutoff)


def _batch_against_store(stored, batch):
    """Batch issues not older than their stored version, and the changed keys among them."""
    s_iss = stored.backfill.issue_columns.select(*KEY, F.col("updated_at").alias("_s_upd"))
    b_acc = batch.accepted
    kept = b_acc.join(s_iss, KEY, "left").filter(
        F.col("_s_upd").isNull() | (F.col("updated_at") >= F.col("_s_upd"))
    ).drop("_s_upd")
    s_hash = stored.accepted.select(*KEY, payload_hash().alias("payload_hash"))
    verdict = detect_changed_payloads(kept, s_hash)
    changed = verdict.filter(F.col("verdict") != "unchanged").select(*KEY)
    unchanged = verdict.filter(F.col("verdict") == "unchanged").select(*KEY)
    return kept, changed, unchanged


def replace_field_values_report(spark: SparkSession, root: str) -> DataFrame:
    """Stored values with every changed issue's values replaced by the batch's (cutoff 2026-09-01)."""
    land, stored, batch = _store_split(spark, root)
    kept, changed, _ = _batch_against_store(stored, batch)
    bt = batch.load(kept)
    return replace_field_values(stored.backfill.values.select(*VALUE_COLUMNS), bt.values.select(*VALUE_COLUMNS), changed)


def _merged_changes(stored, batch):
    kept, changed, _ = _batch_against_store(stored, batch)
    bt = batch.load(kept)
    return merge_changelog(stored.backfill.changes, bt.changes), kept, changed, bt


def merge_changelog_report(spark: SparkSession, root: str) -> DataFrame:
    """Stored change items upserted with the batch's (cutoff 2026-09-01)."""
    land, stored, batch = _store_split(spark, root)
    merged, *_ = _merged_changes(stored, batch)
    return merged.select(
        *KEY, "history_id", "item_seq", "author_user_key", "changed_at", "field_id", "field_name", "from_str", "to_str"
    )


def refresh_history_report(spark: SparkSession, root: str) -> DataFrame:
    """Stored history with changed issues rebuilt from their merged change logs (cutoff 2026-09-01)."""
    land, stored, batch = _store_split(spark, root)
    merged, kept, changed, bt = _merged_changes(stored, batch)
    out = refresh_history(
        stored.backfill.history, changed, bt.issue_columns, bt.values, merged, land.catalog, land.statuses
    )
    return history_as_text(out)


# ---- reconcile -----------------------------------------------------------------------------

def find_missing_issues(spark: SparkSession, root: str) -> DataFrame:
    """Stored issues absent from their own project's live listing."""
    from issuelake.operators.reconcile import find_missing_issues as _find

    land = Landing(spark, root)
    return _find(land.backfill.issue_columns, land.table("live_listings"), land.projects).select(
        "instance_id", "issue_id", "project_id"
    )


def classify_missing_issues(spark: SparkSession, root: str) -> DataFrame:
    """Missing issues classified against every known project."""
    v = Landing(spark, root).backfill.verdicts("known")
    return v.select(*KEY, "verdict", "found_project_id", "found_issue_key")


def daily_reconcile_deletions(spark: SparkSession, root: str) -> DataFrame:
    """Daily delete and move verdicts against enabled projects, with the delete time."""
    v = Landing(spark, root).backfill.verdicts("enabled")
    return v.select(
        *KEY, "project_id", "verdict",
        F.col("found_project_id").alias("new_project_id"),
        F.col("found_issue_key").alias("new_issue_key"),
        F.when(F.col("verdict").isin("DELETED", "MOVED_OUT"), F.lit(DAILY_RUN_AT).cast("timestamp_ntz")).alias("deleted_at"),
    )


def apply_delete_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The issues table after applying the daily verdicts."""
    t = Landing(spark, root).backfill
    return t.reconciled_issues(DAILY_RUN_AT).select(*KEY, "project_id", "issue_key", "deleted_at", "delete_reason")


# ---- catalog -------------------------------------------------------------------------------

def catalog_sync(spark: SparkSession, root: str) -> DataFrame:
    """The fields table after applying both catalog fetches in order."""
    return cat.catalog_sync(Landing(spark, root).field_defs)


def merge_fields(spark: SparkSession, root: str) -> DataFrame:
    """The fields table of the first fetch merged with the classified last fetch."""
    fd = Landing(spark, root).field_defs
    stored = cat.fields_table(cat.first_fetch(fd))
    last = cat.fields_table(cat.latest_fetch(fd))
    out = cat.merge_fields(stored, last, now=None)
    return out.select("instance_id", "field_id", "field_name", "is_custom", "value_kind", "storage_kind", "first_seen_at", "last_seen_at")


def merge_projects(spark: SparkSession, root: str) -> DataFrame:
    """The projects of the first listing merged with the last listing."""
    pl = Landing(spark, root).project_list
    first = cat.project_rows(cat.first_fetch(pl, "listed_at")).select(
        "instance_id", "project_id", "project_key", "name", "is_enabled",
        F.col("listed_at").alias("created_at"), F.col("listed_at").alias("updated_at"),
    )
    last = cat.project_rows(cat.latest_fetch(pl, "listed_at"))
    return cat.merge_projects(first, last, now=None)


def detect_catalog_drift(spark: SparkSession, root: str) -> DataFrame:
    """Full-resync requests from value-kind and project-key changes between the first and last fetch."""
    return Landing(spark, root).drift.select("instance_id", "project_id", "reason")


def suggest_field_unification(spark: SparkSession, root: str) -> DataFrame:
    """Candidate pairs of custom fields to unify across instances."""
    land = Landing(spark, root)
    return cat.suggest_field_unification(cat.catalog_sync(land.field_defs), land.table("unified_links"))


# ---- profile -------------------------------------------------------------------------------

def profile_custom_fields(spark: SparkSession, root: str) -> DataFrame:
    """Issue and distinct-value counts of EAV fields per project."""
    t = Landing(spark, root).backfill
    return _profile_custom(t.values, t.issue_columns)


def profile_fixed_columns(spark: SparkSession, root: str) -> DataFrame:
    """Non-NULL and distinct counts of the fixed columns per project."""
    land = Landing(spark, root)
    return _profile_fixed(land.backfill.issues, land.catalog)


def daily_profile_report(spark: SparkSession, root: str) -> DataFrame:
    """The daily field profile after the backfill load."""
    land = Landing(spark, root)
    t = land.backfill
    return daily_profile(t.issues, t.values, land.catalog, DAILY_RUN_AT)


def find_unused_measures_report(spark: SparkSession, root: str) -> DataFrame:
    """Time-tracking fields unused in every profiled project."""
    return find_unused_measures(daily_profile_report(spark, root))


def rank_axis_candidates_report(spark: SparkSession, root: str) -> DataFrame:
    """Chart axis candidates per project."""
    land = Landing(spark, root)
    return rank_axis_candidates(daily_profile_report(spark, root), cat.catalog_sync(land.field_defs))


def merge_profile_report(spark: SparkSession, root: str) -> DataFrame:
    """The profile of data landed before 2026-09-01 overlaid with today's profile."""
    land, stored, _ = _store_split(spark, root)
    s = daily_profile(stored.backfill.issues, stored.backfill.values, land.catalog, _dt.datetime(2026, 9, 1, 6, 0))
    f = daily_profile(land.backfill.issues, land.backfill.values, land.catalog, DAILY_RUN_AT)
    return merge_profile(s, f, DAILY_RUN_AT)


# ---- load bookkeeping ----------------------------------------------------------------------

def _resync_projects(land: Landing) -> DataFrame:
    return land.table("load_outcomes").filter(~F.col("succeeded")).select("instance_id", "project_id").distinct()


def detect_changed_payloads_report(spark: SparkSession, root: str) -> DataFrame:
    """New, changed or unchanged verdicts of the batch landed since 2026-09-01."""
    land, stored, batch = _store_split(spark, root)

    def latest(l):
        return latest_per_issue(l.docs.filter(F.col("doc").isNotNull() & F.col("issue_id").isNotNull()))

    s_hash = latest(stored).select(*KEY, payload_hash().alias("payload_hash"))
    v = detect_changed_payloads(latest(batch), s_hash, _resync_projects(land))
    return v.select(*KEY, "verdict")


def filter_incremental_report(spark: SparkSession, root: str) -> DataFrame:
    """Documents an incremental load processes, against watermarks of data landed before 2026-09-01."""
    land, stored, _ = _store_split(spark, root)
    enabled = land.projects.filter("is_enabled").select("instance_id", "project_id")
    newest = (
        stored.docs.filter(F.col("project_id").isNotNull())
        .groupBy("instance_id", "project_id").agg(F.max("updated_at").alias("_n"))
    )
    wm = enabled.join(newest, ["instance_id", "project_id"], "left").join(
        _resync_projects(land).withColumn("full_resync_requested", F.lit(True)), ["instance_id", "project_id"], "left"
    ).select(
        "instance_id", "project_id",
        F.timestamp_add("MINUTE", F.lit(-5), F.col("_n")).alias("last_synced_updated_at"),
        F.coalesce("full_resync_requested", F.lit(False)).alias("full_resync_requested"),
    )
    kept = filter_incremental(land.docs, land.projects, wm)
    return kept.select("instance_id", "project_id", "issue_id", "updated_at", "source_file", "line_no", "doc_pos")


def _classified_issues(land: Landing, docs: DataFrame) -> DataFrame:
    """One row per issue of ``docs`` (latest version) with load outcome flags."""
    versions = latest_per_issue(docs.filter(F.col("issue_id").isNotNull()))
    rejected = F.size("reasons") > 0
    acc = versions.filter(~rejected)
    comp = land.load(acc).completeness.select(*KEY, (~F.col("complete")).alias("truncated"))
    return versions.join(comp, KEY, "left").select(
        "instance_id", "project_id", "issue_id", "updated_at",
        (~rejected).alias("upserted"), F.lit(False).alias("skipped"), rejected.alias("rejected"),
        F.coalesce(F.col("truncated"), F.lit(False)).alias("truncated"),
    )


def summarize_load_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts of a load of all landed data per project, with instance totals."""
    land = Landing(spark, root)
    listed = land.projects.select("instance_id", "project_id")
    docs = land.validated.filter(F.col("doc").isNotNull()).join(F.broadcast(listed), ["instance_id", "project_id"], "left_semi")
    return summarize_load(_classified_issues(land, docs), with_totals=True)


def dry_run_sync(spark: SparkSession, root: str) -> DataFrame:
    """What a full load of all landed data would write, per enabled project, writing nothing."""
    land = Landing(spark, root)
    docs = land.validated.filter(F.col("updated_at").isNotNull()).join(
        F.broadcast(land.enabled_projects), ["instance_id", "project_id"], "left_semi"
    )
    return summarize_load(_classified_issues(land, docs), with_totals=False)


# ---- audits --------------------------------------------------------------------------------

def audit_source_payloads_report(spark: SparkSession, root: str) -> DataFrame:
    """Source shape checks per project."""
    return audit_source_payloads(Landing(spark, root).docs)


def source_doctor_report(spark: SparkSession, root: str) -> DataFrame:
    """Source shape checks per instance; logs an error when any of them fails, so that a scheduler's alerts see it."""
    land = Landing(spark, root)
    checks = materialize(source_doctor(
        land.docs, cat.latest_fetch(land.field_defs), land.table("status_list"), cat.latest_fetch(land.project_list, "listed_at")
    ))
    if doctor_failed(checks):
        logging.getLogger(__name__).error("Source data under %s fail checks that the loads rely on", root)
    return checks


def _loaded_tables(land: Landing) -> dict:
    t = land.backfill
    return {
        "issues": t.issues,
        "values": t.values.select(*VALUE_COLUMNS),
        "changes": t.changes.select(*CHANGE_COLUMNS),
        "history": t.history.drop("mismatch"),
        "raw": _archive(t.current, t.histories),
    }


def audit_constraints_report(spark: SparkSession, root: str) -> DataFrame:
    """Integrity-rule violations of the loaded tables."""
    tb = _loaded_tables(Landing(spark, root))
    return audit_constraints(tb["issues"], tb["values"], tb["changes"], tb["history"])


def write_issue_tables(spark: SparkSession, root: str) -> DataFrame:
    """Write the loaded tables partitioned by instance and report rows written per table and instance."""
    import uuid

    land = Landing(spark, root)
    out = f"{work_dir(spark)}/tables-{uuid.uuid4().hex}"
    paths = write_tables(_loaded_tables(land), out, inputs=(root,))
    return written_row_counts(read_tables(spark, paths))


# ---- charts --------------------------------------------------------------------------------

def _chart_issues(land: Landing, instance_id: int | None = None, with_first_done: bool = False) -> DataFrame:
    iss = land.backfill.chart_issues(DAILY_RUN_AT, with_first_done)
    if instance_id is not None:
        iss = iss.filter(F.col("instance_id") == instance_id)
    return iss


def chart_by_column_report(spark: SparkSession, root: str) -> DataFrame:
    """Issues by status category and issue type across instances."""
    return chart_by_column(_chart_issues(Landing(spark, root)), "status_category", "issue_type_name")


def chart_by_custom_field_report(spark: SparkSession, root: str) -> DataFrame:
    """Instance 1 issues by Platforms (multi-valued)."""
    land = Landing(spark, root)
    return chart_by_custom_field(_chart_issues(land, 1), land.backfill.values, "customfield_10014")


def chart_by_unified_field_report(spark: SparkSession, root: str) -> DataFrame:
    """Issues across instances by the unified Team field."""
    land = Landing(spark, root)
    return chart_by_unified_field(
        _chart_issues(land), land.backfill.values, land.table("unified_links"), land.table("value_aliases"), 1
    )


LOGIN_FILTERS = (
    Filter("priority_name", "in", ("High", "Highest")),
    Filter("customfield_10014", "not_in", ("Web",), kind="field"),
    Filter("summary", "contains", ("login",)),
    Filter("created_at", "between", (_dt.date(2025, 1, 1), _dt.date(2025, 12, 31))),
)


def filter_issues_report(spark: SparkSession, root: str) -> DataFrame:
    """Instance 1 issues matching a list of chart filters."""
    land = Landing(spark, root)
    return filter_issues(_chart_issues(land, 1), land.backfill.values, LOGIN_FILTERS).select(*KEY)


def chart_measure_report(spark: SparkSession, root: str) -> DataFrame:
    """Story points of instance 1 issues by priority."""
    land = Landing(spark, root)
    return chart_measure(_chart_issues(land, 1), land.backfill.values, ["priority_name"], "customfield_10011")


def chart_by_date_bucket_report(spark: SparkSession, root: str) -> DataFrame:
    """Issues created in 2025 by month at +00:00."""
    return chart_by_date_bucket(
        _chart_issues(Landing(spark, root)), "created_at", "month", _dt.date(2025, 1, 1), _dt.date(2025, 12, 31), "+00:00"
    )


def chart_by_person_report(spark: SparkSession, root: str) -> DataFrame:
    """Instance 2 issues per assignee."""
    return chart_by_person(_chart_issues(Landing(spark, root), 2), "assignee")


def chart_top_n_report(spark: SparkSession, root: str) -> DataFrame:
    """Top 5 assignees of instance 1 by issues, by status category, the rest folded."""
    chart = chart_by_column(_chart_issues(Landing(spark, root), 1), "assignee_user_key", "status_category")
    return chart_top_n(chart, "count", 5)


def drill_down_issues_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows 101 to 150 of in-progress issues of project HELP, newest update first."""
    land = Landing(spark, root)
    help_ = land.projects.filter((F.col("instance_id") == 2) & (F.col("project_key") == "HELP")).select("instance_id", "project_id")
    iss = _chart_issues(land, 2).join(F.broadcast(help_), ["instance_id", "project_id"], "left_semi")
    iss = filter_issues(iss, land.backfill.values, [Filter("status_category", "eq", ("indeterminate",))])
    order = [F.col("updated_at").desc(), F.col("instance_id").asc(), F.col("issue_id").asc()]
    shown = iss.select("instance_id", "issue_id", "issue_key", "updated_at")
    return drill_down_issues(shown, order, 50, 100).select("row_no", *shown.columns)


def review_unified_values_report(spark: SparkSession, root: str) -> DataFrame:
    """Values of unified fields that are in use, for admins who map them to canonical ones."""
    land = Landing(spark, root)
    return review_unified_values(_chart_issues(land), land.backfill.values, land.table("unified_links"), land.table("value_aliases"))


def chart_request(spark: SparkSession, root: str, spec: dict | None = None) -> DataFrame:
    """One dashboard chart spec end to end: validated, filtered, a custom axis with a series, top-N."""
    from issuelake.plans.chart_spec import run_chart_spec

    land = Landing(spark, root)
    spec = spec or {
        "instance_id": 1,
        "projects": "enabled",
        "filters": [Filter("issue_type_name", "eq", ("Bug",))],
        "x": {"kind": "field", "ref": "customfield_10010"},
        "series": {"kind": "system", "ref": "priority_name"},
        "y": {"agg": "count"},
        "limit": 3,
    }
    return run_chart_spec(land, spec, DAILY_RUN_AT)


def chart_asof_report(spark: SparkSession, root: str) -> DataFrame:
    """Issues per day of September 2026 by past status category."""
    land = Landing(spark, root)
    iss = _chart_issues(land).select(*KEY)
    return chart_asof(land.backfill.history, iss, _dt.date(2026, 9, 1), _dt.date(2026, 9, 30), "day", "+09:00").select(
        "x", "series", "y"
    )


def unfinished_issues_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Per project and day, issues not yet in a done category at the end of the day (2024-10-01..2026-09-30)."""
    land = Landing(spark, root)
    iss = _chart_issues(land).select(*KEY, "project_id")
    counts = chart_asof(
        land.backfill.history, iss, _dt.date(2024, 10, 1), _dt.date(2026, 9, 30), "day", "+09:00",
        series_field="status_category", group_cols=["instance_id", "project_id"],
        series_values=["new", "indeterminate", "undefined"],
    )
    return counts.groupBy("instance_id", "project_id", "x").agg(F.sum("y").cast("long").alias("y"))


def _tracked_fields(land: Landing, filters) -> list[str]:
    """History field ids among the filters' references (fixed tracked fields, or EAV dimensions)."""
    from issuelake.operators.charts import tracked_field_of
    from issuelake.constants import TRACKED_FIXED_FIELDS

    refs = {tracked_field_of(f.ref, f.kind) for f in filters}
    tracked = {r for r in refs if r in TRACKED_FIXED_FIELDS or r == "status_category"}
    eav = [r for r in refs if r not in tracked]
    if eav:
        rows = land.catalog.filter(
            F.col("field_id").isin(*eav) & (F.col("storage_kind") == "EAV") & F.col("is_dimension")
        ).select("field_id").distinct().collect()
        tracked |= {r[0] for r in rows}
    return sorted(tracked)


def filter_asof_report(spark: SparkSession, root: str) -> DataFrame:
    """Weekly counts of instance 1 issues in review or in progress at each snapshot, with a current summary filter."""
    land = Landing(spark, root)
    t = land.backfill
    filters = [Filter("status_name", "in", ("In Progress", "In Review")), Filter("summary", "contains", ("login",))]
    tracked = _tracked_fields(land, filters)
    counts, as_current = filter_asof(
        t.history, _chart_issues(land, 1), t.values, filters, tracked,
        _dt.date(2026, 7, 6), _dt.date(2026, 9, 27), "week", "+09:00",
    )
    return counts.select("x", "y").withColumn("applied_as_current", F.array(*[F.lit(r) for r in as_current]).cast("array<string>"))


def asof_chart_request(spark: SparkSession, root: str) -> DataFrame:
    """Monthly past-state chart of instance 3 high-priority issues by status category."""
    land = Landing(spark, root)
    t = land.backfill
    filters = [Filter("priority_name", "in", ("High", "Highest"))]
    tracked = _tracked_fields(land, filters)
    counts, _ = filter_asof(
        t.history, _chart_issues(land, 3), t.values, filters, tracked,
        _dt.date(2025, 10, 1), _dt.date(2026, 9, 30), "month", "+09:00", series_field="status_category",
    )
    return counts.select("x", "series", "y")  # a time axis has no remainder to fold


# ---- export --------------------------------------------------------------------------------

def export_issue_sample_report(spark: SparkSession, root: str) -> DataFrame:
    """The 200 least recently updated issues of HELP (instance 2), exported as JSON lines."""
    import uuid

    land = Landing(spark, root)
    out = f"{work_dir(spark)}/sample-{uuid.uuid4().hex}"
    return export_issue_sample(land.docs, 2, "HELP", 200, out)


def fixture_capture(spark: SparkSession, root: str) -> DataFrame:
    """A pseudonymized sample of the 200 least recently updated CORE issues (instance 1), written as fixtures."""
    import uuid

    from issuelake.operators.issues import issue_column_exprs, pseudonymize_documents

    land = Landing(spark, root)
    sample = issue_sample(land.docs, 1, "CORE", 200)
    cols = sample.select(*KEY, *issue_column_exprs("doc"), "doc")
    pseudo = pseudonymize_issues(cols)
    out = f"{work_dir(spark)}/fixtures-{uuid.uuid4().hex}"
    pseudonymize_documents(sample).select(F.to_json("doc").alias("payload")).write.text(f"{out}/issues")
    cat.latest_fetch(land.field_defs).filter(F.col("instance_id") == 1).write.mode("overwrite").json(f"{out}/fields")
    cat.latest_fetch(land.project_list, "listed_at").filter(F.col("instance_id") == 1).write.mode("overwrite").json(f"{out}/projects")
    land.table("status_list").filter(F.col("instance_id") == 1).write.mode("overwrite").json(f"{out}/statuses")
    return pseudo.select(
        *KEY, "issue_key", "summary", "assignee_user_key", "assignee_display_name", "reporter_user_key",
        "reporter_display_name", "updated_at",
    )


def pseudonymize_documents_report(spark: SparkSession, root: str) -> DataFrame:
    """Every current issue's whole document with digests for summary, people and change authors, written as JSON lines."""
    import uuid

    from issuelake.operators.issues import pseudonymize_documents

    current = Landing(spark, root).current_valid
    out = f"{work_dir(spark)}/pseudonymous-{uuid.uuid4().hex}"
    pseudonymize_documents(current.select(*KEY, "issue_key", "doc")).select(*KEY, F.to_json("doc").alias("document")).write.parquet(out)
    documents = spark.read.parquet(out)
    documents.select("document").write.text(f"{out}-lines")
    doc = F.parse_json("document")
    authors = F.transform(
        F.coalesce(F.try_variant_get(doc, "$.changelog.histories", "array<variant>"), F.array()),
        lambda h: F.coalesce(F.try_variant_get(h, "$.author.key", "string"), F.try_variant_get(h, "$.author.name", "string")),
    )
    return documents.select(
        *KEY, "document", F.try_variant_get(doc, "$.fields.summary", "string").alias("summary"),
        F.coalesce(F.try_variant_get(doc, "$.fields.creator.key", "string"), F.try_variant_get(doc, "$.fields.creator.name", "string")).alias("creator_user_key"),
        F.try_variant_get(doc, "$.fields.creator.displayName", "string").alias("creator_display_name"),
        F.array_sort(F.array_distinct(F.array_compact(authors))).alias("author_user_keys"),
    )
